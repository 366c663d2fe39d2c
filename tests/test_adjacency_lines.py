"""Adjacency text: the plain layout, and the reversible one for names that it would change."""

import itertools

from cairn.sources.exchange import adjacency_lines, parse_adjacency_lines, read_adjacency, write_adjacency

SCHEMA = "page string, outlinks array<string>"


def test_plain_names_are_written_as_they_are(spark):
    rows = spark.createDataFrame([("A", ["B", "B", "C D"]), ("E", []), ("F (x)", ["a:b"])], SCHEMA)
    for escape in (False, True):
        assert sorted(r["line"] for r in adjacency_lines(rows, escape=escape).collect()) == ["A:B;B;C D", "E:", "F (x):a:b"]


def test_any_name_survives_a_round_trip(spark, tmp_path):
    # All short names made of the characters that matter to the layout or to the codes.
    names = ["".join(n) for size in range(4) for n in itertools.product(";: \t\n\r\\esc0", repeat=size)]
    rows = [(name, [name, "x", names[-i], name]) for i, name in enumerate(names)] + [("none", [])]
    write_adjacency(spark.createDataFrame(rows, SCHEMA).repartition(4), str(tmp_path / "lines"), escape=True)
    found = read_adjacency(spark, str(tmp_path / "lines"), escape=True).collect()
    assert len(found) == len(rows)
    assert {r["page"]: (r["outlinks"], r["dangling"]) for r in found} == {page: (links, not links) for page, links in rows}


def test_blanks_and_empty_targets_of_foreign_lines_are_dropped(spark):
    lines = spark.createDataFrame([(" A\t: B ;; \\bC\\b ;\\0; ",), ("D:",), ("no page",)], "line string")
    assert {r["page"]: r["outlinks"] for r in parse_adjacency_lines(lines, escape=True).collect()} == {"A": ["B", " C ", ""], "D": []}
