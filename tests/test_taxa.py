"""Taxon frequencies from compressed checklist files, against a plain count. All checklists are made up."""

import bz2
import random
from collections import Counter

from cairn.operators.taxa import land_checklists
from cairn.plans import survey
from cairn.sources.survey import HEADER_TOKEN, TARGET_FIELD, TAXON_FIELDS, read_survey_text

CELLS = ["0", "0", "0", "3", "X", "?", "", "abc", " 2", "0.0", "-1"]


def header(suffix):
    names = [f"taxon_{i}{suffix}" for i in range(980)]
    names[TARGET_FIELD] = HEADER_TOKEN
    return ",".join(names)


def checklists():
    chosen = random.Random(4)
    lines = [header("b"), header("a"), header("b")]
    for number in range(120):
        cells = [f"S{number}", "L", "1", "2", "2001", chosen.choice(["1", "2", "12", "?", "", "5.5"]), "9", "7"]
        cells += [chosen.choice(CELLS) for _ in range(972)]
        # One taxon is never seen, one never readable.
        cells[20], cells[30] = "0", "abc"
        lines.append(",".join(cells))
    # An exact repeat counts again; short lines lack the later taxa.
    return [*lines, lines[5], ",".join(lines[6].split(",")[:40]), "S,L,1,2,2001,3", "", "no checklist"]


def number(cell):
    try:
        return float({"?": "0", "X": "1"}.get(cell, cell))
    except ValueError:
        return None


def test_frequencies_equal_a_plain_count(spark, tmp_path):
    lines = checklists()
    half = len(lines) // 2
    files = []
    for name, part in (("a", lines[:half]), ("b", lines[half:])):
        files.append(str(tmp_path / f"{name}.txt.bz2"))
        with bz2.open(files[-1], "wt") as out:
            out.write("".join(line + "\n" for line in part))
    readable, present = Counter(), Counter()
    for line in lines:
        cells = line.split(",")
        if len(cells) > 5 and cells[5].isdigit():
            for position in range(19, min(955, len(cells))):
                count = number(cells[position])
                readable[int(cells[5]), position] += count is not None
                present[int(cells[5]), position] += count not in (None, 0)
    want = {key: (f"taxon_{key[1]}a" if key[1] != TARGET_FIELD else HEADER_TOKEN, n, present[key], present[key] / n)
            for key, n in readable.items() if n}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in survey.taxon_month_frequency(spark, files, str(tmp_path / "out")).collect()}
    assert found == want
    assert {found[month, 20][2] for month in (1, 2, 12)} == {0}
    assert not any(position == 30 for _, position in found)


def test_checklists_without_a_month_are_kept_apart(spark, tmp_path):
    lines = checklists()
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    kept, headers, refused = land_checklists(read_survey_text(spark, str(tmp_path / "lines.txt")), str(tmp_path / "landed"))
    assert (kept.count(), headers.count()) == (sum(line.split(",")[5:6] in (["1"], ["2"], ["3"], ["12"]) for line in lines), 3)
    assert {r["reason"] for r in refused.collect()} == {"no month"}
    assert kept.count() + headers.count() + refused.count() == len(lines)


def test_without_headers_taxa_have_no_names(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(",".join(["S", "L", "1", "2", "2001", "7", *["1"] * 974]))
    rows = survey.taxon_month_frequency(spark, [str(tmp_path / "lines.txt")], str(tmp_path / "out")).collect()
    assert sorted(r["position"] for r in rows) == list(TAXON_FIELDS)
    assert {tuple(r)[2:] for r in rows} == {(None, 1, 1, 1.0)}
