"""Whole jobs over a few made-up rows, with answers worked out by hand."""

import bz2
import datetime

import pytest

from cairn.operators import reports, stations, text
from cairn.plans import links, matrices, ranking
from cairn.sources.dump import read_dump_text

PAGE = '{}:<html><div id="bodyContent">{}</div></html>'
# A links to B twice and to a page that isn't there; C links to A; nothing links to C.
DUMP = [PAGE.format("A", '<a href="../B.html"/><a href="../B.html"/><a href="../X.html"/>'),
        PAGE.format("B", ""), PAGE.format("C", '<a href="../A.html"/>'), "no record"]


@pytest.fixture(scope="module")
def dump_dir(spark, tmp_path_factory):
    """A data folder whose dump was delivered as compressed text."""
    folder = tmp_path_factory.mktemp("dump")
    with bz2.open(folder / "dump.txt.bz2", "wt") as out:
        out.write("\n".join(DUMP) + "\n")
    dump = read_dump_text(spark, str(folder / "dump.txt.bz2"))
    assert [r["line"] for r in dump.orderBy("line_no").collect()] == DUMP
    dump.write.parquet(str(folder / "page_dump.parquet"))
    return str(folder)


def test_links_and_ranks_of_three_pages(spark, dump_dir):
    assert [r["node"] for r in links.dead_links(spark, dump_dir).collect()] == ["X"]
    # B and X are dangling and hold half of the start ranks; each of four nodes gets an equal share of it.
    assert tuple(ranking.dangling_mass(spark, dump_dir).first()) == (0.5, 0.125)
    inflow = {r["node"]: r["inflow"] for r in ranking.rank_inflow(spark, dump_dir).collect()}
    assert inflow == pytest.approx({"A": 1 / 4, "B": 1 / 6, "X": 1 / 12})
    stored = {r["node"]: r["rank"] for r in ranking.rank_from_stored_links(spark, dump_dir).collect()}
    assert stored == pytest.approx({r["node"]: r["rank"] for r in ranking.pagerank_standard(spark, dump_dir).collect()})


def test_a_dump_without_pages_gives_no_ranks(spark, tmp_path):
    spark.createDataFrame([(1, "no record")], "line_no long, line string").write.parquet(str(tmp_path / "page_dump.parquet"))
    assert matrices.top_pages(spark, str(tmp_path)).count() == 0


def test_temperature_readings_and_means(spark):
    rows = [("S1", "20000101", "TMAX", 10), ("S1", "20000102", "TMAX", 25), ("S1", "20000230", "TMIN", 4),
            ("S1", "20000103", "TMAX", None), ("S1", "20000103", "PRCP", 7), ("S2", "20000101", "TMIN", 1)]
    raw = spark.createDataFrame(rows, "station_id string, obs_date string, element string, value int")
    assert {tuple(r) for r in stations.select_measures(raw).collect()} == {
        ("S1", datetime.date(2000, 1, 1), "TMAX", 10.0), ("S1", datetime.date(2000, 1, 2), "TMAX", 25.0),
        ("S1", None, "TMIN", 4.0), ("S2", datetime.date(2000, 1, 1), "TMIN", 1.0)}
    assert [tuple(r) for r in stations.station_mean(raw).collect()] == [("S1", 17.5)]


def test_words_are_split_at_ascii_white_space_only(spark):
    docs = spark.createDataFrame([(" The cat, the cat\t",), ("the\r\n\x0bcat,\fcat",), (None,), ("",)], "text string")
    assert {r["word"]: r["n"] for r in text.word_count(docs).collect()} == {
        "The": 1, "cat,": 2, "the cat": 1, "the": 1, "cat": 1}


def test_rank_report_layouts(spark):
    ranks = spark.createDataFrame([("A (b)", 0.25), ("C", 1e-5)], "node string, rank double")
    assert [r[0] for r in reports.tab_lines(ranks, "node", "rank").collect()] == ["A (b)\t0.25", "C\t1.0E-5"]
    assert [r[0] for r in reports.tuple_lines(ranks, "node", "rank").collect()] == ["(A (b),0.25)", "(C,1.0E-5)"]
