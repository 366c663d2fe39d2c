"""Streamed adjacency table: compaction keeps every page's links whole and in order."""

import os

from cairn.operators import graph as gr
from cairn.operators import links
from cairn.sources.dump import split_records
from cairn.streaming import adjacency

PAGE = '<html><div id="bodyContent">{}</div></html>'


def _link(name):
    return f'<a href="../x/{name}.html"/>'


def _record(name, *targets):
    return f"{name}:" + PAGE.format("".join(_link(t) for t in targets))


# Made-up dump records in arrival order; "A" comes back in a later delivery.
DELIVERIES = [
    [_record("A", "B", "B", "C"), _record("B", "C")],
    [_record("C", "A", "D"), _record("D")],
    [_record("A", "E"), _record("E", "A"), "junk without a colon"],
]


def _land(spark, folder, start, lines):
    rows = [(start + i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_no long, line string").coalesce(1).write.mode("append").parquet(folder)
    return start + len(lines)


def _as_map(df):
    return {r["page"]: (list(r["outlinks"]), r["dangling"]) for r in df.collect()}


def _batch(spark, lines):
    dump = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    return _as_map(gr.adjacency(gr.LinkGraph.from_links(links.extract_links(links.filter_pages(split_records(dump))))))


def test_compaction_between_deliveries(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    line_no = 0
    seen = []
    for i, lines in enumerate(DELIVERIES):
        line_no = _land(spark, landing, line_no, lines)
        seen += lines
        adjacency.start_adjacency_stream(spark, landing, table, ckpt).awaitTermination()
        # Before compacting, the read merges the snapshot with the newer fragments.
        assert _as_map(adjacency.read_adjacency_table(spark, table)) == _batch(spark, seen)
        if i < len(DELIVERIES) - 1:
            adjacency.compact_adjacency(spark, table)
            assert _as_map(adjacency.read_adjacency_table(spark, table)) == _batch(spark, seen)
    final = _as_map(adjacency.read_adjacency_table(spark, table))
    assert final["A"] == (["B", "B", "C", "E"], False)
    assert final["D"] == ([], True)


def test_compaction_of_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "table")
    assert adjacency.compact_adjacency(spark, table) is None
    assert adjacency.read_adjacency_table(spark, table).count() == 0


def test_compaction_is_idempotent(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, landing, 0, DELIVERIES[0])
    adjacency.start_adjacency_stream(spark, landing, table, ckpt).awaitTermination()
    first = adjacency.compact_adjacency(spark, table)
    assert adjacency.compact_adjacency(spark, table) == first
    assert os.path.isdir(f"{table}/_snapshots/through={first}")
    assert _as_map(adjacency.read_adjacency_table(spark, table)) == _batch(spark, DELIVERIES[0])
