"""Id-keyed matrices: index laws, both products, and agreement with name-keyed ranking."""

import pytest
from pyspark.sql import functions as F

from cairn.operators import graph as gr
from cairn.operators import ranking as rk
from cairn.operators import sparse as sp
from cairn.plans.matrices import cells_from_graph
from cairn.sources.exchange import parse_adjacency_lines, read_matrix_cells, write_matrix_cells

LINES = ["A:B;B;C", "B:C;X", "C:A;C;D", "D:", "E:A"]


@pytest.fixture(scope="module")
def example(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    return gr.LinkGraph.from_adjacency(parse_adjacency_lines(lines))


def test_node_index_is_dense_and_one_to_one(spark):
    names = spark.createDataFrame([(f"n{i % 997}",) for i in range(5000)], "node string")
    idx = sp.node_index(names, buckets=16).collect()
    ids = sorted(r["id"] for r in idx)
    assert ids == list(range(997))
    assert len({r["node"] for r in idx}) == 997


def test_fixture_products_agree(spark):
    cells = spark.createDataFrame(
        [(0, 1, 0.5, "M"), (0, 1, 0.5, "M"), (1, 0, 1.0, "M"), (0, 0, 0.25, "R"), (1, 0, 0.75, "R")],
        "row long, col long, value double, tag string")
    want = {0: 0.75, 1: 0.25}
    got = {r["id"]: r["value"] for r in sp.matvec(sp.matrix(cells), sp.vector(cells)).collect()}
    assert got == pytest.approx(want)
    assert sp.dangling_product(sp.dangling_weights(cells), sp.vector(cells)).first()["value"] == 0.0


def test_matrix_ranking_equals_name_ranking(spark, example, tmp_path):
    names = gr.node_universe(example)
    index = sp.node_index(names).cache()
    write_matrix_cells(cells_from_graph(example, index), str(tmp_path / "cells"))
    cells = read_matrix_cells(spark, str(tmp_path / "cells"))
    assert read_matrix_cells(spark, str(tmp_path / "cells"), tag="D").count() == 2
    by_id = sp.pagerank_cells(cells).ranks.select(F.col("node").alias("id"), "rank")
    decoded = {r["node"]: r["rank"] for r in sp.decode_ids(by_id, index).collect()}
    named = {r["node"]: r["rank"] for r in rk.StandardModel.from_graph(example).run(steps=10).ranks.collect()}
    assert decoded.keys() == named.keys()
    for k in named:
        assert decoded[k] == pytest.approx(named[k], abs=1e-12)


def test_encode_edges_keeps_every_edge(spark, example):
    index = sp.node_index(gr.node_universe(example))
    enc = sp.encode_edges(example.edges, index).collect()
    assert len(enc) == 9
    ids = {}
    for r in enc:
        assert ids.setdefault(r["src"], r["src_id"]) == r["src_id"]
        assert ids.setdefault(r["dst"], r["dst_id"]) == r["dst_id"]
    assert len(set(ids.values())) == len(ids)


def test_replicated_product_equals_the_repartitioned_one(spark):
    # Column 7 holds a third of the cells; some ids have no vector entry, and whole blocks are missing.
    m = spark.range(900).selectExpr("id % 50 as row", "case when id % 3 = 0 then 7 else (id * 37) % 400 end as col", "id / 7.0 as value")
    v = spark.range(0, 400, 3).where("id < 100 or id > 200").selectExpr("id + 1 as id", "1.0D / (id + 1) as value")
    want = {r["id"]: r["value"] for r in sp.matvec(m, v).collect()}
    for size, min_rows in ((1, 10), (16, 20), (1000, 100)):
        assert {r["id"]: r["value"] for r in sp.matvec_replicated(m, v, size, min_rows).collect()} == pytest.approx(want)
    blocks = {r["block"]: r["values"] for r in sp.vector_blocks(v, 16).collect()}
    assert set(map(len, blocks.values())) == {16}
    assert (blocks[0][0], blocks[0][1], blocks[0][4]) == (None, 1.0, 0.25)
    assert sp.matvec_replicated(m, v.limit(0)).count() == 0


def test_a_numbered_graph_has_the_same_ranks(spark, example, tmp_path):
    graph, index = sp.numbered(example, str(tmp_path / "numbered"))
    assert dict(graph.edges.dtypes)["src"] == dict(graph.edges.dtypes)["dst"] == dict(graph.pages.dtypes)["page"] == "bigint"
    names = {r["id"]: r["node"] for r in index.collect()}
    model = rk.StandardModel.from_graph(graph)
    # So few links are one task's work, whatever the session's number of shuffle partitions.
    assert model.weights.rows.rdd.getNumPartitions() == 1
    ranks = {names[r["node"]]: r["rank"] for r in model.run(steps=3).ranks.collect()}
    assert ranks == pytest.approx({r["node"]: r["rank"] for r in rk.StandardModel.from_graph(example).run(steps=3).ranks.collect()})
