from collections import Counter

from pyspark.sql import functions as F

from cairn.operators import graph as gr
from cairn.operators import skew
from cairn.operators import sparse as sp


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_lookup_with_hot_keys_equals_plain_join(spark):
    # One key holds most rows; others repeat, are missing from the table, or are null.
    big = [("hub", i) for i in range(40)] + [("a", 1), ("a", 1), ("b", 2), ("gone", 3), (None, 4)]
    df = spark.createDataFrame(big, "k string, v int")
    table = spark.createDataFrame([("hub", 10), ("a", 11), ("b", 12), ("unused", 13)], "k string, id int")
    counts = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.hot_keys(counts, "k", "n", min_rows=5)
    # 40 rows over salts of at most 5 rows each.
    assert [(r["k"], r["salts"]) for r in hot.collect()] == [("hub", 8)]
    want = _rows(df.join(table, "k"), ["k", "v", "id"])
    got = _rows(skew.lookup(df, table, "k", hot), ["k", "v", "id"])
    assert got == want
    assert sum(want.values()) == 43


def test_lookup_when_every_key_is_hot(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "k string, v int")
    table = spark.createDataFrame([("x", 7), ("y", 8)], "k string, id int")
    hot = skew.hot_keys(df.groupBy("k").count(), "k", "count", min_rows=1)
    assert _rows(skew.lookup(df, table, "k", hot), ["k", "v", "id"]) == Counter(
        {("x", 1, 7): 1, ("x", 2, 7): 1, ("y", 3, 8): 1})


def test_encoding_is_the_same_whichever_path_a_key_takes(spark):
    # Made-up star graph: every page links to the hub, some twice.
    edges = [(0, i, f"p{i}", "hub") for i in range(30)] + [(0, 99, "p1", "hub"), (0, 98, "hub", "p2")]
    g = gr.LinkGraph(
        spark.createDataFrame([("hub",)] + [(f"p{i}",) for i in range(30)], "page string"),
        spark.createDataFrame(edges, "line_no long, pos int, src string, dst string"),
    )
    index = sp.node_index(gr.node_universe(g)).cache()
    cols = ["src", "dst", "src_id", "dst_id"]
    plain = _rows(sp.encode_edges(g.edges, index), cols)
    split = _rows(sp.encode_edges(g.edges, index, min_rows=3), cols)
    assert split == plain
    assert sum(plain.values()) == 32
    wcols = ["src", "dst", "weight"]
    assert _rows(gr.transition_weights(g.edges, min_rows=1), wcols) == _rows(gr.transition_weights(g.edges), wcols)


def test_node_table_counts_in_degree(spark):
    g = gr.LinkGraph(
        spark.createDataFrame([("A",), ("B",)], "page string"),
        spark.createDataFrame([(0, 0, "A", "B"), (0, 1, "A", "B"), (1, 0, "B", "X")],
                              "line_no long, pos int, src string, dst string"),
    )
    got = {r["node"]: (r["is_page"], r["out_degree"], r["in_degree"]) for r in gr.node_table(g).collect()}
    assert got == {"A": (True, 2, 0), "B": (True, 1, 2), "X": (False, 0, 1)}


def test_kept_rows_look_up_like_a_join_with_and_without_hot_keys(spark):
    rows = spark.createDataFrame([("hub", i) for i in range(40)] + [("a", 1), ("b", 2), (None, 3)], "k string, v int")
    tables = [spark.createDataFrame([("hub", x), ("a", x + 1), ("c", 0)], "k string, id int") for x in (5, 6)]
    for min_rows in (3, 1000):
        kept = skew.KeptRows(rows, "k", skew.hot_keys(rows.groupBy("k").count(), "k", "count", min_rows))
        for table in tables:
            assert _rows(kept.lookup(table), ["k", "v", "id"]) == _rows(rows.join(table, "k"), ["k", "v", "id"])
        if min_rows == 3:
            parts = kept.rows.where("k = 'hub'").groupBy("_lookup_salt").count().collect()
            assert len(parts) > 10
        kept.unpersist()


def test_kept_rows_lie_in_the_given_number_of_partitions(spark):
    rows = spark.range(100).selectExpr("id % 7 AS k", "id")
    kept = skew.KeptRows(rows, "k", skew.hot_keys(rows.groupBy("k").count(), "k", "count"), partitions=2)
    assert kept.rows.rdd.getNumPartitions() == 2
    assert kept.lookup(spark.range(7).withColumnRenamed("id", "k")).count() == 100
