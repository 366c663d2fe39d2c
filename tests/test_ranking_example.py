"""Exact ranks of a five-page graph with a repeated link, a self-link, a
link-less page, a page nobody links to and a dead link."""

from fractions import Fraction

import pytest

from cairn.operators import graph as gr
from cairn.operators import ranking as rk
from cairn.sources.exchange import parse_adjacency_lines

LINES = ["A:B;B;C", "B:C;X", "C:A;C;D", "D:", "E:A"]


@pytest.fixture(scope="module")
def example(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    return gr.LinkGraph.from_adjacency(parse_adjacency_lines(lines))


def exact_standard(steps):
    adj = {"A": ["B", "B", "C"], "B": ["C", "X"], "C": ["A", "C", "D"], "D": [], "E": ["A"], "X": []}
    n, d = len(adj), Fraction(85, 100)
    r = {v: Fraction(1, n) for v in adj}
    for _ in range(steps):
        mass = sum(r[v] for v in adj if not adj[v])
        inflow = {v: Fraction(0) for v in adj}
        for u, outs in adj.items():
            for v in outs:
                inflow[v] += r[u] / len(outs)
        r = {v: (1 - d) / n + d * (inflow[v] + mass / n) for v in adj}
    return r


def as_dict(df):
    return {r["node"]: r["rank"] for r in df.collect()}


def test_one_step_matches_worked_example(example):
    ranks = as_dict(rk.StandardModel.from_graph(example).run(steps=1).ranks)
    assert ranks["A"] == pytest.approx(0.2611111111, abs=1e-9)
    assert ranks["X"] == pytest.approx(0.1430555556, abs=1e-9)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize("steps", [1, 2, 10])
def test_standard_equals_exact_fractions(example, steps):
    got = as_dict(rk.StandardModel.from_graph(example).run(steps=steps).ranks)
    want = exact_standard(steps)
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(float(want[v]), abs=1e-12)


def test_standard_ten_steps_values(example):
    got = as_dict(rk.StandardModel.from_graph(example).run(steps=10).ranks)
    assert got["C"] == pytest.approx(0.2748314638, abs=1e-9)
    assert got["E"] == pytest.approx(0.0652013045, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_absorbing_eleven_steps(example):
    got = as_dict(rk.pagerank_absorbing(example))
    expected = {"A": 0.0918695110, "B": 0.0822649470, "C": 0.1276047033, "D": 0.0663695110,
                "E": 0.0300000000, "X": 0.3972798281}
    assert set(got) == set(expected)
    for v, x in expected.items():
        assert got[v] == pytest.approx(x, abs=1e-9)


def test_linked_ten_steps(example):
    got = as_dict(rk.pagerank_linked(example))
    expected = {"A": 0.0946286940, "B": 0.1013190330, "C": 0.1657134238, "D": 0.0946286940,
                "X": 0.0905561272}
    assert set(got) == set(expected)
    for v, x in expected.items():
        assert got[v] == pytest.approx(x, abs=1e-9)


def test_converged_reaches_fixed_point(example):
    state = rk.StandardModel.from_graph(example).run(steps=200, tolerance=1e-10)
    got = as_dict(state.ranks)
    nxt = as_dict(rk.StandardModel.from_graph(example).run(steps=1, start=state.ranks).ranks)
    assert state.iteration < 200
    for v in got:
        assert nxt[v] == pytest.approx(got[v], rel=1e-6)


def test_counts_and_dangling(example):
    counts = gr.graph_counts(example).first().asDict()
    assert counts == {"n_pages": 5, "n_nodes": 6, "n_edges": 9, "n_dangling_pages": 1, "n_dead_links": 1}
    dv = {r["node"]: r["kind"] for r in gr.dangling_vector(example).collect()}
    assert dv == {"D": "page", "X": "dead"}


def test_transition_weights_sum_to_one(example):
    w = {(r["src"], r["dst"]): r["weight"] for r in gr.transition_weights(example.edges).collect()}
    assert w[("A", "B")] == pytest.approx(2 / 3)
    assert w[("C", "C")] == pytest.approx(1 / 3)
    sums = {}
    for (s, _), x in w.items():
        sums[s] = sums.get(s, 0) + x
    assert all(abs(x - 1) < 1e-12 for x in sums.values())


def test_top_k_orders_ties_by_key(spark):
    df = spark.createDataFrame([("b", 0.5), ("a", 0.5), ("c", 0.9), ("d", 0.1)], "node string, rank double")
    rows = [tuple(r) for r in rk.top_k(df, "rank", "node", 3).orderBy("position").collect()]
    assert rows == [(1, "c", 0.9), (2, "a", 0.5), (3, "b", 0.5)]


def test_an_empty_graph_has_no_ranks(spark, example):
    from cairn.operators.sparse import pagerank_cells
    empty = gr.LinkGraph(example.pages.limit(0), example.edges.limit(0))
    cells = spark.createDataFrame([], "row long, col long, value double, tag string")
    for ranks in (rk.StandardModel.from_graph(empty).run(steps=2).ranks, rk.pagerank_absorbing(empty, 2),
                  rk.pagerank_linked(empty, 2), pagerank_cells(cells, 2).ranks, gr.dangling_vector(empty)):
        assert ranks.count() == 0
