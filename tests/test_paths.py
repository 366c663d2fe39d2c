"""Click depths against a plain search. All graphs are made up for the tests but one."""

from collections import deque

import pytest

from cairn.operators.graph import LinkGraph
from cairn.operators.paths import click_depth, most_linked_page
from cairn.plans.links import load_graph


def graph(spark, links):
    return LinkGraph.from_adjacency(spark.createDataFrame(list(links.items()), "page string, outlinks array<string>"))


def plain_depths(pages, edges, start):
    out = {}
    for src, dst in edges:
        out.setdefault(src, []).append(dst)
    depth, waiting = {start: 0}, deque([start])
    while waiting:
        node = waiting.popleft()
        for dst in out.get(node, []):
            if dst not in depth:
                depth[dst] = depth[node] + 1
                waiting.append(dst)
    return {node: depth.get(node) for node in set(pages) | {dst for _, dst in edges}}


def test_depths_by_hand(spark, tmp_path):
    # B and C tie for most links; dead links count as nodes, not as starts.
    g = graph(spark, {"A": ["C", "dead", "dead", "dead", "dead"], "B": ["B", "D", "D"], "C": ["B", "C"], "D": ["E", "B"], "E": ["C", "end"], "F": ["A", "C"], "": []})
    assert most_linked_page(g) == "C"
    found = {r["node"]: r["clicks"] for r in click_depth(g, str(tmp_path / "a")).collect()}
    assert found == {"C": 0, "B": 1, "D": 2, "E": 3, "end": 4, "A": None, "F": None, "dead": None, "": None}


def test_a_long_chain_ends(spark, tmp_path):
    g = graph(spark, {f"{i:03}": [f"{i + 1:03}", f"{i // 2:03}"] for i in range(25)})
    found = {r["node"]: r["clicks"] for r in click_depth(g, str(tmp_path / "chain"), start="000").collect()}
    assert found == {f"{i:03}": i for i in range(26)}


def test_a_graph_without_pages_has_no_depths(spark, tmp_path):
    g = graph(spark, {"A": []})
    assert click_depth(LinkGraph(g.pages.limit(0), g.edges), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("min_rows", [20, 1_000_000])
def test_depths_equal_a_plain_search(spark, sf_small, tmp_path, min_rows):
    g = load_graph(spark, sf_small)
    pages, edges = [r[0] for r in g.pages.collect()], [(r["src"], r["dst"]) for r in g.edges.collect()]
    found = {r["node"]: r["clicks"] for r in click_depth(g, str(tmp_path / "depth"), min_rows=min_rows).collect()}
    assert found == plain_depths(pages, edges, most_linked_page(g))
    assert max(filter(None, found.values())) > 1
