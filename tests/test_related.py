"""Related pages against a comparison of all pairs. The small graphs are made up for the tests."""

import random

import pytest

from cairn.operators.graph import LinkGraph
from cairn.operators.related import _best_pairs, _numbered, linked_articles, related_pages
from cairn.plans.links import load_graph


def all_pairs(pages, edges, k=10):
    linked = {}
    for src, dst in edges:
        if dst in pages:
            linked.setdefault(dst, set()).add(src)
    rows = set()
    for a in linked:
        scores = [(-len(linked[a] & linked[b]) / len(linked[a] | linked[b]), b, len(linked[a] & linked[b]))
                  for b in linked if a != b and linked[a] & linked[b]]
        rows |= {(a, i + 1, b, n, -score) for i, (score, b, n) in enumerate(sorted(scores)[:k])}
    return rows


def graph(spark, links):
    return LinkGraph.from_adjacency(spark.createDataFrame(list(links.items()), "page string, outlinks array<string>"))


@pytest.mark.parametrize("hubs", [0, 2, 63])
def test_lists_equal_all_pairs(spark, tmp_path, hubs):
    chosen = random.Random(3)
    names = [f"p{i:02}" for i in range(60)]
    links = {name: chosen.sample(names, chosen.choice([0, 1, 2, 5])) * 2 + ["dead"] for name in names}
    # Two pages link to nearly everything, so many articles share nothing else.
    links["p00"], links["p01"] = names[5:], names[:50]
    found = related_pages(graph(spark, links), str(tmp_path / "related"), hubs=hubs, min_rows=8).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == all_pairs(links, [(s, d) for s, ds in links.items() for d in ds])


def test_pages_with_most_links_form_no_pairs(spark):
    links, articles = linked_articles(graph(spark, {"a": ["a", "b", "c", "c", "x"], "b": ["a", "b"], "c": ["b"]}), hubs=1)
    assert {tuple(r) for r in links.collect()} == {("a", "a", 1), ("a", "b", 1), ("a", "c", 1), ("b", "a", None), ("b", "b", None), ("c", "b", None)}
    assert {tuple(r) for r in articles.collect()} == {("a", 2, 1), ("b", 3, 1), ("c", 1, 1)}


def test_articles_with_many_pairs_are_split(spark, tmp_path):
    chosen = random.Random(5)
    names = [f"p{i:02}" for i in range(40)]
    # Every page links to p07, which therefore has pairs with all others.
    links = {name: ["p07", *chosen.sample(names, 8)] for name in names}
    found = related_pages(graph(spark, links), str(tmp_path / "related"), hubs=0, task_pairs=64).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == all_pairs(links, [(s, d) for s, ds in links.items() for d in ds])


def test_pairs_are_counted_and_ranked_without_an_exchange(spark, tmp_path):
    links, articles = linked_articles(graph(spark, {"a": ["a", "b", "c"], "b": ["a", "b"], "c": ["b"]}), hubs=0)
    best = _best_pairs(links, _numbered(articles, str(tmp_path / "articles")), 10, 8, 64)
    plan = best._jdf.queryExecution().executedPlan().toString()
    # Parents stand above their children, so these steps follow the forming of pairs.
    after, made, _ = plan.partition("Generate inline")
    assert made and "HashAggregate" in after and "Window" in after and "Exchange" not in after


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_of_a_dump_equal_all_pairs(spark, data_root, tmp_path, folder):
    g = load_graph(spark, f"{data_root}/{folder}")
    pages, edges = {r[0] for r in g.pages.collect()}, [(r["src"], r["dst"]) for r in g.edges.collect()]
    assert {tuple(r) for r in related_pages(g, str(tmp_path / "related")).collect()} == all_pairs(pages, edges)
