"""Link extraction: literal cases and a brute-force cross-check on the dump."""

import os
import re
from urllib.parse import unquote_plus

import pandas as pd
import pyarrow as pa
import pytest

from cairn.operators import graph as gr
from cairn.operators import links
from cairn.sources.dump import read_dump_table, split_records

PAGE = '<html><div id="bodyContent">{}</div><a href="../x/Outside.html"/></html>'


def run_chain(spark, lines):
    dump = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    parsed = links.extract_links(links.filter_pages(split_records(dump)))
    return parsed, links.normalize_links(parsed)


def targets(spark, body):
    _, edges = run_chain(spark, ["A:" + PAGE.format(body)])
    return [r["dst"] for r in edges.orderBy("pos").collect()]


def test_nested_and_repeated_links(spark):
    body = '<div><a href="../x/B.html"/></div><a href="../x/B.html"/><a name="no-href">x</a>'
    assert targets(spark, body) == ["B", "B"]


def test_decoding_and_commas(spark):
    body = ('<a href="../x/Caf%C3%A9.html"/><a href="../x/100%.html"/><a href="../x/a+b.html"/>'
            '<a href="../x/Paris,_Texas.html"/><a href="../x/A&amp;B.html"/>')
    assert targets(spark, body) == ["Café", "100%", "a b", "Paris_Texas", "A&amp;B"]


def test_non_article_links_are_ignored(spark):
    body = ('<a href="http://example.com/B.html"/><a href="../x/User~B.html"/>'
            '<a href="../x/B.html#top"/><a href="../x/C.html"/>')
    assert targets(spark, body) == ["C"]


def test_case_insensitive_tags_and_container(spark):
    _, edges = run_chain(spark, ['A:<html><DIV id="BodyContent"><A href="../x/B.html">b</A></DIV></html>'])
    assert [r["dst"] for r in edges.collect()] == ["B"]


def test_dropped_records(spark):
    lines = [
        "Talk~A:" + PAGE.format('<a href="../x/B.html"/>'),   # name with a tilde
        "Bad:<html><div id=\"bodyContent\"><p>unclosed</div></html>",  # not well-formed
        "no colon here",
        "Plain:<html><body>no container</body></html>",        # kept, dangling
    ]
    parsed, edges = run_chain(spark, lines)
    assert sorted(r["page"] for r in parsed.collect()) == ["Plain"]
    assert edges.count() == 0
    adj = gr.adjacency(gr.LinkGraph.from_links(parsed)).collect()
    assert [(r["page"], list(r["outlinks"]), r["dangling"]) for r in adj] == [("Plain", [], True)]


def test_pages_sharing_a_name_merge_in_record_order(spark):
    lines = ["A:" + PAGE.format('<a href="../x/C.html"/>'), "A:" + PAGE.format('<a href="../x/B.html"/>')]
    parsed, _ = run_chain(spark, lines)
    adj = gr.adjacency(gr.LinkGraph.from_links(parsed)).collect()
    assert [(r["page"], list(r["outlinks"])) for r in adj] == [("A", ["C", "B"])]


# --- brute force -------------------------------------------------------------

def java_url_decode(s):
    """Decoding that fails on a malformed escape, as the JVM's decoder does."""
    if re.search(r"%(?![0-9A-Fa-f]{2})", s):
        return None
    return unquote_plus(s, encoding="utf-8", errors="replace")


def brute_force_edges(pdf):
    rows = []
    for line_no, line in zip(pdf["line_no"], pdf["line"]):
        if ":" not in line:
            continue
        page, html = line.split(":", 1)
        if page == "" or "~" in page:
            continue
        ok, _, hrefs = links.parse_body_links(html)
        if not ok:
            continue
        for pos, h in enumerate(hrefs):
            d = java_url_decode(h)
            d = h if d is None else d
            m = re.fullmatch(r"\..*/([^~]+)\.html", d)
            if m and "\n" not in d:
                rows.append((line_no, pos, page.replace(",", ""), m.group(1).replace(",", "")))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edges_match_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder, "page_dump.parquet")
    pdf = pd.read_parquet(path)
    want = brute_force_edges(pdf)
    dump = read_dump_table(spark, path)
    parsed = links.extract_links(links.filter_pages(split_records(dump)))
    got = sorted(tuple(r) for r in links.normalize_links(parsed).collect())
    assert got == want


def test_only_whole_links_with_a_name_are_kept(spark):
    hrefs = ["../x/A.html", "../x/B.html%0A", "../x/.html", "../x/C~D.html", "/x/E.html", "../x/F.html"]
    pages = spark.createDataFrame([(0, "P", hrefs)], "line_no long, page string, hrefs array<string>")
    assert [r["dst"] for r in links.normalize_links(pages).orderBy("pos").collect()] == ["A", "F"]


def test_parsing_passes_on_a_few_pages_at_a_time():
    # Made-up pages with one link each; all of them arrive in one batch.
    n = 3 * links.PARSED_AT_ONCE + 1
    html = [f'<div id="bodyContent"><a href="../x/P{i}.html"/></div>' for i in range(n - 1)] + ["<p>"]
    batch = pa.RecordBatch.from_pydict({"line_no": list(range(n)), "page": [f"n{i}" for i in range(n)], "html": html})
    parts = list(links._parse_batches(iter([batch])))
    assert max(part.num_rows for part in parts) <= links.PARSED_AT_ONCE
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["hrefs"] for row in rows] == [[f"../x/P{i}.html"] for i in range(n - 1)] + [[]]
    assert [row["well_formed"] for row in rows] == [True] * (n - 1) + [False]
