"""Links of ill-formed pages and the addresses they lead to. The markup is made up for the tests."""

import os
from html.parser import HTMLParser

import pytest

from cairn.operators.html_links import link_addresses, page_links, resolve

# Each page and the addresses of its links; those called q are never links.
PAGES = {
    # names in any case, values in any quotes or none, elements left open
    "<A HREF='x y'>t</a><p><a\nhref\n=\n\"r\"\n><b><a/href=s/>": ["x y", "r", "s/"],
    "<a href><a href=><a href=''><a name=1><a =1 href=r>": ["", "", "", "r"],
    '<a href="a"href="b"><a x="1"href=b><abbr href=q></a href=q>': ["a", "b"],
    "<div title='<a href=q>'><a href=r>3<4< a href=q><": ["r"],
    # comments, also empty, badly closed and unclosed ones
    "<!-- <a href=q> --><a href=r><!--><a href=s><!---><a href=t><!-- --!><a href=u><!-- > <a href=q>": ["r", "s", "t", "u"],
    '<!DOCTYPE html "><a href=r><?php <a href=q><! <a href=q></ <a href=q></><a href=s>': ["r", "s"],
    # scripts, styles and titles are text
    "<script>'<a href=q>'</scripts></script ><a href=r>": ["r"],
    "<script><!-- <script> </script> <a href=q> --></script><a href=r>": ["r"],
    "<script><!-- </script><a href=r>": ["r"],
    "<Title><a href=q></TITLE><style></p><a href=q></style><a href=r><textarea><a href=q>": ["r"],
    "<noscript><a href=r></noscript><plaintext><a href=q>": ["r"],
    # the page's end cuts a tag off
    '<a href=r><a href="q': ["r"],
    "<a href=r><a href=q": ["r"],
    "<a href=r><a href='q' ": ["r"],
    # character references, and white space at the ends
    '<a href="?a=1&amp;b=2&copy=3&lt;&notit;&copy;&#38;&#x26;&#128;&#0;&#x110000;&amp">': ["?a=1&b=2&copy=3<&notit;©&&€��&"],
    '<a href="&nbsp;&#32;\r\n r&#10;\t">': ["  \n r"],
    "": [],
}

# The examples of RFC 3986, section 5.4, without fragments.
BASE = "http://a/b/c/d;p?q"
ADDRESSES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g",
    ";x": "http://a/b/c/;x", "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/",
    "../g": "http://a/b/g", "../..": "http://a/", "../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g", "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x", "http:g": "http:g",
}


@pytest.mark.parametrize("page", PAGES)
def test_links_are_found_as_browsers_find_them(page):
    assert list(link_addresses(page)) == PAGES[page]


def test_addresses_resolve_by_the_standard():
    assert {href: resolve(href, BASE) for href in ADDRESSES} == ADDRESSES
    assert resolve("x", "http://a?q#f") == "http://a/x"
    assert resolve("?", "http://A/%7e b") == "http://A/%7e b?"
    assert (resolve("x", None), resolve("1:x", None), resolve("MAILTO:x#f", None)) == (None, None, "MAILTO:x")


def test_every_page_gives_its_links_in_order(spark):
    rows = [(i, "http://a/b/", page, "x") for i, page in enumerate(PAGES)]
    rows += [(100, None, "<a href=x><a href=http://b/c#d>", "x"), (101, "http://a/", None, "x"), (102, "http://a/", "<a href=/x>" * 45_000, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, target string")
    found = {}
    for r in page_links(df.repartition(3)).orderBy("page_id", "pos").collect():
        found.setdefault(r["page_id"], []).append((r["pos"], r["href"], r["target"]))
    for i, hrefs in enumerate(PAGES.values()):
        assert found.get(i, []) == [(pos, href, resolve(href, "http://a/b/")) for pos, href in enumerate(hrefs)]
    assert found[100] == [(0, "x", None), (1, "http://b/c#d", "http://b/c")]
    assert 101 not in found
    assert found[102] == [(pos, "/x", "http://a/x") for pos in range(45_000)]


class _Links(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        self.hrefs += [(value or "").strip() for name, value in attrs if name == "href"][:1] if tag == "a" else []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_equal_those_of_another_parser(spark, data_root, folder):
    pages = spark.read.parquet(os.path.join(data_root, folder, "pages.parquet"))
    want = []
    for row in pages.where("html is not null").collect():
        parser = _Links()
        parser.feed(row["html"])
        want += [(row["page_id"], pos, href) for pos, href in enumerate(parser.hrefs)]
    found = [tuple(r) for r in page_links(pages).select("page_id", "pos", "href").collect()]
    assert len(found) > 100
    assert sorted(found) == sorted(want)
