"""URL verdicts against plain Python. All addresses are made up for the tests."""

from pyspark.sql import functions as F

from cairn.llm import url_filter
from cairn.llm.url_filter import Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1")]


def judged(spark, urls, listed, rules=RULES):
    # The extra columns have the names of results.
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rows = url_filter.judge(df, spark.createDataFrame([(u,) for u in listed], "url string"), rules).collect()
    assert len(rows) == len(urls)
    return [tuple(r)[1:5] for r in sorted(rows, key=lambda r: r["page_id"])]


def test_rules_fit_hosts_and_subdomains(spark):
    urls = {
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "HTTPS://WWW.Example.ORG/ES/1": ("www.example.org", "/ES/1", "org/", "allow"),
        "http://example.org/en/12?x=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/#://a": ("example.org", "", None, "allow"),
        "x://É.com\n/a b#c?d": ("É.com\n", "/a b", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, list(urls), []) == list(urls.values())


def test_listed_pages_are_found_in_any_spelling(spark):
    listed = ["HTTP://Shop.net:80/a/?b=2&utm_source=x&a=1#top", "https://shop.net/a?a=1&b=2", None, "nothing", "http://example.org/ok"]
    urls = ["https://shop.net./a?a=1&b=2&ref=z", "http://shop.net/a", "http://shop.net/a?a=1&b=3", "http://shop.net/A?a=1&b=2",
            "http://example.org/ok"]
    assert [r[3] for r in judged(spark, urls, listed)] == ["block", "allow", "allow", "allow", "allow"]


def test_verdicts_stay_exact_when_the_filter_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 1)
    listed = [f"http://a.net/{i}" for i in range(0, 3000, 3)]
    # A third of the rows have one URL.
    urls = [f"http://a.net/{i}" for i in range(3000)] + ["http://a.net/3"] * 1500
    want = ["allow" if int(u.rsplit("/", 1)[1]) % 3 else "block" for u in urls]
    assert [r[3] for r in judged(spark, urls, listed, [])] == want


def test_the_filter_misses_nothing_and_ends_most_searches(spark):
    urls = spark.range(20_000).select(F.concat(F.lit("a.net/"), "id").alias("canonical"))
    blocks = 10_000 // url_filter.URLS_PER_BLOCK + 1
    bloom = url_filter.bloom_filter(urls.where("substring(canonical, 7) < 10000"), blocks)
    passed = {r["listed"]: r["n"] for r in url_filter.may_be_listed(urls, bloom, blocks).where("possible")
              .groupBy(F.expr("substring(canonical, 7) < 10000").alias("listed")).agg(F.count("*").alias("n")).collect()}
    assert passed[True] == 10_000
    assert passed.get(False, 0) < 100


def test_empty_tables(spark):
    assert judged(spark, [], ["http://a.net/1"]) == []
