"""Verdicts on URLs from a few host rules and a long list of blocked pages.

Rules decide first; the longest one that fits wins. All other URLs are brought
to a canonical form and looked up in a blocked Bloom filter of the list: each
listed URL sets eight bits inside one block of 512. Every task gets the filter,
whose size has a fixed bound, and most URLs end there. Those that pass may be
listed: an exact join on the canonical URL removes the false positives. A
longer list lets more URLs pass the filter, but never changes a verdict.

The canonical form drops the scheme, the default ports, a ``/`` at the end of
the path, the fragment and tracking parameters, and sorts the other parameters.

Defined results: a null URL, or one without ``://``, has an empty host and
path, fits no rule, is not in the list and so is allowed; such list entries are
ignored; repeated rows are each judged; a very common URL is split over tasks;
an empty list blocks nothing; only the key and the URL are read, so other
columns may have any name.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.skew import hot_keys, lookup
from cairn.session import work_dir

# One 64-byte block holds about 32 URLs, which lets about one in 1,000 others pass.
WORDS, WORD_BITS, URLS_PER_BLOCK = 8, 64, 32
# At most 8 MB of bits, enough for four million URLs at that rate.
MAX_BLOCKS = 1 << 17

# Parameters that name a campaign or a referring page, not the content.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, its ASCII letters in lower case, and the path as written; both empty where there is none."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def canonical(url: Column) -> Column:
    """The form under which equal pages compare equal; null without a host."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    text = F.concat(F.regexp_replace(host, r"\.?(:80|:443)?$", ""), F.regexp_replace(path, "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))
    return F.when(host != "", text)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def _bits(url: Column) -> list[Column]:
    """One set bit for each word of the URL's block."""
    digest = F.xxhash64(url, F.lit("bits"))
    places = (F.shiftrightunsigned(digest, 6 * i).bitwiseAND(WORD_BITS - 1).cast("int") for i in range(WORDS))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(urls: DataFrame, blocks: int) -> DataFrame:
    """``(block, word_0 … word_7)`` for the blocks that ``urls(canonical)`` touch."""
    words = [F.bit_or(bit).alias(f"word_{i}") for i, bit in enumerate(_bits(F.col("canonical")))]
    return urls.groupBy(_block(F.col("canonical"), blocks).alias("block")).agg(*words)


def may_be_listed(rows: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """``rows`` with a boolean ``possible``: false only where ``canonical`` is surely not listed."""
    held = [F.col(f"word_{i}").bitwiseAND(bit) == bit for i, bit in enumerate(_bits(F.col("canonical")))]
    possible = held[0]
    for one in held[1:]:
        possible = possible & one
    # The filter has MAX_BLOCKS rows at most.
    return (rows.withColumn("block", _block(F.col("canonical"), blocks)).join(F.broadcast(bloom), "block", "left")
            .select(*rows.columns, F.coalesce(possible, F.lit(False)).alias("possible")))


def judge(df: DataFrame, listed: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict, listed)`` for every row of ``df``.

    ``listed`` has a column ``url`` of pages to block, in any spelling. The
    column ``listed`` is null where a rule has decided.
    """
    spark = df.sparkSession
    path = work_dir(spark, "url-filter")
    (listed.select(canonical(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
     .write.parquet(f"{path}/listed"))
    blocked = spark.read.parquet(f"{path}/listed")
    blocks = min(blocked.count() // URLS_PER_BLOCK + 1, MAX_BLOCKS)

    host, page = host_and_path(F.col("url"))
    rows = (df.select(F.col(key).alias("key"), F.col(url).alias("url"))
            .select("key", "url", host.alias("host"), page.alias("path"))
            .select("key", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("found"),
                    canonical(F.col("url")).alias("canonical"))
            .select("key", "host", "path", "found.rule", "found.verdict",
                    F.when(F.col("found").isNull(), F.col("canonical")).alias("canonical")))
    may_be_listed(rows, bloom_filter(blocked, blocks), blocks).write.partitionBy("possible").parquet(f"{path}/rows")
    rows = spark.read.schema(rows.schema.add("possible", "boolean")).parquet(f"{path}/rows")

    passed = rows.where("possible").drop("possible")
    # Each URL that passed is compared with the list once, however many rows have it.
    urls = passed.groupBy("canonical").count().join(blocked.withColumn("listed", F.lit(True)), "canonical", "left")
    answers = urls.select("canonical", F.coalesce("listed", F.lit(False)).alias("listed"))
    checked = lookup(passed, answers, "canonical", hot_keys(urls, "canonical", "count"))
    rest = rows.where("not possible").drop("possible").withColumn("listed", F.when(F.col("rule").isNull(), F.lit(False)))
    verdict = F.coalesce("verdict", F.when(F.col("listed"), F.lit("block")).otherwise("allow"))
    return checked.unionByName(rest).select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "listed")
