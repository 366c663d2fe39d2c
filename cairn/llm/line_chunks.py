"""Removal of repeated multi-line passages, up to their first and last line.

Every two neighbouring lines are looked up in the whole corpus. Where the
same two lines stand together again, the first place stays whole (smallest
document id, then position) and both lines go from the others, unless they are
also the first place of another pair. So every pair that the corpus holds is
still there afterwards. A shared passage of any length is a chain of such
pairs, so it goes up to its ends, whatever stands around it. Pairs are found by their hash and then compared byte by byte.

Defined results: null texts stay null and empty ones empty; single repeated
lines stay; blank lines are no neighbours, those between two removed lines go
with them; pairs that overlap their own first place stay; rows equal in id
and text count as one document and keep the same lines; a null id comes
before all others; an input column named ``line_dedup`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.skew import hot_keys, lookup
from cairn.session import work_dir


def line_pairs(text: Column) -> Column:
    """Array of ``(first, last, pair)``: 0-based numbers of two neighbouring lines, and the lines."""
    numbered = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("no"), line.alias("line")))

    def pairs(lines: Column) -> Column:
        def pair(line: Column, i: Column) -> Column:
            before = F.get(lines, i)
            return F.struct(before.no.alias("first"), line.no.alias("last"),
                            F.concat_ws("\n", before.line, line.line).alias("pair"))
        return F.transform(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), pair)
    return F.transform(F.array(F.filter(numbered, lambda x: x.line.rlike(r"\S"))), pairs)[0]


def remove_repeated_chunks(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with repeated passages cut from ``text``, and a last struct column ``line_dedup``.

    ``line_dedup`` holds ``lines`` (of the input text) and ``removed`` (lines cut).
    """
    if "line_dedup" in df.columns:
        # Left by an earlier run, whose figures this one replaces.
        df = df.drop("line_dedup")
    spark = df.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    names = df.columns
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(key).alias("row_id"),
                     F.xxhash64(F.col(text)).alias("row_mark"))
    old = F.col("row").getField(text)

    def with_documents(places: DataFrame, how: str) -> DataFrame:
        return rows.join(places, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_mark") == F.col("mark")), how)

    # Only hashes are sent for all pairs; texts follow for those that occur again.
    hashes = rows.select(F.col("row_id").alias("id"), F.col("row_mark").alias("mark"),
                         F.posexplode(F.transform(line_pairs(old), lambda p: F.xxhash64(p.pair))).alias("no", "hash"))
    repeated = stored(hashes.groupBy("hash").count().where("count >= 2"), "repeated-hashes")
    numbers = (lookup(hashes, repeated.select("hash"), "hash", hot_keys(repeated, "hash", "count"))
               .groupBy("id", "mark").agg(F.collect_set("no").alias("numbers")))
    found = F.transform(F.array(line_pairs(old)), lambda pairs: F.transform("numbers", lambda i: F.get(pairs, i)))[0]
    candidates = stored(with_documents(numbers, "inner").select("id", "mark", F.explode(found).alias("p"))
                        .groupBy("p.pair", "id", "mark").agg(F.sort_array(F.collect_set(F.struct("p.first", "p.last"))).alias("places")),
                        "repeated-pairs")
    # Grouping and joining on the pair itself compares its bytes.
    first = stored(candidates.groupBy("pair")
                   .agg(F.min("id").alias("first_id"), F.max(F.col("id").isNull()).alias("null_first"), F.count("*").alias("count")),
                   "first-pairs")
    copies = ((F.col("null_first") & F.col("id").isNotNull()) | (~F.col("null_first") & (F.col("id") > F.col("first_id"))))
    later = F.filter("places", lambda p: p.first > F.col("places")[0].last)

    def lines_of(places: Column) -> Column:
        return F.flatten(F.transform(places, lambda p: F.sequence(p.first, p.last)))

    # A first place stays whole, also where one of its lines belongs to a copy of another pair.
    cuts = (lookup(candidates, first.drop("count"), "pair", hot_keys(first, "pair", "count"))
            .select("id", "mark", lines_of(F.when(copies, F.col("places")).otherwise(later)).alias("copied"),
                    F.when(~copies, lines_of(F.slice("places", 1, 1))).alias("held"))
            .groupBy("id", "mark").agg(F.flatten(F.collect_set("copied")).alias("copied"), F.flatten(F.collect_set("held")).alias("held"))
            .select("id", "mark", F.array_except("copied", "held").alias("cut")))

    n_lines = F.size(F.split(F.coalesce(old, F.lit("")), "\n"))
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("cut", F.array().cast("array<int>")))
    lines = F.transform(F.array(F.split(old, "\n")), lambda all_lines: F.transform(left, lambda i: F.get(all_lines, i)))[0]
    new = F.when(F.col("cut").isNull(), old).otherwise(F.array_join(lines, "\n"))
    n_left = F.when(F.col("cut").isNull(), n_lines).otherwise(F.size(left))
    return with_documents(cuts, "left").select(
        *[new.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in names],
        F.struct(n_lines.cast("long").alias("lines"), (n_lines - n_left).cast("long").alias("removed")).alias("line_dedup"))
