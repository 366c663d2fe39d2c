"""Exchange formats between jobs: adjacency text, matrix cells and ensembles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.text import read_lines, write_lines

# ---------------------------------------------------------------- adjacency


# What names can't hold in a line, and how it is written. The escape sign comes
# first when writing and last when reading, so that no code is read twice.
_ESCAPES = {"\\": r"\e", "\n": r"\n", "\r": r"\r"}
_PAGE_END, _SEPARATOR, _EMPTY = r"\c", r"\s", r"\0"
_EDGE_BLANKS = {" ": r"\b", "\t": r"\t"}


def _escaped(name: Column, reserved: Mapping[str, str]) -> Column:
    for text, code in {**_ESCAPES, **reserved}.items():
        name = F.replace(name, F.lit(text), F.lit(code))
    for blank, code in _EDGE_BLANKS.items():
        name = F.when(name.startswith(blank), F.concat(F.lit(code), F.substring(name, 2, 2**31 - 1))).otherwise(name)
        name = F.when(name.endswith(blank), F.concat(F.left(name, F.length(name) - 1), F.lit(code))).otherwise(name)
    return F.when(name == "", F.lit(_EMPTY)).otherwise(name)


def _unescaped(name: Column, reserved: Mapping[str, str]) -> Column:
    codes = {_EMPTY: "", **{code: text for text, code in {**_EDGE_BLANKS, **reserved}.items()},
             **{code: text for text, code in reversed(_ESCAPES.items())}}
    # Most names hold no escape sign.
    plain = name
    for code, text in codes.items():
        name = F.replace(name, F.lit(code), F.lit(text))
    return F.when(plain.contains("\\"), name).otherwise(plain)


def adjacency_lines(adjacency: DataFrame, sep: str = ";", escape: bool = False) -> DataFrame:
    """``page:target;target`` per page; a page without links gives ``page:``.

    With ``escape``, names that the layout would lose or change are written
    with backslash codes: those that are empty, begin or end with a blank, or
    hold the separator, a line break or a backslash. All others look the same.
    """
    page, links = F.col("page"), F.col("outlinks")
    if escape:
        page, links = _escaped(page, {":": _PAGE_END}), F.transform(links, lambda name: _escaped(name, {sep: _SEPARATOR}))
    return adjacency.select(F.concat(page, F.lit(":"), F.array_join(links, sep)).alias("line"))


def _trim_blanks(col):
    # Spark's trim() removes spaces only; names here are trimmed of spaces and tabs.
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")


def parse_adjacency_lines(lines: DataFrame, sep: str = ";", escape: bool = False) -> DataFrame:
    """Typed ``(page, outlinks, dangling)`` from ``page:target;target`` lines.

    The page is the text before the first colon, trimmed of spaces and tabs;
    targets are split on ``sep``, trimmed the same way, empty ones skipped.
    With ``escape``, backslash codes are undone after that.
    """
    parts = F.split(F.col("line"), ":", 2)
    rest = F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))
    page = _trim_blanks(parts[0])
    links = F.filter(F.transform(F.split(rest, _quote(sep), -1), _trim_blanks), lambda x: x != "")
    if escape:
        page, links = _unescaped(page, {":": _PAGE_END}), F.transform(links, lambda name: _unescaped(name, {sep: _SEPARATOR}))
    out = lines.where(F.col("line").contains(":")).select(page.alias("page"), links.alias("outlinks"))
    return out.withColumn("dangling", F.size("outlinks") == 0)


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def write_adjacency(adjacency: DataFrame, path: str, sep: str = ";", escape: bool = False) -> None:
    write_lines(adjacency_lines(adjacency, sep, escape), path)


def read_adjacency(spark: SparkSession, path: str, sep: str = ";", escape: bool = False) -> DataFrame:
    return parse_adjacency_lines(read_lines(spark, path), sep, escape)


# ------------------------------------------------------------- matrix cells

CELL_SCHEMA = T.StructType([
    T.StructField("row", T.LongType()),
    T.StructField("col", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("tag", T.StringType()),
])


def write_matrix_cells(cells: DataFrame, path: str) -> None:
    """Write ``row,col,value,tag`` CSV lines, one folder per tag.

    The folders are keyed by a copy of the tag, so every line keeps all four
    fields and a reader of one folder still sees the tag.
    """
    (cells.select("row", "col", "value", "tag", F.col("tag").alias("part"))
     .write.mode("overwrite").partitionBy("part").csv(path))


def read_matrix_cells(spark: SparkSession, *paths: str, tag: str | None = None) -> DataFrame:
    """Read ``row,col,value,tag`` CSV cells; ``tag`` keeps one kind only."""
    files = [f"{p.rstrip('/')}/part={tag}" if tag else p for p in paths]
    cells = (spark.read.schema(CELL_SCHEMA).option("header", "false")
             .option("recursiveFileLookup", "true").csv(files))
    return cells.where(F.col("tag") == tag) if tag else cells


# ---------------------------------------------------------------- ensembles

ENSEMBLE_SCHEMA = T.StructType([
    T.StructField("member", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
])


def save_ensemble(ensemble: DataFrame, path: str) -> None:
    """Persist the members' coefficients as a Parquet table."""
    ensemble.select("member", "weights", "intercept").coalesce(1).write.mode("overwrite").parquet(path)


def load_ensemble(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENSEMBLE_SCHEMA).parquet(path)
