"""From dump records to page-to-page edges.

Parsing runs in Arrow batches on the executors (``mapInArrow``) with the
standard library's expat parser. A task holds the links of a few pages at a
time, so its memory does not grow with the number of pages. Spark's built-in
``xpath`` cannot be used: it fails the whole query on one malformed page and
tries to fetch external DTDs. Everything before and after the parse is
JVM-side expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTAINER_ID = "bodycontent"

# Pages whose links a task collects before it passes them on.
PARSED_AT_ONCE = 256

# A kept href, after URL decoding: relative, ending in ".html", with a
# non-empty last path segment free of '~'; group 1 is the target name.
ARTICLE_LINK_PATTERN = r"^\..*/([^~/]+)\.html\z"

PARSED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("page", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("has_container", T.BooleanType()),
])


def filter_pages(records: DataFrame, exclude: str = "~") -> DataFrame:
    """Keep records whose page name is non-empty and does not contain ``exclude``."""
    return records.where((F.col("page") != "") & ~F.col("page").contains(exclude))


class _BodyLinks:
    """Collects ``href`` values of anchors inside the body-content ``div``."""

    def __init__(self, container_id: str):
        self.container_id = container_id
        self.depth = 0
        self.container_depth = 0
        self.found = False
        self.hrefs: list[str] = []

    def start(self, name, attrs):
        self.depth += 1
        tag = name.lower()
        if self.container_depth:
            if tag == "a" and "href" in attrs:
                self.hrefs.append(attrs["href"])
        elif tag == "div" and attrs.get("id", "").lower() == self.container_id:
            self.container_depth = self.depth
            self.found = True

    def end(self, name):
        if self.container_depth == self.depth:
            self.container_depth = 0
        self.depth -= 1


def parse_body_links(html: str | None, container_id: str = CONTAINER_ID) -> tuple[bool, bool, list[str]]:
    """Parse one page as XML: ``(well_formed, has_container, hrefs)``.

    Every ``&`` is escaped first, so entity references stay literal text and
    no entity can expand. External DTDs are never loaded. Anchors are taken
    at any depth inside any ``div`` whose ``id`` equals ``container_id``
    (ignoring case); tag names match in any case.
    """
    from xml.parsers import expat

    if html is None:
        return False, False, []
    text = html.replace("&", "&amp;")
    parser = expat.ParserCreate(encoding="UTF-8")
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    collector = None
    if container_id in text.lower():
        collector = _BodyLinks(container_id)
        parser.StartElementHandler = collector.start
        parser.EndElementHandler = collector.end
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return False, False, []
    if collector is None:
        return True, False, []
    return True, collector.found, collector.hrefs


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"line_no": pa.int64(), "page": pa.string(), "hrefs": pa.list_(pa.string()),
                        "well_formed": pa.bool_(), "has_container": pa.bool_()})
    for batch in batches:
        for start in range(0, batch.num_rows, PARSED_AT_ONCE):
            part = batch.slice(start, PARSED_AT_ONCE)
            # One page at a time becomes a Python string.
            parsed = [parse_body_links(html.as_py()) for html in part.column("html")]
            yield pa.RecordBatch.from_arrays([
                part.column("line_no"),
                part.column("page").cast(pa.string()),
                pa.array([p[2] for p in parsed], pa.list_(pa.string())),
                pa.array([p[0] for p in parsed], pa.bool_()),
                pa.array([p[1] for p in parsed], pa.bool_()),
            ], schema=schema)


def parse_pages(records: DataFrame) -> DataFrame:
    """Parse every ``(line_no, page, html)`` record; ill-formed pages are flagged, not dropped."""
    return records.select("line_no", "page", "html").mapInArrow(_parse_batches, PARSED_SCHEMA)


def extract_links(records: DataFrame) -> DataFrame:
    """``(line_no, page, hrefs)`` for well-formed pages; a page without links has ``[]``."""
    return parse_pages(records).where("well_formed").select("line_no", "page", "hrefs")


def strip_commas(col: str) -> F.Column:
    return F.translate(F.col(col), ",", "")


def normalize_links(links: DataFrame, pattern: str = ARTICLE_LINK_PATTERN,
                    strip: bool = True) -> DataFrame:
    """One edge ``(line_no, pos, src, dst)`` per href that names an article.

    The href is URL-decoded as UTF-8 (the raw text is kept when decoding
    fails), must match ``pattern`` as a whole, and group 1 is the target.
    Commas are removed from both names; repeats and self-links stay.
    """
    exploded = links.select("line_no", "page", F.posexplode("hrefs").alias("pos", "href"))
    decoded = F.coalesce(F.try_url_decode(F.col("href")), F.col("href"))
    out = (exploded.withColumn("decoded", decoded)
           .where(F.col("decoded").rlike(pattern))
           .select("line_no", F.col("pos").cast("int").alias("pos"),
                   F.col("page").alias("src"),
                   F.regexp_extract("decoded", pattern, 1).alias("dst")))
    if strip:
        out = out.select("line_no", "pos", strip_commas("src").alias("src"), strip_commas("dst").alias("dst"))
    return out
