"""Link-extraction jobs over a data folder holding ``page_dump`` or ``pages``.

The XHTML parse is the expensive step, so whole-graph jobs run it once and
write the parsed link lists below the shared checkpoint root; every graph
table then derives from that written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import graph as gr
from cairn.operators import html_links, links, paths, related
from cairn.session import table_path, work_dir
from cairn.sources import exchange
from cairn.sources.dump import read_dump_table, split_records
from cairn.sources.text import read_lines, write_lines

DUMP = "page_dump"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_records(read_dump_table(spark, table_path(data_dir, DUMP)))


def split_page_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump records split into page name and HTML at the first colon."""
    return _records(spark, data_dir)


def filter_page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that name articles: non-empty names without '~'."""
    return links.filter_pages(_records(spark, data_dir))


def extract_body_links(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """hrefs inside each well-formed article's body container; ill-formed records go to a quarantine."""
    parsed = parsed_pages(spark, data_dir)
    bad = parsed.where(~F.col("well_formed")).select("line_no", "page")
    bad.write.mode("overwrite").parquet(quarantine or work_dir(spark, "ill-formed-pages"))
    return parsed.where("well_formed").select("line_no", "page", "hrefs")


def normalize_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-page edges ``(line_no, pos, src, dst)``."""
    return links.normalize_links(link_lists(spark, data_dir))


def parsed_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Parse the dump once, write the result, and read it back.

    Columns: ``line_no, page, hrefs, well_formed, has_container`` for every
    record that passed the name filter.
    """
    return parse_dump(read_dump_table(spark, table_path(data_dir, DUMP)), store)


def parse_dump(dump: DataFrame, store: str | None = None) -> DataFrame:
    """Parse ``(line_no, line)`` records once into a written table and read it back."""
    spark = dump.sparkSession
    store = store or work_dir(spark, "parsed-pages")
    links.parse_pages(links.filter_pages(split_records(dump))).write.mode("overwrite").parquet(store)
    return spark.read.schema(links.PARSED_SCHEMA).parquet(store)


def graph_of_dump(dump: DataFrame) -> gr.LinkGraph:
    """The link graph of ``(line_no, line)`` dump records."""
    parsed = parse_dump(dump).where("well_formed").select("line_no", "page", "hrefs")
    return gr.LinkGraph.from_links(parsed)


def link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_no, page, hrefs)`` of well-formed articles, parsed once."""
    return parsed_pages(spark, data_dir).where("well_formed").select("line_no", "page", "hrefs")


def load_graph(spark: SparkSession, data_dir: str) -> gr.LinkGraph:
    """The link graph of the dump: distinct pages and all edges."""
    return gr.LinkGraph.from_links(link_lists(spark, data_dir))


def stored_graph(spark: SparkSession, data_dir: str) -> gr.LinkGraph:
    """:func:`load_graph` with its links decoded once, for jobs that read them several times."""
    return load_graph(spark, data_dir).stored(work_dir(spark, "graph"))


def wiki_link_extraction(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Adjacency table ``(page, outlinks, dangling)``, also written as Parquet."""
    adj = gr.adjacency(load_graph(spark, data_dir))
    out = out or work_dir(spark, "adjacency")
    adj.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def adjacency_text_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The adjacency table in ``page:a;b`` text lines, written and read back."""
    out = out or work_dir(spark, "adjacency-lines")
    exchange.write_adjacency(gr.adjacency(load_graph(spark, data_dir)), out)
    return read_lines(spark, out)


def parse_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines written for the dump, read back into a typed table without losing any name."""
    out = work_dir(spark, "adjacency-lines")
    exchange.write_adjacency(gr.adjacency(load_graph(spark, data_dir)), out, escape=True)
    return exchange.read_adjacency(spark, out, escape=True)


def html_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of the ordinary web pages in ``pages``, with the address it leads to."""
    return html_links.page_links(spark.read.parquet(table_path(data_dir, "pages")))


def page_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each load rule drops and how many articles remain."""
    raw = read_dump_table(spark, table_path(data_dir, DUMP))
    has_colon = F.col("line").contains(":")
    name = F.split(F.col("line"), ":", 2)[0]
    # Colon and name rules in one pass over the raw records.
    totals = raw.agg(F.count(F.lit(1)).alias("n_records"),
                     F.count_if(~has_colon).alias("n_no_colon"),
                     F.count_if(has_colon & ((name == "") | name.contains("~"))).alias("n_bad_name"))
    parsed = parsed_pages(spark, data_dir)
    parse_counts = parsed.agg(
        F.count_if(~F.col("well_formed")).alias("n_ill_formed"),
        F.count_if(F.col("well_formed")).alias("n_kept"),
        F.count_if(F.col("well_formed") & ~F.col("has_container")).alias("n_without_container"),
        F.count_distinct(F.when(F.col("well_formed"), links.strip_commas("page"))).alias("n_pages"),
    )
    # Two one-row aggregates side by side.
    row = {**totals.first().asDict(), **parse_counts.first().asDict()}
    cols = ["n_records", "n_no_colon", "n_bad_name", "n_ill_formed", "n_kept", "n_without_container", "n_pages"]
    return spark.createDataFrame([tuple(int(row[c]) for c in cols)],
                                 ", ".join(f"{c} bigint" for c in cols))


def node_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node name: articles plus link targets."""
    return gr.node_universe(load_graph(spark, data_dir))


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that are not articles."""
    return gr.dead_links(load_graph(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page, node, edge, link-less page and dead-link counts."""
    return gr.graph_counts(load_graph(spark, data_dir))


def approx_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated page and node counts."""
    return gr.approx_graph_counts(load_graph(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks from the most linked article to every node; null where no chain of links leads."""
    return paths.click_depth(load_graph(spark, data_dir), work_dir(spark, "click-depth"))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every article, the ten others that most often are linked from the same pages."""
    return related.related_pages(load_graph(spark, data_dir), work_dir(spark, "related-pages"))


def hub_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 most linked-to nodes of the dump's graph, with their share of all links."""
    return gr.hub_pages(load_graph(spark, data_dir), k)


SPLIT_DUMP_SQL = """
SELECT line_no, substr(line, 1, strpos(line, ':') - 1) AS page, substr(line, strpos(line, ':') + 1) AS html
FROM page_dump WHERE strpos(line, ':') > 0
"""

FILTERED_PAGES_SQL = """
SELECT * FROM (
  SELECT line_no, substr(line, 1, strpos(line, ':') - 1) AS page, substr(line, strpos(line, ':') + 1) AS html
  FROM page_dump WHERE strpos(line, ':') > 0)
WHERE page <> '' AND strpos(page, '~') = 0
"""
