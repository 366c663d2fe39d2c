"""Pages that are linked from the same places, as exact top lists.

Two articles are the more related the larger the share of common pages among
all pages that link to either. Every page that links to both adds one to their
common count, so a page with ten thousand links would add to fifty million
pairs. The pages with the most links therefore never form pairs: each article
has a bit mask of those that link to it, and the common ones of two articles
are the bits that both masks have.

Articles that share nothing but such pages are compared by mask and number of
linking pages. Articles equal in both have the same score with any other, and
of those with equal masks, the ones with the fewest linking pages are enough.

For every other page, the list of its articles goes to each task that holds one
of them. All lists of an article meet there, and the task counts its pairs and
keeps the best, so pairs are never exchanged. Articles are numbered in the order of their
names: numbers are shorter, and ties are broken the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators import skew
from cairn.operators.graph import LinkGraph

# A signed number has 63 bits to set.
MASK_BITS = 63
# Pairs that a task counts in memory.
PAIRS_PER_TASK = 1 << 22


def _score(common: Column, n: Column, other_n: Column) -> Column:
    return common / (n + other_n - common)


def _tasks(df: DataFrame, n_pairs: int, task_pairs: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-n_pairs // task_pairs))


def _best(candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key with their ``position``; Spark drops most others before the exchange."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "related")
    return candidates.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def _articles(links: DataFrame) -> DataFrame:
    return links.groupBy("dst").agg(F.count("*").alias("n"), F.coalesce(F.bit_or("bit"), F.lit(0).cast("long")).alias("mask"))


def linked_articles(g: LinkGraph, hubs: int = MASK_BITS) -> tuple[DataFrame, DataFrame]:
    """Links ``(src, dst, bit)`` between a page and an article without repeats, and articles ``(dst, n, mask)``.

    ``bit`` is set for the ``hubs`` pages that link to most articles.
    """
    links = g.edges.select("src", "dst").distinct().join(g.pages.withColumnRenamed("page", "dst"), "dst", "left_semi")
    top = links.groupBy("src").count().orderBy(F.desc("count"), "src").limit(hubs)
    # At most 63 rows, so the broadcast has a fixed bound.
    bits = top.select("src", F.call_function("shiftleft", F.lit(1).cast("long"), F.row_number().over(
        Window.orderBy(F.desc("count"), "src")) - 1).alias("bit"))
    links = links.join(F.broadcast(bits), "src", "left").select("src", "dst", "bit")
    return links, _articles(links)


def _numbered(articles: DataFrame, path: str) -> DataFrame:
    """``(dst, id, n, mask)`` with ids 0, 1, ... in the order of the names; stored below ``path``."""
    spark = articles.sparkSession
    # The upper bits of a place are the sorted partition, the lower 33 count its rows.
    (articles.repartitionByRange("dst").sortWithinPartitions("dst")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    placed = (spark.read.schema("dst string, n long, mask long, place long").parquet(path)
              .withColumn("part", F.shiftright("place", 33)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    row = F.col("place") - F.shiftleft("part", 33)
    return placed.join(F.broadcast(offsets), "part").select("dst", (F.col("offset") + row).cast("int").alias("id"), "n", "mask")


def _best_pairs(links: DataFrame, articles: DataFrame, k: int, min_rows: int, task_pairs: int) -> DataFrame:
    """The best ``(page, related, n_common, score)`` of articles that share a page other than a hub, as ids.

    An article with very many pairs is split by the other article, and has
    ``k`` rows for each part.
    """
    plain = links.where("bit is null").drop("bit")
    degree = F.col("count")
    n_links, n_pairs = plain.groupBy("src").count().agg(F.sum(degree), F.sum(degree * degree)).first()
    if not n_links:
        n_links = n_pairs = 1
    tasks = _tasks(links, n_pairs, task_pairs)

    parts = F.ceil(F.col("n") * F.lit(n_pairs / n_links / task_pairs)).cast("int")
    # A task forms about as many pairs as it later counts, so that neither has to spill.
    ends = (skew.lookup(plain, articles, "dst", skew.hot_keys(articles, "dst", "n", min_rows))
            .select("src", "id", F.col("n").cast("int").alias("n"), "mask", parts.alias("parts")).repartition(tasks, "src"))
    pages = ends.groupBy("src").agg(F.collect_list(F.struct("id", "n", "mask", "parts")).alias("found"))
    # All articles of a cell share one copy of the page's list; a split article has a cell for each part.
    cells = F.array_distinct(F.flatten(F.transform("found", lambda one: F.transform(
        F.sequence(F.lit(0), one["parts"] - 1), lambda part: F.struct(
            F.pmod(one["id"] + part, F.lit(tasks)).alias("cell"), part.alias("part"), one["parts"].alias("parts"),
            F.when(one["parts"] > 1, one["id"]).alias("split"))))))
    placed = pages.select("found", F.explode(cells).alias("at")).select("found", "at.*")
    own = F.filter("found", lambda one: F.when(F.col("split").isNotNull(), one["id"] == F.col("split")).otherwise(
        (one["parts"] == 1) & (F.pmod(one["id"], F.lit(tasks)) == F.col("cell"))))
    other = F.when(F.col("parts") == 1, F.col("found")).otherwise(
        F.filter("found", lambda found: F.pmod(found["id"], F.col("parts")) == F.col("part")))
    lists = (placed.withColumn("own", own).withColumn("other", other)
             .select("cell", "part", "own", F.col("other.id").alias("related"), F.col("other.n").alias("other_n"), F.col("other.mask").alias("other_mask"))
             .repartitionById(tasks, "cell"))

    each = lists.withColumn("one", F.explode("own")).select("cell", "part", F.col("one.id").alias("page"), "one.n", "one.mask", "related", "other_n", "other_mask")
    pairs = (each.select("cell", "part", "page", "n", "mask", F.inline(F.arrays_zip("related", "other_n", "other_mask")))
             .where("page != related").groupBy("cell", "part", "page", "related")
             .agg(F.count("*").alias("shared"), *[F.max(c).alias(c) for c in ("n", "mask", "other_n", "other_mask")]))
    common = F.col("shared") + F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
    scored = pairs.select("cell", "part", "page", "related", common.alias("n_common"), _score(common, F.col("n"), F.col("other_n")).alias("score"))
    return _best(scored, ["cell", "part", "page"], k).select("page", "related", "n_common", "score")


def _hub_pairs(articles: DataFrame, k: int, min_rows: int, task_pairs: int) -> DataFrame:
    """The best ``(page, related, n_common, score)`` counting hubs only, as ids, enough to fill each article's list.

    Where two articles share other pages too, the score is too low, and
    :func:`_best_pairs` has the right one.
    """
    marked = articles.where("mask != 0")
    bits = F.filter(F.sequence(F.lit(0), F.lit(MASK_BITS - 1)), lambda i: F.getbit("mask", i) == 1)
    one = marked.select("mask", "n").distinct().select("mask", "n", F.explode(bits).alias("bit"))
    # Of articles with equal masks, those with the fewest links have the best scores.
    # One article more than needed, as an article is not related to itself.
    other = (marked.withColumn("place", F.row_number().over(Window.partitionBy("mask").orderBy("n", "id")))
             .where(F.col("place") <= k + 1)
             .select(F.col("mask").alias("mask_b"), F.col("n").alias("n_b"), F.col("id").alias("related"), F.explode(bits).alias("bit")))
    n_pairs = (one.groupBy("bit").count().join(other.groupBy("bit").agg(F.count("*").alias("others")), "bit")
               .agg(F.sum(F.col("count") * F.col("others"))).first()[0]) or 1
    tasks = _tasks(articles, n_pairs, task_pairs)
    one = one.withColumn("task", F.pmod(F.hash("mask", "n"), F.lit(tasks))).repartition(tasks, "task")
    other = other.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).repartition(tasks, "task")

    both = F.col("mask").bitwiseAND(F.col("mask_b"))
    common = F.bit_count(both).cast("long")
    # Articles that share several hubs meet at the first one only.
    met = (one.join(other, ["task", "bit"]).where(F.bit_count(both.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")) - 1)) == 0)
           .select("task", "mask", "n", "related", common.alias("n_common"), _score(common, F.col("n"), F.col("n_b")).alias("score")))
    lists = (_best(met, ["task", "mask", "n"], k + 1).groupBy(F.struct("mask", "n").alias("group"))
             .agg(F.collect_list(F.struct("related", "n_common", "score")).alias("found")))
    sizes = marked.groupBy(F.struct("mask", "n").alias("group")).count()
    return (skew.lookup(marked.select("id", F.struct("mask", "n").alias("group")), lists, "group", skew.hot_keys(sizes, "group", "count", min_rows))
            .select(F.col("id").alias("page"), F.explode("found").alias("found")).select("page", "found.*")
            .where("page != related"))


def related_pages(g: LinkGraph, path: str, k: int = 10, hubs: int = MASK_BITS, min_rows: int = skew.HOT_KEY_MIN_ROWS,
                  task_pairs: int = PAIRS_PER_TASK) -> DataFrame:
    """``(page, position, related, n_common, score)``: for each article the ``k`` others most often linked together with it.

    ``n_common`` pages link to both, and ``score`` is their share of the pages
    that link to either. Ties go to the smaller name. The links, the articles
    and the lists are stored below ``path`` first.
    """
    spark = g.edges.sparkSession
    linked_articles(g, hubs)[0].write.parquet(f"{path}/links")
    links = spark.read.schema("src string, dst string, bit long").parquet(f"{path}/links")
    articles = _numbered(_articles(links), f"{path}/articles")
    found = _best_pairs(links, articles, k, min_rows, task_pairs).unionByName(_hub_pairs(articles, k, min_rows, task_pairs))
    merged = found.repartition("page").groupBy("page", "related").agg(F.max("n_common").alias("n_common"), F.max("score").alias("score"))
    _best(merged, ["page"], k).write.parquet(f"{path}/lists")
    lists = spark.read.schema("page int, related int, n_common long, score double, position int").parquet(f"{path}/lists")
    names = articles.select("id", "dst")
    hot = skew.hot_keys(lists.groupBy("related").count(), "related", "count", min_rows)
    named = skew.lookup(lists, names.toDF("related", "name"), "related", hot).drop("related")
    return named.join(names.toDF("page", "page_name"), "page").select(
        F.col("page_name").alias("page"), "position", F.col("name").alias("related"), "n_common", "score")
