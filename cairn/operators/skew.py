"""Many-to-one lookups that stay balanced when a few keys hold most rows.

A lookup joins every row of a large table to the one row its key has in a
lookup table (a name to its dense id, a source to its out-degree). A
shuffled join sends all rows of one key to one task, so a key holding a
third of all rows (a hub page every article links to) would leave one task
with a third of the work.

Keys with at least ``min_rows`` rows are *hot*. A hot key's rows are spread
over ``ceil(rows / min_rows)`` salts by a hash of the whole row, and its
lookup row is repeated once per salt; every other key has the single salt
0. One shuffled join on ``(key, salt)`` then gives each task at most about
``min_rows`` rows of any key, reads each side once, and moves only a few
extra lookup rows (one for each ``min_rows`` rows of a hot key).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with this many rows fills a shuffled partition on its own.
HOT_KEY_MIN_ROWS = 1_000_000

_SALTS = "_lookup_salts"
_SALT = "_lookup_salt"


def hot_keys(counts: DataFrame, key: str, count_col: str, min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """``(key, salts)`` for every key with ``min_rows`` rows or more; ``salts`` is ``ceil(rows / min_rows)``."""
    salts = F.ceil(F.col(count_col) / F.lit(min_rows)).cast("int")
    return (counts.where(F.col(count_col) >= min_rows)
            .select(key, salts.alias("salts")))


def lookup(df: DataFrame, table: DataFrame, key: str, hot: DataFrame | None = None) -> DataFrame:
    """Inner join of ``df`` to ``table`` (one row per ``key``), with hot keys salted.

    ``hot`` comes from :func:`hot_keys`. The result equals
    ``df.join(table, key)``: rows whose key is missing from ``table`` or
    null are dropped, repeats are kept. Rows equal in every column share a
    salt, which only matters for a hot key made of one row repeated.
    """
    if hot is None:
        return df.join(table, key)
    return _split(df, key, hot).join(_copied(table, key, hot), [key, _SALT]).drop(_SALT)


def _split(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``df`` with a salt per row, which spreads the rows of each hot key."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    return (df.join(hot.select(key, F.col("salts").alias(_SALTS)), key, "left")
            .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0))
                        .otherwise(F.pmod(row_hash, F.col(_SALTS))).cast("int"))
            .drop(_SALTS))


def _copied(table: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``table`` with each hot key's row repeated once per salt."""
    copies = F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)
    return (table.join(hot.select(key, F.col("salts").alias(_SALTS)), key, "left")
            .withColumn(_SALT, F.explode(copies))
            .drop(_SALTS))


class KeptRows:
    """Rows that stay partitioned by their key while many tables are looked up in turn.

    The rows of a hot key lie in several partitions, in every lookup. They are
    sorted once, so that a merge join need not sort them again. A fixed number
    of ``partitions`` keeps a small table from being read in many tiny tasks
    each time.
    """

    def __init__(self, df: DataFrame, key: str, hot: DataFrame, partitions: int | None = None) -> None:
        self.key = key
        self._hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
        self._any_hot = not self._hot.isEmpty()
        keys = [key, _SALT] if self._any_hot else [key]
        rows = _split(df, key, self._hot) if self._any_hot else df
        self.rows = rows.repartition(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)

    def lookup(self, table: DataFrame) -> DataFrame:
        """The rows joined to the one row that their key has in ``table``."""
        if not self._any_hot:
            return self.rows.join(table, self.key)
        return self.rows.join(_copied(table, self.key, self._hot), [self.key, _SALT]).drop(_SALT)

    def unpersist(self) -> None:
        self.rows.unpersist()
        self._hot.unpersist()
