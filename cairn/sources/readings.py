"""Reading and validating daily station readings.

Raw readings arrive as yearly deliveries in the long format
``station_id, obs_date (yyyyMMdd text), element, value`` plus flags and load
metadata. Every reader uses an explicit schema, so no job ever scans the
input to infer one, and column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_READINGS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Headerless CSV deliveries carry the same columns in this order. Older ones end
# after obs_time; their rows have no load metadata.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

TYPED_READINGS_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def read_raw_readings(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one or more Parquet reading deliveries (files or folders) as one table."""
    return spark.read.schema(RAW_READINGS_SCHEMA).parquet(*paths)


def read_csv_readings(spark: SparkSession, *paths: str) -> DataFrame:
    """Read any number of headerless CSV deliveries as one table; a cell that can't be read is null."""
    return spark.read.schema(RAW_READINGS_SCHEMA).options(mode="PERMISSIVE", **CSV_OPTIONS).csv(list(paths))


def observation_year(obs_date: str = "obs_date"):
    """Calendar year of a ``yyyyMMdd`` observation date, from its first four characters; null if they are no number."""
    return F.substring(F.col(obs_date), 1, 4).try_cast("int")


def parsed_date(obs_date: str = "obs_date"):
    """The observation date as a DATE, or null when it is not a real yyyyMMdd day."""
    text = F.col(obs_date)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def rejection_reason(obs_date: str = "obs_date", value: str = "value"):
    """Why a raw row cannot be used: 'bad_date' before 'null_value'; null when valid."""
    return (F.when(parsed_date(obs_date).isNull(), F.lit("bad_date"))
            .when(F.col(value).isNull(), F.lit("null_value")))


def typed_readings(raw: DataFrame) -> DataFrame:
    """Project raw rows to ``(station_id, obs_date date, element, value double)``."""
    return raw.select(
        "station_id",
        parsed_date().alias("obs_date"),
        "element",
        F.col("value").cast("double").alias("value"),
    )


def validate_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed valid readings and a quarantine with a reason.

    Every input row lands in exactly one of the two outputs, repeats included.
    """
    reason = rejection_reason()
    valid = typed_readings(raw.where(reason.isNull()))
    quarantine = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return valid, quarantine


def load_readings(raw: DataFrame, readings_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Validate raw rows, write the typed table and the quarantine, and read both back."""
    valid, quarantine = validate_readings(raw)
    valid.write.mode("overwrite").parquet(readings_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return (spark.read.schema(TYPED_READINGS_SCHEMA).parquet(readings_path),
            spark.read.parquet(quarantine_path))


def latest_readings(usable: DataFrame) -> DataFrame:
    """``(station_id, obs_date, element, value, batch_id)``: each reading as last delivered.

    The latest batch wins, then the latest load, then the greatest value, so
    neither the order of rows nor repeated deliveries matter. A reading is
    the maximum of a struct, which tasks combine before the exchange;
    a reading delivered very often is no burden on one task.
    """
    last = F.max(F.struct("batch_id", "loaded_at", "value"))
    return (usable.groupBy("station_id", parsed_date().alias("obs_date"), "element").agg(last.alias("last"))
            .select("station_id", "obs_date", "element", F.col("last.value").cast("double").alias("value"), "last.batch_id"))


def load_current_readings(raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Store the current readings and the unusable rows; returns both as read back.

    The deliveries are parsed once, into ``out/landed``. Its part
    ``usable=false`` is the quarantine: the raw rows and why they were refused.
    """
    spark = raw.sparkSession
    landed = raw.withColumn("reason", rejection_reason())
    landed.withColumn("usable", F.col("reason").isNull()).write.partitionBy("usable").parquet(f"{out}/landed")
    landed = spark.read.schema(landed.schema.add("usable", "boolean")).parquet(f"{out}/landed")
    latest_readings(landed.where("usable")).write.parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current"), landed.where("not usable").drop("usable")


CHANGES_SCHEMA = "change_id long, kind string, station_id string, element string, obs_date string, value int"


def change_rejection():
    """Why a change can't be applied; null when it can. A delete needs no value."""
    return (F.when(~F.coalesce(F.col("kind").isin("insert", "update", "delete"), F.lit(False)), F.lit("bad_kind"))
            .when(parsed_date().isNull(), F.lit("bad_date"))
            .when((F.col("kind") != "delete") & F.col("value").isNull(), F.lit("null_value")))


def corrected(current: DataFrame, changes: DataFrame) -> DataFrame:
    """``(station_id, obs_date, element, value, change_id)``: current readings after all usable ``changes``.

    Of the changes to one reading only the last one shows, whatever stood
    there before. So each side has one row per reading, and they meet once.
    """
    key = ["station_id", "obs_date", "element"]
    last = (changes.groupBy("station_id", parsed_date().alias("obs_date"), "element")
            .agg(F.max(F.struct("change_id", "kind", "value")).alias("last")))
    value = F.when(F.col("last").isNull(), F.col("value")).otherwise(F.col("last.value").cast("double"))
    return (current.select(*key, "value").join(last, key, "full")
            .where(F.coalesce(F.col("last.kind") != "delete", F.lit(True)))
            .select(*key, value.alias("value"), "last.change_id"))
