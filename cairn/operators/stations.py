"""Station statistics over long-format daily readings.

Every statistic is a sum and a count per key, so Spark plans each as a
partial aggregate inside the scan stage, one exchange of small partial
rows, and a final aggregate. A station holding a large share of all rows
therefore never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.sources.readings import observation_year, parsed_date

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def kept_readings(raw: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Rows whose element is one of ``elements`` exactly and whose value is present.

    The predicate is a plain column comparison, so it is pushed to the scan.
    """
    return raw.where(F.col("element").isin(list(elements)) & F.col("value").isNotNull())


def select_measures(raw: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Typed readings of the chosen elements: ``station_id, obs_date date, element, value double``."""
    return kept_readings(raw, elements).select(
        "station_id",
        parsed_date().alias("obs_date"),
        "element",
        F.col("value").cast("double").alias("value"),
    )


def _element_mean(element: str):
    return F.avg(F.when(F.col("element") == element, F.col("value").cast("double")))


def _fill(df: DataFrame, columns: Iterable[str], missing) -> DataFrame:
    if missing is None:
        return df
    for c in columns:
        fill = missing.get(c) if isinstance(missing, dict) else missing
        if fill is not None:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(float(fill))))
    return df


def station_mean(raw: DataFrame, element: str = "TMAX", name: str | None = None) -> DataFrame:
    """Mean of one element per station: ``(station_id, <name>)``."""
    name = name or f"mean_{element.lower()}"
    return (kept_readings(raw, (element,))
            .groupBy("station_id")
            .agg(F.avg(F.col("value").cast("double")).alias(name)))


def station_means(raw: DataFrame, missing=None) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass.

    A missing element gives NULL unless ``missing`` supplies a value (or a
    dict per output column). Stations with neither element have no row.
    """
    out = (kept_readings(raw)
           .groupBy("station_id")
           .agg(_element_mean("TMIN").alias("mean_tmin"),
                _element_mean("TMAX").alias("mean_tmax")))
    return _fill(out, ("mean_tmin", "mean_tmax"), missing)


def station_year_means(raw: DataFrame, missing=None) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year of the observation date."""
    out = (kept_readings(raw)
           .groupBy("station_id", observation_year().alias("year"))
           .agg(_element_mean("TMIN").alias("mean_tmin"),
                _element_mean("TMAX").alias("mean_tmax")))
    return _fill(out, ("mean_tmin", "mean_tmax"), missing)


def year_coverage(raw: DataFrame) -> DataFrame:
    """``(station_id, year, n_days, share)``: calendar days with both a TMIN and a TMAX reading.

    A year with readings but no such day has share 0; dates that are no real
    day count for none.
    """
    days = (raw.where(F.col("element").isin("TMIN", "TMAX") & F.col("value").isNotNull() & F.col("obs_date").rlike("^[0-9]{4}"))
            .groupBy("station_id", "obs_date")
            .agg((F.max(F.col("element") == "TMIN") & F.max(F.col("element") == "TMAX")).alias("both")))
    year = observation_year()
    length = F.when((F.col("year") % 4 == 0) & ((F.col("year") % 100 != 0) | (F.col("year") % 400 == 0)), 366).otherwise(365)
    return (days.groupBy("station_id", year.alias("year"))
            .agg(F.count_if(F.col("both") & parsed_date().isNotNull()).alias("n_days"))
            .withColumn("share", F.col("n_days") / length))


def yearly_departures(raw: DataFrame) -> DataFrame:
    """``(year, element, n_stations, mean_departure)``: how far each year lies from the stations' own normals.

    A normal is a station's mean of one element and calendar month over all
    years. Departures are averaged per station and year first, so that each
    station weighs the same. Readings are summed once by month; everything
    else follows from those sums, of which a station has twelve a year.
    """
    day = parsed_date()
    monthly = (kept_readings(raw).where(day.isNotNull())
               .groupBy("station_id", "element", F.year(day).alias("year"), F.month(day).alias("month"))
               .agg(F.sum(F.col("value").cast("long")).alias("total"), F.count("*").alias("n")))
    all_years = Window.partitionBy("station_id", "element", "month")
    normal = F.sum("total").over(all_years) / F.sum("n").over(all_years)
    stations = (monthly.withColumn("departure", F.col("total") - F.col("n") * normal)
                .groupBy("station_id", "element", "year").agg((F.sum("departure") / F.sum("n")).alias("departure")))
    return (stations.groupBy("year", "element")
            .agg(F.count("*").alias("n_stations"), F.avg("departure").alias("mean_departure")))


def station_series(raw: DataFrame, missing=None) -> DataFrame:
    """Each station's yearly means as one series in ascending year order.

    The yearly means are aggregated first, so the list collected per station
    holds at most one element per calendar year; absent years are not filled.
    """
    yearly = station_year_means(raw, missing)
    return (yearly.groupBy("station_id")
            .agg(F.sort_array(F.collect_list(
                F.struct("year", "mean_tmin", "mean_tmax"))).alias("series")))


def station_extremes(raw: DataFrame) -> DataFrame:
    """Lowest TMIN and highest TMAX per station, each with the day it occurred.

    ``(station_id, min_tmin, min_tmin_date, max_tmax, max_tmax_date)``. Only
    kept readings with a real observation day count; when the extreme value
    occurs on several days the earliest is reported. A station without one
    element has nulls for it. Each extreme is the minimum of a (value, day)
    pair, which Spark combines partially inside each task like a sum.
    """
    day = parsed_date()
    value = F.col("value").cast("double")
    rows = kept_readings(raw).select("station_id", "element", value.alias("v"), day.alias("day"))
    rows = rows.where(F.col("day").isNotNull())
    low = F.min(F.when(F.col("element") == "TMIN", F.struct(F.col("v").alias("v"), F.col("day").alias("day"))))
    # Negated so that the minimum pair is the highest value on its earliest day.
    high = F.min(F.when(F.col("element") == "TMAX", F.struct((-F.col("v")).alias("v"), F.col("day").alias("day"))))
    out = rows.groupBy("station_id").agg(low.alias("low"), high.alias("high"))
    return out.select("station_id",
                      F.col("low.v").alias("min_tmin"), F.col("low.day").alias("min_tmin_date"),
                      (-F.col("high.v")).alias("max_tmax"), F.col("high.day").alias("max_tmax_date"))


def yearly_leaders(year_means: DataFrame, value: str = "mean_tmax", k: int = 10) -> DataFrame:
    """The ``k`` stations with the highest ``value`` in each year: ``(year, position, station_id, value)``.

    Stations without the value that year are left out; ties go to the lower
    station id. ``row_number() <= k`` lets Spark keep only the leading ``k``
    rows per year inside each task before the exchange, so a year's final
    task receives at most ``k`` rows per input partition, however many
    stations report that year.
    """
    order = Window.partitionBy("year").orderBy(F.desc(value), F.asc("station_id"))
    return (year_means.where(F.col(value).isNotNull())
            .select("year", F.row_number().over(order).cast("int").alias("position"), "station_id", value)
            .where(F.col("position") <= k))


def summarize(raw: DataFrame, keys: Sequence[str] = ("station_id", "element", "batch_id")) -> DataFrame:
    """Mergeable partial sums ``(keys..., total, n)`` of kept temperature values."""
    return (kept_readings(raw)
            .groupBy(*keys)
            .agg(F.sum(F.col("value").cast("double")).alias("total"),
                 F.count(F.lit(1)).alias("n")))


def merge_summaries(*summaries: DataFrame, keys: Sequence[str] = ("station_id", "element")) -> DataFrame:
    """Merge sum/count tables made separately into count-weighted means per key."""
    union = summaries[0].select(*keys, "total", "n")
    for s in summaries[1:]:
        union = union.unionByName(s.select(*keys, "total", "n"))
    return (union.groupBy(*keys)
            .agg(F.sum("total").alias("total"), F.sum("n").cast("bigint").alias("n"))
            .withColumn("mean", F.try_divide(F.col("total"), F.col("n"))))


def readings_audit(raw: DataFrame) -> DataFrame:
    """Per delivery batch: rows, missing values, late rows, repeats and re-deliveries.

    * ``n_repeated``: rows beyond the first among rows of the batch equal in
      every column (nulls compare equal).
    * ``n_redelivered``: rows whose (station_id, obs_date, element, value)
      also occurs in an earlier batch.
    """
    basic = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_value"),
        F.count(F.when(observation_year() < F.col("batch_id"), 1)).alias("n_late"),
        F.count(F.when(F.col("q_flag").isNotNull(), 1)).alias("n_quality_flagged"),
    )
    all_columns = raw.columns
    repeated = (raw.groupBy(*all_columns).count()
                .groupBy("batch_id")
                .agg(F.sum(F.col("count") - 1).alias("n_repeated")))
    # Pre-aggregating per (key, batch) bounds every key's window partition
    # by the number of batches, however often a single reading repeats.
    key = ["station_id", "obs_date", "element", "value"]
    per_batch = raw.groupBy(*key, "batch_id").agg(F.count(F.lit(1)).alias("rows"))
    redelivered = (per_batch
                   .withColumn("first_batch", F.min("batch_id").over(Window.partitionBy(*key)))
                   .where(F.col("batch_id") > F.col("first_batch"))
                   .groupBy("batch_id")
                   .agg(F.sum("rows").alias("n_redelivered")))
    return (basic.join(repeated, "batch_id", "left")
            .join(redelivered, "batch_id", "left")
            .select(
                "batch_id", "n_rows", "n_null_value", "n_late",
                F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
                F.coalesce("n_redelivered", F.lit(0)).cast("bigint").alias("n_redelivered"),
                "n_quality_flagged",
            ))
