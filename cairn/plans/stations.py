"""Station statistics jobs over a data folder holding ``weather_readings``.

Each function takes a session and the folder with the tables and returns the
job's result as a DataFrame; jobs that produce files write them below the
shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import reports, stations
from cairn.operators.upsert import merge_batches
from cairn.session import table_path, work_dir
from cairn.sources import readings as src
from cairn.sources.text import read_lines, write_lines

READINGS = "weather_readings"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_raw_readings(spark, table_path(data_dir, READINGS))


def select_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMIN/TMAX rows with a value, typed, repeats kept."""
    return stations.select_measures(_raw(spark, data_dir))


def station_mean_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily maximum temperature per station."""
    return stations.station_mean(_raw(spark, data_dir), "TMAX", "mean_tmax")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so a report and the result share one computation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def station_temperature_means(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean TMIN and TMAX per station, also written as the tab-separated report.

    The readings are scanned once: the means are stored as a table (one row
    per station), and the report and the returned result both read it.
    """
    base = out or work_dir(spark, "station-means-report")
    means = _stored(stations.station_means(_raw(spark, data_dir)), f"{base}/means")
    write_lines(reports.station_means_lines(means), f"{base}/lines")
    return means


def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year."""
    return stations.station_year_means(_raw(spark, data_dir))


def station_yearly_series(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Year-ordered series of yearly means per station, also written as a report."""
    base = out or work_dir(spark, "station-series-report")
    series = _stored(stations.station_series(src.read_raw_readings(spark, *_yearly_inputs(data_dir))),
                     f"{base}/series")
    write_lines(reports.station_series_lines(series), f"{base}/lines")
    return series


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest TMIN and highest TMAX of every station, with the day each occurred."""
    return stations.station_extremes(_raw(spark, data_dir))


def yearly_tmax_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per calendar year, the ``k`` stations with the highest mean daily maximum."""
    tmax = _raw(spark, data_dir).where(F.col("element") == "TMAX")
    return stations.yearly_leaders(stations.station_year_means(tmax), "mean_tmax", k)


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each station's year with both temperature readings, to flag thin yearly means."""
    return stations.year_coverage(_raw(spark, data_dir))


STATION_YEAR_COVERAGE_SQL = """
WITH days AS (
  SELECT station_id, obs_date, CAST(substr(obs_date, 1, 4) AS INT) AS year,
         bool_or(element = 'TMIN') AND bool_or(element = 'TMAX')
           AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL AND length(obs_date) = 8 AS counts
  FROM weather_readings
  WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL AND regexp_matches(obs_date, '^[0-9]{4}')
  GROUP BY station_id, obs_date)
SELECT station_id, year, count(*) FILTER (WHERE counts) AS n_days,
       count(*) FILTER (WHERE counts) / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS share
FROM days GROUP BY station_id, year
"""


def _yearly_inputs(data_dir: str) -> list[str]:
    # The delivery table is one input here; the reader accepts any number of yearly files.
    return [table_path(data_dir, READINGS)]


def yearly_temperature_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's mean departure from the stations' monthly normals, for TMIN and TMAX."""
    return stations.yearly_departures(_raw(spark, data_dir))


def current_readings(spark: SparkSession, deliveries: Sequence[str], out: str | None = None) -> DataFrame:
    """Read all yearly CSV deliveries in one run and store the latest value of every reading.

    Rows without a real date or a value are stored apart, with the reason.
    """
    raw = src.read_csv_readings(spark, *deliveries)
    return src.load_current_readings(raw, out or work_dir(spark, "current-readings"))[0]


def corrected_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the change log to the delivered readings and store what is valid now.

    Changes that can't be applied are stored under ``refused``, with the reason.
    """
    out = out or work_dir(spark, "corrected-readings")
    changes = spark.read.schema(src.CHANGES_SCHEMA).parquet(table_path(data_dir, "reading_changes"))
    reason = src.change_rejection()
    changes.withColumn("reason", reason).where("reason is not null").write.parquet(f"{out}/refused")
    current = src.latest_readings(_raw(spark, data_dir).where(src.rejection_reason().isNull()))
    return _stored(src.corrected(current, changes.where(reason.isNull())), f"{out}/readings")


def station_means_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station means report, written as text and read back."""
    out = work_dir(spark, "station-means-lines")
    write_lines(reports.station_means_lines(stations.station_means(_raw(spark, data_dir))), out)
    return read_lines(spark, out)


def station_series_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station series report, written as text and read back."""
    out = work_dir(spark, "station-series-lines")
    write_lines(reports.station_series_lines(stations.station_series(_raw(spark, data_dir))), out)
    return read_lines(spark, out)


def batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of kept values per station, element and delivery batch."""
    return stations.summarize(_raw(spark, data_dir), ("station_id", "element", "batch_id"))


def merge_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch summaries merged into weighted means per station and element."""
    per_batch = stations.summarize(_raw(spark, data_dir), ("station_id", "element", "batch_id"))
    return stations.merge_summaries(per_batch)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated readings; unusable rows go to a quarantine table beside them."""
    base = work_dir(spark, "load-readings")
    valid, _ = src.load_readings(_raw(spark, data_dir), f"{base}/readings", f"{base}/quarantine")
    return valid


def readings_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per delivery batch."""
    return stations.readings_audit(_raw(spark, data_dir))


def upsert_station_summaries(spark: SparkSession, data_dir: str, store: str | None = None,
                             stop_after: int | None = None) -> DataFrame:
    """Station summary table maintained by merging deliveries in batch order.

    Re-running with the same ``store`` resumes after the last committed batch.
    """
    store = store or work_dir(spark, "station-summaries")
    keys = ("station_id", "element")
    per_batch = stations.summarize(_raw(spark, data_dir), (*keys, "batch_id"))
    table = merge_batches(spark, store, per_batch, keys, stop_after=stop_after)
    return table.select(*keys, "total", "n",
                        F.try_divide(F.col("total"), F.col("n")).alias("mean"),
                        "last_batch_id")


KEPT = "element IN ('TMIN', 'TMAX') AND value IS NOT NULL"

STATION_MEAN_TMAX_SQL = """
SELECT station_id, avg(CAST(value AS DOUBLE)) AS mean_tmax
FROM weather_readings WHERE element = 'TMAX' AND value IS NOT NULL
GROUP BY station_id
"""

STATION_MEANS_SQL = f"""
SELECT station_id,
       avg(CASE WHEN element = 'TMIN' THEN CAST(value AS DOUBLE) END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN CAST(value AS DOUBLE) END) AS mean_tmax
FROM weather_readings WHERE {KEPT}
GROUP BY station_id
"""

STATION_YEAR_MEANS_SQL = f"""
SELECT station_id, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
       avg(CASE WHEN element = 'TMIN' THEN CAST(value AS DOUBLE) END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN CAST(value AS DOUBLE) END) AS mean_tmax
FROM weather_readings WHERE {KEPT}
GROUP BY 1, 2
"""

STATION_EXTREMES_SQL = """
WITH k AS (
  SELECT station_id, element, CAST(value AS DOUBLE) AS v, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS d
  FROM weather_readings
  WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL AND regexp_full_match(obs_date, '[0-9]{8}')),
kd AS (SELECT * FROM k WHERE d IS NOT NULL),
lo AS (SELECT station_id, v, d, row_number() OVER (PARTITION BY station_id ORDER BY v, d) AS rn
       FROM kd WHERE element = 'TMIN'),
hi AS (SELECT station_id, v, d, row_number() OVER (PARTITION BY station_id ORDER BY v DESC, d) AS rn
       FROM kd WHERE element = 'TMAX')
SELECT s.station_id, lo.v AS min_tmin, lo.d AS min_tmin_date, hi.v AS max_tmax, hi.d AS max_tmax_date
FROM (SELECT DISTINCT station_id FROM kd) s
LEFT JOIN lo ON lo.station_id = s.station_id AND lo.rn = 1
LEFT JOIN hi ON hi.station_id = s.station_id AND hi.rn = 1
"""

YEARLY_TMAX_LEADERS_SQL = """
SELECT year, position, station_id, mean_tmax FROM (
  SELECT year, station_id, mean_tmax,
         CAST(row_number() OVER (PARTITION BY year ORDER BY mean_tmax DESC, station_id) AS INTEGER) AS position
  FROM (SELECT station_id, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
               avg(CAST(value AS DOUBLE)) AS mean_tmax
        FROM weather_readings WHERE element = 'TMAX' AND value IS NOT NULL
        GROUP BY 1, 2))
WHERE position <= 10
"""

TEMPERATURE_READINGS_SQL = f"""
SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
       CAST(value AS DOUBLE) AS value
FROM weather_readings WHERE {KEPT}
"""

BATCH_SUMMARIES_SQL = f"""
SELECT station_id, element, batch_id, sum(CAST(value AS DOUBLE)) AS total, count(*) AS n
FROM weather_readings WHERE {KEPT}
GROUP BY 1, 2, 3
"""

MERGED_SUMMARIES_SQL = f"""
SELECT station_id, element, sum(CAST(value AS DOUBLE)) AS total, count(*) AS n,
       sum(CAST(value AS DOUBLE)) / count(*) AS mean
FROM weather_readings WHERE {KEPT}
GROUP BY 1, 2
"""

UPSERTED_SUMMARIES_SQL = f"""
SELECT station_id, element, sum(CAST(value AS DOUBLE)) AS total, count(*) AS n,
       sum(CAST(value AS DOUBLE)) / count(*) AS mean, max(batch_id) AS last_batch_id
FROM weather_readings WHERE {KEPT}
GROUP BY 1, 2
"""

VALID_READINGS_SQL = """
SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
       CAST(value AS DOUBLE) AS value
FROM weather_readings
WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
  AND value IS NOT NULL
"""

READINGS_AUDIT_SQL = """
WITH basic AS (
  SELECT batch_id, count(*) AS n_rows,
         count(*) FILTER (WHERE value IS NULL) AS n_null_value,
         count(*) FILTER (WHERE CAST(substr(obs_date, 1, 4) AS INTEGER) < batch_id) AS n_late,
         count(*) FILTER (WHERE q_flag IS NOT NULL) AS n_quality_flagged
  FROM weather_readings GROUP BY batch_id),
rep AS (
  SELECT batch_id, sum(c - 1) AS n_repeated FROM (
    SELECT batch_id, count(*) AS c FROM weather_readings
    GROUP BY station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time,
             batch_id, loaded_at) GROUP BY batch_id),
redel AS (
  SELECT w.batch_id, count(*) AS n_redelivered
  FROM weather_readings w JOIN (
    SELECT station_id, obs_date, element, value, min(batch_id) AS first_batch
    FROM weather_readings GROUP BY 1, 2, 3, 4) f
  ON w.station_id = f.station_id AND w.obs_date = f.obs_date AND w.element = f.element
     AND w.value IS NOT DISTINCT FROM f.value
  WHERE w.batch_id > f.first_batch GROUP BY w.batch_id)
SELECT b.batch_id, b.n_rows, b.n_null_value, b.n_late,
       CAST(coalesce(r.n_repeated, 0) AS BIGINT) AS n_repeated,
       CAST(coalesce(d.n_redelivered, 0) AS BIGINT) AS n_redelivered,
       b.n_quality_flagged
FROM basic b LEFT JOIN rep r USING (batch_id) LEFT JOIN redel d USING (batch_id)
"""

YEARLY_DEPARTURES_SQL = f"""
WITH kept AS (
  SELECT station_id, element, value, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day
  FROM weather_readings WHERE {KEPT} AND regexp_full_match(obs_date, '[0-9]{{8}}')),
departures AS (
  SELECT station_id, element, year(day) AS year,
         value - avg(value) OVER (PARTITION BY station_id, element, month(day)) AS departure
  FROM kept WHERE day IS NOT NULL),
by_station AS (
  SELECT station_id, element, year, avg(departure) AS departure FROM departures GROUP BY ALL)
SELECT year, element, count(*) AS n_stations, avg(departure) AS mean_departure FROM by_station GROUP BY year, element
"""

CURRENT_READINGS_SQL = """
SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
       CAST(value AS DOUBLE) AS value, batch_id
FROM weather_readings
WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element
                           ORDER BY batch_id DESC, loaded_at DESC, value DESC) = 1
"""

CORRECTED_READINGS_SQL = f"""
WITH current AS ({CURRENT_READINGS_SQL}),
last AS (
  SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element, change_id, kind, value
  FROM reading_changes
  WHERE regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
    AND (kind = 'delete' OR kind IN ('insert', 'update') AND value IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY change_id DESC) = 1)
SELECT station_id, obs_date, element,
       CASE WHEN last.kind IS NULL THEN current.value ELSE CAST(last.value AS DOUBLE) END AS value, change_id
FROM current FULL JOIN last USING (station_id, obs_date, element)
WHERE last.kind IS DISTINCT FROM 'delete'
"""
