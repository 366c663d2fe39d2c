"""Station statistics: literal cases, split laws and odd rows."""

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cairn.operators import reports, stations
from cairn.operators.upsert import merge_batches
from cairn.sources import readings as src

RAW = "station_id string, obs_date string, element string, value int, batch_id int"
ROWS = [
    ("S1", "18810101", "TMAX", 40, 1),
    ("S1", "18800101", "TMAX", 10, 1),
    ("S1", "18800102", "TMAX", 25, 2),
    ("S1", "18800101", "TMIN", -10, 2),
    ("S2", "18800101", "TMIN", 5, 1),
    ("S3", "18800101", "PRCP", 7, 1),
    ("S3", "18800101", "tmax", 7, 1),      # wrong case: not a temperature
    ("S2", "18800105", "TMAX", None, 3),    # missing value: ignored
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW)


def test_station_means(raw):
    got = {r["station_id"]: (r["mean_tmin"], r["mean_tmax"]) for r in stations.station_means(raw).collect()}
    assert got == {"S1": (-10.0, 25.0), "S2": (5.0, None)}


def test_missing_fill_per_element(raw):
    got = {r["station_id"]: (r["mean_tmin"], r["mean_tmax"])
           for r in stations.station_means(raw, missing={"mean_tmax": 0.0}).collect()}
    assert got["S2"] == (5.0, 0.0)


def test_series_in_year_order(raw):
    got = {r["station_id"]: [tuple(e) for e in r["series"]] for r in stations.station_series(raw).collect()}
    assert got["S1"] == [(1880, -10.0, 17.5), (1881, None, 40.0)]


def test_report_layouts(raw):
    means = [r["line"] for r in reports.station_means_lines(stations.station_means(raw)).collect()]
    assert sorted(means) == ["S1\t-10.0,25.0", "S2\t5.0,NaN"]
    series = {r["line"] for r in reports.station_series_lines(stations.station_series(raw)).collect()}
    assert "S1, [(1880, -10.0, 17.5),(1881, 0.0, 40.0)]" in series


def test_double_text_layout(spark):
    df = spark.createDataFrame([(9.479427740076897E-4,), (154.0,), (-10.5,), (1.0e7,)], "x double")
    assert [r[0] for r in df.select(reports.double_text("x")).collect()] == \
        ["9.479427740076897E-4", "154.0", "-10.5", "1.0E7"]


def test_merged_summaries_equal_direct_means(raw):
    per_batch = stations.summarize(raw)
    merged = {(r["station_id"], r["element"]): r["mean"] for r in stations.merge_summaries(per_batch).collect()}
    direct = stations.station_means(raw).collect()
    for r in direct:
        if r["mean_tmax"] is not None:
            assert merged[(r["station_id"], "TMAX")] == pytest.approx(r["mean_tmax"])
        if r["mean_tmin"] is not None:
            assert merged[(r["station_id"], "TMIN")] == pytest.approx(r["mean_tmin"])


def test_upsert_resumes_without_double_counting(spark, raw, tmp_path):
    per_batch = stations.summarize(raw)
    store = str(tmp_path / "store")
    merge_batches(spark, store, per_batch, ("station_id", "element"), stop_after=1)
    table = merge_batches(spark, store, per_batch, ("station_id", "element"))
    got = {(r["station_id"], r["element"]): (r["total"], r["n"], r["last_batch_id"]) for r in table.collect()}
    assert got[("S1", "TMAX")] == (75.0, 3, 2)
    assert got[("S2", "TMIN")] == (5.0, 1, 1)
    again = merge_batches(spark, store, per_batch, ("station_id", "element"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_validation_quarantines_with_reason(spark):
    rows = [("S1", "19860230", "TMAX", 1, 1), ("S1", "1986010", "TMAX", None, 1),
            ("S1", "19860101", "TMAX", None, 1), ("S1", "19860101", "TMAX", 3, 1)]
    raw = spark.createDataFrame(rows, RAW)
    valid, bad = src.validate_readings(raw)
    assert valid.count() == 1
    assert sorted(r["reason"] for r in bad.collect()) == ["bad_date", "bad_date", "null_value"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_means_match_sql_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder, "weather_readings.parquet")
    got = {r["station_id"]: (r["mean_tmin"], r["mean_tmax"])
           for r in stations.station_means(src.read_raw_readings(spark, path)).collect()}
    want = {r[0]: (r[1], r[2]) for r in duckdb.sql(f"""
        SELECT station_id, avg(value) FILTER (WHERE element = 'TMIN'), avg(value) FILTER (WHERE element = 'TMAX')
        FROM '{path}' WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL GROUP BY 1""").fetchall()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], nan_ok=True)


def test_station_means_plan_has_one_exchange(spark, sf_small):
    raw = src.read_raw_readings(spark, os.path.join(sf_small, "weather_readings.parquet"))
    plan = stations.station_means(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PushedFilters" in plan and "In(element" in plan
    assert F is not None


def test_yearly_leaders_ties_gaps_and_bound(spark):
    year_means = spark.createDataFrame(
        [(1990, "B", 30.0), (1990, "A", 30.0), (1990, "C", 10.0), (1990, "D", None), (1991, "C", 5.0)],
        "year int, station_id string, mean_tmax double")
    got = [tuple(r) for r in stations.yearly_leaders(year_means, k=2).orderBy("year", "position").collect()]
    assert got == [(1990, 1, "A", 30.0), (1990, 2, "B", 30.0), (1991, 1, "C", 5.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yearly_leaders_match_sql(spark, data_root, folder):
    from cairn.plans.stations import YEARLY_TMAX_LEADERS_SQL, yearly_tmax_leaders

    data_dir = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in yearly_tmax_leaders(spark, data_dir).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW weather_readings AS SELECT * FROM '{data_dir}/weather_readings.parquet'")
    want = sorted(con.execute(YEARLY_TMAX_LEADERS_SQL).fetchall())
    assert got == want
    assert len(got) > 0


def test_station_extremes_ties_and_gaps(spark):
    rows = [
        ("S1", "19900105", "TMIN", -30, 1), ("S1", "19900101", "TMIN", -30, 1), ("S1", "19900102", "TMIN", -5, 1),
        ("S1", "19900301", "TMAX", 250, 1), ("S1", "19900201", "TMAX", 250, 1), ("S1", "19900202", "TMAX", -1, 1),
        ("S2", "19910101", "TMAX", -20, 1), ("S2", "19910102", "TMAX", -40, 1),
        ("S2", "19910103", "TMIN", None, 1),
        ("S3", "19910101", "PRCP", 3, 1),
    ]
    got = {r["station_id"]: tuple(r)[1:] for r in stations.station_extremes(spark.createDataFrame(rows, RAW)).collect()}
    d = datetime.date
    assert got == {
        "S1": (-30.0, d(1990, 1, 1), 250.0, d(1990, 2, 1)),
        "S2": (None, None, -20.0, d(1991, 1, 1)),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_extremes_match_sql(spark, data_root, folder):
    from cairn.plans.stations import STATION_EXTREMES_SQL, station_extremes

    data_dir = os.path.join(data_root, folder)
    got = sorted(tuple(r) for r in station_extremes(spark, data_dir).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW weather_readings AS SELECT * FROM '{data_dir}/weather_readings.parquet'")
    want = sorted(con.execute(STATION_EXTREMES_SQL).fetchall())
    assert got == want


def test_malformed_dates_stop_no_report(spark):
    from cairn.operators import stations
    rows = [("S", "20000101", "TMIN", 1), ("S", "20000101", "TMAX", 3), ("S", "20000102", "TMIN", 5),
            ("S", "20001301", "TMIN", 1), ("S", "20001301", "TMAX", 1), ("S", "bad", "TMAX", 9), ("T", "19990101", "TMAX", None)]
    raw = spark.createDataFrame(rows, "station_id string, obs_date string, element string, value int")
    coverage = [tuple(r) for r in stations.year_coverage(raw).collect()]
    assert coverage == [("S", 2000, 1, 1 / 366)]
    assert {r["year"] for r in stations.station_year_means(raw).collect()} >= {2000}
