"""Current readings from several CSV deliveries, and departures from monthly normals. All rows are made up."""

import datetime
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cairn.operators.stations import yearly_departures
from cairn.plans import stations
from cairn.sources import readings as src

# station, day, element, value, four other cells, batch, load time
DELIVERIES = {
    "2001": ['S1,20010101,TMAX,10,,,,0700,2001,2002-01-01T00:00:00.000001Z',
             'S1,20010101,TMAX,11,,,,,2001,2002-01-01T00:00:00.000002Z',      # loaded a microsecond later
             'S1,20010102,TMAX,5,,,,,2001,2002-01-01T00:00:00.000001Z',
             '" a,""b\\ ",20010101,TMIN,-3,,,,,2001,2002-01-01T00:00:00.000001Z',  # a name with blanks and quotes
             's1,20010101,TMAX,1,,,,,2001,2002-01-01T00:00:00.000001Z'],
    "2002": ['S1,20010101,TMAX,9,,X,,,2002,2000-01-01T00:00:00.000000Z',      # a later batch, loaded earlier
             'S1,20010102,TMAX,,,,,,2002,2003-01-01T00:00:00.000000Z',        # no value: the old one stays
             'S1,20010102,PRCP,7,,,,,2002,2003-01-01T00:00:00.000000Z',
             'S1,20010102,PRCP,8,,,,,2002,2003-01-01T00:00:00.000000Z',       # a tie: the greater value
             'S1,20010230,TMAX,4,,,,,2002,2003-01-01T00:00:00.000000Z',
             'S1,2001-01-03,TMAX,4,,,,,2002,2003-01-01T00:00:00.000000Z',
             'S1,,TMAX,,,,,,2002,2003-01-01T00:00:00.000000Z'],
    "old": ['S2,19990101,TMAX,3,,,,0800'],                                    # without load metadata
    "empty": [],
}
NEW_YEAR = datetime.date(2001, 1, 1)
CURRENT = {("S1", NEW_YEAR, "TMAX"): (9.0, 2002), ("S1", datetime.date(2001, 1, 2), "TMAX"): (5.0, 2001),
           ("S1", datetime.date(2001, 1, 2), "PRCP"): (8.0, 2002), (' a,"b\\ ', NEW_YEAR, "TMIN"): (-3.0, 2001),
           ("s1", NEW_YEAR, "TMAX"): (1.0, 2001), ("S2", datetime.date(1999, 1, 1), "TMAX"): (3.0, None)}


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("deliveries")
    for name, lines in DELIVERIES.items():
        (folder / f"{name}.csv").write_text("".join(line + "\n" for line in lines))
    return [str(folder / f"{name}.csv") for name in DELIVERIES]


def test_file_order_and_repeated_files_change_nothing(spark, files, tmp_path):
    for number, deliveries in enumerate([files, files[::-1], [*files, files[1], files[0]]]):
        rows = stations.current_readings(spark, deliveries, str(tmp_path / str(number))).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == CURRENT
        assert len(rows) == len(CURRENT)


def test_unusable_rows_are_stored_with_a_reason(spark, files, tmp_path):
    current, refused = src.load_current_readings(src.read_csv_readings(spark, *files), str(tmp_path / "out"))
    assert sorted((r["obs_date"] or "", r["reason"]) for r in refused.collect()) == [
        ("", "bad_date"), ("2001-01-03", "bad_date"), ("20010102", "null_value"), ("20010230", "bad_date")]
    assert spark.read.parquet(str(tmp_path / "out" / "current")).count() == current.count() == len(CURRENT)


RAW = "station_id string, obs_date string, element string, value int"


def test_departures_by_hand(spark):
    rows = [("A", "20000105", "TMAX", 10), ("A", "20000106", "TMAX", 20), ("A", "20010105", "TMAX", 30),  # normal 20
            ("A", "20010705", "TMAX", 100),                                                               # normal 100
            ("B", "20010105", "TMAX", 7), ("B", "20010105", "TMAX", 7), ("B", "20000105", "TMAX", 1),      # normal 5
            ("B", "20000105", "PRCP", 1), ("B", "20000230", "TMAX", 1), ("B", "20000101", "TMIN", None)]
    found = {(r["year"], r["element"]): (r["n_stations"], r["mean_departure"]) for r in yearly_departures(spark.createDataFrame(rows, RAW)).collect()}
    # A: -5 in 2000; (10 + 0) / 2 in 2001. B: -4 in 2000; 2 in 2001.
    assert found == {(2000, "TMAX"): (2, pytest.approx(-4.5)), (2001, "TMAX"): (2, pytest.approx(3.5))}


def test_warmer_stations_depart_alike(spark, sf_small):
    raw = src.read_raw_readings(spark, os.path.join(sf_small, "weather_readings.parquet"))
    station = raw.groupBy("station_id").count().orderBy(F.desc("count")).first()[0]
    moved = raw.withColumn("value", F.when(F.col("station_id") == station, F.col("value") + 1000).otherwise(F.col("value")))
    before, after = ({(r["year"], r["element"]): r["mean_departure"] for r in yearly_departures(df).collect()} for df in (raw, moved))
    assert before.keys() == after.keys()
    assert all(after[key] == pytest.approx(value, abs=1e-6) for key, value in before.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_departures_equal_their_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW weather_readings AS SELECT * FROM '{path}/weather_readings.parquet'")
    want = {row[:3]: row[3] for row in con.execute(stations.YEARLY_DEPARTURES_SQL).fetchall()}
    found = {tuple(r)[:3]: r[3] for r in stations.yearly_temperature_departures(spark, path).collect()}
    assert found.keys() == want.keys()
    assert all(found[key] == pytest.approx(value, abs=1e-6) for key, value in want.items())
