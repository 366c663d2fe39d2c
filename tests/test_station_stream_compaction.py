"""Streamed station means: compaction between deliveries keeps every key's current sums."""

import datetime

import pytest

from cairn.operators import stations
from cairn.sources.readings import RAW_READINGS_SCHEMA
from cairn.streaming import stations as st


def _row(station, day, element, value, batch):
    return (station, day, element, value, None, None, None, None, batch, datetime.datetime(2000 + batch, 1, 1))


# Made-up deliveries in arrival order; the last one brings a late 1990 reading.
DELIVERIES = [
    [_row("S1", "19900101", "TMAX", 100, 1), _row("S1", "19900101", "TMIN", -5, 1), _row("S2", "19900102", "TMAX", 7, 1)],
    [_row("S1", "19910101", "TMAX", 50, 2), _row("S2", "19910101", "TMIN", 3, 2), _row("S3", "19910101", "PRCP", 9, 2)],
    [_row("S1", "19900105", "TMAX", 40, 3), _row("S3", "19910102", "TMAX", None, 3), _row("S2", "19900103", "TMAX", 1, 3)],
]


def _means(df, keys):
    return {tuple(r[k] for k in keys): (r["mean_tmin"], r["mean_tmax"]) for r in df.collect()}


@pytest.mark.parametrize("keys", [st.STATION_KEYS, st.STATION_YEAR_KEYS])
def test_compaction_between_deliveries(spark, tmp_path, keys):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    seen = []
    for i, rows in enumerate(DELIVERIES):
        spark.createDataFrame(rows, RAW_READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        seen += rows
        st.start_means_stream(spark, landing, table, ckpt, keys).awaitTermination()
        raw = spark.createDataFrame(seen, RAW_READINGS_SCHEMA)
        batch = stations.station_means(raw) if keys == st.STATION_KEYS else stations.station_year_means(raw)
        want = _means(batch, keys)
        # Before compacting, the read merges the snapshot with the newer batches.
        assert _means(st.read_means(spark, table, keys), keys) == want
        assert st.compact_means(spark, table, keys) is not None
        assert _means(st.read_means(spark, table, keys), keys) == want
    final = _means(st.read_means(spark, table, keys), keys)
    if keys == st.STATION_KEYS:
        assert final[("S1",)] == (-5.0, pytest.approx(190.0 / 3))
    else:
        assert final[("S1", 1990)] == (-5.0, 70.0)


def test_compacting_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "table")
    assert st.compact_means(spark, table) is None
    assert st.read_means(spark, table).count() == 0
