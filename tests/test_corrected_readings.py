"""A change log applied to readings, against applying it change by change. All rows are made up."""

import random

from cairn.plans import stations
from cairn.sources.readings import CHANGES_SCHEMA, RAW_READINGS_SCHEMA


def test_the_log_is_applied_in_order(spark, tmp_path):
    chosen = random.Random(2)
    days = ["20010101", "20010102", "20010230", "2001-01-03", ""]
    raw = {(s, d, "TMAX"): chosen.randint(0, 99) for s in "ABCDEF" for d in days[:2]}
    changes = [(i, chosen.choice(["insert", "update", "delete", "delete", "Delete", None]), chosen.choice("ABCDEFGH"), "TMAX",
                chosen.choice([*days[:2] * 3, *days]), chosen.choice([None, 5, 6, 7])) for i in range(90)]
    rows = [(*key, value, *[None] * 4, 2001, None) for key, value in raw.items() if key[0] != "F"]
    spark.createDataFrame(rows, RAW_READINGS_SCHEMA).write.parquet(str(tmp_path / "weather_readings.parquet"))
    shuffled = chosen.sample(changes, len(changes))
    spark.createDataFrame(shuffled, CHANGES_SCHEMA).repartition(3).write.parquet(str(tmp_path / "reading_changes.parquet"))

    want = {key: (float(value), None) for key, value in raw.items() if key[0] != "F"}
    refused = 0
    for number, kind, station, element, day, value in changes:
        if kind not in ("insert", "update", "delete") or day not in days[:2] or (kind != "delete" and value is None):
            refused += 1
        elif kind == "delete":
            want.pop((station, day, element), None)
        else:
            want[station, day, element] = (float(value), number)
    found = stations.corrected_readings(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {(r["station_id"], r["obs_date"].strftime("%Y%m%d"), r["element"]): (r["value"], r["change_id"]) for r in found} == want
    stored = spark.read.parquet(str(tmp_path / "out" / "refused"))
    assert stored.count() == refused
    assert {r["reason"] for r in stored.select("reason").distinct().collect()} == {"bad_kind", "bad_date", "null_value"}
