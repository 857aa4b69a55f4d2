"""Jobs run again on grown, repeated or awkward input; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from roomsense import tables
from roomsense.operators import detectors as D
from roomsense.plans import archive
from roomsense.sources import messages as M
from roomsense.sources import meter
from roomsense.streaming import engine as E

START = 1_772_409_600_000


def sensor_rows(spark, *values):
    """Messages of (topic, value), one offset each."""
    rows = [(topic, 0, at, dt.datetime(2026, 3, 2), value) for at, (topic, value) in enumerate(values)]
    return spark.createDataFrame(rows, tables.SENSOR_MESSAGES_SCHEMA)


def reading(measure: str, ts_ms: int, value: float = 20.0) -> tuple[str, str]:
    return f"{measure}_topic", json.dumps({"roomId": "r", "timestamp": ts_ms, measure: value})


def test_text_after_an_object_is_malformed(spark):
    good = reading("temperature", START)[1]
    values = [good, f" {good}\n", f"{good} junk", f"{good}{good}", f"{good}]", f"{good},1", f'{good}],"x']
    decoded = M.decode_sensor_json(sensor_rows(spark, *[("temperature_topic", value) for value in values]))
    reasons = {row.kafka_offset: row.reason for row in decoded.collect()}
    assert [reasons[at] for at in range(len(values))] == [None, None] + ["malformed"] * 5


def test_revised_occupancy_replaces_the_stored_row(spark, tmp_path):
    rows = [(at, "r", START + at * 1000, 20.0 + 10 * (at == 3), 40.0, 1.0, 0.0) for at in range(4)]
    for count in (3, 4, 4):
        readings = spark.createDataFrame(rows[:count], tables.ROOM_READINGS_SCHEMA)
        folder = str(tmp_path / f"tables{count}")
        readings.write.mode("overwrite").parquet(f"{folder}/room_readings.parquet")
        stored = archive.occupancy_to_records(spark, folder, log_path=str(tmp_path / "log"))
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, D.occupancy_to_records(readings).collect()))


def stream(spark, tmp_path, *batches):
    """Made-up messages as a stream that reads one batch at a time; call it again to add batches."""
    for messages in batches:
        folder = tmp_path / "feed" / f"{len(list((tmp_path / 'feed').glob('*'))):03d}"
        messages.coalesce(1).write.parquet(str(folder))
    return E.stream_folder(spark, str(tmp_path / "feed" / "*"), tables.SENSOR_MESSAGES_SCHEMA, 1)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "meter.csv").write_text("humidity,use [kW],extra,time,temperature\n55,1.5,x,1772409600,21\n")
    row = meter.read_meter_csv_files(spark, str(tmp_path)).first()
    assert (row.time, row.temperature, row.humidity, row.use_kw, row.gen_kw) == ("1772409600", "21", "55", "1.5", None)
    assert meter.read_meter_csv(spark.createDataFrame(
        [("9223372036854775807", *[None] * 8)], tables.METER_ROWS_SCHEMA)).where(F.col("ts_ms").isNotNull()).count() == 0
