"""Meter CSV parsing, sensor split, feeder messages and meter pairing."""

from __future__ import annotations

import json
from roomsense.sources import meter as MT
from roomsense.tables import METER_ROWS_SCHEMA, meter_rows


def test_parsing_rules(spark):
    rows = [("1000", " 1.5 ", "nan", "", "NaN", "1012.0", "clear", "MTR-1", None),
            ("1000.0", "2", "0", "3.5", "40", None, None, None, None),
            ("total", None, None, None, None, None, None, None, None),
            ("12.5", "1", "1", "1", "1", None, None, None, None)]
    df = spark.createDataFrame(rows, METER_ROWS_SCHEMA)
    out = MT.read_meter_csv(df, "s").orderBy("use_kw").collect()
    assert [(r.ts_ms, r.use_kw, r.gen_kw, r.temperature, r.humidity) for r in out] == [
        (1_000_000, 1.5, None, None, None), (1_000_000, 2.0, 0.0, 3.5, 40.0)]
    assert MT.read_meter_csv(df, "ms").first().ts_ms == 1000
    assert MT.count_rejected(df).first().rejected_rows == 2


def test_split_and_messages_round_trip(spark, small_dir):
    meter = MT.read_meter_csv(meter_rows(spark, small_dir), "ms")
    split = MT.split_sensors(meter)
    assert split.count() == 3 * meter.count()
    msgs = MT.sensor_messages_from_split(split).collect()
    keys = {"temperature_topic": {"roomId", "timestamp", "temperature"},
            "humidity_topic": {"roomId", "timestamp", "humidity"},
            "energy_topic": {"roomId", "timestamp", "use", "gen"}}
    for m in msgs:
        obj = json.loads(m["value"])
        assert set(obj) == keys[m["topic"]]
        assert obj["roomId"] == m["room_id"] == "room1" and obj["timestamp"] == m["timestamp"]
        for k in keys[m["topic"]] - {"roomId", "timestamp"}:
            assert obj[k] == m[k]


def test_reads_headered_csv_files(spark, tmp_path):
    # A small made-up export in the CSV layout the meters write.
    text = ("time,use_kw,gen_kw,temperature,humidity,pressure,summary,meter_serial,note\n"
            "1772411965,0.5,0.0,3.2,85.2,1012.4,light rain,MTR-1,\n"
            "1772412025,nan,,2.6,80.1,1016.9,clear,MTR-1,\n"
            "total,,,,,,,,\n")
    (tmp_path / "export.csv").write_text(text)
    rows = MT.read_meter_csv_files(spark, str(tmp_path))
    out = MT.read_meter_csv(rows, "s").orderBy("ts_ms").collect()
    assert [(r.ts_ms, r.use_kw, r.gen_kw) for r in out] == [(1772411965000, 0.5, 0.0), (1772412025000, None, None)]
    assert MT.count_rejected(rows).first().rejected_rows == 1


def test_meter_jobs_match_sql(spark, small_dir, odd_dir):
    import duckdb
    from roomsense.tables import table_path
    for folder in (small_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW meter_rows AS SELECT * FROM read_parquet('{table_path(folder, 'meter_rows')}')")
        rows = meter_rows(spark, folder)
        for sql, df in ((MT.READ_METER_CSV_SQL, MT.read_meter_csv(rows, "s")),
                        (MT.SPLIT_SENSORS_SQL, MT.split_sensors(MT.read_meter_csv(rows, "ms")))):
            expected = sorted(con.execute(sql).fetchall(), key=repr)
            got = sorted((tuple(r) for r in df.collect()), key=repr)
            assert got == expected
