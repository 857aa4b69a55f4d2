"""Message decoders against an independent decoder built on the json module."""

from __future__ import annotations

import json
import math
import re

import pytest

from roomsense.sources import messages as M
from roomsense.tables import sensor_messages

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
MEASURES = {"temperature_topic": ("temperature",), "humidity_topic": ("humidity",), "energy_topic": ("use", "gen")}


def _load(value):
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _num(x):
    """(ok, value) for a number or plain-decimal string."""
    if isinstance(x, bool):
        return False, None
    if isinstance(x, (int, float)):
        return True, float(x)
    if isinstance(x, str) and PLAIN.fullmatch(x):
        return True, float(x)
    return False, None


def _whole(x):
    ok, v = _num(x)
    if not ok:
        return None
    if isinstance(x, int) and not isinstance(x, bool):
        return x
    if isinstance(x, str) and re.fullmatch(r"-?[0-9]+", x):
        return int(x)
    return int(v) if v == math.floor(v) else None


def strict(topic, value, allowed, measures, missing_zero):
    obj = _load(value)
    if obj is None:
        return "malformed", None
    if any(k not in allowed for k in obj):
        return "unknown_field", None
    if not isinstance(obj.get("roomId"), str):
        return "no_room", None
    if obj.get("timestamp") is None:
        return "no_time", None
    ts = _whole(obj["timestamp"])
    bad = ts is None
    for k in measures:
        if obj.get(k) is not None and not _num(obj[k])[0]:
            bad = True
    if bad:
        return "bad_number", None
    vals = {k: (_num(obj[k])[1] if obj.get(k) is not None else (0.0 if missing_zero else None)) for k in measures}
    return None, (obj["roomId"], ts, vals)


def expected_sensor(row):
    measures = MEASURES[row.topic]
    reason, out = strict(row.topic, row.value, ("roomId", "timestamp", *measures), measures, True)
    if reason:
        return reason, None
    room, ts, vals = out
    return None, (room, ts, vals.get("temperature"), vals.get("humidity"), vals.get("use"), vals.get("gen"))


def expected_reading(row):
    keys = ("roomId", "timestamp", "temperature", "humidity", "use", "gen", "energyConsumption")
    reason, out = strict(row.topic, row.value, keys, keys[2:], False)
    if reason:
        return reason, None
    room, ts, vals = out
    obj = json.loads(row.value)
    order = list(obj)
    use = vals["use"]
    if "energyConsumption" in obj and ("use" not in obj or order.index("energyConsumption") > order.index("use")):
        use = vals["energyConsumption"]
    return None, (room, ts, vals["temperature"], vals["humidity"], use, vals["gen"])


def _clean(t):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in t)


@pytest.fixture(scope="module", params=["small", "odd"])
def messages(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    df = sensor_messages(spark, folder)
    return df, df.toPandas()


def test_strict_sensor_decoder(messages):
    df, pdf = messages
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.reason, None if r.reason else _clean(
        (r.room_id, r.ts_ms, r.temperature, r.humidity, r.use_kw, r.gen_kw)))
        for r in M.decode_sensor_json(df).collect()}
    expected = {}
    for r in pdf.itertuples():
        if r.topic in MEASURES:
            expected[(r.topic, r.kafka_partition, r.kafka_offset)] = expected_sensor(r)
    assert got.keys() == expected.keys()
    bad = [k for k in expected if got[k] != expected[k]]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:5]]


def test_strict_reading_decoder(messages):
    df, pdf = messages
    got = {(r.kafka_partition, r.kafka_offset): (r.reason, None if r.reason else _clean(
        (r.room_id, r.ts_ms, r.temperature, r.humidity, r.use_kw, r.gen_kw)))
        for r in M.decode_reading_json(df).collect()}
    expected = {(r.kafka_partition, r.kafka_offset): expected_reading(r)
                for r in pdf.itertuples() if r.topic == "room_data_topic"}
    assert got == expected


def test_lenient_decoder(messages):
    df, pdf = messages

    def lenient(x, whole=False):
        if isinstance(x, bool):
            return int(x) if whole else float(x)
        if x is None:
            return 0 if whole else 0.0
        ok, v = _num(x)
        if not ok:
            return 0 if whole else 0.0
        return int(v) if whole else v

    expected = {}
    for r in pdf.itertuples():
        obj = _load(r.value)
        key = (r.topic, r.kafka_partition, r.kafka_offset)
        if obj is None:
            expected[key] = ("malformed", None)
            continue
        room = obj["roomId"] if "roomId" in obj else "unknown"
        room = "null" if room is None else (room if isinstance(room, str) else
                                            ("" if isinstance(room, (dict, list)) else json.dumps(room)))
        vals = tuple(lenient(obj[k]) if k in obj else None for k in ("temperature", "humidity", "use", "gen"))
        ts = lenient(obj["timestamp"], True) if "timestamp" in obj else None
        expected[key] = (None, (room, ts, *vals))
    got = {(r.topic, r.kafka_partition, r.kafka_offset): (r.reason, None if r.reason else _clean(
        (r.room_id, r.ts_ms, r.temperature, r.humidity, r.use_kw, r.gen_kw)))
        for r in M.decode_lenient_json(df).collect()}
    bad = [k for k in expected if got.get(k) != expected[k]]
    assert not bad, [(k, got.get(k), expected[k]) for k in bad[:5]]


def test_handmade_messages(spark):
    # Made-up payloads covering the coercion rules.
    rows = [
        ("temperature_topic", 0, 1, '{"roomId": " Room1", "timestamp": "1000", "temperature": "22.5"}'),
        ("temperature_topic", 0, 2, '{"roomId": "r", "timestamp": 1000.0, "temperature": null}'),
        ("temperature_topic", 0, 3, '{"roomId": "r", "timestamp": 1000.5, "temperature": 1}'),
        ("temperature_topic", 0, 4, '{"roomId": "r", "timestamp": 1000, "temperature": "22,5"}'),
        ("temperature_topic", 0, 5, '{"roomId": "r", "timestamp": 1000, "temperature": 1, "fw": "2"}'),
        ("temperature_topic", 0, 6, '{"roomId": null, "timestamp": 1000}'),
        ("temperature_topic", 0, 7, '{"roomId": "r"}'),
        ("temperature_topic", 0, 8, '{"roomId": "r", "timestamp": 10'),
        ("temperature_topic", 0, 9, None),
        ("humidity_topic", 0, 1, '[1, 2]'),
    ]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string") \
        .selectExpr("*", "current_timestamp() as kafka_ts")
    got = {(r.topic, r.kafka_offset): (r.reason, r.room_id, r.ts_ms, r.temperature)
           for r in M.decode_sensor_json(df).collect()}
    assert got[("temperature_topic", 1)] == (None, " Room1", 1000, 22.5)
    assert got[("temperature_topic", 2)] == (None, "r", 1000, 0.0)
    assert got[("temperature_topic", 3)][0] == "bad_number"
    assert got[("temperature_topic", 4)][0] == "bad_number"
    assert got[("temperature_topic", 5)][0] == "unknown_field"
    assert got[("temperature_topic", 6)][0] == "no_room"
    assert got[("temperature_topic", 7)][0] == "no_time"
    assert got[("temperature_topic", 8)][0] == "malformed"
    assert got[("temperature_topic", 9)][0] == "malformed"
    assert got[("humidity_topic", 1)][0] == "malformed"


def test_strict_sensor_decoder_matches_sql(spark, small_dir, odd_dir):
    import duckdb
    from roomsense.tables import table_path
    for folder in (small_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{table_path(folder, 'sensor_messages')}')")
        expected = {r[:3]: (r[9], r[3:9] if r[9] is None else None) for r in con.execute(M.TYPED_DECODE_SQL).fetchall()}
        got = {(r.topic, r.kafka_partition, r.kafka_offset):
               (r.reason, (r.room_id, r.ts_ms, r.temperature, r.humidity, r.use_kw, r.gen_kw) if r.reason is None else None)
               for r in M.decode_sensor_json(sensor_messages(spark, folder)).collect()}
        bad = [k for k in expected if got.get(k) != expected[k]]
        assert not bad, [(k, got.get(k), expected[k]) for k in bad[:3]]


def test_lenient_decoder_matches_sql(spark, small_dir, odd_dir):
    import duckdb
    from roomsense.plans import messages as jobs
    from roomsense.tables import table_path
    for folder in (small_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{table_path(folder, 'sensor_messages')}')")
        expected = sorted(con.execute(M.INGEST_LENIENT_JSON_SQL).fetchall(), key=repr)
        got = sorted((tuple(r) for r in M.accepted(M.decode_lenient_json(sensor_messages(spark, folder))).collect()),
                     key=repr)
        assert got == expected
        expected = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                           for r in con.execute(jobs.LENIENT_WINDOW_AVERAGES_SQL).fetchall()), key=repr)
        got = sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                      for r in jobs.lenient_window_averages(spark, folder).collect()), key=repr)
        assert got == expected
