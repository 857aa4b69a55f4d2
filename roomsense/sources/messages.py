"""Decoding broker messages into typed sensor rows and readings.

Three decoders share one VARIANT parse of each payload:

* :func:`decode_sensor_json` - strict decoding of the three sensor topics.
* :func:`decode_reading_json` - strict decoding of wide reading messages.
* :func:`decode_lenient_json` - lenient decoding of any topic, defaulting odd
  values instead of rejecting them.

Strict decoders return every message with a ``reason`` column that is null
for accepted messages and one of ``malformed``, ``unknown_field``, ``no_room``,
``no_time`` or ``bad_number`` otherwise (the first failing check, in that
order).  :func:`accepted` and :func:`rejected` split the result; a job that
keeps both writes the decoded table once and reads the halves from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.functions import values as J
from roomsense.tables import READING_TOPIC, SENSOR_TOPICS

COORDINATES = ["topic", "kafka_partition", "kafka_offset"]
READING_COLUMNS = ["room_id", "ts_ms", "temperature", "humidity", "use_kw", "gen_kw"]
DECODED_COLUMNS = [*COORDINATES, *READING_COLUMNS]

# Measures carried by each sensor topic, as JSON keys.
TOPIC_MEASURES = {
    "temperature_topic": ("temperature",),
    "humidity_topic": ("humidity",),
    "energy_topic": ("use", "gen"),
}
# Keys a wide reading message may carry; energyConsumption is another name for use.
READING_KEYS = ("roomId", "timestamp", "temperature", "humidity", "use", "gen", "energyConsumption")

REASONS = ("malformed", "unknown_field", "no_room", "no_time", "bad_number")


_FIELDS = ("roomId", "timestamp", "temperature", "humidity", "use", "gen", "energyConsumption")
_J = J.Fields()


def _parsed(messages: DataFrame, names=_FIELDS) -> DataFrame:
    return J.with_fields(messages, "value", names)


def _reason(allowed: Column, number_fields: list[tuple[str, Column]]) -> Column:
    """First failing check of a strict decoder, or null when the message passes."""
    keys = _J.keys
    malformed = F.col("value").isNull() | keys.isNull() | _J.doc.isNull()
    unknown = F.exists(keys, lambda k: ~F.array_contains(allowed, k))
    no_room = F.coalesce(_J.type("roomId") != "STRING", F.lit(True))
    no_time = ~_J.present("timestamp")
    ts_ok, _ = _J.whole("timestamp")
    bad = ~ts_ok
    for name, applies in number_fields:
        ok, _ = _J.number(name)
        bad = bad | (applies & _J.present(name) & ~ok)
    return (F.when(malformed, F.lit("malformed"))
            .when(unknown, F.lit("unknown_field"))
            .when(no_room, F.lit("no_room"))
            .when(no_time, F.lit("no_time"))
            .when(bad, F.lit("bad_number")))


def decode_sensor_json(messages: DataFrame, topics=SENSOR_TOPICS) -> DataFrame:
    """Strictly decode sensor-topic messages into sparse typed rows.

    Allowed keys are ``roomId``, ``timestamp`` and the topic's measures.  A
    measure that is missing or JSON null becomes 0.0, as a primitive field of
    the sensor record would; measures of other topics are null.  ``roomId`` is
    kept exactly.  Output: coordinates, reading columns, ``kafka_ts``,
    ``value`` and ``reason``.
    """
    df = _parsed(messages.filter(F.col("topic").isin(*topics)),
                 ("roomId", "timestamp", "temperature", "humidity", "use", "gen"))
    topic = F.col("topic")
    allowed = F.lit(None).cast("array<string>")
    for name, measures in TOPIC_MEASURES.items():
        allowed = F.when(topic == name, F.array(*[F.lit(k) for k in ("roomId", "timestamp", *measures)])) \
            .otherwise(allowed)
    is_topic = {name: topic == name for name in TOPIC_MEASURES}
    fields = [("temperature", is_topic["temperature_topic"]),
              ("humidity", is_topic["humidity_topic"]),
              ("use", is_topic["energy_topic"]),
              ("gen", is_topic["energy_topic"])]
    reason = _reason(allowed, fields)
    _, ts = _J.whole("timestamp")

    def measure(name: str, applies: Column) -> Column:
        _, value = _J.number(name)
        return F.when(applies, F.coalesce(value, F.lit(0.0)))

    return J.fence(df.select(
        *COORDINATES,
        _J.string("roomId").alias("room_id"),
        ts.alias("ts_ms"),
        measure("temperature", is_topic["temperature_topic"]).alias("temperature"),
        measure("humidity", is_topic["humidity_topic"]).alias("humidity"),
        measure("use", is_topic["energy_topic"]).alias("use_kw"),
        measure("gen", is_topic["energy_topic"]).alias("gen_kw"),
        "kafka_ts", "value",
        reason.alias("reason"),
    ))


def decode_reading_json(messages: DataFrame, topic: str = READING_TOPIC) -> DataFrame:
    """Strictly decode wide reading messages into typed readings.

    Same checks as :func:`decode_sensor_json`.  A missing or null measure stays
    null.  ``energyConsumption`` sets ``use_kw``; when both it and ``use``
    appear, the key later in the text wins.
    """
    df = _parsed(messages.filter(F.col("topic") == topic))
    allowed = F.array(*[F.lit(k) for k in READING_KEYS])
    always = F.lit(True)
    fields = [(k, always) for k in ("temperature", "humidity", "use", "gen", "energyConsumption")]
    reason = _reason(allowed, fields)
    _, ts = _J.whole("timestamp")
    _, use = _J.number("use")
    _, consumption = _J.number("energyConsumption")
    use_pos = F.array_position(_J.keys, "use")
    ec_pos = F.array_position(_J.keys, "energyConsumption")
    use_kw = F.when(ec_pos > use_pos, consumption).otherwise(F.when(use_pos > 0, use).otherwise(consumption))
    return J.fence(df.select(
        *COORDINATES,
        _J.string("roomId").alias("room_id"),
        ts.alias("ts_ms"),
        _J.number("temperature")[1].alias("temperature"),
        _J.number("humidity")[1].alias("humidity"),
        use_kw.alias("use_kw"),
        _J.number("gen")[1].alias("gen_kw"),
        "kafka_ts", "value",
        reason.alias("reason"),
    ))


def decode_all_strict(messages: DataFrame) -> DataFrame:
    """Strict decoding of every topic: sensor topics and wide readings together."""
    return decode_sensor_json(messages).unionByName(decode_reading_json(messages))


def accepted(decoded: DataFrame) -> DataFrame:
    """Accepted rows of a strict decoder, in the decoded column layout."""
    return decoded.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def accepted_with_value(decoded: DataFrame) -> DataFrame:
    """Accepted rows keeping the raw ``value`` and the broker time ``kafka_ts``."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected rows of a strict decoder: coordinates, value and reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*COORDINATES, "value", "reason")


def _lenient_number(name: str, whole: bool = False) -> Column:
    """Lenient coercion: missing -> null, JSON null -> 0, number or plain-decimal
    text -> the number (truncated toward zero when ``whole``), booleans -> 1/0,
    anything else -> 0."""
    t = _J.type(name)
    ok, value = _J.number(name)
    if whole:
        value = F.when(ok, _J.truncated(name))
        zero, one, kind = F.lit(0).cast("bigint"), F.lit(1).cast("bigint"), "bigint"
    else:
        zero, one, kind = F.lit(0.0), F.lit(1.0), "double"
    return (F.when(t.isNull(), F.lit(None).cast(kind))
            .when(ok, value)
            .when(t == "BOOLEAN", F.when(_J.boolean(name), one).otherwise(zero))
            .otherwise(zero))


def decode_lenient_json(messages: DataFrame) -> DataFrame:
    """Leniently decode any message into a sparse reading.

    Only a null value or text that is not a JSON object is rejected
    (``malformed``).  ``roomId``: a string is kept, a missing key gives
    ``unknown``, JSON null gives the text ``null``.  Measures: missing -> null,
    JSON null -> 0.0, numbers and plain-decimal text -> the number, other text
    -> 0.0.  ``timestamp`` follows the same rules truncated toward zero.
    ``energyConsumption`` and other keys are ignored.
    """
    df = _parsed(messages, ("roomId", "timestamp", "temperature", "humidity", "use", "gen"))
    malformed = F.col("value").isNull() | _J.keys.isNull() | _J.doc.isNull()
    room_t = _J.type("roomId")
    room = (F.when(room_t.isNull(), F.lit("unknown"))
            .when(room_t == "VOID", F.lit("null"))
            .when(room_t.startswith("OBJECT") | room_t.startswith("ARRAY"), F.lit(""))
            .otherwise(_J.string("roomId")))
    return J.fence(df.select(
        *COORDINATES,
        room.alias("room_id"),
        _lenient_number("timestamp", whole=True).alias("ts_ms"),
        _lenient_number("temperature").alias("temperature"),
        _lenient_number("humidity").alias("humidity"),
        _lenient_number("use").alias("use_kw"),
        _lenient_number("gen").alias("gen_kw"),
        "kafka_ts", "value",
        F.when(malformed, F.lit("malformed")).alias("reason"),
    ))


def sensor_rows(messages: DataFrame) -> DataFrame:
    """Accepted rows of the three sensor topics (strict), as sparse readings."""
    return accepted(decode_sensor_json(messages))


# Equivalent SQL (DuckDB dialect, its own JSON functions) over ``sensor_messages``:
# strict decoding of the three sensor topics, used by the tests.
_NUM_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_PLAIN = r"'-?[0-9]+(\.[0-9]+)?'"


def _sql_number(key: str) -> str:
    t = f"json_type(v, '$.{key}')"
    s = f"json_extract_string(v, '$.{key}')"
    return (f"CASE WHEN {t} IN {_NUM_TYPES} THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, {_PLAIN}) THEN TRY_CAST({s} AS DOUBLE) END")


def _sql_bad(key: str) -> str:
    t = f"json_type(v, '$.{key}')"
    return f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({_sql_number(key)}) IS NULL)"


_TS_T = "json_type(v, '$.timestamp')"
_TS_S = "json_extract_string(v, '$.timestamp')"
_TS_SQL = (f"CASE WHEN {_TS_T} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({_TS_S} AS BIGINT) "
           f"WHEN {_TS_T} = 'VARCHAR' AND regexp_full_match({_TS_S}, '-?[0-9]+') THEN TRY_CAST({_TS_S} AS BIGINT) "
           f"WHEN ({_sql_number('timestamp')}) = floor({_sql_number('timestamp')}) "
           f"THEN TRY_CAST({_sql_number('timestamp')} AS BIGINT) END")

TYPED_DECODE_SQL = f"""
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, CASE WHEN json_valid(value) THEN value END AS v,
         CASE topic WHEN 'temperature_topic' THEN ['roomId', 'timestamp', 'temperature']
                    WHEN 'humidity_topic' THEN ['roomId', 'timestamp', 'humidity']
                    ELSE ['roomId', 'timestamp', 'use', 'gen'] END AS allowed
  FROM sensor_messages WHERE topic IN ('temperature_topic', 'humidity_topic', 'energy_topic')
), d AS (
  SELECT *,
    CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'malformed'
         WHEN len(list_filter(json_keys(v), lambda k: NOT list_contains(allowed, k))) > 0 THEN 'unknown_field'
         WHEN coalesce(json_type(v, '$.roomId') <> 'VARCHAR', true) THEN 'no_room'
         WHEN coalesce(json_type(v, '$.timestamp') = 'NULL', true) THEN 'no_time'
         WHEN ({_TS_SQL}) IS NULL
              OR (topic = 'temperature_topic' AND {_sql_bad('temperature')})
              OR (topic = 'humidity_topic' AND {_sql_bad('humidity')})
              OR (topic = 'energy_topic' AND ({_sql_bad('use')} OR {_sql_bad('gen')})) THEN 'bad_number'
    END AS reason
  FROM m
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN reason IS NULL THEN json_extract_string(v, '$.roomId') END AS room_id,
       CASE WHEN reason IS NULL THEN {_TS_SQL} END AS ts_ms,
       CASE WHEN reason IS NULL AND topic = 'temperature_topic' THEN coalesce({_sql_number('temperature')}, 0.0) END
         AS temperature,
       CASE WHEN reason IS NULL AND topic = 'humidity_topic' THEN coalesce({_sql_number('humidity')}, 0.0) END
         AS humidity,
       CASE WHEN reason IS NULL AND topic = 'energy_topic' THEN coalesce({_sql_number('use')}, 0.0) END AS use_kw,
       CASE WHEN reason IS NULL AND topic = 'energy_topic' THEN coalesce({_sql_number('gen')}, 0.0) END AS gen_kw,
       reason, kafka_ts
FROM d
"""

INGEST_TYPED_JSON_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, room_id, ts_ms, temperature, humidity, use_kw, gen_kw
FROM ({TYPED_DECODE_SQL}) WHERE reason IS NULL
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH a AS (
  SELECT room_id, topic, ts_ms,
         max(ts_ms) OVER (ORDER BY kafka_ts, topic, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM ({TYPED_DECODE_SQL}) WHERE reason IS NULL
)
SELECT room_id, topic, count(*) AS messages,
       count(*) FILTER (WHERE ts_ms < high - 20000) AS late,
       max(high - ts_ms) FILTER (WHERE ts_ms < high - 20000) AS max_lag_ms
FROM a GROUP BY room_id, topic
"""

READING_DECODE_SQL = f"""
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, CASE WHEN json_valid(value) THEN value END AS v
  FROM sensor_messages WHERE topic = 'room_data_topic'
), d AS (
  SELECT *,
    CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'malformed'
         WHEN len(list_filter(json_keys(v), lambda k: NOT list_contains(
              ['roomId', 'timestamp', 'temperature', 'humidity', 'use', 'gen', 'energyConsumption'], k))) > 0
           THEN 'unknown_field'
         WHEN coalesce(json_type(v, '$.roomId') <> 'VARCHAR', true) THEN 'no_room'
         WHEN coalesce(json_type(v, '$.timestamp') = 'NULL', true) THEN 'no_time'
         WHEN ({_TS_SQL}) IS NULL OR {_sql_bad('temperature')} OR {_sql_bad('humidity')} OR {_sql_bad('use')}
              OR {_sql_bad('gen')} OR {_sql_bad('energyConsumption')} THEN 'bad_number'
    END AS reason,
    list_position(json_keys(v), 'use') AS use_pos,
    list_position(json_keys(v), 'energyConsumption') AS ec_pos
  FROM m
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN reason IS NULL THEN json_extract_string(v, '$.roomId') END AS room_id,
       CASE WHEN reason IS NULL THEN {_TS_SQL} END AS ts_ms,
       CASE WHEN reason IS NULL THEN {_sql_number('temperature')} END AS temperature,
       CASE WHEN reason IS NULL THEN {_sql_number('humidity')} END AS humidity,
       CASE WHEN reason IS NULL THEN
         CASE WHEN coalesce(ec_pos, 0) > coalesce(use_pos, 0) THEN {_sql_number('energyConsumption')}
              WHEN use_pos IS NOT NULL THEN {_sql_number('use')}
              ELSE {_sql_number('energyConsumption')} END END AS use_kw,
       CASE WHEN reason IS NULL THEN {_sql_number('gen')} END AS gen_kw,
       reason, kafka_ts, value
FROM d
"""

INGEST_READING_JSON_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, room_id, ts_ms, temperature, humidity, use_kw, gen_kw
FROM ({READING_DECODE_SQL}) WHERE reason IS NULL
"""

_ALL_STRICT_SQL = f"""
SELECT t.*, s.value FROM ({TYPED_DECODE_SQL}) t
JOIN sensor_messages s USING (topic, kafka_partition, kafka_offset)
UNION ALL
SELECT * FROM ({READING_DECODE_SQL})
"""

MESSAGE_REJECTS_SQL = f"""
SELECT topic, reason, count(*) AS messages,
       count(DISTINCT CASE WHEN json_valid(value) AND json_type(value, '$.roomId') = 'VARCHAR'
                           THEN json_extract_string(value, '$.roomId') END) AS rooms
FROM ({_ALL_STRICT_SQL}) WHERE reason IS NOT NULL GROUP BY topic, reason
"""

ROOM_FEED_SUMMARY_SQL = f"""
SELECT room_id, topic, count(*) AS messages, count(DISTINCT value) AS distinct_payloads,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM ({_ALL_STRICT_SQL}) WHERE reason IS NULL GROUP BY room_id, topic
"""


def _sql_lenient(key: str, whole: bool = False) -> str:
    t = f"json_type(v, '$.{key}')"
    s = f"json_extract_string(v, '$.{key}')"
    num = _sql_number(key)
    if whole:
        num = (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS BIGINT) "
               f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '-?[0-9]+') THEN TRY_CAST({s} AS BIGINT) "
               f"ELSE TRY_CAST(trunc({num}) AS BIGINT) END")
        zero, one, kind = "0", "1", "BIGINT"
    else:
        zero, one, kind = "0.0", "1.0", "DOUBLE"
    return (f"CASE WHEN {t} IS NULL THEN NULL::{kind} WHEN {t} = 'NULL' THEN {zero} "
            f"WHEN ({_sql_number(key)}) IS NOT NULL THEN {num} "
            f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN {one} ELSE {zero} END ELSE {zero} END")


INGEST_LENIENT_JSON_SQL = f"""
WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, CASE WHEN json_valid(value) THEN value END AS v
  FROM sensor_messages
)
SELECT topic, kafka_partition, kafka_offset,
  CASE WHEN json_type(v, '$.roomId') IS NULL THEN 'unknown'
       WHEN json_type(v, '$.roomId') = 'NULL' THEN 'null'
       WHEN json_type(v, '$.roomId') IN ('OBJECT', 'ARRAY') THEN ''
       ELSE json_extract_string(v, '$.roomId') END AS room_id,
  {_sql_lenient('timestamp', whole=True)} AS ts_ms,
  {_sql_lenient('temperature')} AS temperature,
  {_sql_lenient('humidity')} AS humidity,
  {_sql_lenient('use')} AS use_kw,
  {_sql_lenient('gen')} AS gen_kw
FROM m WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
"""
