"""Wide home-meter CSV exports: parsing, splitting into sensor rows, replay.

Meter rows arrive with every field as text.  Numbers are parsed leniently
(empty strings and ``nan`` become null); the ``time`` field must be a whole
number, otherwise the row (such as a ``total`` footer) is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.tables import METER_ROWS_SCHEMA

# A decimal number after trimming: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole time value, optionally written with a zero fraction such as "1772411965.0".
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"

METER_COLUMNS = ["ts_ms", "temperature", "humidity", "use_kw", "gen_kw", "pressure", "summary",
                 "meter_serial"]
SENSOR_COLUMNS = ["sensor", "room_id", "ts_ms", "temperature", "humidity", "use_kw", "gen_kw"]


#: Header names that meter exports use for some columns.
HEADER_NAMES = {"use [kW]": "use_kw", "gen [kW]": "gen_kw"}


def read_meter_csv_files(spark: SparkSession, path: str, header_names: dict[str, str] | None = None) -> DataFrame:
    """Read headered meter CSV files with every column as text.

    Columns are found by their header name, in any order; ``header_names`` maps other
    names to ours.  A column that the files lack is null, and others are left out.  All
    files of one call have the same header.
    """
    names = HEADER_NAMES if header_names is None else header_names
    rows = spark.read.option("header", True).csv(path)
    rows = rows.toDF(*[names.get(name.strip(), name.strip()) for name in rows.columns])
    return rows.select(*[(F.col(f"`{field.name}`") if field.name in rows.columns else F.lit(None).cast("string"))
                         .alias(field.name) for field in METER_ROWS_SCHEMA])


def _number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def _time_ms(text: Column, time_unit: str) -> Column:
    t = F.trim(text)
    whole = F.when(t.rlike(WHOLE_TEXT), F.regexp_replace(t, r"\.0*$", "").try_cast("bigint"))
    if time_unit == "s":
        return F.try_multiply(whole, F.lit(1000))
    if time_unit == "ms":
        return whole
    raise ValueError("time_unit must be 's' or 'ms'")


def parse_meter_rows(rows: DataFrame, time_unit: str = "s") -> DataFrame:
    """Typed meter rows plus ``rejected`` (true when ``time`` is not whole)."""
    ts = _time_ms(F.col("time"), time_unit)
    return rows.select(
        ts.alias("ts_ms"),
        _number(F.col("temperature")).alias("temperature"),
        _number(F.col("humidity")).alias("humidity"),
        _number(F.col("use_kw")).alias("use_kw"),
        _number(F.col("gen_kw")).alias("gen_kw"),
        "pressure", "summary", "meter_serial",
        ts.isNull().alias("rejected"),
    )


def read_meter_csv(rows: DataFrame, time_unit: str = "s") -> DataFrame:
    """Accepted meter rows with numeric measures and ``ts_ms``."""
    return parse_meter_rows(rows, time_unit).filter(~F.col("rejected")).select(*METER_COLUMNS)


def rejected_rows(rows: DataFrame, time_unit: str = "s") -> DataFrame:
    """Meter rows whose time does not parse, all fields as found."""
    return rows.filter(_time_ms(F.col("time"), time_unit).isNull())


def count_rejected(rows: DataFrame, time_unit: str = "s") -> DataFrame:
    """One row: the number of meter rows whose time did not parse."""
    return parse_meter_rows(rows, time_unit).agg(
        F.count(F.when(F.col("rejected"), 1)).alias("rejected_rows"))


def split_sensors(meter: DataFrame, room: str | Column = "room1") -> DataFrame:
    """Split each typed meter row into temperature, humidity and energy rows.

    All three share the row's ``ts_ms`` and ``room_id`` (a literal or a column);
    other sensors' measures are null.  One scan, no shuffle.
    """
    room_col = room if isinstance(room, Column) else F.lit(room)
    none = F.lit(None).cast("double")

    def row(sensor, t, h, u, g):
        return F.struct(F.lit(sensor).alias("sensor"), room_col.alias("room_id"), F.col("ts_ms"),
                        t.alias("temperature"), h.alias("humidity"), u.alias("use_kw"), g.alias("gen_kw"))

    parts = F.array(
        row("temperature", F.col("temperature"), none, none, none),
        row("humidity", none, F.col("humidity"), none, none),
        row("energy", none, none, F.col("use_kw"), F.col("gen_kw")),
    )
    return meter.select(F.inline(parts))


SENSOR_TOPIC = {"temperature": "temperature_topic", "humidity": "humidity_topic", "energy": "energy_topic"}


def sensor_messages_from_split(split: DataFrame) -> DataFrame:
    """One JSON message per sensor row, keyed as the sensor topics expect.

    ``temperature_topic``: roomId, timestamp, temperature; ``humidity_topic``:
    roomId, timestamp, humidity; ``energy_topic``: roomId, timestamp, use, gen.
    A measure that did not parse is written as JSON null.
    """
    s = F.col("sensor")
    topic = F.when(s == "temperature", F.lit("temperature_topic")) \
        .when(s == "humidity", F.lit("humidity_topic")).otherwise(F.lit("energy_topic"))
    base = [F.col("room_id").alias("roomId"), F.col("ts_ms").alias("timestamp")]
    opts = {"ignoreNullFields": "false"}
    value = (F.when(s == "temperature", F.to_json(F.struct(*base, F.col("temperature")), opts))
             .when(s == "humidity", F.to_json(F.struct(*base, F.col("humidity")), opts))
             .otherwise(F.to_json(F.struct(*base, F.col("use_kw").alias("use"), F.col("gen_kw").alias("gen")),
                                  opts)))
    return split.select(
        topic.alias("topic"), "room_id", F.col("ts_ms").alias("timestamp"),
        F.when(s == "temperature", F.col("temperature")).alias("temperature"),
        F.when(s == "humidity", F.col("humidity")).alias("humidity"),
        F.when(s == "energy", F.col("use_kw")).alias("use"),
        F.when(s == "energy", F.col("gen_kw")).alias("gen"),
        value.alias("value"),
    )


def publish_messages(messages: DataFrame, folder: str) -> None:
    """Write message values as gzip-compressed text, one sub-folder per topic.

    The offline stand-in for producing to one broker topic per sensor.
    """
    messages.select("topic", "value").write.mode("errorifexists") \
        .option("compression", "gzip").partitionBy("topic").text(folder)


# Equivalent SQL (DuckDB dialect) over ``meter_rows``, used by the tests.
_NUMBER_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
               "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_TIME_SQL = ("CASE WHEN regexp_full_match(trim(time), '[+-]?[0-9]+(\\.0*)?') "
             "THEN TRY_CAST(regexp_replace(trim(time), '\\.0*$', '') AS BIGINT) END")

READ_METER_CSV_SQL = f"""
SELECT ts_ms, temperature, humidity, use_kw, gen_kw, pressure, summary, meter_serial FROM (
  SELECT {_TIME_SQL} * 1000 AS ts_ms,
         {_NUMBER_SQL.format(c='temperature')} AS temperature,
         {_NUMBER_SQL.format(c='humidity')} AS humidity,
         {_NUMBER_SQL.format(c='use_kw')} AS use_kw,
         {_NUMBER_SQL.format(c='gen_kw')} AS gen_kw,
         pressure, summary, meter_serial
  FROM meter_rows) WHERE ts_ms IS NOT NULL
"""

SPLIT_SENSORS_SQL = f"""
WITH m AS (
  SELECT {_TIME_SQL} AS ts_ms,
         {_NUMBER_SQL.format(c='temperature')} AS temperature,
         {_NUMBER_SQL.format(c='humidity')} AS humidity,
         {_NUMBER_SQL.format(c='use_kw')} AS use_kw,
         {_NUMBER_SQL.format(c='gen_kw')} AS gen_kw
  FROM meter_rows)
SELECT 'temperature' AS sensor, 'room1' AS room_id, ts_ms, temperature, NULL::DOUBLE AS humidity,
       NULL::DOUBLE AS use_kw, NULL::DOUBLE AS gen_kw FROM m WHERE ts_ms IS NOT NULL
UNION ALL
SELECT 'humidity', 'room1', ts_ms, NULL, humidity, NULL, NULL FROM m WHERE ts_ms IS NOT NULL
UNION ALL
SELECT 'energy', 'room1', ts_ms, NULL, NULL, use_kw, gen_kw FROM m WHERE ts_ms IS NOT NULL
"""
