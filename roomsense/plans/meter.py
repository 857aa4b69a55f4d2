"""Jobs over wide meter CSV rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense import tables
from roomsense.operators import balance as B
from roomsense.operators import pairing as P
from roomsense.session import new_work_dir
from roomsense.sources import meter as MT


def read_meter_csv(spark: SparkSession, data_dir: str, time_unit: str = "s", folder: str | None = None) -> DataFrame:
    """Typed meter rows; rows whose time is not whole are left out and counted."""
    folder = folder or new_work_dir(spark, "meter_csv")
    parsed = MT.parse_meter_rows(tables.meter_rows(spark, data_dir), time_unit)
    parsed.write.parquet(f"{folder}/parsed")
    stored = spark.read.parquet(f"{folder}/parsed")
    stored.agg(F.count(F.when(F.col("rejected"), 1)).alias("rejected_rows")).write.json(f"{folder}/skipped_rows")
    return stored.filter(~F.col("rejected")).select(*MT.METER_COLUMNS)


def meter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw meter rows that have no usable time, for fixing exports."""
    return MT.rejected_rows(tables.meter_rows(spark, data_dir))


def meter_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh used, generated, drawn and fed in per meter and day."""
    return B.energy_balance(MT.read_meter_csv(tables.meter_rows(spark, data_dir)))


def split_sensors(spark: SparkSession, data_dir: str, room: str = "room1") -> DataFrame:
    """Three sensor rows per meter row, time forwarded unconverted."""
    return MT.split_sensors(MT.read_meter_csv(tables.meter_rows(spark, data_dir), "ms"), room)


def replay_meter_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Turn meter rows into sensor-topic messages and publish them as gzip JSON.

    Writes the messages once (Parquet), publishes the values per topic from
    that copy, records the number of skipped rows, and returns the messages.
    """
    folder = folder or new_work_dir(spark, "meter_replay")
    rows = tables.meter_rows(spark, data_dir)
    messages = MT.sensor_messages_from_split(MT.split_sensors(MT.read_meter_csv(rows, "ms"), "room1"))
    messages.write.parquet(f"{folder}/messages")
    stored = spark.read.parquet(f"{folder}/messages")
    MT.publish_messages(stored, f"{folder}/topics")
    MT.count_rejected(rows, "ms").write.json(f"{folder}/skipped_rows")
    return stored


def meter_readings(spark: SparkSession, data_dir: str, tolerance_ms: int = P.DEFAULT_TOLERANCE_MS) -> DataFrame:
    """Meter rows through the sensor split and both pairing stages.

    Each meter's serial is its room (a missing serial is the room '').  Rows
    of one side with equal room and time are interchangeable; ties are broken
    by the number of measures a row carries, fewest first, so that of two
    copies the fuller one is kept (an earlier same-side row is superseded),
    then by the measures themselves.
    """
    meter = MT.read_meter_csv(tables.meter_rows(spark, data_dir), "s")
    split = MT.split_sensors(meter, F.coalesce(F.col("meter_serial"), F.lit("")))

    def ties(df: DataFrame, first: str, second: str) -> DataFrame:
        present = F.col(first).isNotNull().cast("int") + F.col(second).isNotNull().cast("int")
        return df.withColumn("_tie_n", present).withColumn("_tie_a", F.coalesce(F.col(first), F.lit(0.0))) \
            .withColumn("_tie_b", F.coalesce(F.col(second), F.lit(0.0)))

    ties_cols = ["_tie_n", "_tie_a", "_tie_b"]
    left = ties(split.filter(F.col("sensor") == "temperature"), "temperature", "humidity")
    right = ties(split.filter(F.col("sensor") == "humidity"), "temperature", "humidity")
    th = P.pair_consuming(left, right, left_values=["temperature"], right_values=["humidity"],
                          order_cols=ties_cols, tolerance_ms=tolerance_ms)
    th = ties(th.select("room_id", "ts_ms", "temperature", "humidity"), "temperature", "humidity")
    energy = ties(split.filter(F.col("sensor") == "energy"), "use_kw", "gen_kw")
    out = P.pair_consuming(th, energy, left_values=["temperature", "humidity"], right_values=["use_kw", "gen_kw"],
                           order_cols=ties_cols, tolerance_ms=tolerance_ms)
    return out.select("room_id", "ts_ms", "temperature", "humidity", "use_kw", "gen_kw", "outcome")


def _meter_readings_sql() -> str:
    split = f"SELECT coalesce(meter_serial, '') AS room_id, * EXCLUDE (meter_serial) FROM ({MT.READ_METER_CSV_SQL})"

    def tie(x: str, y: str) -> str:
        return (f"(({x}) IS NOT NULL)::INT + (({y}) IS NOT NULL)::INT AS o1, coalesce({x}, 0.0) AS o2, "
                f"coalesce({y}, 0.0) AS o3")

    first = P.pairing_sql(f"""
SELECT room_id, ts_ms, 0 AS side, {tie('temperature', 'NULL::DOUBLE')}, NULL AS src_topic, NULL AS src_partition,
       NULL AS src_offset, temperature AS a, NULL::DOUBLE AS b, NULL::DOUBLE AS c, NULL::DOUBLE AS d FROM ({split})
UNION ALL
SELECT room_id, ts_ms, 1, {tie('NULL::DOUBLE', 'humidity')}, NULL, NULL, NULL, NULL, NULL, humidity, NULL
FROM ({split})
""")
    second = P.pairing_sql(f"""
SELECT room_id, ts_ms, 0 AS side, {tie('a', 'c')}, NULL AS src_topic, NULL AS src_partition,
       NULL AS src_offset, a, c AS b, NULL::DOUBLE AS c, NULL::DOUBLE AS d FROM ({first})
UNION ALL
SELECT room_id, ts_ms, 1, {tie('use_kw', 'gen_kw')}, NULL, NULL, NULL, NULL, NULL, use_kw, gen_kw FROM ({split})
""")
    return f"""
SELECT room_id, ts_ms, a AS temperature, b AS humidity, c AS use_kw, d AS gen_kw, outcome FROM ({second})
"""


# Equivalent SQL (DuckDB dialect) over ``meter_rows``, used by the tests.
METER_READINGS_SQL = _meter_readings_sql()
