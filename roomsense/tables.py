"""Input tables of the monitoring system and their schemas.

Every reader takes the folder that holds the Parquet tables; nothing here knows
where test or production data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_TOPICS = ("temperature_topic", "humidity_topic", "energy_topic")
READING_TOPIC = "room_data_topic"

SENSOR_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ROOM_READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("use_kw", T.DoubleType()),
    T.StructField("gen_kw", T.DoubleType()),
])

METER_ROWS_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "time", "use_kw", "gen_kw", "temperature", "humidity", "pressure",
        "summary", "meter_serial", "note")
])

READING_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

SERVICE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES_SCHEMA,
    "room_readings": ROOM_READINGS_SCHEMA,
    "meter_rows": METER_ROWS_SCHEMA,
    "reading_payloads": READING_PAYLOADS_SCHEMA,
    "service_requests": SERVICE_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large input arrives in many files and splits, and is returned as is; a
    small table stored as one row group would otherwise be decoded by a single
    task.  Checking the partition count only plans the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (columns in schema order)."""
    df = spread(spark.read.parquet(table_path(data_dir, name)))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def room_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_readings")


def meter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_rows")


def reading_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_payloads")


def service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_requests")
