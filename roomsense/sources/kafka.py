"""Broker adapters: read sensor topics from Kafka and publish messages to it.

These need the Spark Kafka connector on the classpath.  They produce and
consume the same columns as the file-based feeds used offline
(``topic, kafka_partition, kafka_offset, kafka_ts, value``), so every stream
job runs unchanged on either source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.tables import SENSOR_TOPICS


def read_kafka_topics(spark: SparkSession, bootstrap_servers: str,
                      topics: Sequence[str] = SENSOR_TOPICS, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream message values and broker coordinates of ``topics``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write unkeyed, gzip-compressed message values to each row's ``topic``."""
    (messages.select("topic", F.col("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.compression.type", "gzip")
     .save())
