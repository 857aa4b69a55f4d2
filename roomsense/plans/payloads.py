"""Jobs over protobuf payloads and payload export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense import tables
from roomsense.operators import detectors as D
from roomsense.session import new_work_dir
from roomsense.sources import payloads as PL


def ingest_reading_payloads(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Decoded readings of every well-formed payload, batches unpacked; null
    or ill-formed payloads are written aside with a reason."""
    folder = folder or new_work_dir(spark, "payloads")
    PL.decode_payloads(tables.reading_payloads(spark, data_dir)).write.parquet(f"{folder}/decoded")
    decoded = spark.read.parquet(f"{folder}/decoded")
    PL.rejects_of(decoded).write.parquet(f"{folder}/rejects")
    return PL.readings_of(decoded)


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or ill-formed payloads with a reason."""
    return PL.rejects_of(PL.decode_payloads(tables.reading_payloads(spark, data_dir)))


def payload_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute averages per room over decoded payload readings (zeros count)."""
    r = ingest_reading_payloads(spark, data_dir).select(
        "room_id", F.col("timestamp").alias("ts_ms"), "temperature", "humidity",
        F.col("energy_consumption").alias("use_kw"))
    return D.window_averages_counted(r)


def export_reading_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One RoomData payload per archived reading."""
    return PL.encode_readings(tables.room_readings(spark, data_dir))


def pack_reading_batches(spark: SparkSession, data_dir: str, max_batch: int = 100) -> DataFrame:
    """Per room, consecutive readings packed into RoomDataBatch payloads."""
    return PL.pack_batches(tables.room_readings(spark, data_dir), max_batch)
