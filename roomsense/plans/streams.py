"""Stream jobs over the input tables, as runnable jobs returning their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.session import new_work_dir
from roomsense.streaming import engine as E
from roomsense.streaming import jobs as J
from roomsense.streaming.monitor import MonitorJob


def read_sensor_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the three sensor topics, streamed once from the earliest offset."""
    return J.copy_topics(E.stream_table(spark, data_dir, "sensor_messages"), new_work_dir(spark, "topics"))


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded sensor rows with event time and a 20 s watermark."""
    return J.event_time_rows(E.stream_table(spark, data_dir, "sensor_messages"), new_work_dir(spark, "event_time"))


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message stream without producer-retry copies."""
    return J.dedupe_stream(E.stream_table(spark, data_dir, "sensor_messages"), new_work_dir(spark, "dedupe"))


def _detector(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return J.detector_stream(E.stream_table(spark, data_dir, "room_readings"), new_work_dir(spark, name), name)


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detector(spark, data_dir, "window_averages")


def stream_rapid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detector(spark, data_dir, "rapid_changes")


def stream_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detector(spark, data_dir, "occupancy")


def stream_spectral_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detector(spark, data_dir, "spectral_anomalies")


def stream_reading_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.payload_stream(E.stream_table(spark, data_dir, "reading_payloads"), new_work_dir(spark, "payloads"))


def stream_record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.record_service_stream(E.stream_table(spark, data_dir, "service_requests"),
                                   new_work_dir(spark, "record_service"))


def processing_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.arrival_time_averages(E.stream_table(spark, data_dir, "sensor_messages"),
                                   new_work_dir(spark, "arrival_averages"))


def _monitor(spark: SparkSession, data_dir: str, mode: str, detectors=("window_averages", "rapid_changes",
                                                                     "occupancy"), deliver: bool = True):
    job = MonitorJob(new_work_dir(spark, f"monitor_{mode}"), mode=mode, detectors=detectors, deliver=deliver)
    job.run(E.stream_table(spark, data_dir, "sensor_messages"))
    return job


def monitor_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main stream job; returns the paired readings table."""
    return _monitor(spark, data_dir, "pairing").readings(spark)


def monitor_rooms_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined-message variant; returns the combined readings table."""
    return _monitor(spark, data_dir, "combine", deliver=False).readings(spark)


def stream_pair_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pairing alone; returns the paired readings table."""
    return _monitor(spark, data_dir, "pairing", detectors=(), deliver=False).readings(spark)


def stream_combine_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way combination alone; returns the combined readings table."""
    return _monitor(spark, data_dir, "combine", detectors=(), deliver=False).readings(spark)


def deliver_monitor_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main stream job with all detectors; returns what receivers hold when the stream has ended."""
    detectors = ("window_averages", "rapid_changes", "occupancy", "spectral_anomalies")
    return _monitor(spark, data_dir, "pairing", detectors=detectors).releases.held(spark)
