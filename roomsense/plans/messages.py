"""Jobs over the broker message log (``sensor_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense import tables
from roomsense.operators import combine as CB
from roomsense.operators import dedupe as DD
from roomsense.operators import detectors as D
from roomsense.operators import profiling as PR
from roomsense.operators import pairing as P
from roomsense.session import cut_lineage, new_work_dir
from roomsense.sinks.splits import write_split
from roomsense.sources import messages as M


def _sensor_rows(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """Accepted sensor rows; jobs that read them in several branches
    checkpoint them once so the payloads are parsed once."""
    rows = M.sensor_rows(tables.sensor_messages(spark, data_dir))
    return cut_lineage(rows) if materialize else rows


def _split(spark: SparkSession, decoded: DataFrame, job: str) -> DataFrame:
    """Write rejects (coordinates, value, reason) and return accepted rows."""
    return write_split(decoded, new_work_dir(spark, job), M.DECODED_COLUMNS,
                       [*M.COORDINATES, "value", "reason"])


def ingest_typed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the strict sensor-topic decoder; rejects are written aside."""
    return _split(spark, M.decode_sensor_json(tables.sensor_messages(spark, data_dir)), "typed_json")


def ingest_reading_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of the strict wide-reading decoder; rejects are written aside."""
    return _split(spark, M.decode_reading_json(tables.sensor_messages(spark, data_dir)), "reading_json")


def ingest_lenient_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-malformed rows of the lenient decoder over all topics; malformed
    messages are written aside."""
    return _split(spark, M.decode_lenient_json(tables.sensor_messages(spark, data_dir)), "lenient_json")


def union_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three decoded sensor topics as one table of sparse readings."""
    return _sensor_rows(spark, data_dir)


def pair_temperature_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_temperature_humidity(_sensor_rows(spark, data_dir))


def pair_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_sensor_rows(_sensor_rows(spark, data_dir, materialize=True))


def pairing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pairing_outcomes(_sensor_rows(spark, data_dir, materialize=True))


def _paired_as_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_sensor_rows(_sensor_rows(spark, data_dir, materialize=True))


def readings_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute averages over readings paired from the raw sensor messages."""
    return D.window_averages_counted(_paired_as_readings(spark, data_dir))


def readings_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy over readings paired from the raw sensor messages."""
    return D.occupancy(_paired_as_readings(spark, data_dir))


def readings_rapid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """CUSUM alerts over paired readings, ties broken by source coordinates."""
    return D.rapid_changes(_paired_as_readings(spark, data_dir), order_cols=P.SOURCE_COLUMNS)


def lenient_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute averages over wide reading messages decoded leniently."""
    decoded = M.accepted(M.decode_lenient_json(
        tables.sensor_messages(spark, data_dir).filter(F.col("topic") == tables.READING_TOPIC)))
    return D.window_averages(decoded.filter(F.col("ts_ms").isNotNull()))


def _all_accepted_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables.sensor_messages(spark, data_dir)
    return M.decode_all_strict(msgs)


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic and reason (strict decoders)."""
    return PR.message_rejects(_all_accepted_strict(spark, data_dir))


def room_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and topic: accepted messages, distinct payloads, time span."""
    return PR.room_feed_summary(M.accepted_with_value(_all_accepted_strict(spark, data_dir)))


def broker_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: percentiles of broker arrival delay of accepted messages."""
    decoded = _all_accepted_strict(spark, data_dir)
    return PR.broker_latency_percentiles(M.accepted_with_value(decoded))


def approx_active_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: messages and approximate distinct rooms on the sensor topics."""
    return PR.approx_active_rooms(_sensor_rows(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and topic: messages arriving behind a 20 s watermark."""
    decoded = M.decode_sensor_json(tables.sensor_messages(spark, data_dir))
    # The report scans its input twice (bucket sizing, then the report itself).
    return PR.late_message_report(cut_lineage(M.accepted_with_value(decoded)))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per topic and identical payload, with its copy count."""
    return DD.dedupe_messages(tables.sensor_messages(spark, data_dir))


def combine_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way combination of each room's latest sensor values."""
    return CB.combine_sensors(_sensor_rows(spark, data_dir))


def combine_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: sensor rows in, complete and partial cycles out."""
    return CB.combine_outcomes(_sensor_rows(spark, data_dir, materialize=True))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message a strict decoder rejects: coordinates, value and reason."""
    return M.rejected(_all_accepted_strict(spark, data_dir))


# Equivalent SQL (DuckDB dialect) of the jobs that pair raw messages, used by the tests.
PAIR_TEMPERATURE_HUMIDITY_SQL = P.pair_temperature_humidity_sql(M.INGEST_TYPED_JSON_SQL)
PAIR_ENERGY_SQL = P.pair_energy_sql(M.INGEST_TYPED_JSON_SQL)
READINGS_WINDOW_AVERAGES_SQL = f"""
SELECT room_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(use_kw) AS avg_use,
       count(*) AS readings
FROM (SELECT *, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS ws FROM ({PAIR_ENERGY_SQL}))
GROUP BY room_id, ws
"""
READINGS_OCCUPANCY_SQL = D.OCCUPANCY_SQL.replace("FROM room_readings r", f"FROM ({PAIR_ENERGY_SQL}) r")
READINGS_RAPID_CHANGES_SQL = D.RAPID_CHANGES_SQL.replace(
    "FROM room_readings r", f"FROM ({PAIR_ENERGY_SQL}) r").replace(
    "ORDER BY ts_ms, reading_id", "ORDER BY ts_ms, src_topic, src_partition, src_offset").replace(
    "    ts_ms, reading_id\n", "    ts_ms, src_topic, src_partition, src_offset\n")
SENSOR_TOPICS_SQL = """
SELECT topic, kafka_partition, kafka_offset, kafka_ts, value FROM sensor_messages
WHERE topic IN ('temperature_topic', 'humidity_topic', 'energy_topic')
"""
EVENT_TIME_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, room_id, ts_ms, make_timestamp(ts_ms * 1000) AS event_time
FROM ({M.INGEST_TYPED_JSON_SQL})
"""
LENIENT_WINDOW_AVERAGES_SQL = D.WINDOW_AVERAGES_SQL.replace(
    "FROM room_readings)",
    f"FROM ({M.INGEST_LENIENT_JSON_SQL}) WHERE topic = 'room_data_topic' AND ts_ms IS NOT NULL)")
PAIRING_OUTCOMES_SQL = P.pairing_outcomes_sql(M.INGEST_TYPED_JSON_SQL)
