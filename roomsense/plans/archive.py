"""Jobs over the typed reading archive (``room_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense import tables
from roomsense.operators import calibration as C
from roomsense.operators import dedupe as DD
from roomsense.operators import detectors as D
from roomsense.operators import periods as PE
from roomsense.operators import profiling as PR


def window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature, humidity and use per room and tumbling minute."""
    return D.window_averages(tables.room_readings(spark, data_dir))


def rapid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """CUSUM change alerts per room, one-minute windows sliding by 10 s."""
    return D.rapid_changes(tables.room_readings(spark, data_dir))


def occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy per room, one-minute windows sliding by 30 s."""
    return D.occupancy(tables.room_readings(spark, data_dir))


def spectral_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spectral temperature alerts per room, 15-minute windows sliding by 1 min."""
    return D.spectral_anomalies(tables.room_readings(spark, data_dir))


def spectral_scores(spark: SparkSession, data_dir: str, demean: bool = False,
                    threshold: float = D.SPECTRAL_Z) -> DataFrame:
    """Spectral outlier score of every 15-minute temperature window."""
    return D.spectral_scores(tables.room_readings(spark, data_dir), demean=demean, threshold=threshold)


def occupancy_to_records(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Occupancy windows as stored records (time, room, means, presence),
    appended once to a record log keyed by room and time."""
    from roomsense.session import checkpoint_root
    from roomsense.sinks.records import append_keyed, stable_key
    log_path = log_path or f"{checkpoint_root(spark)}/roomsense/occupancy_records/{stable_key(data_dir)}"
    records = D.occupancy_to_records(tables.room_readings(spark, data_dir))
    return append_keyed(records, log_path, ["room", "time"])


def room_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: average windows, change alerts, occupied windows, spectral alerts.

    Each detector is aggregated to one row per room before the rooms are
    joined, so the joins see one small row per room and side.
    """
    readings = tables.room_readings(spark, data_dir)
    rooms = readings.select("room_id").distinct()
    minutes = D.window_averages(readings).groupBy("room_id").agg(F.count(F.lit(1)).alias("minutes"))
    changes = D.rapid_changes(readings).groupBy("room_id").agg(
        F.count(F.when(F.col("temperature_change"), 1)).alias("temperature_alerts"),
        F.count(F.when(F.col("energy_change"), 1)).alias("energy_alerts"))
    occupied = D.occupancy(readings).groupBy("room_id").agg(
        F.count(F.when(F.col("occupied"), 1)).alias("occupied_windows"))
    spectral = D.spectral_anomalies(readings).groupBy("room_id").agg(
        F.count(F.lit(1)).alias("spectral_alerts"))
    out = rooms
    for part in (minutes, changes, occupied, spectral):
        out = out.join(part, "room_id", "left")
    counts = ["minutes", "temperature_alerts", "energy_alerts", "occupied_windows", "spectral_alerts"]
    return out.select("room_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each room was occupied or had a change or anomaly, as periods."""
    return PE.merge_windows(PE.alert_windows(tables.room_readings(spark, data_dir)))


def sweep_detector_thresholds(spark: SparkSession, data_dir: str, factors=(0.5, 1.0, 2.0)) -> DataFrame:
    """Alerts per room with every detector threshold multiplied by each factor."""
    return C.sweep_thresholds(tables.room_readings(spark, data_dir), factors)


def correct_energy_units(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the archive with all energy in kW, and the occupancy windows and
    change alerts that follow from it, to a new folder."""
    from roomsense.session import new_work_dir
    folder = folder or new_work_dir(spark, "energy_units")
    C.correct_energy_units(tables.room_readings(spark, data_dir)).write.parquet(f"{folder}/readings")
    corrected = spark.read.parquet(f"{folder}/readings")
    D.occupancy(corrected).write.parquet(f"{folder}/occupancy")
    D.rapid_changes(corrected).write.parquet(f"{folder}/rapid_changes")
    return corrected


# Equivalent SQL (DuckDB dialect) over ``room_readings``, used by the tests.
COMPLETE_READINGS_SQL = """
SELECT reading_id, room_id,
       temperature IS NOT NULL AND humidity IS NOT NULL AND use_kw IS NOT NULL AND gen_kw IS NOT NULL AS complete
FROM room_readings
"""


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that carry all four measures (NaN counts as present)."""
    r = tables.room_readings(spark, data_dir)
    complete = (F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
                & F.col("use_kw").isNotNull() & F.col("gen_kw").isNotNull())
    return r.select("reading_id", "room_id", complete.alias("complete"))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room: approximate median and 95th percentile of temperature."""
    return PR.temperature_percentiles(tables.room_readings(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive without repeated readings, first copy kept."""
    return DD.dedupe_readings(tables.room_readings(spark, data_dir))


def trace_readings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One trace line per reading, also written to a text sink."""
    from roomsense.session import new_work_dir
    from roomsense.sinks.trace import trace_lines, write_lines
    lines = trace_lines(tables.room_readings(spark, data_dir))
    write_lines(lines, folder or new_work_dir(spark, "trace_lines"))
    return lines


def deliver_results(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Outbox of averages, change alerts and occupancy, delivered at least once.

    The outbox is written once; delivery reads it back, posts each entry to
    its route through a file transport and writes the per-key status table.
    """
    from roomsense.session import new_work_dir
    from roomsense.sinks import outbox as O
    folder = folder or new_work_dir(spark, "deliveries")
    readings = tables.room_readings(spark, data_dir)
    entries = (O.to_outbox(D.window_averages(readings), O.AVERAGE_ROUTE)
               .unionByName(O.to_outbox(D.rapid_changes(readings), O.CHANGE_ROUTE))
               .unionByName(O.to_outbox(D.occupancy(readings), O.OCCUPANCY_ROUTE)))
    entries.write.parquet(f"{folder}/outbox")
    outbox = spark.read.parquet(f"{folder}/outbox")
    O.deliver(outbox, O.FileTransport(f"{folder}/received")).write.parquet(f"{folder}/status")
    return outbox.select(*O.OUTBOX_COLUMNS)
