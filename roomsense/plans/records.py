"""Jobs over the record service's request log (``service_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense import tables
from roomsense.operators import detectors as D
from roomsense.operators import pairing as P
from roomsense.operators import records as R
from roomsense.session import checkpoint_root, cut_lineage, new_work_dir
from roomsense.sinks import record_log as L
from roomsense.sinks import records as S
from roomsense.sources import messages as M

MIN_TIME = -(2 ** 63)
MAX_TIME = 2 ** 63 - 1


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.service_requests(spark, data_dir)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted store requests as typed records; rejected bodies are written
    aside with their reason."""
    from roomsense.sinks.splits import write_split
    from roomsense.sources.requests import validate_store_bodies
    return write_split(validate_store_bodies(_requests(spark, data_dir)), new_work_dir(spark, "validated"),
                       ["request_id", *R.RECORD_FIELDS], ["request_id", "body", "reason"])


def _log_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{checkpoint_root(spark)}/roomsense/record_log/{S.stable_key(data_dir)}"


def append_records(spark: SparkSession, data_dir: str, log_path: str | None = None,
                   csv_path: str | None = None) -> DataFrame:
    """Append accepted records to the durable log (and its CSV) exactly once."""
    base = _log_folder(spark, data_dir)
    log_path = log_path or f"{base}/log"
    csv_path = csv_path or f"{base}/csv"
    log = R.record_log(_requests(spark, data_dir))
    return S.append_log(log, log_path, csv_path).select(*R.LOG_COLUMNS)


def record_log_csv(spark: SparkSession, data_dir: str, log_path: str | None = None,
                   csv_path: str | None = None) -> DataFrame:
    """Bring the CSV export of the record log up to date and read it back."""
    csv_path = csv_path or f"{_log_folder(spark, data_dir)}/csv"
    append_records(spark, data_dir, log_path, csv_path)
    return S.read_csv_export(spark, csv_path)


def query_record_log(spark: SparkSession, data_dir: str, time_start: int | None = None,
                     time_end: int | None = None, room: str | None = None,
                     log_path: str | None = None) -> DataFrame:
    """Store posted records and the monitor's occupancy records in one log and
    answer a time-range query from it."""
    log_path = log_path or f"{_log_folder(spark, data_dir)}/all_sources"
    posted = R.validate_records(_requests(spark, data_dir)).select(
        F.lit("request").alias("source"), F.col("request_id").cast("string").alias("source_key"), *R.RECORD_FIELDS)
    readings = P.pair_sensor_rows(cut_lineage(M.sensor_rows(tables.sensor_messages(spark, data_dir))))
    window_start = (F.col("time") - D.MINUTE_MS).cast("string")
    observed = D.occupancy_to_records(readings).select(
        F.lit("monitor").alias("source"), F.concat_ws("|", "room", window_start).alias("source_key"), *R.RECORD_FIELDS)
    L.store_records(posted.unionByName(observed), log_path)
    return L.read_records(spark, log_path, time_start, time_end, room)


def records_between(spark: SparkSession, data_dir: str, time_start: int = MIN_TIME,
                    time_end: int = MAX_TIME) -> DataFrame:
    """Logged records with time in an inclusive range (defaults: everything)."""
    return R.records_between(R.record_log(_requests(spark, data_dir)), time_start, time_end)


def room_records_between(spark: SparkSession, data_dir: str, room: str = "room1",
                         time_start: int = MIN_TIME, time_end: int = MAX_TIME) -> DataFrame:
    """One room's logged records in an inclusive time range."""
    return R.records_between(R.record_log(_requests(spark, data_dir)), time_start, time_end, room)


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last write per time, whatever its room, with the version count."""
    return R.latest_records(_requests(spark, data_dir))


def delete_records(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Each well-formed delete with whether its time was held.

    The keyed store is kept as versioned rows: every accepted record and every
    delete that found its time is written as an upsert or a tombstone, in
    request order, so the current store is the latest non-tombstone per time.
    """
    requests = _requests(spark, data_dir)
    outcomes = cut_lineage(R.delete_outcomes(requests))
    store_path = store_path or new_work_dir(spark, "keyed_store")
    versions = R.validate_records(requests).join(requests.select("request_id", "received_at"), "request_id") \
        .select("time", "request_id", "received_at", *R.RECORD_FIELDS[1:], F.lit(False).alias("_deleted"))
    tombstones = outcomes.filter("found").join(requests.select("request_id", "received_at"), "request_id") \
        .select("time", "request_id", "received_at",
                *[F.lit(None).cast(t).alias(c) for c, t in (("room", "string"), ("temperature", "double"),
                                                             ("humidity", "double"), ("person_present", "boolean"))],
                F.lit(True).alias("_deleted"))
    versions.unionByName(tombstones).write.parquet(store_path)
    return outcomes


def record_store_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store after all requests."""
    return R.record_store_state(_requests(spark, data_dir))


def latest_records_between(spark: SparkSession, data_dir: str, time_start: int = MIN_TIME,
                           time_end: int = MAX_TIME) -> DataFrame:
    """Current keyed-store rows with time in an inclusive range."""
    state = R.record_store_state(_requests(spark, data_dir))
    return state.filter(F.col("time").between(F.lit(time_start), F.lit(time_end))).select(
        "request_id", *R.RECORD_FIELDS)


def record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per method and reason."""
    return R.request_rejects(_requests(spark, data_dir))


def retrieve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well-formed retrieve with the number of earlier records in its range."""
    from roomsense.sources.requests import parse_requests
    return R.retrieve_matches(cut_lineage(parse_requests(_requests(spark, data_dir))))


def serve_record_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status (and match count) of every request, replayed in order."""
    return R.serve_requests(_requests(spark, data_dir))


def compact_record_store(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fold the request history into a fresh snapshot of the keyed store."""
    target = target or new_work_dir(spark, "record_snapshot")
    return S.write_snapshot(R.record_store_state(_requests(spark, data_dir)), target)
