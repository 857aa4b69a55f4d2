"""Shared machinery for the stream jobs.

Sources are file streams over Parquet folders (the offline form of a broker
topic); every job keeps its progress in a checkpoint under the shared
checkpoint root, so a restarted job resumes where it stopped.

Jobs that must stay exact when rows arrive late, in any micro-batch split,
write *versioned* tables: each micro-batch writes its rows into its own
``batch_id=N`` folder (overwritten if the batch is replayed, so a replay
never duplicates), and readers take the latest version of each key.  From time to time
``merge_versions`` writes the latest rows of a row of folders once more, as one folder; the
next level merges those in turn, so readers open a number of folders that grows with the
logarithm of the number of batches.  Merging adds folders and changes none, so a crash in
between loses nothing, and a half-written folder is not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.session import STATE_STORE, STATE_STORE_PROVIDER
from roomsense.tables import SCHEMAS

TOMBSTONE = "_deleted"
#: Folders that are merged into one of the next level.
MERGED_TOGETHER = 16


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one input table (a Parquet file or folder) from the beginning."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = data_dir.rstrip("/")
    # A glob keeps the source valid for a single-file table as well as a folder.
    return reader.option("basePath", base).parquet(f"{base}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that appears in ``folder``; a micro-batch is bounded by files or by bytes."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


@contextmanager
def stored_state(spark: SparkSession) -> Iterator[None]:
    """Let queries that start in this block keep their state in RocksDB, whatever the session is set to.

    Spark's default state store has no room for the maps and timers of keyed state.  A
    query takes the setting with it when it starts; the session's own is then put back.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, STATE_STORE_PROVIDER)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def run_available(writer, checkpoint: str, available_now: bool = True, max_batches: int | None = None):
    """Start a query on everything available and wait for it to finish.

    With ``max_batches`` the query instead runs that many micro-batches and
    stops between batches (used to stop a job part-way and resume it later):
    each start fires one trigger immediately and the next trigger is far
    away, so the stop never interrupts a batch in flight.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if max_batches is None:
        query = writer.trigger(availableNow=available_now).start()
        query.awaitTermination()
        return query
    query = None
    for _ in range(max_batches):
        query = writer.trigger(processingTime="1 hour").start()
        try:
            while query.isActive and not query.recentProgress:
                query.awaitTermination(0.2)
            while query.isActive and query.status.get("isTriggerActive"):
                query.awaitTermination(0.2)
        finally:
            query.stop()
    return query


def start_continuous(writer, checkpoint: str, interval: str = "10 seconds"):
    """Start a long-running query that fires every ``interval`` and return it."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows as version ``batch_id`` (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def latest(versions: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest version of every key, tombstoned keys removed.

    ``max_by`` over ``batch_id`` is a partial aggregate, so a key updated in
    every batch is merged map-side.
    """
    row = F.struct(*[F.col(c) for c in [*columns, TOMBSTONE] if c not in keys])
    agg = versions.groupBy(*keys).agg(F.max_by(row, F.col("batch_id")).alias("_v"))
    agg = agg.filter(~F.coalesce(F.col(f"_v.{TOMBSTONE}"), F.lit(False)))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns if c not in keys]) \
        .select(*columns)


def complete_folders(spark: SparkSession, folder: str, prefix: str) -> set[int]:
    """Numbers N of the folders ``prefix``N that were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{prefix}*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return {int(file.getPath().getParent().getName().rsplit("=", 1)[1]) for file in files}


def version_folders(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """The fewest folders that hold all versions written by batches ``before`` a given one."""
    batches = complete_folders(spark, folder, "batch_id=")
    end = max(batches, default=-1) + 1 if before is None else before
    merged, level = [], 1
    while MERGED_TOGETHER**level <= end:
        merged.append(complete_folders(spark, f"{folder}.merged", f"level={level}/upto="))
        level += 1
    found, at = [], 0
    while at < end:
        for level in range(len(merged), 0, -1):
            upto = at + MERGED_TOGETHER**level
            if at % MERGED_TOGETHER**level == 0 and upto <= end and upto in merged[level - 1]:
                found.append(f"{folder}.merged/level={level}/upto={upto}")
                at = upto
                break
        else:
            if at in batches:
                found.append(f"{folder}/batch_id={at}")
            at += 1
    return found


def read_versions(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """All versions that count, with their ``batch_id``; None if nothing was written yet."""
    folders = version_folders(spark, folder, before)
    single = [path for path in folders if not path.startswith(f"{folder}.merged/")]
    parts = [spark.read.option("basePath", folder).parquet(*single)] if single else []
    if len(single) < len(folders):
        # A merged folder holds the numbers of its rows' batches as a column.
        parts.append(spark.read.parquet(*(path for path in folders if path not in single)))
    return reduce(lambda a, b: a.unionByName(b.select(a.columns)), parts) if parts else None


def merge_versions(spark: SparkSession, folder: str, keys: Sequence[str], batch_id: int) -> None:
    """Before batch ``batch_id``: merge the folders of earlier batches if enough have come together."""
    level, size = 1, MERGED_TOGETHER
    while batch_id and batch_id % size == 0:
        start, target = batch_id - size, f"{folder}.merged/level={level}/upto={batch_id}"
        earlier = set(version_folders(spark, folder, start)) if start else set()
        recent = [path for path in version_folders(spark, folder, batch_id) if path not in earlier]
        if len(recent) > 1:
            rows = reduce(lambda a, b: a.unionByName(b), [
                df if "batch_id" in df.columns else df.withColumn("batch_id", F.lit(int(path.rsplit("=", 1)[1])))
                for path in recent for df in [spark.read.parquet(path)]])
            newest = rows.groupBy(*keys).agg(F.max_by(F.struct("*"), "batch_id").alias("newest")).select("newest.*")
            newest.write.mode("overwrite").parquet(target)
        level, size = level + 1, size * MERGED_TOGETHER

