"""Shared pieces of the corpus operators: tables, Arrow text buffers, lineage cuts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.session import new_work_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python worker gets at a time, unless the session has its own setting.
BATCH_BYTES = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table whose rows reach Python workers in batches of bounded size, however long texts are."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no earlier work, and values drawn while writing stay fixed.
    """
    path = new_work_dir(df.sparkSession, step)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_remainder(column: str, divisor: int):
    """``crc32`` of a key written as text, modulo ``divisor`` (a null key gives null)."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def bounded_sample(rows: DataFrame, draw, most: int) -> DataFrame:
    """At most ``most`` rows, repeatably chosen by the hash ``draw``.

    Rows are picked where they are, so no task sends more than its share of the sample.
    """
    scale = 1 << 40
    share = int(scale * min(1.0, 0.95 * most / max(1, rows.count())))
    return rows.where(F.pmod(draw, F.lit(scale)) < share).limit(most) if share < 0.95 * scale else rows.limit(most)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, max_bytes: int):
    """Split rows into runs of about ``max_bytes``; a longer row is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def filter_batches(docs: DataFrame, keep) -> DataFrame:
    """Rows of ``docs``, unchanged, for which ``keep`` is true; it gets a column of texts at a time.

    No column is added on the way, so the names of other columns do not matter.
    """
    def chosen(batches):
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column("text")), pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)
