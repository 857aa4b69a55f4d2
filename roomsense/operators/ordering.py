"""Dense positions in a global order without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomsense.session import cut_lineage

_LOCAL_BITS = 33


def with_position(df: DataFrame, order_cols: Sequence[str], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order.

    A ``row_number`` over an unpartitioned window would pull every row into one
    task.  Instead the rows are range-partitioned by a distributed sort, tagged
    with ``monotonically_increasing_id`` (partition index in the high bits,
    position inside the partition in the low bits) and checkpointed so the tags
    are stable.  Per-partition counts - one row per partition - give offsets,
    which are broadcast back; their size is bounded by the partition count.
    """
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    tagged = cut_lineage(tagged)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    out = tagged.join(F.broadcast(offsets), pid == F.col("_pid"), "inner")
    return out.select(*df.columns, (F.col("_off") + local + 1).alias(name))


def with_key_position(df: DataFrame, *, key: str, ts: str, order: Sequence[str],
                      name: str = "pos", bucket_ms: int = 60_000) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``key`` in
    ``order`` order (which must sort by ``ts`` first).

    Rows are numbered inside fixed time buckets per key, and each bucket adds
    the row count of the key's earlier buckets, taken from a one-row-per-bucket
    summary; a hot key is therefore never sorted in one task.
    """
    rows = df.withColumn("_pb", F.col(ts) - F.pmod(F.col(ts), F.lit(bucket_ms)))
    w = Window.partitionBy(key, "_pb").orderBy(*[F.col(c) for c in order])
    rows = rows.withColumn("_local", F.row_number().over(w))
    counts = rows.groupBy(key, "_pb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(key, "_pb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = rows.join(counts, [key, "_pb"], "inner")
    return out.select(*df.columns, (F.col("_off") + F.col("_local")).alias(name))


def with_previous(df: DataFrame, *, key: str, order: Sequence[str], bucket: Column, value: str,
                  out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in
    ``order`` order (null for a key's first row).

    ``bucket`` must be monotone in ``order`` (for example an hour of the order
    timestamp).  Rows are ordered inside (key, bucket) partitions; the first
    row of a bucket takes the last value of the key's previous non-empty
    bucket from a one-row-per-bucket summary, so a hot key is split across tasks.
    """
    rows = df.withColumn("_vb", bucket)
    w = Window.partitionBy(key, "_vb").orderBy(*[F.col(c) for c in order])
    rows = rows.withColumn("_local_prev", F.lag(value).over(w)).withColumn("_vrn", F.row_number().over(w))
    last = rows.groupBy(key, "_vb").agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_last"))
    carry = last.select(key, "_vb", F.lag("_last").over(Window.partitionBy(key).orderBy("_vb")).alias("_carry"))
    joined = rows.join(carry, [key, "_vb"], "inner")
    prev = F.when(F.col("_vrn") == 1, F.col("_carry")).otherwise(F.col("_local_prev"))
    return joined.select(*df.columns, prev.alias(out))
