"""Cutting per-key ordered rows into independent segments at large gaps.

Sequential per-key logic whose state cannot outlive a gap longer than some
``gap_ms`` (a deadline or tolerance) can run on each segment separately.
Finding the cuts needs every row's predecessor in key order; to avoid sorting
a hot key in one task, rows are first split into fixed time buckets per key,
predecessors come from a window inside the bucket, and the first row of each
bucket takes the last row of the previous non-empty bucket from a small
per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60_000


def with_segments(df: DataFrame, *, key: str, ts: str, order: Sequence[Column], gap_ms: int,
                  bucket_ms: int = DEFAULT_BUCKET_MS, out_col: str = "segment_start") -> DataFrame:
    """Add ``out_col``: the ``ts`` of the first row of each row's segment.

    A segment starts at a key's first row and at every row more than
    ``gap_ms`` after its predecessor in ``order`` (which must sort by ``ts``
    first).
    """
    rows = df.withColumn("_bucket", F.col(ts) - F.pmod(F.col(ts), F.lit(bucket_ms)))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.row_number().over(w).alias("_rn"),
                       F.lag(ts).over(w).alias("_prev_ts"))
    local_cut = F.col("_prev_ts").isNotNull() & (F.col(ts) - F.col("_prev_ts") > F.lit(gap_ms))
    rows = rows.withColumn("_local_seg", F.max(F.when(local_cut, F.col(ts))).over(upto))
    summary = rows.groupBy(key, "_bucket").agg(
        F.min_by(F.col(ts), F.col("_rn")).alias("_first_ts"),
        F.max(F.col(ts)).alias("_last_ts"),
        F.max("_local_seg").alias("_last_local_seg"))
    by_key = Window.partitionBy(key).orderBy("_bucket")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last_ts").over(by_key)
    first_cut = prev_last.isNull() | (F.col("_first_ts") - prev_last > F.lit(gap_ms))
    summary = summary.select("*", first_cut.alias("_first_cut"))
    # Latest segment start known at the end of each bucket.
    end_seg = F.coalesce(F.col("_last_local_seg"), F.when(F.col("_first_cut"), F.col("_first_ts")))
    summary = summary.withColumn("_end_seg", end_seg)
    summary = summary.select(key, "_bucket", "_first_cut", "_first_ts",
                             F.max("_end_seg").over(before).alias("_carry_seg"))
    joined = rows.join(summary, [key, "_bucket"], "inner")
    seg = F.coalesce(F.col("_local_seg"),
                     F.when(F.col("_first_cut"), F.col("_first_ts")),
                     F.col("_carry_seg"))
    return joined.withColumn(out_col, seg).drop(
        "_bucket", "_rn", "_prev_ts", "_local_seg", "_first_cut", "_first_ts", "_carry_seg")
