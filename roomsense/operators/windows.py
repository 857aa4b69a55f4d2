"""Event-time windows over epoch-millisecond columns.

Windows are half-open ``[start, start + length)`` and aligned to the epoch at
multiples of the slide, the same convention as ``pyspark.sql.functions.window``.
Starts are computed with exact integer arithmetic on the bigint millisecond
column, so no timestamp rounding is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest epoch time, in milliseconds either way, whose windows have timestamps as bounds.
TIME_LIMIT_MS = 9_223_372_000_000_000


def has_timestamp(ts: Column) -> Column:
    """Whether an epoch-millisecond time can be held as a timestamp (true for null)."""
    return F.coalesce(ts.between(-TIME_LIMIT_MS, TIME_LIMIT_MS), F.lit(True))


def _floor_to(ts: Column, step_ms: int) -> Column:
    return ts - F.pmod(ts, F.lit(step_ms))


def with_window(df: DataFrame, length_ms: int, slide_ms: int | None = None,
                ts_col: str = "ts_ms", out_col: str = "window_start_ms") -> DataFrame:
    """Add the start (epoch ms) of every window that contains each row.

    A row joins ``ceil(length / slide)`` windows at most, so sliding windows
    multiply rows; project to the needed columns before calling this.  A time
    beyond the range of timestamps (say, one sent in nanoseconds) is in no window.
    """
    slide_ms = slide_ms or length_ms
    if length_ms <= 0 or slide_ms <= 0:
        raise ValueError("window length and slide must be positive")
    ts = F.col(ts_col)
    df = df.where(has_timestamp(ts))
    last = _floor_to(ts, slide_ms)
    if slide_ms == length_ms:
        return df.withColumn(out_col, last)
    first = _floor_to(ts - F.lit(length_ms), slide_ms) + F.lit(slide_ms)
    return df.withColumn(out_col, F.explode(F.sequence(first, last, F.lit(slide_ms).cast("bigint"))))


def gather_windows(df: DataFrame, length_ms: int, slide_ms: int, *, block_windows: int = 60,
                   ts_col: str = "ts_ms", out_col: str = "window_start_ms") -> DataFrame:
    """:func:`with_window` for work that needs a window's rows together.

    The starts of ``block_windows`` windows in a row form a block.  Rows are shuffled
    once by (room, block); a row whose windows start in two blocks goes to both.
    Rows are multiplied by their windows only after that shuffle.  Group or partition by
    ``room_id``, ``_block`` and the window start: Spark then needs no further exchange,
    and a busy room is spread over its blocks.  The number of partitions is set, since
    Spark would merge them by their size before the rows are repeated.
    """
    ts, block_ms = F.col(ts_col), block_windows * slide_ms
    if length_ms > block_ms:
        raise ValueError("a window must not be longer than a block of window starts")
    df = df.where(has_timestamp(ts))
    last = _floor_to(ts, slide_ms)
    first = _floor_to(ts - F.lit(length_ms), slide_ms) + F.lit(slide_ms)
    rows = df.withColumn("_block", F.explode(F.array_distinct(F.array(
        _floor_to(first, block_ms), _floor_to(last, block_ms))))).repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "room_id", "_block")
    starts = F.sequence(F.greatest(first, F.col("_block")),
                        F.least(last, F.col("_block") + F.lit(block_ms - slide_ms)),
                        F.lit(slide_ms).cast("bigint"))
    return rows.withColumn(out_col, F.explode(starts))


def window_bounds(length_ms: int, start_col: str = "window_start_ms") -> list[Column]:
    """``window_start`` and ``window_end`` as timestamps, from the start in ms."""
    start = F.col(start_col)
    return [F.timestamp_millis(start).alias("window_start"),
            F.timestamp_millis(start + F.lit(length_ms)).alias("window_end")]
