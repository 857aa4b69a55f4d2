"""Windowed detectors over per-room readings.

Input rows carry ``room_id``, ``ts_ms`` (epoch ms) and nullable measures
``temperature``, ``humidity`` and ``use_kw``.  Rows that need a total order
inside a window (CUSUM, spectrum) are ordered by ``ts_ms`` and then by the
tie-breaker columns passed as ``order_cols``.  Nulls are skipped per measure;
a window exists only where the room has at least one row.

All detectors are declarative aggregations or window functions, so they run
unchanged on batch DataFrames and as the batch step of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.operators.windows import gather_windows, window_bounds, with_window

MINUTE_MS = 60_000

# Thresholds of the change detector: k = T / 1.5 and h = 1.5 T, where T is
# 2.0 degrees for temperature and 15.0 for energy use.
TEMPERATURE_THRESHOLD = 2.0
ENERGY_THRESHOLD = 15.0
# Occupancy: mean use above 1.5, and humidity spread above 5 or temperature
# spread above 1 (population standard deviations).
OCCUPANCY_USE = 1.5
OCCUPANCY_HUMIDITY_SD = 5.0
OCCUPANCY_TEMPERATURE_SD = 1.0
# Spectral detector: an absolute z-score above 1.5 among the DFT magnitudes.
SPECTRAL_Z = 1.5
# A spectrum whose magnitude spread is at most this fraction of the mean is flat.
FLAT_SPECTRUM = 1e-9


def window_averages(readings: DataFrame, length_ms: int = MINUTE_MS,
                    slide_ms: int | None = None) -> DataFrame:
    """Mean temperature, humidity and use per room and window (tumbling by default).

    Plain algebraic aggregates, so Spark combines partial sums map-side and a
    hot room never gathers in one task.
    """
    rows = readings.select("room_id", "ts_ms", "temperature", "humidity", "use_kw")
    rows = with_window(rows, length_ms, slide_ms)
    out = rows.groupBy("room_id", "window_start_ms").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("use_kw").alias("avg_use"),
    )
    return out.select("room_id", *window_bounds(length_ms),
                      "avg_temperature", "avg_humidity", "avg_use")


def window_averages_counted(readings: DataFrame, length_ms: int = MINUTE_MS) -> DataFrame:
    """Window averages plus the number of rows in each window."""
    rows = with_window(readings.select("room_id", "ts_ms", "temperature", "humidity", "use_kw"),
                       length_ms)
    out = rows.groupBy("room_id", "window_start_ms").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("use_kw").alias("avg_use"),
        F.count(F.lit(1)).alias("readings"),
    )
    return out.select("room_id", *window_bounds(length_ms),
                      "avg_temperature", "avg_humidity", "avg_use", "readings")


def _gt(col, threshold: float):
    """Strict comparison where a null operand counts as false."""
    return F.coalesce(col > F.lit(threshold), F.lit(False))


def is_occupied(use, sd_humidity, sd_temperature, limits: Sequence[float] = (
        OCCUPANCY_USE, OCCUPANCY_HUMIDITY_SD, OCCUPANCY_TEMPERATURE_SD)):
    """Whether a window looks occupied, from its mean use and its deviations."""
    return _gt(use, limits[0]) & (_gt(sd_humidity, limits[1]) | _gt(sd_temperature, limits[2]))


def occupancy(readings: DataFrame, length_ms: int = MINUTE_MS, slide_ms: int = 30_000,
              use_threshold: float = OCCUPANCY_USE,
              humidity_sd: float = OCCUPANCY_HUMIDITY_SD,
              temperature_sd: float = OCCUPANCY_TEMPERATURE_SD,
              with_means: bool = False) -> DataFrame:
    """Occupied when mean use is high and humidity or temperature varies.

    Deviations divide by the count (``stddev_pop``), so a one-row window has
    deviation 0 and is never occupied.  Every window is returned, true or false.
    """
    rows = with_window(readings.select("room_id", "ts_ms", "temperature", "humidity", "use_kw"),
                       length_ms, slide_ms)
    aggs = [F.avg("use_kw").alias("avg_use"),
            F.stddev_pop("humidity").alias("sd_humidity"),
            F.stddev_pop("temperature").alias("sd_temperature")]
    if with_means:
        aggs += [F.avg("temperature").alias("avg_temperature"),
                 F.avg("humidity").alias("avg_humidity")]
    out = rows.groupBy("room_id", "window_start_ms").agg(*aggs)
    occupied = is_occupied(F.col("avg_use"), F.col("sd_humidity"), F.col("sd_temperature"),
                           (use_threshold, humidity_sd, temperature_sd))
    extra = ["avg_temperature", "avg_humidity"] if with_means else []
    return out.select("room_id", *window_bounds(length_ms), occupied.alias("occupied"),
                      "avg_use", "sd_humidity", "sd_temperature", *extra)


def occupancy_to_records(readings: DataFrame, length_ms: int = MINUTE_MS,
                         slide_ms: int = 30_000) -> DataFrame:
    """One stored record per occupancy window: end time, room, means and presence."""
    occ = occupancy(readings, length_ms, slide_ms, with_means=True)
    return occ.select(
        F.unix_millis("window_end").alias("time"),
        F.col("room_id").alias("room"),
        F.col("avg_temperature").alias("temperature"),
        F.col("avg_humidity").alias("humidity"),
        F.col("occupied").alias("person_present"),
    )


def _cusum_peak(value: str, mean: str, k: float, order: Window) -> tuple:
    """Running sums for the two-sided CUSUM of one measure.

    With ``d = (x - m) - k`` the upper statistic obeys S = max(0, S + d), whose
    closed form is ``P - least(0, running min of P)`` for the running sum P of d
    (P starts at 0).  Rows without a value add nothing, so they leave S as is.
    """
    x = F.col(value)
    dev = x - F.col(mean)
    up = F.sum(F.when(x.isNotNull(), dev - F.lit(k))).over(order)
    down = F.sum(F.when(x.isNotNull(), -dev - F.lit(k))).over(order)
    return up, down


def rapid_changes(readings: DataFrame, length_ms: int = MINUTE_MS, slide_ms: int = 10_000,
                  order_cols: Sequence[str] = ("reading_id",),
                  temperature_threshold: float = TEMPERATURE_THRESHOLD,
                  energy_threshold: float = ENERGY_THRESHOLD,
                  alerts_only: bool = True) -> DataFrame:
    """Two-sided CUSUM on temperature and energy use per room and sliding window.

    ``k = T / 1.5`` and ``h = 1.5 T``.  The peak is the largest S+ or S- reached
    in the window (0 without values); a flag is set when the peak exceeds h.
    Running sums are evaluated with window functions partitioned by room and
    window, which stream through sorted rows and spill, so no window is ever
    held as one in-memory array.  Rows are shuffled once, before they are
    repeated for their windows.
    """
    k_t, h_t = temperature_threshold / 1.5, temperature_threshold * 1.5
    k_e, h_e = energy_threshold / 1.5, energy_threshold * 1.5
    cols = ["room_id", "ts_ms", *order_cols, "temperature", "use_kw"]
    rows = gather_windows(readings.select(*cols), length_ms, slide_ms)
    ordering = [F.col("ts_ms"), *[F.col(c) for c in order_cols]]
    part = Window.partitionBy("room_id", "_block", "window_start_ms").orderBy(*ordering)
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.avg("temperature").over(whole).alias("_m_t"),
                       F.avg("use_kw").over(whole).alias("_m_e"))
    t_up, t_down = _cusum_peak("temperature", "_m_t", k_t, running)
    e_up, e_down = _cusum_peak("use_kw", "_m_e", k_e, running)
    rows = rows.select("room_id", "_block", "window_start_ms", "ts_ms", *order_cols, "temperature", "use_kw",
                       t_up.alias("_tu"), t_down.alias("_td"),
                       e_up.alias("_eu"), e_down.alias("_ed"))

    def stat(p: str):
        return F.col(p) - F.least(F.lit(0.0), F.min(p).over(running))

    rows = rows.select(
        "room_id", "_block", "window_start_ms",
        F.when(F.col("temperature").isNotNull(), F.greatest(stat("_tu"), stat("_td"))).alias("_pt"),
        F.when(F.col("use_kw").isNotNull(), F.greatest(stat("_eu"), stat("_ed"))).alias("_pe"),
    )
    out = rows.groupBy("room_id", "_block", "window_start_ms").agg(
        F.coalesce(F.max("_pt"), F.lit(0.0)).alias("temperature_peak"),
        F.coalesce(F.max("_pe"), F.lit(0.0)).alias("energy_peak"),
    )
    out = out.select("room_id", *window_bounds(length_ms),
                     (F.col("temperature_peak") > F.lit(h_t)).alias("temperature_change"),
                     (F.col("energy_peak") > F.lit(h_e)).alias("energy_change"),
                     "temperature_peak", "energy_peak")
    if alerts_only:
        out = out.filter(F.col("temperature_change") | F.col("energy_change"))
    return out


_SPECTRUM_SCHEMA = T.StructType([
    T.StructField("n", T.IntegerType()),
    T.StructField("fft_size", T.IntegerType()),
    T.StructField("max_abs_z", T.DoubleType()),
])


def spectrum_scores(values: pd.Series, demean: pd.Series) -> pd.DataFrame:
    """Outlier score of the DFT magnitudes of each ordered value list.

    Each list is zero-padded to the least power of two N >= n; the score is the
    largest |(|X_j| - mean)| / deviation over all N magnitudes, j = 0 included,
    and null when the deviation is at most 1e-9 of the mean.  Lists of equal N
    are transformed together as one 2-D array.
    """
    count = len(values)
    ns = np.zeros(count, dtype=np.int32)
    sizes = np.zeros(count, dtype=np.int32)
    scores = np.full(count, np.nan)
    arrays = [np.asarray(v, dtype=np.float64) for v in values]
    for i, arr in enumerate(arrays):
        n = len(arr)
        ns[i] = n
        sizes[i] = 1 << max(n - 1, 0).bit_length() if n > 0 else 0
    dm = demean.fillna(False).to_numpy(dtype=bool) if demean is not None else np.zeros(count, bool)
    for size in np.unique(sizes):
        if size == 0:
            continue
        idx = np.nonzero(sizes == size)[0]
        block = np.zeros((len(idx), size), dtype=np.float64)
        for row, i in enumerate(idx):
            arr = arrays[i]
            if dm[i]:
                arr = arr - arr.mean()
            block[row, : len(arr)] = arr
        mags = np.abs(np.fft.fft(block, axis=1))
        mu = mags.mean(axis=1)
        sigma = mags.std(axis=1)
        flat = sigma <= FLAT_SPECTRUM * mu
        with np.errstate(divide="ignore", invalid="ignore"):
            z = (np.abs(mags - mu[:, None]) / sigma[:, None]).max(axis=1)
        z[flat] = np.nan
        scores[idx] = z
    return pd.DataFrame({"n": ns, "fft_size": sizes,
                         "max_abs_z": pd.Series(scores).where(~np.isnan(scores), None)})


@F.pandas_udf(_SPECTRUM_SCHEMA)
def _spectrum_udf(values: pd.Series, demean: pd.Series) -> pd.DataFrame:
    return spectrum_scores(values, demean)


def spectral_scores(readings: DataFrame, length_ms: int = 15 * MINUTE_MS,
                    slide_ms: int = MINUTE_MS, order_cols: Sequence[str] = ("reading_id",),
                    demean: bool = False, threshold: float = SPECTRAL_Z) -> DataFrame:
    """Spectral outlier score of every per-room temperature window.

    The window's temperatures are gathered in (ts_ms, tie-breaker) order, which
    needs the whole window in one array; the transform itself runs vectorised
    in NumPy through an Arrow-batched pandas UDF.
    """
    cols = ["room_id", "ts_ms", *order_cols, "temperature"]
    rows = readings.select(*cols).filter(F.col("temperature").isNotNull())
    rows = gather_windows(rows, length_ms, slide_ms)
    key = F.struct(F.col("ts_ms").alias("a"), *[F.col(c).alias(f"b{i}") for i, c in enumerate(order_cols)],
                   F.col("temperature").alias("x"))
    grouped = rows.groupBy("room_id", "_block", "window_start_ms").agg(F.array_sort(F.collect_list(key)).alias("_vals"))
    scored = grouped.select("room_id", "window_start_ms",
                            _spectrum_udf(F.transform("_vals", lambda s: s["x"]), F.lit(demean)).alias("_s"))
    return scored.select("room_id", *window_bounds(length_ms),
                         F.col("_s.n").alias("n"), F.col("_s.fft_size").alias("fft_size"),
                         F.col("_s.max_abs_z").alias("max_abs_z"),
                         _gt(F.col("_s.max_abs_z"), threshold).alias("anomaly"))


def spectral_anomalies(readings: DataFrame, length_ms: int = 15 * MINUTE_MS,
                       slide_ms: int = MINUTE_MS, order_cols: Sequence[str] = ("reading_id",),
                       threshold: float = SPECTRAL_Z) -> DataFrame:
    """Windows whose temperature spectrum has an outlying magnitude (alerts only)."""
    scores = spectral_scores(readings, length_ms, slide_ms, order_cols, False, threshold)
    return scores.filter("anomaly").select("room_id", "window_start", "window_end",
                                           "anomaly", "max_abs_z")


# Equivalent SQL (DuckDB dialect) over a ``room_readings`` table, used by the
# tests to check the detectors with another engine and formulation.
WINDOW_AVERAGES_SQL = """
SELECT room_id,
       make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end,
       avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity,
       avg(use_kw) AS avg_use
FROM (SELECT *, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS ws FROM room_readings)
GROUP BY room_id, ws
"""

OCCUPANCY_SQL = """
WITH w AS (
  SELECT r.*, unnest(range(ts_ms - (((ts_ms % 30000) + 30000) % 30000) - 30000,
                           ts_ms - (((ts_ms % 30000) + 30000) % 30000) + 1, 30000)) AS ws
  FROM room_readings r
), g AS (
  SELECT room_id, ws, avg(use_kw) AS avg_use,
         stddev_pop(humidity) AS sd_humidity, stddev_pop(temperature) AS sd_temperature
  FROM w WHERE ws > ts_ms - 60000 GROUP BY room_id, ws
)
SELECT room_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end,
       coalesce(avg_use > 1.5, false)
         AND (coalesce(sd_humidity > 5, false) OR coalesce(sd_temperature > 1, false)) AS occupied,
       avg_use, sd_humidity, sd_temperature
FROM g
"""

RAPID_CHANGES_SQL = """
WITH w AS (
  SELECT r.*, unnest(range(ts_ms - (((ts_ms % 10000) + 10000) % 10000) - 50000,
                           ts_ms - (((ts_ms % 10000) + 10000) % 10000) + 1, 10000)) AS ws
  FROM room_readings r
), m AS (
  SELECT *, avg(temperature) OVER (PARTITION BY room_id, ws) AS mt,
            avg(use_kw) OVER (PARTITION BY room_id, ws) AS me
  FROM w WHERE ws > ts_ms - 60000
), p AS (
  SELECT room_id, ws, temperature, use_kw,
    sum(CASE WHEN temperature IS NOT NULL THEN (temperature - mt) - 4.0/3 END)
      OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING) AS tu,
    sum(CASE WHEN temperature IS NOT NULL THEN -(temperature - mt) - 4.0/3 END)
      OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING) AS td,
    sum(CASE WHEN use_kw IS NOT NULL THEN (use_kw - me) - 10.0 END)
      OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING) AS eu,
    sum(CASE WHEN use_kw IS NOT NULL THEN -(use_kw - me) - 10.0 END)
      OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING) AS ed,
    ts_ms, reading_id
  FROM m
), s AS (
  SELECT room_id, ws,
    CASE WHEN temperature IS NOT NULL THEN greatest(
      tu - least(0, min(tu) OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING)),
      td - least(0, min(td) OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING)))
    END AS pt,
    CASE WHEN use_kw IS NOT NULL THEN greatest(
      eu - least(0, min(eu) OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING)),
      ed - least(0, min(ed) OVER (PARTITION BY room_id, ws ORDER BY ts_ms, reading_id ROWS UNBOUNDED PRECEDING)))
    END AS pe
  FROM p
), g AS (
  SELECT room_id, ws, coalesce(max(pt), 0) AS temperature_peak, coalesce(max(pe), 0) AS energy_peak
  FROM s GROUP BY room_id, ws
)
SELECT room_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 60000) * 1000) AS window_end,
       temperature_peak > 3.0 AS temperature_change, energy_peak > 22.5 AS energy_change,
       temperature_peak, energy_peak
FROM g WHERE temperature_peak > 3.0 OR energy_peak > 22.5
"""

OCCUPANCY_RECORDS_SQL = """
WITH w AS (
  SELECT r.*, unnest(range(ts_ms - (((ts_ms % 30000) + 30000) % 30000) - 30000,
                           ts_ms - (((ts_ms % 30000) + 30000) % 30000) + 1, 30000)) AS ws
  FROM room_readings r
)
SELECT ws + 60000 AS time, room_id AS room, avg(temperature) AS temperature, avg(humidity) AS humidity,
       coalesce(avg(use_kw) > 1.5, false)
         AND (coalesce(stddev_pop(humidity) > 5, false) OR coalesce(stddev_pop(temperature) > 1, false))
         AS person_present
FROM w WHERE ws > ts_ms - 60000 GROUP BY room_id, ws
"""
