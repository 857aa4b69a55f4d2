"""Alert windows of all detectors, merged into periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.operators import detectors as D


def alert_windows(readings: DataFrame) -> DataFrame:
    """Every alerting detector window: room, kind of alert and bounds."""
    changes = D.rapid_changes(readings)
    parts = [("temperature_change", changes.filter("temperature_change")),
             ("energy_change", changes.filter("energy_change")),
             ("occupied", D.occupancy(readings).filter("occupied")),
             ("spectral_anomaly", D.spectral_anomalies(readings))]
    return reduce(DataFrame.unionByName, [
        windows.select("room_id", F.lit(kind).alias("kind"), "window_start", "window_end") for kind, windows in parts])


def merge_windows(windows: DataFrame) -> DataFrame:
    """Merge the windows of a room and kind that overlap or touch.

    Windows of one kind may differ in length: a window starts a new period if
    it starts after the latest end of all earlier ones.  One task orders the windows of a
    room and kind, whose number follows the time covered and not the readings.
    """
    order = Window.partitionBy("room_id", "kind").orderBy("window_start", "window_end")
    reached = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("window_start") > reached, F.lit(True)).cast("int")
    numbered = windows.withColumn("_opens", opens).withColumn(
        "_period", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("room_id", "kind", "_period").agg(
        F.min("window_start").alias("period_start"), F.max("window_end").alias("period_end"),
        F.count(F.lit(1)).alias("windows")).drop("_period")
