"""How detector results depend on thresholds and on the unit of energy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.operators import detectors as D

#: Energy values above this are too high for one room's use in kW.
HIGHEST_ROOM_KW = 15.0


def correct_energy_units(readings: DataFrame) -> DataFrame:
    """Bring ``use_kw`` and ``gen_kw`` of every room to kW, with the ``reported_unit``.

    A room reports W if more than half of its use values are above 15;
    nulls and NaN do not count.  Rooms are judged by partial sums, so a busy
    room is no single task.
    """
    use = F.col("use_kw")
    known = use.isNotNull() & ~F.isnan(use)
    rooms = readings.groupBy("room_id").agg(
        F.count(F.when(known, 1)).alias("_known"),
        F.count(F.when(known & (use > HIGHEST_ROOM_KW), 1)).alias("_high"))
    rooms = rooms.select(F.col("room_id").alias("_room"), (F.col("_high") * 2 > F.col("_known")).alias("_watts"))
    rows = readings.join(rooms, F.col("room_id").eqNullSafe(F.col("_room")))

    def kilowatts(name: str):
        return F.when(F.col("_watts"), F.col(name) / 1000).otherwise(F.col(name)).alias(name)

    return rows.select(*[kilowatts(c) if c in ("use_kw", "gen_kw") else F.col(c) for c in readings.columns],
                       F.when(F.col("_watts"), "W").otherwise("kW").alias("reported_unit"))


def sweep_thresholds(readings: DataFrame, factors: Sequence[float] = (0.5, 1.0, 2.0)) -> DataFrame:
    """Alerts per room if every detector threshold were multiplied by a factor.

    Occupancy and spectral statistics do not depend on the thresholds, so they
    are computed once and compared with every factor; the change detector's
    sums do, so it runs once a factor.  Rooms without alerts have zeros.
    """
    factors = [float(f) for f in factors]
    each = F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor")
    names = ["temperature_alerts", "energy_alerts", "occupied_windows", "spectral_alerts"]

    def counted(rows: DataFrame, **alerts) -> DataFrame:
        return rows.groupBy("room_id", "factor").agg(*[
            F.count(F.when(alerts[name], 1)).alias(name) if name in alerts else F.lit(0).cast("bigint").alias(name)
            for name in names])

    f = F.col("factor")
    parts = [counted(readings.select("room_id").distinct().select("room_id", each))]
    for factor in factors:
        changes = D.rapid_changes(readings, temperature_threshold=D.TEMPERATURE_THRESHOLD * factor,
                                  energy_threshold=D.ENERGY_THRESHOLD * factor)
        parts.append(counted(changes.withColumn("factor", F.lit(factor)), temperature_alerts=F.col("temperature_change"),
                             energy_alerts=F.col("energy_change")))
    occupied = (F.col("avg_use") > f * D.OCCUPANCY_USE) & (
        (F.col("sd_humidity") > f * D.OCCUPANCY_HUMIDITY_SD) | (F.col("sd_temperature") > f * D.OCCUPANCY_TEMPERATURE_SD))
    parts.append(counted(D.occupancy(readings).select("*", each), occupied_windows=occupied))
    parts.append(counted(D.spectral_scores(readings).select("*", each),
                         spectral_alerts=F.col("max_abs_z") > f * D.SPECTRAL_Z))
    return reduce(DataFrame.unionByName, parts).groupBy("room_id", "factor").agg(
        *[F.sum(name).alias(name) for name in names])
