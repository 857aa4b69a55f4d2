"""Daily energy balance of home meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000
#: The years 1 to 9999, which dates can hold, in epoch milliseconds.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def energy_balance(meter: DataFrame) -> DataFrame:
    """kWh per meter and UTC day: used, generated, drawn from and fed into the grid.

    Rows that several exports hold count once.  What is left of a minute is
    averaged, and a mean of p kW over a minute makes p / 60 kWh.  Drawn and
    fed energy need both values of a minute; a sum over no minutes is null.
    Rows with times outside the years 1 to 9999 are left out.
    """
    rows = meter.filter(F.col("ts_ms").between(FIRST_MS, LAST_MS)) \
        .select("meter_serial", "ts_ms", "use_kw", "gen_kw").distinct()
    minute = F.floor(F.col("ts_ms") / 60_000).alias("minute")
    minutes = rows.groupBy("meter_serial", minute).agg(F.avg("use_kw").alias("use"), F.avg("gen_kw").alias("gen"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("minute") / 1440).cast("int")).alias("day")
    drawn = F.col("use") - F.col("gen")
    # A difference with a missing value is null, which greatest would skip.
    return minutes.groupBy("meter_serial", day).agg(
        F.count(drawn).alias("minutes"),
        (F.sum("use") / 60).alias("use_kwh"), (F.sum("gen") / 60).alias("gen_kwh"),
        (F.sum(F.when(drawn.isNotNull(), F.greatest(drawn, F.lit(0.0)))) / 60).alias("drawn_kwh"),
        (F.sum(F.when(drawn.isNotNull(), F.greatest(-drawn, F.lit(0.0)))) / 60).alias("fed_kwh"))


# Equivalent SQL (DuckDB dialect) over typed meter rows named ``meter``, used by the tests.
ENERGY_BALANCE_SQL = """
WITH minutes AS (
  SELECT meter_serial, ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS minute, avg(use_kw) AS u, avg(gen_kw) AS g
  FROM (SELECT DISTINCT meter_serial, ts_ms, use_kw, gen_kw FROM meter)
  WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999
  GROUP BY ALL
)
SELECT meter_serial, CAST(make_timestamp(minute * 1000) AS DATE) AS day,
       count(*) FILTER (WHERE u IS NOT NULL AND g IS NOT NULL) AS minutes,
       sum(u) / 60 AS use_kwh, sum(g) / 60 AS gen_kwh,
       sum(CASE WHEN u > g THEN u - g WHEN u <= g THEN 0 END) / 60 AS drawn_kwh,
       sum(CASE WHEN g > u THEN g - u WHEN g <= u THEN 0 END) / 60 AS fed_kwh
FROM minutes GROUP BY ALL
"""
