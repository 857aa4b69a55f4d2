"""One human-readable trace line per reading, and a text sink for the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.functions.text import java_double_text


def trace_lines(readings: DataFrame) -> DataFrame:
    """``reading_id`` and the line ``Processed event - Room: ..., Timestamp: ...,
    Temperature: ..., Humidity: ..., Energy: ...`` (use_kw); absent values print
    as ``null`` and the line itself is never null."""
    def text(col):
        return F.coalesce(col, F.lit("null"))

    line = F.concat(
        F.lit("Processed event - Room: "), text(F.col("room_id")),
        F.lit(", Timestamp: "), text(F.col("ts_ms").cast("string")),
        F.lit(", Temperature: "), java_double_text("temperature"),
        F.lit(", Humidity: "), java_double_text("humidity"),
        F.lit(", Energy: "), java_double_text("use_kw"),
    )
    return readings.select("reading_id", line.alias("line"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the lines as plain text files (one line per reading)."""
    lines.select("line").write.mode("errorifexists").text(folder)
