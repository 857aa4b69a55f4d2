"""Segment and position helpers against sequential passes over sorted rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from roomsense.operators.ordering import with_key_position, with_previous
from roomsense.operators.segments import with_segments
from roomsense.sources import messages as M
from roomsense.tables import sensor_messages


def _rows(spark, folder):
    rows = M.sensor_rows(sensor_messages(spark, folder))
    return rows.select("room_id", "ts_ms", "topic", "kafka_partition", "kafka_offset").cache()


def _sorted_groups(pdf):
    pdf = pdf.sort_values(["room_id", "ts_ms", "topic", "kafka_partition", "kafka_offset"], kind="mergesort")
    return pdf.groupby("room_id", sort=False)


def test_segments_match_sequential_cuts(spark, odd_dir):
    rows = _rows(spark, odd_dir)
    order = [F.col(c) for c in ("ts_ms", "topic", "kafka_partition", "kafka_offset")]
    got = with_segments(rows, key="room_id", ts="ts_ms", order=order, gap_ms=4000, bucket_ms=2000).toPandas()
    key = ["topic", "kafka_partition", "kafka_offset"]
    seg = {tuple(r[k] for k in key): r["segment_start"] for _, r in got.iterrows()}
    for _, g in _sorted_groups(rows.toPandas()):
        start, prev = None, None
        for _, r in g.iterrows():
            if prev is None or r["ts_ms"] - prev > 4000:
                start = r["ts_ms"]
            assert seg[tuple(r[k] for k in key)] == start
            prev = r["ts_ms"]


def test_key_positions_and_previous(spark, small_dir):
    rows = _rows(spark, small_dir)
    order = ["ts_ms", "topic", "kafka_partition", "kafka_offset"]
    pos = with_key_position(rows, key="room_id", ts="ts_ms", order=order, bucket_ms=5000)
    prev = with_previous(pos, key="room_id", order=order, bucket=F.floor(F.col("ts_ms") / 7000),
                         value="kafka_offset", out="prev_offset").toPandas()
    for _, g in _sorted_groups(prev):
        assert g["pos"].tolist() == list(range(1, len(g) + 1))
        assert g["prev_offset"].tolist()[1:] == g["kafka_offset"].tolist()[:-1]
        assert g["prev_offset"].isna().iloc[0]
