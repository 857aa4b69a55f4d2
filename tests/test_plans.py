"""Physical plans: JVM-only detectors and pairing, pruned scans, pushed filters."""

from __future__ import annotations

import tempfile

from roomsense.operators import detectors as D
from roomsense.tables import room_readings, sensor_messages, service_requests

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_detectors_stay_in_the_jvm(spark, small_dir):
    readings = room_readings(spark, small_dir)
    for df in (D.window_averages(readings), D.occupancy(readings), D.rapid_changes(readings)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(D.window_averages(room_readings(spark, small_dir)))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scan and all("gen_kw" not in line for line in scan), scan
