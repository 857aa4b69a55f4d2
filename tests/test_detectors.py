"""Windowed detectors: edge cases, DuckDB SQL and sequential folds."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from roomsense.operators import detectors as D
from roomsense.tables import room_readings, table_path

T0 = 1_704_067_200_000
SCHEMA = "reading_id long, room_id string, ts_ms long, temperature double, humidity double, use_kw double, gen_kw double"


def readings(spark, rows):
    """rows: (ms offset, temperature, humidity, use) in one room, ids in order."""
    data = [(i, "r", T0 + off, t, h, u, None) for i, (off, t, h, u) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_averages_skip_nulls_and_split_at_boundary(spark):
    df = readings(spark, [(0, 20.0, None, None), (1000, 22.0, None, None), (2000, None, None, None),
                          (59_999, None, 1.0, None), (60_000, None, 2.0, None)])
    out = {r["window_start"].timestamp() * 1000 - T0: r for r in D.window_averages(df).collect()}
    assert out[0]["avg_temperature"] == 21.0
    assert out[0]["avg_humidity"] == 1.0
    assert out[60_000]["avg_humidity"] == 2.0 and out[60_000]["avg_temperature"] is None


def _peak(spark, temps=None, uses=None):
    n = len(temps or uses)
    rows = [(i * 1000, temps[i] if temps else None, None, uses[i] if uses else None) for i in range(n)]
    out = D.rapid_changes(readings(spark, rows), slide_ms=60_000, alerts_only=False).collect()
    assert len(out) == 1
    return out[0]


@pytest.mark.parametrize("temps,peak,alert", [
    ([20, 20, 20, 26, 26, 26], 5.0, True),
    ([20, 26, 20, 26, 20, 26], 5 / 3, False),
    ([26.5, 28, 29.5], 1 / 6, False),
])
def test_cusum_temperature(spark, temps, peak, alert):
    r = _peak(spark, temps=[float(t) for t in temps])
    assert r["temperature_peak"] == pytest.approx(peak, abs=1e-9)
    assert r["temperature_change"] is alert


@pytest.mark.parametrize("uses,peak,alert", [([0.0, 65.0], 22.5, False), ([0.0, 66.0], 23.0, True)])
def test_cusum_energy_threshold_is_strict(spark, uses, peak, alert):
    r = _peak(spark, uses=uses)
    assert r["energy_peak"] == pytest.approx(peak, abs=1e-12)
    assert r["energy_change"] is alert


@pytest.mark.parametrize("use,temp,hum,expected", [
    ([2, 2], [20, 23], [40, 40], True),
    ([2, 2], [20, 20], [40, 52], True),
    ([2, 2], [20, 22], [40, 50], False),
    ([1.5, 1.5], [20, 30], [40, 40], False),
])
def test_occupancy_rule(spark, use, temp, hum, expected):
    rows = [(i * 1000, float(temp[i]), float(hum[i]), float(use[i])) for i in range(2)]
    out = D.occupancy(readings(spark, rows), slide_ms=60_000).collect()
    assert [r["occupied"] for r in out] == [expected]


@pytest.mark.parametrize("values,score", [
    ([22.0], None), ([22.0, 30.0], 1.0), ([22.0] * 3, 1.732051), ([22.0] * 8, 2.645751),
    ([1.0, 0.0, 0.0, 0.0], None), ([0.0, 1.0, 0.0, -1.0], 1.0),
])
def test_spectrum_scores(values, score):
    import pandas as pd
    out = D.spectrum_scores(pd.Series([values]), pd.Series([False]))
    got = out["max_abs_z"][0]
    if score is None:
        assert got is None or (isinstance(got, float) and math.isnan(got))
    else:
        assert got == pytest.approx(score, abs=1e-6)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW room_readings AS SELECT * FROM read_parquet('{table_path(folder, 'room_readings')}')")
    return con.execute(sql).fetchall()


def _norm(rows, n_keys):
    out = {}
    for r in rows:
        key = tuple(r[:n_keys])
        out[key] = tuple(round(v + 1e-9, 6) if isinstance(v, float) else v for v in r[n_keys:])
    return out


@pytest.mark.parametrize("name,sql,fn", [
    ("window_averages", D.WINDOW_AVERAGES_SQL, D.window_averages),
    ("occupancy", D.OCCUPANCY_SQL, D.occupancy),
    ("rapid_changes", D.RAPID_CHANGES_SQL, D.rapid_changes),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_detectors_match_sql(spark, small_dir, odd_dir, which, name, sql, fn):
    folder = small_dir if which == "small" else odd_dir
    expected = _norm(_duck(folder, sql), 2)
    got_df = fn(room_readings(spark, folder))
    got = _norm([tuple(r) for r in got_df.select("room_id", "window_start", *got_df.columns[2:]).collect()], 2)
    got = {(k[0], k[1].replace(tzinfo=None) if hasattr(k[1], "tzinfo") else k[1]): v for k, v in got.items()}
    expected = {(k[0], k[1].replace(tzinfo=None)): v for k, v in expected.items()}
    assert set(got) == set(expected)
    mismatched = [k for k in expected if got[k] != expected[k]]
    assert len(mismatched) <= len(expected) // 1000, mismatched[:5]


def test_occupancy_records_match_sql(spark, small_dir):
    expected = _norm(_duck(small_dir, D.OCCUPANCY_RECORDS_SQL), 2)
    got = _norm([tuple(r) for r in D.occupancy_to_records(room_readings(spark, small_dir)).collect()], 2)
    assert got == expected


def test_cusum_matches_sequential_fold(spark, small_dir):
    """Every window's peaks against the literal fold S = max(0, S + (x - m) - k)."""
    pdf = room_readings(spark, small_dir).toPandas()
    windows = defaultdict(list)
    for r in pdf.itertuples():
        last = r.ts_ms - r.ts_ms % 10_000
        for start in range(last - 50_000, last + 1, 10_000):
            windows[(r.room_id, start)].append((r.ts_ms, r.reading_id, r.temperature, r.use_kw))

    def fold(values, k):
        vals = [v for v in values if v is not None and not math.isnan(v)]
        if not vals:
            return 0.0
        m = sum(vals) / len(vals)
        sp = sn = peak = 0.0
        for x in vals:
            sp = max(0.0, sp + (x - m) - k)
            sn = max(0.0, sn - (x - m) - k)
            peak = max(peak, sp, sn)
        return peak

    expected = {}
    for key, rows in windows.items():
        rows.sort(key=lambda t: (t[0], t[1]))
        pt = fold([t[2] for t in rows], 4 / 3)
        pe = fold([t[3] for t in rows], 10.0)
        if pt > 3.0 or pe > 22.5:
            expected[key] = (pt, pe)
    got = {(r["room_id"], int(r["window_start"].timestamp() * 1000)): (r["temperature_peak"], r["energy_peak"])
           for r in D.rapid_changes(room_readings(spark, small_dir)).collect()}
    assert set(got) == set(expected)
    for key, (pt, pe) in expected.items():
        assert got[key][0] == pytest.approx(pt, rel=1e-9, abs=1e-9)
        assert got[key][1] == pytest.approx(pe, rel=1e-9, abs=1e-9)


def test_spectral_scores_match_direct_dft(spark, odd_dir):
    """Scores of a sample of windows against a direct O(N^2) DFT."""
    scores = D.spectral_scores(room_readings(spark, odd_dir)).orderBy("room_id", "window_start").limit(150).collect()
    pdf = room_readings(spark, odd_dir).toPandas()
    for s in scores:
        start = int(s["window_start"].timestamp() * 1000)
        sel = pdf[(pdf.room_id == s["room_id"]) & (pdf.ts_ms >= start) & (pdf.ts_ms < start + 900_000)
                  & pdf.temperature.notna()].sort_values(["ts_ms", "reading_id"])
        x = sel.temperature.to_numpy()
        n = len(x)
        size = 1
        while size < n:
            size *= 2
        padded = np.concatenate([x, np.zeros(size - n)])
        j = np.arange(size)
        mags = np.array([abs(np.sum(padded * np.exp(-2j * np.pi * k * j / size))) for k in range(size)])
        mu, sigma = mags.mean(), mags.std()
        assert s["n"] == n and s["fft_size"] == size
        if sigma <= 1e-9 * mu:
            assert s["max_abs_z"] is None
        else:
            assert s["max_abs_z"] == pytest.approx(np.max(np.abs(mags - mu)) / sigma, rel=1e-6)
            assert s["anomaly"] is bool(np.max(np.abs(mags - mu)) / sigma > 1.5)


def test_rows_are_shuffled_before_they_are_repeated_for_windows(spark, small_dir):
    from roomsense.operators import detectors as D
    from roomsense.tables import room_readings
    readings = spark.read.parquet(f"{small_dir}/room_readings.parquet").select(room_readings(spark, small_dir).columns)
    for detect in (D.rapid_changes, D.spectral_scores):
        plan = detect(readings)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
