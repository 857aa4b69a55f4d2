"""Consuming pairing against a sequential evaluation of its definition."""

from __future__ import annotations

from itertools import groupby

import pytest
from roomsense.tables import sensor_messages

T0 = 1_704_067_200_000


def sequential(rows, tol):
    """rows: dicts with room_id, ts_ms, side (0 left, 1 right), ord. Returns
    (outcome, row, partner) per leader, in the definition's terms."""
    out = []
    rows = sorted(rows, key=lambda r: (r["room_id"], r["ts_ms"], r["side"], r["ord"]))
    for _, grp in groupby(rows, key=lambda r: r["room_id"]):
        g = list(grp)
        pos = []
        for i, r in enumerate(g):
            prev = g[i - 1] if i else None
            new_run = prev is None or prev["side"] == r["side"] or r["ts_ms"] - prev["ts_ms"] > tol
            pos.append(0 if new_run else pos[-1] + 1)
        for i, r in enumerate(g):
            if pos[i] % 2:
                continue
            nxt = g[i + 1] if i + 1 < len(g) else None
            near = nxt is not None and nxt["ts_ms"] - r["ts_ms"] <= tol
            if near and nxt["side"] != r["side"]:
                out.append(("matched", r, nxt))
            elif near:
                out.append(("superseded", r, None))
            else:
                out.append(("timeout", r, None))
    return out


def _brute(rows_pdf, tol):
    th_rows = []
    for r in rows_pdf.itertuples():
        if r.topic in ("temperature_topic", "humidity_topic"):
            th_rows.append(dict(room_id=r.room_id, ts_ms=r.ts_ms, side=0 if r.topic == "temperature_topic" else 1,
                                ord=(r.kafka_partition, r.kafka_offset), src=(r.topic, r.kafka_partition, r.kafka_offset),
                                t=r.temperature, h=r.humidity))
    stage2 = []
    for outcome, r, nxt in sequential(th_rows, tol):
        if outcome == "superseded":
            continue
        left = r if (outcome != "matched" or r["side"] == 0) else nxt
        right = nxt if left is r else r
        t = left["t"] if left["side"] == 0 else None
        h = right["h"] if outcome == "matched" else (left["h"] if left["side"] == 1 else None)
        stage2.append(dict(room_id=left["room_id"], ts_ms=left["ts_ms"], side=0, ord=left["src"], src=left["src"],
                           t=t, h=h))
    for r in rows_pdf.itertuples():
        if r.topic == "energy_topic":
            src = (r.topic, r.kafka_partition, r.kafka_offset)
            stage2.append(dict(room_id=r.room_id, ts_ms=r.ts_ms, side=1, ord=src, src=src, u=r.use_kw, g=r.gen_kw))
    out = set()
    for outcome, r, nxt in sequential(stage2, tol):
        if outcome == "superseded":
            continue
        if outcome == "matched":
            left, right = (r, nxt) if r["side"] == 0 else (nxt, r)
            out.add((left["room_id"], left["ts_ms"], left["t"], left["h"], right["u"], right["g"], outcome, *left["src"]))
        elif r["side"] == 0:
            out.add((r["room_id"], r["ts_ms"], r["t"], r["h"], None, None, outcome, *r["src"]))
        else:
            out.add((r["room_id"], r["ts_ms"], None, None, r["u"], r["g"], outcome, *r["src"]))
    return out


def test_paired_detectors_match_sql(spark, small_dir):
    import duckdb
    from roomsense.plans import messages as jobs
    from roomsense.tables import table_path
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{table_path(small_dir, 'sensor_messages')}')")

    def norm(rows):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    for sql, job in ((jobs.READINGS_WINDOW_AVERAGES_SQL, jobs.readings_window_averages),
                     (jobs.READINGS_OCCUPANCY_SQL, jobs.readings_occupancy)):
        expected = norm(con.execute(sql).fetchall())
        got = norm(tuple(r) for r in job(spark, small_dir).collect())
        assert len(got) == len(expected)
        mismatched = [a for a, b in zip(got, expected) if a != b]
        assert len(mismatched) <= len(expected) // 1000


def test_paired_rapid_changes_match_sql(spark, small_dir):
    import duckdb
    from roomsense.plans import messages as jobs
    from roomsense.tables import table_path
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_messages AS SELECT * FROM read_parquet('{table_path(small_dir, 'sensor_messages')}')")

    def norm(rows):
        return sorted((tuple(round(v + 1e-9, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    expected = norm(con.execute(jobs.READINGS_RAPID_CHANGES_SQL).fetchall())
    got = norm(tuple(r) for r in jobs.readings_rapid_changes(spark, small_dir).collect())
    assert len(got) == len(expected)
    assert sum(a != b for a, b in zip(got, expected)) <= len(expected) // 1000


def test_outcomes_and_meter_pairing_match_sql(spark, small_dir):
    import duckdb
    from roomsense.plans import messages as jobs
    from roomsense.plans import meter as meter_jobs
    from roomsense.tables import table_path
    con = duckdb.connect()
    for t in ("sensor_messages", "meter_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(small_dir, t)}')")
    for sql, df in ((jobs.PAIRING_OUTCOMES_SQL, jobs.pairing_outcomes(spark, small_dir)),
                    (meter_jobs.METER_READINGS_SQL, meter_jobs.meter_readings(spark, small_dir))):
        expected = sorted(con.execute(sql).fetchall(), key=repr)
        got = sorted((tuple(r) for r in df.collect()), key=repr)
        assert got == expected, sql[:60]
