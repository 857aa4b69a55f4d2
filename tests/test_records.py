"""Record service jobs against a sequential replay of the request log."""

from __future__ import annotations

import json
import re
from urllib.parse import parse_qs

import pytest
from roomsense.tables import service_requests

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _reject_constant(_):
    raise ValueError("not JSON")


def validate(body):
    """Independent body validation with the json module."""
    if body is None:
        return "malformed", None
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    t = obj.get("time")
    time = None
    if isinstance(t, int) and not isinstance(t, bool) and t != 0 and INT64[0] <= t <= INT64[1]:
        time = t
    elif isinstance(t, str) and re.fullmatch(r"-?[0-9]+", t) and INT64[0] <= int(t) <= INT64[1]:
        time = int(t)
    if time is None:
        return "bad_time", None

    def num(x):
        if isinstance(x, bool):
            return None
        if isinstance(x, (int, float)):
            return float(x)
        if isinstance(x, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x):
            return float(x)
        return None

    room = obj.get("room") if isinstance(obj.get("room"), str) else None
    pp = obj.get("person_present") if isinstance(obj.get("person_present"), bool) else None
    return None, (time, room, num(obj.get("temperature")), num(obj.get("humidity")), pp)


def whole(qs, name):
    vals = qs.get(name)
    if not vals:
        return None
    v = vals[0]
    if re.fullmatch(r"-?[0-9]+", v) and INT64[0] <= int(v) <= INT64[1]:
        return int(v)
    return None


def replay(rows):
    """Sequential replay: statuses, matched counts, delete outcomes, final store."""
    rows = sorted(rows, key=lambda r: (r["received_at"], r["request_id"]))
    log, store = [], {}
    status, deletes, retrieves = {}, {}, {}
    for r in rows:
        rid, m, p = r["request_id"], r["method"], r["path"]
        if m == "POST" and p == "/store":
            reason, rec = validate(r["body"])
            if reason:
                status[rid] = (400, None)
                continue
            log.append(rec)
            store[rec[0]] = (*rec, rid)
            status[rid] = (200, None)
        elif m == "GET" and p == "/retrieve":
            qs = parse_qs(r["query"] or "", keep_blank_values=True)
            a, b = whole(qs, "time_start"), whole(qs, "time_end")
            if a is None or b is None:
                status[rid] = (400, None)
                continue
            n = sum(1 for rec in log if a <= rec[0] <= b)
            status[rid] = (200, n)
            retrieves[rid] = (a, b, n)
        elif m == "DELETE" and p == "/delete":
            qs = parse_qs(r["query"] or "", keep_blank_values=True)
            t = whole(qs, "time")
            if t is None:
                status[rid] = (400, None)
                continue
            found = t in store
            store.pop(t, None)
            status[rid] = (200 if found else 404, None)
            deletes[rid] = (t, found)
        else:
            status[rid] = (404, None)
    return status, retrieves, deletes, store


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    df = service_requests(spark, folder)
    rows = [r.asDict() for r in df.collect()]
    return df, replay(rows)


def test_occupancy_records_append_once(spark, small_dir, tmp_path):
    from roomsense.plans import archive
    path = str(tmp_path / "occ")
    a = archive.occupancy_to_records(spark, small_dir, log_path=path).count()
    b = archive.occupancy_to_records(spark, small_dir, log_path=path).count()
    assert a == b > 0
