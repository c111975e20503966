"""Brute-force, message-by-message versions of the stream jobs' rules."""

from __future__ import annotations

import datetime as dt
import json


def _num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if kind == "int":
        return v if isinstance(v, int) and -2**31 <= v < 2**31 else None
    return float(v) if isinstance(v, (int, float)) else None


def _time(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def classify(rows, delay=5, start_published=None):
    """rows: (msg_id, published_at, payload) in any order.  Returns one dict
    per read message in msg_id order."""
    out, top = [], None
    for msg_id, published, payload in sorted(rows, key=lambda r: r[0]):
        if start_published is not None and published < start_published:
            continue
        try:
            obj = json.loads(payload)
        except (ValueError, TypeError):
            obj = None
        rec = {"msg_id": msg_id, "published_at": published, "payload": payload,
               "is_object": isinstance(obj, dict), "valid": False, "late": False}
        if isinstance(obj, dict):
            rec.update(event=_time(obj.get("lpep_pickup_datetime")), dropoff=_time(obj.get("lpep_dropoff_datetime")),
                       pu=_num(obj.get("PULocationID"), "int"), do=_num(obj.get("DOLocationID"), "int"),
                       passengers=_num(obj.get("passenger_count"), "double"),
                       distance=_num(obj.get("trip_distance"), "double"), tip=_num(obj.get("tip_amount"), "double"),
                       total=_num(obj.get("total_amount"), "double"))
            rec["valid"] = rec["event"] is not None
        if rec["valid"]:
            rec["late"] = top is not None and rec["event"] < top - dt.timedelta(seconds=delay)
            top = rec["event"] if top is None else max(top, rec["event"])
        out.append(rec)
    return out


def floor_time(t, minutes):
    base = t.replace(second=0, microsecond=0)
    return base - dt.timedelta(minutes=base.minute % minutes) if minutes < 60 else base.replace(minute=0)


def tumbling(recs, minutes, key=True, value=None):
    out = {}
    for r in recs:
        if r["valid"] and not r["late"]:
            k = (floor_time(r["event"], minutes), r["pu"]) if key else (floor_time(r["event"], minutes),)
            n, s = out.get(k, (0, 0.0))
            out[k] = (n + 1, s + (r[value] or 0.0 if value else 0.0))
    return out


def sessions(recs, gap=5):
    by_key = {}
    for r in recs:
        if r["valid"] and not r["late"]:
            by_key.setdefault(r["pu"], []).append(r["event"])
    out = []
    for k, times in by_key.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > dt.timedelta(minutes=gap):
                out.append((start, last + dt.timedelta(minutes=gap), k, n))
                start, n = t, 0
            last, n = t, n + 1
        out.append((start, last + dt.timedelta(minutes=gap), k, n))
    return out


def sliding(recs, size=60, slide=15):
    out = {}
    for r in recs:
        if r["valid"] and not r["late"]:
            first = floor_time(r["event"], slide)
            for i in range(size // slide):
                s = first - dt.timedelta(minutes=slide * i)
                out[s] = out.get(s, 0) + 1
    return [(s, s + dt.timedelta(minutes=size), n) for s, n in out.items()]
