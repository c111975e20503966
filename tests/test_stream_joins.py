import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import stream_reference as ref
from faresight.session import scratch_path
from faresight.streaming import jobs, turnaround

HOUR = dt.timedelta(hours=1)


def topic(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder, "trip_messages.parquet")


def messages(folder):
    return [(int(r.msg_id), r.published_at.to_pydatetime(), r.payload) for r in pd.read_parquet(topic(folder)).itertuples()]


def run_in_parts(spark, folder, job, parts=3):
    """Publish the topic part by part; the job stops after each and starts again from its checkpoint."""
    rows, path, root = spark.read.parquet(topic(folder)), scratch_path(spark, "topic"), scratch_path(spark, "parts")
    edges = [-1, *rows.agg(F.percentile("msg_id", [k / parts for k in range(1, parts)])).first()[0], 2**62]
    for low, high in zip(edges, edges[1:]):
        rows.where((F.col("msg_id") > low) & (F.col("msg_id") <= high)).coalesce(1).write.mode("append").parquet(path)
        result = job(spark, path, root)
    return result, root


def turnarounds(folder):
    trips, starts = [], defaultdict(list)
    for number, published, payload in messages(folder):
        try:
            body = json.loads(payload)
            pickup, dropoff = (dt.datetime.strptime(body[c], "%Y-%m-%d %H:%M:%S") for c in ("lpep_pickup_datetime", "lpep_dropoff_datetime"))
        except (ValueError, TypeError, KeyError):
            continue
        if pickup <= dropoff and pickup <= published <= pickup + 2 * HOUR:
            trips.append((number, dropoff, body.get("DOLocationID")))
            starts[body.get("PULocationID")].append((number, pickup))
    return Counter((end, start, place, dropoff, pickup) for end, dropoff, place in trips if type(place) is int
                   for start, pickup in starts[place] if end != start and dropoff <= pickup <= dropoff + HOUR / 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_turnarounds_match_a_plain_join_also_after_restarts(spark, folder):
    got, _ = run_in_parts(spark, folder, turnaround.stream_zone_turnaround)
    expected = turnarounds(folder)
    assert Counter(tuple(r) for r in got.collect()) == expected and len(expected) > 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_revenue_matches_a_plain_count_also_after_restarts(spark, folder):
    got, root = run_in_parts(spark, folder, jobs.stream_corrected_revenue)
    expected, dropped, latest = defaultdict(lambda: [0, 0, 0, Decimal(0)]), set(), None
    for r in sorted(ref.classify(messages(folder)), key=lambda r: r["msg_id"]):
        if not r["valid"]:
            continue
        start = r["event"].replace(minute=0, second=0)
        mark = latest and latest - dt.timedelta(seconds=5)
        kind = 0 if mark is None or mark < start + HOUR else 1 if mark < start + 1.5 * HOUR else 2
        row = expected[start, r["pu"]]
        row[kind] += 1
        if kind < 2:
            row[3] += Decimal(str(r["total"] or 0))
        else:
            dropped.add(r["msg_id"])
        latest = max(filter(None, (latest, r["event"])))
    assert {(r[0], r[1]): (*r[2:5], round(r[5], 4)) for r in got.collect()} == {k: (*v[:3], round(float(v[3]), 4)) for k, v in expected.items()}
    aside = spark.read.parquet(jobs.StreamPaths(root).table("dropped"))
    assert {r.msg_id for r in aside.collect()} == dropped and dropped
