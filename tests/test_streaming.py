import datetime as dt
import os

import pandas as pd
import pytest

from faresight.session import scratch_path
from faresight.streaming import jobs

import stream_reference as ref
from oracle import assert_same_rows


def _messages(folder):
    pdf = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "trip_messages.parquet"))
    return [(int(r.msg_id), r.published_at.to_pydatetime(), r.payload) for r in pdf.itertuples()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request):
    folder = request.param
    return folder, os.path.join(os.environ["TEST_DATA_DIR"], folder, "trip_messages.parquet"), \
        ref.classify(_messages(folder))


def test_tumbling_and_busiest(spark, topic):
    _, path, recs = topic
    got = jobs.stream_tumbling_pickup(spark, path, scratch_path(spark, "st")).collect()
    want = [(k[0], k[1], v[0]) for k, v in ref.tumbling(recs, 5).items()]
    assert_same_rows(got, want)


def test_hourly_tips_and_revenue(spark, topic):
    _, path, recs = topic
    got = jobs.stream_hourly_tips(spark, path, scratch_path(spark, "sh")).collect()
    want = [(k[0], v[1]) for k, v in ref.tumbling(recs, 60, key=False, value="tip").items()]
    assert_same_rows(got, want, abs_tol=1e-6)
    got = jobs.stream_tumbling_revenue(spark, path, scratch_path(spark, "sr")).collect()
    want = [(k[0], k[1], v[0], v[1]) for k, v in ref.tumbling(recs, 60, value="total").items()]
    assert_same_rows(got, want, abs_tol=1e-6)


def test_sessions(spark, topic):
    _, path, recs = topic
    got = jobs.stream_session_pickup(spark, path, scratch_path(spark, "ss")).collect()
    assert_same_rows(got, ref.sessions(recs))


def test_sliding(spark, topic):
    _, path, recs = topic
    got = jobs.stream_sliding_counts(spark, path, scratch_path(spark, "sl")).collect()
    assert_same_rows(got, ref.sliding(recs))


def test_late_events_archive_counts_enrich(spark, topic):
    folder, path, recs = topic
    got = jobs.stream_late_events(spark, path, scratch_path(spark, "le")).collect()
    want = {}
    for r in recs:
        if r["valid"]:
            k = ref.floor_time(r["event"], 5)
            a, b = want.get(k, (0, 0))
            want[k] = (a + (not r["late"]), b + r["late"])
    assert_same_rows(got, [(k, a, b) for k, (a, b) in want.items()])
    got = jobs.stream_trip_archive(spark, path, scratch_path(spark, "ar")).collect()
    want = [(r["msg_id"], r["published_at"], r["event"], r["dropoff"], r["pu"], r["do"], r["passengers"],
             r["distance"], r["tip"], r["total"]) for r in recs if r["valid"]]
    assert_same_rows(got, want)
    got = jobs.stream_running_counts(spark, path, scratch_path(spark, "rc")).collect()
    long_trips = sum(1 for r in recs if r["is_object"] and (r.get("distance") or 0) > 5)
    assert [tuple(r) for r in got] == [(len(recs), long_trips)]
    zones = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "taxi_zones.parquet"))
    got = jobs.stream_zone_enrich(spark, path, zones, scratch_path(spark, "ze")).collect()
    z = {r["LocationID"]: (r["Borough"], r["Zone"]) for r in zones.collect()}
    want = [(r["msg_id"], r["event"], r["pu"], *z.get(r["pu"], (None, None))) for r in recs if r["valid"]]
    assert_same_rows(got, want)


def test_from_timestamp_is_its_own_consumer(spark, topic):
    _, path, _ = topic
    start = dt.datetime(2024, 10, 15)
    recs = ref.classify(_messages(topic[0]), start_published=start)
    got = jobs.stream_tumbling_pickup(spark, path, scratch_path(spark, "ft"),
                                      start_published="2024-10-15 00:00:00").collect()
    assert_same_rows(got, [(k[0], k[1], v[0]) for k, v in ref.tumbling(recs, 5).items()])


def test_restart_over_many_files_gives_same_result(spark, sf001):
    """The topic split into ten files by msg_id; the stream reads one file
    per batch, is stopped after the first four files and restarted."""
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    folder = scratch_path(spark, "topic")
    bounds = msgs.approxQuantile("msg_id", [i / 10 for i in range(1, 10)], 0.0)
    edges = [-1] + [int(b) for b in bounds] + [1 << 62]
    import time
    for i in range(10):
        part = msgs.where((msgs.msg_id > edges[i]) & (msgs.msg_id <= edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/part_{i:02d}")
        time.sleep(0.05)
    root = scratch_path(spark, "restart")
    glob = f"{folder}/part_0[0-3]/*.parquet"
    jobs.stream_tumbling_pickup(spark, glob, root, max_files_per_trigger=1)
    got = jobs.stream_tumbling_pickup(spark, f"{folder}/part_*/*.parquet", root, max_files_per_trigger=1).collect()
    recs = ref.classify(_messages("sf0.01"))
    assert_same_rows(got, [(k[0], k[1], v[0]) for k, v in ref.tumbling(recs, 5).items()])


def test_publish_round_trip(spark, sf001):
    import json
    from faresight.streaming import publish

    got = publish.publish_trip_messages_job(spark, sf001).collect()
    green = pd.read_parquet(f"{sf001}/green_trips.parquet")
    assert len(got) == len(green)
    msgs = [json.loads(r["value"]) for r in got]
    assert all(len(m) == 8 for m in msgs) and all(r["key"] is None for r in got)

    def whole(v):
        try:
            d = float(str(v).strip())
        except (TypeError, ValueError):
            return None
        return int(d) if d == int(d) else None

    want = sorted((r.lpep_pickup_datetime.strftime("%Y-%m-%d %H:%M:%S"), whole(r.PULocationID), whole(r.DOLocationID),
                   0.0 if pd.isna(r.passenger_count) else float(r.passenger_count), float(r.total_amount))
                  for r in green.itertuples())
    have = sorted((m["lpep_pickup_datetime"], m["PULocationID"], m["DOLocationID"], m["passenger_count"],
                   m["total_amount"]) for m in msgs)
    assert have == want


def test_sessions_over_many_batches_equal_one_pass(spark, sf001):
    """Sessions refreshed batch by batch (one small file per batch) equal
    the sessions of the whole topic."""
    msgs = spark.read.parquet(f"{sf001}/trip_messages.parquet")
    folder = scratch_path(spark, "topic_sessions")
    bounds = msgs.approxQuantile("msg_id", [i / 8 for i in range(1, 8)], 0.0)
    edges = [-1] + [int(b) for b in bounds] + [1 << 62]
    import time
    for i in range(8):
        msgs.where((msgs.msg_id > edges[i]) & (msgs.msg_id <= edges[i + 1])).coalesce(1).write.parquet(
            f"{folder}/part_{i:02d}")
        time.sleep(0.05)
    got = jobs.stream_session_pickup(spark, f"{folder}/part_*/*.parquet", scratch_path(spark, "sess"),
                                     max_files_per_trigger=1).collect()
    assert_same_rows(got, ref.sessions(ref.classify(_messages("sf0.01"))))
