import datetime as dt
import json
import os
import time
from collections import Counter

import pytest

import stream_reference as ref
from oracle import assert_same_rows

from faresight.session import scratch_path
from faresight.streaming.jobs import TOPIC_DDL
from faresight.streaming.surges import stream_demand_surges

HOUR = dt.timedelta(hours=1)


def surges(messages):
    """Message by message: (hour, location, trips, trips of the day before, surge)."""
    hours = Counter((ref.floor_time(r["event"], 60), r["pu"]) for r in ref.classify(messages) if r["valid"] and not r["late"])
    for (hour, place), n in hours.items():
        before = sum(hours[hour - k * HOUR, place] for k in range(1, 25))
        yield hour, place, n, before, n >= 3 and 8 * n > before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_surges_match_a_plain_count(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "trip_messages.parquet")
    messages = [tuple(r) for r in spark.read.parquet(path).select("msg_id", "published_at", "payload").collect()]
    root = scratch_path(spark, "surges")
    got = stream_demand_surges(spark, path, root).collect()
    assert_same_rows(got, list(surges(messages)))


def test_restarts_keep_rows_and_alerts(spark):
    """Made-up messages over four days, read file by file with a stop in between."""
    start, now, messages = dt.datetime(2024, 5, 1), 0, []
    for i in range(600):
        now += 7 if i % 90 < 60 else 1_500
        place = None if i % 11 == 0 else i // 40 % 3
        event = start + dt.timedelta(seconds=now - (9 if i % 17 == 0 else i % 4))
        payload = json.dumps({"lpep_pickup_datetime": str(event), "PULocationID": place}) if i % 23 else "{"
        messages.append((i, start, payload))
    folder, root = scratch_path(spark, "surge_topic"), scratch_path(spark, "surges")
    for part in range(6):
        rows = [(i, t, None, p) for i, t, p in messages[part * 100:part * 100 + 100]]
        spark.createDataFrame(rows, TOPIC_DDL).coalesce(1).write.parquet(f"{folder}/part_{part}")
        time.sleep(0.05)
    stream_demand_surges(spark, f"{folder}/part_[0-2]/*.parquet", root, max_files_per_trigger=1)
    got = stream_demand_surges(spark, f"{folder}/part_*/*.parquet", root, max_files_per_trigger=1).collect()
    want = list(surges(messages))
    assert_same_rows(got, want)
    assert any(r[4] for r in want) and not all(r[4] for r in want)
    alerts = spark.read.parquet(f"{root}/alerts").select("window_start", "PULocationID").collect()
    assert Counter(map(tuple, alerts)) == Counter(r[:2] for r in want if r[4])
    state = spark.read.parquet(f"{root}/recent_hours").where("batch_id = 5")
    assert state.selectExpr("min(window_start)").first()[0] >= max(r[0] for r in want) - 25 * HOUR
