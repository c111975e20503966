"""Alerts when demand at a pickup location surges.

An hour surges when a location has at least ``LEAST`` trips in it and more than three
times its hourly mean of the 24 hours before.  The stream holds a state of one row
per location and hour, no more than later hours still need: when the watermark
passes an hour's end, the hour is published, and a day later it leaves the state.

The state has two slots, and each batch reads the one its predecessor wrote and
writes the other.  A batch that is repeated after a crash therefore starts from the
same state and replaces its own rows and alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.session import keep, scratch_path
from faresight.streaming.jobs import (StreamPaths, counted, latest_event_time, partitioned_overwrite, read_result,
                                      run_message_stream)
from faresight.streaming.messages import window_start

LEAST = 3
DAY = 24 * 3600
HOUR_DDL = "window_start timestamp_ntz, PULocationID int, num_trips bigint, previous_trips bigint, surge boolean"
STATE_DDL = f"{HOUR_DDL}, alerted boolean, published boolean, batch_id bigint, slot bigint"
HOUR_COLUMNS = ["window_start", "PULocationID", "num_trips", "previous_trips", "surge"]


def with_surges(hours: DataFrame) -> DataFrame:
    """Add previous_trips and surge to (window_start, PULocationID, num_trips)."""
    seconds = F.unix_seconds(F.col("window_start").cast("timestamp"))
    day_before = Window.partitionBy("PULocationID").orderBy(seconds).rangeBetween(-DAY, -1)
    previous = F.coalesce(F.sum("num_trips").over(day_before), F.lit(0))
    return hours.withColumn("previous_trips", previous).withColumn(
        "surge", (F.col("num_trips") >= LEAST) & (8 * F.col("num_trips") > F.col("previous_trips")))


def surge_sink(delay_seconds: int = 5):
    """A sink that publishes closed hours to ``hours`` and surges to ``alerts``.

    A surge is reported once: in the first batch that shows it after the watermark
    has reached the hour, because from then on the day before can't change.
    """
    def sink(spark: SparkSession, batch_log: DataFrame, batch_id: int, paths: StreamPaths) -> None:
        latest = latest_event_time(spark, paths, batch_id)
        if latest is None:
            return
        watermark = latest - dt.timedelta(seconds=delay_seconds)
        open_hour = watermark.replace(minute=0, second=0, microsecond=0)
        held = read_result(spark, paths.table("recent_hours"), STATE_DDL).where(F.col("batch_id") == batch_id - 1)
        fresh = counted(batch_log).groupBy(window_start("event_time", 60).alias("window_start"), "PULocationID").agg(
            F.count(F.lit(1)).alias("num_trips"), F.lit(False).alias("alerted"), F.lit(False).alias("published"))
        hours = held.select(*fresh.columns).unionByName(fresh).groupBy("window_start", "PULocationID").agg(
            F.sum("num_trips").alias("num_trips"), F.max("alerted").alias("alerted"), F.max("published").alias("published"))
        reached, closed = F.col("window_start") <= F.lit(watermark), F.col("window_start") < F.lit(open_hour)
        hours = keep(with_surges(hours).withColumn("alert", F.col("surge") & ~F.col("alerted") & reached & ~F.col("published")), "surge_hours")

        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        partitioned_overwrite(hours.where(closed & ~F.col("published")).select(*HOUR_COLUMNS, number), paths.table("hours"), ["batch_id"])
        partitioned_overwrite(hours.where("alert").select(*HOUR_COLUMNS[:-1], number), paths.table("alerts"), ["batch_id"])
        needed = hours.where(F.col("window_start") >= F.lit(open_hour - dt.timedelta(seconds=DAY)))
        state = needed.select(*HOUR_COLUMNS, (F.col("alerted") | F.col("alert")).alias("alerted"),
                              (F.col("published") | closed).alias("published"), number, F.lit(batch_id % 2).cast("bigint").alias("slot"))
        partitioned_overwrite(state, paths.table("recent_hours"), ["slot"])

    return sink


def stream_demand_surges(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    """Run the topic to its current end: one row per pickup location and hour with
    trips, hours that are still open included.  Alerts are in the table ``alerts``."""
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [surge_sink(kw.get("delay_seconds", 5))], **kw)
    state = read_result(spark, paths.table("recent_hours"), STATE_DDL)
    last = state.agg(F.max("batch_id")).first()[0]
    still_open = state.where((F.col("batch_id") == last) & ~F.col("published"))
    return read_result(spark, paths.table("hours"), HOUR_DDL).select(*HOUR_COLUMNS).unionByName(still_open.select(*HOUR_COLUMNS))


def stream_demand_surges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour and pickup location, compared with the location's previous day."""
    return stream_demand_surges(spark, f"{data_dir.rstrip('/')}/trip_messages.parquet", scratch_path(spark, "stream_surges"))
