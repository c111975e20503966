"""Where vehicles find their next fare: trip ends joined with the pickups that follow.

The topic is read as two streams, one of trip ends and one of trip starts, and
Spark joins them with state on both sides.  Both carry half-hour slots as event
time.  An end waits in the slot of its dropoff and in the next one, a start in the
slot of its pickup, so the join is on equal (location, slot): a busy location is
spread over its slots, and a slot's state is released as a whole when the watermark
passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import scratch_path
from faresight.streaming.jobs import read_result, topic_stream
from faresight.streaming.messages import parse_messages

PAIR_DDL = ("dropoff_msg_id bigint, pickup_msg_id bigint, location_id int, dropoff_datetime timestamp_ntz, "
            "pickup_datetime timestamp_ntz")
SLOT = "30 minutes"


def usable_trips(messages: DataFrame) -> DataFrame:
    """Messages of trips with both times, published within two hours of the pickup."""
    pickup, dropoff, published = F.col("event_time"), F.col("dropoff_time"), F.col("published_at")
    return parse_messages(messages).where(
        (dropoff >= pickup) & (published >= pickup) & (published <= pickup + F.expr("INTERVAL 2 HOURS")))


def _slot(time: str) -> F.Column:
    return F.window(F.col(time).cast("timestamp"), SLOT).start


def join_turnarounds(ends: DataFrame, starts: DataFrame, wait: str = "1 day") -> DataFrame:
    """Pairs of a trip's end and another trip's pickup at the same location, at
    most 30 minutes later.  ``wait`` is how far event times may run behind the latest
    one before state is released; publication itself takes up to two hours."""
    ends = usable_trips(ends).select(F.col("msg_id").alias("dropoff_msg_id"), F.col("DOLocationID").alias("location_id"),
                                     F.col("dropoff_time").alias("dropoff_datetime"), _slot("dropoff_time").alias("slot"))
    ends = ends.withColumn("slot", F.explode(F.array("slot", F.col("slot") + F.expr(f"INTERVAL {SLOT}")))).withWatermark("slot", wait)
    starts = (usable_trips(starts).select(F.col("msg_id").alias("pickup_msg_id"), F.col("PULocationID").alias("start_location"),
                                          F.col("event_time").alias("pickup_datetime"), _slot("event_time").alias("start_slot"))
              .withWatermark("start_slot", wait))
    near = F.col("pickup_datetime").between(F.col("dropoff_datetime"), F.col("dropoff_datetime") + F.expr("INTERVAL 30 MINUTES"))
    return (ends.join(starts, (F.col("location_id") == F.col("start_location")) & (F.col("slot") == F.col("start_slot"))
                      & near & (F.col("dropoff_msg_id") != F.col("pickup_msg_id")))
            .select("dropoff_msg_id", "pickup_msg_id", "location_id", "dropoff_datetime", "pickup_datetime"))


def stream_zone_turnaround(spark: SparkSession, topic_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both streams to the topic's current end and append new pairs to the
    output table.  The sink's log and the checkpoint make a restart go on where the
    last run stopped, without losing or repeating a pair."""
    pairs = join_turnarounds(*(topic_stream(spark, topic_path, max_files_per_trigger) for _ in range(2)))
    output = f"{root}/turnarounds"
    query = (pairs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start(output))
    query.awaitTermination()
    return read_result(spark, output, PAIR_DDL)


def stream_zone_turnaround_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ends of the topic with the pickups that follow at the same location."""
    return stream_zone_turnaround(spark, f"{data_dir.rstrip('/')}/trip_messages.parquet", scratch_path(spark, "stream_turnaround"))
