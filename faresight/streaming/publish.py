"""Publishing trips as topic messages (unkeyed JSON), written to a topic
sink: a folder of JSON lines when no broker is attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.codes import whole_number_int
from faresight.functions.time import TEXT_TIME_FORMAT
from faresight.session import scratch_path
from faresight.sources.tables import read_table


def trip_messages(green: DataFrame) -> DataFrame:
    """One message per trip: ``key`` null and ``value`` a JSON object with
    the eight message fields, times as text, a missing passenger count as 0.
    Null fields are written as JSON nulls, so every message has all eight."""
    body = F.struct(
        F.date_format("lpep_pickup_datetime", TEXT_TIME_FORMAT).alias("lpep_pickup_datetime"),
        F.date_format("lpep_dropoff_datetime", TEXT_TIME_FORMAT).alias("lpep_dropoff_datetime"),
        whole_number_int("PULocationID").alias("PULocationID"),
        whole_number_int("DOLocationID").alias("DOLocationID"),
        F.coalesce(F.col("passenger_count").cast("double"), F.lit(0.0)).alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"))
    return green.select(F.lit(None).cast("string").alias("key"),
                        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append messages to a JSON-lines topic folder (one message per line)."""
    messages.select("value").write.mode("append").text(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send messages to a Kafka topic (needs the Kafka connector on the
    classpath)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_trip_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every green trip as a JSON message and read the topic back."""
    topic = scratch_path(spark, "trip_topic")
    publish_to_folder(trip_messages(read_table(spark, data_dir, "green_trips")), topic)
    return spark.read.text(topic).select(F.lit(None).cast("string").alias("key"), "value")
