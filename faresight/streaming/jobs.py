"""Stream jobs over the trip-message topic.

Each job is one Structured Streaming query over the topic's files with a
checkpoint.  Every micro-batch goes through ``foreachBatch``:

1. the batch's messages are classified (valid, event time, late) against the
   largest event time of all earlier batches, kept in a state table;
2. the classified messages are written to a message log partitioned by
   (event date, batch id), and the batch's new maximum to the state table;
3. each sink of the job refreshes its result table from the log.

Every write replaces exactly the partitions the batch owns or the result
partitions it recomputes, so a batch replayed after a crash rewrites the same
rows: a restart neither loses nor repeats a message.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.operators.joins import bounded_broadcast
from faresight.operators.loads import clustered_for_write, table_exists
from faresight.session import scratch_path
from faresight.streaming.messages import classify_messages, window_start

TOPIC_DDL = "msg_id bigint, published_at timestamp_ntz, msg_key string, payload string"
LOG_COLUMNS = ["msg_id", "published_at", "payload", "valid", "event_time", "dropoff_time", "PULocationID",
               "DOLocationID", "passenger_count", "trip_distance", "tip_amount", "total_amount", "is_object",
               "watermark", "late"]


@dataclass
class StreamPaths:
    """Folders of one stream job below its root."""

    root: str
    checkpoint: str = field(init=False)
    log: str = field(init=False)
    state: str = field(init=False)

    def __post_init__(self):
        self.checkpoint = f"{self.root}/checkpoint"
        self.log = f"{self.root}/message_log"
        self.state = f"{self.root}/state"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def topic_stream(spark: SparkSession, topic_path: str, max_files_per_trigger: int | None = None,
                 start_published: str | None = None) -> DataFrame:
    """The topic's files as a stream, optionally from a publication time
    (the consumer's own starting position)."""
    reader = spark.readStream.schema(TOPIC_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if topic_path.endswith(".parquet"):
        # a one-name pattern: the file source then accepts a single file as
        # well as a folder of files
        topic_path = topic_path[:-1] + "[" + topic_path[-1] + "]"
    df = reader.parquet(topic_path)
    if start_published:
        df = df.where(F.col("published_at") >= F.lit(start_published).cast("timestamp_ntz"))
    return df


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                       starting_timestamp_ms: int | None = None) -> DataFrame:
    """A Kafka topic as a stream of the same message columns: offset as
    ``msg_id``, broker timestamp as ``published_at``, key and value as text.
    Each consumer keeps its position in its own checkpoint; it starts at
    the earliest or latest offset, or at a publication time.  Needs the
    Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_timestamp_ms is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp_ms))
    else:
        reader = reader.option("startingOffsets", starting)
    raw = reader.load()
    return raw.select(F.col("offset").alias("msg_id"), F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"))


def _prior_max(spark: SparkSession, paths: StreamPaths, batch_id: int):
    if not table_exists(spark, paths.state):
        return None
    return spark.read.parquet(paths.state).where(F.col("batch_id") < batch_id).agg(F.max("max_event_time")).collect()[0][0]


def latest_event_time(spark: SparkSession, paths: StreamPaths, batch_id: int):
    """The largest event time of all messages up to this batch, or None."""
    return _prior_max(spark, paths, batch_id + 1)


def partitioned_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions ``df`` covers."""
    (clustered_for_write(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: StreamPaths, sinks: list,
                  delay_seconds: int = 5) -> None:
    batch = batch.persist()
    prior = _prior_max(spark, paths, batch_id)
    classified = classify_messages(batch, prior, delay_seconds).select(*LOG_COLUMNS).withColumns(
        {"event_date": F.to_date("event_time"), "batch_id": F.lit(batch_id).cast("bigint")})
    partitioned_overwrite(classified, paths.log, ["event_date", "batch_id"])
    logged = spark.read.parquet(paths.log).where(F.col("batch_id") == batch_id)
    new_max = logged.agg(F.max("event_time")).collect()[0][0]
    top = max([t for t in (prior, new_max) if t is not None], default=None)
    state = spark.createDataFrame([(batch_id, top)], "batch_id bigint, max_event_time timestamp_ntz")
    partitioned_overwrite(state, paths.state, ["batch_id"])
    batch.unpersist()
    for sink in sinks:
        sink(spark, logged, batch_id, paths)


def run_message_stream(spark: SparkSession, topic_path: str, paths: StreamPaths, sinks: list,
                       delay_seconds: int = 5, max_files_per_trigger: int | None = None,
                       start_published: str | None = None) -> None:
    """Run the topic to its current end (``availableNow``) through the
    classification and the job's sinks; rerunning continues from the
    checkpoint."""
    stream = topic_stream(spark, topic_path, max_files_per_trigger, start_published)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, paths, sinks, delay_seconds))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def counted(log: DataFrame) -> DataFrame:
    """Valid, not late messages."""
    return log.where(F.col("valid") & ~F.col("late"))


# ------------------------------------------------------------ sinks

def windowed_sink(name: str, minutes: int, keys: list[str], aggs: dict, slide_minutes: int | None = None,
                  include_late: bool = False):
    """A sink keeping one row per (window, keys) of the counted messages.

    The result table is partitioned by the window's date.  For each batch the
    dates its messages touch are recomputed whole from the message log and
    overwritten, which is exact and idempotent.
    """
    def result_rows(events: DataFrame) -> DataFrame:
        if slide_minutes:
            w = F.window(F.col("event_time").cast("timestamp"), f"{minutes} minutes", f"{slide_minutes} minutes")
            rows = events.withColumn("_w", w).withColumns({
                "window_start": F.col("_w.start").cast("timestamp_ntz"),
                "window_end": F.col("_w.end").cast("timestamp_ntz")}).drop("_w")
            group = ["window_start", "window_end"] + keys
        else:
            rows = events.withColumn("window_start", window_start("event_time", minutes))
            group = ["window_start"] + keys
        out = rows.groupBy(*group).agg(*[expr.alias(n) for n, expr in aggs.items()])
        return out.withColumn("window_date", F.to_date("window_start"))

    def sink(spark: SparkSession, batch_log: DataFrame, batch_id: int, paths: StreamPaths) -> None:
        source = batch_log.where(F.col("valid")) if include_late else counted(batch_log)
        touched = [r[0] for r in result_rows(source).select("window_date").distinct().collect()]
        if not touched:
            return
        lo, hi = min(touched), max(touched)
        log = spark.read.parquet(paths.log).where(
            (F.col("event_date") >= F.lit(lo - dt.timedelta(days=1)))
            & (F.col("event_date") <= F.lit(hi + dt.timedelta(days=2))))
        events = log.where(F.col("valid")) if include_late else counted(log)
        fresh = result_rows(events).where(F.col("window_date").isin(touched))
        stage = scratch_path(spark, f"{name}_stage")
        fresh.write.parquet(stage)
        partitioned_overwrite(spark.read.parquet(stage), paths.table(name), ["window_date"])

    return sink


def session_sink(name: str, gap_minutes: int = 5, key: str = "PULocationID"):
    """Sessions per key: a new session starts when the gap to the previous
    counted event is more than ``gap_minutes``; a session ends at its last
    event plus the gap.  The result is partitioned by key.

    A batch can only change the sessions of a key that end at or after the
    key's first new event; earlier sessions are final.  So for each touched
    key the sessions are recomputed from the start of the first session it
    can reach, reading only the log from that date on, and the key's
    partition is rewritten with the final sessions plus the recomputed ones.
    """
    schema = f"window_start timestamp_ntz, window_end timestamp_ntz, num_trips bigint, {key} int"

    def sink(spark: SparkSession, batch_log: DataFrame, batch_id: int, paths: StreamPaths) -> None:
        first_new = counted(batch_log).groupBy(key).agg(F.min("event_time").alias("_t0")).cache()
        if first_new.limit(1).count() == 0:
            first_new.unpersist()
            return
        existing = read_result(spark, paths.table(name), schema).select("window_start", "window_end", "num_trips",
                                                                        key)
        ex = existing.alias("x")
        fn = first_new.alias("f")
        reach = (fn.join(ex, F.col(f"f.{key}").eqNullSafe(F.col(f"x.{key}")), "left")
                 .groupBy(F.col(f"f.{key}").alias(key), F.col("f._t0").alias("_t0"))
                 .agg(F.min(F.when(F.col("x.window_end") >= F.col("f._t0"), F.col("x.window_start"))).alias("_s")))
        cutoffs = reach.select(key, F.least(F.col("_t0"), F.coalesce(F.col("_s"), F.col("_t0"))).alias("_cut")).cache()
        earliest = cutoffs.agg(F.min("_cut")).first()[0]
        log = spark.read.parquet(paths.log).where(F.col("event_date") >= F.lit(earliest.date()))
        c = cutoffs.alias("c")
        events = (counted(log).alias("e").join(c, F.col(f"e.{key}").eqNullSafe(F.col(f"c.{key}")), "inner")
                  .where(F.col("e.event_time") >= F.col("c._cut")).select("e.*"))
        kept = (existing.alias("k").join(c, F.col(f"k.{key}").eqNullSafe(F.col(f"c.{key}")), "inner")
                .where(F.col("k.window_start") < F.col("c._cut")).select("k.*"))
        sessions = kept.unionByName(sessionize(events, key, gap_minutes))
        stage = scratch_path(spark, f"{name}_stage")
        sessions.write.parquet(stage)
        partitioned_overwrite(spark.read.parquet(stage), paths.table(name), [key])
        cutoffs.unpersist()
        first_new.unpersist()

    return sink


def sessionize(events: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Spark's session windows: events of a key merge while the gap is at
    most ``gap_minutes`` (sessions are merged inside each task before the
    shuffle, so a busy key ships one partial session per run of events)."""
    sw = F.session_window(F.col("event_time").cast("timestamp"), f"{gap_minutes} minutes")
    out = events.groupBy(sw.alias("s"), key).agg(F.count(F.lit(1)).alias("num_trips"))
    return out.select(F.col("s.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("s.end").cast("timestamp_ntz").alias("window_end"), key, "num_trips")


def partitioned_append_sink(name: str, select, where=None):
    """Append the batch's rows (after ``where``) to a table partitioned by
    batch id; a replayed batch overwrites its own partition."""

    def sink(spark: SparkSession, batch_log: DataFrame, batch_id: int, paths: StreamPaths) -> None:
        rows = batch_log if where is None else batch_log.where(where)
        partitioned_overwrite(select(spark, rows).withColumn("batch_id", F.lit(batch_id).cast("bigint")), paths.table(name),
                   ["batch_id"])

    return sink


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A result table, or an empty one when no batch wrote it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], StructType.fromDDL(schema))


# ------------------------------------------------------------ jobs

def _topic(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/trip_messages.parquet"


def tumbling_pickup_sink():
    return windowed_sink("tumbling_pickup", 5, ["PULocationID"], {"num_trips": F.count(F.lit(1))})


def quarantine_sink():
    """Invalid messages (msg_id and payload) set aside per batch."""
    return partitioned_append_sink("quarantine", lambda s, df: df.select("msg_id", "payload"), ~F.col("valid"))


def stream_tumbling_pickup(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    """Trips per 5-minute window and pickup location, kept per key in a
    result table; malformed messages go to a quarantine table."""
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [tumbling_pickup_sink(), quarantine_sink()], **kw)
    return read_result(spark, paths.table("tumbling_pickup"),
                       "window_start timestamp_ntz, PULocationID int, num_trips bigint").select(
        "window_start", "PULocationID", "num_trips")


def stream_tumbling_pickup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 5-minute window and pickup location, upserted by key."""
    return stream_tumbling_pickup(spark, _topic(data_dir), scratch_path(spark, "stream_tumbling"))


def busiest_windows_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest windows of the streamed tumbling counts."""
    from faresight.operators.aggregates import top_k

    result = stream_tumbling_pickup_job(spark, data_dir)
    order = [F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc_nulls_last()]
    return top_k(result, order, k).select("rank", "window_start", "PULocationID", "num_trips")


def stream_session_pickup(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [session_sink("sessions")], **kw)
    return read_result(spark, paths.table("sessions"),
                       "window_start timestamp_ntz, window_end timestamp_ntz, num_trips bigint, PULocationID int"
                       ).select("window_start", "window_end", "PULocationID", "num_trips")


def stream_session_pickup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of activity per pickup location (5-minute gap) from the topic."""
    return stream_session_pickup(spark, _topic(data_dir), scratch_path(spark, "stream_sessions"))


def stream_hourly_tips(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    sink = windowed_sink("hourly_tips", 60, [], {"total_tips": F.coalesce(F.sum("tip_amount"), F.lit(0.0))})
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [sink], **kw)
    return read_result(spark, paths.table("hourly_tips"), "window_start timestamp_ntz, total_tips double").select(
        "window_start", "total_tips")


def stream_hourly_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tips per one-hour event-time window from the topic."""
    return stream_hourly_tips(spark, _topic(data_dir), scratch_path(spark, "stream_tips"))


def stream_tumbling_revenue(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    sink = windowed_sink("hourly_revenue", 60, ["PULocationID"],
                         {"num_trips": F.count(F.lit(1)),
                          "revenue": F.coalesce(F.sum("total_amount"), F.lit(0.0))})
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [sink], **kw)
    return read_result(spark, paths.table("hourly_revenue"),
                       "window_start timestamp_ntz, PULocationID int, num_trips bigint, revenue double").select(
        "window_start", "PULocationID", "num_trips", "revenue")


def stream_tumbling_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per hour and pickup location from the topic."""
    return stream_tumbling_revenue(spark, _topic(data_dir), scratch_path(spark, "stream_revenue"))


def stream_sliding_counts(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    sink = windowed_sink("sliding_counts", 60, [], {"num_trips": F.count(F.lit(1))}, slide_minutes=15)
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [sink], **kw)
    return read_result(spark, paths.table("sliding_counts"),
                       "window_start timestamp_ntz, window_end timestamp_ntz, num_trips bigint").select(
        "window_start", "window_end", "num_trips")


def stream_sliding_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per one-hour window sliding every 15 minutes from the topic."""
    return stream_sliding_counts(spark, _topic(data_dir), scratch_path(spark, "stream_sliding"))


def stream_late_events(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    """Per 5-minute window, valid messages counted on time and dropped as
    late; late messages also go to a side table with their msg_id."""
    sink = windowed_sink("late_windows", 5, [], {"on_time_trips": F.count_if(~F.col("late")),
                                                 "late_trips": F.count_if(F.col("late"))}, include_late=True)
    late_side = partitioned_append_sink("late_messages", lambda s, df: df.select("msg_id", "event_time", "watermark"),
                                        F.col("valid") & F.col("late"))
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [sink, late_side], **kw)
    return read_result(spark, paths.table("late_windows"),
                       "window_start timestamp_ntz, on_time_trips bigint, late_trips bigint").select(
        "window_start", "on_time_trips", "late_trips")


def stream_late_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late trips per 5-minute window under a 5-second delay."""
    return stream_late_events(spark, _topic(data_dir), scratch_path(spark, "stream_late"))


ARCHIVE_COLUMNS = ["msg_id", "published_at", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                   "passenger_count", "trip_distance", "tip_amount", "total_amount"]


def _archive_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    return df.select("msg_id", "published_at", F.col("event_time").alias("pickup_datetime"),
                     F.col("dropoff_time").alias("dropoff_datetime"), "PULocationID", "DOLocationID",
                     "passenger_count", "trip_distance", "tip_amount", "total_amount")


def stream_trip_archive(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    """Every valid message (late and republished included) appended to a
    typed archive; invalid ones to a quarantine with msg_id and payload."""
    archive = partitioned_append_sink("archive", _archive_rows, F.col("valid"))
    quarantine = quarantine_sink()
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [archive, quarantine], **kw)
    return read_result(spark, paths.table("archive"), ", ".join(
        ["msg_id bigint", "published_at timestamp_ntz", "pickup_datetime timestamp_ntz",
         "dropoff_datetime timestamp_ntz", "PULocationID int", "DOLocationID int", "passenger_count double",
         "trip_distance double", "tip_amount double", "total_amount double"])).select(*ARCHIVE_COLUMNS)


def stream_trip_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message as a typed archive row; invalid ones quarantined."""
    return stream_trip_archive(spark, _topic(data_dir), scratch_path(spark, "stream_archive"))


def stream_running_counts(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    """Running totals: every message, and payload objects with a numeric
    trip_distance above 5.  Each batch's partial counts are kept per batch,
    the running count is their sum."""
    counts = partitioned_append_sink("batch_counts", lambda s, df: df.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("is_object") & (F.col("trip_distance") > 5)).alias("n_long_trips")))
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [counts], **kw)
    parts = read_result(spark, paths.table("batch_counts"), "n_messages bigint, n_long_trips bigint")
    return parts.agg(F.coalesce(F.sum("n_messages"), F.lit(0)).cast("bigint").alias("n_messages"),
                     F.coalesce(F.sum("n_long_trips"), F.lit(0)).cast("bigint").alias("n_long_trips"))


def stream_running_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of all messages and of trips longer than 5."""
    return stream_running_counts(spark, _topic(data_dir), scratch_path(spark, "stream_counts"))


def stream_zone_enrich(spark: SparkSession, topic_path: str, zones: DataFrame, root: str, **kw) -> DataFrame:
    """Each valid message joined to the static zone lookup (broadcast) on
    its pickup location; messages without a zone are kept."""
    lookup = bounded_broadcast(zones.select(F.col("LocationID").cast("int").alias("_loc"),
                                            F.col("Borough").alias("pickup_borough"),
                                            F.col("Zone").alias("pickup_zone")))

    def enrich(s: SparkSession, df: DataFrame) -> DataFrame:
        return (df.join(lookup, F.col("PULocationID") == F.col("_loc"), "left")
                .select("msg_id", F.col("event_time").alias("pickup_datetime"), "PULocationID", "pickup_borough",
                        "pickup_zone"))

    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [partitioned_append_sink("enriched", enrich, F.col("valid"))], **kw)
    return read_result(spark, paths.table("enriched"),
                       "msg_id bigint, pickup_datetime timestamp_ntz, PULocationID int, pickup_borough string, "
                       "pickup_zone string").select("msg_id", "pickup_datetime", "PULocationID", "pickup_borough",
                                                    "pickup_zone")


def stream_zone_enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid message with its pickup borough and zone."""
    from faresight.sources.tables import read_table

    return stream_zone_enrich(spark, _topic(data_dir), read_table(spark, data_dir, "taxi_zones"),
                              scratch_path(spark, "stream_enrich"))


def stream_from_timestamp_job(spark: SparkSession, data_dir: str, start: str = "2024-10-15 00:00:00") -> DataFrame:
    """A consumer with its own checkpoint that starts at a publication
    time, counting trips per 5-minute window and pickup location."""
    return stream_tumbling_pickup(spark, _topic(data_dir), scratch_path(spark, "stream_from_time"),
                                  start_published=start)


# ------------------------------------------------------------ corrected windows

def stream_corrected_revenue(spark: SparkSession, topic_path: str, root: str, **kw) -> DataFrame:
    """Trips and revenue per hour and pickup location.  An hour is published
    when the watermark passes its end; trips that come up to 30 minutes of
    event time later correct it, and what comes after that is set aside in the
    table ``dropped`` with its ``msg_id``."""
    closes = window_start("event_time", 60) + F.expr("INTERVAL 1 HOUR")
    on_time = F.coalesce(F.col("watermark") < closes, F.lit(True))
    dropped = ~on_time & (F.col("watermark") >= closes + F.expr("INTERVAL 30 MINUTES"))
    amount = F.when(~dropped, F.col("total_amount").cast("decimal(20,4)"))
    revenue = windowed_sink("corrected_revenue", 60, ["PULocationID"], {
        "on_time_trips": F.count_if(on_time), "corrections": F.count_if(~on_time & ~dropped),
        "dropped_trips": F.count_if(dropped), "revenue": F.coalesce(F.sum(amount).cast("double"), F.lit(0.0))}, include_late=True)
    aside = partitioned_append_sink("dropped", lambda s, df: df.select("msg_id", "event_time", "PULocationID", "total_amount"),
                                    F.col("valid") & dropped)
    paths = StreamPaths(root)
    run_message_stream(spark, topic_path, paths, [revenue, aside], **kw)
    return read_result(spark, paths.table("corrected_revenue"),
                       "window_start timestamp_ntz, PULocationID int, on_time_trips bigint, corrections bigint, "
                       "dropped_trips bigint, revenue double").drop("window_date")


def stream_corrected_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue per pickup location, corrected by late trips."""
    return stream_corrected_revenue(spark, _topic(data_dir), scratch_path(spark, "stream_corrected"))
