"""Trip messages: parsing, validity and per-message lateness.

A message is valid when its payload is a JSON object whose
``lpep_pickup_datetime`` parses as ``yyyy-MM-dd HH:mm:ss`` (the event time).
A valid message is late when its event time is earlier than the largest
event time of all earlier valid messages (in ``msg_id`` order) minus the
delay.  That running maximum is exact and distributed: ``msg_id`` is unique,
so fixed-width id buckets bound every window partition; each bucket's
maximum is carried forward over a table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.functions.time import TEXT_TIME_FORMAT, parse_timestamp
from faresight.schemas import TRIP_MESSAGE_DDL

# Messages per id bucket of the running maximum (a bound on one window task).
ID_BUCKET_WIDTH = 1 << 18


def parse_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed fields of each payload (null when missing or of the
    wrong type), ``is_object``, ``event_time`` and ``valid``."""
    parsed = F.from_json(F.col(payload), TRIP_MESSAGE_DDL)
    is_object = F.json_object_keys(F.col(payload)).isNotNull()
    out = df.withColumns({"_m": parsed, "is_object": is_object})
    event = F.when(F.col("is_object"), parse_timestamp(F.col("_m.lpep_pickup_datetime"), TEXT_TIME_FORMAT))
    out = out.withColumns({
        "event_time": event,
        "dropoff_time": F.when(F.col("is_object"), parse_timestamp(F.col("_m.lpep_dropoff_datetime"))),
        "PULocationID": F.col("_m.PULocationID"), "DOLocationID": F.col("_m.DOLocationID"),
        "passenger_count": F.col("_m.passenger_count"), "trip_distance": F.col("_m.trip_distance"),
        "tip_amount": F.col("_m.tip_amount"), "total_amount": F.col("_m.total_amount"),
    }).drop("_m")
    return out.withColumn("valid", F.col("event_time").isNotNull())


def _max_ts(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))


def flag_late(valid: DataFrame, prior_max=None, delay_seconds: int = 5, order_col: str = "msg_id",
              event_col: str = "event_time") -> DataFrame:
    """Add ``watermark`` (largest earlier event time minus the delay, null
    for the first message) and ``late`` to valid messages.

    ``prior_max`` is the largest event time of messages before this set
    (a timestamp literal or None), so batches of a stream chain exactly.
    """
    bucket = F.floor(F.col(order_col) / ID_BUCKET_WIDTH)
    rows = valid.withColumn("_bucket", bucket)
    per_bucket = rows.groupBy("_bucket").agg(F.max(event_col).alias("_bmax"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before_bucket", F.max("_bmax").over(wb)).drop("_bmax")
    wi = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max(event_col).over(wi))
    rows = rows.join(per_bucket, "_bucket", "left")
    before = _max_ts(F.col("_before_bucket"), F.col("_within"))
    if prior_max is not None:
        before = _max_ts(F.lit(prior_max).cast("timestamp_ntz"), before)
    watermark = before - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return (rows.withColumn("watermark", watermark)
            .withColumn("late", F.coalesce(F.col(event_col) < F.col("watermark"), F.lit(False)))
            .drop("_bucket", "_within", "_before_bucket"))


def classify_messages(df: DataFrame, prior_max=None, delay_seconds: int = 5) -> DataFrame:
    """Every message with its parsed fields and ``valid``; valid ones also
    get ``watermark`` and ``late`` (invalid ones have null and false)."""
    parsed = parse_messages(df)
    valid = flag_late(parsed.where(F.col("valid")), prior_max, delay_seconds)
    invalid = parsed.where(~F.col("valid")).withColumns({"watermark": F.lit(None).cast("timestamp_ntz"),
                                                         "late": F.lit(False)})
    return valid.unionByName(invalid)


def window_start(ts: str | Column, minutes: int) -> Column:
    """Event time floored to a ``minutes`` boundary."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.window(c.cast("timestamp"), f"{minutes} minutes").start.cast("timestamp_ntz")
