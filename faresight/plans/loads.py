"""Loading jobs: keyed monthly loads, backfills, interval runs and
day-partitioned, clustered trip tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.functions.codes import parse_int_text
from faresight.functions.keys import fingerprint_columns
from faresight.functions.time import half_open, to_ntz
from faresight.operators.joins import lookup_left
from faresight.operators.loads import (
    append_table,
    clustered_for_write,
    create_if_absent,
    dates_in,
    first_occurrence,
    merge_insert_new,
    overwrite_partitions,
    replace_time_interval,
)
from faresight.operators.quality import DataQualityError
from faresight.operators.windows import dedup_first
from faresight.session import scratch_path
from faresight.sources.tables import read_table

# Columns whose text forms the fingerprint of a yellow row.
YELLOW_FINGERPRINT = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
PARTITION = "pickup_date"


def keyed_yellow_rows(raw: DataFrame) -> DataFrame:
    """Yellow rows with ``unique_row_id`` (MD5 of the fingerprint columns as
    text, no separator, nulls empty), ``filename`` and the pickup date."""
    cols = [c for c in raw.columns if c != "source_file"]
    return raw.select(fingerprint_columns(raw, YELLOW_FINGERPRINT).alias("unique_row_id"),
                      F.col("source_file").alias("filename"), *cols,
                      F.to_date("tpep_pickup_datetime").alias(PARTITION))


def load_new_rows(spark: SparkSession, batch: DataFrame, target_path: str, key: str = "unique_row_id") -> int:
    """Append the batch rows whose key the target lacks (copies inside the
    batch all go in); create the target if absent.

    The batch is computed once and staged.  The key includes the pickup
    time, so a key can only exist in the partitions of the batch's own
    pickup dates: only those target partitions are read.  Returns the
    number of dates touched.
    """
    stage = scratch_path(spark, "load_batch")
    batch.write.parquet(stage)
    staged = spark.read.parquet(stage)
    create_if_absent(spark, target_path, staged.schema, [PARTITION])
    dates = dates_in(staged, PARTITION)
    if not dates:
        return 0
    target = spark.read.schema(staged.schema).parquet(target_path).where(F.col(PARTITION).isin(dates))
    append_table(merge_insert_new(target, staged, [key]), target_path, [PARTITION])
    return len(dates)


def load_month(spark: SparkSession, raw_file_rows: DataFrame, target_path: str) -> int:
    """Idempotent load of one monthly file's rows into the keyed,
    day-partitioned table."""
    return load_new_rows(spark, keyed_yellow_rows(raw_file_rows), target_path)


def backfill(spark: SparkSession, raw: DataFrame, target_path: str, first_month: str, last_month: str) -> int:
    """Load every monthly file whose name month is in ``[first_month,
    last_month]`` in one job, equal to loading them one by one in month
    order: a row enters when its key occurs in no earlier file (and not in
    the target); copies inside one file all enter."""
    month = F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2})", 1)
    files = raw.where((month >= first_month) & (month <= last_month))
    batch = first_occurrence(keyed_yellow_rows(files), ["unique_row_id"], "filename")
    return load_new_rows(spark, batch, target_path)


LOAD_MONTH_COLUMNS = ["unique_row_id", "filename", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                      "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
                      "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                      "improvement_surcharge", "total_amount", "congestion_surcharge"]


def load_months_in_order(spark: SparkSession, raw: DataFrame, target_path: str) -> int:
    """Load every monthly file of ``raw`` into the keyed table with the
    result of loading them one by one in name order: a row enters when its
    key occurs in no earlier file and not in the target.  One job for all
    files instead of one per file."""
    batch = first_occurrence(keyed_yellow_rows(raw), ["unique_row_id"], "filename")
    return load_new_rows(spark, batch, target_path)


def load_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly yellow files in name order into an empty keyed
    table, then the last file again as a monthly rerun (which adds
    nothing)."""
    raw = read_table(spark, data_dir, "yellow_trips")
    target = scratch_path(spark, "yellow_keyed")
    load_months_in_order(spark, raw, target)
    last = raw.agg(F.max("source_file")).first()[0]
    load_month(spark, raw.where(F.col("source_file") == last), target)
    return spark.read.parquet(target).select(*LOAD_MONTH_COLUMNS)


def backfill_months_job(spark: SparkSession, data_dir: str, first_month: str = "2024-01",
                        last_month: str = "2024-06") -> DataFrame:
    """Backfill the first half of 2024 of yellow files into the keyed, day-partitioned table."""
    raw = read_table(spark, data_dir, "yellow_trips")
    target = scratch_path(spark, "yellow_backfill")
    backfill(spark, raw, target, first_month, last_month)
    return spark.read.parquet(target).select("unique_row_id", "filename", "VendorID", "tpep_pickup_datetime",
                                             "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount",
                                             "total_amount")


# ------------------------------------------------------------ interval runs

INTERVAL_KEY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]


def stage_interval(green: DataFrame, yellow: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Green and yellow trips of ``[start, end)``, payment named by exact code
    (no match is null), one row per (pickup, dropoff, both locations, fare)."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")

    def shape(df: DataFrame, prefix: str, taxi: str) -> DataFrame:
        return df.where(half_open(f"{prefix}_pickup_datetime", s, e)).select(
            F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
            parse_int_text("PULocationID").alias("pickup_location_id"),
            parse_int_text("DOLocationID").alias("dropoff_location_id"),
            F.col("fare_amount").cast("decimal(18,3)").alias("fare_amount"),
            F.col("payment_type").cast("int").alias("payment_type_id"),
            F.lit(taxi).alias("taxi_type"))

    rows = shape(green, "lpep", "green").unionByName(shape(yellow, "tpep", "yellow"))
    named = lookup_left(rows, payments.select(F.col("payment_type").cast("int").alias("pid"), "description"),
                        "payment_type_id", "pid", {"description": "payment_type_name"})
    rest = [F.col(c).asc_nulls_last() for c in ["taxi_type", "payment_type_id", "payment_type_name"]]
    return dedup_first(named, INTERVAL_KEY, rest).withColumn(PARTITION, F.to_date("pickup_datetime"))


def daily_trip_report(staged: DataFrame) -> DataFrame:
    return (staged.groupBy(F.col(PARTITION).alias("trip_date"), "taxi_type",
                           F.col("payment_type_name").alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").cast("double").alias("total_fare"),
                 F.avg("fare_amount").cast("double").alias("avg_fare")))


def window_dates(start: str, end: str) -> list[dt.date]:
    """Calendar dates overlapping ``[start, end)``."""
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end)
    days, d = [], s.date()
    while dt.datetime.combine(d, dt.time()) < e:
        days.append(d)
        d += dt.timedelta(days=1)
    return days


def run_interval(spark: SparkSession, green: DataFrame, yellow: DataFrame, payments: DataFrame, start: str, end: str,
                 staging_path: str, report_path: str) -> DataFrame:
    """One run window: replace the window's staging rows, check them, and
    replace the report rows of the window's dates, counted over whole days.
    Staged rows outside the window stay.  Safe to rerun."""
    batch = stage_interval(green, yellow, payments, start, end)
    days = window_dates(start, end)
    create_if_absent(spark, staging_path, batch.schema, [PARTITION])
    current = spark.read.schema(batch.schema).parquet(staging_path).where(F.col(PARTITION).isin(days))
    replaced = replace_time_interval(current, batch, "pickup_datetime", start, end)
    present = set(dates_in(replaced, PARTITION))
    overwrite_partitions(spark, replaced, staging_path, [PARTITION],
                         emptied=[{PARTITION: d.isoformat()} for d in days if d not in present])
    # rows without a pickup time have no date: they would lie in the partition of null
    staged = spark.read.schema(batch.schema).parquet(staging_path).where(
        F.col(PARTITION).isin(days) | F.col(PARTITION).isNull())
    in_window = half_open("pickup_datetime", F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    stats = staged.agg(F.count_if(in_window).alias("n"), F.count_if(F.col("pickup_datetime").isNull()).alias("nulls")
                       ).collect()[0]
    if stats["n"] == 0 or stats["nulls"]:
        raise DataQualityError(f"staged window: {stats['n']} rows, {stats['nulls']} null pickup times")
    report = daily_trip_report(staged.where(F.col(PARTITION).isNotNull()))
    schema = StructType.fromDDL("taxi_type string, payment_type string, trip_count bigint, total_fare double, "
                                "avg_fare double, trip_date date")
    create_if_absent(spark, report_path, schema, ["trip_date"])
    overwrite_partitions(spark, report.select(*[f.name for f in schema.fields]), report_path, ["trip_date"],
                         emptied=[{"trip_date": d.isoformat()} for d in days if d not in present])
    out = spark.read.schema(schema).parquet(report_path)
    if out.where(F.col("trip_count") < 0).limit(1).count():
        raise DataQualityError("negative trip_count")
    return out.select("trip_date", "taxi_type", "payment_type", "trip_count", "total_fare", "avg_fare")


def run_interval_report_job(spark: SparkSession, data_dir: str, start: str = "2024-03-01 00:00:00",
                            end: str = "2024-04-01 00:00:00") -> DataFrame:
    """Run March 2024 through interval staging and the daily report."""
    return run_interval(spark, read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips"),
                        read_table(spark, data_dir, "payment_types"), start, end,
                        scratch_path(spark, "interval_staging"), scratch_path(spark, "interval_report"))


# ------------------------------------------------------------ partitioned tables

def write_partitioned_clustered(df: DataFrame, path: str, ts: str, cluster_by: list[str],
                                partition: str = PARTITION, max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` partitioned by the date of ``ts``, rows ordered by
    ``cluster_by`` inside each partition.

    Range partitioning on (date, cluster columns) splits a busy day over
    several tasks, each writing files whose ranges follow one another, so
    the day stays ordered and min/max statistics skip blocks.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = df.withColumn(partition, F.to_date(F.col(ts)))
    order = [F.col(partition)] + [F.col(c).asc_nulls_first() for c in cluster_by] + [F.col(ts)]
    (dated.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition).parquet(path))


def read_time_range(spark: SparkSession, path: str, ts: str, start: str, end: str,
                    partition: str = PARTITION) -> DataFrame:
    """Rows with ``start <= ts < end`` from a day-partitioned table; the
    matching date bounds are added so only partitions in range are listed
    and read."""
    s, e = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    last_day = (e - dt.timedelta(microseconds=1)).date()
    df = spark.read.parquet(path)
    return df.where((F.col(partition) >= F.lit(s.date())) & (F.col(partition) <= F.lit(last_day))
                    & half_open(ts, F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def partition_trips_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips written partitioned by pickup date and ordered by vendor."""
    path = scratch_path(spark, "yellow_by_day")
    write_partitioned_clustered(read_table(spark, data_dir, "yellow_trips"), path, "tpep_pickup_datetime",
                                ["VendorID"])
    return spark.read.parquet(path).select(PARTITION, "VendorID", "tpep_pickup_datetime", "PULocationID",
                                           "total_amount", "source_file")


PERIOD_FORMATS = {"hour": "yyyy-MM-dd-HH", "day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def write_by_period(df: DataFrame, path: str, ts: str, unit: str) -> DataFrame:
    """Write ``df`` partitioned by the hour, day, month or year of ``ts`` (column
    ``period``, as text) and return the stored table.  Rows without a time have
    a partition of their own."""
    rows = df.withColumn("period", F.date_format(ts, PERIOD_FORMATS[unit]))
    clustered_for_write(rows, ["period"]).write.partitionBy("period").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def read_periods(stored: DataFrame, ts: str, unit: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= ts < end``; only partitions in range are read."""
    first, last = (F.date_format(F.lit(t).cast("timestamp_ntz"), PERIOD_FORMATS[unit]) for t in (start, end))
    return stored.where(F.col("period").between(first, last)
                        & half_open(ts, F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))


def period_summary(stored: DataFrame, ts: str, unit: str) -> DataFrame:
    """Start, rows, earliest and latest time of every stored period."""
    return stored.groupBy("period").agg(
        F.count(F.lit(1)).alias("num_rows"), F.min(ts).alias("first_time"), F.max(ts).alias("last_time")).select(
        to_ntz(F.date_trunc(unit, "first_time")).alias("partition_start"), "num_rows", "first_time", "last_time")


def partition_feeds_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trip messages by hour, for-hire trips by month and green trips by
    year, as suits their volumes, and list the stored partitions."""
    listed = []
    for feed, ts, unit in [("trip_messages", "published_at", "hour"), ("fhv_trips", "pickup_datetime", "month"),
                           ("green_trips", "lpep_pickup_datetime", "year")]:
        stored = write_by_period(read_table(spark, data_dir, feed), scratch_path(spark, f"{feed}_by_{unit}"), ts, unit)
        listed.append(period_summary(stored, ts, unit).select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, listed)
