"""Ingestion of monthly trip files: each service's files for a window, read
with declared types and brought to common columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.functions.codes import whole_number_int
from faresight.sources.files import read_monthly_files

# Declared schema of each service's monthly files (the columns read).
MONTHLY_FILE_SCHEMAS = {
    "green": ("VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
              "PULocationID string, DOLocationID string, passenger_count bigint, trip_distance decimal(18,3), "
              "payment_type int, fare_amount decimal(18,3), total_amount decimal(18,3), trip_type string, "
              "ehail_fee decimal(18,3)"),
    "yellow": ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
               "PULocationID bigint, DOLocationID bigint, passenger_count bigint, trip_distance double, "
               "payment_type bigint, fare_amount double, total_amount double"),
}
TIME_PREFIX = {"green": "lpep", "yellow": "tpep"}
MONTHLY_COLUMNS = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                   "passenger_count", "trip_distance", "payment_type", "fare_amount", "total_amount", "trip_type",
                   "ehail_fee", "source_file", "taxi_type", "extracted_at"]


def monthly_file_name(path_col):
    """The ``<service>_tripdata_<yyyy-MM>.parquet`` component of a path."""
    return F.regexp_extract(path_col, r"([^/]+_tripdata_\d{4}-\d{2}\.parquet)", 1)


def shape_monthly_rows(df: DataFrame, service: str) -> DataFrame:
    """Drop the time prefix, parse ids and codes (whole numbers only, blanks
    trimmed), amounts as double, and tag each row with its file's name."""
    prefix = TIME_PREFIX[service]
    extra = [F.lit(None).cast("bigint").alias("trip_type"), F.lit(None).cast("double").alias("ehail_fee")]
    if "trip_type" in df.columns:
        extra = [whole_number_int("trip_type", "bigint").alias("trip_type"), F.col("ehail_fee").cast("double")]
    return df.select(
        whole_number_int("VendorID", "bigint").alias("VendorID"),
        F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
        F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
        whole_number_int("PULocationID", "bigint").alias("PULocationID"),
        whole_number_int("DOLocationID", "bigint").alias("DOLocationID"),
        F.col("passenger_count").cast("bigint"), F.col("trip_distance").cast("double"),
        whole_number_int("payment_type", "bigint").alias("payment_type"),
        F.col("fare_amount").cast("double"), F.col("total_amount").cast("double"), *extra,
        monthly_file_name(F.col("_metadata.file_path")).alias("source_file"))


def read_monthly_trip_files(spark: SparkSession, root: str, start: str, end: str, extracted_at: str,
                            services: tuple[str, ...] = ("green", "yellow")) -> tuple[DataFrame, list[str]]:
    """Rows of every service file whose month overlaps ``[start, end)`` (rows
    are not filtered by time), and the list of files skipped as missing."""
    schemas = {s: StructType.fromDDL(MONTHLY_FILE_SCHEMAS[s]) for s in services}
    out, skipped = read_monthly_files(spark, root, schemas, start, end, shape_monthly_rows, extracted_at)
    return out.select(*MONTHLY_COLUMNS), skipped
