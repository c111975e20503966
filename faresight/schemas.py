"""Declared schemas of the trip feeds and of the tables the jobs build."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Yellow trip files as declared for typed CSV reads (18 columns, file order).
YELLOW_CSV_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

# The trip fact's contract: 27 columns in order, with Spark type names.
TRIP_FACT_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"), ("rate_code_id", "int"),
    ("pickup_location_id", "int"), ("pickup_borough", "string"), ("pickup_zone", "string"),
    ("dropoff_location_id", "int"), ("dropoff_borough", "string"), ("dropoff_zone", "string"),
    ("pickup_datetime", "timestamp_ntz"), ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"), ("passenger_count", "int"), ("trip_distance", "double"),
    ("trip_type", "int"), ("trip_duration_minutes", "bigint"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("ehail_fee", "double"), ("improvement_surcharge", "double"), ("total_amount", "double"),
    ("payment_type", "int"), ("payment_type_description", "string"),
]

# Fields of a published trip message (times as text).
TRIP_MESSAGE_DDL = (
    "lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID int, DOLocationID int, "
    "passenger_count double, trip_distance double, tip_amount double, total_amount double"
)


def ddl_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def contract_schema(contract: list[tuple[str, str]]) -> StructType:
    return StructType.fromDDL(", ".join(f"{n} {t}" for n, t in contract))
