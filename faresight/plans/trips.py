"""Staging, the deduplicated trip fact and the star-schema dimensions.

Raw green and yellow trips are staged (renamed, typed), unioned with a
service tag, keyed, given payment names, deduplicated to one row per
(vendor, pickup time, pickup location, service) and enriched with pickup and
dropoff zones.  The whole chain is one lazy plan: a shuffle to deduplicate and
broadcast joins to the two small lookups.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.codes import VENDOR_NAMES, decode_codes, parse_int_text, whole_number_int
from faresight.functions.keys import surrogate_key
from faresight.functions.time import duration_minutes
from faresight.operators.joins import lookup_left
from faresight.operators.quality import KeyCheck, RowCheck, enforce_contract, quality_report
from faresight.operators.windows import dedup_first
from faresight.schemas import TRIP_FACT_CONTRACT
from faresight.sources.tables import read_table
from faresight.session import scratch_path

AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]
MEASURES = ["trip_distance", "ehail_fee", *AMOUNTS]
LOG = logging.getLogger(__name__)
DEDUP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]


def stage_green(raw: DataFrame) -> DataFrame:
    """Green trips with snake-case names and integer ids and codes.

    Text ids are trimmed and parsed; rate code, trip type and payment type
    become integers only when whole numbers (``"1.0"`` is 1), else null.
    Rows without a vendor are dropped; amounts keep their exact decimals.
    """
    return raw.where(F.col("VendorID").isNotNull()).select(
        parse_int_text("VendorID").alias("vendor_id"),
        whole_number_int("RatecodeID").alias("rate_code_id"),
        parse_int_text("PULocationID").alias("pickup_location_id"),
        parse_int_text("DOLocationID").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance"),
        whole_number_int("trip_type").alias("trip_type"),
        *[F.col(c) for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                             "improvement_surcharge", "total_amount"]],
        whole_number_int("payment_type").alias("payment_type"),
    )


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Yellow trips with snake-case names and strict integer casts; rows
    without a vendor dropped."""
    return raw.where(F.col("VendorID").isNotNull()).select(
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("RatecodeID").cast("int").alias("rate_code_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance"),
        *[F.col(c) for c in AMOUNTS],
        F.col("payment_type").cast("int").alias("payment_type"),
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips: seven renamed, typed columns; rows without a
    dispatching base dropped, base numbers kept as given."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").cast("int").alias("pickup_location_id"),
        F.col("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("SR_Flag").cast("int").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips as one table tagged ``service_type``.

    Yellow gets ``trip_type`` 1 and ``ehail_fee`` 0; amounts are carried as
    ``decimal(18,3)`` so both feeds stay exact to the cent.
    """
    cols = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime",
            "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
            "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
            "improvement_surcharge", "total_amount", "payment_type"]

    def shape(df: DataFrame, service: str) -> DataFrame:
        if "trip_type" not in df.columns:
            df = df.withColumns({"trip_type": F.lit(1), "ehail_fee": F.lit(0)})
        return df.select(*[F.col(c).cast("decimal(18,3)").alias(c) if c in MEASURES else F.col(c) for c in cols],
                         F.lit(service).alias("service_type"))

    return shape(green, "Green").unionByName(shape(yellow, "Yellow"))


def enrich_payment(trips: DataFrame, payments: DataFrame, null_key: int = 0, default: str = "Unknown") -> DataFrame:
    """A null payment type becomes ``null_key`` before the lookup; a code
    without a description gets ``default``."""
    trips = trips.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(null_key)))
    out = lookup_left(trips, payments.select(F.col("payment_type").cast("int").alias("pt"), "description"),
                      "payment_type", "pt", {"description": "payment_type_description"})
    return out.withColumn("payment_type_description",
                          F.coalesce(F.col("payment_type_description"), F.lit(default)))


def first_reports(unioned: DataFrame) -> DataFrame:
    """One row per (vendor, pickup time, pickup location, service): the
    earliest dropoff, then the lowest total, remaining ties broken by the other
    columns so the survivor is deterministic."""
    order = ["dropoff_datetime", "total_amount"]
    order += [c for c in unioned.columns if c not in DEDUP_KEY + order]
    return dedup_first(unioned, DEDUP_KEY, [F.col(c).asc_nulls_last() for c in order])


def with_trip_id(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_id", surrogate_key(*DEDUP_KEY))


def dedup_trips(unioned: DataFrame) -> DataFrame:
    """The first report of each trip, keyed by ``trip_id``."""
    return with_trip_id(first_reports(unioned))


def build_clean_trips(green_raw: DataFrame, yellow_raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Staged, unioned, keyed, payment-named and deduplicated trips."""
    unioned = union_services(stage_green(green_raw), stage_yellow(yellow_raw))
    return enrich_payment(dedup_trips(unioned), payments)


def enrich_zones(trips: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Pickup and dropoff borough and zone from the zone lookup.  ``left``
    keeps every trip (names null when absent); ``inner`` drops trips whose
    location is not in the lookup."""
    z = zones.select(F.col("LocationID").cast("int").alias("loc"), "Borough", "Zone")
    out = lookup_left(trips, z, "pickup_location_id", "loc", {"Borough": "pickup_borough", "Zone": "pickup_zone"},
                      how=how)
    return lookup_left(out, z, "dropoff_location_id", "loc", {"Borough": "dropoff_borough", "Zone": "dropoff_zone"},
                       how=how)


def build_trip_fact(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """The 27-column trip fact, in contract order.

    Exact decimals become doubles; every other column keeps the type staging
    gave it, so a changed feed shows when the contract is checked."""
    enriched = enrich_zones(clean, zones).withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime"))
    out = enriched.withColumns({c: F.col(c).cast("double") for c in MEASURES})
    declared = [n for n, _ in TRIP_FACT_CONTRACT if n in out.columns]
    return out.select(*declared, *[c for c in out.columns if c not in declared])


def trip_fact_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact built lazily from the raw tables of ``data_dir``."""
    clean = build_clean_trips(read_table(spark, data_dir, "green_trips"),
                              read_table(spark, data_dir, "yellow_trips"),
                              read_table(spark, data_dir, "payment_types"))
    return build_trip_fact(clean, read_table(spark, data_dir, "taxi_zones"))


def trip_fact_checks(zones: DataFrame) -> list:
    """The checks declared on the trip fact."""
    c = F.col
    return [
        RowCheck("trip_id_not_null", c("trip_id").isNull()),
        KeyCheck("trip_id_unique", "unique", "trip_id"),
        RowCheck("vendor_id_not_null", c("vendor_id").isNull()),
        RowCheck("service_type_not_null", c("service_type").isNull()),
        RowCheck("service_type_accepted", c("service_type").isNotNull() & ~c("service_type").isin("Green", "Yellow")),
        RowCheck("pickup_datetime_not_null", c("pickup_datetime").isNull()),
        RowCheck("total_amount_not_null", c("total_amount").isNull()),
        KeyCheck("pickup_location_relationship", "relationship", "pickup_location_id", "warn",
                 zones, "LocationID"),
        KeyCheck("dropoff_location_relationship", "relationship", "dropoff_location_id", "warn",
                 zones, "LocationID"),
        RowCheck("fare_amount_non_negative", c("fare_amount") < 0, "warn"),
    ]


def write_trip_fact(spark: SparkSession, fact: DataFrame, zones: DataFrame, path: str | None = None) -> DataFrame:
    """Write the fact (schema enforced first) and return the table read back.

    The checks run on the written table; their results are stored beside it as
    ``<path>_checks``, and each failed one is logged with its number of rows."""
    path = path or scratch_path(spark, "trip_fact")
    enforce_contract(fact, TRIP_FACT_CONTRACT).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    quality_report(written, trip_fact_checks(zones)).write.mode("overwrite").parquet(f"{path}_checks")
    for check in spark.read.parquet(f"{path}_checks").where("failing_rows > 0").collect():
        LOG.warning("%s (%s): %d rows", check["check_name"], check["severity"], check["failing_rows"])
    return written


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension with snake-case names."""
    return zones.select(F.col("LocationID").alias("location_id"), F.col("Borough").alias("borough"),
                        F.col("Zone").alias("zone"), F.col("service_zone"))


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Each distinct vendor id of the fact with its decoded name."""
    vendors = fact.select("vendor_id").distinct()
    return vendors.withColumn("vendor_name", decode_codes("vendor_id", VENDOR_NAMES))


# ---------------------------------------------------------------- jobs

def stage_green_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips."""
    return stage_green(read_table(spark, data_dir, "green_trips"))


def stage_yellow_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips."""
    return stage_yellow(read_table(spark, data_dir, "yellow_trips"))


def stage_fhv_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips."""
    return stage_fhv(read_table(spark, data_dir, "fhv_trips"))


def build_trip_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds as views, build the fact from them, write it and
    check it; return the written table."""
    from faresight.operators.loads import define_view

    zones = read_table(spark, data_dir, "taxi_zones")
    green = define_view(spark, stage_green(read_table(spark, data_dir, "green_trips")), "stg_green_trips")
    yellow = define_view(spark, stage_yellow(read_table(spark, data_dir, "yellow_trips")), "stg_yellow_trips")
    clean = enrich_payment(dedup_trips(union_services(green, yellow)), read_table(spark, data_dir, "payment_types"))
    return write_trip_fact(spark, build_trip_fact(clean, zones), zones)


def dim_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, written and key-checked."""
    from faresight.operators.quality import check_not_null, check_unique

    dim = dim_zones(read_table(spark, data_dir, "taxi_zones"))
    path = scratch_path(spark, "dim_zones")
    dim.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if check_not_null(written, "location_id").limit(1).count() or check_unique(written, "location_id").limit(1).count():
        raise RuntimeError("dim_zones: location_id is null or repeated")
    return written


def dim_vendors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor dimension, written and checked (vendor_id unique, not
    null)."""
    from faresight.operators.quality import check_not_null, check_unique

    path = scratch_path(spark, "dim_vendors")
    dim_vendors(trip_fact_from_tables(spark, data_dir)).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if check_not_null(written, "vendor_id").limit(1).count() or check_unique(written, "vendor_id").limit(1).count():
        raise RuntimeError("dim_vendors: vendor_id is null or repeated")
    return written
