"""Data-quality jobs on the trip feeds, the lookups and the trip fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.joins import bounded_broadcast
from faresight.operators.quality import (
    DataQualityError,
    check_freshness,
    check_unique_combination,
    compare_schema,
    quality_report,
    raise_on_errors,
)
from faresight.plans.trips import DEDUP_KEY, stage_green, stage_yellow, trip_fact_checks, trip_fact_from_tables
from faresight.schemas import TRIP_FACT_CONTRACT
from faresight.session import scratch_path
from faresight.sources.tables import read_table


def orphan_locations(trips: DataFrame, zones: DataFrame, cols: list[str]) -> DataFrame:
    """Per location column, each non-null id without a zone and its rows.

    Rows are counted per id first; only the small counts meet the lookup.
    """
    keys = bounded_broadcast(zones.select(F.col("LocationID").alias("_zone_id")))
    parts = []
    for col in cols:
        counts = (trips.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("location_id"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        orphans = counts.join(keys, F.col("location_id") == F.col("_zone_id"), "left_anti")
        parts.append(orphans.select(F.lit(col).alias("column_name"), F.col("location_id").cast("bigint"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def orphan_location_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow location ids without a zone, per column, with their rows."""
    trips = read_table(spark, data_dir, "yellow_trips", ["PULocationID", "DOLocationID"])
    return orphan_locations(trips, read_table(spark, data_dir, "taxi_zones"), ["PULocationID", "DOLocationID"])


def duplicate_trip_keys_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trip keys (vendor, pickup time, pickup location, service) held
    by more than one row."""
    cols = ["vendor_id", "pickup_datetime", "pickup_location_id"]
    green = stage_green(read_table(spark, data_dir, "green_trips")).select(*cols, F.lit("Green").alias("service_type"))
    yellow = stage_yellow(read_table(spark, data_dir, "yellow_trips")).select(*cols,
                                                                              F.lit("Yellow").alias("service_type"))
    return check_unique_combination(green.unionByName(yellow), DEDUP_KEY)


# Trip feeds and their pickup-time columns.
TRIP_FEEDS = [("yellow_trips", "tpep_pickup_datetime"), ("green_trips", "lpep_pickup_datetime"),
              ("fhv_trips", "pickup_datetime")]


def trips_freshness_check_job(spark: SparkSession, data_dir: str, now: str = "2025-01-02 00:00:00",
                              warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Age of the newest pickup of each feed against a fixed clock, graded."""
    parts = []
    for table, ts in TRIP_FEEDS:
        fresh = check_freshness(read_table(spark, data_dir, table, [ts]), ts, now, warn_hours, error_hours)
        parts.append(fresh.select(F.lit(table).alias("table_name"), "newest", "age_hours", "status"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_under_contract(spark: SparkSession, table: DataFrame, contract: list[tuple[str, str]], path: str) -> DataFrame:
    """Write ``table`` to ``path`` and return declared against found columns of
    what was written.  A difference fails the load before anything is written."""
    bad = [r["column_name"] for r in compare_schema(table, contract).collect() if not r["ok"]]
    if bad:
        raise DataQualityError(f"table differs from its contract in: {', '.join(bad)}")
    table.write.parquet(path)
    return compare_schema(spark.read.parquet(path), contract)


def trip_fact_contract_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip fact under its contract: declared against found columns."""
    return load_under_contract(spark, trip_fact_from_tables(spark, data_dir), TRIP_FACT_CONTRACT,
                               scratch_path(spark, "contracted_fact"))


# Business rules on raw yellow rows: name and the predicate a row breaks.
def trip_rules() -> list[tuple[str, object]]:
    c = F.col
    return [
        ("negative_fare", c("fare_amount") < 0),
        ("payment_not_accepted", ~c("payment_type").between(1, 6)),
        ("passenger_out_of_range", ~c("passenger_count").between(1, 6)),
        ("flag_pattern", ~c("store_and_fwd_flag").isin("Y", "N")),
        ("dropoff_before_pickup", c("tpep_dropoff_datetime") < c("tpep_pickup_datetime")),
    ]


def rule_violations(df: DataFrame, rules: list[tuple[str, object]]) -> DataFrame:
    """Rows breaking each rule, all rules present, in one scan; a null value
    breaks no rule."""
    aggs = [F.count_if(F.coalesce(pred, F.lit(False))).alias(f"r{i}") for i, (_, pred) in enumerate(rules)]
    stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    return df.agg(*aggs).selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")


def trip_rule_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows breaking each business rule."""
    cols = ["fare_amount", "payment_type", "passenger_count", "store_and_fwd_flag", "tpep_dropoff_datetime",
            "tpep_pickup_datetime"]
    return rule_violations(read_table(spark, data_dir, "yellow_trips", cols), trip_rules())


def trip_fact_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's declared checks after its load; an ``error`` fails the run."""
    zones = read_table(spark, data_dir, "taxi_zones")
    path = scratch_path(spark, "trip_fact")
    trip_fact_from_tables(spark, data_dir).write.mode("overwrite").parquet(path)
    fact = spark.read.parquet(path)
    report = quality_report(fact, trip_fact_checks(zones))
    report_path = scratch_path(spark, "trip_fact_quality")
    report.write.mode("overwrite").parquet(report_path)
    written = spark.read.parquet(report_path)
    raise_on_errors(written.collect())
    return written


def load_lookup_seeds(spark: SparkSession, payments: DataFrame, zones: DataFrame, payments_path: str,
                      zones_path: str) -> DataFrame:
    """Type both lookups, check their keys (not null, unique) and only then
    write them; a failed check writes nothing."""
    pay = payments.select(F.col("payment_type").cast("int"), F.col("description").cast("string"))
    zon = zones.select(F.col("LocationID").cast("bigint"), F.col("Borough").cast("string"),
                       F.col("Zone").cast("string"), F.col("service_zone").cast("string"))
    for df, key in [(pay, "payment_type"), (zon, "LocationID")]:
        stats = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"),
                       (F.count(key) - F.count_distinct(key)).alias("repeats")).collect()[0]
        if stats["nulls"] or stats["repeats"]:
            raise DataQualityError(f"lookup key {key}: {stats['nulls']} null, {stats['repeats']} repeated")
    pay.write.mode("overwrite").parquet(payments_path)
    zon.write.mode("overwrite").parquet(zones_path)
    return spark.read.parquet(payments_path)


def load_lookup_seeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both lookups with checked keys; return the payment lookup."""
    return load_lookup_seeds(spark, read_table(spark, data_dir, "payment_types"), read_table(spark, data_dir, "taxi_zones"),
                             scratch_path(spark, "payment_lookup"), scratch_path(spark, "zone_lookup"))
