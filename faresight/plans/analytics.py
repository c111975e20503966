"""Reports over the raw trip feeds: spans, bands, ranks, neighbours,
percentiles, shares, top-k and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions.codes import base_id, parse_int_text, whole_number_int
from faresight.functions.time import duration_seconds, half_open, month_start
from faresight.operators.aggregates import top_k
from faresight.operators.joins import bounded_broadcast, lookup_left
from faresight.operators.setops import union_all_columns
from faresight.operators.windows import group_percentile, lag_lead_global, rank_within_groups, rows_at_rank
from faresight.plans.trips import stage_fhv
from faresight.sources.tables import read_table


def _yellow(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips", cols)


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def trip_time_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest pickup, latest dropoff and row count of each monthly file."""
    y = _yellow(spark, data_dir, ["source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return y.groupBy("source_file").agg(F.min("tpep_pickup_datetime").alias("earliest_pickup"),
                                        F.max("tpep_dropoff_datetime").alias("latest_dropoff"),
                                        F.count(F.lit(1)).alias("n_rows"))


# Distance bands: name and inclusive upper bound (the last is open).
DISTANCE_BANDS = [("up_to_1", 1), ("1_to_3", 3), ("3_to_7", 7), ("7_to_10", 10), ("over_10", None)]


def distance_bands(df: DataFrame, col: str, bands=DISTANCE_BANDS) -> DataFrame:
    """Rows per distance band, every band present: one aggregate with a
    ``count_if`` per band, unpivoted to one row per band."""
    aggs, lo = [], None
    for i, (_, hi) in enumerate(bands):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(col) > lo)
        if hi is not None:
            cond = cond & (F.col(col) <= hi)
        aggs.append(F.count_if(F.col(col).isNotNull() & cond).alias(f"b{i}"))
        lo = hi
    stack = ", ".join(f"'{name}', b{i}" for i, (name, _) in enumerate(bands))
    return df.agg(*aggs).selectExpr(f"stack({len(bands)}, {stack}) as (band, trips)")


def trip_distance_bands_job(spark: SparkSession, data_dir: str, start: str = "2024-11-01",
                            end: str = "2024-12-01") -> DataFrame:
    """Yellow trips of one month counted in five distance bands."""
    y = _yellow(spark, data_dir, ["tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"])
    month = y.where(half_open("tpep_pickup_datetime", _ts(start), _ts(end))
                    & (F.col("tpep_dropoff_datetime") < _ts(end)))
    return distance_bands(month, "trip_distance")


def trip_amount_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, rank and dense rank of total amount within each pickup
    location, computed without gathering a location in one task."""
    y = _yellow(spark, data_dir, ["PULocationID", "tpep_pickup_datetime", "total_amount"])
    return rank_within_groups(y, ["PULocationID"], "total_amount", descending=True)


def second_highest_fare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips whose fare ranks exactly second within their pickup location."""
    y = _yellow(spark, data_dir, ["PULocationID", "tpep_pickup_datetime", "fare_amount"])
    return rows_at_rank(y, ["PULocationID"], "fare_amount", 2)


def adjacent_trip_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next total amount in the global pickup order."""
    order = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
    y = _yellow(spark, data_dir, order)
    out = lag_lead_global(y, order, "total_amount", "prev_total", "next_total")
    return out.select("tpep_pickup_datetime", "PULocationID", "total_amount", "prev_total", "next_total")


def fhv_duration_p90_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 90th percentile of for-hire trip seconds per year, month,
    pickup and dropoff location, over trips whose both zones exist."""
    fhv = stage_fhv(read_table(spark, data_dir, "fhv_trips"))
    zones = bounded_broadcast(read_table(spark, data_dir, "taxi_zones", ["LocationID"])
                              .select(F.col("LocationID").cast("int").alias("loc")))
    known = (fhv.join(zones, F.col("pickup_location_id") == F.col("loc"), "left_semi")
             .join(zones, F.col("dropoff_location_id") == F.col("loc"), "left_semi"))
    rows = known.select(F.year("pickup_datetime").alias("pickup_year"), F.month("pickup_datetime").alias("pickup_month"),
                        "pickup_location_id", "dropoff_location_id",
                        duration_seconds("pickup_datetime", "dropoff_datetime").alias("duration_seconds"))
    return group_percentile(rows, "duration_seconds",
                            ["pickup_year", "pickup_month", "pickup_location_id", "dropoff_location_id"],
                            0.9, "p90_seconds")


def payment_type_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows per payment type and their share of all rows in percent,
    rounded half away from zero to two places in decimal arithmetic."""
    counts = _yellow(spark, data_dir, ["payment_type"]).groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    pct = F.round(F.col("trips").cast("decimal(38,6)") * 100 / total.cast("decimal(38,6)"), 2)
    return counts.withColumn("pct", pct.cast("double"))


def longest_trip_day_job(spark: SparkSession, data_dir: str, cap: float = 100) -> DataFrame:
    """Pickup date and distance of the longest green trip below a distance cap."""
    g = read_table(spark, data_dir, "green_trips", ["lpep_pickup_datetime", "trip_distance"])
    best = (g.where(F.col("trip_distance") < cap)
            .orderBy(F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc()).limit(1))
    return best.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")


def largest_tip_dropoff_zone_job(spark: SparkSession, data_dir: str, pickup_location: int = 132,
                                 start: str = "2024-10-01", end: str = "2024-11-01") -> DataFrame:
    """Dropoff zone of the largest tip from one pickup location in a period."""
    y = _yellow(spark, data_dir, ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "tip_amount"])
    best = (y.where((F.col("PULocationID") == pickup_location) & half_open("tpep_pickup_datetime", _ts(start), _ts(end)))
            .orderBy(F.col("tip_amount").desc_nulls_last(), F.col("DOLocationID").asc()).limit(1))
    zones = read_table(spark, data_dir, "taxi_zones", ["LocationID", "Zone"])
    out = lookup_left(best, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"})
    return out.select("DOLocationID", "dropoff_zone", "tip_amount")


def yearly_fare_total_job(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Trips, zero-fare trips and total fare of a year (rounded after
    summing, in decimal)."""
    y = _yellow(spark, data_dir, ["tpep_pickup_datetime", "fare_amount"])
    rows = y.where(half_open("tpep_pickup_datetime", _ts(f"{year}-01-01"), _ts(f"{year + 1}-01-01")))
    return rows.agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
                    F.round(F.sum(F.col("fare_amount").cast("decimal(18,3)")), 2).cast("double").alias("total_fare"))


def trips_per_service_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per service and pickup month over the three raw feeds; each feed
    is aggregated before the union."""
    feeds = [("green", "green_trips", "lpep_pickup_datetime"), ("yellow", "yellow_trips", "tpep_pickup_datetime"),
             ("fhv", "fhv_trips", "pickup_datetime")]
    out = None
    for service, table, ts in feeds:
        part = (read_table(spark, data_dir, table, [ts]).groupBy(month_start(ts).alias("pickup_month"))
                .agg(F.count(F.lit(1)).alias("trips")).select(F.lit(service).alias("service"), "pickup_month", "trips"))
        out = part if out is None else out.unionByName(part)
    return out


def longest_trip_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest yellow trip in hours, one decimal place."""
    y = _yellow(spark, data_dir, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    secs = duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return y.agg(F.round(F.max(secs).cast("decimal(20,0)") / 3600, 1).cast("double").alias("longest_hours"))


def least_frequent_pickup_zones_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` zones with the fewest pickups; counts are aggregated on the
    trips first, then matched to the lookup."""
    counts = _yellow(spark, data_dir, ["PULocationID"]).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    zones = bounded_broadcast(read_table(spark, data_dir, "taxi_zones", ["LocationID", "Zone"]))
    matched = counts.join(zones, F.col("PULocationID") == F.col("LocationID"), "inner")
    best = top_k(matched, [F.col("trips").asc(), F.col("LocationID").asc()], k)
    return best.select("rank", "LocationID", "Zone", "trips")


def trips_with_known_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips whose pickup and dropoff zones both exist, with zone names."""
    y = _yellow(spark, data_dir, ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"])
    zones = read_table(spark, data_dir, "taxi_zones", ["LocationID", "Zone"])
    out = lookup_left(y, zones, "PULocationID", "LocationID", {"Zone": "pickup_zone"}, how="inner")
    out = lookup_left(out, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"}, how="inner")
    return out.select("tpep_pickup_datetime", "PULocationID", "pickup_zone", "DOLocationID", "dropoff_zone",
                      "total_amount")


UNION_COLUMNS = ["service", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                 "dropoff_location_id", "dispatching_base_num", "total_amount", "source_file"]


def union_trip_feeds(green: DataFrame, yellow: DataFrame, fhv: DataFrame) -> DataFrame:
    """All three feeds on every column, tagged by service.

    Times lose their prefix, location and vendor ids become bigint (green
    text parsed), amounts double; a column absent from a feed is null there.
    """
    def common(df: DataFrame, prefix: str | None) -> DataFrame:
        renames = {}
        if prefix:
            renames = {f"{prefix}_pickup_datetime": "pickup_datetime", f"{prefix}_dropoff_datetime": "dropoff_datetime"}
        df = df.withColumnsRenamed(renames)
        casts = {}
        for name, dtype in df.dtypes:
            if dtype.startswith("decimal"):
                casts[name] = F.col(name).cast("double")
        return df.withColumns(casts) if casts else df

    g = common(green, "lpep").withColumns({
        "vendor_id": parse_int_text("VendorID", "bigint"),
        "pickup_location_id": parse_int_text("PULocationID", "bigint"),
        "dropoff_location_id": parse_int_text("DOLocationID", "bigint"),
        "RatecodeID": whole_number_int("RatecodeID", "bigint"),
    }).drop("VendorID", "PULocationID", "DOLocationID")
    y = common(yellow, "tpep").withColumns({
        "vendor_id": F.col("VendorID").cast("bigint"),
        "pickup_location_id": F.col("PULocationID").cast("bigint"),
        "dropoff_location_id": F.col("DOLocationID").cast("bigint"),
    }).drop("VendorID", "PULocationID", "DOLocationID")
    f = fhv.withColumnsRenamed({"dropOff_datetime": "dropoff_datetime"}).withColumns({
        "vendor_id": F.lit(None).cast("bigint"),
        "pickup_location_id": F.col("PUlocationID").cast("bigint"),
        "dropoff_location_id": F.col("DOlocationID").cast("bigint"),
    }).drop("PUlocationID", "DOlocationID")
    out = union_all_columns([g, y, f], ["green", "yellow", "fhv"], "service")
    first = [c for c in UNION_COLUMNS]
    return out.select(*first, *[c for c in out.columns if c not in first])


def union_trip_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three raw feeds as one table tagged by service: the common
    columns first, then every other source column, null where a feed lacks
    it."""
    return union_trip_feeds(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips"),
                            read_table(spark, data_dir, "fhv_trips"))


def fhv_base_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per dispatching base number (as given) with its short id; the
    id is computed on the aggregated result."""
    bases = (read_table(spark, data_dir, "fhv_trips", ["dispatching_base_num"])
             .where(F.col("dispatching_base_num").isNotNull())
             .groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips")))
    return bases.select("dispatching_base_num", base_id("dispatching_base_num").alias("base_id"), "trips")


def distinct_vendors_in_range_job(spark: SparkSession, data_dir: str, lo: str = "2024-03-01",
                                  hi: str = "2024-03-15") -> DataFrame:
    """Distinct vendors among trips dropped off between two dates inclusive
    (a date bound is its midnight)."""
    y = _yellow(spark, data_dir, ["VendorID", "tpep_dropoff_datetime"])
    return y.where(F.col("tpep_dropoff_datetime").between(_ts(lo), _ts(hi))).select("VendorID").distinct()


def approx_distinct_zone_pairs_job(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, dropoff) pairs per pickup month with
    HyperLogLog++ sketches (mergeable, so the aggregate is partial and
    final), and the exact row count.  The sketch is sized for 1% relative
    standard error, well inside a 2% target."""
    y = _yellow(spark, data_dir, ["tpep_pickup_datetime", "PULocationID", "DOLocationID"])
    rows = y.withColumn("pickup_month", month_start("tpep_pickup_datetime"))
    est = rows.groupBy("pickup_month").agg(
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("approx_pairs"),
        F.count(F.lit(1)).alias("exact_rows"))
    return est
