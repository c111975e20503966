"""Smaller library pieces: column helpers, filters, UDF surface, sources."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from faresight.functions import columns
from faresight.functions.codes import base_id
from faresight.operators import filters, loads, udf
from faresight.session import scratch_path
from faresight.sources import files


def test_python_udf_equals_native_base_id(spark, sf001):
    fhv = spark.read.parquet(f"{sf001}/fhv_trips.parquet").select("dispatching_base_num").distinct()

    def py_base_id(b):
        if b is None:
            return None
        try:
            n = int(b.strip()[1:])
        except ValueError:
            return None
        return ("s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/") + format(n, "03x")

    out = udf.apply_scalar_udf(fhv, py_base_id, "string", ["dispatching_base_num"], "py")
    out = out.withColumn("native", base_id("dispatching_base_num"))
    assert out.where(~F.col("py").eqNullSafe(F.col("native"))).count() == 0


def test_sql_functions_equal_column_functions(spark):
    udf.register_sql_functions(spark)
    row = spark.sql("SELECT trip_duration_minutes(TIMESTAMP_NTZ'2024-01-01 10:00:59', "
                    "TIMESTAMP_NTZ'2024-01-01 10:01:01') AS d, base_id('B02884') AS b, vendor_name(2) AS v, "
                    "payment_type_name(0) AS p").first()
    assert tuple(row) == (1, "s/b44", "VeriFone Inc.", "EMPTY")


def test_reduce_by_key_equals_group_by(spark, sf001):
    y = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    hour = F.date_trunc("hour", "tpep_pickup_datetime")
    a = udf.reduce_by_key(y, [hour.alias("h"), "PULocationID"], {"amount": F.sum("total_amount"),
                                                                   "n": F.count(F.lit(1))},
                          F.col("tpep_pickup_datetime") >= F.lit("2024-01-01").cast("timestamp_ntz"))
    rdd = (y.rdd.filter(lambda r: r.tpep_pickup_datetime >= dt.datetime(2024, 1, 1))
           .map(lambda r: ((r.tpep_pickup_datetime.replace(minute=0, second=0, microsecond=0), r.PULocationID),
                           (r.total_amount or 0.0, 1)))
           .reduceByKey(lambda p, q: (p[0] + q[0], p[1] + q[1])).collect())
    got = {(r["h"].replace(tzinfo=None), r["PULocationID"]): (r["amount"] or 0.0, r["n"]) for r in a.collect()}
    assert len(got) == len(rdd)
    for k, (s, n) in rdd:
        assert got[k][1] == n and abs(got[k][0] - s) < 1e-6


def test_score_in_batches(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.5)], "id long, distance double")
    out = udf.score_in_batches(df, lambda: (lambda pdf: pdf["distance"] * 3.0),
                               "id long, distance double, predicted_duration double")
    assert sorted(r["predicted_duration"] for r in out.collect()) == [6.0, 10.5]


def test_filters_and_columns(spark):
    ts = dt.datetime
    df = spark.createDataFrame([(1, ts(2024, 3, 15, 8)), (2, ts(2024, 3, 15, 0)), (3, ts(2024, 3, 1))],
                               "k int, t timestamp_ntz")
    assert sorted(r.k for r in filters.filter_between(df, "t", "2024-03-01", "2024-03-15").collect()) == [2, 3]
    assert [r.k for r in filters.filter_calendar(df, "t", 2024, 3).orderBy("k").collect()] == [1, 2, 3]
    assert [r.k for r in filters.filter_compare(df, [("k", ">", 1), ("k", "<=", 2)]).collect()] == [2]
    assert filters.project(df, rename={"k": "key"}, derive={"c": F.lit(1)}, drop=["t"]).columns == ["key", "c"]
    row = spark.range(1).select(columns.rounded_ratio(F.lit(2), F.lit(3), 2, 100.0).alias("r"),
                                columns.strip_extension(F.lit("/a/green_tripdata_2020-04.csv.gz")).alias("s"),
                                columns.period_file_name(F.lit("green"), F.lit(ts(2020, 4, 2))).alias("p")).first()
    assert tuple(row) == (66.67, "green_tripdata_2020-04", "green_tripdata_2020-04.csv")
    filled = columns.fill_nulls(spark.createDataFrame([(None, float("nan"))], "a int, b double"), {"a": 0, "b": 1.5})
    assert tuple(filled.first()) == (0, 1.5)


def test_csv_round_trip(spark, sf0001):
    y = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    out = scratch_path(spark, "csv")
    files.parquet_to_csv(spark, f"{sf0001}/yellow_trips.parquet", out)
    back = files.read_csv_inferred(spark, out, infer=True)
    assert back.count() == y.count() and "VendorID" in back.columns


def test_scd2_by_time(spark):
    ts = dt.datetime
    h = loads.scd2_by_time(None, spark.createDataFrame([(1, "a", ts(2024, 1, 1))], "k int, v string, t timestamp_ntz"),
                           ["k"], "t")
    b = spark.createDataFrame([(1, "b", ts(2024, 2, 1)), (1, "c", ts(2024, 3, 1)), (1, "z", ts(2023, 1, 1))],
                              "k int, v string, t timestamp_ntz")
    out = sorted((r.v, r.valid_to, r.is_current) for r in loads.scd2_by_time(h, b, ["k"], "t").collect())
    assert out == [("a", ts(2024, 2, 1), False), ("b", ts(2024, 3, 1), False), ("c", None, True)]
