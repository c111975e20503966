import pytest
from pyspark.sql import functions as F

from faresight.plans import analytics
from faresight.plans.sql import reference_sql

from oracle import assert_same_rows, duckdb_rows


def test_trip_amount_ranks(spark, sf001):
    got = analytics.trip_amount_ranks_job(spark, sf001)
    ranks = got.select("PULocationID", "tpep_pickup_datetime", "total_amount", "rnk", "dense_rnk").collect()
    _, expected = duckdb_rows(sf001, reference_sql("trip_rank_counts"))
    assert_same_rows(ranks, expected)
    # row numbers are exactly 1..n per location and follow the amount order
    rows = got.collect()
    by_loc = {}
    for r in rows:
        by_loc.setdefault(r["PULocationID"], []).append(r)
    for loc_rows in by_loc.values():
        loc_rows.sort(key=lambda r: r["row_num"])
        assert [r["row_num"] for r in loc_rows] == list(range(1, len(loc_rows) + 1))
        amounts = [r["total_amount"] for r in loc_rows]
        assert amounts == sorted(amounts, reverse=True)
        for r in loc_rows:
            assert r["rnk"] <= r["row_num"]


def test_base_id_examples(spark):
    from faresight.functions.codes import base_id
    df = spark.createDataFrame([("B02884",), ("B00009",), ("B05000",), (" b00123 ",), (None,)], "b string")
    got = [r[0] for r in df.select(base_id("b")).collect()]
    assert got == ["s/b44", "a/009", "e/1388", "a/07b", None]


def test_union_trip_feeds_keeps_every_row(spark, sf001):
    out = analytics.union_trip_feeds_job(spark, sf001)
    counts = {r["service"]: r["count"] for r in out.groupBy("service").count().collect()}
    for service, table in [("green", "green_trips"), ("yellow", "yellow_trips"), ("fhv", "fhv_trips")]:
        assert counts[service] == spark.read.parquet(f"{sf001}/{table}.parquet").count()
    assert out.where((F.col("service") == "fhv") & F.col("vendor_id").isNotNull()).count() == 0


def test_approx_zone_pairs_within_bound(spark, sf001):
    got = {r["pickup_month"]: (r["approx_pairs"], r["exact_rows"])
           for r in analytics.approx_distinct_zone_pairs_job(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, "SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE), "
                                  "count(DISTINCT (PULocationID, DOLocationID)), count(*) FROM yellow_trips GROUP BY 1")
    assert len(got) == len(exact)
    for month, pairs, n in exact:
        approx, rows = got[month]
        assert rows == n and abs(approx - pairs) <= 0.06 * pairs
