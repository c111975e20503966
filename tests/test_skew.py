"""Distributed window operators on a skewed table (one key holding most rows,
long runs of equal values) against Spark's plain window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from faresight.operators.windows import lag_lead_global, rank_within_groups, rows_at_rank


def skewed(spark, n=20000):
    # made-up rows: key 7 holds about 90%, values repeat in long runs
    return spark.range(n).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 13).otherwise(F.lit(7)).alias("g"),
        (F.col("id") % 37).cast("double").alias("v"),
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("w"))


def test_ranks_match_native_window(spark):
    df = skewed(spark)
    got = rank_within_groups(df, ["g"], "v")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select("g", "v", F.rank().over(w).alias("rnk"), F.dense_rank().over(w).alias("dense_rnk"))
    a = sorted((r.g, r.v, r.rnk, r.dense_rnk) for r in got.select("g", "v", "rnk", "dense_rnk").collect())
    b = sorted((r.g, r.v, r.rnk, r.dense_rnk) for r in want.collect())
    assert a == b
    per_group = got.groupBy("g").agg(F.min("row_num").alias("lo"), F.max("row_num").alias("hi"),
                                     F.count_distinct("row_num").alias("d"), F.count("*").alias("n")).collect()
    assert all(r.lo == 1 and r.hi == r.n == r.d for r in per_group)
    bad = got.where((F.col("row_num") < F.col("rnk"))).count()
    assert bad == 0


def test_rank_two_matches_native(spark):
    df = skewed(spark)
    got = sorted(tuple(r) for r in rows_at_rank(df, ["g"], "v", 2).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = sorted(tuple(r) for r in df.withColumn("r", F.rank().over(w)).where("r = 2").drop("r").collect())
    assert got == want


def test_global_neighbours_match_native(spark):
    df = skewed(spark)
    order = ["v", "w", "g"]
    got = lag_lead_global(df, order, "w", "prev", "next")
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    want = df.select("*", F.lag("w").over(w).alias("prev"), F.lead("w").over(w).alias("next"))
    key = lambda r: (r.v, r.w is None, r.w or 0, r.g, r.prev is None, r.prev or 0, r.next is None, r.next or 0)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
