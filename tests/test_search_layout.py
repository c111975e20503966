from collections import Counter, defaultdict

from pyspark.sql import functions as F

from faresight.plans.search_layout import _range_number, cluster_trips_for_search_job, curve_place, search_cost, write_clustered
from faresight.session import scratch_path


def test_both_searches_skip_most_files(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    got = cluster_trips_for_search_job(spark, sf001).collect()
    days = Counter(str(r[0]) for r in trips.select(F.to_date("tpep_pickup_datetime")).collect())
    places = Counter(str(r[0]) for r in trips.select("PULocationID").collect())
    for name, want in (("date", days), ("location", places)):
        rows = [r for r in got if r.search_by == name]
        assert {str(r.search_value): r.matching_rows for r in rows} == want and len(rows) == len(want)
        assert all(1 <= r.files_read <= r.total_files for r in rows)
        assert sum(r.files_read for r in rows) / len(rows) <= rows[0].total_files / 4


def test_search_cost_counts_the_files_that_may_match(spark):
    rows = [(i * 7 % 31 if i % 9 else None, i % 13 - 6, "x") for i in range(500)] + [(3, 3, None)] * 5
    table = spark.createDataFrame(rows, "a int, b long, file string")
    by = {"a": F.col("a"), "b": F.col("b")}
    stored = write_clustered(table, scratch_path(spark, "layout"), by)
    assert Counter(map(tuple, stored.collect())) == Counter(rows)
    files = defaultdict(list)
    for r in stored.select("a", "b", F.col("_metadata.file_path").alias("path")).collect():
        files[r.path].append(r)
    for r in search_cost(stored, by).collect():
        held = [[x[r.search_by] for x in f] for f in files.values()]
        known = [[v for v in f if v is not None] for f in held]
        want = sum(None in f for f in held) if r.value is None else sum(bool(f) and min(f) <= r.value <= max(f) for f in known)
        assert (r.files_read, r.total_files, r.matching_rows) == (want, len(files), sum(f.count(r.value) for f in held))


def test_curve_takes_bits_in_turn(spark):
    places = spark.range(16).select(curve_place([F.col("id") % 4, F.floor(F.col("id") / 4)], 2)).collect()
    assert [r[0] for r in places] == [0, 2, 8, 10, 1, 3, 9, 11, 4, 6, 12, 14, 5, 7, 13, 15]


def test_empty_table_has_no_searches(spark):
    table = spark.createDataFrame([], "a int")
    assert search_cost(write_clustered(table, scratch_path(spark, "layout"), {"a": F.col("a")}), {"a": F.col("a")}).collect() == []


def test_range_numbers_count_the_bounds_below_without_trying_all(spark):
    numbers = spark.range(9).select("id", _range_number(F.when(F.col("id") > 0, F.col("id")), [1, 1, 3, 7]).alias("n"))
    assert [r.n for r in numbers.orderBy("id").collect()] == [0, 0, 2, 2, 3, 3, 3, 3, 4]
    assert "lambda" not in numbers._jdf.queryExecution().toString()
