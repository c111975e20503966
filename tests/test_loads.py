import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from faresight.operators import loads
from faresight.plans import loads as load_jobs
from faresight.plans.sql import reference_sql
from faresight.session import scratch_path

from oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", ["load_month", "backfill_months", "run_interval_report"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_jobs_match_reference_sql(spark, name, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(load_jobs, f"{name}_job")
    got = job(spark, data)
    cols, expected = duckdb_rows(data, reference_sql(name))
    assert_same_rows(got.select(*cols).collect(), expected)


def test_load_month_rerun_adds_nothing(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    target = scratch_path(spark, "t")
    first = raw.where(F.col("source_file").endswith("01.parquet"))
    load_jobs.load_month(spark, first, target)
    n1 = spark.read.parquet(target).count()
    assert n1 == first.count()
    load_jobs.load_month(spark, first, target)
    assert spark.read.parquet(target).count() == n1


def test_backfill_rerun_and_overlap_add_nothing(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    target = scratch_path(spark, "b")
    load_jobs.backfill(spark, raw, target, "2024-01", "2024-03")
    n1 = spark.read.parquet(target).count()
    load_jobs.backfill(spark, raw, target, "2024-01", "2024-03")
    assert spark.read.parquet(target).count() == n1
    load_jobs.backfill(spark, raw, target, "2024-02", "2024-04")
    once = scratch_path(spark, "b2")
    load_jobs.backfill(spark, raw, once, "2024-01", "2024-04")
    a = sorted(tuple(r) for r in spark.read.parquet(target).select("unique_row_id", "filename").collect())
    b = sorted(tuple(r) for r in spark.read.parquet(once).select("unique_row_id", "filename").collect())
    assert a == b


def test_interval_rerun_changes_nothing_and_keeps_outside_rows(spark, sf0001):
    g = spark.read.parquet(f"{sf0001}/green_trips.parquet")
    y = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    p = spark.read.parquet(f"{sf0001}/payment_types.parquet")
    stg, rep = scratch_path(spark, "s"), scratch_path(spark, "r")
    load_jobs.run_interval(spark, g, y, p, "2024-02-01 00:00:00", "2024-03-01 00:00:00", stg, rep)
    first = sorted((tuple(r) for r in load_jobs.run_interval(spark, g, y, p, "2024-03-01 00:00:00",
                                                              "2024-04-01 00:00:00", stg, rep).collect()), key=str)
    again = sorted((tuple(r) for r in load_jobs.run_interval(spark, g, y, p, "2024-03-01 00:00:00",
                                                              "2024-04-01 00:00:00", stg, rep).collect()), key=str)
    assert first == again
    months = {r[0].month for r in first}
    assert months == {2, 3}
    staged = spark.read.parquet(stg)
    assert staged.where(F.month("pickup_datetime") == 2).count() > 0


def test_merge_semantics(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k int, v string")
    assert sorted(tuple(r) for r in loads.merge_insert_new(t, b, ["k"]).collect()) == [(3, "c"), (3, "c")]
    with pytest.raises(loads.DuplicateKeyError):
        loads.merge_upsert(t, b, ["k"])
    up = loads.merge_upsert(t, b.dropDuplicates(), ["k"])
    assert sorted(tuple(r) for r in up.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    di = loads.delete_insert(t.unionByName(t), b.limit(1), ["k"])
    assert sorted(tuple(r) for r in di.collect()) == [(1, "a"), (1, "a"), (2, "B")]


def test_high_water_is_strict_and_first_run_takes_all(spark):
    ts = lambda s: dt.datetime.fromisoformat(s)
    target = spark.createDataFrame([(1, ts("2024-01-01 10:00:00"))], "k int, t timestamp_ntz")
    src = spark.createDataFrame([(1, ts("2024-01-01 10:00:00")), (2, ts("2024-01-01 10:00:00")),
                                 (3, ts("2024-01-01 11:00:00"))], "k int, t timestamp_ntz")
    out = loads.incremental_high_water(target, src, "t", ["k"])
    assert sorted(r["k"] for r in out.collect()) == [1, 3]
    empty = target.limit(0)
    assert loads.incremental_high_water(empty, src, "t", ["k"]).count() == 3


def test_replace_interval_with_empty_batch_empties_window(spark):
    ts = lambda s: dt.datetime.fromisoformat(s)
    target = spark.createDataFrame([(1, ts("2024-01-01 10:00:00")), (2, ts("2024-01-02 10:00:00"))],
                                   "k int, t timestamp_ntz")
    out = loads.replace_time_interval(target, target.limit(0), "t", "2024-01-02 00:00:00", "2024-01-03 00:00:00")
    assert [r["k"] for r in out.collect()] == [1]


def test_scd2_versions(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "id int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "z"), (3, None), (4, "n")], "id int, v string")
    h = loads.scd2_by_column(None, a, ["id"], ["v"], "2024-01-01")
    h = loads.scd2_by_column(h, b, ["id"], ["v"], "2024-07-01")
    rows = sorted((r["id"], r["v"], str(r["valid_from"]), str(r["valid_to"]), r["is_current"]) for r in h.collect())
    assert rows == [(1, "x", "2024-01-01", "None", True), (2, "y", "2024-01-01", "2024-07-01", False),
                    (2, "z", "2024-07-01", "None", True), (3, None, "2024-01-01", "None", True),
                    (4, "n", "2024-07-01", "None", True)]


def test_partitioned_clustered_table_prunes(spark, sf001):
    df = load_jobs.partition_trips_by_day_job(spark, sf001)
    assert df.count() == spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()
    path = df.inputFiles()[0].split("/pickup_date=")[0]
    ranged = load_jobs.read_time_range(spark, path, "tpep_pickup_datetime", "2024-03-01 00:00:00",
                                       "2024-03-03 00:00:00")
    assert {r["pickup_date"].isoformat() for r in ranged.select("pickup_date").distinct().collect()} <= {
        "2024-03-01", "2024-03-02"}
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ranged.explain("formatted")
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "2024-03-01" in plan


def test_feeds_stored_by_period(spark, sf0001, tmp_path):
    got = load_jobs.partition_feeds_by_period_job(spark, sf0001).toPandas()
    want = []
    for feed, ts, unit in [("trip_messages", "published_at", "h"), ("fhv_trips", "pickup_datetime", "M"),
                           ("green_trips", "lpep_pickup_datetime", "Y")]:
        times = pd.read_parquet(f"{sf0001}/{feed}.parquet")[ts]
        starts = times.dt.floor("h") if unit == "h" else times.dt.to_period(unit).dt.start_time
        want += [(feed, start, len(g), g.min(), g.max()) for start, g in times.groupby(starts)]
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want)

    green = spark.read.parquet(f"{sf0001}/green_trips.parquet")
    stored = load_jobs.write_by_period(green, str(tmp_path / "by_month"), "lpep_pickup_datetime", "month")
    window = ("2024-03-05 00:00:00", "2024-05-01 00:00:00")
    ranged = load_jobs.read_periods(stored, "lpep_pickup_datetime", "month", *window)
    times = pd.read_parquet(f"{sf0001}/green_trips.parquet")["lpep_pickup_datetime"]
    assert ranged.count() == ((times >= window[0]) & (times < window[1])).sum() > 0
    assert "PartitionFilters: [isnotnull(period" in ranged._jdf.queryExecution().toString()


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert not loads.table_exists(spark, str(tmp_path / "none"))
    (tmp_path / "empty").mkdir()
    assert not loads.table_exists(spark, str(tmp_path / "empty"))
    spark.range(3).write.parquet(str(tmp_path / "table"))
    assert loads.table_exists(spark, str(tmp_path / "table"))
    with pytest.raises(Exception):
        loads.table_exists(spark, "nowhere://host/table")


def test_interval_from_noon_to_noon_keeps_the_rows_around_it(spark, sf0001):
    """Trips made up for the test, on both sides of both ends of the window."""
    times = ["2024-03-01 09:00:00", "2024-03-01 13:00:00", "2024-03-02 10:00:00", "2024-03-02 15:00:00"]
    g, y, p = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("green_trips", "yellow_trips", "payment_types"))
    trip = y.where("VendorID is not null").limit(1).drop("tpep_pickup_datetime")
    trips = trip.crossJoin(spark.createDataFrame([(t,) for t in times], "t string")
                           .select(F.col("t").cast("timestamp_ntz").alias("tpep_pickup_datetime"))).select(*y.columns)
    stg, rep = scratch_path(spark, "noon_stage"), scratch_path(spark, "noon_report")
    load_jobs.run_interval(spark, g.limit(0), trips, p, "2024-03-01 00:00:00", "2024-03-03 00:00:00", stg, rep)
    for batch in (trips, trips.where("tpep_pickup_datetime < '2024-03-02'")):
        out = load_jobs.run_interval(spark, g.limit(0), batch, p, "2024-03-01 12:00:00", "2024-03-02 12:00:00", stg, rep)
        left = sorted(r[0] for r in spark.read.parquet(stg).select(F.col("pickup_datetime").cast("string")).collect())
        assert left == [t for t in times if batch is trips or t != times[2]]
        assert {str(r.trip_date): r.trip_count for r in out.collect()} == {"2024-03-01": 2, "2024-03-02": len(left) - 2}


def test_later_rows_join_a_stored_table_without_a_rewrite(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    path = scratch_path(spark, "high_water")
    spark.createDataFrame([("a", day(1)), ("b", day(3))], "id string, at timestamp_ntz").write.parquet(path)
    files = set(spark.read.parquet(path).inputFiles())
    source = spark.createDataFrame([("late", day(2), 1), ("same", day(3), 1), ("c", day(4), 1)], "id string, at timestamp_ntz, n int")
    for _ in range(2):
        out = loads.load_above_high_water(spark, source, path, "at", ["id"])
        assert sorted(map(tuple, out.collect())) == [("a", day(1), None), ("b", day(3), None), ("c", day(4), 1)]
        assert files < set(out.inputFiles())
    newer = spark.createDataFrame([("a", day(5), 2)], "id string, at timestamp_ntz, n int")
    out = loads.load_above_high_water(spark, newer, path, "at", ["id"])
    assert sorted(map(tuple, out.collect())) == [("a", day(5), 2), ("b", day(3), None), ("c", day(4), 1)]
