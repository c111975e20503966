"""Laws of the load and enrichment operators on generated tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faresight.operators import loads
from faresight.plans.trips import enrich_zones
from faresight.sources.nested import normalize_nested

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.integers(min_value=0, max_value=6)
rows = st.lists(st.tuples(keys, st.integers(min_value=-3, max_value=3)), max_size=12)


def _df(spark, data):
    return spark.createDataFrame(data, "k int, v int")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(target=rows, batch=rows)
def test_insert_new_is_idempotent(spark, target, batch):
    t, b = _df(spark, target), _df(spark, batch)
    once = t.unionByName(loads.merge_insert_new(t, b, ["k"]))
    twice = once.unionByName(loads.merge_insert_new(once, b, ["k"]))
    assert _rows(once) == _rows(twice)


@SETTINGS
@given(target=rows, batch=rows)
def test_upsert_and_delete_insert_are_idempotent(spark, target, batch):
    t = _df(spark, target)
    b = _df(spark, batch).dropDuplicates(["k"])
    once = loads.merge_upsert(t, b, ["k"])
    assert _rows(once) == _rows(loads.merge_upsert(once, b, ["k"]))
    di = loads.delete_insert(t, _df(spark, batch), ["k"])
    assert _rows(di) == _rows(loads.delete_insert(di, _df(spark, batch), ["k"]))


times = st.lists(st.tuples(st.integers(min_value=0, max_value=9), st.integers(min_value=0, max_value=5)), max_size=15)


@SETTINGS
@given(data=times, split=st.integers(min_value=1, max_value=9))
def test_interval_runs_equal_one_full_run(spark, data, split):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(days=d), v) for d, v in data], "t timestamp_ntz, v int")
    start, mid, end = base, base + dt.timedelta(days=split), base + dt.timedelta(days=10)
    empty = df.limit(0)

    def window(s, e):
        return df.where((F.col("t") >= F.lit(s)) & (F.col("t") < F.lit(e)))

    stepwise = loads.replace_time_interval(empty, window(start, mid), "t", start, mid)
    stepwise = loads.replace_time_interval(stepwise, window(mid, end), "t", mid, end)
    full = loads.replace_time_interval(empty, window(start, end), "t", start, end)
    rerun = loads.replace_time_interval(full, window(mid, end), "t", mid, end)
    assert _rows(stepwise) == _rows(full) == _rows(rerun)


@SETTINGS
@given(locs=st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=8)), max_size=15))
def test_left_enrichment_keeps_every_trip(spark, locs):
    trips = spark.createDataFrame([(i, l, l) for i, l in enumerate(locs)],
                                  "id int, pickup_location_id int, dropoff_location_id int")
    zones = spark.createDataFrame([(i, f"B{i}", f"Z{i}") for i in range(1, 5)], "LocationID bigint, Borough string, Zone string")
    out = enrich_zones(trips, zones)
    assert out.count() == len(locs)


@SETTINGS
@given(snaps=st.lists(st.dictionaries(st.integers(min_value=0, max_value=5), st.sampled_from(["a", "b", None]),
                                      max_size=6), min_size=1, max_size=4))
def test_scd2_versions_never_overlap(spark, snaps):
    history = None
    for i, snap in enumerate(snaps):
        df = spark.createDataFrame(list(snap.items()), "id int, v string")
        history = loads.scd2_by_column(history, df, ["id"], ["v"], dt.date(2024, 1, 1) + dt.timedelta(days=30 * i))
    versions = {}
    for r in history.collect():
        versions.setdefault(r["id"], []).append((r["valid_from"], r["valid_to"], r["is_current"]))
    for vs in versions.values():
        vs.sort(key=lambda x: x[0])
        assert sum(1 for v in vs if v[2]) <= 1
        for a, b in zip(vs, vs[1:]):
            assert a[1] is not None and a[1] <= b[0]


@SETTINGS
@given(lists=st.lists(st.one_of(st.none(), st.lists(st.text(max_size=3), max_size=4)), min_size=1, max_size=6))
def test_children_rebuild_the_lists(spark, lists):
    df = spark.createDataFrame([(i, {"name": f"r{i}", "tags": l}) for i, l in enumerate(lists)],
                               "rid string, rec struct<name: string, tags: array<string>>")
    df = df.withColumn("rid", F.col("rid").cast("string"))
    tables = normalize_nested(df, "recs", "rec", [], "rid")
    child = tables["recs__tags"].collect()
    rebuilt = {}
    for r in child:
        rebuilt.setdefault(r["_parent_id"], []).append((r["list_idx"], r["value"]))
    for i, l in enumerate(lists):
        got = [v for _, v in sorted(rebuilt.get(str(i), []))]
        assert got == (l or [])
