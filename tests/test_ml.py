"""Model jobs against the laws their results must obey."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faresight.ml import clusters, common, retrieval, text, trips


def test_tip_model_beats_mean_and_predicts(spark, sf001):
    metrics = {r["split"]: r for r in trips.train_tip_model_job(spark, sf001).collect()}
    assert set(metrics) == {"train", "eval"} and metrics["eval"]["r2"] > 0
    pred = trips.predict_tip_job(spark, sf001)
    assert pred.count() == spark.read.parquet(f"{sf001}/yellow_trips.parquet").count()
    known = pred.where(F.col("predicted_tip_amount").isNotNull() & F.col("tip_amount").isNotNull())
    mean = known.agg(F.avg("tip_amount")).first()[0]
    mae = known.agg(F.avg(F.abs(F.col("tip_amount") - F.col("predicted_tip_amount")))).first()[0]
    base = known.agg(F.avg(F.abs(F.col("tip_amount") - F.lit(mean)))).first()[0]
    assert mae < base


def test_quality_classifier_auc(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores, held = text.classify_documents(docs, labels)
    assert scores.count() == docs.count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held)
    assert auc > 0.5


def test_kmeans_fixed_point(spark, sf001):
    out = text.cluster_embeddings_job(spark, sf001).toPandas()
    emb = pd.read_parquet(f"{sf001}/embeddings.parquet")
    m = emb.merge(out, on="vec_id")
    assert len(m) == len(emb) and set(m["cluster"]) == set(range(8))
    X = np.stack(m["embedding"].to_numpy()).astype(np.float64)
    centers = np.stack([X[m["cluster"] == c].mean(axis=0) for c in range(8)])
    d = ((X[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(X)), m["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_forecast_laws(spark, sf001):
    out = trips.forecast_daily_trips_job(spark, sf001).toPandas()
    y = pd.read_parquet(f"{sf001}/yellow_trips.parquet")
    d = y["tpep_pickup_datetime"].dt.date
    daily = d[(d >= pd.Timestamp("2024-01-01").date()) & (d <= pd.Timestamp("2024-12-31").date())].value_counts()
    last28 = daily.sort_index().iloc[-28:].mean()
    assert len(out) == 14 and str(out["forecast_date"].min()) == "2025-01-01"
    assert (out["lower"] <= out["forecast"]).all() and (out["forecast"] <= out["upper"]).all()
    assert ((out["forecast"] >= 0.5 * last28) & (out["forecast"] <= 2 * last28)).all()


def test_boosted_trees_beat_mean(spark, sf001):
    rows = {r["split"]: r for r in trips.duration_boosted_trees_job(spark, sf001, max_iter=10).collect()}
    assert rows["eval"]["model_rmse"] < rows["eval"]["baseline_rmse"]


def test_retrieval_finds_verbatim_passages(spark, sf001):
    out = retrieval.retrieve_benchmark_passages_job(spark, sf001).toPandas()
    bench = pd.read_parquet(f"{sf001}/benchmark.parquet")
    docs = pd.read_parquet(f"{sf001}/documents.parquet")
    norm = lambda s: re.sub(r"\s+", " ", s or "").strip()
    dtexts = {r.doc_id: norm(r.text) for r in docs.itertuples()}
    hits = total = 0
    for item in bench.itertuples():
        holders = {i for i, t in dtexts.items() if norm(item.text) in t}
        got = out[out["item_id"] == item.item_id].sort_values("rank")
        assert list(got["rank"]) == [1, 2, 3, 4, 5] and got["doc_id"].is_unique
        assert all(np.diff(got["score"].to_numpy()) <= 0)
        if holders:
            total += 1
            hits += bool(holders & set(got["doc_id"]))
    assert total > 0 and hits >= 0.9 * total


def test_index_pages(spark, sf001):
    out = retrieval.index_pages_job(spark, sf001)
    rows = out.limit(50).collect()
    assert rows and all(len(r["embedding"]) == 512 for r in rows)
    assert all("<" not in r["text"] or ">" not in r["text"] for r in rows)


def test_zone_demand_beats_the_mean_hour(spark, sf001):
    out = trips.forecast_zone_demand_job(spark, sf001).toPandas()
    y = pd.read_parquet(f"{sf001}/yellow_trips.parquet")[["tpep_pickup_datetime", "PULocationID"]]
    t = y["tpep_pickup_datetime"]
    history, week = y[(t >= "2024-01-01") & (t < "2024-12-25")], y[(t >= "2024-12-25") & (t < "2025-01-01")]
    assert set(out["PULocationID"]) == set(history["PULocationID"].dropna()) and (out["forecast"] >= 0).all()
    assert len(out) == 168 * history["PULocationID"].nunique() and not out.duplicated(["PULocationID", "forecast_hour"]).any()
    actual = week.groupby(["PULocationID", week["tpep_pickup_datetime"].dt.floor("h")]).size()
    own = out[out["actual"] > 0].set_index(["PULocationID", "forecast_hour"])["actual"]
    assert own.to_dict() == {k: n for k, n in actual.items() if k[0] in set(history["PULocationID"])}
    hours = out.groupby("forecast_hour")[["forecast", "actual"]].sum()
    mean = len(history) / (359 * 24)
    assert ((hours["forecast"] - hours["actual"]) ** 2).sum() < ((mean - hours["actual"]) ** 2).sum()


def test_payment_type_beats_the_most_frequent(spark, sf001, tmp_path):
    out = trips.classify_payment_type_job(spark, sf001).toPandas()
    y = pd.read_parquet(f"{sf001}/yellow_trips.parquet")
    assert len(out) == len(y) and out["probability"].between(0, 1).all()
    held = out[out["held_out"]]
    assert 0.15 < len(held) / (y["payment_type"] > 0).sum() < 0.25 and (held["payment_type"] > 0).all()
    assert (held["predicted_payment_type"] == held["payment_type"]).mean() > held["payment_type"].value_counts(normalize=True).max()

    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    payments = spark.read.parquet(f"{sf001}/payment_types.parquet")
    for codes, only in (("payment_type = 2", 2), ("payment_type = 0", None)):
        few = trips.classify_payment_type(yellow.where(codes), payments, str(tmp_path / "model"))
        assert [r[0] for r in few.select("predicted_payment_type").distinct().collect()] == [only]


def test_daily_forecast_is_bounded_on_uneven_weeks(spark):
    """Made-up counts with very busy Sundays and almost empty Mondays."""
    from faresight.ml.trips import forecast_daily
    days = spark.sql("select explode(sequence(date'2024-09-01', date'2024-12-31')) as day")
    history = days.withColumn("trips", F.expr("case dayofweek(day) when 1 then 700 when 2 then 1 else 12 end"))
    mean = history.orderBy(F.desc("day")).limit(28).agg(F.avg("trips")).first()[0]
    for r in forecast_daily(history).collect():
        assert mean / 2 <= r.forecast <= 2 * mean and r.lower <= r.forecast <= r.upper


@pytest.mark.parametrize("border", [65_536, 200])
def test_clusters_are_stable_after_few_passes(spark, monkeypatch, border):
    monkeypatch.setattr(clusters, "BORDER", border)
    monkeypatch.setattr(clusters, "START", border)
    x = np.random.default_rng(5).normal(size=(3_000, 12))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup(f"clusters-{border}", "clusters")
    found = text.cluster_vectors(df).toPandas().sort_values("vec_id")["cluster"].to_numpy()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"clusters-{border}")
    means = np.stack([x[found == c].mean(axis=0) for c in range(8)])
    apart = np.linalg.norm(x[:, None] - means, axis=2)
    assert (apart[np.arange(len(x)), found] <= apart.min(axis=1) * (1 + 1e-6)).all()
    assert border == 200 or len(jobs) < 90


def test_rows_are_spread_for_learners(spark):
    rows = spark.range(0, 100, 1, 1)
    assert common.spread_rows(rows, 9).rdd.getNumPartitions() == 12
    assert common.spread_rows(rows, 100).rdd.getNumPartitions() == 1
