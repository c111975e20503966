"""Models and retrieval over text and vector tables: a document-quality
classifier, k-means clusters of embeddings, and passage retrieval."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.ml.clusters import packed, placed, stable_centers
from faresight.ml.common import split_flag
from faresight.session import keep
from faresight.sources.tables import read_table, spread


def term_counts(text_col: str = "text", num_features: int = 1 << 14) -> list:
    """Tokens (lower-case words) and hashed term counts."""
    return [RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern="\\W+", minTokenLength=1),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)]


def classify_documents(docs: DataFrame, labels: DataFrame, label: str = "quality") -> tuple[DataFrame, DataFrame]:
    """Train a logistic regression of ``label`` on IDF-weighted term counts
    of labelled documents in the train split (by doc id hash) and score
    every document.  Texts are tokenised once; the sparse counts are kept
    for the IDF fit, the training and the scoring.  Returns the scores
    (doc_id, probability, prediction) and the held-out labelled rows with
    their probability."""
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).join(
        labels.select("doc_id", F.col(label).cast("double").alias("label")), "doc_id", "left")
    rows = rows.withColumn("split", split_flag(["doc_id"]))
    counts = Pipeline(stages=term_counts()).fit(rows).transform(rows).drop("text", "_tokens").persist()
    train = counts.where(F.col("label").isNotNull() & (F.col("split") == "train"))
    idf = IDF(inputCol="_tf", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30)
    model = Pipeline(stages=[idf, lr]).fit(train)
    scored = model.transform(counts).withColumn("probability", vector_to_array("probability")[1])
    out = scored.select("doc_id", "probability",
                        (F.col("probability") >= 0.5).cast("int").alias("prediction"), "label", "split")
    held_out = out.where(F.col("label").isNotNull() & (F.col("split") == "eval"))
    return out.select("doc_id", "probability", "prediction"), held_out


def classify_document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability and prediction for every document, from a classifier trained on the labelled ones."""
    scores, _ = classify_documents(spread(read_table(spark, data_dir, "documents", ["doc_id", "text"])),
                                   read_table(spark, data_dir, "labels"))
    return scores


def cluster_vectors(df: DataFrame, k: int = 8, id_col: str = "vec_id", vec_col: str = "embedding",
                    max_rounds: int = 1_000, seed: int = 11) -> DataFrame:
    """k-means: MLlib's k-means|| start and iterations, then Lloyd rounds
    on exact means until no vector changes cluster, so every vector sits in
    the cluster of its nearest mean.  Rows whose vector is null, holds a
    null or NaN, or differs in length from the common one get a null
    cluster."""
    rows = df.select(F.col(id_col).alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))
    # vectors with a null, a null element or another length cannot be placed
    dim = (rows.where(F.col("vec").isNotNull()).groupBy(F.size("vec").alias("d")).count()
           .orderBy(F.col("count").desc(), F.col("d").asc()).first())
    if dim is None:
        return df.select(id_col, F.lit(None).cast("int").alias("cluster"))
    complete = (F.col("vec").isNotNull() & (F.size("vec") == dim["d"])
                & F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x)))
    usable = spread(rows.where(complete))
    vectors = keep(packed(usable), "vectors")
    distinct = vectors.select(F.xxhash64("vec")).distinct().limit(k).count()
    if not distinct:
        return df.select(id_col, F.lit(None).cast("int").alias("cluster"))
    km = KMeans(k=min(k, distinct), seed=seed, featuresCol="features", maxIter=50, tol=1e-9)
    model = km.fit(usable.select(array_to_vector("vec").alias("features")))
    centers = stable_centers(vectors, np.array(model.clusterCenters(), dtype=float), min(k, distinct), max_rounds)
    found = placed(vectors, centers).select("id", "cluster")
    unplaced = rows.where(~complete | F.col("vec").isNull()).select("id", F.lit(None).cast("int").alias("cluster"))
    return found.unionByName(unplaced).withColumnRenamed("id", id_col)


def cluster_embeddings_job(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """A k-means cluster (k = 8) for every embedding vector."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), k)
