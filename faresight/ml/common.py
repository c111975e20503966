"""Shared helpers: deterministic splits, regression metrics, model paths."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import checkpoint_root


def split_flag(cols: list[str], eval_tenths: int = 2) -> Column:
    """``'eval'`` for about ``eval_tenths``/10 of rows, else ``'train'``,
    from a hash of the row's values: disjoint, covering, and the same on
    every run and retry."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(10))
    return F.when(h < eval_tenths, F.lit("eval")).otherwise(F.lit("train"))


def spread_rows(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` in partitions of about ``rows`` rows at most, for learners that hold
    partitions in memory: a well compressed file makes a partition many times its size."""
    parts = -(-df.count() // rows)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else df


def regression_metrics(pred: DataFrame, label: str, prediction: str = "prediction", by: str = "split") -> DataFrame:
    """Rows, MAE, MSE, R² and explained variance per group, in one
    aggregate."""
    err = F.col(label) - F.col(prediction)
    out = pred.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.var_pop(F.col(label)).alias("_var_label"),
        F.var_pop(err).alias("_var_err"))
    return out.select(by, "rows", "mean_absolute_error", "mean_squared_error",
                      (1 - F.col("mean_squared_error") / F.col("_var_label")).alias("r2"),
                      (1 - F.col("_var_err") / F.col("_var_label")).alias("explained_variance"))


def model_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a model trained on ``data_dir`` is stored: below the shared
    work folder, stable for the same data folder."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    tag = hashlib.md5(data_dir.encode()).hexdigest()[:10]
    return f"{root}/faresight/models/{name}-{tag}"
