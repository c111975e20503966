"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table; selecting ``columns`` prunes the Parquet read schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None) -> DataFrame:
    """Parquet scan over paths or globs, optionally with a column subset."""
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores.

    A small file of few large row groups is read by few tasks, leaving cores
    idle during CPU-heavy per-row work (tokenising, regular expressions).
    Only then are the rows redistributed, to ``factor`` times the default
    parallelism; a wide scan is returned unchanged, so large inputs pay no
    extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * factor)
    return df
