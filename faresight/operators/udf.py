"""User functions: scalar Python functions over Arrow batches, per-partition
scoring, keyed reduction, and reusable SQL functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def apply_scalar_udf(df: DataFrame, fn: Callable, return_type: str, cols: list[str], name: str) -> DataFrame:
    """Add ``name`` = ``fn`` applied to ``cols``, row by row, but shipped in
    Arrow batches (``pandas_udf``): the Python function sees plain values."""
    @F.pandas_udf(return_type)
    def wrapped(*series: pd.Series) -> pd.Series:
        return pd.Series([fn(*vals) for vals in zip(*series)], dtype="object")

    return df.withColumn(name, wrapped(*[F.col(c) for c in cols]))


def score_in_batches(df: DataFrame, load_model: Callable[[], Callable[[pd.DataFrame], pd.Series]],
                     schema: str, output: str = "predicted_duration") -> DataFrame:
    """Score each partition as pandas frames; ``load_model`` runs once per
    task and returns a function from a frame to predictions, which are added
    as ``output``.  ``schema`` is the output schema (input columns plus
    ``output``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for pdf in batches:
            yield pdf.assign(**{output: model(pdf)})

    return df.mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, keys: list[Column | str], measures: dict[str, Column],
                  where: Column | None = None) -> DataFrame:
    """Filter, key and reduce: the DataFrame form of a pair-RDD
    ``reduceByKey`` (partial sums inside each task, then a shuffle)."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(*[expr.alias(n) for n, expr in measures.items()])


# Reusable SQL functions: name, parameters, return type and body.
SQL_FUNCTIONS = [
    ("trip_duration_minutes", "pickup TIMESTAMP_NTZ, dropoff TIMESTAMP_NTZ", "BIGINT",
     "CAST(floor((unix_seconds(CAST(date_trunc('MINUTE', dropoff) AS TIMESTAMP)) - "
     "unix_seconds(CAST(date_trunc('MINUTE', pickup) AS TIMESTAMP))) / 60) AS BIGINT)"),
    ("vendor_name", "vendor_id INT", "STRING",
     "CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' "
     "WHEN 4 THEN 'Unknown/Other' END"),
    ("payment_type_name", "payment_type INT", "STRING",
     "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
     "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"),
    ("base_id", "base_num STRING", "STRING",
     "CASE WHEN try_cast(substring(trim(base_num), 2) AS BIGINT) IS NOT NULL THEN concat("
     "CASE WHEN try_cast(substring(trim(base_num), 2) AS BIGINT) % 7 = 0 THEN 's/' "
     "WHEN try_cast(substring(trim(base_num), 2) AS BIGINT) % 3 = 0 THEN 'a/' ELSE 'e/' END, "
     "format_string('%03x', try_cast(substring(trim(base_num), 2) AS BIGINT))) END"),
]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the reusable expressions as temporary SQL functions (inlined
    by the optimizer like macros)."""
    for name, params, returns, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return [f[0] for f in SQL_FUNCTIONS]


def sql_query(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL (CTEs and named parameters such as ``:start`` allowed) over
    frames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
