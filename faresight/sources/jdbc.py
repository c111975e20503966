"""Relational database sink and source over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch: int = 100_000,
               partitions: int | None = None) -> None:
    """Recreate ``table`` from the frame's schema and insert every row in
    batches of ``batch`` rows per round trip; each task writes its own
    partition over its own connection.  Column types are those that Spark's
    dialect for the database chooses, so text of any length fits."""
    out = df.repartition(partitions) if partitions else df
    (out.write.mode("overwrite").option("batchsize", batch).option("truncate", "false")
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read a table, split into ``partitions`` range queries on a numeric
    column when one is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
