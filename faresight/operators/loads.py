"""Table loads: full refresh, append, keyed merges, interval replacement,
schema evolution and type-2 history.

The merge functions are pure: they take the current table and a batch and
return the rows to append or the new table.  The ``*_table`` functions apply
them to Parquet folders.  A Parquet folder cannot be overwritten while it is
read, so a rewrite first stages the new rows below the shared work folder and
then overwrites only the affected partitions from there (dynamic partition
overwrite).  Writers are single: a table is not safe under concurrent loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.operators.joins import filter_above_max
from faresight.session import scratch_path


class DuplicateKeyError(ValueError):
    """A batch holds the same merge key more than once."""


# ------------------------------------------------------------ pure merges

def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target plus batch, duplicates kept."""
    return target.unionByName(batch)


def cast_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Batch in the target's column order and types (for truncate-insert)."""
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def merge_insert_new(target: DataFrame, batch: DataFrame, key: list[str], dedup_batch: bool = False) -> DataFrame:
    """Batch rows whose key is not in the target (the rows to append).

    Copies inside one batch all go in unless ``dedup_batch``; a rerun of the
    same batch then adds nothing.
    """
    if dedup_batch:
        batch = batch.dropDuplicates(key)
    return batch.join(target.select(*key).distinct(), on=key, how="left_anti")


def first_occurrence(batch: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` is the smallest among rows with their key:
    what loading the batch's parts one by one in ``order_col`` order under
    ``merge_insert_new`` would keep.  The minimum per key is a partial
    aggregate, and rows are matched back with a join, so a key held by many
    rows is never gathered in one task."""
    firsts = batch.groupBy(*key).agg(F.min(order_col).alias("_first"))
    return (batch.join(firsts, on=key, how="inner").where(F.col(order_col) == F.col("_first")).drop("_first"))


def check_unique_key(batch: DataFrame, key: list[str]) -> None:
    dup = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {key}")


def merge_upsert(target: DataFrame, batch: DataFrame, key: list[str], check: bool = True) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row.  A
    batch with a repeated key is an error (checked before anything changes)."""
    if check:
        check_unique_key(batch, key)
    kept = target.join(batch.select(*key), on=key, how="left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Every target row whose (non-unique) key occurs in the batch is
    replaced by the batch rows."""
    keys = batch.select(*key).distinct()
    return target.join(keys, on=key, how="left_anti").unionByName(batch)


def incremental_high_water(target: DataFrame, source: DataFrame, ts: str, key: list[str]) -> DataFrame:
    """The new target after merging the source rows strictly later than the
    target's latest ``ts``; an empty target takes everything.  Late or
    equal-time rows are skipped by design."""
    new = filter_above_max(source, target, ts)
    return merge_upsert(append_new_columns(target, new.limit(0)), new, key, check=False)


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target plus batch; columns only the batch has come after the target's
    and are null in old rows."""
    out = target.unionByName(batch, allowMissingColumns=True)
    order = target.columns + [c for c in batch.columns if c not in target.columns]
    return out.select(*order)


def replace_time_interval(target: DataFrame, batch: DataFrame, ts: str, start, end) -> DataFrame:
    """Target rows outside ``[start, end)`` (or with a null time) plus the
    batch: the window's rows are replaced, an empty batch empties it."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    outside = F.col(ts).isNull() | (F.col(ts) < s) | (F.col(ts) >= e)
    return target.where(outside).unionByName(batch)


def scd2_by_column(history: DataFrame | None, snapshot: DataFrame, key: list[str], tracked: list[str],
                   as_of) -> DataFrame:
    """Type-2 history after a new snapshot.

    Versions carry ``valid_from``, ``valid_to`` (null while open) and
    ``is_current``.  A key whose tracked values differ (nulls equal) or that
    is missing from the snapshot gets its open version closed at ``as_of``;
    changed and new keys get a version from ``as_of``.  Closed versions are
    kept unchanged.
    """
    as_of_col = F.lit(as_of).cast("date")
    snap = snapshot.select(*key, *tracked)
    if history is None:
        return snap.withColumns({"valid_from": as_of_col, "valid_to": F.lit(None).cast("date"),
                                 "is_current": F.lit(True)})
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    cur = current.select(*[F.col(c).alias(f"_h_{c}") for c in current.columns])
    joined = cur.join(snap, on=[cur[f"_h_{k}"] == snap[k] for k in key], how="full_outer")
    in_hist = F.col(f"_h_{key[0]}").isNotNull()
    in_snap = F.col(key[0]).isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(f"_h_{c}").eqNullSafe(F.col(c)) for c in tracked])
    keep_open = joined.where(in_hist & in_snap & same).select(
        *[F.col(f"_h_{c}").alias(c) for c in current.columns])
    to_close = joined.where(in_hist & ~(in_snap & same)).select(
        *[F.col(f"_h_{c}").alias(c) for c in current.columns]).withColumns(
        {"valid_to": as_of_col, "is_current": F.lit(False)})
    opened = joined.where(in_snap & ~(in_hist & same)).select(*key, *tracked).withColumns(
        {"valid_from": as_of_col, "valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)})
    cols = history.columns
    return reduce(lambda a, b: a.unionByName(b), [closed.select(*cols), keep_open.select(*cols),
                                                   to_close.select(*cols), opened.select(*cols)])


# ------------------------------------------------------------ Parquet tables

def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table; any other fault in reading it is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def create_if_absent(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty table (schema only) unless one exists at ``path``."""
    if table_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows grouped by the partition columns before a partitioned write, so
    each task writes a few partitions instead of every task writing a file
    into every partition.  The ``rebalance`` hint lets adaptive execution
    split a busy partition value over several tasks and merge small ones."""
    return df.hint("rebalance", *partition_by)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh: the table becomes the query's rows."""
    if partition_by:
        df = clustered_for_write(df, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        df = clustered_for_write(df, partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str],
                         emptied: list[dict] | None = None) -> None:
    """Replace the partitions of ``path`` that ``df`` covers.

    ``df`` may read ``path``: it is staged first, then written from the
    staged copy with dynamic partition overwrite, so partitions ``df`` does
    not cover stay untouched.  ``emptied`` lists partitions (column to value)
    that must end up empty; each is overwritten by an empty write of the
    table's schema.
    """
    stage = scratch_path(spark, "stage")
    df.write.mode("overwrite").parquet(stage)
    write_partitions(clustered_for_write(spark.read.parquet(stage), partition_by), path, partition_by, emptied)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], emptied: list[dict] | None = None) -> None:
    """:func:`overwrite_partitions` for rows that do not come from ``path``: they are
    written once, in the order and spread they have."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    for part in emptied or []:
        sub = "/".join(f"{k}={v}" for k, v in part.items())
        df.sparkSession.createDataFrame([], StructType(data_cols)).write.mode("overwrite").parquet(f"{path}/{sub}")


def rewrite_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a table with rows computed from it (staged first)."""
    stage = scratch_path(spark, "stage")
    df.write.mode("overwrite").parquet(stage)
    replace_table(spark.read.parquet(stage), path, partition_by)
    return spark.read.parquet(path)


def rows_with_period(df: DataFrame, ts: str, name: str = "pickup_date") -> DataFrame:
    return df.withColumn(name, F.to_date(F.col(ts)))


def dates_in(df: DataFrame, col: str) -> list:
    """The distinct values of a date column (a short list: one per day)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def replace_partitions_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str) -> None:
    """Delete-insert on a partition key: every partition the batch touches
    holds exactly the batch's rows afterwards; no other partition is
    rewritten."""
    (clustered_for_write(batch, [key]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def append_with_new_columns(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append a batch that may bring new columns; reading with schema merging
    gives old rows null in them, columns ordered target first."""
    old_cols = spark.read.parquet(path).columns
    batch.write.mode("append").parquet(path)
    merged = spark.read.option("mergeSchema", True).parquet(path)
    return merged.select(*old_cols, *[c for c in merged.columns if c not in old_cols])


def load_above_high_water(spark: SparkSession, source: DataFrame, path: str, ts: str, key: list[str]) -> DataFrame:
    """Apply :func:`incremental_high_water` to the table at ``path``.

    Later rows are appended and stored ones stay as they are; only when a later row
    has the key of a stored one is the table rewritten."""
    target = spark.read.option("mergeSchema", True).parquet(path)
    new = filter_above_max(source, target, ts)
    if new.isEmpty():
        return target
    if not target.select(*key).join(new.select(*key), key, "left_semi").isEmpty():
        return rewrite_table(spark, incremental_high_water(target, source, ts, key), path)
    return append_with_new_columns(spark, new, path)


def define_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Keep a model as a view: registered by name, never stored."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def truncate_insert_table(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Replace all rows of the table at ``path`` by the batch, keeping the
    table's schema (columns and types)."""
    schema = spark.read.parquet(path).schema
    return rewrite_table(spark, cast_to_schema(batch, schema), path)


def scd2_by_time(history: DataFrame | None, batch: DataFrame, key: list[str], ts: str) -> DataFrame:
    """Type-2 history driven by a source timestamp: for each key, batch rows
    later than the current version open new versions (each valid until the
    next one); the current version is closed at the first of them."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy(*key).orderBy(F.col(ts))
    if history is not None:
        current = history.where(F.col("is_current"))
        top = current.select(*key, F.col("valid_from").alias("_cur_from"))
        batch = batch.join(top, key, "left").where(F.col("_cur_from").isNull() | (F.col(ts) > F.col("_cur_from"))
                                                   ).drop("_cur_from")
    versions = (batch.withColumn("valid_from", F.col(ts)).withColumn("valid_to", F.lead(ts).over(w))
                .withColumn("is_current", F.col("valid_to").isNull()))
    if history is None:
        return versions
    first_new = versions.groupBy(*key).agg(F.min("valid_from").alias("_close"))
    cur = history.where(F.col("is_current")).join(first_new, key, "left")
    closed_now = cur.withColumns({
        "valid_to": F.coalesce(F.col("valid_to"), F.col("_close")),
        "is_current": F.col("_close").isNull()}).drop("_close")
    return history.where(~F.col("is_current")).unionByName(closed_now).unionByName(
        versions.select(*history.columns))
