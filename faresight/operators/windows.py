"""Window operators: first row per key, ranks, neighbours and percentiles.

Ranks within a group and neighbours in a global order are computed without
sending a whole group (or the whole table) to one task: counts are
pre-aggregated per distinct ordering value, offsets come from a small
aggregated table, and ties are spread over salt buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets a group of equal ordering values is spread over.
TIE_SALT_BUCKETS = 64


def dedup_first(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``.

    Filtering directly on ``row_number() == 1`` lets Spark place a partial
    group limit before the shuffle, so a key held by many rows ships at most
    one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _salt(cols: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))


def rank_within_groups(df: DataFrame, group: list[str], value: str, descending: bool = True,
                       salt_buckets: int = TIE_SALT_BUCKETS) -> DataFrame:
    """Add ``row_num``, ``rnk`` and ``dense_rnk`` of ``value`` within ``group``.

    Rows are counted per (group, value) first, so the ordered pass over a
    group touches one row per distinct value, not one per trip: ``rnk`` is 1
    plus the rows with a larger value, ``dense_rnk`` 1 plus the distinct
    larger values.  A run of equal values is spread over ``salt_buckets``
    cells whose offsets are taken per (group, value); a row only has to be
    numbered inside its cell.  Null values sort last.
    """
    keys = [*group, value]
    base = df.withColumn("_salt", _salt(df.columns, salt_buckets))
    cells = base.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    vorder = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    values = cells.groupBy(*keys).agg(F.sum("_n").alias("_vn"))
    wg = Window.partitionBy(*group).orderBy(vorder)
    values = (values
              .withColumn("_larger", F.coalesce(F.sum("_vn").over(wg.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
              .withColumn("dense_rnk", F.dense_rank().over(wg)))
    ws = Window.partitionBy(*keys).orderBy("_salt")
    cells = cells.withColumn("_in_value", F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                                                     F.lit(0)))
    values = values.select(*[F.col(k).alias(f"_v_{k}") for k in keys], "_larger", "dense_rnk")
    cells = cells.join(values, on=[F.col(k).eqNullSafe(F.col(f"_v_{k}")) for k in keys], how="inner")
    cells = cells.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_salt").alias("_c_salt"),
                         "_in_value", "_larger", "dense_rnk")
    cond = [base[k].eqNullSafe(cells[f"_c_{k}"]) for k in keys] + [base["_salt"] == cells["_c_salt"]]
    joined = base.join(cells, cond, "inner")
    rest = [c for c in df.columns if c not in keys] or ["_salt"]
    wc = Window.partitionBy(*keys, "_salt").orderBy(*rest)
    out = (joined
           .withColumn("row_num", (F.col("_larger") + F.col("_in_value") + F.row_number().over(wc)).cast("int"))
           .withColumn("rnk", (F.col("_larger") + 1).cast("int"))
           .withColumn("dense_rnk", F.col("dense_rnk").cast("int")))
    return out.select(*df.columns, "row_num", "rnk", "dense_rnk")


def rows_at_rank(df: DataFrame, group: list[str], value: str, n: int = 2, descending: bool = True) -> DataFrame:
    """Rows whose rank (with gaps) of ``value`` within ``group`` is exactly
    ``n``; none in a group where ties skip ``n``.

    Ranks are found on counts per (group, value); the matching rows are then
    picked with a semi join, so no group is gathered in one task.
    """
    keys = [*group, value]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    vorder = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*group).orderBy(vorder)
    ranked = counts.withColumn("_larger", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                     F.lit(0)))
    hits = ranked.where(F.col("_larger") + 1 == n).select(*[F.col(k).alias(f"_h_{k}") for k in keys])
    cond = [df[k].eqNullSafe(hits[f"_h_{k}"]) for k in keys]
    return df.join(hits, cond, "left_semi")


def lag_lead_global(df: DataFrame, order_by: list[str], value: str, prev_name: str = "prev",
                    next_name: str = "next") -> DataFrame:
    """Previous and next ``value`` in one global order, null at the ends.

    Nulls sort last.  The rows are range-partitioned on the order (plus a
    salt, so a run of equal keys can split) and checkpointed once with their
    partition id, so every later use, and every retry, sees the same
    buckets.  Neighbours are taken inside each
    bucket; the rows at bucket edges take them from the last row of the
    previous non-empty bucket and the first row of the next one, found on a
    table with one row per bucket.
    """
    from faresight.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = _salt(df.columns, 1 << 20).alias("_salt")
    keyed = df.select("*", salt)
    order_cols = [F.col(c).asc_nulls_last() for c in order_by] + [F.col("_salt")]
    bucketed = (keyed.repartitionByRange(n, *order_cols)
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    inner = (bucketed.withColumn(prev_name, F.lag(value).over(w))
             .withColumn(next_name, F.lead(value).over(w))
             .withColumn("_first", F.row_number().over(w) == 1)
             .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    # One row per bucket: the value of its first and of its last row, taken
    # by an aggregate over the checkpointed rows (no second sort).  The key
    # puts each null after the values, as the order does; a struct keeps a
    # null value apart from "no such row".
    key = F.struct(*[x for c in order_by for x in (F.col(c).isNull(), F.col(c))], F.col("_salt"))
    edges = bucketed.groupBy("_bucket").agg(
        F.min_by(F.struct(F.col(value).alias("v")), key).alias("_lo"),
        F.max_by(F.struct(F.col(value).alias("v")), key).alias("_hi"))
    wb = Window.orderBy("_bucket")
    edges = (edges.withColumn("_prev_edge", F.lag(F.col("_hi.v")).over(wb))
             .withColumn("_next_edge", F.lead(F.col("_lo.v")).over(wb))
             .select("_bucket", "_prev_edge", "_next_edge"))
    out = inner.join(F.broadcast(edges), "_bucket", "left")
    out = (out.withColumn(prev_name, F.when(F.col("_first"), F.col("_prev_edge")).otherwise(F.col(prev_name)))
           .withColumn(next_name, F.when(F.col("_last"), F.col("_next_edge")).otherwise(F.col(next_name))))
    return out.drop("_salt", "_bucket", "_first", "_last", "_prev_edge", "_next_edge")


def group_percentile(df: DataFrame, col: str, by: list[str], p: float = 0.9, name: str = "percentile") -> DataFrame:
    """Exact, linearly interpolated percentile of ``col`` per group.

    Spark's ``percentile`` keeps a count per distinct value and merges
    partial results, so a large group needs memory for its distinct values
    only.
    """
    return df.groupBy(*by).agg(F.percentile(F.col(col), F.lit(p)).alias(name))


def share_of_total(df: DataFrame, key: str, scale: int = 2, count_name: str = "trips",
                   pct_name: str = "pct") -> DataFrame:
    """Rows per ``key`` and their percentage of all rows, rounded half away
    from zero to ``scale`` places.  The total is a scalar over the small
    grouped result."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn(pct_name, F.round(F.col(count_name) * F.lit(100.0) / total, scale))
