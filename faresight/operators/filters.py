"""Projections and filters, written so they push down to the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None,
            derive: dict[str, Column] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Select, rename, derive (expressions or constants via ``F.lit``) and
    drop columns, in that order."""
    if keep:
        df = df.select(*keep)
    if rename:
        df = df.withColumnsRenamed(rename)
    if derive:
        df = df.withColumns(derive)
    if drop:
        df = df.drop(*drop)
    return df


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def filter_time_range(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Half-open ``[start, end)`` on a bare column, so Parquet statistics and
    partition filters apply."""
    return df.where((F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end)))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Closed range.  A date bound on a time column means its midnight, so
    the rest of the upper day is left out."""
    dtype = dict(df.dtypes)[col]
    lo_c, hi_c = (F.lit(lo), F.lit(hi))
    if dtype.startswith("timestamp"):
        lo_c, hi_c = lo_c.cast(dtype), hi_c.cast(dtype)
    return df.where(F.col(col).between(lo_c, hi_c))


# Comparison operators a predicate may use.
COMPARISONS = {"=": lambda c, v: c == v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
               ">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "is not null": lambda c, v: c.isNotNull()}


def filter_compare(df: DataFrame, conditions: list[tuple]) -> DataFrame:
    """Rows meeting every ``(column, operator, value)`` condition (joined by
    AND); operators are ``=``, ``<``, ``<=``, ``>``, ``>=`` and ``is not null``."""
    pred = F.lit(True)
    for cond in conditions:
        col, op = cond[0], cond[1].lower()
        value = cond[2] if len(cond) > 2 else None
        pred = pred & COMPARISONS[op](F.col(col), F.lit(value) if value is not None else None)
    return df.where(pred)


def filter_calendar(df: DataFrame, ts: str, year: int, month: int | None = None) -> DataFrame:
    """Rows of a year (or one month of it), written as a time range so it
    pushes down rather than as ``year(ts) = ...``."""
    if month is None:
        return filter_time_range(df, ts, f"{year}-01-01", f"{year + 1}-01-01")
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return filter_time_range(df, ts, f"{year}-{month:02d}-01", f"{ny}-{nm:02d}-01")


def dev_sample(df: DataFrame, ts: str | None = None, start=None, end=None, limit: int | None = None,
               order_by: list[str] | None = None) -> DataFrame:
    """A development subset: a time slice, and optionally the first
    ``limit`` rows in a stated order (so the subset is repeatable)."""
    if ts and start is not None and end is not None:
        df = filter_time_range(df, ts, start, end)
    if limit is not None:
        df = df.orderBy(*(order_by or df.columns)).limit(limit)
    return df


def add_lineage(df: DataFrame, extracted_at: str | None = None, file_col: str = "filename") -> DataFrame:
    """Stamp each row with the name of the file it was read from and the
    extraction time (an argument, not the clock)."""
    out = df.withColumn(file_col, F.col("_metadata.file_name"))
    if extracted_at is not None:
        out = out.withColumn("extracted_at", F.lit(extracted_at).cast("timestamp_ntz"))
    return out
