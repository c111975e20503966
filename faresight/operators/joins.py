"""Joins against lookups and between tables.

Lookups are broadcast only behind a bounded row count; a side larger than the
bound is left to the planner (sort-merge join, or a broadcast that adaptive
execution picks from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is hinted for broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the table is unexpectedly large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup_left(df: DataFrame, lookup: DataFrame, left_key: Column | str, right_key: str,
                take: dict[str, str], how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``df`` to a small lookup and add its columns under new names.

    ``take`` maps lookup columns to output names.  The lookup key is cast to
    the left key's type explicitly, so text and integer ids compare as numbers.
    """
    left = F.col(left_key) if isinstance(left_key, str) else left_key
    alias = f"_lk_{right_key}_{abs(hash(tuple(take.items()))) % 10**8}"
    cols = [F.col(right_key).alias(f"{alias}_key")] + [F.col(src).alias(dst) for src, dst in take.items()]
    small = bounded_broadcast(lookup.select(*cols), max_rows)
    joined = df.join(small, left == F.col(f"{alias}_key"), how)
    return joined.drop(f"{alias}_key")


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` without a partner in ``right``."""
    return left.join(right, on, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with at least one partner in ``right``."""
    return left.join(right, on, "left_semi")


def full_outer_measures(left: DataFrame, right: DataFrame, on: list[str], left_prefix: str,
                        right_prefix: str) -> DataFrame:
    """Full outer join of two aggregates on ``on``: keys merged, measures
    prefixed, the missing side null."""
    lcols = [F.col(c).alias(f"{left_prefix}{c}") for c in left.columns if c not in on]
    rcols = [F.col(c).alias(f"{right_prefix}{c}") for c in right.columns if c not in on]
    lsel = left.select(*on, *lcols)
    rsel = right.select(*on, *rcols)
    return lsel.join(rsel, on=on, how="full_outer")


def filter_above_max(df: DataFrame, other: DataFrame, col: str, other_col: str | None = None) -> DataFrame:
    """Rows of ``df`` strictly later than the largest ``col`` of ``other``;
    everything when ``other`` is empty or all-null (a first run).

    The maximum is an uncorrelated scalar subquery, evaluated once.
    """
    top = other.agg(F.max(other_col or col)).scalar()
    return df.where(top.isNull() | (F.col(col) > top))
