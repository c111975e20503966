"""Unions of feeds with different columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_common_columns(frames: list[DataFrame], tags: list[str] | None = None, tag_col: str = "service") -> DataFrame:
    """Union on the columns all frames share, in the first frame's order."""
    common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
    parts = [f.select(*common) for f in frames]
    if tags:
        parts = [p.withColumn(tag_col, F.lit(t)) for p, t in zip(parts, tags)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_all_columns(frames: list[DataFrame], tags: list[str] | None = None, tag_col: str = "service") -> DataFrame:
    """Union keeping every column, null where a frame lacks it."""
    parts = list(frames)
    if tags:
        parts = [p.withColumn(tag_col, F.lit(t)) for p, t in zip(parts, tags)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
