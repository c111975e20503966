"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BROADCAST_ROWS = 1_000_000


def bounded(df: DataFrame) -> DataFrame:
    """A kept table of short keys, marked for broadcast if it has few enough
    rows; a larger one is joined in whatever way Spark plans."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def with_fields(df: DataFrame, columns: list[str], more: str) -> StructType:
    """The schema of some columns of ``df``, followed by those declared in ``more``."""
    return StructType([*(df.schema[c] for c in columns), *StructType.fromDDL(more).fields])


def lean(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Return freed memory to the system when a task of ``run`` ends.  Spark keeps idle
    Python workers for a while, and what they hold adds to the next step's needs."""
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return task
