"""Normalisation of nested records into linked tables.

Each list becomes a child table named ``<parent>__<field>`` (a list inside a
struct is named by its path, ``editions__docs``), recursively.  Child rows
carry their position ``list_idx``, their parent's id ``_parent_id`` and an id
of their own; scalar list items go in column ``value``.  Scalar fields of
structs are flattened into ``a__b`` columns.  Ids are hashes of the parent id,
the path and the position, so a task retried anywhere produces the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SEP = "__"


def record_id(*cols: Column) -> Column:
    """Stable id of a row: SHA-256 (hex, 32 chars) of its identifying values."""
    return F.substring(F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256), 1, 32)


def _scalars(dtype: StructType, prefix: str, col: Column) -> list[Column]:
    out = []
    for f in dtype.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            out.extend(_scalars(f.dataType, f"{name}{SEP}", col[f.name]))
        elif not isinstance(f.dataType, ArrayType):
            out.append(col[f.name].alias(name))
    return out


def _lists(dtype: StructType, prefix: str, col: Column) -> list[tuple[str, Column, ArrayType]]:
    out = []
    for f in dtype.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, StructType):
            out.extend(_lists(f.dataType, f"{name}{SEP}", col[f.name]))
        elif isinstance(f.dataType, ArrayType):
            out.append((name, col[f.name], f.dataType))
    return out


def normalize_nested(records: DataFrame, name: str, record_col: str, keep: list[str], id_col: str = "_id",
                     load_id: str | None = None) -> dict[str, DataFrame]:
    """Split ``records`` (one struct column ``record_col`` per row, plus the
    ``keep`` columns and a stable ``id_col``) into the parent table ``name``
    and one child table per list path."""
    rtype = records.schema[record_col].dataType
    extra = [F.lit(load_id).alias("_load_id")] if load_id else []
    rec = F.col(record_col)
    tables = {name: records.select(*keep, *_scalars(rtype, "", rec), F.col(id_col).alias("_id"), *extra)}

    def children(parent: DataFrame, parent_name: str, dtype: StructType, col: Column) -> None:
        for path, arr, atype in _lists(dtype, "", col):
            child_name = f"{parent_name}{SEP}{path}"
            exploded = parent.select(F.col("_id").alias("_parent_id"),
                                     F.posexplode(arr).alias("list_idx", "_item"))
            exploded = exploded.withColumn("_id", record_id(F.col("_parent_id"), F.lit(path), F.col("list_idx")))
            item = F.col("_item")
            if isinstance(atype.elementType, StructType):
                tables[child_name] = exploded.select("_parent_id", F.col("list_idx").cast("int"), "_id",
                                                     *_scalars(atype.elementType, "", item), *extra)
                children(exploded.select("_id", "_item"), child_name, atype.elementType, item)
            else:
                tables[child_name] = exploded.select("_parent_id", F.col("list_idx").cast("int"), "_id",
                                                     item.alias("value"), *extra)

    children(records.select(F.col(id_col).alias("_id"), rec.alias("_rec")), name, rtype, F.col("_rec"))
    return tables


def load_audit(tables: dict[str, DataFrame], load_id: str) -> DataFrame:
    """Rows of each table written in one load, as (table_name, row_count,
    load_id); one aggregate per table, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("load_id", F.lit(load_id))
