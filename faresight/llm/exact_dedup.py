"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of a fixed size.  All different blocks of the
corpus are sorted and numbered, so equal blocks share one integer name; then
adjacent names are paired, the different pairs are sorted and numbered in
turn, and so on until one name is left for each text.  Two texts of as many
blocks have the same name exactly if they are equal.

Blocks travel as 64-bit checksums.  Where several blocks share a checksum,
their bytes are compared; if two of them differ, all checksums are taken anew
with the next seed.  So no result rests on a hash being free of collisions,
and only repeated blocks are ever moved between machines.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import keep
from faresight.sources.tables import read_table

BLOCK_BYTES = 16_384


def seeded_checksum(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def _blocks(text: str, size: int) -> Column:
    """The UTF-8 bytes of a text in blocks; a null or empty text has one empty block."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    last = F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``values``, sorted and numbered in a new column ``name``."""
    return keep(values.distinct().orderBy(*values.columns).withColumn(name, F.monotonically_increasing_id()), "names")


def _checksummed(docs: DataFrame, key: str, text: str, size: int, checksum: Callable[[Column, int], Column]) -> DataFrame:
    """Rows (row, key, text_sha256, sums): the checksums of each text's blocks,
    taken with the first seed under which different blocks never agree."""
    for seed in count():
        rows = keep(docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
            F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("text_sha256"),
            F.transform(_blocks(text, size), lambda block: checksum(block, seed)).alias("sums")), "block_sums")
        repeated = rows.select(F.explode("sums").alias("sum")).groupBy("sum").count().where("count > 1").select("sum")
        blocks = docs.select(F.explode(_blocks(text, size)).alias("block")).withColumn("sum", checksum(F.col("block"), seed))
        different = blocks.join(repeated, "sum", "left_semi").distinct().groupBy("sum").count().where("count > 1")
        if different.isEmpty():
            return rows


def name_texts(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES,
               checksum: Callable[[Column, int], Column] = seeded_checksum) -> DataFrame:
    """One row per row of ``docs``: row, key, text_sha256, n_blocks and name.

    (n_blocks, name) is the identity of the text: equal for equal texts only.
    """
    rows = _checksummed(docs, key, text, block_bytes, checksum)
    parts = rows.select("row", F.posexplode("sums").alias("pos", "sum"))
    parts = keep(parts.join(_numbered(parts.select("sum"), "name"), "sum").select("row", "pos", "name"), "block_names")
    done = None
    while True:
        ends = parts.groupBy("row").agg(F.count("*").alias("left"), F.min("name").alias("name"))
        whole = ends.where("left = 1").select("row", "name")
        done = whole if done is None else done.unionByName(whole)
        parts = parts.join(ends.where("left > 1").select("row"), "row", "left_semi")
        pairs = keep(parts.groupBy("row", F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second")), "name_pairs")
        if pairs.isEmpty():
            break
        names = _numbered(pairs.select("first", "second"), "name")
        parts = keep(pairs.join(names, ["first", "second"]).select("row", "pos", "name"), "pair_names")
    return rows.select("row", "key", "text_sha256", F.size("sums").alias("n_blocks")).join(done, "row")


def group_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays.

    Returns one row per row of ``docs``: ``key``, keep_id (the key of the row
    that stays), group_size, kept and text_sha256.  The row with the largest
    key stays; of repeated rows with that key, one.  A null text counts as an
    empty one.  A null key counts as the smallest.  Other columns of ``docs``
    are ignored, and an empty table gives an empty result.
    """
    named = keep(name_texts(docs, key, text, **options), "named_texts")
    groups = keep(named.groupBy("n_blocks", "name").agg(
        F.max(F.struct("key", "row")).alias("stays"), F.count("*").alias("group_size")), "text_groups")
    return named.join(groups, ["n_blocks", "name"]).select(
        F.col("key").alias(key), F.col("stays.key").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return group_equal_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
