"""Pack documents into padded batches of a token budget.

Lengths are numbers of tokens, counted with a tokenizer.  All documents of a
batch are padded to the upper bound of their length bucket.  Dynamic programming
over the histogram of all lengths finds the bounds that waste the least padding.
Inside each bucket, documents then fill batches of as many rows as the budget
allows.

The histogram has one row for each length that occurs, so it grows with the
longest document and not with their number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.tables import lean, with_fields
from faresight.llm.token_files import END_ID, word_encoder
from faresight.session import keep
from faresight.sources.tables import read_table

BUDGET = 65_536
BUCKETS = 16
SLICES = 1_024
TEXTS = 500  # encoded at a time


def best_bounds(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are ascending.  Padding is the sum of bound times count; the
    tokens themselves weigh the same whatever the bounds.  If the last bucket
    starts after the first j lengths, its cost is a line in the bound, steeper
    for smaller j.  So the best j never falls as the bound grows, and one pass
    over the lower hull of the lines finds it for every length."""
    n = len(lengths)
    if not n:
        return []
    before = [0, *accumulate(counts)]
    cost = [0, *(size * rows for size, rows in zip(lengths, before[1:]))]  # one bucket for the first i lengths
    choices = []
    for _ in range(1, min(buckets, n)):
        hull, at, new, choice = [], 0, [0], [0]
        for i, size in enumerate(lengths, 1):
            j = i - 1
            while len(hull) > 1 and ((cost[j] - cost[hull[-2]]) * (before[hull[-1]] - before[hull[-2]])
                                     <= (cost[hull[-1]] - cost[hull[-2]]) * (before[j] - before[hull[-2]])):
                hull.pop()
            hull.append(j)
            at = min(at, len(hull) - 1)
            while at + 1 < len(hull) and (cost[hull[at + 1]] - cost[hull[at]]
                                          <= size * (before[hull[at + 1]] - before[hull[at]])):
                at += 1
            new.append(cost[hull[at]] + size * (before[i] - before[hull[at]]))
            choice.append(hull[at])
        cost = new
        choices.append(choice)
    bounds, i = [], n
    for choice in reversed(choices):
        bounds.append(lengths[i - 1])
        i = choice[i]
        if not i:
            break
    if i:
        bounds.append(lengths[i - 1])
    return bounds[::-1]


def pack(docs: DataFrame, length: str, key: str, budget: int = BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with the columns bucket, padded_length, batch and place.

    A batch (bucket, batch) holds rows 0, 1, ... (place), and its rows times
    padded_length stay within ``budget``; a longer document is a batch by
    itself.  Only the last batch of a bucket may be short.  A null length counts
    as 0.  Rows are ordered by length and key inside slices of each bucket, so
    repeated rows may change places."""
    size = F.coalesce(F.col(length).cast("bigint"), F.lit(0))
    sizes = docs.groupBy(size.alias("size")).count().orderBy("size").collect()
    bounds = best_bounds([r["size"] for r in sizes], [r["count"] for r in sizes], buckets)
    if not bounds:
        return docs.select("*", *(F.lit(0).cast(kind).alias(name) for name, kind in
                                  (("bucket", "int"), ("padded_length", "bigint"), ("batch", "bigint"), ("place", "int"))))
    bounds_column = F.array(*map(F.lit, bounds))
    bucket = F.size(F.filter(bounds_column, lambda b: b < size))
    part = F.pmod(F.xxhash64(F.col(key), size), F.lit(SLICES))
    rows = keep(docs.select(F.struct("*").alias("row"), size.alias("size"), F.col(key).alias("key"), bucket.alias("bucket"),
                            part.alias("slice")), "sized_documents")
    sizes = rows.groupBy("bucket", "slice").count()
    before = sizes.select("bucket", "slice", (F.sum("count").over(Window.partitionBy("bucket").orderBy("slice")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket", "slice").orderBy("size", "key")) - 1
    padded = F.element_at(bounds_column, F.col("bucket") + 1)
    rows = rows.withColumn("nth", place).join(F.broadcast(before), ["bucket", "slice"])  # at most SLICES rows a bucket
    rows = rows.withColumns({"nth": F.col("nth") + F.col("before"), "padded": padded.cast("bigint")})
    fits = F.greatest(F.floor(F.lit(budget) / F.greatest("padded", F.lit(1))), F.lit(1)).cast("bigint")
    return rows.select("row.*", "bucket", F.col("padded").alias("padded_length"), F.floor(F.col("nth") / fits).alias("batch"),
                       (F.col("nth") % fits).cast("int").alias("place"))


def _count(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                _, counts = encoder.encode(part["text"], END_ID)
                yield pa.record_batch([part["key"], pa.array(counts, pa.int64())], names=["key", "n_tokens"])
        encoder.keep_recurring()
    return run


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and n_tokens of each text: its tokens and one for the end.

    ``tokenizer`` is the path of a word-level ``tokenizers`` file that every
    machine can read.  A null text counts as empty."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(lean(_count(tokenizer)), with_fields(rows, ["key"], "n_tokens long")).withColumnRenamed("key", key)


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """A batch for each text (doc_id, text), by its number of tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in $TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(keep(token_counts(docs, tokenizer), "token_counts"), "n_tokens", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch for each text of the ``documents`` table."""
    return pack_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
