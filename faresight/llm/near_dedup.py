"""Near-duplicate documents by one-permutation MinHash.

1. Each document becomes the set of its hashed word shingles.  Documents with
   equal sets form one node, so a group of copies counts once from here on.
2. One hash of each shingle fills ``BINS`` minima: the top bits choose the bin.
   An empty bin takes the value of a random filled one, chosen alike for all
   documents (optimal densification), so equal bins stay as likely as the sets
   are similar.
3. Bands of minima hash nodes into buckets.  In each bucket the smallest node
   is the centre of a star, and only links from the centre to the others are
   tried: as many as there are members, never all pairs.
4. Links are confirmed on the full sets.
5. Members that the stars left in different components of one bucket are
   compared by their sketches inside a task, and those that look similar are
   confirmed as well: first the four most alike of each, and then, once these
   have joined most components, all that remain.  So no link is lost to the
   choice of a centre.

With 32 bands of four, two sets of similarity 0.75 miss each other in all
buckets with a chance of about 5 in a million; more similar ones, less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.components import components
from faresight.llm.shingles import SPREAD, mix, shingle_sets
from faresight.llm.tables import bounded, lean, with_fields
from faresight.session import keep, passing_tables
from faresight.sources.tables import read_table

BINS, BANDS, BAND_ROWS = 256, 32, 4
SKETCH_BINS = 1_024
BLOCK_ROWS = 2_000


@lru_cache(maxsize=1)
def _detours() -> np.ndarray:
    """For each bin, the order in which it looks for a filled one."""
    rng = np.random.default_rng(20_17)
    return np.argsort(rng.random((BINS, BINS)), axis=1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The densified bins of a sorted, non-empty set of 64-bit hashes."""
    edges = np.arange(BINS + 1, dtype=np.uint64)[:-1] << np.uint64(56)
    at = np.append(np.searchsorted(shingles, edges), len(shingles))
    filled = at[1:] > at[:-1]
    values = shingles[np.minimum(at[:-1], len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _detours()[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def _bucket_keys(values: np.ndarray) -> np.ndarray:
    rows = values[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    return mix((rows * SPREAD[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + SPREAD[:BANDS]).view(np.int64)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                if len(shingles):
                    nodes.append(blake2b(shingles, digest_size=16).digest())
                    keys.append(_bucket_keys(minima(shingles)))
                else:
                    nodes.append(None), keys.append(None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64()))], names=["key", "n_shingles", "node", "buckets"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = list(shingle_sets(batch.column(0).slice(start, 500), width))
                yield pa.record_batch([pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                                       pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                      names=["node", "shingles"])
    return run


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One byte for each of many bins: 0 if it is empty, else taken from its minimum.
    Beside it the set's bucket of each band."""
    edges = np.arange(SKETCH_BINS, dtype=np.uint64) << np.uint64(64 - SKETCH_BINS.bit_length() + 1)
    for batch in batches:
        sketches, bands = [], []
        for shingles in batch["shingles"]:
            values = np.sort(shingles.values.to_numpy().view(np.uint64))
            at = np.append(np.searchsorted(values, edges), len(values))
            lowest = values[np.minimum(at[:-1], len(values) - 1)] % np.uint64(255) + np.uint64(1)
            sketches.append(np.where(at[1:] > at[:-1], lowest, 0).astype(np.uint8).tobytes())
            bands.append(_bucket_keys(minima(values)).tobytes())
        yield pa.record_batch([batch["node"], pa.array(sketches, pa.binary()), pa.array(bands, pa.binary())],
                              names=["node", "sketch", "bands"])


def _alike(nodes: list, comps: np.ndarray, outside: np.ndarray, sketches: np.ndarray, bands: np.ndarray, bucket: int,
           least: float, most: int | None) -> Iterator[tuple]:
    """Pairs of an outsider and a member of another component that look at least
    ``least`` similar: the ``most`` best ones of each outsider, or all.  Two that
    share several buckets are a pair of the first one only."""
    outsiders, members = np.flatnonzero(outside), np.flatnonzero(~outside)
    filled = (sketches > 0).astype(np.float32)
    for start in range(0, len(outsiders), 8):
        own = outsiders[start:start + 8]
        equal = (sketches[own][:, None, :] == sketches[members][None, :, :]).sum(axis=2)
        either = filled[own].sum(axis=1)[:, None] + filled[members].sum(axis=1) - filled[own] @ filled[members].T
        share = (equal - SKETCH_BINS + either) / either
        share[comps[own][:, None] == comps[members][None, :]] = 0
        if most and len(members) > most:
            share[share < np.partition(share, -most, axis=1)[:, [-most]]] = 0
        i, j = np.nonzero(share >= least)
        a, b = own[i], members[j]
        first = (bands[a] == bands[b]).argmax(axis=1)
        here = bands[a, first] == bucket
        yield from ((nodes[x], nodes[y]) for x, y in zip(a[here], b[here]))


def _look_alikes(percent: int, most: int | None):
    """Compare the rows of each block (sorted by column ``block``); yields pairs.

    Sketches of sets at the wanted similarity look less than ``least`` similar
    with a chance of about 1 in 30,000 (four standard deviations)."""
    share = percent / 100
    least = share - 4 * (share * (1 - share) / SKETCH_BINS) ** 0.5

    def compare(rows: pa.Table) -> pa.RecordBatch:
        blocks = rows["block"].to_numpy()
        starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
        nodes, comps = rows["node"].to_pylist(), rows["comp"].to_numpy()
        outside, buckets = rows["outside"].to_numpy(), rows["bucket"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, SKETCH_BINS)
        bands = np.frombuffer(b"".join(rows["bands"].to_pylist()), dtype=np.int64).reshape(-1, BANDS)
        found = {(min(pair), max(pair)) for a, b in zip(starts, np.append(starts[1:], len(blocks)))
                 for pair in _alike(nodes[a:b], comps[a:b], outside[a:b], sketches[a:b], bands[a:b], buckets[a],
                                     least, most)}
        return pa.record_batch([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, rows]) if rest else rows
            blocks = rest["block"].to_numpy()
            whole = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
            if whole:
                yield compare(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest:
            yield compare(rest)
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` similar."""
    pairs = keep(pairs.distinct(), "pairs")
    ends = sets.join(bounded(pairs), F.col("node") == F.col("b")).select("a", "b", F.col("shingles").alias("own"))
    centres = sets.join(bounded(keep(pairs.select(F.col("a").alias("node")).distinct(), "centres")), "node", "left_semi")
    both = F.size(F.array_intersect("own", "shingles"))
    return keep(ends.join(centres, F.col("a") == F.col("node"))
                .where(100 * both >= percent * (F.size("own") + F.size("shingles") - both)).select("a", "b"), "links")


def _left_apart(shared: DataFrame, comps: DataFrame, sets: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Similar-looking pairs across the components of each bucket."""
    rows = keep(shared.join(comps, "node", "left").select(
        "bucket", "node", F.xxhash64(F.coalesce("component", "node")).alias("comp")), "bucket_rows")
    parts = rows.groupBy("bucket", "comp").count().groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "comp")).alias("main"), F.count("*").alias("comps"))
    split = keep(parts.where("comps > 1").select(
        "bucket", F.col("main.comp").alias("main"), F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("across"),
        F.ceil((F.col("size") - F.col("main.count")) / BLOCK_ROWS).cast("int").alias("down")), "split_buckets")
    rows = rows.join(split, "bucket")
    own = lambda parts: F.pmod(F.hash("node"), F.col(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    members = rows.select("*", F.lit(False).alias("outside"), own("across").alias("j"), every("down").alias("i"))
    outsiders = rows.where("comp != main").select("*", F.lit(True).alias("outside"), every("across").alias("j"),
                                                  own("down").alias("i"))
    blocks = members.unionByName(outsiders).select(
        F.xxhash64("bucket", "i", "j").alias("block"), "bucket", "node", "comp", "outside")
    needed = keep(rows.select("node").distinct(), "bucket_nodes")
    sketches = keep(sets.join(bounded(needed), "node", "left_semi")
                    .mapInArrow(lean(_sketches), "node binary, sketch binary, bands binary"), "sketches")
    return (blocks.join(sketches, "node").repartition("block").sortWithinPartitions("block")
            .mapInArrow(lean(_look_alikes(percent, most)), "a binary, b binary"))


def _components_of_nodes(docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """The component_id of each node."""
    nodes = keep(signed.where("node is not null").groupBy("node").agg(F.min("key").alias("first")), "nodes")
    rows = signed.select("node", F.explode("buckets").alias("bucket")).distinct()
    centres = keep(rows.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("size"))
                   .where("size > 1").drop("size"), "centres")
    shared = keep(rows.join(bounded(centres), "bucket"), "shared_buckets")

    found = keep(shared.select("node").distinct().join(nodes, "node").select("first").distinct(), "candidates")
    texts = docs.join(bounded(found), F.col("key").eqNullSafe(F.col("first")), "left_semi").select("text")
    sets = keep(texts.mapInArrow(lean(_full_sets(words)), "node binary, shingles array<long>").dropDuplicates(["node"]), "sets")

    links = _confirmed(shared.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")),
                       sets, percent)
    for most in (4, None):
        apart = _left_apart(shared, components(links), sets, percent, most)
        links = links.unionByName(_confirmed(apart, sets, percent))
    comps = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    comps = keep(comps, "components")
    lowest = keep(comps.groupBy("component").agg(F.min("first").alias("component_id")), "lowest_keys")
    return comps.join(lowest, "component").select("node", "component_id")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked by similar texts.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100.  Returns one row per
    row of ``docs``: ``key``, n_shingles, component_id (the smallest key that
    can be reached over links, the own one included) and kept (the own key is
    that smallest one; repeated rows share a key, so they are kept alike).

    A text with fewer words is one shingle as a whole.  A null or blank text
    has no shingles and is linked with nothing.  Null keys count only where a
    group has no other.  Other columns of ``docs`` are ignored, and an empty
    table gives an empty result.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = with_fields(docs, ["key"], "n_shingles long, node binary, buckets array<long>")
    signed = keep(docs.mapInArrow(lean(_sign(words)), schema), "signatures")
    with passing_tables(docs.sparkSession):
        named = keep(_components_of_nodes(docs, signed, words, percent), "node_components", last=True)
    result = signed.select("key", "n_shingles", "node").join(named, "node", "left")
    smallest = F.coalesce("component_id", "key")
    return result.select(F.col("key").alias(key), "n_shingles", smallest.alias("component_id"),
                         F.col("key").eqNullSafe(smallest).alias("kept"))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near copies keeps its
    document with the smallest key; of rows that repeat this key, one."""
    kept = near_copies(docs, key, text, **options).where("kept").groupBy(F.col(key).alias("_kept")).agg(F.count("*").alias("_times"))
    kept = keep(kept, "kept_keys")
    stay = docs.join(bounded(kept), F.col(key).eqNullSafe(F.col("_kept")))
    if not kept.where("_times > 1").isEmpty():  # only these rows have to be moved
        stay = stay.where("_times = 1").unionByName(stay.where("_times > 1").dropDuplicates([key]))
    return stay.select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts in the ``documents`` table."""
    return near_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
