"""Hard negatives: rows of another label whose score lies in a window below a positive's.

Scores are inner products.  With one more component that brings every row to the
same length, they become distances: equal scores are equal distances from an
anchor, and a window of scores is a ring around it.

1. A tree with several split points at each node is fitted on a bounded sample.
   Every row goes to the nearest split point, level by level, down to a leaf.
2. Each split point keeps the range of its distances to the rows below each of its
   siblings.  An anchor drops a sibling when the ring around it, seen from a split
   point, misses that range.
3. The leaves that remain are searched exactly, in blocks of bounded size.

The first search finds the best rows of the anchor's label, in its own leaf and then
wherever a better one can be; the second finds the negatives in their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import keep
from faresight.sources.tables import read_table

SAMPLE_ROWS, LEVELS, SPLITS = 4_000, 2, 8
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 4_096
SLACK = 1e-6


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, also beyond what doubles hold."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.vectorize(int, otypes=[object])(x) for x in (a, b)]
    return (whole[0] @ whole[1].T).astype(np.int64)


class Tree:
    """Split points of each node, and how far each is from the rows below its siblings."""

    def __init__(self, sample: np.ndarray, length: float, splits: int = SPLITS, levels: int = LEVELS):
        self.length, self.splits, self.levels = length, splits, levels
        points, node = self.lift(sample), np.zeros(len(sample), dtype=np.int64)
        self.points = []
        for level in range(levels):
            chosen = np.full((splits**level, splits, points.shape[1]), np.inf)
            for at in np.unique(node):
                own = points[node == at]
                apart = np.full(len(own), np.inf)
                for k in range(min(splits, len(np.unique(own, axis=0)))):
                    chosen[at, k] = own[np.argmax(apart) if k else 0]
                    apart = np.minimum(apart, ((own - chosen[at, k]) ** 2).sum(axis=1))
            chosen[np.isinf(chosen[:, 0, 0]), 0] = 0
            self.points.append(chosen)
            node = node * splits + self.distances(points, node, level).argmin(axis=1)
        self.low = self.high = None

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Add the component that gives every row the same length."""
        rest = np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def distances(self, points: np.ndarray, node: np.ndarray, level: int) -> np.ndarray:
        """From each row to the split points of its node; unused ones are infinitely far."""
        out = np.empty((len(points), self.splits))
        for at in np.unique(node):
            rows, split = node == at, self.points[level][at]
            used = np.isfinite(split[:, 0])
            own = points[rows]
            square = (own**2).sum(axis=1)[:, None] + (split[used]**2).sum(axis=1) - 2 * own @ split[used].T
            part = np.full((len(own), self.splits), np.inf)
            part[:, used] = np.sqrt(np.maximum(square, 0))
            out[rows] = part
        return out

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each row, and its distances to the split points on the way."""
        points, node, far = self.lift(vectors), np.zeros(len(vectors), dtype=np.int64), []
        for level in range(self.levels):
            far.append(self.distances(points, node, level))
            node = node * self.splits + far[-1].argmin(axis=1)
        return node, np.column_stack(far)

    def reachable(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold rows with scores from ``low`` to ``high`` (anchors x leaves)."""
        points = np.column_stack([anchors, np.zeros(len(anchors))])
        square = (anchors**2).sum(axis=1) + self.length**2
        slack = SLACK * np.sqrt(square) + SLACK
        near = np.sqrt(np.maximum(square - 2 * high, 0)) - slack
        far = np.sqrt(np.maximum(square - 2 * low, 0)) + slack
        open_ = np.ones((len(anchors), 1), dtype=bool)
        for level in range(self.levels):
            below = np.zeros((len(anchors), self.splits ** (level + 1)), dtype=bool)
            for at in range(self.splits**level):
                own = np.flatnonzero(open_[:, at])
                if not len(own):
                    continue
                to = self.distances(points[own], np.full(len(own), at), level)[:, :, None]
                apart = np.maximum(to - far[own, None, None], near[own, None, None] - to)
                with np.errstate(invalid="ignore"):
                    out = (self.low[level][at] > to + far[own, None, None]) | (self.high[level][at] < apart)
                out[np.isinf(to[:, :, 0])] = False
                empty = np.isinf(self.low[level][at]).all(axis=0)
                below[own, at * self.splits:(at + 1) * self.splits] = ~out.any(axis=1) & ~empty
            open_ = below
        return open_


def _ranges(tree: Tree, placed: DataFrame) -> None:
    """Give the tree the least and greatest distance of each split point to each subtree."""
    n, leaves = tree.splits, tree.splits**tree.levels
    far = [F.struct(F.min(F.col("far")[k]).alias("low"), F.max(F.col("far")[k]).alias("high")) for k in range(n * tree.levels)]
    low, high = np.full((leaves, n * tree.levels), np.inf), np.full((leaves, n * tree.levels), -np.inf)
    for row in placed.groupBy("leaf").agg(F.array(*far).alias("far")).collect():
        low[row["leaf"]], high[row["leaf"]] = np.array(row["far"]).T
    tree.low, tree.high = [], []
    for level in range(tree.levels):
        shape, own = (n**level, n, -1, n), slice(level * n, (level + 1) * n)
        tree.low.append(low[:, own].reshape(shape).min(axis=2).transpose(0, 2, 1))
        tree.high.append(high[:, own].reshape(shape).max(axis=2).transpose(0, 2, 1))


def _search(rows: DataFrame, anchors: DataFrame, sizes: dict, tree: Tree, same: bool, most: int, home: bool = False) -> DataFrame:
    """The best rows of the same or of other labels in each window of each anchor.

    ``anchors`` has id, label, vector, leaf and the arrays ``low`` and ``high``, the
    scores at both ends of each window.  With ``home`` only the anchor's own leaf is
    searched.  Returns id, aim (the window's number), found, score and rank."""
    across = {leaf: -(-count // BLOCK_ROWS) for leaf, count in sizes.items()}
    down = -(-anchors.count() // BLOCK_ANCHORS)
    schema = "id long, label long, vector array<double>, low array<double>, high array<double>, leaf int, part int, block int"
    columns = ["id", "label", "vector", "low", "high"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if home:
                anchor, leaf = np.arange(batch.num_rows), batch["leaf"].to_numpy()
            else:
                low, high = (np.array([f(b) for b in batch[c].to_pylist()]) for c, f in (("low", min), ("high", max)))
                anchor, leaf = np.nonzero(tree.reachable(_matrix(batch["vector"]), low, high))
            times = np.array([across.get(x, 0) for x in leaf], dtype=np.int64)
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            sent = batch.select(columns).take(pa.array(np.repeat(anchor, times)))
            block = sent["id"].to_numpy() % down
            for name, values in (("leaf", np.repeat(leaf, times)), ("part", part), ("block", block)):
                sent = sent.append_column(name, pa.array(values, pa.int32()))
            yield sent

    def leaf(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            ids, labels, vectors = held["id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"])
            own, own_labels, queries = asked["id"].to_numpy(), asked["label"].to_numpy(), _matrix(asked["vector"])
            lows, highs = asked["low"].to_pylist(), asked["high"].to_pylist()
            for start in range(0, len(own), 64):
                some = slice(start, start + 64)
                scores = _products(queries[some], vectors)
                fits = ((own_labels[some, None] == labels) == same) & (own[some, None] != ids)
                for anchor, score, fit, low, high in zip(own[some], scores, fits, lows[some], highs[some]):
                    at = np.flatnonzero(fit & (score >= min(low)) & (score <= max(high)))
                    at = at[np.lexsort((ids[at], -score[at]))]
                    for aim, (a, b) in enumerate(zip(low, high)):
                        first, last = np.searchsorted(-score[at], -b), np.searchsorted(-score[at], -a, side="right")
                        found += [(anchor, aim, ids[i], score[i]) for i in at[first:min(last, first + most)]]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        names=["id", "aim", "found", "score"])

    parts = F.greatest(F.lit(1), F.element_at(F.create_map(*(F.lit(x) for pair in across.items() for x in pair)), F.col("leaf")))
    blocks = (rows.withColumn("part", F.pmod(F.hash("id"), parts).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(down - 1)))))
    cell = ["leaf", "part", "block"]
    found = (anchors.select(*columns, "leaf").mapInArrow(route, schema).groupBy(cell)
             .cogroup(blocks.groupBy(cell)).applyInArrow(leaf, "id long, aim int, found long, score long"))
    rank = F.expr("row_number() over (partition by id, aim order by score desc, found)")
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows of other labels that look like an anchor, but less so than its positives.

    Each component x counts as ``floor(scale * x)``, and the score of two rows is their
    inner product.  Anchors are the rows for which the column ``is_anchor`` is true.
    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each of them the first ``negatives`` rows of other labels follow whose
    score lies within ``window`` percent of the positive's.  Ties go to the smaller key.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows with a null key, label or vector, or with a component that is null or not
    finite, take no part.  Of rows that share a key, the one with the smallest label and
    vector counts.  Shorter vectors are filled up with zeros.  An empty table, or one
    without anchors, gives no rows.  Other columns are ignored.
    """
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    whole = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    fit = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(fit)
            .select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"),
                                                                  F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    rows = keep(rows, "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, length = rows.agg(F.max(F.size("vector")), F.sqrt(F.max(square))).first()
    spark = rows.sparkSession
    if not width or rows.where("anchor").isEmpty():
        return spark.createDataFrame([], names)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    tree = Tree(_matrix(sample["vector"]), length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf, far = tree.place(_matrix(batch["vector"]))
                yield (batch.append_column("leaf", pa.array(leaf, pa.int32()))
                       .append_column("far", pa.array(list(far), pa.list_(pa.float64()))))

    placed = keep(rows.mapInArrow(place, "id long, label long, vector array<double>, anchor boolean, leaf int, far array<double>"), "leaves")
    _ranges(tree, placed)
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    held, anchors = placed.select("id", "label", "vector", "leaf"), placed.where("anchor").drop("far", "anchor")

    # A positive from elsewhere has to reach the last score found in the own leaf.
    every = anchors.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    reached = (_search(held, every, sizes, tree, True, positives, home=True).where(F.col("rank") == positives)
               .select("id", F.array(F.col("score").cast("double")).alias("reached")))
    every = keep(every.join(reached, "id", "left").withColumn("low", F.coalesce("reached", "low")), "anchors")
    best = keep(_search(held, every, sizes, tree, True, positives), "positives")

    # Whole numbers from ``window`` percent of the positive's score.
    rings = best.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.expr(f"-((-score * {window[0]} - pmod(-score * {window[0]}, 100)) div 100)").cast("double").alias("low"),
        F.expr(f"(score * {window[1]} - pmod(score * {window[1]}, 100)) div 100").cast("double").alias("high")))).alias("rings"))
    aimed = keep(anchors.join(rings, "id").select("*", F.col("rings.low").alias("low"), F.col("rings.high").alias("high")), "rings")
    pairs = best.select("id", (F.col("rank") - 1).alias("aim"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return (_search(held, aimed, sizes, tree, False, negatives).join(pairs, ["id", "aim"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives in the ``embeddings`` table, with every hundredth row as an anchor.
    Labels are noisy on purpose: each seventh row takes the next one."""
    rows = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
