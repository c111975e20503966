"""Clusters that are stable under nearest-mean reassignment.

Kept apart from the models so that tasks load only what they need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BORDER = 65_536  # vectors that the rounds between two passes hold at once
START = 32_768


def _squares(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to centers; a row's result depends on that row alone."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centers], axis=1)


def _sums(x: np.ndarray, squares: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Numbers and sums of the vectors nearest to each center, and how many are
    farther from the center that was nearest ``before``."""
    nearest, k = squares.argmin(axis=1), squares.shape[1]
    sums = np.stack([x[nearest == c].sum(axis=0) for c in range(k)])
    moved = 0
    if before is not None:
        own = np.take_along_axis(squares, _squares(x, before).argmin(axis=1)[:, None], axis=1)[:, 0]
        moved = int((own > squares.min(axis=1) * (1 + 1e-9)).sum())
    return np.bincount(nearest, minlength=k), sums, moved


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("vec").to_pylist()), "<f8").reshape(len(batch), -1)


def packed(rows: DataFrame) -> DataFrame:
    """The vectors ``vec`` as bytes, which tasks read without a step per item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([v.tobytes() for v in x], pa.binary())], ["id", "vec"])
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, vec binary")


def placed(vectors: DataFrame, centers: np.ndarray) -> DataFrame:
    """The vectors with their nearest center (ties to the smaller id) and its squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                squares = _squares(_matrix(batch), centers)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(squares.argmin(axis=1), pa.int32()), pa.array(squares.min(axis=1))],
                                                 [*batch.schema.names, "cluster", "apart"])
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{types}, cluster int, apart double")


def _read_all(vectors: DataFrame, centers: np.ndarray, before: np.ndarray | None, border: int) -> tuple:
    """One pass over all vectors.  Each task sets aside its share of the ``border``
    vectors that are closest to changing their center, and adds up the others.

    Returns the numbers and sums of the others, how many of them moved, the least
    lead of a nearest center over the second nearest among them, and the border."""
    share = max(1, border // max(1, vectors.rdd.getNumPartitions()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, moved, least = np.zeros(len(centers), np.int64), np.zeros(centers.shape), 0, np.inf
        edge, near = np.empty((0, centers.shape[1])), np.empty((0, len(centers)))
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch)
            x, squares = np.concatenate([edge, x]), np.concatenate([near, _squares(x, centers)])
            two = np.sqrt(np.partition(squares, min(1, len(centers) - 1), axis=1)[:, :2])
            lead = two[:, 1] - two[:, 0] if len(centers) > 1 else np.full(len(x), np.inf)
            order = np.argsort(lead, kind="stable")
            edge, near, rest = x[order[:share]], squares[order[:share]], order[share:]
            if len(rest):
                more = _sums(x[rest], squares[rest], before)
                counts, sums, moved, least = counts + more[0], sums + more[1], moved + more[2], min(least, lead[rest[0]])
        yield pa.RecordBatch.from_pylist([{"counts": counts.tobytes(), "sums": sums.tobytes(), "moved": moved, "least": float(least),
                                           "edge": edge.tobytes()}])
    parts = vectors.select("vec").mapInArrow(run, "counts binary, sums binary, moved long, least double, edge binary").collect()
    return (sum(np.frombuffer(p["counts"], np.int64) for p in parts), sum(np.frombuffer(p["sums"]).reshape(centers.shape) for p in parts),
            sum(p["moved"] for p in parts), min(p["least"] for p in parts),
            np.concatenate([np.frombuffer(p["edge"]).reshape(-1, centers.shape[1]) for p in parts]))


def _settled(x: np.ndarray, centers: np.ndarray, most: int = 1_000) -> np.ndarray:
    """Centers after rounds over the vectors ``x`` alone."""
    before = None
    for _ in range(most):
        size, total, moved = _sums(x, _squares(x, centers), before)
        if not size.all() or before is not None and not moved:
            break
        before, centers = centers, total / size[:, None]
    return centers


def stable_centers(vectors: DataFrame, centers: np.ndarray, k: int, max_rounds: int) -> np.ndarray:
    """Centers whose clusters no vector leaves when each is moved to its cluster's mean.

    A vector keeps its nearest center while no center has gone farther than half that
    center's lead over the second nearest.  So after a pass over all vectors, rounds need
    only the ``BORDER`` vectors with the smallest leads, until a center has gone too far.
    Rounds over ``START`` vectors bring the centers near their place first."""
    start = vectors.select("vec").orderBy(F.xxhash64("vec"), "vec").limit(START).collect()
    centers = _settled(np.frombuffer(b"".join(r["vec"] for r in start)).reshape(len(start), -1), centers)
    before = None
    for _ in range(max_rounds):
        counts, sums, moved, least, edge = _read_all(vectors, centers, before, BORDER)
        start = centers
        while 2 * np.linalg.norm(centers - start, axis=1).max() < least or centers is start:
            more = _sums(edge, _squares(edge, centers), before)
            size, total, moved = counts + more[0], sums + more[1], moved + more[2]
            lost = k - int((size > 0).sum())
            if lost:  # a cluster without vectors starts anew at one of those farthest from their centers
                far = placed(vectors.select("vec"), centers).groupBy("vec").agg(F.max("apart").alias("apart"))
                far = far.orderBy(F.desc("apart"), "vec").limit(lost).collect()
                centers = np.stack([*(total[size > 0] / size[size > 0][:, None]), *(np.frombuffer(r["vec"]) for r in far)])
                before = None
                break
            if before is not None and not moved:
                return before
            before, centers, moved = centers, total / size[:, None], 0
    raise RuntimeError(f"vectors still change clusters after {max_rounds} passes")
