"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Filters of several widths run
over each window, the largest response of each filter is kept, and a softmax
layer turns these into a probability for each language; the text's
probabilities are the means over its windows, weighted by their length.  The
network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from faresight.llm.tables import lean, with_fields
from faresight.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 64
UNKNOWN = "und"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class ByteNetwork:
    """Filters as tables: ``taps[k][byte]`` is what a byte at offset k adds to
    the response of every filter."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.reach = np.repeat(WIDTHS, FILTERS)
        n = len(self.reach)
        self.taps = rng.normal(0, 0.3, (max(WIDTHS), 256, n)).astype(np.float32)
        self.dense = rng.normal(0, 0.1, (n, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)
        self._cut()

    def _cut(self) -> None:
        for k, tap in enumerate(self.taps):
            tap[:, self.reach <= k] = 0

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """[window, position, filter] for byte windows padded at the end."""
        length = windows.shape[1] - max(WIDTHS) + 1
        out = self.taps[0][windows[:, :length]]
        for k in range(1, max(WIDTHS)):
            out += self.taps[k][windows[:, k:k + length]]
        return out

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.classify(self.responses(windows[i:i + BATCH]).max(axis=1)) for i in range(0, len(windows), BATCH)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), dtype=np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 1) -> None:
        """Cross-entropy by Adam; each language weighs alike."""
        rng = np.random.default_rng(seed)
        weights = (1 / np.bincount(labels, minlength=len(self.languages)).clip(1))[labels]
        weights *= len(labels) / weights.sum()
        held = [self.taps, self.dense, self.bias]
        first, second = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
        step, columns = 0, np.arange(len(self.reach))
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), BATCH):
                own = order[i:i + BATCH]
                x = windows[own]
                response = self.responses(x)
                at = response.argmax(axis=1)
                pooled = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
                error = self.classify(pooled)
                error[np.arange(len(own)), labels[own]] -= 1
                error *= weights[own, None] / len(own)
                back = (error @ self.dense.T) * (pooled > 0)
                slopes = [np.zeros_like(self.taps), np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                for k in range(max(WIDTHS)):
                    np.add.at(slopes[0][k], (np.take_along_axis(x, at + k, axis=1), columns), back)
                step += 1
                for p, g, m, v in zip(held, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                self._cut()


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, with the text each is from and its length."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = -(-sizes // WINDOW)
    windows = np.zeros((int(counts.sum()), WINDOW + max(WIDTHS) - 1), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    lengths = np.full(len(owner), WINDOW)
    at = 0
    for text, count in zip(texts, counts):
        if count:
            data = np.zeros(count * WINDOW, dtype=np.uint8)
            data[:len(text)] = LOWER[np.frombuffer(text, dtype=np.uint8)]
            windows[at:at + count, :WINDOW] = data.reshape(count, WINDOW)
            lengths[at + count - 1] = len(text) - (count - 1) * WINDOW
            at += count
    return windows, owner, lengths


def train_network(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2_000,
                  epochs: int = 12) -> ByteNetwork:
    """Train on one window each of at most ``per_language`` texts a language.

    Texts are chosen, and their windows placed, by a hash of the text.  Rows
    without a text or a language are left out; at least one must remain."""
    data = F.col("text").cast("binary")
    place = F.pmod(F.xxhash64("text"), F.greatest(F.octet_length("text") - WINDOW + 1, F.lit(1))).cast("int")
    rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text != ''")
            .select("lang", F.substring(data, place + 1, F.lit(WINDOW)).alias("piece"), F.xxhash64(F.lit(7), "text").alias("draw")))
    # About four times as many texts as needed are drawn of each language, whatever its size, so one task can rank them.
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        raise ValueError("no labelled text to learn from")
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 4 * per_language / n))])
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).distinct()
    order = Window.partitionBy("lang").orderBy("draw", "piece")
    sample = drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).orderBy("lang", "n").collect()
    network = ByteNetwork(sorted({r.lang for r in sample}))
    windows, _, _ = cut_windows([bytes(r.piece) for r in sample])
    network.train(windows, np.array([network.languages.index(r.lang) for r in sample]), epochs)
    return network


def _predict(network: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = [t if t and letter else b"" for t, letter in zip(part["text"].to_pylist(), part["letter"].to_pylist())]
                windows, owner, lengths = cut_windows(texts)
                shares = np.zeros((len(texts), len(network.languages)))
                np.add.at(shares, owner, network.predict(windows) * lengths[:, None])
                shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)
                found += [network.languages[k] if t else UNKNOWN for t, k in zip(texts, shares.argmax(axis=1))]
                scores += shares.max(axis=1).clip(0, 1).tolist()
            yield pa.record_batch([batch["row"], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                  names=["row", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Columns row (all of ``docs``' other columns), lang_pred and score (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != text])
    return identify_rows(docs.select(others.alias("row"), F.col(text).alias("text")), network)


def identify_rows(rows: DataFrame, network: ByteNetwork) -> DataFrame:
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (rows.select("row", letter.alias("letter"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(lean(_predict(network)), with_fields(rows, ["row"], "lang_pred string, score double")))


def held_out(key: Column | str) -> Column:
    """A third of the keys, by checksum, that training never sees."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def with_known_language(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language at all."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return identify_rows(rows, network).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each text in ``documents``, learnt from two thirds of
    its labelled rows: doc_id, held_out, lang_pred and score."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    network = train_network(docs.where(~held_out("doc_id")))
    return identify(docs.select("doc_id", "text"), network).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
