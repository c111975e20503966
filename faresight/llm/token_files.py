"""Tokenise documents into compact binary files, in key order.

Each task writes the documents of its key range to files of its own and
returns one row for each file.  Spark stores these rows as the manifest, so
files of failed or repeated attempts are never listed, and a reader starts
from the manifest.

A file holds five arrays, each after its length in bytes (unsigned 64-bit,
little-endian): keys, key validity, ends (the number of ids up to each
document's end), block offsets and Simple-8b words.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm import simple8b
from faresight.session import keep, scratch_path
from faresight.sources.tables import read_table

END_ID = 2
FILE_IDS = 2_000_000
CACHED_WORDS = 1_000_000
KINDS = (np.int64, np.uint8, np.int64, np.int64, np.uint64)
MANIFEST = "part int, file int, path string, n_docs long, n_ids long"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of recent words.

    For lower-casing tokenizers that drop white space and never join across
    it, this gives the ids of the whole text.  Words are told apart at ASCII
    white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.final = np.array([(token or "").endswith("</w>") for token in tokens])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.edges = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.uint32)

    def keep_recurring(self) -> None:
        """Forget words that a single call of ``encode`` has met, and those kept before but not met since.
        Most words of a corpus are such, and a waiting process would hold them for nothing."""
        recurs, sizes = self.uses > 1, np.diff(self.edges)
        self.ids = self.ids[np.repeat(recurs, sizes)]
        self.edges = np.insert(np.cumsum(sizes[recurs]), 0, 0)
        words = pa.array(compress(self.known, recurs), pa.string())
        self.known = {}  # the old words go before new copies are made: scattered among free places, they would hold these too
        self.known = dict(zip(words.to_pylist(), range(len(words))))
        self.uses = np.ones(len(self.known), dtype=np.uint32)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = [code.ids for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(codes), dtype=np.uint32), np.fromiter(map(len, codes), dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those of letters only in groups, as each ends in
        one word-final token."""
        plain, other = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        ids, _ = self._ids([" ".join(plain[i:i + 20]) for i in range(0, len(plain), 20)])
        sizes = np.diff(np.flatnonzero(self.final[ids]), prepend=-1)
        if len(sizes) != len(plain):
            ids, sizes = self._ids(plain)
        more, counts = self._ids(other)
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids, more])
        self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(np.concatenate([sizes, counts]))])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), dtype=np.uint32)])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by ``end``, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > CACHED_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        self.uses[numbers] += 1
        numbers = numbers[coded.indices.to_numpy(zero_copy_only=False)]
        ends = np.cumsum(counts)
        starts = np.insert(self.edges[numbers], ends, len(self.ids))
        lengths = np.insert(self.edges[numbers + 1] - self.edges[numbers], ends, 1)
        after = np.cumsum(lengths)
        ids = np.append(self.ids, np.uint32(end))[np.repeat(starts - after + lengths, lengths) + np.arange(lengths.sum())]
        return ids, np.diff(after[ends + np.arange(len(ends))], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each process, so later tasks know the words of earlier ones."""
    return WordEncoder(path)


def _write_file(path: str, arrays: list[np.ndarray]) -> None:
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    with system.open_output_stream(place) as out:
        for array, kind in zip(arrays, KINDS):
            data = np.ascontiguousarray(array, dtype=np.dtype(kind).newbyteorder("<")).tobytes()
            out.write(len(data).to_bytes(8, "little") + data)


def read_file(path: str) -> tuple[list, np.ndarray, np.ndarray]:
    """Keys (None where null), all ids, and the number of ids up to each document's end."""
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_stream(place) as source:
        keys, valid, ends, offsets, words = (
            np.frombuffer(source.read(int.from_bytes(source.read(8), "little")), dtype=np.dtype(kind).newbyteorder("<"))
            for kind in KINDS)
    ids = simple8b.decode(words, offsets, int(ends[-1]) if len(ends) else 0)
    return [k if v else None for k, v in zip(keys.tolist(), valid)], ids.astype("<u4"), ends


def _write(tokenizer: str, folder: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder, held, number = TaskContext.get(), word_encoder(tokenizer), [], 0

        def flush() -> pa.RecordBatch:
            keys = pa.concat_arrays([h[0] for h in held])
            ids, ends = np.concatenate([h[1] for h in held]), np.cumsum(np.concatenate([h[2] for h in held]))
            path = f"{folder}/{task.partitionId():06d}-{number:06d}-{task.taskAttemptId()}.ids"
            words, offsets = simple8b.encode(ids)
            _write_file(path, [keys.fill_null(0).to_numpy(), keys.is_valid().to_numpy(zero_copy_only=False), ends, offsets, words])
            row = {"part": task.partitionId(), "file": number, "path": path, "n_docs": len(keys), "n_ids": len(ids)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                held.append((part["key"].cast(pa.int64()), *encoder.encode(part["text"], end)))
                if sum(len(h[1]) for h in held) >= FILE_IDS:
                    yield flush()
                    held, number = [], number + 1
        if held:
            yield flush()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end: int = END_ID) -> DataFrame:
    """Write the ids of all texts below ``folder`` and return the manifest.

    ``tokenizer`` is the path of a word-level ``tokenizers`` file that every
    machine can read; ``end`` is appended to each document.  Keys are integers;
    documents follow in ascending order of key, null keys first.  A null text
    counts as empty.  The manifest has one row for each file: part, file, path,
    n_docs, n_ids and start, the number of ids in all files before it.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    files = keep(rows.mapInArrow(_write(tokenizer, folder, end), MANIFEST), "token_manifest")
    return files.withColumn("start", F.sum("n_ids").over(Window.orderBy("part", "file")) - F.col("n_ids"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            keys, ids, ends = read_file(path)
            starts = np.concatenate([[0], ends[:-1]])
            checks = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(starts + first, pa.int64()),
                                   pa.array(ends - starts, pa.int64()), pa.array(checks, pa.int64())],
                                  names=["key", "start", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each document in the files: ``key``, start (ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers)."""
    files = manifest.select("path", "start")
    rows = files.repartition(max(1, manifest.count())).mapInArrow(_read, "key long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and read them back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in $TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return read_token_files(write_token_files(docs, scratch_path(spark, "token_files"), tokenizer))
