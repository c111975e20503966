"""Find benchmark passages in documents.

All windows of consecutive benchmark words form one Aho-Corasick automaton,
whose alphabet is the benchmark's vocabulary.  Each document is scanned once,
word by word; hits are kept as ranges of words and mapped back to character
offsets of the original text.

Words are runs of digits, letters and all characters beyond ASCII, with A-Z in
lower case, so punctuation and spacing don't hide a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.tables import with_fields
from faresight.session import keep
from faresight.sources.tables import read_table

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 13
AUTOMATON_BYTES = 4_000_000

FOUND = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.list_(pa.int64())))])
FOUND_DDL = ("struct<n_words: bigint, ranges: array<array<bigint>>, items: array<string>, "
             "spans: array<array<bigint>>>")


def build_automaton(items: list[tuple[str, bytes]], window: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """Vocabulary and automaton over all windows of the items' words.

    The value of a window is its length and the ids of the items that hold it."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in WORD.findall(text.lower())]
        for start in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[start:start + window]), set()).add(item)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, held in windows.items():
        automaton.add_word(words, (len(words), held))
    automaton.make_automaton()
    return vocabulary, automaton


def _joined(ranges: list) -> list[list[int]]:
    """Overlapping and touching ranges [start, end) made one."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _character_spans(text: bytes, ranges: list[list[int]]) -> list[list[int]]:
    places = [m.span() for m in WORD.finditer(text.lower())]
    spans, at, chars = [], 0, 0
    for edge in (x for start, end in ranges for x in (places[start][0], places[end - 1][1])):
        chars, at = chars + len(text[at:edge].decode("utf-8", "replace")), edge
        spans.append(chars)
    return [list(x) for x in zip(spans[::2], spans[1::2])]


def _scan(items, window: int, last: bool):
    """Scan documents; ``last`` adds character spans and drops the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, automaton = build_automaton(items.value, window)
        for batch in batches:
            found = []
            for text, before in zip(batch["text"].to_pylist(), batch["found"].to_pylist()):
                text = text or b""
                words = WORD.findall(text.lower())
                ranges, held = before["ranges"] if before else [], set(before["items"] if before else ())
                if len(automaton):
                    for end, (length, ids) in automaton.iter(tuple(map(vocabulary.get, words, repeat(0)))):
                        ranges.append([end + 1 - length, end + 1])
                        held |= ids
                ranges = _joined(ranges) if ranges else ranges
                found.append({"n_words": len(words), "ranges": ranges, "items": sorted(held),
                              "spans": _character_spans(text, ranges) if last and ranges else []})
            columns = {"row": batch["row"], "found": pa.array(found, FOUND)} | ({} if last else {"text": batch["text"]})
            yield pa.record_batch(list(columns.values()), names=list(columns))
    return run


def _find(rows: DataFrame, items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Columns (row, found) for rows (row, text).

    Benchmarks of more than ``AUTOMATON_BYTES`` are scanned for in parts, one
    automaton after the other, and each part adds to what the last one found."""
    items = keep(items.select(F.col(key).cast("string").alias("item"), F.col(text).cast("binary").alias("text"))
                 .where("item is not null and text is not null"), "benchmark_items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // AUTOMATON_BYTES) or 1
    rows = rows.select("row", F.col("text").cast("binary").alias("text"), F.lit(None).cast(FOUND_DDL).alias("found"))
    for part in range(parts):
        own = items.where(F.pmod(F.hash("item"), F.lit(parts)) == part).select("item", "text").collect()
        shared = rows.sparkSession.sparkContext.broadcast([(r.item, bytes(r.text)) for r in own])
        last = part == parts - 1
        more = f"found {FOUND_DDL}" + ("" if last else ", text binary")
        rows = rows.mapInArrow(_scan(shared, window, last), with_fields(rows, ["row"], more))
        rows = rows if last else keep(rows, "scanned")
    hit = F.aggregate("found.ranges", F.lit(0).cast("bigint"), lambda n, r: n + r[1] - r[0])
    return rows.withColumn("n_hit", hit)


def _contaminated(percent: int) -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("found.n_words"))


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, percent: int = 5) -> DataFrame:
    """Which benchmark items occur in which documents, and where.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  A document's word is hit if it lies in an occurrence of a
    window; the document is contaminated if at least one word and ``percent``
    % of its words are hit.  Returns one row per row of ``docs``: ``key``,
    n_words, n_hit, n_items, items_sha256 (of the sorted ids, joined by
    commas), contaminated, item_ids and spans (start and end of each passage in
    characters of the text).

    Null and blank texts have no words and are clean.  Items without an id or
    words are ignored; rows that repeat an item's id count as one item.
    """
    rows = docs.select(F.struct(F.col(key).alias("key")).alias("row"), F.col(text).alias("text"))
    found = _find(rows, items, item_key, item_text, window)
    return found.select(
        F.col("row.key").alias(key), "found.n_words", "n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
        _contaminated(percent).alias("contaminated"), F.col("found.items").alias("item_ids"), "found.spans")


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                         item_text: str = "text", window: int = WINDOW, percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return _find(rows, items, item_key, item_text, window).where(~_contaminated(percent)).select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                         read_table(spark, data_dir, "benchmark"))
