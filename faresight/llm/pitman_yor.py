"""Score texts by a hierarchical Pitman-Yor model of word pairs.

Each preceding word has a restaurant.  Its customers are the words that follow
it, and every table that they open sends one customer to the restaurant that all
of them share, whose own parent gives every word the same chance.

1. Texts become blocks of a few million word numbers, kept as a table.
2. Blocks send their distinct word pairs to the restaurants, dealt by preceding
   word; a very frequent one has several branches, each with some of its dishes.
   There the tables are drawn by Gibbs sampling and sent back to the blocks.
3. The tables of each word are added up and seated in the shared restaurant in
   the same way.
4. Each block scores its documents with the averaged seating.

Pairs and counts cover all documents.  What is sent is packed into compressed
columns of numpy arrays, so Spark moves a few large rows instead of one for each word.
Words are told apart by 64-bit hashes; in one branch, followers by 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.shingles import SPREAD, mix, word_hashes
from faresight.llm.tables import with_fields
from faresight.session import keep
from faresight.sources.tables import read_table

BLOCK_TOKENS, PART_TOKENS = 1_000_000, 1_000_000
END = np.uint64(0)
HOT_SHARE = 1 / 1_000
DISCOUNT, STRENGTH = 0.8, 2.0
SWEEPS, WARM_UP = 6, 2
BLOCK = "ids array<{key}>, learn array<boolean>, docs binary, words binary, tokens binary, n long, n_words long, n_tokens long, block string"
ASK = "block string, kind string, part long, asked binary"
REPLY = "block string, kind string, part long, reply binary, n long, kinds long, guests double, tables double"


DOC = [("size", "<i8")]
WORD = [("word", "<u8"), ("n", "<i8")]
TOKEN = [("word", "<i4")]


def pack(dtype: list, *columns: np.ndarray) -> bytes:
    """Compress columns of numbers, the first bytes of all numbers before their second ones."""
    planes = [np.ascontiguousarray(c, dtype=t).view(np.uint8).reshape(len(c), -1).T.tobytes() for c, (_, t) in zip(columns, dtype)]
    return zstandard.compress(b"".join(planes), 1)


def unpack(dtype: list, *blobs: bytes) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The columns of all blobs together, and where the rows of each blob start."""
    size, parts, bounds = np.dtype(dtype).itemsize, {name: [] for name, _ in dtype}, [0]
    for blob in blobs:
        data, start = np.frombuffer(zstandard.decompress(blob), dtype=np.uint8), 0
        rows = len(data) // size
        bounds.append(bounds[-1] + rows)
        for name, kind in dtype:
            width = np.dtype(kind).itemsize
            plane = data[start:start + rows * width].reshape(width, rows)
            parts[name].append(np.ascontiguousarray(plane.T).view(kind).reshape(rows))
            start += rows * width
    return {name: np.concatenate(p) if p else np.zeros(0, dtype=dict(dtype)[name]) for name, p in parts.items()}, np.array(bounds)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of some documents at a time; each document closes with END."""
    ids, learn, hashes, sizes, held, number = [], [], [], [], 0, 0
    task = TaskContext.get().partitionId()

    def block() -> pa.RecordBatch:
        length = np.concatenate(sizes)
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        trained = np.repeat(np.array(learn, dtype=bool), length)
        counts = np.bincount(tokens[trained], minlength=len(words))
        packed = [pa.array([x], pa.binary()) for x in (pack(DOC, length), pack(WORD, words, counts), pack(TOKEN, tokens))]
        totals = [pa.array([x], pa.int64()) for x in (int(trained.sum()), len(words), len(tokens))]
        return pa.record_batch([pa.array([ids], pa.list_(key)), pa.array([learn], pa.list_(pa.bool_())), *packed, *totals,
                                pa.array([f"{task}-{number}"])],
                               names=["ids", "learn", "docs", "words", "tokens", "n", "n_words", "n_tokens", "block"])

    for batch in batches:
        key, start = batch.column(0).type, 0
        names, flags = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for found, first in word_hashes(batch.column(2)):
            docs = len(first) - 1
            hashes.append(np.insert(found, first[1:], END))
            sizes.append(np.diff(first) + 1)
            ids += names[start:start + docs]
            learn += flags[start:start + docs]
            start, held = start + docs, held + len(found) + docs
            if held >= BLOCK_TOKENS:
                yield block()
                ids, learn, hashes, sizes, held, number = [], [], [], [], 0, number + 1
    if ids:
        yield block()


class _Block:
    """One row of the blocks table as numpy arrays, with its distinct word pairs."""

    def __init__(self, row: dict, parts: dict, hot: dict):
        self.name, self.ids, self.learn = row["block"], row["ids"], np.array(row["learn"], dtype=bool)
        self.sizes, self.tokens = unpack(DOC, row["docs"])[0]["size"], unpack(TOKEN, row["tokens"])[0]["word"]
        self.words, self.counts = unpack(WORD, row["words"])[0].values()
        before = np.append(np.searchsorted(self.words, END), self.tokens[:-1])
        codes, self.pairs = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(codes, len(self.words))
        branches = np.ones(len(self.words), dtype=np.uint64)
        for word, number in hot.items():
            branches[self.words == np.uint64(word)] = number
        self.branches = branches[self.first]
        branch = mix(self.words)[self.second] % self.branches
        deal = {"pair": mix(self.words[self.first] + branch * SPREAD[0]) % np.uint64(parts["pair"]),
                "word": mix(self.words) % np.uint64(parts["word"])}
        self.order = {kind: np.argsort(to, kind="stable") for kind, to in deal.items()}
        self.deal = {kind: deal[kind][order].astype(np.int64) for kind, order in self.order.items()}

    def ask(self, kind: str, dtype: list, *columns: np.ndarray) -> pa.Table:
        """One row for each part that some of these words or pairs belong to."""
        order, deal = self.order[kind], self.deal[kind]
        starts = np.flatnonzero(np.append(True, deal[1:] != deal[:-1]))
        columns = [c[order] for c in columns]
        packed = [pack(dtype, *(c[a:b] for c in columns)) for a, b in zip(starts, np.append(starts[1:], len(deal)))]
        return pa.table([pa.array([self.name] * len(starts)), pa.array([kind] * len(starts)), pa.array(deal[starts]),
                         pa.array(packed, pa.binary())], names=["block", "kind", "part", "asked"])

    def replies(self, table: pa.Table, kind: str, dtype: list) -> dict[str, np.ndarray]:
        """What the parts sent back, in the order of the own words or pairs."""
        rows = sorted((r["part"], r["reply"]) for r in table.to_pylist() if r["kind"] == kind)
        values, _ = unpack(dtype, *(r for _, r in rows))
        back = np.empty_like(self.order[kind])
        back[self.order[kind]] = np.arange(len(back))
        return {name: column[back] for name, column in values.items()}


PAIR_ASK = [("first", "<u8"), ("second", "<u4"), ("n", "<u4"), ("base", "<f2"), ("branches", "<f4")]
PAIR_REPLY = [("gain", "<f4"), ("tables", "<f4")]
WORD_ASK = [("word", "<u8"), ("n", "<i8"), ("guests", "<f4"), ("opened", "<f4")]
WORD_REPLY = [("n", "<i8"), ("gain", "<f4"), ("opened", "<f4")]


def seat(guests: np.ndarray, room: np.ndarray, base: np.ndarray, branches: np.ndarray | int = 1, discount: float = DISCOUNT, strength: float = STRENGTH,
         sweeps: int = SWEEPS, seed: int = 1) -> np.ndarray:
    """Mean number of tables of each dish over Gibbs sweeps.

    ``guests`` counts the customers of each dish, ``room`` numbers its restaurant,
    and ``base`` is its chance in the parent.  One of several ``branches`` takes the
    others to have as many tables as itself.  In a sweep all customers of a dish
    leave and sit down again one by one, given the tables of the other dishes.  The
    chance of a new table allows for those still to come, who find less room at the
    old ones; the seating is accepted by the ratio that makes the draw exact.  After
    the 32nd, customers arrive in parties of a sixteenth of those already seated.
    """
    rng, tables = np.random.default_rng(seed), np.minimum(guests, 1).astype(np.float64)
    many = np.flatnonzero(guests > 1)
    many = many[np.argsort(-guests[many], kind="stable")]
    if not len(many):
        return tables
    count, chance, mean, old = guests[many], base[many], np.zeros(len(many)), None
    for sweep in range(sweeps):
        others = np.broadcast_to(branches, len(tables))[many] * (np.bincount(room, tables)[room[many]] - tables[many])
        now, weight, seated = np.ones(len(many)), np.zeros(len(many)), 1
        while active := int(np.searchsorted(-count, -seated)):
            party = np.minimum(max(1, seated // 16), count[:active] - seated)
            new = (strength + discount * (others[:active] + now[:active])) * chance[:active]
            free = seated - discount * now[:active]
            later = ((free + new + 1) / (free + new + count[:active] - seated)) ** discount
            either = new * later + free
            opened = rng.random(active) * either < new * later if seated < 32 else rng.binomial(party, new * later / either)
            weight[:active] += party * np.log(either) - opened * np.log(later)
            now[:active] += opened
            seated += max(1, seated // 16)
        take = np.ones(len(many), dtype=bool) if old is None else np.log(rng.random(len(many))) < weight - old
        old = np.where(take, weight, old if sweep else 0)
        tables[many] = np.where(take, now, tables[many])
        if sweep >= min(WARM_UP, sweeps - 1):
            mean += tables[many]
    tables[many] = mean / (sweeps - min(WARM_UP, sweeps - 1))
    return tables


def _reply(table: pa.Table, bounds: np.ndarray, columns: list, dtype: list, totals: tuple = (0, 0, 0.0, 0.0)) -> pa.Table:
    sums = [pa.array([t] + [type(t)(0)] * (table.num_rows - 1)) for t in totals]
    return pa.table([table["block"], table["kind"], table["part"],
                     pa.array([pack(dtype, *(c[a:b] for c in columns)) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()), *sums],
                    names=["block", "kind", "part", "reply", "n", "kinds", "guests", "tables"])


def _seat_pairs(table: pa.Table) -> pa.Table:
    asked, bounds = unpack(PAIR_ASK, *table["asked"].to_pylist())
    _, at, dish = np.unique(asked["first"] + mix(asked["second"].astype(np.uint64)), return_index=True, return_inverse=True)
    guests = np.bincount(dish, asked["n"]).astype(np.int64)
    _, room = np.unique(asked["first"][at], return_inverse=True)
    tables = seat(guests, room, np.exp2(asked["base"][at].astype(np.float64)), asked["branches"][at])
    once = np.zeros(len(dish))
    once[at] = tables
    return _reply(table, bounds, [(guests - DISCOUNT * tables)[dish], once], PAIR_REPLY)


def _seat_words(table: pa.Table) -> pa.Table:
    asked, bounds = unpack(WORD_ASK, *table["asked"].to_pylist())
    words, dish = np.unique(asked["word"], return_inverse=True)
    count, guests, opened = (np.bincount(dish, asked[c].astype(np.float64)) for c in ("n", "guests", "opened"))
    guests = np.rint(guests).astype(np.int64)
    # Every word has about one table here, so the chance of a new one is about the discount.
    tables = seat(guests, np.zeros(len(words), dtype=np.int64), np.full(len(words), 1 / (len(words) + 1)))
    return _reply(table, bounds, [count[dish], (guests - DISCOUNT * tables)[dish], opened[dish]], WORD_REPLY,
                  (int(count.sum()), int((count > 0).sum()), float(guests.sum()), float(tables.sum())))


def _scores(block: _Block, replies: pa.Table, totals: dict, schema: pa.Schema) -> pa.Table:
    """Sum the logarithms of each document's words."""
    pair, word = block.replies(replies, "pair", PAIR_REPLY), block.replies(replies, "word", WORD_REPLY)
    rest = STRENGTH + DISCOUNT * totals["tables"]
    shared = (word["gain"] + rest / (totals["kinds"] + 1)) / (STRENGTH + totals["guests"])
    seats = STRENGTH + word["n"][block.first]
    chance = (pair["gain"] + (STRENGTH + DISCOUNT * word["opened"][block.first]) * shared[block.second]) / seats
    plain = np.log10((word["n"] + 0.1) / (totals["n"] + 0.1 * (totals["kinds"] + 1)))
    starts = np.append(0, np.cumsum(block.sizes)[:-1])
    columns = [block.ids, block.sizes, np.add.reduceat((word["n"] > 0)[block.tokens].astype(np.int64), starts),
               np.full(len(starts), totals["n"]), np.add.reduceat(plain[block.tokens], starts),
               np.add.reduceat(np.log10(chance)[block.pairs], starts), ~block.learn]
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def language_scores(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under a model learnt from the rows where ``learn`` is true.

    Words lie between ASCII white space, A-Z in lower case; each text ends with an
    end mark, counted as a token.  Returns ``key``, n_tokens, n_known (tokens that
    occur in the learnt texts), train_tokens, base_score (independent words with 0.1
    added to each count), score (the model's) and held_out (not learnt from).  The
    perplexity of a text is ``10 ** (-score / n_tokens)``.

    A null text is empty: its end mark alone is scored.  Rows with a null ``learn``
    are not learnt from.  Repeated rows count and are scored each.  Other columns are
    ignored.  With nothing to learn from, all words are equally likely; an empty
    table gives no rows.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    key_type = docs.schema["key"].dataType.simpleString()
    blocks = keep(docs.mapInArrow(_blocks, BLOCK.format(key=key_type)), "blocks")
    size = blocks.agg(F.sum("n_tokens"), F.sum("n_words"), F.sum("n")).first()
    parts = {"pair": int((size[0] or 0) // PART_TOKENS) + 1, "word": int((size[1] or 0) // PART_TOKENS) + 1}
    least = max(HOT_SHARE * (size[2] or 0), PART_TOKENS / 8)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["words"]:
                words, counts = unpack(WORD, packed.as_py())[0].values()
                often = counts > HOT_SHARE * counts.sum()
                yield pa.record_batch([pa.array(words[often].view(np.int64)), pa.array(counts[often])], names=["word", "n"])

    # A word above the share is above it in some block, and at most 1 / HOT_SHARE words are.
    hot = {r["word"] % 2**64: int(r["n"] // least) + 1 for r in
           blocks.select("words").mapInArrow(frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .where(F.col("n") > least).collect()}

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = _Block(batch.slice(at, 1).to_pylist()[0], parts, hot)
                trained = np.repeat(block.learn, block.sizes)
                times = np.bincount(block.pairs[trained], minlength=len(block.first))
                base = np.log2((block.counts + 0.5) / (block.counts.sum() + 0.5 * len(block.words)))
                yield from block.ask("pair", PAIR_ASK, block.words[block.first], mix(block.words)[block.second].astype(np.uint32), times,
                                     base[block.second], block.branches).to_batches()

    pairs = keep(blocks.mapInArrow(ask_pairs, ASK).groupBy("part").applyInArrow(_seat_pairs, REPLY), "pair_tables")

    def ask_words(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(rows.to_pylist()[0], parts, hot)
        tables = block.replies(replies, "pair", PAIR_REPLY)["tables"]
        guests, opened = (np.bincount(end, tables, minlength=len(block.words)).astype(np.float32)
                          for end in (block.second, block.first))
        return block.ask("word", WORD_ASK, block.words, block.counts, guests, opened)

    words = keep(blocks.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(ask_words, ASK)
                 .groupBy("part").applyInArrow(_seat_words, REPLY), "word_tables")
    totals = {c: v or 0 for c, v in words.agg(*(F.sum(c).alias(c) for c in ("n", "kinds", "guests", "tables"))).first().asDict().items()}
    fields = with_fields(docs, ["key"], "n_tokens long, n_known long, train_tokens long, base_score double, score double, held_out boolean")

    def score(rows: pa.Table, replies: pa.Table) -> pa.Table:
        schema = pa.schema([("key", rows.schema.field("ids").type.value_type)] + [
            (c, pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")] + [
            ("base_score", pa.float64()), ("score", pa.float64()), ("held_out", pa.bool_())])
        return _scores(_Block(rows.to_pylist()[0], parts, hot), replies, totals, schema)

    return (blocks.groupBy("block").cogroup(pairs.unionByName(words).groupBy("block")).applyInArrow(score, fields)
            .withColumnRenamed("key", key))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the ``documents`` table, learnt from nine tenths of it."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return language_scores(read_table(spark, data_dir, "documents", ["doc_id", "text"]), learn).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
