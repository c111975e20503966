"""How far each source's vocabulary departs from the other sources of its language.

1. Terms are found by refining prefixes.  A first scan counts, for prefixes of a
   few bytes, the documents that hold them.  Prefixes in too few documents are
   discarded with all that they begin, the others are extended, and so on until
   only complete terms remain.  What survives travels to the next scan as a bitmap
   of fixed size: a false hit costs a little counting, never a result.
2. The terms kept are counted for each source, inside the tasks first.
3. Sources are compared in Spark SQL.  Two of them meet only over the terms that
   both use; all other terms enter through sums of each source alone.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import keep
from faresight.sources.tables import read_table

FIRST_BYTES, MAP_BYTES = 8, 16 * 1024 * 1024
FLUSH_TERMS = 600_000
# Lower-cases A-Z and blanks every other ASCII character that is no letter.
TO_TERMS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
MORE = b"."


def _hits(bits: np.ndarray, lang: str, terms: list[bytes]) -> Iterator[bool]:
    """Whether the bitmap has each term (or prefix that ends in MORE)."""
    start = zlib.crc32(lang.encode() + b"\0")
    for term in terms:
        at = zlib.crc32(term, start) % (8 * MAP_BYTES)
        yield bool(bits[at >> 3] >> (at & 7) & 1)


def _rows(columns: list[list], types: dict) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _count_prefixes(low: int, high: int, alive):
    """Count the documents with each term of ``low`` + 1 to ``high`` bytes, and those with
    the first ``high`` bytes of a longer one, where the first ``low`` bytes are alive."""
    types = {"lang": pa.string(), "term": pa.binary(), "docs": pa.int64()}

    def flush(docs: dict) -> Iterator[pa.RecordBatch]:
        for lang, counts in docs.items():
            terms = [w for w in counts if len(w) <= high or w.endswith(MORE)]
            if low:
                hits = _hits(alive.value, lang, [w[:low] + MORE for w in terms])
                terms = [w for w, hit in zip(terms, hits) if hit]
            yield _rows([[lang] * len(terms), terms, [counts[w] for w in terms]], types)
        docs.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
                found = set(text.as_py().translate(TO_TERMS).split())
                if low:
                    found = {w for w in found if len(w) > low}
                docs[lang].update(found)
                docs[lang].update({w[:high] + MORE for w in found if len(w) > high})
                if sum(map(len, docs.values())) > FLUSH_TERMS:
                    yield from flush(docs)
        yield from flush(docs)
    return run


def _count_terms(kept):
    """Count the occurrences of the kept terms in each source."""
    types = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64()}

    def flush(words: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in words.items():
            terms = [w for w, hit in zip(counts, _hits(kept.value, lang, list(counts))) if hit]
            yield _rows([[lang] * len(terms), [source] * len(terms), terms, [counts[w] for w in terms]], types)
        words.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = defaultdict(Counter)
        for batch in batches:
            groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
            for group, text in zip(groups, batch["text"].cast(pa.large_binary())):
                words[group].update(text.as_py().translate(TO_TERMS).split())
                if sum(map(len, words.values())) > FLUSH_TERMS:
                    yield from flush(words)
        yield from flush(words)
    return run


def _bitmap(prefixes: DataFrame) -> np.ndarray:
    """One bit for the checksum of each (lang, prefix); as large for any number of them."""
    at = F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), "term")) % (8 * MAP_BYTES)
    parts = (prefixes.select(at.alias("at")).groupBy(F.floor(F.col("at") / 32_768).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("at") % 32_768).alias("bits")))
    bits = np.zeros((MAP_BYTES // 4_096, 4_096), dtype=np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def kept_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """Counts (lang, source, term, n) of the terms that at least ``least`` documents
    of a language hold."""
    share = docs.sparkSession.sparkContext.broadcast
    low, high, alive, kept = 0, FIRST_BYTES, None, None
    while True:
        counted = docs.mapInArrow(_count_prefixes(low, high, alive), "lang string, term binary, docs long")
        often = keep(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
                     .select("lang", "term"), "prefixes")
        longer = F.endswith("term", F.lit(MORE))
        whole = often.where(~longer)
        kept = kept.unionByName(whole) if kept else whole
        if often.where(longer).isEmpty():
            break
        alive = share(_bitmap(often.where(longer)))
        low, high = high, 4 * high
    return (docs.mapInArrow(_count_terms(share(_bitmap(kept))), "lang string, source string, term binary, n long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(kept, ["lang", "term"], "left_semi"))


def _share(n: str, size: str) -> F.Column:
    """Occurrences in billionths of a group's, every kept term counted once more."""
    return F.expr(f"cast(1 + (cast(1000000000 as decimal(10)) * ({n} + 1)) div ({size} + v) as long)")


def _apart(p: str, q: str) -> str:
    """Squared difference of two shares over the second.  Shares of a group add up to
    about a billion, so these and their sums stay below 2**63."""
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Terms are runs of letters (ASCII ones and all other characters), A-Z in lower
    case, held by at least ``least`` documents of the language.  Returns lang, source, part,
    item, value and rank.  In part ``pair`` item is each other source of the
    language and value how far the two are apart over all terms.  In part ``term``
    item is one of the ``top`` terms that the source uses more than its language
    does.  Rank 1 has the largest value; ties follow the order of item.

    Null texts, languages and sources count as empty ones.  Repeated rows are
    documents of their own.  An empty table gives no rows, and a language without
    terms pairs with value 0.  Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    terms = keep(kept_terms(docs, least), "kept_terms")
    totals = keep(terms.groupBy("lang", "term").agg(F.sum("n").alias("total")), "term_totals")
    langs = totals.groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("lang_size"))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = keep(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
                  .na.fill(0, ["size", "v", "lang_size"]).withColumn("none", F.when(F.col("v") > 0, _share("0", "size"))),
                  "groups")
    shares = keep(terms.join(totals, ["lang", "term"]).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share("n", "size").alias("p"), _share("total", "lang_size").alias("q")), "shares")

    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                       F.expr(_apart("p", "q")).alias("value"))

    one, other = (groups.select("lang", F.col("source").alias(s), F.col("none").alias(z), "v")
                  for s, z in (("source", "p0"), ("item", "q0")))
    pairs = one.join(other.drop("v"), "lang").where("source != item")
    levels = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    alone = levels.join(pairs, ["lang", "source"]).select(
        "lang", "source", "item", F.expr(f"times * ({_apart('p', 'q0')} - {_apart('p0', 'q0')})").alias("value"))
    reverse = levels.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "times").join(pairs, ["lang", "item"]).select(
        "lang", "source", "item", F.expr(f"times * ({_apart('p0', 'q')} - {_apart('p0', 'q0')})").alias("value"))
    both = (shares.select("lang", "term", "source", "p", F.col("none").alias("p0"))
            .join(shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("q0")),
                  ["lang", "term"]).where("source != item")
            .select("lang", "source", "item", F.expr(f"{_apart('p', 'q')} - {_apart('p', 'q0')} - {_apart('p0', 'q')} + {_apart('p0', 'q0')}")
                    .alias("value")))
    every = pairs.select("lang", "source", "item", F.expr(f"coalesce(v * ({_apart('p0', 'q0')}), 0)").alias("value"))
    between = (every.unionByName(alone).unionByName(reverse).unionByName(both).groupBy("lang", "source", "item")
               .agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = "row_number() over (partition by lang, source order by value desc, item)"
    return (own.withColumn("rank", F.expr(order)).where(F.col("rank") <= top)
            .unionByName(between.withColumn("rank", F.expr(order)))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of the ``documents`` table whose language use stands out."""
    return source_divergence(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))
