"""Text indexing and retrieval.

Pages become text chunks with hashed TF-IDF vectors (a vector table).
Retrieval scores documents against a query text by the IDF-weighted count of
shared word shingles (five consecutive words, white space collapsed).  The
score is computed through an inverted index: query shingles are joined to
document shingles on their hash, so only pairs that share a shingle are ever
formed.  The more documents hold a shingle, the less it weighs.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.corpus.text import chunk_documents
from faresight.operators.joins import bounded_broadcast
from faresight.sources.tables import read_table, spread

SHINGLE_WORDS = 5


def strip_html(col: Column) -> Column:
    """Visible text of an HTML page: scripts, styles and tags removed,
    entities for blanks and ampersands decoded, white space collapsed."""
    no_code = F.regexp_replace(col, "(?is)<(script|style)[^>]*>.*?</\\1>", " ")
    no_tags = F.regexp_replace(no_code, "(?s)<[^>]*>", " ")
    decoded = F.regexp_replace(F.regexp_replace(no_tags, "&nbsp;", " "), "&amp;", "&")
    return F.trim(F.regexp_replace(decoded, "\\s+", " "))


def index_pages(pages: DataFrame, width: int = 400, num_features: int = 512) -> DataFrame:
    """One row per chunk of a page's text: page id, chunk number, text and
    an L2-normalised TF-IDF vector (as an array of floats)."""
    text = pages.select(F.col("page_id").alias("text_id"), strip_html(F.col("html")).alias("body"))
    chunks = chunk_documents(text, width).where(F.length("chunk") > 0).select(
        F.col("text_id").alias("page_id"), "chunk_no", F.col("chunk").alias("text"))
    pipe = Pipeline(stages=[RegexTokenizer(inputCol="text", outputCol="_tok", pattern="\\W+"),
                            HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=num_features),
                            IDF(inputCol="_tf", outputCol="_idf"),
                            Normalizer(inputCol="_idf", outputCol="_vec", p=2.0)])
    chunks = chunks.persist()
    model = pipe.fit(chunks)
    out = model.transform(chunks)
    return out.select("page_id", "chunk_no", "text", vector_to_array("_vec", "float32").alias("embedding"))


def index_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages as text chunks with TF-IDF vectors (a vector table)."""
    return index_pages(spread(read_table(spark, data_dir, "pages")))


def shingle_pattern(n: int) -> str:
    """A zero-width match at every word start capturing the next ``n`` words
    (words separated by single blanks)."""
    return rf"(?<![^ ])(?=([^ ]+(?: [^ ]+){{{n - 1}}}))"


def shingles(df: DataFrame, id_col: str, text_col: str, n: int = SHINGLE_WORDS, keep: DataFrame | None = None
             ) -> DataFrame:
    """Distinct hashed n-word shingles of each text (white space collapsed);
    with ``keep``, only shingles found in it (a semi join applied before the
    de-duplication, so most rows are dropped early)."""
    norm = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"\s+", " "))
    grams = F.regexp_extract_all(norm, F.lit(shingle_pattern(n)), 1)
    out = df.select(id_col, F.explode(grams).alias("_g")).select(id_col, F.xxhash64("_g").alias("sh"))
    if keep is not None:
        out = out.join(keep, "sh", "left_semi")
    return out.distinct()


def retrieve_similar(docs: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query (item_id, text): the ``k`` documents with the highest
    score, ties by doc id; queries with fewer scored documents are filled
    with the smallest remaining doc ids at score 0."""
    spark = docs.sparkSession
    q = shingles(queries, "item_id", "text")
    q_keys = bounded_broadcast(q.select("sh").distinct())
    d = shingles(docs, "doc_id", "text", keep=q_keys).persist()
    n_docs = docs.count()
    df_counts = d.groupBy("sh").agg(F.count(F.lit(1)).alias("df"))
    weights = df_counts.withColumn("w", F.log((n_docs + 1) / F.col("df")))
    scored = (q.join(weights, "sh").join(d, "sh").groupBy("item_id", "doc_id")
              .agg(F.sum("w").alias("score")))
    w = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).persist()
    # queries with fewer than k scored documents: fill with the smallest
    # other doc ids (at most k per query are needed, so k smallest + k suffice)
    fill_ids = [r[0] for r in docs.select("doc_id").orderBy("doc_id").limit(2 * k).collect()]
    have = top.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    short = queries.select("item_id").join(have, "item_id", "left").where(F.coalesce("n", F.lit(0)) < k)
    fill = (short.withColumn("doc_id", F.explode(F.array(*[F.lit(i) for i in fill_ids]).cast("array<bigint>")))
            .join(top.select("item_id", "doc_id"), ["item_id", "doc_id"], "left_anti")
            .withColumn("score", F.lit(0.0)))
    wf = Window.partitionBy("item_id").orderBy("doc_id")
    fill = fill.withColumn("rank", (F.coalesce("n", F.lit(0)) + F.row_number().over(wf)).cast("int")).where(
        F.col("rank") <= k).select("item_id", "doc_id", "score", "rank")
    out = top.select("item_id", "doc_id", "score", F.col("rank").cast("int")).unionByName(fill)
    return out.select("item_id", "rank", "doc_id", F.col("score").cast("double"))


def retrieve_benchmark_passages_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five documents most like each benchmark text."""
    return retrieve_similar(spread(read_table(spark, data_dir, "documents", ["doc_id", "text"])),
                            read_table(spark, data_dir, "benchmark"), k)
