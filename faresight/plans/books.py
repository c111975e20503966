"""Book-search ingestion: paged API responses to a parent table of book
records and linked child tables for every list, with a load record, and a
profile of the loaded tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators.aggregates import top_k
from faresight.sources.nested import load_audit, normalize_nested, record_id
from faresight.sources.tables import read_table
from faresight.session import scratch_path

BOOK_TABLES = ["books", "books__author_name", "books__author_key", "books__language", "books__ia",
               "books__editions__docs", "books__editions__docs__language"]


def served_pages(pages: DataFrame) -> DataFrame:
    """The pages that count: offsets below ``num_found``, a page fetched
    twice taken once (the latest fetch), and nothing after a query's first
    empty page."""
    in_range = pages.where(F.col("page_offset") < F.col("num_found"))
    w = Window.partitionBy("search_query", "page_offset").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    latest = in_range.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    empty = (latest.where(F.coalesce(F.size("docs"), F.lit(0)) <= 0).groupBy("search_query")
             .agg(F.min("page_offset").alias("_end")))
    return (latest.join(empty, "search_query", "left")
            .where(F.col("_end").isNull() | (F.col("page_offset") < F.col("_end"))).drop("_end"))


def book_records(pages: DataFrame) -> DataFrame:
    """One row per distinct (search_query, key): its first occurrence in
    offset order, with a stable id."""
    recs = served_pages(pages).select("search_query", "page_offset", F.posexplode("docs").alias("pos", "doc"))
    w = Window.partitionBy("search_query", F.col("doc.key")).orderBy("page_offset", "pos")
    first = recs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return first.select("search_query", F.col("doc.key").alias("key"), "doc",
                        record_id(F.col("search_query"), F.col("doc.key")).alias("_id"))


def normalize_books(records: DataFrame, load_id: str) -> dict[str, DataFrame]:
    tables = normalize_nested(records, "books", "doc", ["search_query"], "_id", load_id)
    return {name: tables[name] for name in BOOK_TABLES if name in tables}


def ingest_book_search(spark: SparkSession, pages: DataFrame, root: str, load_id: str | None = None
                       ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write (replace) the parent and child tables under ``root`` and append
    the load record; return the written tables and the record."""
    load_id = load_id or uuid.uuid4().hex
    # the kept records feed every table: select them once
    staged = f"{root}/_records"
    book_records(pages).write.mode("overwrite").parquet(staged)
    tables = normalize_books(spark.read.parquet(staged), load_id)
    written = {}
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    audit = load_audit(written, load_id)
    audit.write.mode("append").parquet(f"{root}/_loads")
    return written, spark.read.parquet(f"{root}/_loads").where(F.col("load_id") == load_id)


def parent_summary(records: DataFrame) -> DataFrame:
    """Per kept record: its key fields, whether it has editions, and the
    lengths of its author-name and language lists (0 when null or empty)."""
    def length(col: str):
        return F.greatest(F.coalesce(F.size(F.col(f"doc.{col}")), F.lit(0)), F.lit(0)).cast("int")

    return records.select("search_query", "key", F.col("doc.title").alias("title"),
                          F.col("doc.first_publish_year").cast("int").alias("first_publish_year"),
                          F.col("doc.editions").isNotNull().alias("has_editions"),
                          length("author_name").alias("n_author_names"), length("language").alias("n_languages"))


def _ingest(spark: SparkSession, data_dir: str, root: str | None = None):
    return ingest_book_search(spark, read_table(spark, data_dir, "book_pages"), root or scratch_path(spark, "books"))


def ingest_book_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables; return the kept parent records with their list
    sizes."""
    root = scratch_path(spark, "books")
    _ingest(spark, data_dir, root)
    return parent_summary(spark.read.parquet(f"{root}/_records"))


def book_child_authors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author-name child table of the kept book records, with their keys."""
    tables, _ = _ingest(spark, data_dir)
    books = tables["books"].select("_id", "search_query", "key")
    authors = tables["books__author_name"]
    return authors.join(books, authors["_parent_id"] == books["_id"], "inner").select(
        "search_query", "key", "list_idx", "value")


def book_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load record of one book-search ingestion: rows per written table."""
    _, audit = _ingest(spark, data_dir)
    return audit.select("table_name", "row_count", "load_id")


def book_search_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Top 15 author names, top 10 language codes (ties by value in binary
    order), parents per publication year 1900-2024, and a summary."""
    def ranked(child: str, k: int, section: str) -> DataFrame:
        counts = tables[child].groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        return top_k(counts, [F.col("n").desc(), F.col("value").asc()], k).select(
            F.lit(section).alias("section"), "value", "n", F.col("rank").cast("int"))

    books = tables["books"]
    years = (books.where(F.col("first_publish_year").between(1900, 2024)).groupBy("first_publish_year")
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("year").alias("section"), F.col("first_publish_year").cast("string").alias("value"), "n",
                     F.lit(None).cast("int").alias("rank")))
    parts = [books.agg(F.count(F.lit(1)).alias("n")).select(F.lit("books").alias("value"), "n"),
             tables["books__author_key"].agg(F.count_distinct("value").alias("n")).select(
                 F.lit("distinct_authors").alias("value"), "n"),
             tables["books__language"].agg(F.count_distinct("value").alias("n")).select(
                 F.lit("distinct_languages").alias("value"), "n")]
    summary = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        F.lit("summary").alias("section"), "value", F.col("n").cast("bigint"), F.lit(None).cast("int").alias("rank"))
    return (ranked("books__author_name", 15, "author").unionByName(ranked("books__language", 10, "language"))
            .unionByName(years).unionByName(summary))


def book_search_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top authors and languages, books per year and a summary of the loaded tables."""
    tables, _ = _ingest(spark, data_dir)
    return book_search_profile(tables)
