"""Prepare the ``documents`` table for training, one filter after the other.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
before the next stage reads it.  All but the last return the columns of docs:

- language: documents without any language go;
- lines: lines that recur across documents go, and n_chars follows the text;
- near_duplicates: of each group of similar documents one stays;
- decontamination: documents with benchmark passages go;
- packing: every remaining document gets a place in a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.decontaminate import without_contaminated
from faresight.llm.language import held_out, train_network, with_known_language
from faresight.llm.line_templates import drop_recurring_lines
from faresight.llm.near_dedup import without_near_copies
from faresight.llm.packing import pack_texts
from faresight.session import keep
from faresight.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return with_known_language(docs, train_network(docs.where(~held_out("doc_id"))))


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cleaned = drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_texts(docs)


STAGES = [("language", language), ("lines", lines), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
