"""Jobs return everything they should, also after a crash or for common values."""

import os

import pytest
from pyspark.sql import functions as F

from faresight.ml.retrieval import retrieve_similar
from faresight.plans.ingest import MONTHLY_COLUMNS, read_monthly_trip_files
from faresight.session import scratch_path
from faresight.sources.landing import land_new_files, landed_files


def test_a_passage_that_many_documents_hold_is_found(spark):
    passage = "seven wise owls look down on twelve tall trees"
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(
        F.concat_ws(" ", *[F.sha1(F.concat(F.col("id").cast("string"), F.lit(str(k))).cast("binary")) for k in range(8)]),
        F.when(F.col("id") >= 940, F.lit(" " + passage)).otherwise("")).alias("text"))
    found = retrieve_similar(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"])] == [940, 941, 942, 943, 944]
    assert all(r.score > 0 for r in found)


def test_unreadable_monthly_files_are_reported(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").limit(20)
    rows.write.parquet(str(tmp_path / "yellow_tripdata_2024-01.parquet"))
    (tmp_path / "yellow_tripdata_2024-02.parquet").write_bytes(b"not a table" * 9)  # deliberately corrupted for the test
    out, skipped = read_monthly_trip_files(spark, str(tmp_path), "2024-01-01", "2024-04-01", "2024-05-01 00:00:00", ("yellow",))
    assert out.columns == MONTHLY_COLUMNS and out.count() == 20
    assert [os.path.basename(p) for p in skipped] == ["yellow_tripdata_2024-02.parquet", "yellow_tripdata_2024-03.parquet"]


def test_a_replayed_landing_batch_lands_once(spark, tmp_path):
    source, landed, log = str(tmp_path / "source"), scratch_path(spark, "landed"), scratch_path(spark, "landing_log")
    rows = spark.range(10).select("id", F.concat(F.lit("f"), F.col("id") % 2).alias("source_file"))
    rows.write.partitionBy("source_file").parquet(source)
    # A checkpoint without the first batch's commit is what a crash leaves; a new one makes the batch run again too.
    for checkpoint in ("first", "second"):
        land_new_files(spark, source, rows.schema, landed, log, scratch_path(spark, checkpoint))
    assert sorted(r.id for r in spark.read.parquet(landed).collect()) == list(range(10))
    assert {(r.file_name, r.row_count) for r in landed_files(spark, log).collect()} == {("f0", 5), ("f1", 5)}
