"""Landing of new files: a file stream over the source folder with an
``availableNow`` trigger.  The stream's checkpoint records every file already
processed, so a rerun (or a restart after a crash) lands only files the
destination lacks, and files already landed are never rewritten."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faresight.operators.loads import clustered_for_write


def land_new_files(spark: SparkSession, src: str, schema: StructType, dst: str, log_path: str, checkpoint: str,
                   file_col: str = "source_file", run_id: int | None = None) -> int:
    """Land each new source file (a ``<file_col>=<name>`` folder of
    ``src``) into ``dst`` under the same name, and append one record per
    landed file (name, rows, run) to ``log_path``.  Returns the run number.

    Both tables are partitioned by batch.  A batch that runs again after a
    crash replaces its own partitions, so its rows are never there twice."""
    if run_id is None:
        try:
            last = spark.read.parquet(log_path).agg(F.max("run_id")).collect()[0][0]
        except AnalysisException:
            last = None
        run_id = (last or 0) + 1

    def land(batch: DataFrame, batch_id: int) -> None:
        def replace(rows: DataFrame, path: str, *parts: str) -> None:
            (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *parts).parquet(path))

        replace(clustered_for_write(batch, [file_col]), dst, file_col)
        counts = batch.groupBy(F.col(file_col).alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))
        replace(counts.withColumn("run_id", F.lit(run_id)), log_path)

    stream = spark.readStream.schema(schema).parquet(src)
    query = (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return run_id


def landed_files(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per landed file: name, rows and whether the first run
    landed it."""
    log = spark.read.parquet(log_path)
    first = log.agg(F.min("run_id")).scalar()
    per_file = log.groupBy("file_name").agg(F.sum("row_count").alias("row_count"), F.min("run_id").alias("run_id"))
    return per_file.select("file_name", F.col("row_count").cast("bigint"), (F.col("run_id") == first).alias("first_run"))
