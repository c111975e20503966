"""File sources and sinks: typed CSV with a quarantine, CSV to Parquet,
monthly file sets, landing of new files, external tables."""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faresight.functions.time import TEXT_TIME_FORMAT

CORRUPT = "_corrupt_record"


def read_csv_typed(spark: SparkSession, paths: list[str] | str, schema: StructType | str,
                   time_format: str = TEXT_TIME_FORMAT) -> tuple[DataFrame, DataFrame]:
    """Header CSV (plain or gzip) read with declared types, no inference.

    Returns the well-formed rows (with ``input_file``) and the quarantined
    lines (``input_file``, ``line`` and the fields that did parse) whose
    values do not fit their types.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.schema(with_corrupt).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("timestampNTZFormat", time_format)
           .option("timestampFormat", time_format).option("enforceSchema", False)
           .csv(paths if isinstance(paths, list) else [paths]))
    raw = raw.withColumn("input_file", F.col("_metadata.file_path"))
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # the parsed fields ride along: Spark refuses a scan that needs only the
    # corrupt-record column
    bad = raw.where(F.col(CORRUPT).isNotNull()).select("input_file", F.col(CORRUPT).alias("line"),
                                                       *[f.name for f in schema.fields])
    return good, bad


def source_name_from_path(path_col, suffix: str = ".csv.gz", replacement: str = ".parquet"):
    """The monthly file name (the first path component ending in
    ``suffix``) with the suffix replaced, e.g. ``..._2024-05.parquet``."""
    stem = F.regexp_extract(path_col, r"([^/]+?)" + suffix.replace(".", r"\.") + r"(?:/|$)", 1)
    return F.concat(stem, F.lit(replacement))


def convert_csv_to_parquet(spark: SparkSession, paths: list[str], schema: StructType | str, dst: str,
                           quarantine: str) -> DataFrame:
    """Land typed CSV files as Parquet, one output per input file (a
    ``source_file=<name>`` folder), and write malformed lines with their file
    to ``quarantine``.  Gzip files are read one task per file."""
    good, bad = read_csv_typed(spark, paths, schema)
    good = good.withColumn("source_file", source_name_from_path(F.col("input_file"))).drop("input_file")
    good.write.mode("overwrite").partitionBy("source_file").parquet(dst)
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(dst)


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write with a chosen number of files: ``coalesce`` when reducing
    (no shuffle), ``repartition`` when spreading."""
    if files:
        current = df.rdd.getNumPartitions()
        df = df.coalesce(files) if files <= current else df.repartition(files)
    df.write.mode(mode).parquet(path)


def parquet_to_csv(spark: SparkSession, src: str, dst: str) -> None:
    """Parquet to header CSV (times as text, no index column)."""
    (spark.read.parquet(src).write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", TEXT_TIME_FORMAT).csv(dst))


def read_json_records(spark: SparkSession, paths: list[str] | str, selector: str | None = None,
                      schema: StructType | str | None = None) -> DataFrame:
    """JSON files (whole-file documents); records may sit in an array under
    ``selector``, which is expanded to one row per record."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(paths)
    if selector:
        df = df.select(F.inline(F.col(selector)))
    return df


def external_table(spark: SparkSession, name: str, fmt: str, path: str, schema: str | None = None,
                   options: dict | None = None) -> DataFrame:
    """(Re)define a table over files in place, without copying them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt,
                              schema=StructType.fromDDL(schema) if schema else None, **(options or {}))
    return spark.table(name)


def month_starts(start: str, end: str) -> list[str]:
    """``yyyy-MM`` of every month overlapping ``[start, end)``."""
    s = dt.date.fromisoformat(start[:10])
    e = dt.datetime.fromisoformat(end)
    months, y, m = [], s.year, s.month
    while dt.datetime(y, m, 1) < e:
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def read_monthly_files(spark: SparkSession, root: str, services: dict[str, StructType], start: str, end: str,
                       shape, extracted_at: str) -> tuple[DataFrame | None, list[str]]:
    """Read each service's monthly files (``<service>_tripdata_<yyyy-MM>.parquet``
    under ``root``) whose month overlaps ``[start, end)``, with a declared
    schema per service, as one multi-path scan per service.

    ``shape(df, service)`` brings a service's rows to the common columns.
    Rows get ``taxi_type`` and ``extracted_at``; columns absent from a
    service are null there.  Missing files are skipped and returned in the
    report list, and so are files whose footers cannot be read.
    """
    parts, skipped = [], []
    for service, schema in services.items():
        paths = []
        for month in month_starts(start, end):
            path = f"{root.rstrip('/')}/{service}_tripdata_{month}.parquet"
            try:
                spark.read.option("mergeSchema", True).parquet(path)  # reads every footer
                paths.append(path)
            except (PySparkException, Py4JJavaError):
                skipped.append(path)
        if not paths:
            continue
        df = spark.read.schema(schema).parquet(*paths)
        parts.append(shape(df, service).withColumns({"taxi_type": F.lit(service),
                                                     "extracted_at": F.lit(extracted_at).cast("timestamp_ntz")}))
    if not parts:
        return None, skipped
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out, skipped


def read_csv_inferred(spark: SparkSession, paths: list[str] | str, infer: bool = False,
                      sample: float = 1.0) -> DataFrame:
    """Header CSV as all strings, or typed from a sample (``sample`` < 1) or
    the whole file.  Inference costs an extra pass; declared schemas are
    preferred for production loads."""
    reader = spark.read.option("header", True)
    if infer:
        reader = reader.option("inferSchema", True).option("samplingRatio", sample)
    return reader.csv(paths)


def write_range_partitioned(df: DataFrame, path: str, col: str, width: int, name: str | None = None) -> None:
    """Partition by integer range: ``floor(col / width)``."""
    name = name or f"{col}_range"
    df.withColumn(name, F.floor(F.col(col) / width)).write.mode("overwrite").partitionBy(name).parquet(path)


def write_ingest_partitioned(df: DataFrame, path: str, loaded_at: str, unit: str = "day",
                             name: str = "ingested") -> None:
    """Partition by the load time truncated to ``unit`` (appends)."""
    part = F.date_format(F.date_trunc(unit, F.lit(loaded_at).cast("timestamp")), "yyyy-MM-dd'T'HH")
    df.withColumn(name, part).write.mode("append").partitionBy(name).parquet(path)


def recluster(spark: SparkSession, src: str, dst: str, partition: str, cluster_by: list[str]) -> None:
    """Re-sort a partitioned table after appends: rows range-partitioned on
    (partition, cluster columns) and sorted inside each task, written to
    ``dst`` (a new folder; the table can then be pointed there)."""
    df = spark.read.parquet(src)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(partition)] + [F.col(c) for c in cluster_by]
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(partition).parquet(dst))
