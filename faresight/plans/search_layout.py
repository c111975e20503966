"""Trips stored along a space-filling curve, so that a search by either of two
columns skips most files.

Both columns are cut into ranges of about equal numbers of rows.  The bits of the
two range numbers, taken in turn, are a row's place on the Z-order curve; files
are stretches of the curve and so cover a small range of either column.  The
smallest and largest values that Parquet keeps for each file do the skipping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.session import scratch_path
from faresight.sources.tables import read_table

BITS = 8
FILES = 128
FILE_ROWS = 2_000_000


def _range_number(value: Column, bounds: list) -> Column:
    """Number of bounds below the whole number ``value``, repeated ones included, so that
    the numbers keep to shares of the rows; a null comes first.

    The bounds are halved until one is left, so a row costs a few comparisons."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value > F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))
    return F.when(value.isNull(), 0).otherwise(search(0, len(bounds)))


def curve_place(numbers: list[Column], bits: int = BITS) -> Column:
    """Place on the Z-order curve: the numbers' bits, highest first, in turn.

    A number adds the same bits wherever it occurs, so they are looked up."""
    step = len(numbers)
    spread = [[sum((n >> bit & 1) << bit * step + step - 1 - i for bit in range(bits)) for n in range(2 ** bits)] for i in range(step)]
    return reduce(Column.bitwiseOR, [F.get(F.array(*map(F.lit, places)), n.cast("int")) for places, n in zip(spread, numbers)])


def write_clustered(df: DataFrame, path: str, by: dict[str, Column]) -> DataFrame:
    """Write ``df`` below ``path`` so that the whole-number expressions ``by`` each
    cover a small range in every file, and return the stored table.

    There are ``FILES`` files, and more where they would exceed ``FILE_ROWS`` rows.  The
    bounds of the ranges are approximate quantiles; they only steer the layout."""
    shares = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    found = df.agg(F.count("*").alias("rows"), *(F.percentile_approx(c.cast("bigint"), shares, 10_000).alias(f"q{i}")
                                                 for i, c in enumerate(by.values()))).first()
    numbers = [_range_number(c.cast("bigint"), found[f"q{i}"] or []) for i, c in enumerate(by.values())]
    files = max(FILES, -(-found["rows"] // FILE_ROWS))
    place = curve_place(numbers)
    # Rows of one place may exceed a file, so what they hold besides breaks ties.
    rows = df.repartitionByRange(files, place, F.xxhash64(*df.columns)).sortWithinPartitions(*by.values())
    rows.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def search_cost(stored: DataFrame, by: dict[str, Column]) -> DataFrame:
    """For every value of each expression in ``by``: the rows that hold it and the
    files whose smallest and largest value leave it possible.

    Such files are those that start at or before the value, less those that end
    before it, so running totals over the values replace a comparison of every
    value with every file.  A search for null reads the files that hold a null."""
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("search_by"), c.cast("bigint").alias("value")) for name, c in by.items())))
    counts = stored.select(F.col("_metadata.file_path").alias("file"), values.alias("v")).select("file", "v.*").groupBy(
        "file", "search_by", "value").agg(F.count("*").alias("rows"))
    spans = counts.groupBy("file", "search_by", F.isnull("value").alias("none")).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    zero = F.lit(0).cast("bigint")
    events = (counts.select("search_by", "value", "rows", zero.alias("starts"), zero.alias("ends"))
              .union(spans.select("search_by", "low", zero, F.lit(1), zero)).union(spans.select("search_by", "high", zero, zero, F.lit(1))))
    totals = events.groupBy("search_by", "value").agg(*(F.sum(c).alias(c) for c in ("rows", "starts", "ends")))
    so_far = Window.partitionBy("search_by", F.isnull("value")).orderBy("value")  # one row for each value
    read = F.sum("starts").over(so_far) - F.sum("ends").over(so_far) + F.col("ends")
    return totals.select("search_by", "value", F.col("rows").alias("matching_rows"), read.alias("files_read"),
                         F.lit(counts.select("file").distinct().count()).cast("bigint").alias("total_files"))


def cluster_trips_for_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips stored for searches by pickup date and by pickup location, and
    what each search reads."""
    by = {"location": F.col("PULocationID"), "date": F.unix_date(F.col("tpep_pickup_datetime").cast("date"))}
    stored = write_clustered(read_table(spark, data_dir, "yellow_trips"), scratch_path(spark, "trips_for_search"), by)
    shown = F.when(F.col("search_by") == "date", F.date_from_unix_date(F.col("value").cast("int")).cast("string")).otherwise(F.col("value").cast("string"))
    return search_cost(stored, by).withColumn("value", shown).withColumnRenamed("value", "search_value")
