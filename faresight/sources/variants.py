"""Records whose fields change type between deliveries.

A field may be a number in one delivery and text in the next.  Reading both into one
declared column loses one of them, so the table keeps each record as a variant:
every value stays in the type it was delivered in, and can be searched as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.loads import clustered_for_write

RECORD_DDL = "record variant, malformed string, delivery string"


def load_deliveries(records: DataFrame, path: str) -> DataFrame:
    """Store JSON records (delivery, record) at ``path``, one partition for each delivery.

    A delivery that is loaded again replaces itself.  Text that is no JSON is kept
    in ``malformed``, with a null record.  Returns the whole table.
    """
    record = F.try_parse_json("record")
    rows = records.select(record.alias("record"), F.when(record.isNull(), F.col("record")).alias("malformed"), "delivery")
    (clustered_for_write(rows, ["delivery"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery").parquet(path))
    return read_deliveries(records.sparkSession, path)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_DDL).parquet(path)


def field_text(field: str) -> Column:
    """The value of a record's field as text, whatever type it was delivered in."""
    return F.try_variant_get("record", f"$['{field}']", "string")


def field_types(table: DataFrame) -> DataFrame:
    """How often each field holds each type of value, and the first and last delivery
    with one: field, value_type, num_records, first_file, last_file.

    value_type is number, text, null, boolean, list or object."""
    fields = table.lateralJoin(table.sparkSession.tvf.variant_explode(F.col("record").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), r"^\w+", 0)
    named = F.when(kind == "STRING", "text").when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean").when(
        kind == "ARRAY", "list").when(kind == "OBJECT", "object").otherwise("number")
    return fields.groupBy(F.col("key").alias("field"), named.alias("value_type")).agg(
        F.count(F.lit(1)).alias("num_records"), F.min("delivery").alias("first_file"), F.max("delivery").alias("last_file"))
