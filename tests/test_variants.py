from pyspark.sql import functions as F

from faresight.session import scratch_path
from faresight.sources.variants import field_text, field_types, load_deliveries


def test_changed_types_are_kept_and_found(spark):
    path = scratch_path(spark, "variants")
    rows = [("a", '{"id": 7, "x": 1.5, "n": null}'), ("a", '{"id": 7, "x": 1.5, "n": null}'), ("b", '{"id": "7", "x": [1], "n": {"k": true}}'),
            ("b", '{"id": "07", "x": false}'), ("b", "no json"), ("b", None), ("b", "{}")]
    records = spark.createDataFrame(rows, "delivery string, record string")
    load_deliveries(records, path)
    table = load_deliveries(records.where("delivery = 'b'"), path)
    assert table.count() == len(rows)
    assert [r[0] for r in table.where("malformed is not null").select("malformed").collect()] == ["no json"]
    assert table.where(field_text("id") == "7").groupBy("delivery").count().sort("delivery").collect() == [("a", 2), ("b", 1)]
    assert {tuple(r) for r in field_types(table).collect()} == {
        ("id", "number", 2, "a", "a"), ("id", "text", 2, "b", "b"), ("x", "number", 2, "a", "a"), ("x", "list", 1, "b", "b"),
        ("x", "boolean", 1, "b", "b"), ("n", "null", 2, "a", "a"), ("n", "object", 1, "b", "b")}
    assert field_types(table.where(F.lit(False))).count() == 0
