import math
import random

from pyspark.sql import functions as F

from faresight.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, leaf string"


def plain(rows, is_anchor, positives=5, negatives=10):
    """Compare every anchor with every row."""
    whole = {}
    for i, vector, label, *_ in sorted((r for r in rows if None not in r[:3]), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in vector):
            whole.setdefault(i, ([math.floor(256 * x) for x in vector], label))
    for anchor in filter(is_anchor, whole):
        own, label = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (v, _) in whole.items() if i != anchor)
        same = [(i, -s) for s, i in scores if whole[i][1] == label][:positives]
        for positive, score in same:
            fit = [(i, -s) for s, i in scores if whole[i][1] != label and 30 * score <= -100 * s <= 90 * score][:negatives]
            yield from ((anchor, positive, k + 1, i, score, s) for k, (i, s) in enumerate(fit))


def rows(seed=2):
    """Vectors made up for the test: clusters, equal ones, ties, nulls, short and very long ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    made = [(i, [round(x + rng.gauss(0, 0.3), 2) for x in rng.choice(centres)], rng.randrange(4), 1, "x") for i in range(700)]
    made += [(700 + i, [0.5] * 6, i % 2, 1, "x") for i in range(150)]
    made += [(900, None, 1, 1, "x"), (901, [1.0] * 6, None, 1, "x"), (None, [1.0] * 6, 1, 1, "x"), (910, [1.0, None] * 3, 1, 1, "x"),
             (920, [math.nan] * 6, 1, 1, "x"), (930, [math.inf] * 6, 1, 1, "x"), (940, [2.0, 1.0], 1, 1, "x"), (950, [], 1, 1, "x"),
             (960, [0.0] * 6, 2, 1, "x"), (970, [-300.0] * 6, 3, 1, "x"), (980, [1.0] * 6, 17, 1, "x")]
    return made + [made[0]] * 3


def test_negatives_match_a_full_comparison(spark):
    table = spark.createDataFrame(rows(), SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    assert got == sorted(plain(rows(), lambda i: i % 10 == 0)) and len(got) > 1_000


def test_tables_without_anchors_give_no_rows(spark):
    table = spark.createDataFrame(rows()[:20], SCHEMA)
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table.limit(1), F.lit(True)).count() == 0
