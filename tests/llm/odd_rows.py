"""Small document tables made up for the tests, with nulls, repeats and clashing column names."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, count int"


def documents(spark, texts, schema=SCHEMA):
    """Rows (doc_id, text) with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", 1, 2) for i, t in texts], schema)


def odd_texts(seed=5):
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "d4", "ünï", "x"]
    long = " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(9_000))
    rows = [(1, None), (2, ""), (3, "  \n "), (4, "one"), (5, "one"), (5, "one"), (6, long), (7, long), (8, long + " more"),
            (None, "one"), (None, None), (9, "..."), (10, "one two three four"), (11, "One  two\tthree FOUR")]
    for i in range(40):
        base = [rng.choice(words) + str(rng.randrange(20)) for _ in range(rng.choice([6, 30, 80]))]
        for k in range(3):
            copy = [w if rng.random() > 0.02 * k else "edited" for w in base]
            rows.append((100 + 3 * i + k, " ".join(copy)))
    return rows
