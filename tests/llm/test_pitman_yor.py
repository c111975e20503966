import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_rows import SCHEMA, documents, odd_texts
from pyspark.sql import functions as F

from faresight.llm.pitman_yor import DISCOUNT, STRENGTH, language_scores, seat


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split("[\x20\x09-\x0D]+", lower) if w] + [None]


def test_counts_and_plain_scores_match_a_plain_count(spark):
    texts = odd_texts()
    rows = language_scores(documents(spark, texts).repartition(5), F.col("doc_id") % 3 != 0).collect()
    learnt = Counter(t for i, text in texts if i is not None and i % 3 for t in tokens(text))
    total, kinds = sum(learnt.values()), len(learnt)
    expected = Counter()
    for i, text in texts:
        own = tokens(text)
        plain = sum(math.log10((learnt[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        expected[i, len(own), sum(t in learnt for t in own), total, i is None or i % 3 == 0, round(plain, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.held_out, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)


@pytest.mark.parametrize("guests, base, others", [(2, 0.3, 0), (5, 0.05, 40), (14, 0.5, 3), (60, 0.02, 300)])
def test_mean_number_of_tables_matches_the_exact_one(guests, base, others):
    """Sum over all seatings of one dish, the other tables of its restaurant given."""
    ways = {1: 1.0}
    for seated in range(1, guests):
        ways = {t: ways.get(t - 1, 0) + (seated - DISCOUNT * t) * ways.get(t, 0) for t in range(1, seated + 2)}
        scale = sum(ways.values())
        ways = {t: w / scale for t, w in ways.items()}
    weights = {t: w * math.prod(base * (STRENGTH + DISCOUNT * (others + j)) for j in range(t)) for t, w in ways.items()}
    exact = sum(t * w for t, w in weights.items()) / sum(weights.values())
    rooms = 2_000
    size = np.append(np.full(rooms, guests), np.ones(rooms * others, dtype=int))
    room = np.append(np.arange(rooms), np.repeat(np.arange(rooms), others))
    drawn = seat(size, room, np.full(len(size), base), sweeps=40)[:rooms].mean()
    assert drawn == pytest.approx(exact, rel=0.05)


def test_word_order_is_learnt(spark):
    """Made-up sentences in which each word has few successors."""
    rng = random.Random(1)
    follow = {i: rng.sample(range(60), 3) for i in range(60)}

    def text():
        words = [rng.randrange(60)]
        while len(words) < 40:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(f"w{w}" for w in words)
    made = [(i, text()) for i in range(400)]
    made += [(1_000 + i, " ".join(rng.sample(t.split(), 40))) for i, t in made[:40]]
    scores = {r.doc_id: r.score for r in language_scores(documents(spark, made), (F.col("doc_id") < 1_000) & (F.col("doc_id") >= 40)).collect()}
    ordered, shuffled = sum(scores[i] for i in range(40)), sum(scores[1_000 + i] for i in range(40))
    assert ordered > 0.45 * shuffled and ordered / 1_640 == pytest.approx(-math.log10(3), abs=0.2)


def test_nothing_to_learn_from(spark):
    rows = language_scores(documents(spark, [(1, "a b"), (2, None)]), F.lit(None).cast("boolean")).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows} == {(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)}
    assert language_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
