import random
import re
from collections import Counter, defaultdict

from odd_rows import SCHEMA

from faresight.llm.divergence import source_divergence


def plain(rows, least=3, top=200):
    """The same report, term by term over every pair of sources."""
    used, held = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or ""][source or ""].update(terms)
        held[lang or ""].update(set(terms))
    for lang, sources in used.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}
        whole = shares(sum(sources.values(), Counter()))
        parts = {s: shares(c) for s, c in sources.items()}
        for s, p in parts.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in parts.items() if o != s]
            own = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", own)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                yield from ((lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)
                            if part == "pair" or i < top)


def rows():
    """Texts made up for the test: hot source, rare, long and non-ASCII terms, ties, nulls and copies."""
    rng = random.Random(3)
    terms = [w + tail for w in ("oak", "Elm", "ärger", "日本語", "constitutional", "x") for tail in ("", "s", "ing", "a" * 30, "a" * 90)]
    made = [(" ".join(rng.choices(terms, k=rng.randrange(1, 60))) + f" r{rng.random()}x", rng.choice(["en", "de"]),
             rng.choice(["hot", "hot", "b", "c", "ü", None])) for _ in range(120)]
    return made + [made[0]] * 4 + [(None, "en", "silent"), ("", None, None), ("1 2 3", "fr", "a"), (None, "fr", "b"), ("solo " * 9, "it", "a")]


def test_report_matches_a_plain_count(spark):
    for least, top in ((3, 200), (9, 5)):
        data = rows()
        docs = spark.createDataFrame([(i, *r, 1, "k", 1, 2) for i, r in enumerate(data)], SCHEMA.replace("n_chars", "value"))
        got = [tuple(r) for r in source_divergence(docs, least=least, top=top).collect()]
        assert Counter(got) == Counter(plain(data, least, top))


def test_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
