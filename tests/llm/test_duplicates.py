import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
from odd_rows import documents, odd_texts
from pyspark.sql import functions as F

from faresight.llm.components import components
from faresight.llm.exact_dedup import group_equal_texts, seeded_checksum
from faresight.llm.near_dedup import near_copies, without_near_copies
from faresight.llm.shingles import shingle_sets


def equal_groups(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    top = lambda keys: max((k for k in keys if k is not None), default=None)
    return Counter((k, top(groups[t or ""]), len(groups[t or ""]), sha256((t or "").encode()).hexdigest()) for k, t in rows), len(groups)


def test_equal_texts_whatever_the_block_size(spark):
    rows = odd_texts()
    want, groups = equal_groups(rows)
    for block in (7, 16_384):
        got = group_equal_texts(documents(spark, rows if block > 7 else [r for r in rows if len(r[1] or "") < 900]), block_bytes=block).collect()
        if block > 7:
            assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
            assert sum(r.kept for r in got) == groups
        else:
            few, groups_few = equal_groups([r for r in rows if len(r[1] or "") < 900])
            assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == few
            assert sum(r.kept for r in got) == groups_few


def test_colliding_checksums_are_noticed(spark):
    weak = lambda block, seed: F.when(F.lit(seed) == 0, F.octet_length(block).cast("bigint")).otherwise(seeded_checksum(block, seed))
    got = group_equal_texts(documents(spark, [(1, "ab"), (2, "cd"), (3, "ab")]), checksum=weak).collect()
    assert {(r.doc_id, r.keep_id) for r in got} == {(1, 3), (2, 2), (3, 3)}


def test_no_documents(spark):
    none = documents(spark, [])
    assert group_equal_texts(none).collect() == []
    assert near_copies(none).collect() == []


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def linked_groups(rows):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                parent[root(a)] = root(b)
    lowest = {}
    for n, (key, _) in enumerate(rows):
        if key is not None:
            lowest[root(n)] = min(lowest.get(root(n), key), key)
    return Counter((key, len(sets[n]), lowest.get(root(n))) for n, (key, _) in enumerate(rows))


def test_near_copies_match_all_pairs(spark):
    rows = odd_texts()
    got = near_copies(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == linked_groups(rows)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, odd_texts())
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    want = {c for _, _, c in linked_groups(odd_texts())}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(want - {None})


def test_shingle_sets_do_not_depend_on_neighbours():
    texts = [t for _, t in odd_texts()]
    alone = [next(shingle_sets(pa.array([t]))).tolist() for t in texts]
    assert [s.tolist() for s in shingle_sets(pa.array(texts))] == alone
    assert [len(s) for s in alone] == [len(shingles(t)) for t in texts]


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5, 5), (2001, 2000)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(1000, 1050), 1000), 2000: 2000, 2001: 2000}
