import base64
import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha1
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from odd_rows import documents, odd_texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faresight.llm import simple8b
from faresight.llm.packing import TEXTS, _count, best_bounds, pack, pack_texts
from faresight.llm.token_files import read_token_files, word_encoder, write_token_files
from faresight.llm.warc import LoserTree, capture_history, read_archives, write_archives
from faresight.session import scratch_path


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for size in (0, 1, 127, 128, 129, 3_000):
        for top in (1, 2, 50_000, 2**32, 2**59):
            values = rng.integers(0, top, size).astype(np.uint64)
            values[::7] = 0
            words, offsets = simple8b.encode(values)
            assert (simple8b.decode(words, offsets, size) == values).all()


@pytest.fixture
def vocabulary():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("no tokenizer file")
    return path


def test_token_files_hold_the_tokenizers_ids(spark, vocabulary):
    texts = odd_texts() + [(300, "Don't; it's ÉCLAIR x  İstanbul ΟΔΟΣ 你好 é \x1c ﬁ"), (301, "a​b")]
    got = read_token_files(write_token_files(documents(spark, texts), scratch_path(spark, "ids"), vocabulary)).collect()
    tokenizer, want = Tokenizer.from_file(vocabulary), []
    for key, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((key, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(want)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    keys = [r.doc_id or -1 for r in sorted(got, key=lambda r: r.start)]
    assert keys == sorted(keys)


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for runs in range(9):
        own = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(runs)]
        assert list(LoserTree([iter(r) for r in own])) == sorted(sum(own, []))


def test_archives_give_back_every_page(spark):
    end = "\r\n\r\n"
    pages = [(1, "http://a.org/x?q", "same"), (2, "https://u:p@B.a.org:80/", "same"), (3, None, None), (4, "", ""), (5, "not a url", f"x{end}WARC/1.1{end}"),
             (6, "http://a.org/x?q#f", "\r\n"), (7, "http://c.d/\r\nz", f"{end}é"), (8, "http://c.d", "y" * 300_000), (8, "http://c.d", "y" * 300_000)]
    folder = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "id long, url string, html string"), folder, "id", "url", "html", F.timestamp_seconds("id"))
    got = capture_history(read_archives(spark, folder)).orderBy("position").collect()
    latest = {html or "": i for i, _, html in pages}
    want = Counter((str(i), len((h or "").encode()), base64.b32encode(sha1((h or "").encode()).digest()).decode(),
                    None if latest[h or ""] == i else str(latest[h or ""])) for i, _, h in pages)
    assert Counter((r.page, r.payload_bytes, r.payload_digest, r.refers_to) for r in got) == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    assert [(r.url_key, r.captured_at) for r in got] == sorted((r.url_key, r.captured_at) for r in got)
    assert {r.url_key for r in got} >= {"org,a)/x?q", "org,a,b)/"}


def test_best_bounds_match_all_choices():
    rng = random.Random(2)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 8)))
        counts, buckets = [rng.randint(1, 9) for _ in lengths], rng.randint(1, 5)
        cost = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
        best = min(cost((*some, lengths[-1])) for k in range(buckets) for some in combinations(lengths[:-1], min(k, len(lengths) - 1)))
        bounds = best_bounds(lengths, counts, buckets)
        assert len(bounds) <= buckets and cost(bounds) == best


def test_batches_keep_to_the_budget(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, 0, 3, 50, 400, 9_000])) for i in range(500)] + [(7, 3)] * 5
    got = pack(spark.createDataFrame(rows, "doc_id long, size long"), "size", "doc_id", budget=1_000, buckets=3).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter(rows)
    batches = defaultdict(list)
    for r in got:
        batches[r.bucket, r.batch].append(r)
    for own in batches.values():
        assert sorted(r.place for r in own) == list(range(len(own)))
        assert all((r.size or 0) <= r.padded_length for r in own)
        assert len(own) == 1 or len(own) * own[0].padded_length <= 1_000
    assert pack(spark.createDataFrame([], "doc_id long, size long"), "size", "doc_id").collect() == []


def test_batches_hold_no_more_tokens_than_their_budget(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = [(i, t) for i, t in odd_texts() if i is not None] + [(900, "漢字" * 40), (901, "a,b;c!" * 30)]
    got = pack_texts(documents(spark, texts), vocabulary).collect()
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter((i, count(t)) for i, t in texts)
    assert all(r.n_tokens <= r.padded_length for r in got)


def test_counting_tokens_leaves_only_recurring_words_in_memory(vocabulary):
    texts = [f"the cat's x{i} 你好{i}" for i in range(3 * TEXTS)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["key", "text"])
    tokenizer = Tokenizer.from_file(vocabulary)
    want = [len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for text in texts]
    for _ in range(2):  # the second task starts with the words that the first one left
        got = [n for part in _count(vocabulary)(iter([batch])) for n in part["n_tokens"].to_pylist()]
        assert got == want
        assert set(word_encoder(vocabulary).known) == {"the", "cat's"}


def test_pipeline_keeps_the_columns_until_packing(spark, sf0001, vocabulary):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    name, stage = corpus_pipeline.STAGES[1]
    assert stage(spark, docs, sf0001).schema.names == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0.8 * docs.count() < packed.count() <= docs.count()
    assert packed.select("doc_id").distinct().count() == packed.count()
