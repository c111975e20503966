"""Book-search ingestion against a brute-force walk of the pages."""

import os

import pandas as pd
import pytest

from faresight.plans import books
from faresight.session import scratch_path


def kept_records(folder):
    pages = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "book_pages.parquet"))
    latest = {}
    for p in pages.itertuples():
        if p.page_offset >= p.num_found:
            continue
        k = (p.search_query, p.page_offset)
        if k not in latest or (p.fetched_at, p.page_id) > (latest[k].fetched_at, latest[k].page_id):
            latest[k] = p
    recs, seen = [], set()
    for q in sorted({k[0] for k in latest}):
        for off in sorted(o for (qq, o) in latest if qq == q):
            docs = latest[(q, off)].docs
            if docs is None or len(docs) == 0:
                break
            for d in docs:
                if (q, d["key"]) not in seen:
                    seen.add((q, d["key"]))
                    recs.append((q, d))
    return recs


def _n(x):
    return 0 if x is None else len(x)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parents_children_and_audit(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    recs = kept_records(folder)
    got = {(r["search_query"], r["key"]): r for r in books.ingest_book_search_job(spark, data).collect()}
    assert len(got) == len(recs)
    for q, d in recs:
        r = got[(q, d["key"])]
        assert (r["title"], r["first_publish_year"], r["has_editions"], r["n_author_names"], r["n_languages"]) == (
            d["title"], d["first_publish_year"], d["editions"] is not None, _n(d["author_name"]), _n(d["language"]))
    authors = sorted(tuple(r) for r in books.book_child_authors_job(spark, data).collect())
    want = sorted((q, d["key"], i, v) for q, d in recs for i, v in enumerate(d["author_name"] if d["author_name"] is not None else []))
    assert authors == want
    audit = {r["table_name"]: r["row_count"] for r in books.book_load_audit_job(spark, data).collect()}
    eds = [e for _, d in recs if d["editions"] is not None and d["editions"]["docs"] is not None for e in d["editions"]["docs"]]
    assert audit == {
        "books": len(recs),
        "books__author_name": sum(_n(d["author_name"]) for _, d in recs),
        "books__author_key": sum(_n(d["author_key"]) for _, d in recs),
        "books__language": sum(_n(d["language"]) for _, d in recs),
        "books__ia": sum(_n(d["ia"]) for _, d in recs),
        "books__editions__docs": len(eds),
        "books__editions__docs__language": sum(_n(e["language"]) for e in eds),
    }


def test_child_ids_are_stable(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/book_pages.parquet")
    a, _ = books.ingest_book_search(spark, pages, scratch_path(spark, "b1"), "load-a")
    b, _ = books.ingest_book_search(spark, pages.repartition(7), scratch_path(spark, "b2"), "load-b")
    for name in ["books", "books__editions__docs__language"]:
        ids_a = sorted(r["_id"] for r in a[name].collect())
        ids_b = sorted(r["_id"] for r in b[name].collect())
        assert ids_a == ids_b


def test_profile(spark, sf001):
    recs = kept_records("sf0.01")
    rows = books.book_search_profile_job(spark, sf001).collect()
    authors = {}
    for _, d in recs:
        for a in d["author_name"] if d["author_name"] is not None else []:
            authors[a] = authors.get(a, 0) + 1
    top = sorted(authors.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:15]
    got = sorted((r["rank"], r["value"], r["n"]) for r in rows if r["section"] == "author")
    assert got == [(i + 1, a, n) for i, (a, n) in enumerate(top)]
    summary = {r["value"]: r["n"] for r in rows if r["section"] == "summary"}
    assert summary["books"] == len(recs)
