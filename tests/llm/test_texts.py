import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from odd_rows import documents, odd_texts
from pyspark.sql import functions as F

from faresight.llm.decontaminate import find_passages, without_contaminated
from faresight.llm.language import document_languages, identify, train_network
from faresight.llm.licenses import scan_licenses
from faresight.llm.line_templates import SIMILAR, _possible, drop_recurring_lines
from faresight.llm.secrets import find_secrets, randomness

PROSE = "the quick brown fox jumps over one lazy dog while seven wise owls look on from 12 tall trees in March".split()


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passages(docs, items, window=13):
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - window + 1) if own and item is not None else 0):
            windows[tuple(own[k:k + window])].add(str(item))
    for key, text in docs:
        own, hit, held = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    held |= found
        yield (key, len(own), len(hit), len(held), sha256(",".join(sorted(held)).encode()).hexdigest(),
               bool(hit) and 20 * len(hit) >= len(own))


@pytest.mark.parametrize("part_bytes", [4_000_000, 60])
def test_passages_match_a_plain_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr("faresight.llm.decontaminate.AUTOMATON_BYTES", part_bytes)
    items = [(1, " ".join(PROSE)), (2, " ".join(PROSE[4:])), (3, "One two, three"), (3, "ünï99"), (4, None), (5, "!?"), (None, "one")]
    docs = odd_texts() + [(900, "Ä " + ", ".join(PROSE).upper() + "!"), (901, " ".join(PROSE[:12])), (902, "é " * 300 + " ".join(PROSE[2:16]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = find_passages(documents(spark, docs), table).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(passages(docs, items))
    texts = dict(docs)
    spans = {r.doc_id: [texts[r.doc_id][a:b] for a, b in r.spans] for r in got if r.doc_id in (900, 902)}
    assert spans == {900: [", ".join(PROSE).upper()], 902: [" ".join(PROSE[2:16])]}
    kept = without_contaminated(documents(spark, docs), table)
    assert kept.columns == documents(spark, []).columns and kept.count() == sum(not r.contaminated for r in got)


def test_held_out_languages(spark, sf001):
    rows = document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = rows.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(spark):
    labelled = [(i, f"{w} " * 9, lang) for i, (w, lang) in enumerate([("the house", "en"), ("das häuschen", "de")] * 20)]
    network = train_network(spark.createDataFrame(labelled, "doc_id long, text string, lang string"), epochs=20)
    got = identify(documents(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "the house " * 5_000), (5, "das häuschen")]), network)
    found = {r.row.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in got.collect()}
    assert found == {1: ("und", True), 2: ("und", True), 3: ("und", True), 4: ("en", True), 5: ("de", True)}
    with pytest.raises(ValueError):
        train_network(spark.createDataFrame([], "text string, lang string"))


ASSIGNED = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def test_secret_spans_match_plain_patterns(spark):
    # Credentials made up for this test.
    texts = [(1, 'é token = "abcdef12" and PASSWORD: short api_key=x'), (2, "AKIA" + "Q7" * 9 + " AKIA12 " + "0badc0de" * 5),
             (3, "token=token:abcdefg secret='a.b-c=d'"), (4, None), (5, ""), (6, "word " * 20_000 + "apikey=zzzzzzzz"),
             (7, "key 7fQ2mX9LbT4vRz1KpW8sYc3N end"), (8, "the incomprehensibilitiesandcounterrevolutionaries"), (1, "ff" * 12)]
    want = []
    for key, text in texts:
        text = text or ""
        spans = sorted([(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
                       + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                       + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])
        listed = ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in spans)
        want.append((key, *(sum(s[1] == k for s in spans) for k in range(3)), sha256(listed.encode()).hexdigest()))
    got = find_secrets(documents(spark, texts)).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    assert {r.doc_id for r in got if "random" in r.spans} == {7}


def test_randomness_tells_keys_from_words(spark):
    keys = ["816b7c8ae01a9a0df2ae0aa51ed899466e38bd6b", "AI6LhBBBqX+yRGkqu4hEE/sA+2B10VQnO8I6OOck"]
    plain = ["ThisIsACamelCaseIdentifierName", "a" * 30, "LICENSE_FILE_NAME_FOR_PATHS"]
    rows = spark.createDataFrame([(v,) for v in keys + plain], "v string").select("v", randomness(F.col("v")).alias("p")).collect()
    assert all((r.p > 0.05) == (r.v in keys) for r in rows)


def test_recurring_lines_go_and_copies_stay(spark):
    lines = prose(random.Random(4), 24, 7)
    own = lambda i, k: lines[2 * i + k]
    docs = [(i, f"{own(i, 0)}\nVisited {i} times on 2024-01-0{i % 9}\n\n{own(i, 1)}") for i in range(12)]
    copies = [(100 + i, "one text\nthat many have\ncopied whole") for i in range(30)]
    odd = [(200, None), (201, ""), (201, ""), (None, "Visited 5 times on x9")]
    got = {(r.doc_id, r.text, r.n_dropped) for r in drop_recurring_lines(documents(spark, docs + copies + odd)).collect()}
    want = {(i, f"{own(i, 0)}\n\n{own(i, 1)}", 1) for i in range(12)} | {(i, t, 0) for i, t in copies + odd[:3]} | {(None, "", 1)}
    assert got == want


def test_few_reported_keys_are_ordinary(spark):
    # Keys made up for this test, among long words and names.
    rng, letters = random.Random(6), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    parts = ["keit", "lich", "schen", "ver", "stand", "read", "ing", "tion", "able", "frame", "count", "under", "over", "list", "name"]
    long = lambda: [rng.choice(parts) for _ in range(rng.randrange(5, 9))]
    names = ["".join(long()) for _ in range(1_500)] + ["".join(p.title() for p in long()) for _ in range(500)] + ["_".join(long()) for _ in range(500)]
    keys = ["".join(rng.choices(letters, k=rng.choice([32, 40, 64]))) for _ in range(200)]
    rows = find_secrets(documents(spark, list(enumerate(f"see {v} here" for v in keys + names)))).where("spans like '%random%'").collect()
    found = [r.doc_id for r in rows]
    assert sum(i < 200 for i in found) > 150
    assert sum(i >= 200 for i in found) <= 0.05 * len(found)


def prose(rng, lines, size=12):
    return [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(size)) for _ in range(lines)]


@pytest.mark.parametrize("copies", [12, 100, 1_000])
def test_near_copies_keep_their_lines(spark, copies):
    rng = random.Random(copies)
    base, docs = " \n".join(prose(rng, 20)).split(" "), []
    for i in range(copies):
        text = list(base)
        for k in rng.sample(range(1, len(base)), 3):
            text[k] = ("\n" if text[k].startswith("\n") else "") + f"edit{'abcdefghij'[i % 10]}{rng.choice('klmnopqrst')}"
        docs.append((i, " ".join(text)))
    assert drop_recurring_lines(documents(spark, docs)).where("n_dropped > 0").count() == 0


def test_only_sketches_that_can_be_similar_are_compared(spark):
    rng = random.Random(5)
    sketch = lambda i: {*rng.sample(range(60), 12), *range(1_000 * i, 1_000 * i + 20)}  # common values and own ones
    sketches = {i: sketch(i) for i in range(1, 200)}
    for i in range(200, 260):  # shares most values with one of the others
        sketches[i] = {*rng.sample(sorted(sketches[i - 199]), rng.randrange(15, 32)), 1_000 * i}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sketches.items()], "doc long, sketch array<long>")
    tried = {(r.doc, r.head) for r in _possible(rows).collect()}
    leads = {v: min(i for i, s in sketches.items() if v in s) for v in set().union(*sketches.values())}
    led = {(i, leads[v]) for i, s in sketches.items() for v in s if leads[v] < i}
    alike = {(a, b) for a, b in led if len(sketches[a] & sketches[b]) >= SIMILAR * max(len(sketches[a]), len(sketches[b]))}
    assert len(alike) > 20 and alike <= tried <= led
    assert all(a >= 200 for a, _ in tried)


def test_recurring_passages_go_whole(spark):
    rng = random.Random(1)
    head, paragraph, foot = prose(rng, 2, 4), prose(rng, 1, 6), prose(rng, 3, 5)
    docs, want = [], set()
    for i in range(200):
        own = prose(rng, 4)
        docs.append((i, "\n".join([*head, *own[:2], "", *paragraph, "", *own[2:], *foot])))
        want.add((i, "\n".join([*own[:2], "", "", *own[2:]])))
    assert {(r.doc_id, r.text) for r in drop_recurring_lines(documents(spark, docs)).collect()} == want


def test_fields_that_are_plain_words(spark):
    rng = random.Random(3)
    names, topics = ["Anna", "Omar", "Li", "Eva", "Tom"], ["Sports", "Travel", "Food", "Money"]
    posted = lambda i: f"Posted by {names[i % 5]} in {topics[i // 5 % 4]} section today"
    alike = lambda i: "It was a " + " ".join(prose(rng, 1, 5))  # begins alike, but is no template
    docs = [(i, "\n".join([*prose(rng, 3), posted(i), alike(i)])) for i in range(19)]
    few = [(100 + i, "\n".join([*prose(rng, 3), f"Filed under {names[i % 5]} by the night desk"])) for i in range(9)]
    repeats = [(200, "\n".join(f"Filed for {'abcdefghijklmnopqrst'[k]} by the day desk" for k in range(20)))]
    got = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, docs + few + repeats)).collect()}
    without = lambda text: "\n".join(line for line in text.split("\n") if not line.startswith("Posted by"))
    assert got == {i: without(t) for i, t in docs + few + repeats}


def test_long_passages_stay_in_one_of_a_few_documents(spark):
    rng = random.Random(2)
    for shared in (prose(rng, 1, 60), prose(rng, 6, 10)):
        own = [prose(rng, 10) for _ in range(3)]
        short = prose(rng, 1, 10)
        docs = [(i, "\n".join([*o[:5], *shared, *o[5:], *short])) for i, o in enumerate(own)]
        got = drop_recurring_lines(documents(spark, docs)).collect()
        without = {i: "\n".join([*o, *short]) for i, o in enumerate(own)}
        assert sorted(r.n_dropped for r in got) == [0, len(shared), len(shared)]
        assert all(r.text == (without if r.n_dropped else dict(docs))[r.doc_id] for r in got)


def test_licences_are_found_and_inherited(spark):
    files = [("r/LICENSE", "Released under the MIT License"), ("r/a/b.c", "int x;"), ("r/s/COPYING", "x\nAll rights reserved."),
             ("r/s/t/u.c", None), ("r/s/v.c", "# Licensed under the Apache License, Version 2.0\nint y;"), ("q.c", ""), (None, "z")]
    rows = scan_licenses(spark.createDataFrame(files, "path string, text string"), "path", "text").collect()
    assert {r.path: (r.license, r.origin) for r in rows} == {
        "r/LICENSE": ("MIT", "own"), "r/a/b.c": ("MIT", "r"), "r/s/COPYING": ("proprietary", "own"), "r/s/t/u.c": ("proprietary", "r/s"),
        "r/s/v.c": ("Apache-2.0", "own"), "q.c": (None, None), None: (None, None)}


def test_licences_are_alike_at_any_size(spark):
    texts = ["This file is licensed under the Apache License, Version 2.0", "Licensed under CC BY 4.0 by Acme."]
    files = spark.createDataFrame([(f"{i}/x.c", f"{t}\nint x;") for i, t in enumerate(texts)], "path string, text string")
    for more in (0, 100_000):
        many = files.union(spark.range(more).select(F.concat(F.lit("z/"), "id"), F.lit("this file is by the other")))
        rows = scan_licenses(many, "path", "text").where("path not like 'z/%'").collect()
        assert {r.path: r.license for r in rows} == {"0/x.c": "Apache-2.0", "1/x.c": "CC-BY-4.0"}


def test_usual_licence_notices(spark):
    notice = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""
    texts = {"Copyright (c) 2020 Acme Corp. All rights reserved.": "proprietary", "Licensed under the MIT license.": "MIT",
             "GNU GENERAL PUBLIC LICENSE": "GPL", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0", notice: "GPL-3.0",
             "// SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: ISC": None, "Licensed under CC BY 4.0 by Acme.": "CC-BY-4.0",
             "word " * 50 + "This file is licensed under the Apache License, Version 2.0 " + "word " * 50: "Apache-2.0",
             "Copyright Acme. All rights reserved.\nRedistribution and use in source and binary forms, with or without\n"
             "modification, are permitted provided that": "BSD-3-Clause", "Er kam mit der Lizenz, the license of a driver": None}
    files = spark.createDataFrame([(f"{i}/x.c", t) for i, t in enumerate(texts)], "path string, text string")
    rows = scan_licenses(files, "path", "text").collect()
    assert {r.path: r.license for r in rows} == {f"{i}/x.c": name for i, name in enumerate(texts.values())}
