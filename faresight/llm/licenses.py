"""Find the licence of each file.

Around each word that names a licence, a window of the file is compared with the
notices in use for that licence: the cosine of their TF-IDF vectors, with the
document frequency of every word counted over all files.  Windows take no notice
of line ends and comment marks.  The most similar notice gives the file's own
licence.  A file without one inherits from the nearest directory above it that
has a licence file.

Everything is expressed in SQL functions.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.tables import bounded
from faresight.session import keep
from faresight.sources.tables import read_table

GPL = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
CC = "licensed under a Creative Commons Attribution{} 4.0 International License"
# Licence identifiers, the word that places a window, and notices by which files declare them.
STATEMENTS = [
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "Apache License Version 2.0, January 2004"),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "Licensed under the MIT License"),
    ("MIT", "mit", "The MIT License (MIT)"),
    ("MIT", "mit", "MIT License Copyright (c)"),
    ("MIT", "hereby", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    *((f"{short}GPL-{v}", "gnu", text) for short, word, versions in (("", "", "23"), ("L", "Lesser ", "3"), ("A", "Affero ", "3"))
      for v in (f"{n}.0" for n in versions) for text in (
          f"This work is licensed under the GNU {word}General Public License, version {v[0]}",
          f"GNU {word}General Public License Version {v[0]}", GPL.format(word, v[0]))),
    ("LGPL-2.1", "gnu", "GNU Lesser General Public License Version 2.1"),
    ("LGPL-2.1", "gnu", GPL.format("Lesser ", "2.1")),
    ("GPL", "gnu", "GNU General Public License"),
    ("BSD-3-Clause", "redistribution", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "mozilla", "Mozilla Public License Version 2.0"),
    *((f"CC-BY{part}-4.0", word, text) for part, name in (("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"))
      for word, text in (("cc", f"Licensed under CC BY{part} 4.0"), ("creative", CC.format(name)),
                         ("attribution", f"Attribution{name} 4.0 International"))),
    ("proprietary", "reserved", "All rights reserved"),
]
STATEMENTS += [(name, "spdx", f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(s[0] for s in STATEMENTS) if name not in ("GPL", "proprietary")]
GENERAL = ["proprietary", "GPL"]  # count only where no other notice does, the first least
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)(\.[a-z]+)?$"
NOTICE = r"(?i)licen[cs]e|reserved|hereby|redistribution|\bcc\W+by\b|attribution"
TERM = r"[a-z]+|[0-9]+"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _notices() -> list[tuple[int, str, int, list[str], list[str]]]:
    """(n, anchor, its place, terms, terms that a window must hold) of each statement."""
    rows = []
    for n, (name, anchor, statement) in enumerate(STATEMENTS):
        terms = re.findall(TERM, statement.lower())
        exact = [t for t in terms if t.isdigit() or t in ("lesser", "affero", "sharealike", "noncommercial")]
        rows.append((n, anchor, terms.index(anchor), terms, terms if anchor == "spdx" else exact))
    return rows


def _windows(content: Column, reach: int) -> Column:
    """For each anchor in a text, the anchor and the terms up to ``reach`` places around it."""
    anchors = F.array(*map(F.lit, sorted({s[1] for s in STATEMENTS})))
    edge = F.array_repeat(F.lit(""), reach)
    terms = F.when(content.rlike(NOTICE), _terms(content)).otherwise(F.array().cast("array<string>"))
    placed = F.filter(F.transform(terms, lambda t, i: F.struct(t.alias("anchor"), i.alias("at"))), lambda x: F.array_contains(anchors, x["anchor"]))
    both = F.transform(F.array(F.struct(F.concat(edge, terms, edge).alias("terms"), placed.alias("placed"))), lambda x: F.transform(
        x["placed"], lambda a: F.struct(a["anchor"].alias("anchor"), F.slice(x["terms"], a["at"] + 1, F.lit(2 * reach + 1)).alias("around"))))
    return F.array_distinct(both[0])


def _scores(files: DataFrame, content: Column, tried: DataFrame, notices: DataFrame, similarity: float) -> DataFrame:
    """(n, window, score) of the windows (n, window) that come near notice n."""
    own = tried.distinct().select("n", "window", F.explode("window").alias("term")).groupBy("n", "window", "term").agg(F.count("*").alias("times"))
    own = keep(own, "window_terms")
    stated = notices.select("n", F.explode("terms").alias("term")).groupBy("n", "term").agg(F.count("*").alias("stated"))
    known = keep(own.select("term").union(stated.select("term")).distinct(), "notice_terms")
    held = files.select(F.explode(F.array_distinct(_terms(content))).alias("term")).join(bounded(known), "term", "left_semi")
    held = held.groupBy("term").agg(F.count("*").alias("held"))
    weight = F.log((1 + F.lit(files.count())) / (1 + F.coalesce("held", F.lit(0)))) + 1
    weights = keep(known.join(held, "term", "left").select("term", weight.alias("weight")), "term_weights")
    lengths = stated.join(weights, "term").groupBy("n").agg(F.sqrt(F.sum(F.pow(F.col("stated") * F.col("weight"), F.lit(2)))).alias("length"))
    sums = own.join(weights, "term").join(F.broadcast(stated), ["n", "term"], "left").groupBy("n", "window").agg(
        F.sum(F.col("times") * F.coalesce("stated", F.lit(0)) * F.pow("weight", F.lit(2))).alias("dot"),
        F.sqrt(F.sum(F.pow(F.col("times") * F.col("weight"), F.lit(2)))).alias("own"))
    score = F.col("dot") / F.col("own") / F.col("length")
    return keep(sums.join(F.broadcast(lengths), "n").select("n", "window", score.alias("score")).where(F.col("score") >= similarity), "window_scores")


def _parents(path: Column) -> Column:
    """All directories above a path, from the top ('' first)."""
    names = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(names) - 1), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))


def scan_licenses(files: DataFrame, path: str, text: str, similarity: float = 0.75) -> DataFrame:
    """The rows of ``files`` without ``text``, with license, score and origin.

    origin is ``own`` for a licence stated in the file and otherwise the
    directory it comes from; files without any have nulls.  A licence file is
    one with such a name, or one that holds nothing but the statement.  Null
    paths and texts are empty.
    """
    place, content = F.coalesce(F.col(path), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    rows = _notices()
    reach = max(len(r[3]) for r in rows)
    notices = F.broadcast(files.sparkSession.createDataFrame(rows, "n int, anchor string, at int, terms array<string>, exact array<string>"))
    others = F.struct(*[F.col(c) for c in files.columns if c != text])
    found = keep(files.select(F.monotonically_increasing_id().alias("id"), others.alias("row"), place.alias("path"), _windows(content, reach).alias("windows"),
                              (~F.trim(content).contains("\n")).alias("alone")), "licence_windows")
    window = F.filter(F.slice("around", F.lit(reach + 1) - F.col("at"), F.size("terms")), lambda t: t != "")
    tried = found.select("id", F.inline("windows")).join(notices, "anchor").select("id", "n", "exact", window.alias("window"))
    tried = keep(tried.where(F.size(F.array_except("exact", "window")) == 0).select("id", "n", "window"), "tried_windows")
    scores = _scores(files, content, tried.select("n", "window"), notices, similarity)
    names = F.array(*[F.lit(name) for name, _, _ in STATEMENTS])
    name = F.element_at(names, F.col("n") + 1)
    rank = F.array_position(F.array(*map(F.lit, GENERAL)), name)
    best = F.max(F.struct(F.when(rank == 0, len(GENERAL) + 1).otherwise(rank).alias("rank"), F.round("score", 9).alias("score"),
                          F.size("window").alias("size"), name.alias("license")))
    own = keep(tried.join(bounded(scores), ["n", "window"]).groupBy("id").agg(best.alias("own")), "own_licenses")
    found = found.join(bounded(own), "id", "left").select("row", "path", "alone", F.col("own.score").alias("score"), F.col("own.license").alias("license"))

    sources = found.where(F.col("license").isNotNull() & (F.col("path").rlike(LICENCE_FILE) | F.col("alone")))
    folder = F.regexp_replace(F.regexp_extract("path", r"^(.*/)?[^/]*$", 1), "/$", "")
    above = keep(sources.groupBy(folder.alias("folder")).agg(F.max(F.struct("score", "license")).alias("given")), "folder_licenses")
    wanting = found.where("license is null").select("path").distinct()
    given = wanting.select("path", F.posexplode(_parents(F.col("path"))).alias("depth", "folder")).join(bounded(above), "folder")
    nearest = keep(given.groupBy("path").agg(F.max(F.struct("depth", "folder", "given")).alias("from")), "inherited")
    found = found.join(bounded(nearest), (found["path"] == nearest["path"]) & found["license"].isNull(), "left")
    return found.select("row.*", F.coalesce("license", "from.given.license").alias("license"),
                        F.coalesce("score", "from.given.score").alias("score"),
                        F.when(F.col("license").isNotNull(), "own").otherwise(F.col("from.folder")).alias("origin"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of each text in ``documents``; a source is a directory of its documents."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    path = F.concat(F.coalesce("source", F.lit("")), F.lit("/"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return scan_licenses(docs.select("doc_id", path.alias("path"), "text"), "path", "text")
