"""Text-corpus jobs over a table of documents (id, source, body).

Everything here is a native column expression (regular expressions and
higher-order array functions), so texts are processed whole inside the JVM;
the only per-row Python is the byte histogram of ``character_histogram``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.session import scratch_path
from faresight.sources.tables import read_table, spread

# Word separators: space, tab and newline only.
WORD_SEPARATORS = "[ \t\n]+"
WORD = "[^ \t\n]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def char_count(col: Column | str) -> Column:
    """Code points (not bytes)."""
    return F.char_length(_c(col)).cast("bigint")


def occurrences(col: Column | str, literal: str) -> Column:
    """Occurrences of a one-character literal."""
    c = _c(col)
    return (F.char_length(c) - F.char_length(F.replace(c, F.lit(literal), F.lit("")))).cast("bigint")


def corpus_counts(docs: DataFrame, id_col: str = "text_id", body: str = "body") -> DataFrame:
    """Lines (newline characters), words (runs of characters other than
    space, tab and newline) and characters of every non-null text."""
    return docs.where(F.col(body).isNotNull()).select(
        id_col,
        occurrences(body, "\n").alias("lines"),
        F.regexp_count(F.col(body), F.lit(WORD)).cast("bigint").alias("words"),
        char_count(body).alias("chars"))


# Character classes of the profile, in output order.
CHAR_CLASSES = [str(d) for d in range(10)] + ["blank", "tab", "newline", "other"]


def character_class_profile(docs: DataFrame, by: str = "source", body: str = "body") -> DataFrame:
    """Code points per class (each ASCII digit, blank, tab, newline, other)
    per group, every class present for every group with a text."""
    literals = {str(d): str(d) for d in range(10)}
    literals.update({"blank": " ", "tab": "\t", "newline": "\n"})
    counts = {name: occurrences(body, lit) for name, lit in literals.items()}
    rows = docs.where(F.col(body).isNotNull()).select(
        by, *[v.alias(f"c_{i}") for i, v in enumerate(counts.values())], char_count(body).alias("_chars"))
    sums = rows.groupBy(by).agg(*[F.sum(f"c_{i}").alias(f"c_{i}") for i in range(len(counts))],
                                F.sum("_chars").alias("_chars"))
    other = F.col("_chars") - sum(F.col(f"c_{i}") for i in range(len(counts)))
    sums = sums.withColumn(f"c_{len(counts)}", other)
    stack = ", ".join(f"'{name}', c_{i}" for i, name in enumerate(CHAR_CLASSES))
    return sums.selectExpr(by, f"stack({len(CHAR_CLASSES)}, {stack}) as (char_class, n)").withColumn(
        "n", F.col("n").cast("bigint"))


def token_table(docs: DataFrame, id_col: str = "text_id", body: str = "body") -> DataFrame:
    """One row per word occurrence with its 1-based position."""
    words = F.filter(F.split(F.col(body), WORD_SEPARATORS), lambda w: w != "")
    return (docs.where(F.col(body).isNotNull()).select(id_col, F.posexplode(words).alias("pos", "word"))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("position"), "word"))


def word_length_histogram(docs: DataFrame, max_len: int = 20, body: str = "body") -> DataFrame:
    """Words (runs of ASCII letters) per length 1..max_len; longer words are
    not counted."""
    spark = docs.sparkSession
    lengths = (docs.where(F.col(body).isNotNull())
               .select(F.explode(F.regexp_extract_all(F.col(body), F.lit("[A-Za-z]+"), 0)).alias("w"))
               .select(F.char_length("w").alias("length")).where(F.col("length") <= max_len)
               .groupBy("length").agg(F.count(F.lit(1)).alias("words")))
    all_lengths = spark.range(1, max_len + 1).select(F.col("id").cast("int").alias("length"))
    return (all_lengths.join(F.broadcast(lengths.withColumn("length", F.col("length").cast("int"))), "length", "left")
            .select("length", F.coalesce("words", F.lit(0)).cast("bigint").alias("words")))


def _ascii_counts(batches):
    """Per partition: occurrences of each byte below 128 in the UTF-8 text
    (such bytes are exactly the ASCII code points)."""
    total = np.zeros(256, dtype=np.int64)
    for pdf in batches:
        for text in pdf["body"]:
            if text is not None and len(text):
                total += np.bincount(np.frombuffer(text.encode("utf-8"), dtype=np.uint8), minlength=256)
    codes = np.nonzero(total[:128])[0]
    yield pd.DataFrame({"code": codes.astype(np.int32), "n": total[codes].astype(np.int64)})


def character_histogram(docs: DataFrame, width: int = 15, body: str = "body") -> DataFrame:
    """Occurrences of each ASCII code point and a bar scaled so the largest
    count gets ``width``: ``max(1, n * width div max)``.  Each task counts
    its texts into 128 totals; only those totals are shuffled."""
    partial = docs.where(F.col(body).isNotNull()).select(F.col(body).alias("body")).mapInPandas(
        _ascii_counts, "code int, n bigint")
    counts = partial.groupBy("code").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("_top", F.max("n").over(Window.partitionBy()))
    bar = F.greatest(F.lit(1), F.expr(f"(n * {int(width)}) div _top"))
    return counts.select("code", "n", bar.cast("int").alias("bar"))


def split_lines(docs: DataFrame, id_col: str, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per line: ``line_no`` (1-based), ``line`` without its newline,
    ``length`` in code points with the newline counted when present.  A
    final newline does not start another line; an empty text has none."""
    keep = keep or []
    pieces = F.split(F.col(body), "\n", -1)
    rows = docs.where(F.col(body).isNotNull()).select(id_col, *keep, F.size(pieces).alias("_n"),
                                                       F.posexplode(pieces).alias("_pos", "line"))
    last = F.col("_pos") == F.col("_n") - 1
    rows = rows.where(~(last & (F.col("line") == "")))
    length = F.char_length("line") + F.when(last, F.lit(0)).otherwise(F.lit(1))
    return rows.select(id_col, *keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "line",
                       length.cast("int").alias("length"))


def longest_lines(docs: DataFrame, id_col: str = "text_id", by: str = "source", body: str = "body") -> DataFrame:
    """Per group the longest line (ties: smallest id, then earliest line),
    as a partial-then-final ``min`` over (-length, id, line_no, line)."""
    lines = split_lines(docs, id_col, body, keep=[by])
    best = lines.groupBy(by).agg(F.min(F.struct((-F.col("length")).alias("neg"), F.col(id_col).alias("id"),
                                                 "line_no", "line")).alias("b"))
    return best.select(by, F.col("b.id").alias(id_col), F.col("b.line_no").alias("line_no"),
                       (-F.col("b.neg")).cast("int").alias("length"), F.col("b.line").alias("line"))


def long_line_report(docs: DataFrame, limit: int = 80, id_col: str = "text_id", body: str = "body") -> DataFrame:
    return split_lines(docs, id_col, body).where(F.col("length") > limit).select(id_col, "line_no", "length")


# Emoji blocks removed by the cleaner: U+1F300-1F64F, U+1F680-1FAFF, U+2600-27BF.
EMOJI_PATTERN = "[\\x{1F300}-\\x{1F64F}\\x{1F680}-\\x{1FAFF}\\x{2600}-\\x{27BF}]"
# Escape sequences: backslash plus the letter they stand for.
ESCAPES = {"t": "\t", "n": "\n", "b": "\b", "v": "\v"}


def remove_emoji(col: Column) -> Column:
    return F.regexp_replace(col, EMOJI_PATTERN, "")


def expand_escapes(col: Column) -> Column:
    """Backslash escapes expanded in one left-to-right pass: ``\\t``,
    ``\\n``, ``\\b``, ``\\v`` to their characters, a backslash before any
    other character to that character; a final lone backslash stays."""
    tokens = F.regexp_extract_all(col, F.lit("\\\\[\\s\\S]|[^\\\\]+|\\\\"), 0)

    def expand(tok: Column) -> Column:
        second = F.substring(tok, 2, 1)
        case = second
        for letter, char in ESCAPES.items():
            case = F.when(second == letter, F.lit(char)).otherwise(case)
        return F.when(F.startswith(tok, F.lit("\\")) & (F.char_length(tok) == 2), case).otherwise(tok)

    return F.array_join(F.transform(tokens, expand), "")


def squeeze_blanks(col: Column) -> Column:
    """Each run of spaces and tabs becomes its first character."""
    return F.regexp_replace(col, "([ \t])[ \t]+", "$1")


def trim_lines(col: Column) -> Column:
    """Trailing spaces and tabs of each line removed, and lines left empty
    dropped (a final newline still ends the last line)."""
    trimmed = F.regexp_replace(col, "[ \t]+(?=\n|\\z)", "")
    return F.regexp_replace(F.regexp_replace(trimmed, "\n{2,}", "\n"), "^\n", "")


def upper_ascii(col: Column) -> Column:
    """Upper-case ASCII letters only (other letters keep their case)."""
    return F.translate(col, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


CLEAN_STEPS = [("remove_emoji", remove_emoji), ("expand_escapes", expand_escapes), ("squeeze_blanks", squeeze_blanks),
               ("trim_lines", trim_lines), ("upper_ascii", upper_ascii)]


def clean_corpus_flags(docs: DataFrame, id_col: str = "text_id", by: str = "source", body: str = "body",
                       steps=CLEAN_STEPS) -> DataFrame:
    """Cleaned texts with ``changed`` and a changed flag per step (``f1``,
    ``f2``, ...).  All steps are chained expressions evaluated in one scan."""
    stages = docs.where(F.col(body).isNotNull()).select(id_col, by, F.col(body).alias("s0"))
    for i, (_, fn) in enumerate(steps, start=1):
        stages = stages.withColumn(f"s{i}", fn(F.col(f"s{i - 1}")))
    last = f"s{len(steps)}"
    return stages.select(id_col, by, F.col(last).alias("cleaned"), (F.col(last) != F.col("s0")).alias("changed"),
                         *[(F.col(f"s{i}") != F.col(f"s{i - 1}")).alias(f"f{i}") for i in range(1, len(steps) + 1)])


def step_changes(flagged: DataFrame, by: str = "source", steps=CLEAN_STEPS) -> DataFrame:
    """Per group and step, the number of texts that step changed."""
    per_step = flagged.groupBy(by).agg(*[F.count_if(F.col(f"f{i}")).alias(f"k{i}") for i in range(1, len(steps) + 1)])
    stack = ", ".join(f"'{name}', k{i}" for i, (name, _) in enumerate(steps, start=1))
    return per_step.selectExpr(by, f"stack({len(steps)}, {stack}) as (step, documents_changed)")


def clean_corpus(docs: DataFrame, id_col: str = "text_id", by: str = "source", body: str = "body",
                 steps=CLEAN_STEPS) -> tuple[DataFrame, DataFrame]:
    """Cleaned texts (``cleaned``, ``changed``) and, per group and step, the
    number of texts that step changed."""
    flagged = clean_corpus_flags(docs, id_col, by, body, steps)
    return flagged.select(id_col, by, "cleaned", "changed"), step_changes(flagged, by, steps)


def expand_tabs(col: Column, width: int = 8) -> Column:
    """Each tab as the spaces that lead to the next multiple of ``width``.

    After a tab the column is such a multiple again, so the spaces for the next
    one depend only on what stands between them (after its last newline)."""
    before_tab = F.regexp_extract_all(col, F.lit(r"\G([^\t]*+)\t"), 1)
    padded = F.transform(before_tab, lambda part: F.concat(part, F.repeat(
        F.lit(" "), F.lit(width) - F.char_length(F.substring_index(part, "\n", -1)) % width)))
    return F.concat(F.array_join(padded, ""), F.substring_index(col, "\t", -1))


def escape_specials(col: Column) -> Column:
    """Backslashes, tabs and backspaces as backslash escapes; undoing these
    gives the text back.  Backslashes go first, so that no inserted one is doubled."""
    for char, escape in [("\\", "\\\\"), ("\t", "\\t"), ("\b", "\\b")]:
        col = F.replace(col, F.lit(char), F.lit(escape))
    return col


def export_text(docs: DataFrame, path: str, id_col: str = "text_id", body: str = "body") -> DataFrame:
    """Write every text to ``path`` as JSON lines for outside tools, with its
    tabs expanded and with its special characters escaped; null stays null."""
    out = docs.select(id_col, expand_tabs(F.col(body)).alias("expanded"), escape_specials(F.col(body)).alias("escaped"))
    out.write.json(path)
    return docs.sparkSession.read.schema(out.schema).json(path)


def fold_pattern(width: int) -> str:
    """Regex that marks each cut of the fold: with at least ``width`` code
    points ahead, the text before the last blank among the first ``width``
    (the blank dropped), else the first ``width`` code points."""
    return f"(?s)(?=.{{{width}}})(?:(.{{0,{width - 1}}})[ \t]|(.{{{width}}}))"


def chunk_documents(docs: DataFrame, width: int = 80, id_col: str = "text_id", body: str = "body") -> DataFrame:
    """Each line folded into chunks of at most ``width`` code points."""
    lines = split_lines(docs, id_col, body)
    marked = F.regexp_replace(F.col("line"), fold_pattern(width), "$1$2\n")
    return (lines.select(id_col, "line_no", F.posexplode(F.split(marked, "\n", -1)).alias("pos", "chunk"))
            .select(id_col, "line_no", (F.col("pos") + 1).cast("int").alias("chunk_no"), "chunk"))


def repeated_run_report(docs: DataFrame, min_run: int = 4, id_col: str = "text_id", body: str = "body") -> DataFrame:
    """Runs of one repeated code point (within a line) of at least
    ``min_run``: how many, their total length and share of the text."""
    pattern = f"([^\\n])\\1{{{min_run - 1},}}"
    text = F.col(body)
    chars = F.char_length(text)
    run_chars = chars - F.char_length(F.regexp_replace(text, pattern, ""))
    return docs.where(text.isNotNull()).select(
        id_col, F.regexp_count(text, F.lit(pattern)).cast("bigint").alias("runs"),
        run_chars.cast("bigint").alias("run_chars"),
        F.when(chars > 0, run_chars / chars).otherwise(F.lit(0.0)).cast("double").alias("share"))


# ---------------------------------------------------------------- jobs

def _texts(spark: SparkSession, data_dir: str, cols=("text_id", "source", "body")) -> DataFrame:
    return spread(read_table(spark, data_dir, "raw_texts", list(cols)))


def corpus_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, words and characters of every text of ``raw_texts``."""
    return corpus_counts(_texts(spark, data_dir, ("text_id", "body")))


def character_class_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code points per character class and source of ``raw_texts``."""
    return character_class_profile(_texts(spark, data_dir, ("source", "body")))


def token_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every text, with its 1-based position."""
    return token_table(_texts(spark, data_dir, ("text_id", "body")))


def word_length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words (runs of ASCII letters) per length 1 to 20 over the corpus."""
    return word_length_histogram(_texts(spark, data_dir, ("body",)))


def character_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each ASCII code point over the corpus, with a bar scaled to 15."""
    return character_histogram(_texts(spark, data_dir, ("body",)))


def longest_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest line of each source, newline included in its length."""
    return longest_lines(_texts(spark, data_dir))


def long_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line longer than 80 code points, newline included."""
    return long_line_report(_texts(spark, data_dir, ("text_id", "body")))


def clean_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts, written once; the per-step change counts are written
    as a side table from the same pass."""
    stage = scratch_path(spark, "clean_corpus")
    clean_corpus_flags(_texts(spark, data_dir)).write.mode("overwrite").parquet(stage)
    flagged = spark.read.parquet(stage)
    step_changes(flagged).write.mode("overwrite").parquet(scratch_path(spark, "clean_corpus_steps"))
    return flagged.select("text_id", "source", "cleaned", "changed")


def chunk_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of every text folded into chunks of at most 80 code points."""
    return chunk_documents(_texts(spark, data_dir, ("text_id", "body")))


def repeated_run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of one repeated character (four or more) per text and their share."""
    return repeated_run_report(_texts(spark, data_dir, ("text_id", "body")))


def export_corpus_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of ``raw_texts`` written for outside tools: tabs expanded, and special characters escaped."""
    return export_text(_texts(spark, data_dir, ("text_id", "body")), scratch_path(spark, "text_export"))
