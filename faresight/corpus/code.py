"""Jobs over a corpus of C source files (id, repo, path, content).

Literals are scanned before comments: a double- or single-quoted literal runs
to its next unescaped matching quote (or the end), so comment markers and
brackets inside it are text.  Block comments do not nest and an unterminated
one runs to the end; a line comment stops before its newline.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import scratch_path
from faresight.sources.tables import read_table, spread

# One alternation, tried left to right at each position: a literal (kept as
# group 1), a block comment, or a line comment.
COMMENT_OR_LITERAL = (
    r'("(?:[^"\\]++|\\[\s\S])*+(?:"|\\?\z)'
    r"|'(?:[^'\\]++|\\[\s\S])*+(?:'|\\?\z))"
    r"|/\*[\s\S]*?(?:\*/|\z)"
    r"|//[^\n]*+"
)


def strip_code_comments(files: DataFrame, id_col: str = "file_id", content: str = "content") -> DataFrame:
    """Content without comments (literals kept) and the removed code points.
    One native ``regexp_replace`` per file."""
    stripped = F.regexp_replace(F.col(content), COMMENT_OR_LITERAL, "$1")
    return files.select(id_col, stripped.alias("stripped"),
                        (F.char_length(content) - F.char_length(stripped)).cast("bigint").alias("removed"))


def removed_share_by_repo(files: DataFrame, stripped: DataFrame, id_col: str = "file_id") -> DataFrame:
    sizes = files.select(id_col, "repo", F.char_length("content").alias("chars"))
    joined = sizes.join(stripped.select(id_col, "removed"), id_col)
    return joined.groupBy("repo").agg((F.sum("removed") / F.sum("chars")).alias("removed_share"),
                                      F.sum("removed").alias("removed"), F.sum("chars").alias("chars"))


OPENERS = {"(": ")", "[": "]", "{": "}"}
CLOSERS = {")": "(", "]": "[", "}": "{"}


def scan_brackets(text: str) -> list[tuple[str, int, int, str]]:
    """Findings of one file: (kind, line, col, bracket), lines and columns
    counted from 1 in code points.  Literals and comments are skipped."""
    findings, stack = [], []
    i, n, line, col = 0, len(text), 1, 1

    def advance(k: int) -> None:
        nonlocal i, line, col
        for _ in range(k):
            if i >= n:
                return
            if text[i] == "\n":
                line, col = line + 1, 1
            else:
                col += 1
            i += 1

    while i < n:
        ch = text[i]
        if ch in "\"'":
            advance(1)
            while i < n and text[i] != ch:
                advance(2 if text[i] == "\\" else 1)
            advance(1)
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            advance((end + 2 - i) if end >= 0 else n - i)
        elif text.startswith("//", i):
            end = text.find("\n", i)
            advance((end - i) if end >= 0 else n - i)
        elif ch in OPENERS:
            stack.append((ch, line, col))
            advance(1)
        elif ch in CLOSERS:
            if not stack:
                findings.append(("extra_closer", line, col, ch))
            else:
                top = stack.pop()
                if top[0] != CLOSERS[ch]:
                    findings.append(("mismatch", line, col, ch))
            advance(1)
        else:
            advance(1)
    findings.extend(("unclosed", ln, cl, br) for br, ln, cl in stack)
    return findings


def _audit_batches(batches):
    for pdf in batches:
        rows = []
        for fid, text in zip(pdf["file_id"], pdf["content"]):
            for kind, line, col, br in scan_brackets(text or ""):
                rows.append((fid, kind, line, col, br))
        yield pd.DataFrame(rows, columns=["file_id", "kind", "line", "col", "bracket"]).astype(
            {"file_id": "int64", "line": "int32", "col": "int32"})


def bracket_audit(files: DataFrame, id_col: str = "file_id", content: str = "content") -> DataFrame:
    """One row per bracket finding.  The stack scan is sequential within a
    file, so it runs as a small Python helper over Arrow batches; files are
    spread over all tasks."""
    src = files.select(F.col(id_col).alias("file_id"), F.col(content).alias("content"))
    return src.mapInPandas(_audit_batches, "file_id bigint, kind string, line int, col int, bracket string")


def failure_rate_by_repo(files: DataFrame, findings: DataFrame, id_col: str = "file_id") -> DataFrame:
    failed = findings.select(id_col).distinct().withColumn("_failed", F.lit(1))
    per_file = files.select(id_col, "repo").join(failed, id_col, "left")
    return per_file.groupBy("repo").agg(F.count(F.lit(1)).alias("files"),
                                        F.count("_failed").alias("failed_files"),
                                        (F.count("_failed") / F.count(F.lit(1))).alias("failure_rate"))


# ---------------------------------------------------------------- jobs

def strip_code_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped files; the removed share per repo is written as a side table."""
    files = spread(read_table(spark, data_dir, "code_files", ["file_id", "repo", "content"]))
    stripped = strip_code_comments(files)
    path = scratch_path(spark, "stripped_code")
    stripped.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    removed_share_by_repo(files, out).write.mode("overwrite").parquet(scratch_path(spark, "removed_share"))
    return out


def bracket_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket findings; the failure rate per repo is written as a side table."""
    files = spread(read_table(spark, data_dir, "code_files", ["file_id", "repo", "content"]))
    path = scratch_path(spark, "bracket_findings")
    bracket_audit(files).write.mode("overwrite").parquet(path)
    findings = spark.read.parquet(path)
    failure_rate_by_repo(files, findings).write.mode("overwrite").parquet(scratch_path(spark, "bracket_failures"))
    return findings
