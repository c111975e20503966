"""Corpus jobs against brute-force Python versions of the same rules."""

import os

import pandas as pd
import pytest

from faresight.corpus import code, text


def _texts(folder):
    df = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "raw_texts.parquet"))
    return df


# Made-up texts for the test, with the awkward cases: blanks, tabs, CR,
# escapes, emoji, runs and a trailing backslash.
EXTRA = [
    (900001, "mail", "la", ""),
    (900002, "mail", "la", "\n"),
    (900003, "mail", "la", "one two three four five six seven 123456789\n"),
    (900004, "wiki", "la", "a\t \tb   c  \n\n  \t\nx\\ty\\\\z\\q\\"),
    (900005, "wiki", "gr", "αβγ 😀👍🏽 🇮🇹 ☀ aaaaabbbb\r\n!!!!!!\n\n"),
    (900006, "news", "de", "x" * 200 + " " + "y" * 10 + "\n" + "one two three four"),
    (900007, "news", "de", None),
]


@pytest.fixture(scope="module")
def corpus(spark):
    frames = {}
    for folder in ["sf0.01", "odd"]:
        pdf = _texts(folder)
        extra = pd.DataFrame(EXTRA, columns=["text_id", "source", "lang", "body"])
        pdf = pd.concat([pdf[["text_id", "source", "lang", "body"]], extra], ignore_index=True)
        frames[folder] = (pdf, spark.createDataFrame(pdf, "text_id bigint, source string, lang string, body string"))
    return frames


def py_lines(body):
    if body == "":
        return []
    pieces = body.split("\n")
    out = []
    for i, p in enumerate(pieces):
        last = i == len(pieces) - 1
        if last and p == "":
            break
        out.append((i + 1, p, len(p) + (0 if last else 1)))
    return out


def py_words(body):
    out, cur = [], ""
    for ch in body:
        if ch in " \t\n":
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_tokens_and_lines(corpus, folder):
    pdf, df = corpus[folder]
    bodies = {r.text_id: r.body for r in pdf.itertuples() if r.body is not None}
    got = {r["text_id"]: (r["lines"], r["words"], r["chars"]) for r in text.corpus_counts(df).collect()}
    assert got == {k: (b.count("\n"), len(py_words(b)), len(b)) for k, b in bodies.items()}
    toks = {}
    for r in text.token_table(df).collect():
        toks.setdefault(r["text_id"], []).append((r["position"], r["word"]))
    for k, b in bodies.items():
        assert sorted(toks.get(k, [])) == list(enumerate(py_words(b), start=1))
    long = {(r["text_id"], r["line_no"]): r["length"] for r in text.long_line_report(df).collect()}
    assert long == {(k, n): ln for k, b in bodies.items() for n, _, ln in py_lines(b) if ln > 80}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_and_histograms(corpus, folder):
    import re
    pdf, df = corpus[folder]
    rows = [r for r in pdf.itertuples() if r.body is not None]
    prof = {}
    for r in rows:
        for ch in r.body:
            cls = ch if ch in "0123456789" else {" ": "blank", "\t": "tab", "\n": "newline"}.get(ch, "other")
            prof[(r.source, cls)] = prof.get((r.source, cls), 0) + 1
    got = {(r["source"], r["char_class"]): r["n"] for r in text.character_class_profile(df).collect()}
    assert {k: v for k, v in got.items() if v} == prof
    assert len(got) == 14 * len({r.source for r in rows})
    lengths = {}
    for r in rows:
        for w in re.findall("[A-Za-z]+", r.body):
            if len(w) <= 20:
                lengths[len(w)] = lengths.get(len(w), 0) + 1
    got = {r["length"]: r["words"] for r in text.word_length_histogram(df).collect()}
    assert got == {n: lengths.get(n, 0) for n in range(1, 21)}
    hist = {}
    for r in rows:
        for ch in r.body:
            if ord(ch) < 128:
                hist[ord(ch)] = hist.get(ord(ch), 0) + 1
    top = max(hist.values())
    got = {r["code"]: (r["n"], r["bar"]) for r in text.character_histogram(df).collect()}
    assert got == {c: (n, max(1, n * 15 // top)) for c, n in hist.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_longest_lines(corpus, folder):
    pdf, df = corpus[folder]
    best = {}
    for r in sorted(pdf.itertuples(), key=lambda r: r.text_id):
        if r.body is None:
            continue
        for n, line, ln in py_lines(r.body):
            cur = best.get(r.source)
            if cur is None or ln > cur[2]:
                best[r.source] = (r.text_id, n, ln, line)
    got = {r["source"]: (r["text_id"], r["line_no"], r["length"], r["line"]) for r in text.longest_lines(df).collect()}
    assert got == best


def _lines_with_ends(s):
    out, start = [], 0
    while start < len(s):
        e = s.find("\n", start)
        if e < 0:
            out.append(s[start:])
            break
        out.append(s[start:e + 1])
        start = e + 1
    return out


def py_clean(body):
    out = "".join(ch for ch in body if not (0x1F300 <= ord(ch) <= 0x1F64F or 0x1F680 <= ord(ch) <= 0x1FAFF
                                             or 0x2600 <= ord(ch) <= 0x27BF))
    res, i = [], 0
    while i < len(out):
        if out[i] == "\\" and i + 1 < len(out):
            nxt = out[i + 1]
            res.append({"t": "\t", "n": "\n", "b": "\b", "v": "\v"}.get(nxt, nxt))
            i += 2
        else:
            res.append(out[i])
            i += 1
    out = "".join(res)
    sq = []
    for ch in out:
        if ch in " \t" and sq and sq[-1] in " \t" and prev_blank:
            continue
        prev_blank = ch in " \t"
        sq.append(ch)
    out = "".join(sq)
    # a line is its text plus its newline, if any; empty lines go whole
    kept = []
    for ln in _lines_with_ends(out):
        body, end = (ln[:-1], "\n") if ln.endswith("\n") else (ln, "")
        body = body.rstrip(" \t")
        if body:
            kept.append(body + end)
    out = "".join(kept)
    return "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_corpus(corpus, folder):
    pdf, df = corpus[folder]
    cleaned, changes = text.clean_corpus(df)
    got = {r["text_id"]: (r["cleaned"], r["changed"]) for r in cleaned.collect()}
    for r in pdf.itertuples():
        if r.body is None:
            assert r.text_id not in got
            continue
        want = py_clean(r.body)
        assert got[r.text_id] == (want, want != r.body), r.text_id
    assert changes.count() == 5 * df.select("source").distinct().count()


def py_fold(line, width):
    chunks = []
    while len(line) >= width:
        head = line[:width]
        cut = max(head.rfind(" "), head.rfind("\t"))
        if cut >= 0:
            chunks.append(line[:cut])
            line = line[cut + 1:]
        else:
            chunks.append(head)
            line = line[width:]
    chunks.append(line)
    return chunks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("width", [10, 80])
def test_chunk_documents(corpus, folder, width):
    pdf, df = corpus[folder]
    got = {(r["text_id"], r["line_no"], r["chunk_no"]): r["chunk"] for r in text.chunk_documents(df, width).collect()}
    want = {}
    for r in pdf.itertuples():
        if r.body is None:
            continue
        for n, line, _ in py_lines(r.body):
            for c, chunk in enumerate(py_fold(line, width), start=1):
                want[(r.text_id, n, c)] = chunk
    assert got == want


def test_fold_example(spark):
    df = spark.createDataFrame([(1, "one two three four")], "text_id bigint, body string")
    assert [r["chunk"] for r in text.chunk_documents(df, 10).orderBy("chunk_no").collect()] == ["one two", "three", "four"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_runs(corpus, folder):
    pdf, df = corpus[folder]
    got = {r["text_id"]: (r["runs"], r["run_chars"], r["share"]) for r in text.repeated_run_report(df).collect()}
    for r in pdf.itertuples():
        if r.body is None:
            continue
        runs, chars, i, b = 0, 0, 0, r.body
        while i < len(b):
            j = i
            while j < len(b) and b[j] == b[i]:
                j += 1
            if b[i] != "\n" and j - i >= 4:
                runs, chars = runs + 1, chars + j - i
            i = j
        share = chars / len(b) if b else 0.0
        assert got[r.text_id][:2] == (runs, chars) and abs(got[r.text_id][2] - share) < 1e-12


def py_strip(src):
    out, i, n = [], 0, len(src)
    while i < n:
        ch = src[i]
        if ch in "\"'":
            j = i + 1
            while j < n and src[j] != ch:
                j += 2 if src[j] == "\\" else 1
            j = min(j + 1, n)
            out.append(src[i:j])
            i = j
        elif src.startswith("/*", i):
            e = src.find("*/", i + 2)
            i = e + 2 if e >= 0 else n
        elif src.startswith("//", i):
            e = src.find("\n", i)
            i = e if e >= 0 else n
        else:
            out.append(ch)
            i += 1
    return "".join(out)


# Made-up C fragments for the test: markers inside literals, escapes,
# unterminated comments and literals, brackets in comments.
CODE = [
    (1, "r", 'int a = 1; /* c */ char *s = "/* not */ // no"; // tail\nint b;\n'),
    (2, "r", "char c = '\\''; char d = '\"'; /* unterminated"),
    (3, "r", 'x = "esc \\" quote /* still */"; y = 2 / 3; z = a // b\r\n;'),
    (4, "r", "f(a[1)]; { ( ] }"),
    (5, "r", 'g("(", \'[\'); /* ( */ // {\n h( "unterminated ('),
    (6, "r", ""),
    (7, "r", "int main() {\n\treturn (a[0]);\n}\n}"),
]


def test_strip_comments_against_scanner(spark, sf001):
    files = spark.read.parquet(f"{sf001}/code_files.parquet")
    extra = spark.createDataFrame([(900000 + i, r, f"p{i}", c) for i, r, c in CODE],
                                  "file_id bigint, repo string, path string, content string")
    both = files.select("file_id", "repo", "path", "content").unionByName(extra)
    got = {r["file_id"]: (r["stripped"], r["removed"]) for r in code.strip_code_comments(both).collect()}
    for r in both.collect():
        want = py_strip(r["content"])
        assert got[r["file_id"]] == (want, len(r["content"]) - len(want)), r["file_id"]


def test_bracket_cases():
    assert code.scan_brackets("f(a[1)];") == [("mismatch", 1, 6, ")"), ("mismatch", 1, 7, "]")]
    assert code.scan_brackets(")") == [("extra_closer", 1, 1, ")")]
    assert code.scan_brackets('g("(", \'[\'); /* ( */ // {\n') == []
    assert code.scan_brackets("int main() {\n\treturn (a[0]);\n}\n}") == [("extra_closer", 4, 1, "}")]
    assert code.scan_brackets("{ (") == [("unclosed", 1, 1, "{"), ("unclosed", 1, 3, "(")]


def test_bracket_audit_job(spark, sf001):
    rows = code.bracket_audit_job(spark, sf001).collect()
    files = spark.read.parquet(f"{sf001}/code_files.parquet").collect()
    want = sorted((f["file_id"], *x) for f in files for x in code.scan_brackets(f["content"]))
    assert sorted(tuple(r) for r in rows) == want


def test_export_restores_every_text(spark, corpus, tmp_path):
    # made-up bodies: tabs at and off a stop, across lines, beside wide characters and existing escapes
    rows = [(1, "ab\tc"), (2, "12345678\tx"), (3, "\t\ta\n\tb\r\b\t"), (4, "a\\t\tb\\\\\b"), (5, ""), (6, None), (7, "😀é\t|\n"),
            (8, "no tab " * 20_000)]
    frames = [spark.createDataFrame(rows, "text_id bigint, body string"), corpus["odd"][1]]
    for i, frame in enumerate(frames):
        bodies = [(r["text_id"], r["body"]) for r in frame.collect()]
        got = [tuple(r) for r in text.export_text(frame, str(tmp_path / str(i))).collect()]

        def expand(body):
            out, at = [], 0
            for c in body:
                piece = " " * (8 - at % 8) if c == "\t" else c
                out.append(piece)
                at = 0 if c == "\n" else at + len(piece)
            return "".join(out)

        codes = {"\t": "\\t", "\b": "\\b", "\\": "\\\\"}
        want = [(k, b if b is None else expand(b), b if b is None else "".join(codes.get(c, c) for c in b)) for k, b in bodies]
        assert sorted(got, key=repr) == sorted(want, key=repr)
