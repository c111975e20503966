"""Find secrets in texts with patterns and tests of randomness.

Three patterns find the known shapes: values assigned to a telling name,
access keys and long hexadecimal strings.  Beyond them, every long run of key
characters is tested.  Its narrowest encoding is inferred (hexadecimal, base
32, lower-case letters and digits, letters and digits, base 64), and three
tests ask whether its characters could be random draws from that alphabet:

- chi-squared: are all characters equally frequent?
- runs: do high and low characters alternate as often as chance has it?
- serial correlation: does a character say anything about the next one?

The smallest p-value, times three, is the string's; below ``CHANCE`` it is no random
string.  Long words and names may pass these tests too, so what passes is held against
ordinary text: does it repeat characters less often than words do, or go from letters
to digits and capitals more often than names do?  Among strings of similar length
(powers of the square root of two), the Benjamini-Hochberg procedure then decides which
of these p-values are too small for ordinary text, so that at most a share
``false_rate`` of the strings reported as ``random`` is expected to be ordinary.

Everything is expressed in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.session import keep
from faresight.sources.tables import read_table

KINDS = ["assign", "access", "hex", "random"]
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of one class of characters, so a run that is too short can hold no longer match.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_RUN = r"[0-9a-f]{24,}+"
KEY_RUN = r"[A-Za-z0-9+/_=-]{20,}+"

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [(r"^[0-9a-f]+$", DIGITS + "abcdef"), (r"^[0-9A-F]+$", DIGITS + "ABCDEF"), (r"^[A-Z2-7]+=*$", UPPER + "234567"),
             (r"^[a-z0-9]+$", LOWER + DIGITS), (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS)]
BASE64 = UPPER + LOWER + DIGITS + "+/"
STEPS = 8  # p-values are compared by steps of a factor 10 ** (1 / STEPS)

CHANCE = 0.05

# Ordinary text: how often two of its characters are equal, how often three are, and how
# often a digit or a new capital follows in names such as readHttp2Frame.
SAME_TWO, SAME_THREE, SWITCH = 0.065, 0.0055, 0.2
SWITCHES = r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]"

SPAN = "struct<start: int, kind: int, end: int, value: string>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Spans of all matches, left to right: what lies between two matches is
    what splitting at them leaves, so lengths add up to positions."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.filter(F.aggregate(parts, none, add)["spans"], lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (within a few percent)."""
    upper = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _total(array: Column, use) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda t, x: t + use(x))


def _uniform(codes: Column, n: Column, kinds: Column) -> Column:
    """Chi-squared test (Wilson-Hilferty) that all characters are equally frequent."""
    squares = _total(F.array_distinct(codes), lambda d: F.pow(F.size(F.filter(codes, lambda x: x == d)), F.lit(2.0)))
    free = 2 / (9 * (kinds - 1))
    return _tail((F.cbrt((kinds * squares / n - n) / (kinds - 1)) - (1 - free)) / F.sqrt(free))


def _alternating(codes: Column, n: Column, kinds: Column) -> Column:
    """Runs test on characters in the upper and the lower half of the alphabet."""
    def test(high: Column) -> Column:
        def changes(state: Column, now: Column) -> Column:
            return F.struct(now.alias("last"), (state["n"] + (state["last"] != now).cast("double")).alias("n"))
        runs = 1 + F.aggregate(high, F.struct(high[0].alias("last"), F.lit(0.0).alias("n")), changes)["n"]
        both = _let(_total(high, lambda h: h.cast("double")), lambda up: 2 * up * (n - up))
        return _let(both, lambda b: _let(b * (b - n) / (n * n * (n - 1)), lambda spread: F.when(
            spread > 0, 2 * _tail(F.abs(runs - b / n - 1) / F.sqrt(spread))).otherwise(0.0)))
    return _let(F.transform(codes, lambda x: x > (kinds + 1) / 2), test)


def _unrelated(codes: Column, n: Column) -> Column:
    """Test that the correlation of neighbouring characters is that of random order."""
    def test(off: Column) -> Column:
        def products(state: Column, now: Column) -> Column:
            return F.struct(now.alias("last"), (state["sum"] + state["last"] * now).alias("sum"))
        serial = F.aggregate(off, F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum")), products)["sum"]
        return _let(_total(off, lambda x: x * x), lambda all_: F.when(
            all_ > 0, 2 * _tail(F.abs(serial / all_ + 1 / n) * F.sqrt(n))).otherwise(0.0))
    return _let(_total(codes, lambda x: x) / n, lambda mean: _let(F.transform(codes, lambda x: x - mean), test))


def randomness(value: Column) -> Column:
    """The smallest p-value of the three tests, corrected for their number."""
    alphabet = F.lit(BASE64)
    for pattern, letters in reversed(ALPHABETS):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    plain = F.split(F.translate(F.rtrim(value, F.lit("=")), "-_=", "+/"), "")

    def tests(codes: Column, kinds: Column) -> Column:
        return _let(F.size(codes).cast("double"), lambda n: F.when(n > 2, F.least(F.lit(1.0), 3 * F.least(
            _uniform(codes, n, kinds), _alternating(codes, n, kinds), _unrelated(codes, n)))).otherwise(0.0))
    return _let(alphabet, lambda letters: _let(F.transform(plain, lambda c: F.instr(letters, c).cast("double")),
                                               lambda codes: tests(codes, F.length(letters).cast("double"))))


def ordinariness(value: Column) -> Column:
    """Chance that ordinary text looks as random as ``value``; signs don't count."""
    def test(plain: Column) -> Column:
        n = F.length(plain).cast("double")
        letters = F.split(plain, "")
        pairs = _total(F.array_distinct(letters), lambda d: _let(
            F.size(F.filter(letters, lambda x: x == d)).cast("double"), lambda c: c * (c - 1) / 2))
        spread = n * (n - 1) / 2 * SAME_TWO * (1 - SAME_TWO) + n * (n - 1) * (n - 2) * (SAME_THREE - SAME_TWO ** 2)
        few_pairs = _tail((n * (n - 1) / 2 * SAME_TWO - pairs) / F.sqrt(spread))
        switches = F.regexp_count(plain, F.lit(SWITCHES)) - (n - 1) * SWITCH
        many_switches = _tail(switches / F.sqrt((n - 1) * SWITCH * (1 - SWITCH)))
        return F.when(n > 2, F.least(F.lit(1.0), 2 * F.least(few_pairs, many_switches))).otherwise(1.0)
    return _let(F.regexp_replace(value, "[^A-Za-z0-9]", ""), test)


def _discoveries(tested: DataFrame, false_rate: float) -> dict[int, int]:
    """For each length class the least step of p-values too small for ordinary text.

    One row for each class and step is all that leaves the tasks."""
    counts = tested.groupBy("class", "step").count()
    smaller = Window.partitionBy("class").orderBy(F.desc("step"))
    ranked = counts.withColumns({"rank": F.sum("count").over(smaller), "all": F.sum("count").over(Window.partitionBy("class"))})
    below = F.pow(F.lit(10.0), -F.col("step") / STEPS) <= false_rate * F.col("rank") / F.col("all")
    return {r[0]: r[1] for r in ranked.where(below).groupBy("class").agg(F.min("step")).collect()}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", false_rate: float = 0.05) -> DataFrame:
    """All secrets of each text, as spans of characters (end exclusive).

    Returns one row per row of ``docs``: ``key``, n_assign, n_access, n_hex,
    base_sha256 (of the spans that the patterns found) and spans (all of them,
    ``kind:start:end`` by start, joined by commas).  A random string that
    overlaps a pattern's span is not reported again.  Null and empty texts have
    no secrets.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(_matches(content, ASSIGNED, 0, 2), lambda s: F.length(s["value"]) >= 6)
    known = F.array_sort(F.concat(assigned, _matches(content, ACCESS_KEY, 1), _matches(content, HEX_RUN, 2)))
    found = keep(docs.select(F.col(key).alias("key"), known.alias("known"), _matches(content, KEY_RUN, 3).alias("runs")), "secrets")

    other = F.filter("runs", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    tested = keep(found.withColumn("runs", other).select("key", "known", F.transform("runs", lambda r: F.struct(
        r["start"].alias("start"), r["kind"].alias("kind"), r["end"].alias("end"),
        F.floor(2 * F.log2(r["end"] - r["start"])).cast("int").alias("class"),
        F.when(randomness(r["value"]) >= CHANCE, F.floor(-STEPS * F.log10(F.greatest(ordinariness(r["value"]), F.lit(1e-30)))))
        .otherwise(0).cast("int").alias("step"))).alias("runs")),
        "tested_strings")
    limits = _discoveries(tested.select(F.inline("runs")), false_rate)
    limit = F.create_map(*[F.lit(x) for pair in (limits or {-1: 0}).items() for x in pair])
    random = F.filter("runs", lambda r: F.coalesce(r["step"] >= limit[r["class"]], F.lit(False)))

    place = lambda spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")
    return tested.select(
        F.col("key").alias(key), number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(place(F.col("known")), place(random)))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the texts of the ``documents`` table."""
    return find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
