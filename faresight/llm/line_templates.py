"""Drop lines whose template recurs across documents.

Tokens with a digit, links and addresses are variable fields wherever they stand, so
lines that differ only there share a template.  Fields that are plain words are found
in a tree of fixed depth: lines are sorted by their number of tokens, then by their
first ``LEAD`` tokens.  Where more than half of a branch's lines have the same token
in a place, that token is fixed; all other places are fields.  If at least ``FIXED``
of a branch's tokens are fixed, they are a template for all lines that have them, so
``Posted by Anna in Sports section today`` shares one with other names and sections.
With fewer fixed tokens, lines that only begin alike would pass for boilerplate.

A template recurs if at least ``documents`` unlike documents hold it.  Near copies
of one text count as one document, however many they are: each document with a
shared line gets a sketch of its word pairs, and follows the smallest document
that a value of the sketch leads to and that is similar in the whole sketch.

A passage of more than ``PASSAGE_WORDS`` words, in one line or several, recurs from two
unlike documents on.  It may be real content, so the first of them keeps it.

Everything is expressed in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.llm.tables import bounded
from faresight.session import keep
from faresight.sources.tables import read_table

LEAD = 2
FIXED = 2 / 3
FEWEST = 6  # tokens of a line with fields that are plain words
VARIABLE = r"\d|://|@"
FIELD = "<*>"
BLANKS = " \t\r\x0b\x0c"
PASSAGE_WORDS = 50
BINS = 32
SIMILAR = 0.65


def _tokens(line: Column) -> Column:
    """The line's tokens, with one sign for those that are variable wherever they stand."""
    tokens = F.split(F.trim(line, F.lit(BLANKS)), r"\s+")
    fixed = F.transform(tokens, lambda t: F.when(t.rlike(VARIABLE), FIELD).otherwise(t))
    return F.when(line.rlike(VARIABLE), fixed).otherwise(tokens)  # few lines have a field to look for


def _lines(text: str) -> Column:
    """The text's lines that are not blank: leaf (a number for the template), words,
    pos and, for lines that may have fields that are plain words, numbers of the tokens."""
    def numbered(line: Column, pos: Column) -> Column:
        return F.transform(F.array(_tokens(line)), lambda t: F.struct(
            F.when(line.rlike(r"\S"), F.xxhash64(t)).alias("leaf"), F.size(t).alias("words"), pos.alias("pos"),
            F.when(F.size(t) >= FEWEST, F.transform(t, lambda x: F.hash(x))).alias("tokens")))[0]
    return F.filter(F.transform(F.split(F.col(text), "\n", -1), numbered), lambda line: line["leaf"].isNotNull())


def _worded(texts: DataFrame, documents: int) -> DataFrame:
    """(doc, name, pos, leaf) of lines whose template has fields that are plain words."""
    lines = texts.select("doc", "name", F.inline("lines")).where("tokens is not null")
    lines = lines.withColumn("branch", F.xxhash64("words", F.slice("tokens", 1, LEAD)))
    busy = keep(lines.groupBy("branch").agg(F.count("*").alias("n_lines")).where(F.col("n_lines") >= documents), "busy_branches")

    values = lines.join(bounded(busy), "branch").select("branch", "n_lines", F.col("words").alias("size"), F.posexplode("tokens").alias("at", "token"))
    values = values.groupBy("branch", "n_lines", "size", "at", "token").count()
    fixed = values.where((2 * F.col("count") > F.col("n_lines")) & (F.col("token") != F.hash(F.lit(FIELD)))).groupBy("branch", "size").agg(
        F.collect_list(F.struct("at", "token")).alias("fixed"))
    shapes = fixed.where((F.size("fixed") >= FIXED * F.col("size")) & (F.size("fixed") < F.col("size")))
    shapes = keep(shapes.select("branch", "fixed"), "branch_templates")
    same = F.forall("fixed", lambda f: F.get("tokens", f["at"]) == f["token"])
    return keep(lines.join(bounded(shapes), "branch").where(same).select(
        "doc", "name", "pos", F.xxhash64(F.lit("branch"), "branch").alias("leaf")), "worded_lines")


def _possible(sketches: DataFrame) -> DataFrame:
    """(doc, head) of the documents that a value of a sketch leads to and that can be similar.

    A value leads to the smallest document that has it, so a document below that one
    lacks it.  A head can therefore share only the values that lead to it or to a smaller
    document.  Where these are too few, the two sketches need not be compared."""
    values = sketches.select("doc", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    heads = keep(values.groupBy("value").agg(F.min("doc").alias("head"), F.max("doc").alias("last"))
                 .where("head < last").select("value", "head"), "sketch_heads")
    led = values.join(bounded(heads), "value").where("head < doc").groupBy("doc", "size").agg(F.sort_array(F.collect_list("head")).alias("heads"))
    enough = F.slice("heads", F.ceil(SIMILAR * F.col("size")).cast("int"), F.size("heads"))
    return led.select("doc", F.explode(F.array_distinct(enough)).alias("head"))


def _followed(texts: DataFrame) -> DataFrame:
    """(doc, root) for each of the texts (doc, text) that is a near copy of a smaller one."""
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    pairs = texts.select("doc", words.alias("words")).select("doc", F.inline(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))).alias("b"))))
    value = F.xxhash64("a", "b")
    minima = pairs.select("doc", value.alias("value")).groupBy("doc", F.pmod("value", F.lit(BINS)).alias("bin")).agg(F.min("value").alias("value"))
    sketches = keep(minima.groupBy("doc").agg(F.collect_list("value").alias("sketch")), "text_sketches")
    tried = bounded(keep(_possible(sketches), "possible_copies"))
    tried = sketches.join(tried, "doc").join(sketches.select(F.col("doc").alias("head"), F.col("sketch").alias("other")), "head")
    alike = F.size(F.array_intersect("sketch", "other")) >= SIMILAR * F.greatest(F.size("sketch"), F.size("other"))
    return keep(tried.where(alike).groupBy("doc").agg(F.min("head").alias("root")), "near_copies")


def _shared(docs: DataFrame, text: str, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of the places (doc, leaf): templates (leaf, n, first) that n > 1 unlike documents
    hold, the first being ``first``, and the documents (doc, root) that are near copies of another."""
    several = keep(places.groupBy("leaf").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a < b").select("leaf"), "shared_templates")
    held = keep(places.join(bounded(several), "leaf", "left_semi").distinct(), "template_holders")
    holders = keep(held.select("doc").distinct(), "holders")
    followed = _followed(docs.select(F.xxhash64(text).alias("doc"), F.col(text).alias("text")).join(bounded(holders), "doc", "left_semi"))
    roots = held.join(bounded(followed), "doc", "left").select("leaf", F.coalesce("root", "doc").alias("root")).distinct()
    counts = roots.groupBy("leaf").agg(F.count("*").alias("n"), F.min("root").alias("first")).where("n > 1")
    return keep(counts, "recurring_templates"), followed


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 10) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and the columns
    n_lines and n_dropped.

    All other columns stay as they are.  Null texts stay null, blank lines and
    documents that lose all their lines stay.  Equal texts are one document.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("sum"))
    lines = keep(docs.where(F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("doc"), doc.alias("name"), _lines(text).alias("lines")), "line_templates")
    worded = _worded(lines, documents)
    shared, followed = _shared(docs, text, lines.select("doc", F.explode("lines.leaf").alias("leaf")).union(worded.select("doc", "leaf")))
    found = lines.select("doc", "name", F.posexplode("lines").alias("nth", "line")).select("doc", "name", "nth", "line.*").join(bounded(shared), "leaf")
    found = keep(found.join(bounded(followed), "doc", "left").where(
        (F.col("n") >= documents) | (F.coalesce("root", "doc") != F.col("first"))), "found_lines")
    often = found.where(F.col("n") >= documents).select("name", "pos").union(
        worded.join(bounded(shared.where(F.col("n") >= documents)), "leaf").select("name", "pos"))
    run = F.col("nth") - F.row_number().over(Window.partitionBy("name", "first").orderBy("nth"))
    runs = found.where(F.col("n") < documents).withColumn("run", run).groupBy("name", "first", "run").agg(
        F.sum("words").alias("words"), F.collect_list("pos").alias("pos"))
    passages = runs.where(F.col("words") > PASSAGE_WORDS).select("name", F.explode("pos").alias("pos"))
    places = keep(often.union(passages).groupBy("name").agg(F.collect_set("pos").alias("places")), "dropped_lines")
    marked = docs.select(F.struct("*").alias("row"), doc.alias("own")).join(
        bounded(places), F.col("own.key").eqNullSafe(F.col("name.key")) & (F.col("own.sum") == F.col("name.sum")), "left")
    line = F.split(F.col("row")[text], "\n", -1)
    rest = F.array_join(F.filter(line, lambda _, i: ~F.array_contains("places", i)), "\n")
    columns = [F.col("row")[c].alias(c) if c != text else
               F.when(F.col("places").isNull(), F.col("row")[c]).otherwise(rest).alias(c) for c in docs.columns]
    return marked.select(*columns, F.coalesce(F.size(line), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("places"), F.lit(0)).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table's texts without recurring lines."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
