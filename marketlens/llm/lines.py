"""Lines that recur across documents, found by a log-template tree and dropped, with DataFrame functions only.

The tree has a fixed depth. A line goes down by its number of words and then by its leading words; words that hold
digits are variable fields and count as equal. The rest of the line is cut into SEGMENTS parts. Under one leaf, two
lines share a template if at most one part differs, so that part is generalised to a variable field. Short lines have
too little fixed text for that and must agree in every word outside variable fields.

A template recurs if it stands in at least two documents. Its first line (by document, then position) stays, and all
others are dropped, so a passage that many documents share is kept once and copies of a whole document do not all
vanish. Lines of only a few letters, such as a closing "yes", agree by chance: they recur only together with the line
before or after them. None of this depends on how often a line is used, so a larger table never changes what counts as
recurring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import DOCUMENT_COLUMNS, read_table

LEADING = 2
SEGMENTS = 3
TELLING = r"^(?:\P{L}*+\p{L}){6}"  # a short line, or two neighbours, with enough letters not to agree by chance


def _fixed(text: Column) -> Column:
    """The text with ``#`` for each word that holds a digit."""
    return F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "#")


def _beside(lines: Column, line: Column, i: Column) -> Column:
    """For a line of few letters, its keys together with the line before and the line after; null for others."""
    def pair(first: Column, second: Column, side: str) -> Column:
        return F.when(F.concat(first, second).rlike(TELLING), F.xxhash64(F.trim(first), F.trim(second), F.lit(side)))

    before, after = F.when(i > 0, F.get(lines, i - 1)["line"]), F.get(lines, i + 1)["line"]
    return F.when(~line.rlike(TELLING), F.array(pair(before, line, "before"), pair(line, after, "after")))


def _with_templates(lines: DataFrame, long_words: int) -> DataFrame:
    """``lines`` with the keys of the templates that their ``words`` can belong to: one for each part that may vary,
    one for a short line, or those ``beside`` a line of few letters."""
    size, part = F.size("words"), F.ceil((F.size("words") - LEADING) / SEGMENTS).cast("int")
    hashed = lines.withColumn("leaf", F.xxhash64(size, F.slice("words", 1, LEADING))).withColumn("short", size < long_words)
    hashed = hashed.select("doc", "at", "leaf", "short", "beside", *(
        F.xxhash64(F.slice("words", F.lit(LEADING + 1) + part * i, part)).alias(f"part{i}") for i in range(SEGMENTS)))
    varied = F.array(*(F.xxhash64("leaf", F.lit(i), *(f"part{j}" for j in range(SEGMENTS) if j != i))
                       for i in range(SEGMENTS)))
    exact = F.array(F.xxhash64("leaf", *(f"part{i}" for i in range(SEGMENTS))))
    keys = F.when(~F.col("short"), varied).otherwise(F.coalesce("beside", exact))
    return hashed.select("doc", "at", F.explode(keys).alias("template")).where("template is not null")


def recurring_lines(docs: DataFrame, long_words: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` (the key and a hash of the text) and ``places``, the positions of its lines to drop.

    Only documents with such lines are listed. Blank lines never recur.
    """
    cut = F.transform(F.split(_fixed(F.col(text)), "\n"), lambda x, i: F.struct(x.alias("line"), i.alias("at")))
    written = (docs.where(F.col(text).isNotNull())
               .select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text")).alias("doc"),
                       F.filter(cut, lambda x: F.trim(x["line"]) != "").alias("lines")))
    lines = written.select("doc", F.explode(F.transform("lines", lambda x, i: F.struct(
        x["line"].alias("line"), x["at"].alias("at"), _beside(F.col("lines"), x["line"], i).alias("beside")))).alias("line"))
    lines = lines.select("doc", "line.at", "line.beside", F.split(F.trim("line.line"), r"\s+").alias("words"))
    found = _with_templates(lines, long_words)
    place = F.struct("doc", "at")
    recurring = (found.groupBy("template")
                 .agg(F.min(place).alias("first"), F.max("doc").alias("last"))
                 .where(F.col("first.doc") != F.col("last"))
                 .select("template", "first"))
    return (found.join(recurring, "template").where(place != F.col("first"))
            .groupBy("doc").agg(F.collect_set("at").alias("places")))


def drop_recurring(docs: DataFrame, long_words: int = 12, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``, and their number as ``dropped_lines``.

    Every row stays, also if no line is left; its text is then empty. Null texts stay null. Rows that are equal in key
    and text are one document. A column named ``dropped_lines`` is replaced.
    """
    names = [c for c in docs.columns if c != "dropped_lines"]
    marked = docs.select(*names, F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text")).alias("_document"))
    places = recurring_lines(docs, long_words, key, text)
    joined = marked.join(places, marked["_document"].eqNullSafe(places["doc"]), "left")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("places", i)), "\n")
    changed = F.when(F.col("places").isNull(), F.col(text)).otherwise(left)
    return joined.select(*(changed.alias(c) if c == text else F.col(c) for c in names),
                         F.coalesce(F.size("places"), F.lit(0)).alias("dropped_lines"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after line removal, and how many lines went."""
    return drop_recurring(read_table(spark, root, "documents").select("doc_id", "text"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without recurring lines, and ``n_chars`` counted anew."""
    left = drop_recurring(docs.select(*DOCUMENT_COLUMNS))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*DOCUMENT_COLUMNS)
