"""How much the sources of a language differ in the words they use.

Terms are runs of letters, where every sign outside ASCII counts as a letter. So once the bytes of a text have all other
signs replaced by spaces, they can be cut at white space.

Shares of terms in a source are smoothed and kept as whole billionths, so all results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import parts, read_table, share_package, store
from marketlens.operators.ranking import top_per_group
from marketlens.session import passing_folder

#: For each byte of a UTF-8 text, the byte in lower case if it belongs to a term, else a space.
LETTERS = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32 for byte in range(256))
MIN_DOCUMENTS = 30
TOP_TERMS = 50
TEXTS_AT_ONCE = 2000  # whose terms a task holds
BLOCK_TERMS = 4096  # terms compared at once, for all sources of a language


def term_counts(docs: DataFrame) -> DataFrame:
    """Each ``term``, with A to Z in lower case, with its ``uses`` and its ``docs`` (rows that hold it) for each ``lang``
    and ``source``."""
    def count(batches):
        for batch in parts(batches, TEXTS_AT_ONCE):
            uses, held = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(LETTERS).split()
                uses[lang, source].update(terms)
                held[lang, source].update(set(terms))
            for (lang, source), found in uses.items():
                size, docs_of = len(found), held[lang, source]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * size, pa.string()), "source": pa.array([source] * size, pa.string()),
                    "term": pa.array(list(found), pa.binary()), "uses": pa.array(list(found.values()), pa.int64()),
                    "docs": pa.array(list(map(docs_of.__getitem__, found)), pa.int64())})

    share_package(docs.sparkSession)
    counted = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term binary, uses bigint, docs bigint")
    return (counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
            .withColumn("term", F.col("term").cast("string")))


def share(count: str | Column, total: str | Column, terms: str | Column) -> Column:
    """A term's smoothed share of its group's uses, in billionths rounded down, plus 1."""
    exact = "decimal(38,0)"
    count, total, terms = (F.col(x) if isinstance(x, str) else x for x in (count, total, terms))
    above, below = (count.cast(exact) + 5) * 10 ** 9, total.cast(exact) + terms.cast(exact) * 5
    return F.when(terms > 0, F.call_function("div", above, below) + 1)


def _differences(block: pa.Table) -> pa.Table:
    """For one block of terms, the summed difference of each source's shares from each other source's.

    Rows without a term hold a source's share of terms that it doesn't use.
    """
    source, term = (block[name].combine_chunks().dictionary_encode() for name in ("source", "term"))
    row, share_ = source.indices.to_numpy(), block["share"].to_numpy()
    column = term.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    shares = np.zeros((len(source.dictionary), len(term.dictionary)), dtype=np.int64)
    shares[row[column < 0]] = share_[column < 0, None]
    shares[row[column >= 0], column[column >= 0]] = share_[column >= 0]
    gaps = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    one, other = np.nonzero(~np.eye(len(shares), dtype=bool))
    return pa.table({"lang": pa.array([block["lang"][0].as_py()] * len(one), pa.string()),
                     "source": source.dictionary.take(pa.array(one)), "item": source.dictionary.take(pa.array(other)),
                     "value": pa.array(gaps[one, other], pa.int64())})


def source_differences(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source of the language) and ``value``, the sum of the differences of their
    shares over all ``terms`` of the language.

    ``uses`` has the shares of the terms that a source uses, ``groups`` that of its other terms (``rest``). Terms are
    compared in blocks, each for all sources of a language, so no task holds more than a block.
    """
    blocks = F.floor((F.col("terms") + (BLOCK_TERMS - 1)) / BLOCK_TERMS).cast("int")
    sized = groups.where("terms > 0").withColumn("blocks", blocks)
    used = uses.join(sized.select("lang", "source", "blocks"), ["lang", "source"]).select(
        "lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    rest = sized.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("rest").alias("share"),
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    found = used.union(rest).groupBy("lang", "block").applyInArrow(
        _differences, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How sources of the same language differ, from all ``docs`` (columns ``lang``, ``source`` and ``text``).

    Terms count if at least ``least`` rows of the language hold them. ``part`` is ``pair`` for the difference from each
    other source, summed over all terms, and ``term`` for the ``top`` terms that the source uses more than its language
    does. ``rank`` starts at the largest ``value``; equal ones are in binary order of ``item``. Null columns count as
    empty text, repeated rows count again, and sources without terms are compared like any other.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    with passing_folder(spark, "divergence") as folder:
        counts = store(term_counts(docs), f"{folder}/counts")
        kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).select("lang", "term").checkpoint()
        uses = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "uses").checkpoint()

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .na.fill(0, ["total", "terms"]).withColumn("rest", share(F.lit(0), "total", "terms")).checkpoint())
    of_source = uses.join(groups, ["lang", "source"]).withColumn("share", share("uses", "total", "terms"))

    langs = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms"))
    of_lang = (uses.groupBy("lang", "term").agg(F.sum("uses").alias("uses")).join(langs, "lang")
               .select("lang", "term", share("uses", "total", "terms").alias("usual")))
    frequent = (of_source.join(of_lang, ["lang", "term"]).where(F.col("share") > F.col("usual"))
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        (F.col("share") - F.col("usual")).cast("bigint").alias("value")))
    frequent = top_per_group(frequent, ["lang", "source"], top, [F.desc("value"), F.asc("item")], "rank")

    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
             .join(source_differences(of_source.select("lang", "source", "term", "share"), groups), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(frequent.withColumn("rank", F.col("rank").cast("int")))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of the stored documents."""
    return compare_sources(read_table(spark, root, "documents"))
