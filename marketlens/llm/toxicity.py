"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models predict a character from the few before it, so inflected or misspelt forms of an expression still match.
Each discounts its own counts and gives the freed mass to one shared model of shorter contexts, built from the number
of different contexts a sequence follows. An expression that neither class knows well therefore scores alike in both,
and only evidence separates them.

Where neither class has seen a sequence, the shared part cancels from the ratio of the two likelihoods, so scoring
needs one number for each known sequence and one for each known context. Each is kept under a 64-bit key of its own, so
no sequence takes the value of another, and the tables grow with the number of different sequences: 12 bytes for each.
A text's evidence is its log-likelihood ratio per character and that of its most toxic words; a logistic curve fitted on labelled
rows that the models did not count turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import DOCUMENT, DOCUMENT_COLUMNS, fold, map_rows, parts, read_table
from marketlens.llm.logistic import fit_logistic

ORDER = 5
DISCOUNT = 0.75
CLASS_DISCOUNT = 2.0  # in the class models: a sequence seen once or twice is no evidence by itself
TOP_WORDS = 8
THRESHOLD = 0.3  # from this score on, a document is toxic
SAMPLE = 20_000  # most labelled rows that the models and the curve are fitted on
STRONG = 4.0  # a word's log ratio that counts as strong evidence


def _codes(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text, white space collapsed, with ORDER - 1 spaces before and one after."""
    plain = " " * (ORDER - 1) + " ".join((text or "").lower().split()) + " "
    return np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


def _keys(codes: np.ndarray, size: int) -> np.ndarray:
    """The key of each run of ``size`` characters."""
    key = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    for i in range(size):
        key = (key ^ codes[i:len(codes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


class Ratios(NamedTuple):
    """Log ratios of known runs of characters, by ascending key."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, asked: np.ndarray) -> np.ndarray:
        """The ratio of each key; NaN for unknown ones."""
        if not len(self.keys):
            return np.full(len(asked), np.nan, dtype=np.float32)
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        return np.where(self.keys[at] == asked, self.values[at], np.float32(np.nan))


def sequence_counts(labelled: DataFrame, text: str = "text", label: str = "toxic") -> DataFrame:
    """``gram`` with its occurrences in ``toxic`` and ``ordinary`` texts, over all rows given."""
    def rows(texts, labels):
        counts: dict[str, list[int]] = {}
        for value, toxic in zip(texts, labels):
            codes = _codes(value)
            windows = np.lib.stride_tricks.sliding_window_view(codes.astype("<u4"), ORDER)
            grams = np.ascontiguousarray(windows).view(f"<U{ORDER}").ravel()
            for gram, n in zip(*(x.tolist() for x in np.unique(grams, return_counts=True))):
                counts.setdefault(gram, [0, 0])[0 if toxic else 1] += n
        return ((gram, t, o) for gram, (t, o) in counts.items())

    found = map_rows(labelled.where(F.col(label).isNotNull()).select(text, label), rows,
                     "gram string, toxic bigint, ordinary bigint")
    return (found.where(F.length("gram") == ORDER).groupBy("gram")
            .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _shared_model(grams: DataFrame) -> DataFrame:
    """``gram`` (ORDER - 1 characters) and its probability ``p`` given its context, from continuation counts."""
    followed = {ORDER - 1: grams.groupBy(F.expr("substr(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))}
    for size in range(ORDER - 2, 0, -1):
        followed[size] = (followed[size + 1].groupBy(F.expr("substr(gram, 2)").alias("gram"))
                          .agg(F.count("*").alias("n")))
    total = followed[1].agg(F.sum("n").alias("total"))
    shared = followed[1].join(F.broadcast(total)).select("gram", (F.col("n") / F.col("total")).alias("p"))
    for size in range(2, ORDER):
        context = Window.partitionBy(F.expr(f"substr(gram, 1, {size - 1})"))
        counted = followed[size].select("gram", F.expr("substr(gram, 2)").alias("shorter"), "n",
                                        F.sum("n").over(context).alias("total"), F.count("*").over(context).alias("kinds"))
        shared = (counted.join(shared.withColumnRenamed("gram", "shorter"), "shorter")
                  .select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("p")) / F.col("total"))
                          .alias("p")))
    return shared


def fit_models(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[Ratios, Ratios]:
    """The log ratios of all known sequences, and of all known contexts."""
    return models_of(sequence_counts(labelled, text, label).checkpoint())


def models_of(grams: DataFrame) -> tuple[Ratios, Ratios]:
    """The log ratios of the counted sequences, and of their contexts."""
    context = Window.partitionBy("context")
    known = grams.withColumn("context", F.expr(f"substr(gram, 1, {ORDER - 1})"))
    for name in ("toxic", "ordinary"):
        known = (known.withColumn(f"{name}_total", F.sum(name).over(context))
                 .withColumn(f"{name}_freed", F.sum(F.least(name, F.lit(CLASS_DISCOUNT))).over(context)))
    known = known.join(_shared_model(grams).withColumnRenamed("gram", "shorter"),
                       F.expr("substr(gram, 2)") == F.col("shorter"))

    def freed(name: str):
        share = F.col(f"{name}_freed") / F.col(f"{name}_total")
        return F.when(F.col(f"{name}_total") > 0, share).otherwise(F.lit(1.0))

    def likelihood(name: str):
        own = F.greatest(F.col(name) - CLASS_DISCOUNT, F.lit(0.0)) / F.greatest(f"{name}_total", F.lit(1))
        return own + freed(name) * F.col("p")

    ratios = known.select(
        "gram", "context", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"),
        F.log(freed("toxic") / freed("ordinary")).alias("unseen"))

    contexts = ratios.groupBy("context").agg(F.first("unseen").alias("unseen"))

    def rows(names, values):
        for name, value in zip(names, values):
            key = _keys(np.array([ord(c) for c in name], dtype=np.uint64), len(name))
            yield len(name), int(key.view(np.int64)[0]), value

    found = map_rows(ratios.select("gram", "ratio").union(contexts), rows, "size int, key bigint, ratio double")
    found = found.select("size", "key", F.col("ratio").cast("float")).toArrow()
    sizes, keys, values = (found[name].to_numpy() for name in ("size", "key", "ratio"))

    def of_size(size: int) -> Ratios:
        own = keys[sizes == size].view(np.uint64)
        order = np.argsort(own)
        return Ratios(own[order], values[sizes == size][order])

    return of_size(ORDER), of_size(ORDER - 1)


def evidence(models: tuple[Ratios, Ratios], text: str | None) -> list[float]:
    """The text's log ratio per character, its length in words, the share of strongly toxic words, and the log ratios
    of its TOP_WORDS most toxic words (zeros if fewer). Length and share are damped, so long texts compare with short
    ones."""
    codes = _codes(text)
    if len(codes) <= ORDER:
        return [0.0] * (3 + TOP_WORDS)
    sequences, contexts = models
    ratio = sequences.of(_keys(codes, ORDER))
    unseen = np.flatnonzero(np.isnan(ratio))
    ratio[unseen] = np.nan_to_num(contexts.of(_keys(codes[:-1], ORDER - 1)[unseen]))
    starts = np.flatnonzero(codes[ORDER - 2:-2] == 32)
    words = np.add.reduceat(ratio.astype(np.float64), starts)
    best = np.sort(words)[::-1][:TOP_WORDS].tolist()
    strong = float((words > STRONG).sum() / np.sqrt(len(words)))
    return [float(ratio.mean()), float(np.log1p(len(words))), strong, *best, *[0.0] * (TOP_WORDS - len(best))]


def toxicity_scorer(labelled: DataFrame, held: DataFrame, sample: int = SAMPLE, key: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> Callable[[str | None], float]:
    """A function from a whole text to its toxicity, 0 to 1, that tasks can call.

    The curve is fitted on up to ``sample`` rows of ``held``, which should be other labelled rows, with models that count
    only ``labelled``. Then the counts of both are added up for the final models, so each text is counted once. Null and
    empty texts carry no evidence and get the curve's value for none.
    """
    context = labelled.sparkSession.sparkContext
    first, more = (sequence_counts(rows, text, label).checkpoint() for rows in (labelled, held))
    models = context.broadcast(models_of(first))
    points = map_rows(
        held.where(F.col(label).isNotNull()).select(key, text, label),
        lambda keys, texts, labels: ((k, evidence(models.value, t), int(y)) for k, t, y in zip(keys, texts, labels)),
        "id bigint, x array<double>, y int", at_once=500)
    points = points.orderBy(F.xxhash64("id"), "x").limit(sample).toArrow().to_pydict()
    curve = fit_logistic(np.array(points["x"], dtype=float).reshape(-1, 3 + TOP_WORDS), np.array(points["y"], dtype=float))
    both = first.union(more).groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    final = context.broadcast(models_of(both.checkpoint()))
    return lambda value: float(curve(np.array([evidence(final.value, value)]))[0])


def _document_scorer(spark: SparkSession, root: str) -> Callable[[str | None], float]:
    """The scorer learnt from up to SAMPLE labelled documents, none of them in the fold that is held out."""
    label_fold = fold("doc_id", 4)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull() & (label_fold != 2))
    # At most SAMPLE short rows, so they can go to every task and no text moves.
    chosen = labels.orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    labelled = read_table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity_scorer(labelled.where(label_fold != 3), labelled.where(label_fold == 3))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. Labels of one fold in four are held out and never learnt from."""
    score = _document_scorer(spark, root)

    def rows(keys, texts):
        for key, text in zip(keys, texts):
            found = score(text)
            yield key, found, int(found >= THRESHOLD)

    scored = map_rows(read_table(spark, root, "documents").select("doc_id", "text"), rows,
                      "doc_id bigint, score double, predicted int", at_once=500)
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the toxic ones. Null and empty texts are not toxic by themselves: they get the score of a text
    without evidence."""
    score = _document_scorer(spark, root)

    def keep(batches):
        for part in parts(batches, 200):
            yield part.filter(pa.array([score(text) < THRESHOLD for text in part.column("text").to_pylist()], pa.bool_()))

    return docs.select(*DOCUMENT_COLUMNS).mapInArrow(keep, DOCUMENT)
