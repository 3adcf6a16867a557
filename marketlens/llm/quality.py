"""Document quality learnt from preference pairs by a Bradley-Terry model.

Each pair holds a good and a poor labelled document. The model gives every document a worth, a weighted sum of its
features, and learns the weights by logistic loss on the pair's feature differences. Nothing is learnt from a label's
absolute value, only from which of two documents is preferred. Every labelled document is compared with some hundred
others. Tasks sum the slopes of their pairs, so only these sums reach the driver.

The threshold is a quantile of the worths of the labelled documents: the share of poor ones among them. The score is
the logistic curve of the worth above that threshold, so a document is predicted good from 0.5.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import fold, map_rows, read_table, share_package

SIGNS = re.compile(r"[^\w\s.,;:'’\"()\-]")
FEATURES = 12
PART_ROWS = 256  # labelled documents of a kind that are compared with as many of the other at once
RANGES = 1000  # ranges whose values are counted in one pass


def features(text: str | None) -> list[float]:
    """Shares and means that describe how a text is written; zeros for a text without words."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * FEATURES
    count, size = len(words), len(text)
    used = Counter(words)
    lines = text.split("\n")
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    signs = len(SIGNS.findall(text))
    return [
        float(np.log1p(count)),
        sum(map(len, words)) / count / 10,
        len(used) / count,
        used.most_common(1)[0][1] / count,
        repeats / count,
        sum(map(str.isupper, words)) / count,
        min(signs / count, 3.0),
        sum(map(str.isalpha, words)) / count,
        sum(w[-1] in ".,;:!?" for w in words) / count,
        float(np.log1p(count / len(lines))),
        len(set(lines)) / len(lines),
        sum(map(str.isdigit, text)) / size,
    ]


class Worth:
    """A fitted model: ``score(rows)`` is 0 to 1 for feature rows, and at least 0.5 for those above the threshold."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray, threshold: float):
        self.mean, self.spread, self.weights, self.threshold = mean, spread, weights, threshold

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.spread, -8, 8)

    def worth(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worth(rows) - self.threshold, -30, 30)))


def described(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and the features ``x`` of every row's text."""
    return map_rows(docs.select(key, text), lambda keys, texts: ((k, features(t)) for k, t in zip(keys, texts)),
                    "id bigint, x array<double>")


def _comparisons(points: DataFrame, model: Worth, good: int, poor: int) -> DataFrame:
    """Blocks of good and poor documents to compare, as scaled feature rows.

    Both kinds are dealt to parts of about PART_ROWS documents. Each part of the kind with more of them meets one part of
    the other, whose parts take turns, so every document is compared.
    """
    parts = {1: -(-good // PART_ROWS), 0: -(-poor // PART_ROWS)}
    blocks = max(parts.values())

    def deal(keys, rows, labels):
        for key, row, label in zip(keys, model.scaled(np.array(rows).reshape(-1, FEATURES)), labels):
            for block in range(key % parts[label], blocks, parts[label]):
                yield block, label, row.tobytes()

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("y", "ascending"), ("x", "ascending")])
        x, border = rows["x"].to_pylist(), int((rows["y"].to_numpy() == 0).sum())
        return pa.table({"good": [b"".join(x[border:])], "poor": [b"".join(x[:border])]},
                        schema=pa.schema([("good", pa.binary()), ("poor", pa.binary())]))

    share_package(points.sparkSession)
    dealt = map_rows(points.select(F.xxhash64("id", "x"), "x", "y"), deal, "block bigint, y int, x binary", at_once=1000)
    return dealt.groupBy("block").applyInArrow(gather, "good binary, poor binary").checkpoint()


def _slopes(blocks: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The number of compared pairs, and the first and second derivative of their logistic loss at ``weights``."""
    def rows(goods, poors):
        total = np.zeros(1 + FEATURES + FEATURES ** 2)
        for a, b in zip(goods, poors):
            a, b = (np.frombuffer(x).reshape(-1, FEATURES) for x in (a, b))
            wrong = 1 / (1 + np.exp(np.clip((a @ weights)[:, None] - b @ weights, -30, 30)))
            bend = wrong * (1 - wrong)
            across = a.T @ bend @ b
            curvature = (a.T * bend.sum(axis=1)) @ a + (b.T * bend.sum(axis=0)) @ b - across - across.T
            total += np.concatenate([[wrong.size], wrong.sum(axis=0) @ b - wrong.sum(axis=1) @ a, curvature.ravel()])
        yield (total.tolist(),)

    found = np.sum([r["total"] for r in map_rows(blocks, rows, "total array<double>", at_once=100).collect()], axis=0)
    return found[0], found[1:1 + FEATURES], found[1 + FEATURES:].reshape(FEATURES, FEATURES)


def value_at(values: DataFrame, rank: int, column: str = "worth") -> float:
    """The value at ``rank``, from 0, in ascending order. Counts over ever smaller ranges find it, so no task sorts or
    holds the column."""
    value = F.col(column)
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        place = F.floor((value - F.lit(low)) / F.lit((high - low) / RANGES))
        for _, count, first, last in sorted(values.where(value.between(low, high)).groupBy(place.alias("place"))
                                            .agg(F.count("*"), F.min(value), F.max(value)).collect()):
            if rank < count:
                low, high = first, last
                break
            rank -= count
    return low


def fit_worth(points: DataFrame, penalty: float = 1 / 60_000, steps: int = 30) -> Worth:
    """Learn from all ``points``, feature rows ``x`` with labels ``y``. ``penalty`` is for each compared pair.

    Without rows of both labels there is no pair, and every document gets the same score.
    """
    each = [F.col("x")[i] for i in range(FEATURES)]
    good, poor, *moments = points.agg(F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0),
                                      *map(F.avg, each), *map(F.stddev_pop, each)).first()
    mean, spread = np.array([m or 0.0 for m in moments]).reshape(2, FEATURES)
    model = Worth(mean, spread + 1e-3, np.zeros(FEATURES), 0.0)
    if not good or not poor:
        return model
    blocks = _comparisons(points.where("y in (0, 1)"), model, good, poor)
    for _ in range(steps):
        pairs, slope, curvature = _slopes(blocks, model.weights)
        step = np.linalg.solve(curvature + penalty * pairs * np.eye(FEATURES), slope + penalty * pairs * model.weights)
        model.weights = model.weights - step
        if np.abs(step).max() < 1e-6:
            break
    worths = map_rows(points.select("x"), lambda rows: ((w,) for w in model.worth(np.array(rows).reshape(-1, FEATURES)).tolist()),
                      "worth double").checkpoint()
    last = value_at(worths, poor - 1)
    upto, following = worths.agg(F.count_if(F.col("worth") <= last), F.min(F.when(F.col("worth") > last, F.col("worth")))).first()
    model.threshold = (last + (last if upto > poor or following is None else following)) / 2
    return model


def _scored(points: DataFrame, model: Worth, threshold: float, key: str) -> DataFrame:
    def rows(keys, values):
        scores = model.score(np.array(values).reshape(-1, FEATURES)).tolist()
        return ((k, score, int(score >= threshold)) for k, score in zip(keys, scores))

    return map_rows(points.select("id", "x"), rows, f"{key} bigint, score double, predicted int")


def score_quality(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``, whole texts.

    The model is fitted on all rows of ``labelled`` that have a label. Null and empty texts have no words and get the
    score of such a text.
    """
    def rows(keys, texts, labels):
        return ((k, features(t), int(y)) for k, t, y in zip(keys, texts, labels))

    points = map_rows(labelled.where(F.col(label).isNotNull()).select(key, text, label), rows, "id bigint, x array<double>, y int")
    return _scored(described(docs, key, text), fit_worth(points.checkpoint()), threshold, key)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document. Labels of one fold in three are held out and never learnt from."""
    # Features are taken once for both learning and scoring, and only they are joined with labels: texts don't move.
    points = described(read_table(spark, root, "documents")).checkpoint()
    labels = (read_table(spark, root, "labels").where((fold("doc_id", 3) != 1) & F.col("quality").isNotNull())
              .select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("y")))
    scored = _scored(points, fit_worth(points.join(labels, "id").checkpoint()), 0.5, "doc_id")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
