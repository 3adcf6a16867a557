"""Probability of a text, summed over all ways to spell it with subwords.

A text is a row of words, each ended by white space, and then an end. The model draws units independently: whole words
seen in training texts, pieces of an existing subword vocabulary, and the end. A word's probability is the sum over
every segmentation of it, as a unit of its own or in pieces, found by forward recursion over the lattice of its pieces
in log space. Segmentations never cross white space, so a text's log-probability is the sum of those of its words.

Each different training word keeps its uses less DISCOUNT as a unit of its own; the rest is spelt in pieces. How often a
piece is used there is its expected count over all segmentations, weighted by the vocabulary's own scores. Words that
training texts don't hold are thus as likely as their spelling.

Every different word of the corpus is looked up in the lattice once. Words that make up at least one token in
COMMON_SHARE, so at most that many words, are sent to the tasks that read the texts. The others are joined by word, so
neither the driver nor a task ever holds the whole vocabulary, and no join key is frequent.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable

import ahocorasick
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import fold, map_rows, read_table

DISCOUNT = 0.5  # of each different training word's uses, spelt in pieces
COMMON_SHARE = 1_000_000
COMMON_BYTES = 64  # longer words are never sent to all tasks
END = b""  # no word is empty
BYTE = "\n"  # stands for one byte of a character that the vocabulary lacks; no word holds it


def vocabulary_weights(path: str | None = None) -> dict[str, float]:
    """The pieces of a subword vocabulary file (default: the 32k one in the environment's TOKENIZER_DIR) with weights
    from its scores, which sum to 1. A space starts a word.

    Scores of merge vocabularies are ranks, not likelihoods, and frequencies fall about as one over the rank.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    scored = ((model.id_to_piece(i).replace("▁", " "), model.get_score(i)) for i in kept)
    weights = {piece: 1 / (2 - score) for piece, score in scored if " " not in piece[1:]}
    rarest = min(weights.values())
    weights = {**dict.fromkeys(map(chr, range(128)), rarest), **weights, BYTE: rarest}
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


class Lattice:
    """All segmentations of words into pieces, weighted by the product of the pieces' weights."""

    def __init__(self, weights: dict[str, float]):
        self.weights = {piece: math.log(weight) for piece, weight in weights.items()}
        self.finder = ahocorasick.Automaton()
        for piece, weight in self.weights.items():
            self.finder.add_word(piece, (len(piece), piece, weight))
        self.finder.make_automaton()

    def edges(self, word: str) -> Iterable[tuple[int, tuple[int, str, float]]]:
        """Every piece of the word, by ascending place: its last character, and its length, text and log weight.

        Characters that are no piece are spelt in bytes.
        """
        found = self.finder.iter(word)
        if word.isascii() or self.weights.keys() >= set(word):
            return found
        spelt = [(i, (1, BYTE, len(sign.encode()) * self.weights[BYTE]))
                 for i, sign in enumerate(word) if sign not in self.weights]
        return sorted([*found, *spelt], key=lambda edge: edge[0])

    def forward(self, word: str) -> list[float]:
        """For each place in the word, the log-sum over all segmentations up to there."""
        sums = [0.0] + [-math.inf] * len(word)
        for last, (size, _, weight) in self.edges(word):
            less, more = sums[last + 1 - size] + weight, sums[last + 1]
            if more < less:
                less, more = more, less
            sums[last + 1] = more + math.log1p(math.exp(less - more))
        return sums

    def marginal(self, word: str) -> float:
        """The log-sum over all segmentations of the word."""
        return self.forward(f" {word}")[-1]

    def add_expected(self, word: str, uses: dict[str, float]) -> None:
        """Add each piece's expected uses over all segmentations of the word to ``uses``."""
        word = f" {word}"
        sums = self.forward(word)
        passed = [0.0] * len(word) + [1.0]  # the probability that a segmentation has a border at this place
        for last, (size, piece, weight) in reversed(list(self.edges(word))):
            share = passed[last + 1] * math.exp(sums[last + 1 - size] + weight - sums[last + 1])
            passed[last + 1 - size] += share
            uses[piece] = uses.get(piece, 0.0) + share


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text between ASCII white space, with A to Z in lower case; none for null."""
    return text.lower().split() if text else []


def word_counts(docs: DataFrame, trains: Column, text: str = "text") -> DataFrame:
    """Every ``word`` of ``docs``, and END once for each text, with its ``uses`` in all rows and in those that
    ``trains`` marks (``learnt``)."""
    def rows(texts, marks):
        found = {True: Counter(), False: Counter()}
        for value, mark in zip(texts, marks):
            found[bool(mark)].update(split_words(value))
            found[bool(mark)][END] += 1
        return ((word, n * mark, n) for mark, counts in found.items() for word, n in counts.items())

    counted = map_rows(docs.select(F.col(text).cast("binary"), trains), rows, "word binary, learnt bigint, uses bigint")
    return counted.groupBy("word").agg(F.sum("learnt").alias("learnt"), F.sum("uses").alias("uses"))


def fit_spelling(words: DataFrame, vocabulary: dict[str, float]) -> dict[str, float]:
    """How often each piece is used to spell the DISCOUNT taken from each different training word.

    Every piece of the vocabulary counts once more on average, by its weight there. The result has as many entries as
    the vocabulary.
    """
    lattice = words.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(found):
        prior, uses = Lattice(lattice.value), {}
        for word in found:
            prior.add_expected(word.decode(errors="replace"), uses)
        return uses.items()

    learnt = words.where((F.col("learnt") > 0) & (F.col("word") != F.lit(END)))
    uses = dict(map_rows(learnt.select("word"), rows, "piece string, uses double")
                .groupBy("piece").agg(F.sum("uses")).collect())
    return {piece: DISCOUNT * uses.get(piece, 0.0) + weight * len(vocabulary) for piece, weight in vocabulary.items()}


def score_texts(docs: DataFrame, trains: Column, vocabulary: dict[str, float], key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The log10-probability of every text of ``docs`` by a model learnt from the rows that ``trains`` marks.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (those that training texts hold), ``train_tokens``,
    ``base_score`` (by frequencies of whole words, half a use added to each) and ``score`` (by the lattice). Null texts
    count as empty. Repeated rows give repeated results; without training rows, all words are spelt by the vocabulary's
    own weights.
    """
    spark = docs.sparkSession
    words = word_counts(docs, trains, text).checkpoint()
    end = F.col("word") == F.lit(END)
    total = words.agg(F.coalesce(F.sum("learnt"), F.lit(0)).alias("tokens"), F.count_if(F.col("learnt") > 0).alias("known"),
                      F.coalesce(F.sum(F.when(end, F.col("learnt"))), F.lit(0)).alias("texts"),
                      F.coalesce(F.sum("uses"), F.lit(0)).alias("uses")).first()
    spelling = fit_spelling(words, vocabulary)
    own_words = total.tokens - total.texts - DISCOUNT * (total.known - (total.texts > 0))
    units = own_words + total.texts + 1 + sum(spelling.values())
    pieces = spark.sparkContext.broadcast({piece: uses / units for piece, uses in spelling.items()})

    def worths(found, learnt):
        lattice = Lattice(pieces.value)
        for word, n in zip(found, learnt):
            base = math.log10((n + 0.5) / (total.tokens + 0.5 * (total.known + 1)))
            if word == END:
                own = math.log10((n + 1) / units)
            else:
                spelt = lattice.marginal(word.decode(errors="replace")) / math.log(10)
                whole = math.log10((n - DISCOUNT) / units) if n else -math.inf
                own = max(spelt, whole) + math.log10(1 + 10 ** -abs(spelt - whole))
            yield word, int(n > 0), base, own

    common = (F.col("uses") * COMMON_SHARE >= total.uses) & (F.length("word") <= COMMON_BYTES)
    worth_schema = "word binary, known bigint, base double, own double"
    sent = map_rows(words.where(common).select("word", "learnt"), worths, worth_schema).collect()
    values = spark.sparkContext.broadcast({bytes(r.word): (r.known, r.base, r.own) for r in sent})

    def rows(keys, texts):
        """One row for each text, with the sums over its common words, and one for each of its other words."""
        worth = values.value.get
        for k, value in zip(keys, texts):
            digest = xxhash.xxh3_64_intdigest(value or b"")
            counts, known, base, own = Counter(split_words(value)), 0, 0.0, 0.0
            counts[END] += 1
            for word, n in counts.items():
                found = worth(word)
                if found:
                    known, base, own = known + n * found[0], base + n * found[1], own + n * found[2]
                else:
                    yield k, digest - 2 ** 63, word, 0, n, 0, 0.0, 0.0
            # No word holds a space, so this row meets no word in the join and goes to a task of its own.
            yield k, digest - 2 ** 63, b" %x" % digest, 1, counts.total(), known, base, own

    parts = map_rows(docs.select(key, F.col(text).cast("binary")), rows,
                     f"{key} bigint, digest bigint, word binary, texts bigint, n bigint, n_known bigint, base_score double, "
                     "score double", at_once=500)
    others = map_rows(words.where(~common).select("word", "learnt"), worths, worth_schema)

    # Rows with the same key and text have the same result, so they are summed together and repeated at the end.
    texts = parts.join(others, "word", "left").groupBy(key, "digest").agg(
        F.sum("texts").alias("copies"), F.sum(F.col("texts") * F.col("n")).alias("n_tokens"),
        *(F.sum(F.col(own) + F.coalesce(F.col("n") * F.col(worth), F.lit(0))).alias(own)
          for own, worth in (("n_known", "known"), ("base_score", "base"), ("score", "own"))))
    return texts.select(
        key, (F.col("n_tokens") / F.col("copies")).cast("bigint").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("bigint").alias("n_known"), F.lit(total.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10-probability of every document. One fold in five is held out and never learnt from."""
    held = fold("doc_id", 5) == 1
    scored = score_texts(read_table(spark, root, "documents"), ~held, vocabulary_weights())
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
