"""Packing of token sequences into training sequences of fixed length, as a cutting-stock problem.

Every document gives as many full sequences as it can; what is left of it is an item shorter than a sequence. The
items' length histogram, at most one number per length whatever the size of the data, goes to a linear program over
patterns: multisets of lengths that fit into one sequence. Column generation starts with simple patterns and lets a
knapsack dynamic program find the one worth most at the current dual prices, until none improves the program.

Copies of patterns are rounded down. Documents are ranked within their length, and the rank alone tells a document's
place. Items beyond the rounded patterns, and those whose pattern would leave padding, are laid end to end and cut
where a sequence ends. So only the last sequence can hold padding, and few documents are cut.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, read_table

END = "<|endoftext|>"
# How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END: len(merges)})


def token_ids(ranks: bytes, text: str | None) -> np.ndarray:
    """Ids of the whole text, then id 0 as its end; a null text counts as empty."""
    encoding = _encoding(ranks)
    ids = encoding.encode(text, allowed_special="all") if END in (text or "") else encoding.encode_ordinary(text or "")
    ids.append(0)
    return np.array(ids, dtype="<u4")


class Pattern(NamedTuple):
    """``copies`` sequences that each hold ``uses[i]`` items of ``lengths[i]``."""

    lengths: list[int]
    uses: list[int]
    copies: int


def best_pattern(prices: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths that fits into ``size``, by dynamic programming: its value, and how often
    it has each length. ``prices[i]`` is the price of length ``i``; length 0 stands for padding, at no price."""
    value, chosen = np.zeros(size + 1), np.zeros(size + 1, dtype=int)
    priced = np.full(size + 1, -np.inf)
    priced[:len(prices)] = prices
    priced[1] = max(priced[1], 0.0)
    for c in range(1, size + 1):
        sums = value[c - 1::-1] + priced[1:c + 1]
        chosen[c] = sums.argmax() + 1
        value[c] = sums[chosen[c] - 1]
    uses, at = np.zeros(len(prices), dtype=int), size
    while at > 0:
        uses[chosen[at]] += 1
        at -= chosen[at]
    return float(value[size]), uses


def cut_stock(counts: np.ndarray, size: int, rounds: int = 400) -> list[Pattern]:
    """Patterns without padding that hold at most ``counts[i]`` items of length ``i`` in all, from the linear program.

    ``rounds`` bounds the columns generated. Stopping early leaves more items to be cut, never out.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    row, need = {int(n): i for i, n in enumerate(lengths)}, counts[lengths].astype(float)
    basis = np.diag((size // lengths).astype(float))
    inverse = np.diag(1 / basis.diagonal())
    for i, n in enumerate(lengths.tolist()):  # pairs that fill a sequence replace the rarer length's own pattern
        j = row.get(size - n, i)
        if j > i:
            rare, common = (i, j) if need[i] <= need[j] else (j, i)
            basis[:, rare] = 0
            basis[[rare, common], rare] = 1
            inverse[[rare, common], rare] = 1, -inverse[common, common]
    copies = (inverse * need).sum(axis=1)
    prices = np.full(size, -np.inf)
    for _ in range(rounds):
        prices[lengths] = inverse.sum(axis=0)
        value, uses = best_pattern(prices, size)
        if value <= 1 + 1e-7:
            break
        column = uses[lengths].astype(float)
        change = (inverse * column).sum(axis=1)
        ratio = np.full(len(change), np.inf)
        np.divide(copies, change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        copies -= ratio[out] * change
        copies[out] = ratio[out]
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
        basis[:, out] = column
    found, left = [], counts.copy()
    for i in np.argsort(-copies):
        uses = basis[:, i].astype(int)
        used = np.flatnonzero(uses)
        whole = min(int(copies[i] + 1e-6), int((left[lengths[used]] // uses[used]).min()))
        if whole > 0 and uses @ lengths == size:
            left[lengths[used]] -= whole * uses[used]
            found.append(Pattern(lengths[used].tolist(), uses[used].tolist(), whole))
    return found


class Layout:
    """Where every item goes, by its length and rank. Its size depends on the sequence length alone."""

    def __init__(self, counts: np.ndarray, size: int, patterns: list[Pattern]):
        self.size = size
        self.slots: list[list[tuple[int, int, int, int]]] = [[] for _ in counts]  # first rank, uses, offset, sequence
        taken, sequence = [0] * len(counts), 0
        for pattern in patterns:
            offset = 0
            for length, uses in zip(pattern.lengths, pattern.uses):
                self.slots[length].append((taken[length], uses, offset, sequence))
                taken[length] += uses * pattern.copies
                offset += uses * length
            sequence += pattern.copies
        self.taken, self.cut_from = taken, sequence
        rest = (counts - np.array(taken)) * np.arange(len(counts))
        self.rest_at = (np.cumsum(rest) - rest).tolist()
        self.before = (np.cumsum(counts) - counts).tolist()

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """``sequence``, ``offset`` and ``length`` of each piece of an item, in order."""
        if rank < self.taken[length]:
            first, uses, offset, sequence = next(s for s in reversed(self.slots[length]) if s[0] <= rank)
            return [(sequence + (rank - first) // uses, offset + (rank - first) % uses * length, length)]
        found, at = [], self.rest_at[length] + (rank - self.taken[length]) * length
        while length > 0:
            piece = min(length, self.size - at % self.size)
            found.append((self.cut_from + at // self.size, at % self.size, piece))
            at, length = at + piece, length - piece
        return found


def pack(docs: DataFrame, ranks: bytes, size: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ranks`` is the content of a vocabulary file of base64 tokens and ranks. Every document ends with id 0, so null
    and empty texts are one token long. Rows with equal or null keys are packed each for itself.
    """
    def encode(places, keys, texts):
        for place, k, value in zip(places, keys, texts):
            ids = token_ids(ranks, value)
            whole = len(ids) // size * size
            yield place, k, len(ids), [crc32(ids[i:i + size]) for i in range(0, whole, size)], ids[whole:].tobytes()

    placed = docs.select(F.monotonically_increasing_id().alias("place"), key, text)
    encoded = map_rows(placed, encode, f"place bigint, {key} bigint, tokens bigint, sums array<bigint>, "
                                       "tail binary").withColumn("size", F.col("tokens") % size).checkpoint()
    # A length that very many documents have is ranked in several parts.
    parts = 64 + encoded.count() // 2 ** 17
    encoded = encoded.withColumn("part", F.pmod(F.xxhash64("place"), F.lit(parts)))
    amounts = encoded.groupBy("size", "part").count()
    counts = np.zeros(size, dtype=np.int64)
    for length, count in amounts.groupBy("size").agg(F.sum("count")).collect():
        counts[length] = count
    layout = docs.sparkSession.sparkContext.broadcast(Layout(counts, size, cut_stock(counts, size)))
    earlier = Window.partitionBy("size").orderBy("part")
    offsets = amounts.select("size", "part", (F.sum("count").over(earlier) - F.col("count")).alias("earlier"))
    ranked = encoded.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("place")) - 1)
    ranked = ranked.join(offsets, ["size", "part"]).select(key, "tokens", "sums", "tail",
                                                           (F.col("rank") + F.col("earlier")).alias("rank"))

    def lay(keys, tokens, sums, tails, ranks_):
        plan = layout.value
        for k, total, full, tail, rank in zip(keys, tokens, sums, tails, ranks_):
            # Full sequences have odd numbers, all others even ones.
            own = plan.before[total % size] + rank << 20
            for i, checksum in enumerate(full):
                yield k, i * size, size, checksum, total, 2 * (own + i) + 1, 0
            start, at = len(full) * size, 0
            for sequence, offset, length in plan.pieces(total % size, rank) if tail else ():
                yield k, start + at, length, crc32(tail[4 * at:4 * (at + length)]), total, 2 * sequence, offset
                at += length

    return map_rows(ranked, lay, f"{key} bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                 "sequence_id bigint, offset bigint")


def _ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(read_table(spark, root, "documents"), _ranks())


def pack_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` packed into sequences of 1,024 tokens."""
    return pack(docs, _ranks())
