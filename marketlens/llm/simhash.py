"""Near-duplicate documents by SimHash fingerprints, found through Golay-coded keys.

A fingerprint is split into three segments. If two fingerprints differ in at most two bits, then for one of the three
neighbouring pairs of segments the first differs in at most one bit and the second in none. The Golay code covers
every 23-bit word within three bits of exactly one codeword, so a segment and all its one-bit neighbours decode to few
codewords. Each fingerprint therefore looks, for each pair, under the codewords near its first segment together with
the exact second one, and stands under its own codeword only. Every pair of close fingerprints meets there, and the
full distance is checked in the join.

Equal fingerprints are merged before the search, so copies cost nothing, and no fingerprint can have more than 2,080
others within two bits.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import DOCUMENT_COLUMNS, map_rows, read_table
from marketlens.llm.components import connected_components

# First bit and width of the three segments.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_DISTANCE = 2


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of the text's shingles of ``words`` words, as an unsigned integer.

    ASCII capitals are lowered and words end at ASCII white space. A shorter text is one shingle; without words the
    fingerprint is 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start:start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _golay() -> np.ndarray:
    """For each 11-bit syndrome, the error pattern of at most three bits that causes it."""
    patterns = np.zeros(2048, dtype=np.int64)
    for size in (1, 2, 3):
        for bits in combinations(range(23), size):
            pattern = sum(1 << b for b in bits)
            patterns[_syndrome(np.array([pattern]))[0]] = pattern
    return patterns


def _syndrome(values: np.ndarray) -> np.ndarray:
    rest = values.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def codeword_index(values: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit value."""
    return (values ^ _golay()[_syndrome(values)]) >> 11


def keys(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each fingerprint (unsigned), its own key for each pair of segments, and the keys it looks under."""
    segments = [((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    own, near = [], []
    for i, (_, width) in enumerate(SEGMENTS):
        rest = (segments[(i + 1) % 3] << 14) | (i << 12)
        flips = np.array([0, *(1 << b for b in range(width))])
        codes = codeword_index((segments[i][:, None] ^ flips).ravel()).reshape(len(values), -1)
        own.append(rest | codes[:, 0])
        near.append(rest[:, None] | codes)
    return np.stack(own, axis=1), [np.unique(row) for row in np.concatenate(near, axis=1)]


def _key_rows(prints: list[int]):
    values = np.array(prints, dtype=np.int64).view(np.uint64)
    own, near = keys(values)
    for value, stand, look in zip(prints, own.tolist(), near):
        yield from ((key, value, True) for key in stand)
        yield from ((key, value, False) for key in look.tolist())


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``print`` (signed 64-bit) that differ in 1 or 2 bits.

    Each pair comes at least once and at most a few times, in either order.
    """
    found = map_rows(prints.select("print"), _key_rows, "key bigint, print bigint, own boolean")
    stand = found.where("own").select("key", F.col("print").alias("a"))
    look = found.where("not own").select("key", F.col("print").alias("b"))
    return (stand.join(look, "key").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, MAX_DISTANCE))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``digest`` (a hash of the text), ``print`` (signed 64-bit) and ``component_id``, the smallest key
    reachable over links, for every row.

    Null and empty texts have fingerprint 0 and are linked like any other; null keys never name a component unless
    all its keys are null.
    """
    def rows(ids, texts, digests):
        for i, value, digest in zip(ids, texts, digests):
            bits = fingerprint(value, words)
            yield i, digest, bits - (1 << 64) if bits >> 63 else bits

    marked = map_rows(docs.select(key, text, F.xxhash64(text)), rows,
                      f"{key} bigint, digest bigint, print bigint").checkpoint()
    prints = marked.groupBy("print").agg(F.min(key).alias("first")).checkpoint()
    parts = connected_components(link_fingerprints(prints))
    joined = prints.join(parts, prints["print"] == parts["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(joined.join(lowest, "component").select("print", "component_id"), "print")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of ``docs`` for each duplicate group: the one with the smallest id, and of those with the smallest hash
    of the text. Rows that repeat it exactly go too."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    row = F.struct("doc_id", "digest")
    kept = near_duplicates(docs).groupBy("component_id").agg(F.min(row).alias("kept")).select("kept")
    marked = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("digest")))
    return marked.dropDuplicates(["_row"]).join(kept, F.col("_row") == F.col("kept"), "left_semi").select(docs.columns)
