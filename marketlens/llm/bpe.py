"""Byte-pair encoding and decoding of whole texts, each distinct word encoded once.

Texts are cut at spaces, which no token reaches over, so the joined ids of the words equal those of the whole text. The
words of many texts are brought together first, so one that recurs costs a single look-up. Ids of words met before are
kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketlens.llm.common import map_rows, read_table, tokenizer_file

TEXTS_AT_ONCE = 1000  # whose words a task holds
PIECE = re.compile(" *[^ ]+| +")
PLAIN = r"A-Za-z\u00C0-\u012F\u0131-\u024F\u0370-\u052F"  # the ranges of plain letters, which hold other signs too
WORD = re.compile(rf" ?((?:(?=[^\W\d_])[{PLAIN}])+)")
# Places inside a piece that no token reaches over: a letter before a stop, comma or line break, and a word that
# follows a single line break. Letters that normalisation can turn into a letter and a combining mark don't count, as the
# mark joins the sign after it. These ranges of Latin, Greek and Cyrillic letters hold none.
BREAK = re.compile(rf"(?<=[^\W\d_])(?<=[{PLAIN}])(?=[.,\n])|(?<=\S\n)(?=\w)")


class _Pieces(dict):
    """Ids of pieces met before, as bytes. At ``limit`` entries a new generation starts; pieces of the one before
    that are met again move over, and the rest are forgotten, which bounds memory."""

    def __init__(self, encode, before: str, limit: int, rest: _Pieces | None = None):
        self.encode, self.before, self.limit, self.rest = encode, before, limit, self if rest is None else rest
        self.older = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        if piece in self.older:
            self[piece] = ids = self.older.pop(piece)
            return ids
        start, *others = [piece] if piece.isalpha() else BREAK.split(piece)  # a piece of letters alone has no break
        if others:
            ids = self[start] + b"".join([self.rest[p] for p in others])
        else:
            found = self.encode(self.before + piece)
            ids = pack(f"<{len(found)}I", *found)
        if len(piece) < 100:
            self[piece] = ids
        return ids


class WordEncoder:
    """Encodes texts to ids (little-endian unsigned 32-bit) with memory of words met before.

    ``encode`` gives the ids of a short string. It must never form a token that reaches over the start of a run of
    spaces or over a ``BREAK``, which holds for tokenizers that split text into runs of letters, digits or signs with
    at most leading spaces.
    """

    def __init__(self, encode: Callable[[str], list[int]], words: int = 400_000):
        self.first = _Pieces(encode, "", words // 4)
        self.inner = _Pieces(encode, " ", words, self.first)

    def encode(self, text: str) -> bytes:
        if "  " in text:
            return b"".join([self.inner[p[1:]] if p[0] == " " else self.first[p] for p in PIECE.findall(text)])
        head, *rest = text.split(" ")
        return (self.first[head] if head else b"") + b"".join([self.inner[p] for p in rest])

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        found = words.values.dictionary_encode()
        ids = pa.array([self.inner[word] for word in found.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary()).take(found.indices)
        _, places, joined = ids.buffers()
        joined, places = memoryview(joined or b""), np.frombuffer(places, np.int64)
        starts = words.offsets.to_numpy()
        for text, start, end in zip(texts, places[starts[:-1] + 1].tolist(), places[starts[1:]].tolist()):
            if "  " in text:
                yield self.encode(text)
            else:  # no space stands before the first word, so its ids can differ
                head = text.partition(" ")[0]
                yield (self.first[head] if head else b"") + joined[start:end]


def short_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Gives the ids of a short string.

    Normalising and splitting take longer than merging. Most tokenizers change plain letters one by one and keep a word of
    them whole, with or without a space before it. Such words then go to the merges directly, each letter replaced as the
    tokenizer does.
    """
    def whole(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def prepared(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return whole
    letters = [letter for letter in map(chr, range(0x530)) if WORD.fullmatch(letter)]
    forms = {ord(letter): "".join(prepared(letter)) for letter in letters}
    sample = "".join(letters) + "\u03A3"  # a capital sigma, whose small form can depend on whether a word ends there
    if any(prepared(before + sample) != [sample.translate(forms)] for before in ("", " ")) or any(
            WORD.search(token.content) and token.content.isalpha() for token in tokenizer.get_added_tokens_decoder().values()):
        return whole
    merge = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        word = WORD.fullmatch(text)
        return [token.id for token in merge(word[1].translate(forms))] if word else whole(text)

    return encode


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words = None
    if tokenizer.decoder is None:  # the library then joins the tokens with spaces
        words = np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], dtype=object)
    return tokenizer, words, WordEncoder(short_encoder(tokenizer))


def encode_text(tokenizer_json: str, text: str | None) -> bytes:
    """Ids of the whole text without added special tokens, as little-endian unsigned 32-bit integers."""
    return _loaded(tokenizer_json)[2].encode(text or "")


def encode_texts(tokenizer_json: str, texts: list[str | None]) -> Iterator[bytes]:
    """``encode_text`` for many texts, which takes less time than one by one."""
    return _loaded(tokenizer_json)[2].encode_all([text or "" for text in texts])


def decode_ids(tokenizer_json: str, ids: bytes) -> str:
    """The text that the ids stand for, special tokens included."""
    tokenizer, words, _ = _loaded(tokenizer_json)
    numbers = np.frombuffer(ids, dtype="<u4")
    if words is not None:
        return " ".join(words[numbers].tolist())
    return tokenizer.decode(numbers.tolist(), skip_special_tokens=False)


def encode_column(df: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (binary) and ``decoded`` for every row; a null text counts as empty."""
    def rows(keys, texts):
        for k, ids in zip(keys, encode_texts(tokenizer_json, texts)):
            yield k, ids, decode_ids(tokenizer_json, ids)

    return map_rows(df.select(key, text), rows, f"{key} bigint, ids binary, decoded string", TEXTS_AT_ONCE)


def encoded_documents(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    Digests are taken where the text is encoded, so neither ids nor texts move. Null and empty texts have no ids.
    """
    model = tokenizer_file(tokenizer)

    def rows(keys, texts):
        for key, ids in zip(keys, encode_texts(model, texts)):
            decoded = decode_ids(model, ids).encode("utf-8", "surrogatepass")
            yield key, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return map_rows(read_table(spark, root, "documents").select("doc_id", "text"), rows,
                    "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", TEXTS_AT_ONCE)
