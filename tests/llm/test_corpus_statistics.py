"""Likelihoods, vector codes and source differences against brute force on small tables that the tests make."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import codes, divergence, likelihood

WEIGHTS = {" ": 0.1, " a": 0.1, "a": 0.2, "b": 0.1, "ab": 0.2, "bab": 0.05, " ab": 0.05, likelihood.BYTE: 0.01}


def all_segmentations(word: str) -> list[tuple[float, list[str]]]:
    """Every way to spell a word in pieces, with its weight."""
    if not word:
        return [(1.0, [])]
    found = [(WEIGHTS[word[:n]] * weight, [word[:n], *rest]) for n in range(1, len(word) + 1) if word[:n] in WEIGHTS
             for weight, rest in all_segmentations(word[n:])]
    if word[0] not in WEIGHTS:
        size = len(word[0].encode())
        found += [(WEIGHTS[likelihood.BYTE] ** size * weight, [likelihood.BYTE, *rest])
                  for weight, rest in all_segmentations(word[1:])]
    return found


@pytest.mark.parametrize("word", ["a", "ab", "babab", "aé", "東b", "abbabaabab"])
def test_the_lattice_sums_over_all_segmentations(word):
    lattice, ways, uses = likelihood.Lattice(WEIGHTS), all_segmentations(f" {word}"), {}
    total = sum(weight for weight, _ in ways)
    assert math.isclose(lattice.marginal(word), math.log(total), rel_tol=1e-12)
    lattice.add_expected(word, uses)
    expected = Counter()
    for weight, pieces in ways:
        for piece in pieces:
            expected[piece] += weight / total
    assert uses.keys() == expected.keys()
    assert all(math.isclose(uses[piece], n, rel_tol=1e-9) for piece, n in expected.items())


def test_likelihoods_on_common_rare_and_unknown_words(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON_SHARE", 20)  # most words go through the join
    maker = random.Random(1)
    texts = [" ".join(maker.choices("the of a cat dog ran Far away é x 東京".split(" "), k=maker.randint(0, 30))) for _ in range(60)]
    rows = [(i, text, i % 3 > 0) for i, text in enumerate([*texts, None, "", " \t\n", "unseen words", "x" * 20_000])]
    rows += [(7, texts[7], True), (7, "another text", False), (None, texts[8], False)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learnt boolean")

    def tokens(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    known = Counter(token for _, text, learnt in rows if learnt for token in tokens(text))
    total, kinds = known.total(), len(known)
    found = likelihood.score_texts(docs, docs.learnt, likelihood.vocabulary_weights()).collect()
    got = Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found)
    assert got == Counter((i, len(tokens(text)), sum(token in known for token in tokens(text)), total,
                           round(sum(math.log10((known[token] + 0.5) / (total + 0.5 * (kinds + 1))) for token in tokens(text)), 6))
                          for i, text, _ in rows)
    score = {r.doc_id: r.score for r in found}
    assert all(math.isfinite(value) and value < 0 for value in score.values())
    assert score[60] == score[61] == score[62] > score[63]


def test_words_seen_in_training_are_likelier_than_their_letters_in_another_order(spark):
    rows = [(i, "gribble snork", True) for i in range(20)] + [(20, "snork gribble", False), (21, "krons elbbirg", False)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learnt boolean")
    score = {r.doc_id: r.score for r in likelihood.score_texts(docs, docs.learnt, likelihood.vocabulary_weights()).collect()}
    assert score[20] > score[21] + 3
    assert math.isclose(score[20], score[0])


def test_equal_average_search_equals_full_search():
    maker = np.random.default_rng(3)
    for size in (1, 2, 8):
        rows, entries = maker.integers(-9, 9, (400, size)), maker.integers(-9, 9, (16, size))
        entries[5] = entries[3]
        distances = ((rows[:, None] - entries) ** 2).sum(axis=2)
        nearest, least = codes.nearest_entries(rows, entries)
        assert (nearest == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_codes_equal_brute_force(spark):
    maker = np.random.default_rng(6)
    vectors = (maker.normal(size=(8, 16))[maker.integers(0, 8, 300)] + maker.normal(size=(300, 16)) * 0.1).astype(np.float32)
    vectors[40] = vectors[3]
    rows = [(i, vector.tolist(), None if i % 7 == 0 else i % 3) for i, vector in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None] * 8, 1), (902, [float("nan")] * 16, 1), (903, [float("-inf")] * 16, 1)]
    table = spark.createDataFrame(rows[::-1] + odd, "vec_id bigint, embedding array<float>, label int")
    whole = np.floor(vectors.astype(float) * 4096).astype(np.int64).reshape(300, 8, 2)
    books = whole[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        distances = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for part, entry in np.ndindex(8, 16):
            own = nearest[:, part] == entry
            if own.any() and turn < 6:
                books[part, entry] = whole[own, part].sum(axis=0) // own.sum()
    errors, by_label = distances.min(axis=2).sum(axis=1), defaultdict(int)
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = sorted(tuple(r) for r in codes.compress(table).collect())
    assert found == [(i, "".join(f"{x:02x}" for x in nearest[i]), errors[i], by_label[label], digest) for i, _, label in rows]


def test_vectors_of_other_lengths_have_codebooks_of_their_own(spark):
    rows = [(1, [1.0] * 8, 0), (2, [2.0] * 8, 0), (3, [5.0] * 3, 0), (3, [5.0] * 3, None), (4, [], 0)]
    found = codes.compress(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [
        (1, "00" * 8, 0), (2, "01" * 8, 0), (3, "00" * 8, 0), (3, "00" * 8, 0), (4, "00" * 8, 0)]
    assert len({r.codebooks_sha256 for r in found}) == 3
    with pytest.raises(Exception, match="must stay below"):
        codes.compress(spark.createDataFrame([(1, [1e30] * 8, 0)], "vec_id bigint, embedding array<double>, label int")).collect()


def differences(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """Every pair of sources and every frequent term, straight from the terms of whole texts."""
    held, uses, result = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        held[lang].update(set(terms))
        uses[lang, source].update(terms)
    for lang in held:
        kept = [term for term, n in held[lang].items() if n >= least]
        sources = {source: counts for (other, source), counts in uses.items() if other == lang}

        def shares(counts):
            below = sum(counts[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10 ** 9 * (counts[term] + 5) // below for term in kept}

        usual = shares(sum(sources.values(), Counter()))
        for source, counts in sources.items():
            own = shares(counts)
            pairs = [(sum(abs(own[t] - x) for t, x in shares(sources[o]).items()), o) for o in sources if o != source]
            terms = [(own[t] - usual[t], t) for t in kept if counts[t] and own[t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                result += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def test_source_differences_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    maker = random.Random(4)
    words = ["tree", "Tree,", "tree-house", "(tree", "house", "house!", "été", "ÉTÉ", "a1b", "x_y", "z z", "rare", "Rare;", "…"]
    rows = [(maker.choice(["en", "fr", None]), maker.choice(["a", "b", "c", None]),
             " ".join(maker.choices(words, k=maker.randint(0, 6)))) for _ in range(150)]
    rows += [("en", "a", "rare Rare; rare")] * 3 + [("xx", "a", "once"), ("xx", "b", None), ("en", "empty", " 12 "), ("yy", "only", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    for least in (2, 30):
        found = sorted(tuple(r) for r in divergence.compare_sources(docs, least, top=4).collect())
        assert found == differences(rows, least, top=4)
    assert divergence.compare_sources(docs.limit(0)).collect() == []


def test_terms_are_counted_once_for_each_document(spark):
    rows = [("en", "a", "Tree tree-TREE house"), ("en", "a", "x1tree"), ("en", "b", "\x85É\u2003é\x00house\x1fIt's\x7f"), ("en", "b", "")]
    found = divergence.term_counts(spark.createDataFrame(rows, "lang string, source string, text string")).collect()
    assert sorted((r.source, r.term, r.uses, r.docs) for r in found) == [
        ("a", "house", 1, 1), ("a", "tree", 4, 2), ("a", "x", 1, 1),
        ("b", "house", 1, 1), ("b", "it", 1, 1), ("b", "s", 1, 1), ("b", "\x85É\u2003é", 1, 1)]
