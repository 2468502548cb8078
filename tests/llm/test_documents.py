"""Operators on documents, against brute force, exact round trips and planted cases.

All texts here are made up for the tests, rude words and corrupted text included.
"""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from country_panel.llm import components, exact_dedup, ngram_join, packed, packing, passages, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, score double"
WORDS = [f"word{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


PASSAGE = prose(99, 60)
TEXTS = [
    None, "", " \t\n", "One", "one", "two words", "A a A a A a A", "é ß 漢字 ́ Ω'S 12", "x" * 5000,
    prose(1, 200), prose(1, 200), prose(1, 200), prose(1, 199) + " changed", prose(2, 3000), prose(3, 80) + "\n" + PASSAGE,
    PASSAGE + "\n" + prose(4, 90), "don't <|endoftext|> stop", prose(5, 40),
]


def frame(spark, texts):
    rows = [(i + 1, t, "en", None, len(t or ""), "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, TEXTS).repartition(3).checkpoint()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_duplicates(docs):
    last, copies = {}, Counter(t or "" for t in TEXTS)
    for i, t in enumerate(TEXTS, 1):
        last[t or ""] = i
    for bucket_bytes in (100, 1 << 25):  # many splits, and none
        found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, bucket_bytes).collect()}
        for i, t in enumerate(TEXTS, 1):
            t = t or ""
            assert tuple(found[i]) == (i, last[t], copies[t], last[t] == i, sha256(t.encode()).hexdigest())


def test_colliding_hashes_are_told_apart_by_bytes():
    chains = exact_dedup.Chains()
    for text, doc_id in ((b"a", 1), (b"b", 5), (b"a", 3)):
        chains.add(7, text, doc_id, 1)
    assert chains.by_key[7] == [[b"a", 3, 2], [b"b", 5, 1]]


def test_near_duplicates(docs):
    def grams(text):
        w = words(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, root = [grams(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_components(docs).collect()}
    assert found == {i + 1: (len(s), root[i] + 1) for i, s in enumerate(sets)}


def test_blocks_and_comparisons_take_few_copies_of_their_input():
    def peak(work) -> int:
        tracemalloc.start()
        try:
            work()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    n = 400_000
    columns = lambda: iter([(np.arange(n, dtype=np.int32) % 20, np.arange(n, dtype=np.uint64), np.arange(n), np.ones(n, np.int32))])
    assert peak(lambda: [len(batch) for batch in packed.packed_blocks(columns())]) < 5.1 * 24 * n
    sets = [np.arange(i, i + 4000, dtype=np.uint64) for i in range(100)]
    assert peak(lambda: ngram_join.linked_rows(sets, 80)) < 6 * 8 * 4000 * len(sets)


def test_best_boundaries_against_all_choices():
    from itertools import combinations

    rng = np.random.default_rng(3)
    for _ in range(20):
        lengths = np.unique(rng.integers(0, 40, 9))
        counts = rng.integers(1, 9, len(lengths))
        padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
        best = min(padding([*ends, lengths[-1]]) for k in range(3) for ends in combinations(lengths[:-1], k))
        assert padding(packing.best_boundaries(lengths, counts, 3)) == best


def test_links_within_a_task():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-500, 500, (2, 450))
    least = {x: x for x in {*a.tolist(), *b.tolist()}}
    for _ in least:
        for x, y in zip(a.tolist(), b.tolist()):
            least[x] = least[y] = min(least[x], least[y])
    assert dict(zip(*(x.tolist() for x in components.least_reachable(a, b)))) == {x: y for x, y in least.items() if x != y}


def test_copies_of_a_text_are_sent_once_by_a_task():
    sent = packed.Sent()
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 500)
    assert (keys[sent.new(keys)] == keys).all() and not sent.new(keys[::-1]).any()
    assert sent.new(np.array([5, keys[0], 5, 0])).tolist() == [True, False, False, True]
    for run in (ngram_join._first_columns(5, 80, np.zeros(1 << ngram_join.SKETCH_BITS, np.uint8), 1), passages._banded(3, 1)):
        sizes = []
        for copies in (1, 50):
            batch = packed.pa.record_batch([packed.pa.array([PASSAGE] * copies)], ["text"])
            sizes.append(sum(len(x.as_py()) for out in run(iter([batch, batch])) for x in out["c0"]))
        assert sizes[0] == sizes[1] > 0


def test_texts_without_words_get_the_share_of_good_labels():
    labels = np.array([1, 0, 0, 0], np.float32)
    rng = np.random.default_rng(2)
    model = quality.Neighbours(np.ones(quality.TERMS, np.float32), rng.random((quality.TERMS, 4)), rng.random((4, 4)), labels)
    assert quality.votes(model, np.zeros((2, quality.TERMS), np.float32)).tolist() == [0.25, 0.25]
    sizes = [len(x) for x in quality.term_counts(packed.pa.array(["short text"] * 2500 + [None]))]
    assert sum(sizes) == 2501 and max(sizes) <= quality.CHUNK_ROWS
