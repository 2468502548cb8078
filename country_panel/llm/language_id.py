"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vectors of three neighbouring
letters, permuted by their places, are bound by multiplication into an n-gram
vector. The sum of all n-gram vectors of a text is its profile. Sums over texts of
one language are its prototype, and a text gets the language of the prototype
with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.labelled import fold, sampled
from country_panel.llm.storage import table

DIMENSIONS = 1024
SAMPLE_ROWS = 20_000
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


class Prototypes(NamedTuple):
    languages: list[str]
    vectors: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(4096)
def _letter_vector(code: int) -> np.ndarray:
    if code == 32:
        return np.ones(DIMENSIONS, np.float32)
    return np.random.default_rng(code).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def _ngram_vectors(ngrams: np.ndarray) -> np.ndarray:
    out = np.ones((len(ngrams), DIMENSIONS), np.float32)
    for place in range(3):
        codes, which = np.unique(ngrams >> (21 * place) & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])[which]
    return out


def profiles(texts: list[str | None]) -> np.ndarray:
    """A vector of length 1 for each text, or of zeros if it has no letter. Case does not matter."""
    out, first = np.zeros((len(texts), DIMENSIONS), np.float32), 0
    while first < len(texts):
        last, held, parts = first, 0, []
        while last < len(texts) and (held < CHUNK_CHARS or last == first):
            parts.append(np.frombuffer(f" {(texts[last] or '').lower()} ".encode("utf-32-le", "replace"), np.uint32))
            held += len(parts[-1])
            last += 1
        codes = np.concatenate(parts).astype(np.int64)
        letter = _letters()[codes]
        codes[~letter] = 32
        at = np.flatnonzero(letter)
        owner = np.repeat(np.arange(last - first), [len(p) for p in parts])[at]
        ngrams, which = np.unique(codes[at - 1] << 42 | codes[at] << 21 | codes[at + 1], return_inverse=True)
        for low in range(0, len(ngrams), 8192):
            here = (which >= low) & (which < low + 8192)
            width = min(8192, len(ngrams) - low)
            counts = np.bincount(owner[here] * width + which[here] - low, minlength=(last - first) * width)
            out[first:last] += counts.reshape(-1, width).astype(np.float32) @ _ngram_vectors(ngrams[low : low + 8192])
        first = last
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        vectors = profiles(batch.column("text").to_pylist())
        for lang in set(langs):
            sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0)
    yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["lang", "vector"])


def learn_prototypes(texts: DataFrame, most: int = SAMPLE_ROWS) -> Prototypes:
    """Prototypes from ``doc_id, text, lang`` of about ``most`` documents at most; rows without a language are left out."""
    known = texts.where("lang is not null and text is not null")
    sums: dict[str, np.ndarray] = {}
    for lang, vector in sampled(known, most).select("text", "lang").mapInArrow(_bundled, "lang string, vector binary").collect():
        sums[lang] = sums.get(lang, 0) + np.frombuffer(vector, np.float32)
    languages = sorted(sums)
    vectors = np.array([sums[x] for x in languages], np.float32).reshape(-1, DIMENSIONS)
    return Prototypes(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def _predict(model: Prototypes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = profiles(batch.column("text").to_pylist())
            cosines = vectors @ model.vectors.T if model.languages else np.zeros((len(vectors), 1))
            best = cosines.argmax(1) if len(cosines) else np.zeros(0, int)
            none = ~vectors.any(1) | (not model.languages)
            langs = [UNKNOWN if n else model.languages[b] for n, b in zip(none, best)]
            score = np.where(none, 0.0, np.clip(cosines[np.arange(len(best)), best], 0, 1)).astype(np.float64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def identified(docs: DataFrame, model: Prototypes) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text; texts that are null or have no letter get ``und`` and 0."""
    return docs.select("doc_id", "text").mapInArrow(_predict(model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; those of the held-out quarter are not learnt from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identified(docs, learn_prototypes(docs.where(fold(4) != 2))).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )
