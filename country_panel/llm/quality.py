"""Text quality by the votes of the nearest labelled documents in a latent-semantic space.

Texts become weighted counts of hashed character triples and of words that come
again within a few words, which shows repetitive text. The leading singular
vectors of a labelled sample span the latent space. All labelled vectors are
small enough for every task to hold, so each document is compared with all of them
exactly, in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.labelled import fold, labelled_texts
from country_panel.llm.storage import table
from country_panel.llm.words import chunks, hashed_words

SAMPLE_ROWS = 4000
TRIPLES, GAPS = 2048, 4
TERMS = TRIPLES + GAPS
CHUNK_ROWS = 1024
LATENT = 64
NEIGHBOURS = 15


class Neighbours(NamedTuple):
    importance: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per chunk of whole texts, a matrix of damped counts.

    Columns stand for hashed triples of neighbouring bytes, then for words equal to the first to fourth word before.
    """
    for chunk in chunks(texts, 1 << 20, CHUNK_ROWS):
        data, n = chunk.data.astype(np.uint32), chunk.last - chunk.first
        triples = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(33 - TRIPLES.bit_length())
        owner = np.repeat(np.arange(n), np.diff(chunk.bounds))
        inside = owner[:-2] == owner[2:]
        triples = np.bincount(owner[:-2][inside] * TRIPLES + triples[inside], minlength=n * TRIPLES).reshape(n, TRIPLES)
        words, bounds = hashed_words(chunk)
        owner = np.repeat(np.arange(n), np.diff(bounds))
        again = [np.bincount(owner[g:][(words[g:] == words[:-g]) & (owner[g:] == owner[:-g])], minlength=n) for g in range(1, GAPS + 1)]
        yield np.log1p(np.column_stack([triples, *again])).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for counts in term_counts(batch.column("text")) for row in counts]
        yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "terms"])


def fit(texts: DataFrame) -> Neighbours:
    """The latent space and the labelled vectors, from a bounded sample of ``doc_id, text, label``.

    Singular vectors come from a randomised range finder with two power steps.
    """
    rows = texts.select("doc_id", "text", "label").mapInArrow(_counted, "doc_id long, label int, terms binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.terms))
    counts = np.array([np.frombuffer(r.terms, np.float32) for r in rows], np.float32).reshape(-1, TERMS)
    importance = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weighted = _unit(counts * importance)
    span = np.random.default_rng(9).standard_normal((TERMS, LATENT + 16)).astype(np.float32)
    for _ in range(3):
        span = np.linalg.qr(weighted.T @ (weighted @ span))[0]
    axes = span @ np.linalg.svd(weighted @ span, full_matrices=False)[2].T[:, :LATENT]
    return Neighbours(importance, axes, _unit(weighted @ axes), np.array([r.label for r in rows], np.float32))


def votes(model: Neighbours, counts: np.ndarray) -> np.ndarray:
    """Share of the votes for label 1 among the nearest neighbours of each row of counts.

    A row without any counts is equally far from all, so all labels vote alike.
    """
    if not len(model.labels):
        return np.full(len(counts), 0.5)
    cosines = _unit(_unit(counts * model.importance) @ model.axes) @ model.vectors.T
    k = min(NEIGHBOURS, len(model.labels))
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6).astype(np.float64)
    share = np.clip((weight * model.labels[near]).sum(1) / weight.sum(1), 0, 1)
    return np.where(counts.any(1), share, model.labels.mean(dtype=np.float64))


def _score(model: Neighbours):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [votes(model, counts) for counts in term_counts(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return run


def scored(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``doc_id, score`` of every whole text, 1 for good quality.

    Null counts as empty; texts of under three bytes get the share of label 1 among
    the labelled texts. Without any labels, all scores are 0.5. Rows that repeat get equal scores.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold(5) != 0)
    return scored(docs, fit(labelled_texts(docs, labels, "quality", SAMPLE_ROWS))).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
