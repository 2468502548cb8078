"""Toxicity by logistic regression over hashed word n-grams and skip-grams, learnt with FTRL-proximal.

Every coordinate has its own learning rate, and an L1 penalty keeps most weights
at exactly zero, so that the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from country_panel.llm.labelled import fold, labelled_texts
from country_panel.llm.memory import handing_back
from country_panel.llm.storage import table
from country_panel.llm.words import chunks, distinct_each, hashed_words, mix, sums_each

SAMPLE_ROWS = 24_000
SHARD_ROWS = 12_000
BITS = 20
# The penalty has to outweigh what a word seen in a single example can gain over all epochs.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
EPOCHS = 5

# ASCII punctuation counts as a space, so that "word" and "word," are one feature.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


class Model(NamedTuple):
    bias: float
    index: np.ndarray
    weight: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.index] = self.weight
        return out


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk: its documents, their distinct feature numbers, and bounds.

    Features are words, pairs of neighbours, and pairs with one word between them.
    """
    for chunk in chunks(texts):
        words, bounds = hashed_words(chunk._replace(data=_PLAIN[chunk.data]))
        n = np.diff(bounds)
        at = np.arange(len(words)) - np.repeat(bounds[:-1], n)
        left = np.repeat(n, n) - at
        padded = np.concatenate((words, np.zeros(2, np.uint64)))
        pairs = [mix(words * np.uint64(2 * gap + 1) + mix(padded[gap : gap + len(words)])) for gap in (1, 2)]
        there = np.stack([np.ones(len(words), bool), left > 1, left > 2], 1).ravel()
        numbers = (np.stack([words, *pairs], 1).ravel() >> np.uint64(64 - BITS)).view(np.int64)[there]
        ends = np.concatenate(([0], np.cumsum(there)))[3 * bounds]
        yield chunk.first, chunk.last, *distinct_each(numbers, ends)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over the examples; the last one is the bias, which has no L1 penalty."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    penalty = np.full(len(z), L1)
    penalty[-1] = 0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(z[i]) - penalty[i], 0)
        return -np.sign(z[i]) * over / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(epochs):
        for i, label in zip(examples, labels):
            i = np.append(i, len(z) - 1)
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / ALPHA * w
            n[i] += gradient**2
    return weights(slice(None))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature numbers in place of texts: however long a text is, it has at most 2 ** ``BITS``."""
    for batch in batches:
        for first, last, numbers, bounds in features(batch.column("text")):
            rows = [x.tobytes() for x in np.split(numbers.astype(np.int32), bounds[1:-1])]
            yield batch.slice(first, last - first).drop_columns(["text"]).append_column("features", pa.array(rows, pa.binary()))


def _learn_shard(group: pa.Table) -> pa.Table:
    examples = [np.frombuffer(x.as_buffer(), np.int32) for x in group["features"]]
    order = np.lexsort((group["doc_id"].to_numpy(), group["order"].to_numpy()))
    weights = ftrl([examples[i] for i in order], group["label"].to_numpy()[order])
    used = np.flatnonzero(weights)
    return pa.table({"index": used, "weight": weights[used], "rows": np.full(len(used), len(group))})


def train(texts: DataFrame) -> Model:
    """Learn from ``doc_id, text, label``: shards in parallel, whose weights are averaged by their rows."""
    total = texts.count()
    ordered = texts.select("doc_id", "text", "label", F.xxhash64("doc_id", F.lit(1)).alias("order"))
    ordered = ordered.mapInArrow(handing_back(_featured), "doc_id long, label int, order long, features binary")
    shards = ordered.withColumn("shard", F.pmod("order", F.lit(-(-max(1, total) // SHARD_ROWS))))
    learnt = shards.groupBy("shard").applyInArrow(handing_back(_learn_shard), "index long, weight double, rows long").toPandas()
    mean = (learnt["weight"] * learnt["rows"]).groupby(learnt["index"]).sum() / max(1, total)
    bias = float(mean.get(1 << BITS, 0.0))
    mean = mean.drop(1 << BITS, errors="ignore")
    return Model(bias, mean.index.to_numpy(np.int64), mean.to_numpy(np.float32))


def _score(model: Model, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in batches:
            total = [sums_each(weights[numbers], bounds) for _, _, numbers, bounds in features(batch.column("text"))]
            logit = model.bias + np.concatenate([np.zeros(0), *total])
            yield batch.select(columns).append_column("score", pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))

    return run


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic; null and empty texts get that of the bias."""
    columns = [c for c in docs.columns if c != "score"]
    docs = docs.select(*columns)
    return docs.mapInArrow(handing_back(_score(model, columns)), StructType([*docs.schema, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold(5) != 0)
    model = train(labelled_texts(docs, labels, "toxic", SAMPLE_ROWS))
    return scored(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all of their columns."""
    model = train(labelled_texts(docs, labels, "toxic", SAMPLE_ROWS))
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("document")
    kept = scored(docs.select("text", others), model).where(F.col("score") < threshold)
    return kept.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
