"""Passages that repeat across documents, exactly or nearly, found by MinHash banding.

Texts are cut into passages at line ends and, inside longer lines, before words
chosen by the hashes of their neighbours alone, so that a copied passage is cut
alike wherever it stands, in the middle of a sentence too. Short lines in a row,
as in verse, lists and code, count as one line. What is still short is compared
together with the words on either side of it.
Passages that collide in a band and are alike in size belong to one group of
candidates. All passages of a group are compared with each other, by the exact
Jaccard similarity of their word 5-grams. Connected passages form a cluster, which
the document with the smallest id keeps and all other documents lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.components import connected_components
from country_panel.llm.memory import handing_back
from country_panel.llm.ngram_join import BLOCK_ENTRIES, HELD_ENTRIES, candidates, verified_links
from country_panel.llm.packed import Sent, packed_blocks
from country_panel.llm.storage import small_enough, table, written
from country_panel.llm.words import Chunk, chunks, distinct_each, hashed_words, mix, ngrams, sums_each, word_starts

SIZE, PERCENT = 5, 80
LEAST_WORDS = 10
RECALL = 0.99

PASSAGE = pa.schema([("doc_id", pa.int64()), ("passage", pa.int32()), ("passage_key", pa.int64()),
                     ("n_words", pa.int32()), ("n_ngrams", pa.int32())])


def bands_for(recall: float, similarity: float, rows: int = 2) -> int:
    """The fewest bands of ``rows`` values in which passages this similar collide with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


class Passages(NamedTuple):
    """The passages of a chunk: document (by place in the batch), number in it, first byte, and bounds in words."""

    words: np.ndarray
    document: np.ndarray
    number: np.ndarray
    first_byte: np.ndarray
    bounds: np.ndarray


def marked(words: np.ndarray) -> np.ndarray:
    """Words that, with the word before, have the least hash among their ``LEAST_WORDS`` - 1 neighbours on either side.

    Where words repeat in a loop, none but the first can be the least.
    """
    out, width = np.zeros(len(words), bool), LEAST_WORDS - 1
    if len(words) <= 2 * width:
        return out
    hashes = words.copy()
    hashes[1:] += words[:-1] * np.uint64(3)
    hashes = mix(hashes)
    least, span = hashes, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    own = hashes[width:-width]
    out[width:-width] = (own < least[: len(own)]) & (own <= least[width + 1 :])
    return out


def cut(chunk: Chunk) -> Passages:
    starts = word_starts(chunk)
    words, bounds = hashed_words(chunk, starts)
    if not len(words):
        none = np.zeros(0, np.int64)
        return Passages(words, none, none, none, np.zeros(1, np.int64))
    lines = np.cumsum(chunk.data == 10)
    first = np.concatenate(([True], lines[starts[1:]] != lines[starts[:-1]]))
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = True
    begins = np.flatnonzero(first)
    short = np.diff(begins, append=len(words)) < LEAST_WORDS
    first[begins[1:][short[1:] & short[:-1]]] = False
    first[heads] = True
    begins = np.flatnonzero(first)
    lengths, at = np.diff(begins, append=len(words)), np.arange(len(words))
    before = at - np.repeat(begins, lengths)
    after = np.repeat(lengths, lengths) - before
    first |= marked(words) & (before >= LEAST_WORDS) & (after >= LEAST_WORDS)
    first = np.flatnonzero(first)
    document = np.searchsorted(bounds, first, "right") - 1
    return Passages(words, document + chunk.first, np.arange(len(first)) - np.searchsorted(document, document), starts[first], np.append(first, len(words)))


def _compared(found: Passages) -> tuple[np.ndarray, np.ndarray]:
    """The first word of what each passage is compared by, and the end: a short one takes in its neighbours' nearest words."""
    begins, ends = found.bounds[:-1], found.bounds[1:]
    short = ends - begins < LEAST_WORDS
    head, tail = (found.bounds[np.searchsorted(found.document, found.document, side)] for side in ("left", "right"))
    return (np.where(short, np.maximum(begins - LEAST_WORDS, head), begins), np.where(short, np.minimum(ends + LEAST_WORDS, tail), ends))


def _keyed(texts: pa.Array) -> Iterator[tuple[Chunk, Passages, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: its passages, which have enough words to compare, and those ones' n-gram sets, bounds and keys."""
    for chunk in chunks(texts):
        found = cut(chunk)
        begins, ends = _compared(found)
        long = np.flatnonzero(ends - begins >= LEAST_WORDS)
        n = (ends - begins)[long]
        bounds = np.concatenate(([0], np.cumsum(n)))
        words = found.words[np.arange(bounds[-1]) + np.repeat(begins[long] - bounds[:-1], n)]
        values, bounds = distinct_each(*ngrams(words, bounds, SIZE))
        yield chunk, found, long, values, bounds, sums_each(mix(values + np.uint64(1)), bounds).view(np.int64)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found, long, _, bounds, keys in _keyed(batch.column("text")):
            ids = batch.column("doc_id").take(pa.array(found.document[long]))
            n = np.diff(found.bounds)[long]
            counts = (pa.array(x, pa.int32()) for x in (n, np.diff(bounds)))
            yield pa.record_batch([ids, pa.array(found.number[long], pa.int32()), pa.array(keys), *counts], schema=PASSAGE)


def _banded(bands: int, blocks: int):
    """Every distinct compared passage under the hash of each band of two MinHash values."""
    factors = np.random.default_rng(10).integers(1, 1 << 63, (bands, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        sent = Sent()
        for batch in batches:
            for _, _, long, values, bounds, keys in _keyed(batch.column("text")):
                if len(long):
                    new = sent.new(keys)
                    sizes = np.diff(bounds).astype(np.int32)[new]
                    for pair in factors:
                        low, high = (np.minimum.reduceat(values * f, bounds[:-1]) for f in pair)
                        band = mix(low + mix(high + pair[0]))[new]
                        yield (band % np.uint64(blocks)).astype(np.int32), band, keys[new], sizes

    return lambda batches: packed_blocks(entries(batches), HELD_ENTRIES)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram sets of the wanted passages of each document, once each."""
    for batch in batches:
        wanted = batch.column("keys")
        rows = np.repeat(np.arange(len(batch)), np.asarray(wanted.value_lengths()))
        wanted = _in_document(rows, np.asarray(wanted.flatten()))
        for _, found, long, values, bounds, keys in _keyed(batch.column("text")):
            own, at = np.unique(_in_document(found.document[long], keys), return_index=True)
            at = at[np.isin(own, wanted)]
            sets = pa.array([values[a:b].tobytes() for a, b in zip(bounds[at], bounds[at + 1])], pa.binary())
            yield pa.record_batch([pa.array(keys[at], pa.int64()), sets], ["set_key", "ngrams"])


def _in_document(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(keys.view(np.uint64) + mix(rows.astype(np.uint64) + np.uint64(1)))


def repeated_passages(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per passage to remove: ``doc_id, passage, n_words, keep_doc_id``.

    ``passage`` is its number in the document, from 0. One of fewer than ``LEAST_WORDS``
    words repeats only if up to as many words on either side do too. What repeats only
    inside one document stays, as do documents of fewer words. Null and empty texts
    have no passages, and rows without ``doc_id`` are left alone.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    listed = written(docs.mapInArrow(handing_back(_listed), "doc_id long, passage int, passage_key long, n_words int, n_ngrams int"), "passages")
    bands = bands_for(RECALL, percent / 100)
    # Every band has an entry for each passage, or fewer where passages repeat.
    blocks = 1 + bands * listed.count() // BLOCK_ENTRIES
    per_key = written(
        listed.groupBy("passage_key").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.first("n_ngrams").alias("n")),
        "passage-keys",
    )
    colliding = written(
        docs.mapInArrow(handing_back(_banded(bands, blocks)), "block int, c0 binary, c1 binary, c2 binary")
        .groupBy("block").applyInArrow(handing_back(candidates(percent)), "a long, b long"),
        "passage-candidates",
    )
    groups = connected_components(colliding, "a", "b").withColumnRenamed("node", "passage_key").join(per_key, "passage_key")
    members = written(groups.select("doc_id", F.col("passage_key").alias("set_key"), "component", "n"), "passage-groups")

    def sets(chosen: DataFrame) -> DataFrame:
        wanted = written(chosen.groupBy("doc_id").agg(F.collect_list("set_key").alias("keys")), "passages-wanted")
        found = docs.join(small_enough(wanted), "doc_id").mapInArrow(handing_back(_sets), "set_key long, ngrams binary")
        return found.join(small_enough(chosen.drop("doc_id")), "set_key")

    links = written(verified_links(members, sets, percent), "passage-links")
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "passage_key")
    clusters = per_key.join(linked, "passage_key", "left").withColumn("cluster", F.coalesce("component", "passage_key"))
    repeated = clusters.groupBy("cluster").agg(F.min("doc_id").alias("keep_doc_id"), F.max("last").alias("last")).where("keep_doc_id < last")
    keys = clusters.select("passage_key", "cluster").join(repeated, "cluster").select("passage_key", "keep_doc_id")
    return listed.join(keys, "passage_key").where("doc_id != keep_doc_id").select("doc_id", "passage", "n_words", "keep_doc_id")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, texts = batch.column("removed").to_pylist(), []
        for chunk in chunks(batch.column("text")):
            found = cut(chunk)
            gone = np.array([n in (removed[d] or ()) for d, n in zip(found.document.tolist(), found.number.tolist())], bool)
            # A passage ends where the next one of its document begins, or with the document.
            ends = np.append(found.first_byte[1:], len(chunk.data))
            ends = np.minimum(ends, chunk.bounds[found.document - chunk.first + 1])
            keep = np.zeros(len(chunk.data) + 1, np.int64)
            np.add.at(keep, found.first_byte[gone], 1)
            np.add.at(keep, ends[gone], -1)
            keep = np.cumsum(keep)[:-1] == 0
            for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:]):
                texts.append(chunk.data[a:b][keep[a:b]].tobytes().rstrip(b" \t\n\v\f\r"))
        yield pa.record_batch([batch.column("document"), pa.array(texts, pa.binary()).cast(pa.string())], ["document", "text"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """All documents with all of their columns; repeated passages are cut out of ``text``, and ``n_chars`` is brought up to date.

    A document of which nothing else is left stays, with an empty text.
    """
    found = repeated_passages(docs).groupBy("doc_id").agg(F.collect_set("passage").alias("removed"))
    document = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("document")
    joined = docs.select("doc_id", "text", document).join(small_enough(written(found, "passages-removed")), "doc_id", "left")
    changed = joined.where("removed is not null").select("document", "text", "removed")
    schema = changed.select("document", "text").schema
    both = changed.mapInArrow(handing_back(_without), schema).unionByName(joined.where("removed is null").select("document", "text"))
    values = {c: F.col("text") if c == "text" else F.col("document")[c] for c in docs.columns}
    if "n_chars" in values:
        values["n_chars"] = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return both.select(*[v.alias(c) for c, v in values.items()])


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_passages(table(spark, data_dir, "documents"))
