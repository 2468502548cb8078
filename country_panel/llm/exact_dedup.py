"""Exact duplicates through an extendible-hash index of whole texts on shared storage.

Texts are placed by the leading bits of a 64-bit hash. The directory starts
with one bucket; an overfull bucket is split by its next bit, and the directory
doubles when a split needs more bits than it has. Every bucket has one owner
task. It chains texts whose hashes collide and tells them apart by their bytes.
Each task first combines its own equal texts, so a text that makes up a third of
a corpus reaches its owner as one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.memory import handing_back
from country_panel.llm.storage import table, written

CELL_BITS = 16
BUCKET_BYTES = 32 << 20
MOST_BUCKETS = 1 << CELL_BITS
COMBINE_BYTES = 64 << 20
# What Python needs for an entry of a chain besides its text.
ENTRY_BYTES = 350

ENTRY = pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("bytes", pa.binary()),
                   ("last_id", pa.int64()), ("copies", pa.int64())])
INDEXED = pa.schema([("bucket", pa.int32()), ("key", pa.int64()), ("chain_place", pa.int32()),
                     ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])


def grow_directory(cell_bytes: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of each directory slot; slots stand for the leading bits of a hash.

    ``cell_bytes`` has the load under each of the finest prefixes, beyond which nothing is split.
    """
    finest = len(cell_bytes).bit_length() - 1
    slots, depth, buckets, pending = np.zeros(1, np.int32), 0, 1, [(0, 0)]
    while pending:
        prefix, bits = pending.pop()
        width = 1 << (finest - bits)
        if bits == finest or cell_bytes[prefix * width : (prefix + 1) * width].sum() <= capacity:
            continue
        if bits == depth:
            slots, depth = np.repeat(slots, 2), depth + 1
        right, span = 2 * prefix + 1, 1 << (depth - bits - 1)
        slots[right * span : (right + 1) * span] = buckets
        buckets += 1
        pending += [(2 * prefix, bits + 1), (right, bits + 1)]
    return slots


class Chains:
    """Texts by hash; those with the same hash form a chain and are compared byte by byte."""

    def __init__(self) -> None:
        self.by_key: dict[int, list[list]] = {}
        self.held = 0

    def add(self, key: int, text: bytes, last_id: int | None, copies: int) -> None:
        chain = self.by_key.setdefault(key, [])
        for entry in chain:
            if entry[0] == text:
                entry[1] = max((x for x in (entry[1], last_id) if x is not None), default=None)
                entry[2] += copies
                return
        chain.append([text, last_id, copies])
        self.held += len(text) + ENTRY_BYTES


def _combine(slots: np.ndarray):
    """Reduce a task's documents to one entry per distinct text, addressed to the owner of its bucket."""
    shift = 65 - len(slots).bit_length()

    def bucket(key: int) -> int:
        return int(slots[(key & (1 << 64) - 1) >> shift])

    def flushed(chains: Chains) -> pa.RecordBatch:
        rows = [(bucket(k), k, *entry) for k, chain in chains.by_key.items() for entry in chain]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), ENTRY)], schema=ENTRY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = Chains()
        for batch in batches:
            for doc_id, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                chains.add(key, text, doc_id, 1)
                if chains.held > COMBINE_BYTES:
                    yield flushed(chains)
                    chains = Chains()
        if chains.by_key:
            yield flushed(chains)

    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An owner's entries in hash order; only the chain of one hash is held at a time."""
    chains, bucket, rows = Chains(), 0, []

    def close() -> None:
        for key, chain in chains.by_key.items():
            rows.extend((bucket, key, i, last, n, sha256(text).hexdigest()) for i, (text, last, n) in enumerate(chain))

    def drained() -> pa.RecordBatch:
        out = pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), INDEXED)], schema=INDEXED)
        rows.clear()
        return out

    for batch in batches:
        for own, key, text, last_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if key not in chains.by_key:
                close()
                chains, bucket = Chains(), own
            chains.add(key, text, last_id, copies)
        if rows:
            yield drained()
    close()
    if rows:
        yield drained()


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The index: one row per distinct text with its largest ``doc_id``, its number of rows and its digest.

    Buckets hold about ``bucket_bytes`` of distinct text, or more where there would
    otherwise be over ``MOST_BUCKETS``. The table is written to the shared folder.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes"))
    keyed = texts.withColumn("key", F.xxhash64("bytes"))
    cells = (
        keyed.groupBy("key").agg(F.max(F.octet_length("bytes")).alias("size"))
        .groupBy(F.shiftrightunsigned("key", 64 - CELL_BITS).alias("cell")).agg(F.sum("size").alias("size"))
        .toPandas()
    )
    load = np.zeros(1 << CELL_BITS)
    load[cells["cell"].to_numpy(int)] = cells["size"].to_numpy(float)
    slots = grow_directory(load, max(bucket_bytes, load.sum() / MOST_BUCKETS))
    return written(
        keyed.mapInArrow(handing_back(_combine(slots)), "bucket int, key long, bytes binary, last_id long, copies long")
        .repartitionById(int(slots.max()) + 1, "bucket")
        .sortWithinPartitions("key")
        .mapInArrow(handing_back(_index), "bucket int, key long, chain_place int, keep_id long, group_size long, text_sha256 string"),
        "exact-index",
    )


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical; null counts as empty. Of equal texts
    the largest ``doc_id`` stays. Rows that repeat both id and text are all marked
    alike; a row without id stays only if no row with the same text has one.
    Other columns are ignored.
    """
    index = build_index(docs, bucket_bytes).select("text_sha256", "keep_id", "group_size")
    digests = docs.select("doc_id", F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return digests.join(index, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(table(spark, data_dir, "documents"))
