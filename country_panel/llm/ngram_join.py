"""Documents linked by the Jaccard similarity of their word 5-grams, as a blocked sparse matrix product.

Documents are rows and n-grams are columns of an incidence matrix A; A times its
transpose counts what two documents share. Columns are dealt out in blocks, in
an order from rare to common. Size-derived bounds keep the product small:

* of n n-grams, any partner must share one of the first n - ceil(s*n) + 1, so only
  those are dealt out, and the common ones of copied passages hardly ever are;
* sizes of linked documents differ by the factor s at most;
* a document that shares fewer than s*n n-grams with its whole candidate group drops out,
  in groups too large for one task before any two documents are compared.

What remains are groups of candidates. In each, overlap counts are accumulated
over column blocks and compared with the threshold exactly. Documents with equal
n-gram sets act as one row, and linked groups are returned as spanning links, so
thousands of copies never become all of their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.components import connected_components
from country_panel.llm.memory import handing_back
from country_panel.llm.packed import Sent, gathered, pack, packed_blocks, unpack
from country_panel.llm.storage import small_enough, table, written
from country_panel.llm.words import chunks, distinct_each, hashed_words, mix, ngrams, sums_each

SIZE, PERCENT = 5, 80
SKETCH_BITS, SKETCH_BLOCKS = 22, 64
BLOCK_ENTRIES = HELD_ENTRIES = 750_000
TILE_DOCS, TILE_NGRAMS = 1024, 2_000_000

PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
                     ("block", pa.int32()), ("counts", pa.binary())])
PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: its documents, their distinct n-grams, bounds, and a key of each whole set."""
    for chunk in chunks(texts):
        values, bounds = distinct_each(*ngrams(*hashed_words(chunk), size))
        yield chunk.first, chunk.last, values, bounds, sums_each(mix(values + np.uint64(1)), bounds).view(np.int64)


def _profiles(size: int):
    """Each document's set size and key; then, per task, how often n-grams fall into each cell of a count sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for first, last, values, bounds, keys in _sets(batch.column("text"), size):
                np.add.at(sketch, (values >> np.uint64(64 - SKETCH_BITS)).view(np.int64), np.uint32(1))
                none = pa.nulls(last - first)
                yield pa.record_batch([batch.column("doc_id").slice(first, last - first), pa.array(np.diff(bounds)),
                                       pa.array(keys), none.cast(pa.int32()), none.cast(pa.binary())], schema=PROFILE)
        parts = np.split(sketch, SKETCH_BLOCKS)
        none = pa.nulls(SKETCH_BLOCKS).cast(pa.int64())
        yield pa.record_batch([none, none, none, pa.array(range(SKETCH_BLOCKS), pa.int32()), pa.array([pack(x) for x in parts])], schema=PROFILE)

    return run


def _summed(group: pa.Table) -> pa.Table:
    total = sum(unpack(x.as_py(), np.uint32).astype(np.int64) for x in group["counts"])
    rank = np.minimum(255, 8 * np.log2(total + 1)).astype(np.uint8)
    return pa.table({"block": group["block"].slice(0, 1), "ranks": pa.array([rank.tobytes()])})


def _first_columns(size: int, percent: int, ranks: np.ndarray, n_blocks: int):
    """The rarest n-grams of every distinct set, as many as the bound asks for, dealt into column blocks."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        sent = Sent()
        for batch in batches:
            for _, _, values, bounds, keys in _sets(batch.column("text"), size):
                rank = ranks[(values >> np.uint64(64 - SKETCH_BITS)).view(np.int64)].astype(np.uint64)
                ordered = (rank << np.uint64(56)) | (values & np.uint64((1 << 56) - 1))
                n = np.diff(bounds)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    ordered[a:b].sort()
                wanted = np.where((n > 0) & sent.new(keys), n - -(-percent * n // 100) + 1, 0)
                first = np.arange(len(values)) - np.repeat(bounds[:-1], n) < np.repeat(wanted, n)
                columns = ordered[first]
                yield (columns % np.uint64(n_blocks)).astype(np.int32), columns, np.repeat(keys, wanted), np.repeat(n, wanted).astype(np.int32)

    return lambda batches: packed_blocks(entries(batches), HELD_ENTRIES)


def candidates(percent: int):
    """Links between sets next to each other in size that share a column and may reach the threshold."""

    def run(group: pa.Table) -> pa.Table:
        columns, keys, sizes = gathered(group, np.uint64, np.int64, np.int32)
        order = np.lexsort((keys, sizes, columns))
        columns, keys, sizes = columns[order], keys[order], sizes[order].astype(np.int64)
        near = (columns[1:] == columns[:-1]) & (keys[1:] != keys[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
        a, b = np.minimum(keys[1:], keys[:-1])[near], np.maximum(keys[1:], keys[:-1])[near]
        once = np.unique(mix(a.view(np.uint64)) + b.view(np.uint64), return_index=True)[1]
        return pa.table([a[once], b[once]], schema=PAIR)

    return run


def _candidate_sets(size: int):
    """The n-gram set of each candidate text, after its other columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, values, bounds, keys in _sets(batch.column("text"), size):
                part = batch.slice(first, last - first).drop_columns(["text"])
                same = np.asarray(part.column("set_key")) == keys  # another text may carry the same id
                sets = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield part.append_column("ngrams", sets).filter(pa.array(same))

    return run


def _shared_columns(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that more than one set has, numbered in ascending order, each with the position of its set."""
    values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(values)
    values, rows = values[order], rows[order]
    new = np.append(True, values[1:] != values[:-1])
    shared = ~(new & np.append(new[1:], True))
    return rows[shared], np.cumsum(new[shared], dtype=np.int32) - 1


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the least position among those it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    least = np.arange(len(sets))
    rows, columns = _shared_columns(sets, sizes)
    able = np.flatnonzero(100 * np.bincount(rows, minlength=len(sets)) >= percent * sizes)
    if len(able) < 2:
        return least
    place = np.full(len(sets), -1)
    place[able] = np.arange(len(able))
    kept = place[rows] >= 0
    rows, columns = place[rows[kept]], columns[kept]
    overlap, width = np.zeros((len(able), len(able)), np.float32), min(int(columns[-1]) + 1, max(64, (4 << 20) // len(able)))
    for low in range(0, int(columns[-1]) + 1, width):
        a, b = np.searchsorted(columns, (low, low + width))
        incidence = np.zeros((len(able), width), np.float32)
        incidence[rows[a:b], columns[a:b] - low] = 1
        overlap += incidence @ incidence.T
    own = sizes[able].astype(np.float64)
    linked = np.stack([(100 + percent) * row.astype(np.float64) >= percent * (n + own) for row, n in zip(overlap, own)])
    np.fill_diagonal(linked, True)
    label = np.arange(len(able), dtype=np.int32)
    while True:
        lower = np.where(linked, label, np.int32(len(able))).min(1)
        if (lower == label).all():
            break
        label = lower
    least[able] = able[label]
    return least


def _verified(percent: int):
    def run(group: pa.Table) -> pa.Table:
        component, key = np.asarray(group["component"]), np.asarray(group["set_key"])
        order = np.lexsort((key, component))
        component, key = component[order], key[order]
        new = np.ones(len(order), bool)
        new[1:] = key[1:] != key[:-1]
        order, component, key = order[new], component[new], key[new]
        ngram_sets = group["ngrams"]
        out: list[tuple[np.ndarray, np.ndarray]] = [(key[:0], key[:0])]
        for rows in np.split(np.arange(len(order)), np.flatnonzero(np.diff(component)) + 1):
            if len(rows) > 1:
                least = linked_rows([np.frombuffer(ngram_sets[int(order[r])].as_buffer(), np.uint64) for r in rows], percent)
                moved = least != np.arange(len(rows))
                out.append((key[rows[moved]], key[rows[least[moved]]]))
        return pa.table([np.concatenate(x) for x in zip(*out)], schema=PAIR)

    return run


def _sizes_of_groups(members: DataFrame, *key: str) -> DataFrame:
    tiles = F.ceil(F.greatest(F.count("*") / TILE_DOCS, F.sum("n") / TILE_NGRAMS)).cast("int")
    return members.groupBy("component", *key).agg(tiles.alias("tiles"), F.sum("n").alias("n_group"))


def _dealt_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each set, dealt over the blocks of its group."""

    def entries() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for key, component, blocks, ngrams in zip(*(batch.column(c) for c in ("set_key", "component", "blocks", "ngrams"))):
                values = np.frombuffer(ngrams.as_buffer(), np.uint64)
                block = mix(values % np.uint64(blocks.as_py()) + mix(np.array([component.as_py()]).view(np.uint64)))
                yield (block >> np.uint64(33)).astype(np.int32), values, np.full(len(values), key.as_py())

    return packed_blocks(entries(), HELD_ENTRIES)


def _shared_ngrams(group: pa.Table) -> pa.Table:
    """How many n-grams of each set in a block another set has too."""
    columns, keys = gathered(group, np.uint64, np.int64)
    order = np.argsort(columns, kind="stable")
    same = np.diff(columns[order]) == 0
    keys, counts = np.unique(keys[order][np.append(same, False) | np.append(False, same)], return_counts=True)
    return pa.table({"set_key": keys, "shared": counts})


def sharing_enough(members: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``members`` without those of large groups that share too few n-grams with all others together to be linked.

    Chains of chance candidates make groups that grow faster than the number of documents.
    This sends each n-gram once, so that only what may be linked is sent to every tile.
    """
    large = written(_sizes_of_groups(members).where("tiles > 1"), "large-groups")
    if large.isEmpty():
        return members
    blocks = (1 + F.col("n_group") / BLOCK_ENTRIES).cast("int").alias("blocks")
    asked = written(members.join(large, "component").select("doc_id", "set_key", "component", blocks), "large-group-members")
    shared = (
        sets(asked).mapInArrow(handing_back(_dealt_ngrams), "block int, c0 binary, c1 binary")
        .groupBy("block").applyInArrow(handing_back(_shared_ngrams), "set_key long, shared long")
        .groupBy("set_key").agg(F.sum("shared").alias("shared"))
    )
    small = members.join(large, "component", "left_anti")
    able = members.join(large.select("component"), "component", "left_semi").join(shared, "set_key").where(100 * F.col("shared") >= percent * F.col("n"))
    return written(small.unionByName(able.select(*small.columns)), "able-members")


def in_tiles(members: DataFrame, percent: int) -> DataFrame:
    """All candidates, each with its tile of the group, the tiles to compare it with, and the bin that small groups share.

    The tiles of a large group hold sets of like size, and only those near enough in size to be linked are compared.
    """
    bins = 1 + (members.agg(F.sum("n")).first()[0] or 0) // TILE_NGRAMS
    # Sizes of linked sets are at most one class apart; the classes are a little wider, as logarithms are rounded.
    size_class = F.floor(F.log("n") / float(np.log(101 / percent))).cast("int")
    groups = _sizes_of_groups(members).select("component", (F.col("tiles") > 1).alias("large"))
    classed = members.join(groups, "component").withColumn("class", F.when(F.col("large"), size_class).otherwise(0))
    tiles = written(_sizes_of_groups(classed, "class").drop("n_group"), "group-tiles")
    numbered = lambda tile: F.col("class").cast("long") * (1 << 32) + tile
    near = tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "component", numbered(F.col("other")).alias("other"), F.explode(F.array(*[F.col("class") + step for step in (-1, 0, 1)])).alias("class")
    )
    others = tiles.join(near.groupBy("component", "class").agg(F.collect_list("other").alias("others")), ["component", "class"])
    return classed.join(others, ["component", "class"]).select(
        "doc_id", "set_key", "component", numbered(F.pmod(F.xxhash64("set_key"), "tiles")).alias("tile"), "others",
        F.when(F.col("large"), F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(bins))).alias("bin"),
    )


def verified_links(members: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links ``a, b`` that span what is linked in each group of candidates.

    ``members`` has ``doc_id, set_key, component, n``. ``sets`` adds ``ngrams`` to rows with ``doc_id`` and ``set_key``.
    """
    placed = written(in_tiles(sharing_enough(members, sets, percent), percent), "candidate-tiles")
    return (
        sets(placed).withColumn("other", F.explode("others"))
        .select("set_key", "component", "ngrams", "bin", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
        .groupBy("bin", "i", "j").applyInArrow(handing_back(_verified(percent)), "a long, b long")
    )


def near_duplicate_components(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their distinct word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    ``doc_id`` reachable by links. A text with fewer than ``size`` words has its
    whole sequence as its one n-gram. A text without words has none and is linked
    with nothing, nor is a row without ``doc_id``. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    profile = written(docs.mapInArrow(handing_back(_profiles(size)), "doc_id long, n_shingles long, set_key long, block int, counts binary"), "ngram-profiles")
    rows = profile.where("block is null").select("doc_id", "n_shingles", "set_key")
    sketch = profile.where("block is not null").select("block", "counts").groupBy("block").applyInArrow(handing_back(_summed), "block int, ranks binary")
    ranks = np.frombuffer(b"".join(r.ranks for r in sorted(sketch.collect())), np.uint8)
    if not len(ranks):
        ranks = np.zeros(1 << SKETCH_BITS, np.uint8)
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    n_blocks = 1 + total * (100 - percent) // 100 // BLOCK_ENTRIES

    links = written(
        docs.select("text").mapInArrow(handing_back(_first_columns(size, percent, ranks, n_blocks)), "block int, c0 binary, c1 binary, c2 binary")
        .groupBy("block").applyInArrow(handing_back(candidates(percent)), "a long, b long"),
        "ngram-candidates",
    )
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")
    )
    members = written(connected_components(links, "a", "b").withColumnRenamed("node", "set_key").join(classes, "set_key"), "ngram-groups")

    def sets(chosen: DataFrame) -> DataFrame:
        columns = chosen.drop("doc_id")
        texts = docs.join(small_enough(chosen), "doc_id").select("text", *columns.columns)
        return texts.mapInArrow(handing_back(_candidate_sets(size)), columns.withColumn("ngrams", F.lit(b"")).schema)

    links = written(verified_links(members, sets, percent), "ngram-links")
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    smallest = linked.join(classes, "set_key").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = linked.join(smallest, "component").select("set_key", F.col("component_id").alias("linked_id"))
    smallest = classes.join(grouped, "set_key", "left").select("set_key", F.coalesce("linked_id", "doc_id").alias("class_id"))
    return rows.join(smallest, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("class_id"))).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_components(table(spark, data_dir, "documents"))
