"""An interpolated modified Kneser-Ney n-gram model of a corpus, and the probability of whole texts under it.

Spark counts words, then runs of ``order`` words. All runs with the same next-to-last
word meet in one block, and with them all shorter runs that they contain and that end
alike, so that block finishes the counts of every length by itself. Only the runs of
the few most frequent words are spread over blocks and meet again for each length.
The model is a set of sorted arrays in the shared folder: word hashes, whose places
are the word numbers, and hashes of runs with their counts. Tasks map these files into
memory and read only the pages they need, so a model may be much larger than a worker's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.labelled import fold
from country_panel.llm.packed import gathered, packed_blocks
from country_panel.llm.storage import table, text_bytes
from country_panel.llm.words import chunks, hashed_words, mix, sums_each
from country_panel.session import new_run_dir

END = np.uint64(0x5851F42D4C957F2D)
BLOCK_TEXT_BYTES = 12 << 20
FLUSH_TOKENS = 2_000_000
CHUNK = 4 << 20
LARGE = 255
ORDER = 3
# Of a run: its count, its followers seen once, twice and more often, and the sum of their counts.
COUNT, MORE, TOTAL = 0, 3, 4
# On its way to the last step: a word and how many different words stand before it.
TAIL = 5

STORED = pa.schema([("block", pa.int32()), ("words", pa.int64()), ("tokens", pa.int64()), ("common", pa.list_(pa.int64()))])


class Model(NamedTuple):
    """Where the arrays are, and the figures that hold for the whole corpus.

    ``offsets`` has the number of the first word of each word block, and the number of words last.
    ``discounts`` has a row for each length of runs; ``seen`` is the sum of the words' counts of predecessors.
    """

    folder: str
    blocks: int
    offsets: np.ndarray
    tokens: int
    frequent: np.ndarray
    order: int
    discounts: np.ndarray
    seen: int
    free: float


def mounted(folder: str) -> str:
    """The local path of a shared folder; memory-mapped files need one that is mounted on every machine."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the shared folder must be mounted as a file system to map files from it: {folder}")
    return url.path


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array whole or not at all; a repeated task writes the same content again."""
    part = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, f"{folder}/{name}.npy")


@lru_cache(4096)
def _mapped(folder: str, name: str) -> np.ndarray:
    return np.load(f"{folder}/{name}.npy", mmap_mode="r")


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk: hashes of all words with an end after each document, and the documents' bounds."""
    for chunk in chunks(texts, CHUNK):
        words, bounds = hashed_words(chunk)
        yield np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _split_by(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each word hash; blocks are equal ranges, so their order is that of the hashes."""
    return ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)


def _count_words(blocks: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        held, n = [], 0
        for batch in batches:
            for tokens, _ in _tokens(batch.column("text")):
                held.append(tokens)
                n += len(tokens)
                if n > FLUSH_TOKENS:
                    yield counted(held)
                    held, n = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return _split_by(words, blocks), words, counts

    return lambda batches: packed_blocks(entries(batches))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts.astype(np.int64), first)


def _store_words(folder: str, common: float):
    """Write a block's words and counts; return how many there are, and the common ones by place and count."""

    def run(group: pa.Table) -> pa.Table:
        block = group["block"][0].as_py()
        words, counts = _summed(*gathered(group, np.uint64, np.int64))
        _save(folder, f"words-{block}", words)
        _save(folder, f"counts-{block}", counts)
        row = {"block": block, "words": len(words), "tokens": int(counts.sum()), "common": np.flatnonzero(counts > common).tolist()}
        return pa.Table.from_pylist([row], STORED)

    return run


def word_numbers(model: Model, words: np.ndarray) -> np.ndarray:
    """The number of each of the ascending ``words``, or -1 if it is not in the corpus."""
    out, cuts = np.full(len(words), -1), np.searchsorted(_split_by(words, model.blocks), np.arange(model.blocks + 1))
    for block, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b and model.offsets[block] < model.offsets[block + 1]:
            known = _mapped(model.folder, f"words-{block}")
            at = np.minimum(np.searchsorted(known, words[a:b]), len(known) - 1)
            out[a:b] = np.where(known[at] == words[a:b], at + model.offsets[block], -1)
    return out


def _key(run: list[np.ndarray]) -> np.ndarray:
    key = np.zeros(len(run[0]), np.uint64)
    for numbers in run:
        key = mix(key + numbers.astype(np.int64).view(np.uint64) + np.uint64(2))
    return key


def _home(model: Model, run: list[np.ndarray], met_by: np.ndarray) -> np.ndarray:
    """The block of each run: that of the word ``met_by``, or for frequent words one of as many further blocks."""
    spread = np.isin(met_by, model.frequent)
    block = mix(np.where(spread, _key(run), _key([met_by]))) % np.uint64(model.blocks)
    return (block.astype(np.int64) + model.blocks * spread).astype(np.int32)


def _counts_home(model: Model, run: list[np.ndarray]) -> np.ndarray:
    """Where a run's count is; a single word's is never spread."""
    return _home(model, run, run[-2]) if len(run) > 1 else (mix(_key(run)) % np.uint64(model.blocks)).astype(np.int32)


def _followers_home(model: Model, run: list[np.ndarray]) -> np.ndarray:
    """Where the figures on a run's followers are."""
    return _home(model, run, run[-1])


def _number_type(model: Model) -> type:
    return np.int32 if model.offsets[-1] < 1 << 31 else np.int64


def _runs(numbers: np.ndarray, order: int) -> list[np.ndarray]:
    """For each number but the first, which is an end: the ``order`` - 1 before it in its text, with ends before those, and itself."""
    end, run = numbers[0], [numbers[1:]]
    for back in range(1, order):
        before = np.concatenate((np.full(back - 1, end), numbers[:-back]))[: len(numbers) - 1]
        run.insert(0, np.where(run[0] == end, end, before) if back > 1 else before)
    return run


def _count_runs(model: Model):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        held, n = [], 0
        for batch in batches:
            for tokens, _ in _tokens(batch.column("text")):
                words, which = np.unique(np.concatenate(([END], tokens)), return_inverse=True)
                held.append([x.astype(_number_type(model)) for x in _runs(word_numbers(model, words)[which], model.order)])
                n += len(tokens)
                if n > FLUSH_TOKENS:
                    yield counted(held)
                    held, n = [], 0
        if held:
            yield counted(held)

    def counted(held: list[list[np.ndarray]]) -> tuple[np.ndarray, ...]:
        run = [np.concatenate(x) for x in zip(*held)]
        _, first, counts = np.unique(_key(run), return_index=True, return_counts=True)
        run = [x[first] for x in run]
        return _counts_home(model, run), *run, counts.astype(np.uint32)

    return lambda batches: packed_blocks(entries(batches))


def _halved(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's bucket, from its first ``bits`` bits, and the 32 bits after them."""
    return (keys >> np.uint64(1) >> np.uint64(63 - bits)).astype(np.int64), (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


def _save_keys(folder: str, name: str, keys: np.ndarray) -> None:
    """Write ascending keys in buckets of some ten, each key by the 32 bits that follow those of its bucket.

    Two keys of a block are taken for one another with a probability of less than 2**-28.
    """
    bits = max(0, len(keys).bit_length() - 4)
    buckets, rests = _halved(keys, bits)
    _save(folder, name, rests)
    _save(folder, f"starts-{name}", np.searchsorted(buckets, np.arange((1 << bits) + 1)).astype(np.uint32))


def _places(folder: str, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the ``keys`` is, and whether it is there at all, by halving all their buckets at once."""
    rests, starts = _mapped(folder, name), _mapped(folder, f"starts-{name}")
    bucket, rest = _halved(keys, (len(starts) - 1).bit_length() - 1)
    low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    high = end
    while (low < high).any():
        middle = (low + high) // 2
        less = (low < high) & (rests[np.minimum(middle, len(rests) - 1)] < rest)
        low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
    return low, (low < end) & (rests[np.minimum(low, len(rests) - 1)] == rest)


def _save_values(folder: str, name: str, codes: np.ndarray, exact: np.ndarray) -> None:
    """Write a byte for each value, and by place the few that do not fit one."""
    _save(folder, f"codes-{name}", codes.astype(np.uint8))
    large = np.flatnonzero(codes == LARGE)
    _save(folder, f"large-{name}", np.column_stack([large, exact[large]]).astype(np.int64))


def _exact_at(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    large = _mapped(folder, f"large-{name}")
    return large[np.searchsorted(large[:, 0], at), 1:]


def _counts_at(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    codes = _mapped(folder, f"codes-{name}")[at]
    counts, large = codes.astype(np.float64)[:, None], codes == LARGE
    counts[large] = _exact_at(folder, name, at[large])
    return counts


def _followers_at(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    codes = _mapped(folder, f"codes-{name}")[at]
    once, twice = codes % 16, codes // 16
    figures, large = np.column_stack([once, twice, 0 * once, once + 2.0 * twice]), codes == LARGE
    figures[large] = _exact_at(folder, name, at[large])
    return figures


def _distinct(run: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The ascending keys of all different runs, those runs, and which of them each given run is."""
    keys, first, which = np.unique(_key(run), return_index=True, return_inverse=True)
    return keys, [x[first] for x in run], which


def _save_runs(model: Model, block: int, run: list[np.ndarray], keys: np.ndarray, counts: np.ndarray) -> None:
    name = f"runs-{len(run)}-{block}"
    _save_keys(model.folder, name, keys)
    _save_values(model.folder, name, np.minimum(counts, LARGE), counts)
    _save(model.folder, f"seen-{len(run)}-{block}", np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:], counts.sum()))


def _save_followers(model: Model, block: int, length: int, keys: np.ndarray, figures: np.ndarray) -> None:
    """Most runs have a few followers seen once or twice, whose numbers fit a byte and tell the sum too."""
    name, (once, twice, more, _) = f"followers-{length}-{block}", figures.T
    _save_keys(model.folder, name, keys)
    _save_values(model.folder, name, np.where((more == 0) & (once < 16) & (twice < 15), once + 16 * twice, LARGE), figures)


def _followers(run: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For each run without its last word: how many followers it has by count, up to ``MORE``, and their sum."""
    keys, contexts, which = _distinct(run[:-1])
    by_count = np.bincount(which * MORE + np.minimum(counts, MORE) - 1, minlength=len(keys) * MORE).reshape(-1, MORE)
    return keys, contexts, np.column_stack([by_count, np.bincount(which, counts, len(keys)).astype(np.int64)])


def _store_runs(model: Model, length: int):
    """Write a block's runs of this length; pass on what is still missing for runs that are one word shorter.

    The longest runs count how often they occur, all others how many different words stand before them.
    """
    number = _number_type(model)

    def store(group: pa.Table) -> pa.Table:
        block = group["block"][0].as_py()
        if length == model.order:
            *run, counts = gathered(group, *[number] * length, np.uint32)
            told = spread(block, run, counts) if block >= model.blocks else tails(finished(block, run, counts))
        else:
            *run, kinds, values = gathered(group, *[number] * length, np.uint8, np.int64)
            part = lambda wanted: ([x[wanted] for x in run], values[wanted])
            told = [(np.zeros(0, np.int32), *[np.zeros(0, number)] * max(1, length - 1), np.zeros(0, np.uint8), np.zeros(0, np.int64))]
            if (kinds == TAIL).any():
                told += tails(part(kinds == TAIL))
            if (kinds == COUNT).any():
                told += spread(block, *part(kinds == COUNT))
            of_followers = (kinds != TAIL) & (kinds != COUNT)
            if of_followers.any():
                keys, _, which = _distinct(part(of_followers)[0])
                places = which * TOTAL + kinds[of_followers] - 1
                figures = np.bincount(places, values[of_followers], len(keys) * TOTAL).astype(np.int64).reshape(-1, TOTAL)
                _save_followers(model, block, length, keys, figures)
        if length == 1:
            return pa.table({"block": pa.array([block], pa.int32())})
        batches = list(packed_blocks(iter(told)))
        names = ["block", *(f"c{i}" for i in range(length + 1))]
        schema = pa.schema([(n, pa.binary() if i else pa.int32()) for i, n in enumerate(names)])
        return pa.Table.from_batches(batches, schema)

    def summed(run: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        keys, run, which = _distinct(run)
        return keys, run, np.bincount(which, counts, len(keys)).astype(np.int64)

    def finished(block: int, run: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Write all lengths of two and more; what remains are last words with their numbers of predecessors."""
        keys, run, counts = summed(run, counts)
        while len(run) > 1:
            _save_runs(model, block, run, keys, counts)
            contexts, _, figures = _followers(run, counts)
            _save_followers(model, block, len(run) - 1, contexts, figures)
            del contexts, figures
            keys, run, which = _distinct(run[1:])
            counts = np.bincount(which)
        return run, counts

    def tails(found: tuple[list[np.ndarray], np.ndarray]) -> list[tuple[np.ndarray, ...]]:
        run, counts = [found[0][-1]] * max(1, length - 1), found[1]
        kind = COUNT if length == 2 else TAIL
        return [(_counts_home(model, run[:1]), *run, np.full(len(counts), kind, np.uint8), counts.astype(np.int64))]

    def spread(block: int, run: list[np.ndarray], counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Write this length only; the shorter runs of frequent words meet in blocks of their own."""
        keys, run, counts = summed(run, counts)
        _save_runs(model, block, run, keys, counts)
        if length == 1:
            return []
        _, contexts, figures = _followers(run, counts)
        home, told = _followers_home(model, contexts), []
        for i, values in enumerate(figures.T):
            some = values > 0
            told.append((home[some], *(x[some] for x in contexts), np.full(some.sum(), i + 1, np.uint8), values[some]))
        _, shorter, which = _distinct(run[1:])
        return [*told, (_counts_home(model, shorter), *shorter, np.full(len(shorter[0]), COUNT, np.uint8), np.bincount(which).astype(np.int64))]

    return store


def _seen(model: Model):
    """How many runs of each length have counts of 1, 2, 3, 4 and more, and the sum of all counts, over a task's blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((model.order, 6), np.int64)
        for batch in batches:
            for block in batch.column("id").to_pylist():
                for length in range(1, model.order + 1):
                    if os.path.exists(f"{model.folder}/seen-{length}-{block}.npy"):
                        total[length - 1] += np.load(f"{model.folder}/seen-{length}-{block}.npy")
        yield pa.record_batch([pa.array([total.ravel().tolist()], pa.list_(pa.int64()))], ["seen"])

    return run


def discounts(times: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many things occur 1, 2, 3 and 4 times.

    Small corpora can lack some of these; then the discount stays within half of one and the count itself.
    """
    n1, n2, n3, n4 = (max(float(x), 1e-9) for x in times)
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0, *(float(np.clip(d, 0.5, k - 0.05)) for k, d in enumerate(raw, 1))])


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count the words and runs of up to ``order`` words of all whole texts and store the model in the shared folder."""
    if order < 2:
        raise ValueError("a model needs runs of at least two words")
    texts = docs.select("text")
    folder = mounted(new_run_dir(docs.sparkSession, "language-model"))
    os.makedirs(folder)
    size = text_bytes(texts)
    blocks = 1 + size // BLOCK_TEXT_BYTES
    stored = (
        texts.mapInArrow(_count_words(blocks), "block int, c0 binary, c1 binary").groupBy("block")
        .applyInArrow(_store_words(folder, size / 6 / blocks / 4), "block int, words long, tokens long, common array<long>").collect()
    )
    words = np.zeros(blocks, np.int64)
    words[[r.block for r in stored]] = [r.words for r in stored]
    offsets = np.concatenate(([0], np.cumsum(words)))
    frequent = np.array(sorted(int(offsets[r.block]) + x for r in stored for x in r.common), np.int64)
    model = Model(folder, blocks, offsets, sum(r.tokens for r in stored), frequent, order, np.zeros((order, 4)), 0, 1.0)

    def columns(n: int) -> str:
        return ", ".join(["block int", *(f"c{i} binary" for i in range(n))])

    rows = texts.mapInArrow(_count_runs(model), columns(order + 1))
    for length in range(order, 0, -1):
        rows = rows.groupBy("block").applyInArrow(_store_runs(model, length), columns(length + 1) if length > 1 else "block int")
    rows.count()
    parts = docs.sparkSession.range(2 * blocks).mapInArrow(_seen(model), "seen array<long>").collect()
    seen = np.sum([np.zeros(order * 6, np.int64), *(r.seen for r in parts)], 0).reshape(order, 6)
    taken = np.array([discounts(x[:4]) for x in seen])
    free = taken[0, 1:] @ [seen[0, 0], seen[0, 1], seen[0, 2:5].sum()]
    total = int(seen[0, 5])
    return model._replace(discounts=taken, seen=total, free=float(free) / total if total else 1.0)


def _word_counts(model: Model, numbers: np.ndarray) -> np.ndarray:
    """How often the words of these ascending ``numbers`` occur, 0 for those that are not in the corpus."""
    out, cuts = np.zeros(len(numbers)), np.searchsorted(numbers, model.offsets)
    for block, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            out[a:b] = _mapped(model.folder, f"counts-{block}")[numbers[a:b] - model.offsets[block]]
    return out


def _looked_up(model: Model, keys: np.ndarray, home: np.ndarray, name: str, width: int, values_at) -> np.ndarray:
    """The values stored with each of the ascending ``keys`` in its block, 0 for those that are not there."""
    out, order = np.zeros((len(keys), width)), np.argsort(home, kind="stable")
    blocks, starts = np.unique(home[order], return_index=True)
    for block, wanted in zip(blocks.tolist(), np.split(order, starts[1:])):
        if os.path.exists(f"{model.folder}/{name}-{block}.npy"):
            at, found = _places(model.folder, f"{name}-{block}", keys[wanted])
            out[wanted[found]] = values_at(model.folder, f"{name}-{block}", at[found])
    return out


def _values(model: Model, run: list[np.ndarray]) -> np.ndarray:
    """Each run's count and the figures on its followers, 0 if it is not in the corpus; the longest runs have a count only."""
    length = len(run)
    keys, run, which = _distinct(run)
    values = _looked_up(model, keys, _counts_home(model, run), f"runs-{length}", 1, _counts_at)
    if length < model.order:
        followers = _looked_up(model, keys, _followers_home(model, run), f"followers-{length}", TOTAL, _followers_at)
        values = np.column_stack([values, followers])
    return values[which]


def token_scores(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token after an end or other tokens: whether it is known, its base and its model log10 probability."""
    words, which = np.unique(np.concatenate(([END], tokens)), return_inverse=True)
    numbers = word_numbers(model, words)
    order = np.argsort(numbers, kind="stable")
    counts = np.zeros(len(words))
    counts[order] = _word_counts(model, numbers[order])
    vocabulary = int(model.offsets[-1])
    base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (vocabulary + 1)))

    def left(counts: np.ndarray, length: int) -> np.ndarray:
        return counts - model.discounts[length - 1][np.minimum(counts, 3).astype(int)]

    run, right = _runs(numbers[which], model.order), which[1:]
    first = (which[:-1] == which[0])[:, None]
    own = _values(model, [numbers])[right]
    # What the discounts take from the words' shares goes to all words and one unknown word alike.
    share = left(own[:, COUNT], 1) / max(1, model.seen) + model.free / (vocabulary + 1)
    for length in range(2, model.order + 1):
        # The context is the run that ends one word earlier, or only ends where a text begins.
        context = np.where(first, _values(model, [numbers[which[:1]]] * (length - 1)), np.roll(own, 1, 0))
        own = _values(model, run[-length:])
        total, taken = context[:, TOTAL], context[:, 1 : MORE + 1] @ model.discounts[length - 1][1:]
        share = np.where(total > 0, (left(own[:, COUNT], length) + taken * share) / np.maximum(total, 1), share)
    return counts[right] > 0, base[right], np.log10(share)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
            for tokens, bounds in _tokens(batch.column("text")):
                known, base, score = token_scores(model, tokens)
                parts.append((np.diff(bounds), sums_each(known.astype(np.int64), bounds), sums_each(base, bounds), sums_each(score, bounds)))
            n, known, base, score = (np.concatenate(x) for x in zip(*parts))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, (n, known, base, score))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity`` of every whole text.

    Scores are log10 probabilities of the words and an end: ``base_score`` from
    smoothed word frequencies, ``score`` from the model. Null and empty texts are
    an end only. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text").mapInArrow(
        _score(model), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return rows.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    rows = scored(docs, train(docs.where(fold(5) != 1)))
    return rows.select("doc_id", (fold(5) == 1).alias("held_out"), *rows.columns[1:])
