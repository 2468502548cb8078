"""Encoding and decoding with a BPE vocabulary, through an index of where pairs of symbols occur.

The distinct words of a batch lie in one array of symbols. Every mergeable pair
is mapped to all of its positions. The pair with the lowest rank is merged at all
of them at once, the lists of the pairs around them are brought up to date, and so
on until no pair is left. Merging rank by rank equals merging word by word because
a merge can only create pairs of higher rank.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from country_panel.llm.storage import table

CACHED_WORDS = 400_000
CHUNK_CHARS = 8 << 20


def _byte_letters() -> str:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


class Vocabulary:
    """A byte-level BPE vocabulary whose words end in a marked symbol, read from a tokenizer's JSON text."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + self.end] for c in letters])
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges])
        born = {int(t): rank for rank, t in enumerate(self.merged)}
        if len(born) < len(merges) or any(born.get(ids[x], -1) >= rank for rank, pair in enumerate(merges) for x in pair):
            raise ValueError("a merge must create a new symbol from symbols of lower rank")
        self.size = max(self.tokens) + 1
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        self.rank_order = np.argsort(pairs)
        self.pairs = pairs[self.rank_order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or -1."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_order[at], -1)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, none of them empty."""
        data = [w.encode("utf-8") for w in words]
        ends = np.cumsum([len(d) for d in data])
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        after = np.arange(1, len(raw) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(raw) - 1)
        before[np.concatenate(([0], ends[:-1]))] = -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            ranks = self.ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, part in zip(ranks[cuts].tolist(), np.split(at, cuts[1:])):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(part)

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[(symbols[at] >= 0) & (after[at] >= 0)]
            at = at[self.ranks(symbols[at], symbols[after[at]]) == rank]
            if len(at) and symbols[at[0]] == symbols[after[at[0]]]:
                at = self._leftmost(at, after)
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = after[gone]
            follows = after[at] >= 0
            before[after[at][follows]] = at[follows]
            index(np.unique(np.concatenate((at[follows], before[at][before[at] >= 0]))))
        kept = symbols >= 0
        return np.split(symbols[kept], np.cumsum(kept)[ends[:-1] - 1])

    @staticmethod
    def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a run of one symbol, every other from the left."""
        chained = np.zeros(len(at), bool)
        chained[1:] = after[at[:-1]] == at[1:]
        run_start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
        return at[(np.arange(len(at)) - run_start) % 2 == 0]


def _lowered(text: str) -> str:
    """NFC, then each character in lower case by itself, so that a final sigma stays a plain one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Encoder:
    """Encodes whole texts; each distinct word is merged once and remembered with its written ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.written = {str(i): t for i, t in vocabulary.tokens.items()}
        self.known: dict[str, str] = {}

    def pieces(self, text: str) -> list[str]:
        """The words of a text; special tokens stand between them as they are."""
        out: list[str] = []
        for i, part in enumerate(self.vocabulary.split_special.split(text)):
            out += [part] if i % 2 else self.vocabulary.words.findall(_lowered(part))
        return out

    def learn(self, texts: list[list[str]]) -> None:
        """Merge the words not seen before; if too many are remembered, start again with those of these texts."""
        wanted = set().union(*texts)
        if len(self.known) + len(wanted) > CACHED_WORDS:
            self.known = {}
        special = self.vocabulary.special
        new = [w for w in wanted if w not in self.known and w not in special]
        if new:
            self.known.update(zip(new, (" ".join(map(str, ids.tolist())) for ids in self.vocabulary.encode_words(new))))
        self.known.update({w: str(special[w]) for w in wanted & special.keys()})

    def encode(self, texts: list[str | None]) -> Iterator[str]:
        """The ids of each text, joined by one space."""
        split = [self.pieces(t or "") for t in texts]
        self.learn(split)
        for words in split:
            yield " ".join(map(self.known.__getitem__, words))

    def decode(self, ids: str) -> str:
        """The tokens of written ids, joined by one space, as for a tokenizer that names no decoder."""
        return " ".join(map(self.written.__getitem__, ids.split()))


@lru_cache(1)
def _encoder(content: str) -> Encoder:
    return Encoder(Vocabulary(content))


def _round_trip(content: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        for batch in batches:
            texts, rows, first = batch.column("text").to_pylist(), [], 0
            while first < len(texts):
                last, held = first, 0
                while last < len(texts) and held < CHUNK_CHARS:
                    held += len(texts[last] or "")
                    last += 1
                for ids in encoder.encode(texts[first:last]):
                    text = encoder.decode(ids)
                    rows.append((ids.count(" ") + (ids != ""), sha256(ids.encode()).hexdigest(), sha256(text.encode()).hexdigest()))
                first = last
            n, ids_digest, text_digest = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def round_trips(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every whole text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the ids joined by one space and of the decoded text. A null
    or empty text has no tokens. Letters, digits and lower case are those of the
    Unicode version that Python has.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = file.read()
    return docs.select("doc_id", "text").mapInArrow(
        _round_trip(content), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the word-based vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return round_trips(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
