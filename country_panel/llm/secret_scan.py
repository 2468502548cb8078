"""Secrets in texts: known forms of keys, and values next to credential words that are hard to guess.

How hard a value is to guess is the cost of the cheapest way to put it together
from common words, dates, repeats, keyboard walks and characters tried one by one.
"token: information" is one common word and cheap; a generated key is not.
Common words are those that the corpus itself has most often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.storage import table, written

# Known forms by kind: the pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
GUESSED = "guess"
# A credential word, what links it to its value, and the value; or the password inside an address.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[ _-]?key|authorization|bearer)"""
    r"""["']?(?:\s{0,3}(?:[:=]|=>|is|are)\s{0,3}|\s)(?:bearer |basic )?["'`]?([^\s"'`<>,;]{6,})"""
    r"""|://[^\s/:@]+:([^\s/@]{6,})@""", re.I | re.A,
)
# Linear-time patterns that find the few texts worth a closer look.
MAY_HOLD = r"pass|pwd|secret|token|credential|key|authorization|bearer|://[^\s/:@]+:[^\s/@]+@"
MAY_HOLD_EXACT = r"AKIA|[0-9a-f]{32}"

# Values that take at least ten to this power guesses count as secrets.
HARD = 10.0
# Words that make up this share of all words are common, so there are 100,000 at most.
COMMON_SHARE = 1e-5
LONGEST_WORD, LONGEST_SPAN = 24, 64
KIND = log10(5)
DATE = log10(365 * 120)
DATES = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d|(?:19|20)\d\d)")
# Rows of keys from left to right, each half a key further right, and the letters and digits in order.
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "0123456789")
# Characters that are written for letters.
LOOKALIKES = str.maketrans({"0": "o", "1": "l", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})


def _neighbours() -> dict[str, set[str]]:
    """For each character, those that a finger or a count reaches next."""
    out: dict[str, set[str]] = {}
    at = {c: (x, y) for y, row in enumerate(KEYBOARD) for x, c in enumerate(row)}
    for c, (x, y) in at.items():
        near = {(x - 1, y), (x + 1, y), (x, y - 1), (x + 1, y - 1), (x, y + 1), (x - 1, y + 1)}
        out[c] = {d for d, place in at.items() if place in near}
    for row in ALPHABETS:
        for a, b in zip(row, row[1:]):
            out[a].add(b)
            out[b].add(a)
    return out


NEIGHBOURS = _neighbours()


def _alphabet(value: str) -> float:
    """The cost of one character tried at random: the size of the character classes that ``value`` draws on."""
    classes = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26), (lambda c: not c.isalnum(), 33))
    return log10(sum(size for test, size in classes if any(map(test, value))) or 100)


def _case_cost(word: str) -> float:
    """Capitals add nothing to guess if there are none, one bit if all or only the first, and one for each otherwise."""
    capitals = sum(map(str.isupper, word))
    return log10(2) * (capitals if 0 < capitals < len(word) and not (capitals == 1 and word[0].isupper()) else capitals > 0)


def guess_cost(value: str, ranks: dict[str, int], enough: float = float("inf")) -> float:
    """How many guesses the cheapest segmentation of ``value`` takes, as a power of ten.

    ``ranks`` has common words in lower case, the most common from 1. Segments are at
    most ``LONGEST_SPAN`` characters, so no way past the last so many positions exists;
    once all of those cost ``enough``, the rest cannot make the value cheaper, and it is left unread.
    """
    single, lower = _alphabet(value[: 4 * LONGEST_SPAN]), value.lower()
    plain = lower.translate(LOOKALIKES)
    if len(lower) != len(value):  # some capitals have two small letters
        lower = plain = value
    best = [0.0]
    walk, periods = 1, [0] * 7
    for end in range(1, len(value) + 1):
        # Each character tried on its own adds to the segment before; a new segment also costs its kind.
        cost = best[end - 1] + single + (KIND if end == 1 else 0)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            for word, more in ((lower[start:end], 0.0), (plain[start:end], log10(2))):
                rank = ranks.get(word)
                if rank:
                    cost = min(cost, best[start] + KIND + more + log10(rank + 1) + _case_cost(value[start:end]))
        if value[end - 1].isdigit():
            for size in (4, 6, 8, 10):
                if size <= end and DATES.fullmatch(value, end - size, end):
                    cost = min(cost, best[end - size] + KIND + DATE)
        last = lower[end - 1]
        walk = walk + 1 if end > 1 and last in NEIGHBOURS.get(lower[end - 2], ()) else 1
        for size in range(3, min(walk, LONGEST_SPAN) + 1):
            cost = min(cost, best[end - size] + KIND + log10(47) + log10(3) * (size - 1) / 2)
        for period in range(1, 7):
            periods[period] = periods[period] + 1 if end > period and value[end - 1] == value[end - 1 - period] else 0
            size = min(periods[period] + period, LONGEST_SPAN)
            if size >= max(3, 2 * period):
                cost = min(cost, best[end - size] + KIND + single * period + log10(size))
        best.append(cost)
        if end >= LONGEST_SPAN and min(best[-LONGEST_SPAN:]) >= enough:
            return enough
    return best[-1]


def found_secrets(text: str, ranks: dict[str, int], hard: float = HARD) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all secrets in a text, in order; values that a known form covers are not listed again."""
    spans = []
    for kind, (pattern, group, least) in FORMS.items():
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        end = start + len(text[start:end].rstrip(".:!?)]}"))
        if end - start >= 6 and not any(a <= start and end <= b for a, _, b in spans) and guess_cost(text[start:end], ranks, hard) >= hard:
            spans.append((start, GUESSED, end))
    order = [*FORMS, GUESSED]
    return sorted(spans, key=lambda s: (s[0], order.index(s[1])))


def common_words(docs: DataFrame, share: float = COMMON_SHARE) -> dict[str, int]:
    """The words that make up at least ``share`` of all words of three letters and more, ranked from 1."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where(F.length("word").between(3, LONGEST_WORD))
    counts = written(words.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    least = (counts.agg(F.sum("n")).first()[0] or 0) * share
    common = sorted((-r.n, r.word) for r in counts.where(F.col("n") >= least).collect())
    return {word: i for i, (_, word) in enumerate(common, 1)}


def _scanned(ranks: dict[str, int], hard: float):
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            close = pc.or_(pc.match_substring_regex(texts, MAY_HOLD, ignore_case=True), pc.match_substring_regex(texts, MAY_HOLD_EXACT))
            found = [found_secrets(t.as_py(), ranks, hard) if c else [] for t, c in zip(texts, close.to_pylist())]
            rows = pa.array([[dict(zip(("start", "kind", "end"), s)) for s in spans] for spans in found], pa.list_(span))
            yield pa.record_batch([batch.column("doc_id"), rows], ["doc_id", "spans"])

    return run


def secrets(docs: DataFrame, ranks: dict[str, int] | None = None, hard: float = HARD) -> DataFrame:
    """``doc_id, spans`` of every whole text; spans are ``start, kind, end`` in code points, in order of start.

    Kinds are the known forms ``assign``, ``access`` and ``hex``, and ``guess`` for other
    values beside credential words that take 10^``hard`` guesses or more. Common words
    come from all ``docs`` unless given. Null and empty texts have no spans; repeated
    rows and rows without an id are scanned like all others. Other columns are ignored.
    """
    ranks = common_words(docs) if ranks is None else ranks
    return docs.select("doc_id", "text").mapInArrow(
        _scanned(ranks, hard), "doc_id long, spans array<struct<start: long, kind: string, end: long>>"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of secrets of each known form, their digest, and where all secrets are."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != GUESSED)
    return secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, FORMS), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
