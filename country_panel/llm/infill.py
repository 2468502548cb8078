"""Fill-in-the-middle training texts: a text cut at two line ends, with the middle moved to the end.

A model that learns from such texts can write what stands between a given
beginning and a given end. All texts of a chunk are handled together as Arrow
arrays: their lines lie in one flat array beside the text that each belongs to,
their place in it decides their role, and each role's lines are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.storage import table
from country_panel.llm.words import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INFILL_PERCENT, SUFFIX_FIRST_PERCENT, SEED = 100, 50, 7
DRAWS = ["cut_a", "cut_b", "draw_infill", "draw_order"]
NOTHING, LINE_END = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())


def lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of all texts, each with its line end, and the text that each belongs to."""
    pieces = pc.split_pattern(texts, "\n")
    flat, parents = pieces.flatten(), np.asarray(pc.list_parent_indices(pieces))
    last = pa.array(np.diff(parents, append=len(texts)) > 0)
    flat = pc.binary_join_element_wise(flat, pc.if_else(last, NOTHING, LINE_END), NOTHING)
    full = pc.not_equal(flat, NOTHING)
    return flat.filter(full), parents[np.asarray(full)]


def _joined(flat: pa.Array, wanted: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The wanted lines of each text, of which there are ``counts``, as one string."""
    bounds = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(bounds, flat.filter(pa.array(wanted))), NOTHING)


def arranged(texts: pa.Array, cuts: np.ndarray, infill: np.ndarray, suffix_first: np.ndarray) -> dict[str, pa.Array]:
    """The columns ``n, form, prefix_chars, middle_chars, output``; ``cuts`` has two random numbers for each text."""
    flat, parents = lines(texts)
    n = np.bincount(parents, minlength=len(texts))
    first, second = np.sort(cuts % (n + 1), axis=0)
    ordinal = np.arange(len(flat)) - (np.cumsum(n) - n)[parents]
    in_prefix, in_suffix = ordinal < first[parents], ordinal >= second[parents]
    prefix = _joined(flat, in_prefix, first)
    middle = _joined(flat, ~in_prefix & ~in_suffix, second - first)
    suffix = _joined(flat, in_suffix, n - second)

    marked = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE)))
    plain, spm = pc.or_(marked, pa.array((n == 0) | ~infill)), pa.array(suffix_first)
    mark = lambda a, b: pc.if_else(spm, pa.scalar(a, texts.type), pa.scalar(b, texts.type))
    moved = pc.binary_join_element_wise(
        mark(SUFFIX, PREFIX), pc.if_else(spm, suffix, prefix), mark(PREFIX, SUFFIX), pc.if_else(spm, prefix, suffix),
        pa.scalar(MIDDLE, texts.type), middle, NOTHING,
    )
    chars = lambda part: pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64()))
    return {
        "n": pa.array(n, pa.int64()), "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "prefix_chars": chars(prefix), "middle_chars": chars(middle), "output": pc.if_else(plain, texts, moved).cast(pa.string()),
    }


def _arranged(infill_percent: int, suffix_first_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                part = batch.slice(chunk.first, chunk.last - chunk.first)
                texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
                a, b, infill, order = (np.asarray(part.column(c)) for c in DRAWS)
                columns = arranged(texts, np.stack([a, b]), infill % 100 < infill_percent, order % 100 < suffix_first_percent)
                yield pa.record_batch({"doc_id": part.column("doc_id"), **columns})

    return run


def infilled(
    docs: DataFrame, infill_percent: int = INFILL_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED,
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every whole text.

    ``n`` counts its lines. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain``, which leaves the text as it is: so are empty and null
    texts, texts that contain one of the marks, and those that the share
    ``infill_percent`` leaves out. All choices follow from ``seed`` and ``doc_id``, so
    repeated rows come out alike, and so do all rows without an id. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(c) for i, c in enumerate(DRAWS)]
    return docs.select("doc_id", "text", *draws).mapInArrow(
        _arranged(infill_percent, suffix_first_percent),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of :func:`infilled`."""
    psm, spm = (f"(?s)^{a}(.*){b}(.*){MIDDLE}(.*)$" for a, b in ((PREFIX, SUFFIX), (SUFFIX, PREFIX)))
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(output)
    )


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and part lengths, with digests of its training text and of the text rebuilt from that."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return infilled(table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
