"""Training batches from length buckets that waste the least padding.

A histogram of all document lengths goes through dynamic programming, which
finds the bucket boundaries with the smallest total padding. Inside a bucket all
documents are padded to its boundary, so a batch takes as many of them as the
token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from country_panel.llm.storage import table, written

TOKEN_BUDGET = 16_384
BUCKETS = 16
SLICE_ROWS = 100_000
WORDS = r"[^ \t\n\x0B\f\r]+"


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """At most ``buckets`` of the ascending ``lengths``, the last included, with the least total padding.

    Costs are those of splitting a sorted list into runs, so the best start of the
    last run never moves left as the list grows. Each layer halves its range by that.
    """
    if not len(lengths):
        return lengths
    n = len(lengths)
    rows = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * lengths)))
    cost = np.concatenate(([0], lengths * rows[1:] - tokens[1:])).astype(np.int64)
    starts = []
    for _ in range(min(buckets, n) - 1):
        layer, start, ranges = np.zeros_like(cost), np.zeros(n + 1, np.int64), [(1, n, 0, n - 1)]
        while ranges:
            low, high, first, last = ranges.pop()
            if low > high:
                continue
            end = (low + high) // 2
            at = np.arange(first, min(last, end - 1) + 1)
            padding = cost[at] + lengths[end - 1] * (rows[end] - rows[at]) - (tokens[end] - tokens[at])
            best = int(padding.argmin())
            layer[end], start[end] = padding[best], at[best]
            ranges += [(low, end - 1, first, int(at[best])), (end + 1, high, int(at[best]), last)]
        starts.append(start)
        cost = layer
    ends = [n]
    for start in reversed(starts):
        if start[ends[-1]] == 0:
            break
        ends.append(int(start[ends[-1]]))
    return lengths[np.array(ends[::-1]) - 1]


def packed_batches(
    docs: DataFrame, tokens: Column | None = None, token_budget: int = TOKEN_BUDGET, buckets: int = BUCKETS
) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, padded_tokens, batch, place``.

    ``padded_tokens`` is the boundary of the document's bucket and, with ``batch``,
    names its batch; no batch has more than ``token_budget`` padded tokens, except
    that a longer document is a batch of its own, unpadded. ``tokens`` counts a
    document's tokens (by default its words); null and empty texts have none and
    take a place in the smallest bucket. Rows that share an id are packed one by one.
    """
    tokens = F.regexp_count("text", F.lit(WORDS)) if tokens is None else tokens
    sized = written(docs.select("doc_id", F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens")), "lengths")
    histogram = sized.where(F.col("n_tokens") <= token_budget).groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    bounds = best_boundaries(histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets)
    bucket = F.col("n_tokens")
    for bound in reversed(bounds.tolist()):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound)).otherwise(bucket)
    slices = 1 + sized.count() // SLICE_ROWS
    placed = sized.withColumn("padded_tokens", bucket).withColumn("slice", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(slices)))
    before = Window.partitionBy("padded_tokens").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("padded_tokens", "slice").count().select(
        "padded_tokens", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    row = F.row_number().over(Window.partitionBy("padded_tokens", "slice").orderBy("doc_id")) - 1 + F.col("offset")
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.lit(1), F.col("padded_tokens"))))
    return placed.join(offsets, ["padded_tokens", "slice"]).withColumn("row", row).select(
        "doc_id", "n_tokens", "padded_tokens", F.floor(F.col("row") / room).alias("batch"), (F.col("row") % room).cast("int").alias("place")
    )


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return packed_batches(table(spark, data_dir, "documents"))
