"""Current-state selection: one winning line per key, as a merge of revisions leaves it.

The winner is picked with a ``max`` over a struct whose leading fields are
the ordering (``delivered_at``, then ``file_name``, then ``line_no``).  That is
an ordinary partial aggregate: each task keeps only its best candidate per
key before the shuffle, so a key with millions of revisions never gathers in
one place, and merging batches in any order gives the same winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINNER_ORDER = ["delivered_at", "file_name", "line_no"]


def latest_per_key(
    lines: DataFrame, keys: list[str], carry: list[str], count_col: str | None = "revisions",
) -> DataFrame:
    """One row per key: the winning line's ``WINNER_ORDER`` fields and ``carry`` columns."""
    fields = [*WINNER_ORDER, *[c for c in carry if c not in WINNER_ORDER]]
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_win")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    best = lines.groupBy(*keys).agg(*aggs)
    return best.select(
        *keys, *[F.col(f"_win.{c}").alias(c) for c in fields], *([count_col] if count_col else [])
    )


def merge_current_state(current: DataFrame | None, incoming: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Fold new lines into a current-state table, or start one.

    ``current`` carries ``revisions``; the merged state keeps the better line per
    key and adds up revision counts, so the result does not depend on batch order.
    Lines merged before must not come again, or they count as further revisions.
    """
    new = latest_per_key(incoming, keys, carry)
    if current is None:
        return new
    fields = [c for c in new.columns if c not in (*keys, "revisions")]
    both = current.select(*new.columns).unionByName(new)
    merged = both.groupBy(*keys).agg(
        F.max(F.struct(*fields)).alias("_win"), F.sum("revisions").alias("revisions")
    )
    return merged.select(*keys, *[F.col(f"_win.{c}").alias(c) for c in fields], "revisions")
