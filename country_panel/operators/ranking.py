"""Distributed ranking and per-group top-k.

A ``RANK() OVER (ORDER BY x)`` with no partition runs in a single task.  Here
the rows are first reduced to one row per distinct value with its
multiplicity (a partial aggregate, so a value held by a third of the rows
costs nothing extra).  The distinct values are range-partitioned, sorted and
checkpointed once (range bounds are sampled, so the partition totals and
the positions must come from the same materialized partitions).  Each
value's rank is the count of greater values in earlier partitions plus
those before it in its own partition.  The per-partition totals table has one
row per partition and group.  The ranks are joined back on the value; the
adaptive planner splits a hot value on that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from country_panel.session import checkpoint_root, shuffle_partitions


def _value_order(descending: bool) -> Column:
    # NULL counts as greater than every value; NaN as greater than every number.
    key = F.col("_rank_key")
    return key.desc_nulls_first() if descending else key.asc_nulls_last()


def rank_by(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    *,
    groups: list[str] | None = None,
    descending: bool = True,
    method: str = "min",
    decimals: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` ranking ``value`` within ``groups``.

    ``method="min"`` gives 1 + the number of strictly greater (or, ascending,
    smaller) values, so ties share a rank and leave a gap.  ``"average"``
    gives tied values the mean of their positions.  With ``decimals`` values
    are compared after rounding.
    """
    groups = list(groups or [])
    n = partitions or shuffle_partitions(df.sparkSession)
    key = F.col(value) if decimals is None else F.round(F.col(value), decimals)
    checkpoint_root(df.sparkSession)
    # The input is read twice (to count values and to attach ranks), so it is
    # materialized once: its plan runs a single time, and a double sum cannot
    # come out differently in the two reads.
    keyed = df.withColumn("_rank_key", key).checkpoint()
    order = _value_order(descending)
    counts = keyed.groupBy(*groups, "_rank_key").agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        counts.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in groups], order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("_pid", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    sizes = ranged.groupBy("_pid", *groups).agg(F.sum("_n").alias("_size"))
    prior = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(prior), F.lit(0))).drop("_size")
    if not groups:
        offsets = F.broadcast(offsets)
    placed = local.join(offsets, ["_pid", *groups])
    if method == "min":
        rank = F.col("_offset") + F.col("_before") + 1
    elif method == "average":
        rank = F.col("_offset") + F.col("_before") + (F.col("_n") + 1) / 2.0
    else:
        raise ValueError(f"unknown rank method {method!r}")
    rank = rank.cast("bigint") if method == "min" else rank.cast("double")

    renamed = {g: f"_rg_{i}" for i, g in enumerate(groups)}
    ranks = placed.select(
        *[F.col(g).alias(renamed[g]) for g in groups],
        F.col("_rank_key").alias("_rv"),
        rank.alias(rank_col),
    )
    cond = [keyed[g].eqNullSafe(ranks[renamed[g]]) for g in groups]
    cond.append(keyed["_rank_key"].eqNullSafe(ranks["_rv"]))
    joined = keyed.join(ranks, cond, "inner")
    return joined.drop("_rank_key", "_rv", *renamed.values())


def top_k_per_group(
    df: DataFrame,
    groups: list[str],
    value: str,
    k: int,
    rank_col: str = "rank",
    spread_by: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` of their group, ties kept.

    Ranking happens in two rounds so that no single group lands in one task.
    The rows of a group are first spread over ``buckets`` sub-groups by a hash
    of ``spread_by``, and each sub-group keeps its own top ``k`` with ties.
    Every row of the group's true top ``k`` survives that round.  The second
    round ranks only the survivors, at most about ``k`` per sub-group.
    """
    b = buckets or shuffle_partitions(df.sparkSession)
    spread = F.col(spread_by) if spread_by else F.monotonically_increasing_id()
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(b)))
    first = Window.partitionBy(*groups, "_salt").orderBy(F.col(value).desc())
    survivors = salted.withColumn("_local", F.rank().over(first)).where(F.col("_local") <= k)
    final = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    return (
        survivors.withColumn(rank_col, F.rank().over(final).cast("bigint"))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_local")
    )
