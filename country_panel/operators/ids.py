"""Gap-free numbering and the country dimension merge.

Parquet tables have no identity columns, and an unpartitioned window would
send every row to one task.  :func:`dense_ids` numbers rows in a total order
instead: cut points, drawn from the ordering columns alone, divide the order
into ranges of bounded size.  Each row's range follows from its own key, so the
rows before a range can be counted without moving them, and the rows
themselves are shuffled once, each range to one task that sorts it.
"""

from __future__ import annotations

import json
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from country_panel.session import checkpoint_root

RANGE_ROWS = 100_000
MOST_RANGES = 1 << 16
# Hashed keys looked at for each cut point.
DRAWN_PER_RANGE = 8


def _key(df: DataFrame, order_by: list[str]) -> Column:
    """The ordering columns as one value that compares like them; timestamps count in microseconds."""
    exact = lambda c: F.unix_micros(c) if isinstance(df.schema[c].dataType, T.TimestampType) else F.col(c)
    return F.struct(*[exact(c).alias(c) for c in order_by])


def _cut_points(df: DataFrame, key: Column, ranges: int, rows: int) -> list:
    """About ``ranges`` keys at even distances in the order, from a fixed share of all keys chosen by hash."""
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(1, DRAWN_PER_RANGE * ranges / rows) * (1 << 30))
    even = F.filter(F.sort_array(F.collect_set("key")), lambda _, i: i % DRAWN_PER_RANGE == DRAWN_PER_RANGE - 1)
    return json.loads(df.where(drawn).select(key.alias("key")).agg(F.to_json(even)).first()[0])


def _range_of(key: Column, cuts: list, key_type: str) -> Column:
    """How many cut points are at most ``key``, found among every so many of them and then among those between."""
    step = isqrt(len(cuts)) + 1
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    heads = F.from_json(F.lit(json.dumps([g[0] for g in groups])), f"array<{key_type}>")
    nested = F.from_json(F.lit(json.dumps(groups)), f"array<array<{key_type}>>")
    at_most = lambda points: F.size(F.filter(points, lambda c: c <= key))
    group = at_most(heads)
    return F.when(group == 0, 0).otherwise((group - 1) * step + at_most(F.get(nested, group - 1)))


def dense_ids(
    df: DataFrame, order_by: list[str], id_col: str, start: int = 0, distinct: bool = False, range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based position of each row in ``order_by`` order, nulls first.

    ``order_by`` must be a total order (unique per row) for the numbering to
    be deterministic.  With ``distinct``, rows equal in all columns count once; rows
    equal in ``order_by`` alone must then not exist.  Ids do not depend on how ``df`` is partitioned.
    """
    rows = df.select(*order_by).count()
    ranges = min(MOST_RANGES, 1 + rows // range_rows)
    key, order = _key(df, order_by), [F.col(c).asc_nulls_first() for c in order_by]
    cuts = _cut_points(df, key, ranges, rows) if ranges > 1 else []
    if not cuts:
        single = df.distinct() if distinct else df
        return single.withColumn(id_col, (F.row_number().over(Window.orderBy(*order)) + start).cast("bigint"))
    in_range = _range_of(key, cuts, df.select(key.alias("key")).schema["key"].dataType.simpleString())
    keys = df.select(*order_by).distinct() if distinct else df.select(*order_by)
    # One row for each range, of which there are MOST_RANGES at most.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy(in_range.alias("_range")).agg(F.count("*").alias("_size"))
    before = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    placed = df.withColumn("_range", in_range).repartition("_range")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = (placed.distinct() if distinct else placed).withColumn("_place", place).join(F.broadcast(before), "_range")
    return numbered.withColumn(id_col, (F.col("_before") + F.col("_place") + start).cast("bigint")).drop("_range", "_place", "_before")


def max_value(df: DataFrame, column: str) -> int:
    """Largest value of an integer column, 0 for an empty table (one scalar to the driver)."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def merge_countries(
    dimension: DataFrame, names: DataFrame, id_col: str = "id", name_col: str = "nome",
    name_in: str = "country",
) -> DataFrame:
    """Merge incoming names into a dimension; existing names keep their ids.

    New names (exact comparison: case, spaces and Unicode form count) get ids
    ``max(id) + 1``, ``+ 2`` and so on, gap-free in code-point order of the
    name, which is Spark's binary string order.  Repeating the merge with the
    same input changes nothing.  Returns ``id_col, name_col, is_new``.
    """
    incoming = names.where(F.col(name_in).isNotNull()).select(F.col(name_in).alias(name_col)).distinct()
    known = dimension.select(F.col(name_col))
    checkpoint_root(dimension.sparkSession)
    # The new names are few: materialize them once, so the input that carries
    # the names is read a single time, and the emptiness test below is cheap.
    new_names = incoming.join(known, name_col, "left_anti").checkpoint()
    existing = dimension.select(id_col, name_col, F.lit(False).alias("is_new"))
    if new_names.isEmpty():
        # Most merges of a running load bring no new name: skip the numbering.
        return existing
    start = max_value(dimension, id_col)
    numbered = dense_ids(new_names, [name_col], id_col, start=start)
    return existing.unionByName(numbered.select(id_col, name_col, F.lit(True).alias("is_new")))
