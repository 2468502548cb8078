"""Integrity rules as Spark jobs that return the violating rows.

Parquet tables do not enforce NOT NULL, UNIQUE or FOREIGN KEY, so each rule
is a query: a filter for NULLs, a grouped count for duplicates, and an anti
join for orphans.  A load runs them before writing and refuses on any hit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """A load would break a not-null, unique or reference rule."""


def null_violations(df: DataFrame, table: str, columns: list[str], id_col: str = "id") -> DataFrame:
    """``table_name, column_name, row_id`` for every NULL in a required column."""
    parts = [
        df.where(F.col(c).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(id_col).cast("bigint").alias("row_id"),
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """``table_name, column_name, key_value, occurrences`` for values seen twice or more.

    NULLs are ignored and never duplicate each other.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "occurrences")
    )


def orphans(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str = "id",
    child_id: str = "id",
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    refs = child.where(F.col(column).isNotNull()).select(
        F.col(child_id).cast("bigint").alias("row_id"), F.col(column).cast("bigint").alias("missing_id")
    )
    return refs.join(keys, refs["missing_id"] == keys["_parent_key"], "left_anti").select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_id", "missing_id"
    )


def raise_if_any(violations: DataFrame, rule: str) -> None:
    """Fail when a rule has violations (fetches at most five examples)."""
    examples = violations.limit(5).collect()
    if examples:
        raise IntegrityError(f"{rule} violated, for example: {[r.asDict() for r in examples]}")
