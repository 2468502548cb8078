"""Which delivered lines a load accepts, and why it rejects the others.

A delivered line is identified by ``(file_name, line_no)``.  A line ingested
twice appears as identical rows, so every job first keeps one row per
identifier.  The filter on required fields runs before the de-duplication so
that it is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["file_name", "line_no"]

EDUCATION_REQUIRED_FIELDS = ("country", "year", "pop")
ENERGY_REQUIRED_FIELDS = ("country",)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``.

    Copies of a line are identical in every column, so a distinct over the
    selected columns keeps exactly one row per line.  It runs as a hash
    aggregate with a map-side partial step; keeping the first row per key
    would need a sort-based aggregate for string columns.  A stream keeps
    only the line key in its de-duplication state.
    """
    if raw.isStreaming:
        return raw.dropDuplicates(LINE_KEY)
    return raw.distinct()


def one_per_line(lines: DataFrame) -> DataFrame:
    """One row per line key, also where copies of a line differ; the lines are shuffled and sorted once."""
    return lines.repartition(*LINE_KEY).dropDuplicates(LINE_KEY)


def without_lines(lines: DataFrame, known: DataFrame | None) -> DataFrame:
    """The lines whose key is not among ``known``; None stands for no lines."""
    if known is None:
        return lines
    known = known.select(*[F.col(c).alias(f"_{c}") for c in LINE_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE_KEY]
    return lines.join(known, same, "left_anti")


def education_accepted(c: str = "country", year: str = "year", pop: str = "pop") -> Column:
    return F.col(c).isNotNull() & F.col(year).isNotNull() & F.col(pop).isNotNull()


def energy_accepted(c: str = "country") -> Column:
    return F.col(c).isNotNull()


def education_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """Accepted education lines: non-NULL country, year and pop, one row per line.

    ``columns`` optionally narrows the output; the line key is always kept.
    """
    df = raw.where(education_accepted())
    if columns:
        df = df.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    return distinct_lines(df)


def energy_lines(raw: DataFrame, *columns: str, require_year: bool = False) -> DataFrame:
    """Accepted energy lines: non-NULL country (and year when asked), one row per line."""
    cond = energy_accepted()
    if require_year:
        cond = cond & F.col("year").isNotNull()
    df = raw.where(cond)
    if columns:
        df = df.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    return distinct_lines(df)


def rejection_reason(fields: tuple[str, ...]) -> Column:
    """The first required field that is NULL, as ``missing_<field>``; NULL when none is."""
    expr = F.lit(None).cast("string")
    for field in reversed(fields):
        expr = F.when(F.col(field).isNull(), F.lit(f"missing_{field}")).otherwise(expr)
    return expr


def quarantined(raw: DataFrame, dataset: str) -> DataFrame:
    """Rejected lines of one dataset with the reason, one row per line."""
    fields = EDUCATION_REQUIRED_FIELDS if dataset == "education" else ENERGY_REQUIRED_FIELDS
    reason = rejection_reason(fields)
    return distinct_lines(
        raw.where(reason.isNotNull()).select(
            F.lit(dataset).alias("dataset"), *LINE_KEY, reason.alias("reason")
        )
    )
