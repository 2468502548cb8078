"""Wide-to-long reshaping of energy lines and per-source column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from country_panel.functions.columns import col_or_null, sum_present
from country_panel.schema import ENERGY_SUFFIXES, SOURCES, energy_column


def source_measure(df: DataFrame, source: str, suffix: str) -> Column:
    """One source's wide measure column, or a typed NULL when the file lacks it."""
    return col_or_null(df.columns, energy_column(source, suffix))


def present_measures(df: DataFrame, suffix: str, sources=SOURCES) -> list[Column]:
    """The wide columns of one suffix that this input actually carries."""
    return [F.col(energy_column(s, suffix)) for s in sources if energy_column(s, suffix) in df.columns]


def line_total(df: DataFrame, suffix: str, sources=SOURCES) -> Column:
    """Per-line sum of one measure over sources, NULL when none has a value."""
    return sum_present(present_measures(df, suffix, sources))


def unpivot_sources(
    wide: DataFrame,
    keep: list[str],
    suffixes: dict[str, str] | None = None,
    sources=SOURCES,
) -> DataFrame:
    """One row per input line and source, with one column per measure.

    Every source keeps its row even when all its measures are NULL, and an
    absent column becomes NULL.  ``k`` is the 1-based source position.  This is
    a narrow ``inline`` over an array of structs, so it never shuffles.
    """
    suffixes = suffixes or ENERGY_SUFFIXES
    structs = [
        F.struct(
            F.lit(s).alias("source"),
            F.lit(k).cast("int").alias("k"),
            *[source_measure(wide, s, suffix).alias(name) for suffix, name in suffixes.items()],
        )
        for k, s in enumerate(sources, start=1)
        if s in SOURCES
    ]
    return wide.select(*keep, F.inline(F.array(*structs)))
