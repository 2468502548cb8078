"""Correlations and a linear model between energy production and schooling.

Correlations are single global aggregates over centred moments
(``regr_*``), one aggregate per source or source pair, so all of them
finish in one pass with partial aggregation and no grouping shuffle.  The
regression reduces every partition to a small triangular factor, which keeps
the precision that sums of squares would lose, and solves the stacked factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.functions.columns import pearson
from country_panel.operators.lines import education_lines
from country_panel.operators.ranking import rank_by
from country_panel.plans.analyses import cohorts_of_year, country_source_production
from country_panel.plans.energy_series import yearly_source_production
from country_panel.plans.profiles import country_year_panel, yearly_schooling
from country_panel.schema import SOURCES

LAGS = (0, 10, 20)


def lagged_schooling_energy_corr(education: DataFrame, energy: DataFrame, lags=LAGS) -> DataFrame:
    """Correlation of yearly source production with mean schooling ``lag`` years later."""
    p = yearly_source_production(energy)
    m = yearly_schooling(education).where(F.col("mean").isNotNull())
    shifted = m.select(
        "country", F.explode(F.array(*[F.lit(lag) for lag in lags])).alias("lag"), "year", "mean"
    ).select("country", (F.col("year") - F.col("lag")).alias("year"), "lag", "mean")
    pairs = p.join(shifted, ["country", "year"], "inner")
    aggs, structs = [], []
    for lag in lags:
        y = F.when(F.col("lag") == lag, F.col("mean"))
        for k, s in enumerate(SOURCES):
            x = F.when(F.col("lag") == lag, F.col(f"p_{s}"))
            aggs += [pearson(y, x).alias(f"_c_{lag}_{k}"), F.regr_count(y, x).alias(f"_n_{lag}_{k}")]
            structs.append(F.struct(
                F.lit(s).alias("source"), F.lit(lag).cast("int").alias("lag"),
                F.col(f"_c_{lag}_{k}").alias("correlation"), F.col(f"_n_{lag}_{k}").cast("bigint").alias("pairs"),
            ))
    return pairs.agg(*aggs).select(F.inline(F.array(*structs)))


def source_correlation_matrix(energy: DataFrame) -> DataFrame:
    """Pearson correlation of country production totals for each of the 28 source pairs."""
    totals = country_source_production(energy)
    aggs, structs = [], []
    for i, a in enumerate(SOURCES):
        for j in range(i + 1, len(SOURCES)):
            b = SOURCES[j]
            x, y = F.col(f"t_{a}"), F.col(f"t_{b}")
            aggs += [pearson(y, x).alias(f"_c{i}_{j}"), F.regr_count(y, x).alias(f"_n{i}_{j}")]
            structs.append(F.struct(
                F.lit(a).alias("source_a"), F.lit(b).alias("source_b"),
                F.col(f"_c{i}_{j}").alias("correlation"), F.col(f"_n{i}_{j}").cast("bigint").alias("countries"),
            ))
    return totals.agg(*aggs).select(F.inline(F.array(*structs)))


def spearman_source_education_corr(education: DataFrame, energy: DataFrame, year: int = 2010) -> DataFrame:
    """Spearman rank correlation per source of country totals with mean ``year`` schooling.

    Ranks use the average position for ties and are computed per source with
    the distributed ranking, never in one task.
    """
    totals = country_source_production(energy)
    y = (
        education_lines(education.where(F.col("year") == year), "country", "yr_sch")
        .groupBy("country").agg(F.avg("yr_sch").alias("y"))
        .where(F.col("y").isNotNull())
    )
    structs = [F.struct(F.lit(s).alias("source"), F.col(f"t_{s}").alias("x")) for s in SOURCES]
    long = totals.select("country", F.inline(F.array(*structs))).where(F.col("x").isNotNull())
    pairs = long.join(y, "country", "inner")
    ranked = rank_by(pairs, "x", "_rx", groups=["source"], descending=False, method="average")
    ranked = rank_by(ranked, "y", "_ry", groups=["source"], descending=False, method="average")
    aggs, rows = [], []
    for k, s in enumerate(SOURCES):
        rx = F.when(F.col("source") == s, F.col("_rx"))
        ry = F.when(F.col("source") == s, F.col("_ry"))
        aggs += [pearson(ry, rx).alias(f"_c{k}"), F.regr_count(ry, rx).alias(f"_n{k}")]
        rows.append(F.struct(
            F.lit(s).alias("source"), F.col(f"_c{k}").alias("spearman"), F.col(f"_n{k}").cast("bigint").alias("countries")
        ))
    return ranked.agg(*aggs).select(F.inline(F.array(*rows)))


def regression_examples(education: DataFrame, energy: DataFrame, year: int = 2010) -> DataFrame:
    """One example per country: mean ``year`` schooling and total production per source (NULL as 0)."""
    label = (
        cohorts_of_year(education, year).groupBy("country").agg(F.avg("yr_sch").alias("y"))
        .where(F.col("y").isNotNull())
    )
    totals = country_source_production(energy)
    feats = totals.select("country", *[F.coalesce(F.col(f"t_{s}"), F.lit(0.0)).alias(f"x_{s}") for s in SOURCES])
    return label.join(feats, "country", "inner")


def _triangular_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A partition's examples as the triangular factor of their matrix, at most one row per column."""
    factor, examples = None, 0
    for batch in batches:
        rows = batch.to_numpy(dtype=float)
        examples += len(rows)
        factor = np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")
    if examples:
        yield pd.DataFrame({"row": list(factor), "examples": [examples, *[0] * (len(factor) - 1)]})


def schooling_energy_regression(education: DataFrame, energy: DataFrame, year: int = 2010) -> DataFrame:
    """Least-squares fit of mean schooling on per-source production; minimum-norm when singular."""
    examples = regression_examples(education, energy, year)
    terms = ["intercept", *SOURCES]
    matrix = examples.select(F.lit(1.0).alias("intercept"), *[f"x_{s}" for s in SOURCES], "y")
    # At most ten short rows per partition.
    factors = matrix.mapInPandas(_triangular_factors, "row array<double>, examples bigint").collect()
    n = sum(f["examples"] for f in factors)
    coef = [None] * len(terms)
    if n:
        stacked = np.array([f["row"] for f in factors])
        coef = [float(v) for v in np.linalg.lstsq(stacked[:, :-1], stacked[:, -1], rcond=None)[0]]
    return examples.sparkSession.createDataFrame(
        [(t, c, n) for t, c in zip(terms, coef)], "term string, coefficient double, examples bigint"
    )


def schooling_energy_elasticity(education: DataFrame, energy: DataFrame) -> DataFrame:
    """Per country, the log-log slope of mean schooling on total energy production across years.

    A year counts when both its mean schooling and its production total over
    the eight sources are positive.  ``elasticity`` is the least-squares slope
    of ``ln(schooling)`` on ``ln(production)``: the percentage change in
    schooling that goes with a one percent change in production.  It and
    ``r2`` are NULL when production does not vary.  One partial aggregate per
    country, so a country with most of the years costs no more than the rest.
    """
    panel = country_year_panel(education, energy).where(
        (F.col("avg_schooling") > 0) & (F.col("total_production") > 0)
    )
    x, y = F.ln("total_production"), F.ln("avg_schooling")
    fits = panel.groupBy("country").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.var_pop(x).alias("_vx"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_r2(y, x).alias("_r2"),
    )
    varies = F.col("_vx") > 0
    return fits.select(
        "country", "years", "first_year", "last_year",
        F.when(varies, F.col("_slope")).alias("elasticity"),
        F.when(varies, F.col("_r2")).alias("r2"),
    )
