"""Energy time series per country and source: mix, leaders, windows and gap filling.

Lines are first reduced to one row per exact (country, year) with one
column per source, a partial aggregate.  Windows then partition by
(country, source) and order by year, so a window partition holds at most
one row per year however many lines a country delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from country_panel.functions.columns import sum_present
from country_panel.operators.latest import latest_per_key
from country_panel.operators.lines import energy_lines
from country_panel.operators.ranking import top_k_per_group
from country_panel.operators.reshape import line_total, source_measure
from country_panel.schema import SOURCES, energy_column


def yearly_source_production(energy: DataFrame) -> DataFrame:
    """``country, year, p_<source>``: production summed per country-year, NULL when no value."""
    cols = [energy_column(s, "production") for s in SOURCES if energy_column(s, "production") in energy.columns]
    lines = energy_lines(energy, "country", "year", *cols, require_year=True)
    return lines.groupBy("country", "year").agg(
        *[F.sum(source_measure(lines, s, "production")).alias(f"p_{s}") for s in SOURCES]
    )


def to_source_rows(wide: DataFrame, keep: list[str], prefix: str = "p_", value: str = "p") -> DataFrame:
    structs = [
        F.struct(F.lit(s).alias("source"), F.lit(k).alias("k"), F.col(f"{prefix}{s}").alias(value))
        for k, s in enumerate(SOURCES, start=1)
    ]
    return wide.select(*keep, F.inline(F.array(*structs)))


def energy_source_mix(energy: DataFrame) -> DataFrame:
    """Each source's share of a country-year's total production."""
    wide = yearly_source_production(energy).withColumn(
        "_total", sum_present([F.col(f"p_{s}") for s in SOURCES])
    )
    rows = to_source_rows(wide, ["country", "year", "_total"], value="production")
    share = F.when(
        F.col("production").isNotNull() & F.col("_total").isNotNull() & (F.col("_total") != 0),
        F.col("production") / F.col("_total"),
    )
    return rows.select("country", "year", "source", "production", share.alias("share"))


def top_consumers_per_year(energy: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the countries ranking within the top ``k`` by total consumption (ties kept)."""
    cols = [energy_column(s, "consumption") for s in SOURCES if energy_column(s, "consumption") in energy.columns]
    lines = energy_lines(energy, "country", "year", *cols, require_year=True)
    per = lines.groupBy("country", "year").agg(F.sum(line_total(lines, "consumption")).alias("consumption"))
    per = per.where(F.col("consumption").isNotNull())
    top = top_k_per_group(per, ["year"], "consumption", k, spread_by="country")
    return top.select("year", "country", "consumption", "rank")


def _source_series(energy: DataFrame) -> DataFrame:
    return to_source_rows(yearly_source_production(energy), ["country", "year"])


def reported_production(energy: DataFrame) -> DataFrame:
    """``country, source, year, p`` for every year with a production value."""
    return _source_series(energy).where(F.col("p").isNotNull())


def energy_rolling_average(energy: DataFrame, years: int = 5) -> DataFrame:
    """Trailing ``years``-year mean of yearly production per country and source."""
    series = _source_series(energy)
    w = Window.partitionBy("country", "source").orderBy("year").rangeBetween(-(years - 1), 0)
    return series.select(
        "country", "source", "year",
        F.avg("p").over(w).alias("rolling_mean"),
        F.count("p").over(w).cast("int").alias("years_in_window"),
    )


def cumulative_production(energy: DataFrame) -> DataFrame:
    """Running total of production per country and source, NULL years counting 0."""
    series = _source_series(energy)
    w = Window.partitionBy("country", "source").orderBy("year").rangeBetween(Window.unboundedPreceding, 0)
    return series.select(
        "country", "source", "year", F.sum(F.coalesce(F.col("p"), F.lit(0.0))).over(w).alias("cumulative")
    )


def dominant_source(energy: DataFrame) -> DataFrame:
    """Per country-year, the source with the largest production and its share of the total.

    A tie goes to the earlier source in the fixed source order.
    """
    wide = yearly_source_production(energy)
    candidates = F.filter(
        F.array(*[
            F.struct(F.col(f"p_{s}").alias("p"), F.lit(-k).alias("neg_k"), F.lit(s).alias("source"))
            for k, s in enumerate(SOURCES, start=1)
        ]),
        lambda x: x["p"].isNotNull(),
    )
    total = sum_present([F.col(f"p_{s}") for s in SOURCES])
    best = wide.select("country", "year", F.array_max(candidates).alias("_best"), total.alias("_total"))
    return best.where(F.col("_best").isNotNull()).select(
        "country", "year", F.col("_best.source").alias("source"), F.col("_best.p").alias("production"),
        F.when(F.col("_total") != 0, F.col("_best.p") / F.col("_total")).alias("share"),
    )


def fill_missing_energy_years(energy: DataFrame) -> DataFrame:
    """Complete yearly production series by straight-line interpolation between reported years."""
    reported = reported_production(energy)
    w = Window.partitionBy("country", "source").orderBy("year")
    spans = reported.select(
        "country", "source", "year", "p",
        F.lead("year").over(w).alias("_next_year"), F.lead("p").over(w).alias("_next_p"),
    )
    last = F.coalesce(F.col("_next_year") - 1, F.col("year"))
    filled = spans.select(
        "country", "source", "year", "p", "_next_year", "_next_p",
        F.explode(F.sequence(F.col("year"), last)).alias("_y"),
    )
    step = (F.col("_y") - F.col("year")).cast("double") / (F.col("_next_year") - F.col("year")).cast("double")
    value = F.when(F.col("_y") == F.col("year"), F.col("p")).otherwise(
        F.col("p") + (F.col("_next_p") - F.col("p")) * step
    )
    return filled.select(
        "country", "source", F.col("_y").alias("year"), value.alias("production"),
        (F.col("_y") != F.col("year")).alias("filled"),
    )


def energy_change_consistency(energy: DataFrame) -> DataFrame:
    """Reported yearly production change against the difference of consecutive current lines."""
    carry = [energy_column(s, x) for s in SOURCES for x in ("production", "prod_change_twh")
             if energy_column(s, x) in energy.columns]
    lines = energy_lines(energy, "country", "year", "delivered_at", *carry, require_year=True)
    current = latest_per_key(lines, ["country", "year"], carry, count_col=None)
    structs = [
        F.struct(
            F.lit(s).alias("source"),
            source_measure(current, s, "production").alias("production"),
            source_measure(current, s, "prod_change_twh").alias("change"),
        )
        for s in SOURCES
    ]
    rows = current.select("country", "year", F.inline(F.array(*structs)))
    now = rows.where(F.col("production").isNotNull() & F.col("change").isNotNull())
    before = rows.where(F.col("production").isNotNull()).select(
        "country", "source", (F.col("year") + 1).alias("year"), F.col("production").alias("_prev")
    )
    pairs = now.join(before, ["country", "source", "year"], "inner")
    computed = F.col("production") - F.col("_prev")
    return pairs.select(
        "country", "source", "year", F.col("change").alias("reported"), computed.alias("computed"),
        (F.col("change") - computed).alias("difference"),
    )
