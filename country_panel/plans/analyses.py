"""The five schooling-and-energy analyses, computed from delivered lines.

Each function takes the raw education and energy line tables (one row per
delivered CSV line, copies included) and returns a DataFrame.  Countries
match by exact name.  Energy is always reduced to one row per country before
it meets education, so the only fact-sized shuffles are the line
de-duplications and the per-country aggregates, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.functions.columns import all_not_null, pearson, sum_present, sum_with_zero
from country_panel.operators.lines import education_lines, energy_lines
from country_panel.operators.ranking import rank_by
from country_panel.operators.reshape import source_measure
from country_panel.schema import ELECTRICITY_SOURCES, RENEWABLES, SOURCES, energy_column

RANK_DECIMALS = 9


def _measure_columns(energy: DataFrame, suffix: str) -> list[str]:
    return [energy_column(s, suffix) for s in SOURCES if energy_column(s, suffix) in energy.columns]


def cohorts_of_year(education: DataFrame, year: int) -> DataFrame:
    """``country, yr_sch`` of every accepted education line of one year."""
    lines = education_lines(education.where(F.col("year") == year), "country", "yr_sch")
    return lines.select("country", "yr_sch")


def attach_cohorts(totals: DataFrame, cohorts: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Left join of one row per country to its many cohorts, skew-safe.

    A plain left join cannot split a hot country on its cohort side.  The
    inner join can, and the countries without any cohort come from an anti
    join against the distinct cohort countries.
    """
    matched = totals.join(cohorts.select(key, F.col(value).alias(out)), key, "inner")
    missing = totals.join(cohorts.select(key).distinct(), key, "left_anti").withColumn(
        out, F.lit(None).cast("double")
    )
    return matched.unionByName(missing)


def schooling_gain_energy(
    education: DataFrame, energy: DataFrame, start_year: int = 2000, end_year: int = 2010,
    energy_from: int = 1970, energy_to: int = 2010,
) -> DataFrame:
    """Gain in mean schooling from ``start_year`` to ``end_year``, with per-source energy totals.

    Hydro and nuclear total their electricity output; the other six sources
    total production.  Only countries whose gain and eight totals all exist
    are kept, sorted by gain descending.
    """
    edu = education_lines(education.where(F.col("year").isin(start_year, end_year)), "country", "year", "yr_sch")
    gain = (
        edu.groupBy("country")
        .agg(
            F.avg(F.when(F.col("year") == end_year, F.col("yr_sch"))).alias("_end"),
            F.avg(F.when(F.col("year") == start_year, F.col("yr_sch"))).alias("_start"),
        )
        .select("country", (F.col("_end") - F.col("_start")).alias("schooling_gain"))
        .where(F.col("schooling_gain").isNotNull())
    )
    picks = {
        s: energy_column(s, "electricity" if s in ELECTRICITY_SOURCES else "production") for s in SOURCES
    }
    present = [c for c in picks.values() if c in energy.columns]
    en = energy_lines(energy.where(F.col("year").between(energy_from, energy_to)), "country", *present)
    totals = en.groupBy("country").agg(
        *[
            (F.sum(c) if c in energy.columns else F.lit(None).cast("double")).alias(f"total_{s}")
            for s, c in picks.items()
        ]
    )
    out_cols = ["schooling_gain", *[f"total_{s}" for s in SOURCES]]
    complete = gain.join(totals, "country", "inner").where(all_not_null(out_cols))
    return complete.select("country", *out_cols).orderBy(
        F.col("schooling_gain").desc_nulls_first(), F.col("country").asc()
    )


def energy_total_with_schooling(
    education: DataFrame, energy: DataFrame, suffix: str, total_name: str, year: int = 2010,
) -> DataFrame:
    """Countries by one energy measure summed over all sources and years, with cohort schooling.

    Each country shows once per accepted education line of ``year`` (its
    ``yr_sch`` as ``years_total``), or once with NULL when it has none.
    Countries without energy lines are absent.
    """
    cols = _measure_columns(energy, suffix)
    en = energy_lines(energy, "country", *cols)
    totals = en.groupBy("country").agg(*[F.sum(c).alias(c) for c in cols]).select(
        "country", sum_present([F.col(c) for c in cols]).cast("double").alias(total_name)
    )
    rows = attach_cohorts(totals, cohorts_of_year(education, year), "country", "yr_sch", "years_total")
    return rows.select("country", total_name, "years_total").orderBy(
        F.col(total_name).desc_nulls_first(), F.col("country").asc(), F.col("years_total").asc_nulls_last()
    )


def consumption_education(education: DataFrame, energy: DataFrame, year: int = 2010) -> DataFrame:
    return energy_total_with_schooling(education, energy, "consumption", "total_consumption", year)


def production_education(education: DataFrame, energy: DataFrame, year: int = 2010) -> DataFrame:
    return energy_total_with_schooling(education, energy, "production", "total_production", year)


def country_source_production(energy: DataFrame, suffix: str = "production") -> DataFrame:
    """Per country, one total column ``t_<source>`` per source over all lines and years."""
    cols = {s: energy_column(s, suffix) for s in SOURCES}
    present = [c for c in cols.values() if c in energy.columns]
    en = energy_lines(energy, "country", *present)
    return en.groupBy("country").agg(
        *[(F.sum(c) if c in energy.columns else F.lit(None).cast("double")).alias(f"t_{s}") for s, c in cols.items()]
    )


def correlations_to_rows(one_row: DataFrame, labels: list[str], label_col: str, value_col: str) -> DataFrame:
    """Turn a single-row aggregate with one column per label into one row per label."""
    structs = [
        F.struct(F.lit(label).alias(label_col), F.lit(k).alias("_k"), F.col(f"_c{k}").alias(value_col))
        for k, label in enumerate(labels)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def source_education_corr(education: DataFrame, energy: DataFrame, year: int = 2010) -> DataFrame:
    """Pearson correlation, per source, of country production totals with ``year`` cohort schooling.

    Every accepted cohort line of the year pairs with its country's totals, so
    a country weighs by its number of lines.  Always eight rows.
    """
    totals = country_source_production(energy)
    pairs = cohorts_of_year(education, year).join(totals, "country", "inner")
    stats = pairs.agg(*[pearson(F.col("yr_sch"), F.col(f"t_{s}")).alias(f"_c{k}") for k, s in enumerate(SOURCES)])
    rows = correlations_to_rows(stats, list(SOURCES), "source", "correlation")
    return rows.orderBy(F.col("correlation").desc_nulls_first(), F.col("_k")).drop("_k")


def country_avg_renewables(energy: DataFrame, first_year: int = 1980, last_year: int = 2010) -> DataFrame:
    """Per country, mean per-line renewable production (NULL counts as 0) over a year range."""
    cols = [energy_column(s, "production") for s in RENEWABLES]
    en = energy_lines(
        energy.where(F.col("year").between(first_year, last_year)), "country",
        *[c for c in cols if c in energy.columns],
    )
    renewable = sum_with_zero([source_measure(en, s, "production") for s in RENEWABLES]).cast("double")
    return en.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.avg(renewable).alias("avg_renewable")
    )


def country_avg_schooling(education: DataFrame, first_year: int = 1980, last_year: int = 2010) -> DataFrame:
    """Unweighted mean ``yr_sch`` per country over an inclusive year range, with line counts."""
    edu = education_lines(
        education.where(F.col("year").between(first_year, last_year)), "country", "yr_sch"
    )
    return edu.groupBy("country").agg(
        F.avg("yr_sch").alias("avg_schooling"), F.count(F.lit(1)).alias("lines")
    )


def rank_countries_by_schooling(education: DataFrame, first_year: int = 1980, last_year: int = 2010) -> DataFrame:
    """Countries ranked by mean schooling, highest first; NULL means rank first; ties share."""
    avg = country_avg_schooling(education, first_year, last_year).select("country", "avg_schooling")
    return rank_by(avg, "avg_schooling", "rank", decimals=RANK_DECIMALS)


def renewable_education_rank(
    education: DataFrame, energy: DataFrame, first_year: int = 1980, last_year: int = 2010,
) -> DataFrame:
    """Countries by the mean of their renewables rank and schooling rank.

    Both rankings run over every country that has the mean, before the two
    are joined, so a country found in only one dataset still takes a rank.
    """
    ren = country_avg_renewables(energy, first_year, last_year).select("country", "avg_renewable")
    edu = country_avg_schooling(education, first_year, last_year).select("country", "avg_schooling")
    r1 = rank_by(ren, "avg_renewable", "_r1", decimals=RANK_DECIMALS)
    r2 = rank_by(edu, "avg_schooling", "_r2", decimals=RANK_DECIMALS)
    joined = r1.join(r2, "country", "inner")
    return joined.select(
        "country", "avg_renewable", "avg_schooling",
        ((F.col("_r1") + F.col("_r2")).cast("double") / 2.0).alias("combined_rank"),
    ).orderBy(F.col("combined_rank").asc(), F.col("country").asc())
