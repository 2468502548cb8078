"""Per-country and per-country-year profiles of schooling, population and energy.

All of these are grouped aggregates over accepted, de-duplicated lines.
Grouping keys are exact names, so variant spellings stay separate.  Every
aggregate is partial (combined map-side), which keeps a country holding a
large share of the lines from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.functions.columns import age_band, scaled_population
from country_panel.operators.lines import education_lines, energy_lines
from country_panel.operators.reshape import line_total, source_measure
from country_panel.schema import EDUCATION_MEASURES, ENERGY_SUFFIXES, SOURCES, energy_column

ATTAINMENT = {k: v for k, v in EDUCATION_MEASURES.items() if v.startswith("pct_")}


def _energy_measure_columns(energy: DataFrame, suffixes: list[str]) -> list[str]:
    return [energy_column(s, x) for s in SOURCES for x in suffixes if energy_column(s, x) in energy.columns]


def cohort_population_totals(education: DataFrame) -> DataFrame:
    """Stored head counts per exact (country, year, sex, age band); NULL keys form groups."""
    lines = education_lines(education, "country", "year", "sex", "agefrom", "ageto", "pop")
    return lines.groupBy("country", "year", "sex", age_band().alias("age_band")).agg(
        F.sum(scaled_population()).cast("bigint").alias("population"), F.count(F.lit(1)).alias("lines")
    )


def weighted_avg_schooling(education: DataFrame) -> DataFrame:
    """Population-weighted and plain mean schooling per country and year."""
    lines = education_lines(education, "country", "year", "pop", "yr_sch")
    population = scaled_population()
    usable = F.col("yr_sch").isNotNull() & (population > 0)
    return lines.groupBy("country", "year").agg(
        (
            F.sum(F.when(usable, F.col("yr_sch") * population))
            / F.sum(F.when(usable, population)).cast("double")
        ).alias("weighted_schooling"),
        F.avg("yr_sch").alias("unweighted_schooling"),
        F.sum(population).cast("bigint").alias("population_total"),
    )


def attainment_profile(education: DataFrame) -> DataFrame:
    """Mean attainment percentages per country and year."""
    lines = education_lines(education, "country", "year", *ATTAINMENT)
    return lines.groupBy("country", "year").agg(*[F.avg(src).alias(dst) for src, dst in ATTAINMENT.items()])


def country_coverage(education: DataFrame, energy: DataFrame) -> DataFrame:
    """Which countries appear in which dataset, with line counts and the overall year span."""
    edu = education_lines(education, "country", "year").groupBy("country").agg(
        F.count(F.lit(1)).alias("education_lines"), F.lit(0).cast("bigint").alias("energy_lines"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
    en = energy_lines(energy, "country", "year").groupBy("country").agg(
        F.lit(0).cast("bigint").alias("education_lines"), F.count(F.lit(1)).alias("energy_lines"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
    both = edu.unionByName(en).groupBy("country").agg(
        F.sum("education_lines").cast("bigint").alias("education_lines"),
        F.sum("energy_lines").cast("bigint").alias("energy_lines"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
    )
    return both.withColumn("in_both", (F.col("education_lines") > 0) & (F.col("energy_lines") > 0))


def country_year_panel(education: DataFrame, energy: DataFrame) -> DataFrame:
    """Mean schooling and energy totals side by side per exact country and year."""
    edu = education_lines(education, "country", "year", "yr_sch").groupBy("country", "year").agg(
        F.avg("yr_sch").alias("avg_schooling"),
        F.lit(None).cast("double").alias("total_production"),
        F.lit(None).cast("double").alias("total_consumption"),
        F.count(F.lit(1)).alias("education_lines"), F.lit(0).cast("bigint").alias("energy_lines"),
    )
    cols = _energy_measure_columns(energy, ["production", "consumption"])
    en_lines = energy_lines(energy, "country", "year", *cols, require_year=True)
    en = en_lines.groupBy("country", "year").agg(
        F.lit(None).cast("double").alias("avg_schooling"),
        F.sum(line_total(en_lines, "production")).alias("total_production"),
        F.sum(line_total(en_lines, "consumption")).alias("total_consumption"),
        F.lit(0).cast("bigint").alias("education_lines"), F.count(F.lit(1)).alias("energy_lines"),
    )
    return edu.unionByName(en).groupBy("country", "year").agg(
        F.max("avg_schooling").alias("avg_schooling"),
        F.max("total_production").alias("total_production"),
        F.max("total_consumption").alias("total_consumption"),
        F.sum("education_lines").cast("bigint").alias("education_lines"),
        F.sum("energy_lines").cast("bigint").alias("energy_lines"),
    )


def yearly_schooling(education: DataFrame) -> DataFrame:
    """``country, year, mean`` of non-NULL ``yr_sch`` per country and year."""
    return education_lines(education, "country", "year", "yr_sch").groupBy("country", "year").agg(
        F.avg("yr_sch").alias("mean")
    )


def schooling_change_by_period(education: DataFrame, period: int = 5) -> DataFrame:
    """Change in mean schooling from ``period`` years earlier, per country and year."""
    m = yearly_schooling(education).where(F.col("mean").isNotNull())
    end = m.select("country", "year", F.col("mean").alias("end_mean"))
    start = m.select("country", (F.col("year") + period).alias("year"), F.col("mean").alias("start_mean"))
    return end.join(start, ["country", "year"], "inner").select(
        "country", "year", "start_mean", "end_mean", (F.col("end_mean") - F.col("start_mean")).alias("change")
    )


def schooling_gain_percent(education: DataFrame, start_year: int = 2000, end_year: int = 2010) -> DataFrame:
    """Relative gain in mean schooling between two years, sorted by percentage."""
    lines = education_lines(education.where(F.col("year").isin(start_year, end_year)), "country", "year", "yr_sch")
    means = lines.groupBy("country").agg(
        F.avg(F.when(F.col("year") == start_year, F.col("yr_sch"))).alias("mean_2000"),
        F.avg(F.when(F.col("year") == end_year, F.col("yr_sch"))).alias("mean_2010"),
    ).where(F.col("mean_2000").isNotNull() & F.col("mean_2010").isNotNull())
    gain = F.col("mean_2010") - F.col("mean_2000")
    return (
        means.withColumn("gain", gain)
        .withColumn("gain_percent", F.when(F.col("mean_2000") != 0, F.lit(100.0) * F.col("gain") / F.col("mean_2000")))
        .select("country", "mean_2000", "mean_2010", "gain", "gain_percent")
        .orderBy(F.col("gain_percent").desc_nulls_first(), F.col("country").asc())
    )


def schooling_by_decade(education: DataFrame) -> DataFrame:
    """Mean schooling per country and decade, with line counts and year span."""
    lines = education_lines(education, "country", "year", "yr_sch")
    decade = (F.col("year") - F.col("year") % 10).cast("int")
    return lines.groupBy("country", decade.alias("decade")).agg(
        F.avg("yr_sch").alias("avg_schooling"), F.count(F.lit(1)).alias("lines"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )


def country_energy_totals(energy: DataFrame) -> DataFrame:
    """Per country: production, consumption and electricity over all sources and years."""
    cols = _energy_measure_columns(energy, ["production", "consumption", "electricity"])
    lines = energy_lines(energy, "country", *cols)
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_total(lines, "production")).alias("total_production"),
        F.sum(line_total(lines, "consumption")).alias("total_consumption"),
        F.sum(line_total(lines, "electricity")).alias("total_electricity"),
    )


def country_source_totals(energy: DataFrame) -> DataFrame:
    """Eight rows per country: each source's measure totals and the lines reporting it.

    The sums are taken wide (one aggregate per source and measure) and only
    then turned into rows, so the shuffle carries one row per country.
    """
    cols = _energy_measure_columns(energy, list(ENERGY_SUFFIXES))
    lines = energy_lines(energy, "country", *cols)
    aggs = [F.count(F.lit(1)).alias("_lines")]
    for s in SOURCES:
        for suffix, name in (("production", "production"), ("consumption", "consumption"),
                             ("electricity", "electricity"), ("share_elec", "electricity_share_sum")):
            aggs.append(F.sum(source_measure(lines, s, suffix)).alias(f"{s}__{name}"))
        present = [F.col(energy_column(s, x)) for x in ENERGY_SUFFIXES if energy_column(s, x) in lines.columns]
        reported = F.coalesce(*present).isNotNull() if present else F.lit(False)
        aggs.append(F.count(F.when(reported, F.lit(1))).alias(f"{s}__lines_reported"))
    wide = lines.groupBy("country").agg(*aggs)
    measures = ["production", "consumption", "electricity", "electricity_share_sum", "lines_reported"]
    structs = [
        F.struct(F.lit(s).alias("source"), *[F.col(f"{s}__{m}").alias(m) for m in measures]) for s in SOURCES
    ]
    return wide.select("country", F.inline(F.array(*structs)))


def schooling_gender_gap(education: DataFrame) -> DataFrame:
    """Per country and year, mean years of schooling of women less those of men, over age bands that have both.

    Bands weigh the same however many lines describe them.
    """
    sex = F.upper("sex")
    lines = education_lines(education, "country", "year", "sex", "agefrom", "ageto", "pop", "yr_sch")
    bands = (
        lines.where("agefrom is not null and ageto is not null").groupBy("country", "year", "agefrom", "ageto")
        .agg(F.avg(F.when(sex == "F", F.col("yr_sch"))).alias("women"), F.avg(F.when(sex == "M", F.col("yr_sch"))).alias("men"))
        .where("women is not null and men is not null")
    )
    means = bands.groupBy("country", "year").agg(
        F.count("*").alias("bands"), F.avg("women").alias("years_women"), F.avg("men").alias("years_men")
    )
    return means.withColumn("gap", F.col("years_women") - F.col("years_men"))
