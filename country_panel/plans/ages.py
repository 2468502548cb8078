"""Schooling for the same age groups everywhere, from bands of any kind.

Countries report single years of age, five-year bands, open-ended bands and
subtotals side by side.  The bounds of a cohort's bands cut its ages into
stretches within which nothing changes; each stretch is taken from the narrowest
band over it, so that subtotals only fill gaps, and brings its share of the heads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.functions.columns import scaled_population
from country_panel.operators.latest import latest_per_key
from country_panel.operators.lines import education_lines

COHORT = ["country", "year", "sex"]
OPEN_ENDED, OLDEST = 999, 99
# First ages of the groups after the youngest.
GROUP_STARTS = {"25_64": 25, "65_over": 65}
YOUNGEST = "under_25"


def schooling_by_common_ages(education: DataFrame) -> DataFrame:
    """``population`` and mean schooling ``years_total`` per country, year, sex and ``age_group``.

    A band's heads are spread evenly over its ages.  At equal width the band that
    starts later counts, then the one with the lower stated end.
    """
    lines = education_lines(education, *COHORT, "agefrom", "ageto", "delivered_at", "pop", "yr_sch")
    current = latest_per_key(lines, [*COHORT, "agefrom", "ageto"], ["pop", "yr_sch"], count_col=None)
    end = F.when(F.col("ageto") == OPEN_ENDED, F.greatest(F.lit(OLDEST), "agefrom")).otherwise(F.col("ageto"))
    band = F.struct(
        (end - F.col("agefrom") + 1).alias("width"), (-F.col("agefrom")).alias("later"), "ageto", "agefrom", end.alias("end"),
        scaled_population().alias("heads"), F.col("yr_sch").alias("schooling"),
    )
    bands = current.where("agefrom <= ageto").groupBy(*COHORT).agg(F.sort_array(F.collect_list(band)).alias("bands"))
    bounds = F.flatten(F.transform("bands", lambda b: F.array(b["agefrom"], b["end"] + 1)))
    starts = F.array_sort(F.array_distinct(F.concat(bounds, F.array(*map(F.lit, GROUP_STARTS.values())))))
    stretches = bands.withColumn("starts", starts).select(*COHORT, "bands", "starts", F.posexplode("starts").alias("i", "age")).select(
        *COHORT, "age", (F.get("starts", F.col("i") + 1) - F.col("age")).alias("ages"),
        F.get(F.filter("bands", lambda b: (b["agefrom"] <= F.col("age")) & (b["end"] >= F.col("age"))), F.lit(0)).alias("band"),
    ).where("band is not null")
    group = F.lit(YOUNGEST)
    for name, start in GROUP_STARTS.items():
        group = F.when(F.col("age") >= start, name).otherwise(group)
    heads = F.col("band.heads") * F.col("ages") / F.col("band.width")
    schooled = F.when(F.col("band.schooling").isNotNull(), heads)
    return stretches.groupBy(*COHORT, group.alias("age_group")).agg(
        F.sum(heads).alias("population"),
        F.try_divide(F.sum(schooled * F.col("band.schooling")), F.sum(schooled)).alias("years_total"),
    )
