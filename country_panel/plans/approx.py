"""Approximate counts and quantiles, heavy countries, and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.operators.lines import (
    LINE_KEY,
    distinct_lines,
    education_accepted,
    education_lines,
    energy_accepted,
)

# Theta sketch size: exact below 2**14 distinct values, about 0.8% relative
# standard error above.
THETA_LG_ENTRIES = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_countries(education: DataFrame, energy: DataFrame) -> DataFrame:
    """Estimated distinct exact country names among accepted lines, per dataset.

    A theta sketch is mergeable across tasks, so no exact distinct set is
    ever gathered.  Line copies do not matter for a distinct count, so no
    line de-duplication is needed either.  Names get a prefix because a sketch
    ignores empty strings, and an empty name counts.
    """
    def one(raw: DataFrame, dataset: str, accepted) -> DataFrame:
        return raw.where(accepted).agg(
            F.lit(dataset).alias("dataset"),
            F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("n"), "country"), THETA_LG_ENTRIES)).cast("double").alias("estimate"),
        )

    return one(education, "education", education_accepted()).unionByName(one(energy, "energy", energy_accepted()))


def approx_schooling_quantiles(education: DataFrame) -> DataFrame:
    """Per year: exact line count and approximate quartiles of cohort schooling."""
    lines = education_lines(education, "year", "yr_sch").where(F.col("yr_sch").isNotNull())
    q = F.percentile_approx("yr_sch", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return lines.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "year", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75")
    )


def approx_heavy_countries(education: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Countries holding at least ``threshold`` of all accepted education lines, with their share.

    Per-country counts are a partial aggregate (one row per country and
    task), so the shares are exact.  The total is a one-row aggregate of
    those counts, attached through a broadcast of that single row.
    """
    counts = education_lines(education, "country").groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total")).withColumn("_one", F.lit(1))
    shares = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return shares.select(
        "country", (F.col("_n") / F.col("_total")).alias("share_estimate")
    ).where(F.col("share_estimate") >= threshold)


def sample_cohorts_by_country(education: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each accepted line kept independently with probability ``fraction``.

    The decision is a hash of the seed and the line key, so it does not depend
    on partitioning, and copies of a line are kept or dropped together.  The
    sample is taken before de-duplication, so only the sample is shuffled.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("file_name"), F.col("line_no")), F.lit(1 << 40))
         / F.lit(float(1 << 40)))
    kept = education.where(education_accepted()).where(u < fraction).select(*LINE_KEY, "country", "yr_sch")
    return distinct_lines(kept)
