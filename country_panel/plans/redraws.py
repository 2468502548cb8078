"""How far a correlation moves when countries are redrawn at random, to tell a finding from chance.

A redraw picks as many countries as there are, with replacement.  Countries lie in
blocks; how many picks fall into each block is drawn first, from a seed alone, so every
task can then draw the picks of its own block.  Thus all redraws are made in one pass,
each with exactly the right number of picks, and no task holds all countries.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.plans.analyses import cohorts_of_year, country_source_production, source_education_corr
from country_panel.schema import SOURCES
from country_panel.session import materialized

REDRAWS = 4000
BLOCK_COUNTRIES = 2048
# Redraws made at once: bounds memory.
REDRAWS_AT_ONCE = 250
TAIL = 0.025
SUMS = ["n", "x", "y", "xx", "xy", "yy"]
PARTIAL = "source string, redraw int, " + ", ".join(f"{c} double" for c in [*SUMS, "least_x", "most_x", "least_y", "most_y"])


def _per_country(education: DataFrame, energy: DataFrame, year: int) -> DataFrame:
    """For each source and country with complete pairs: sums over its pairs, with both values less their means."""
    schooling = cohorts_of_year(education, year).where("yr_sch is not null")
    totals = country_source_production(energy)
    # Distances from the overall means keep the sums of squares precise.
    middle = schooling.agg(F.avg("yr_sch").alias("middle"))
    y = F.col("yr_sch") - F.col("middle")
    cohorts = schooling.join(F.broadcast(middle)).groupBy("country").agg(
        F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"), F.min(y).alias("least_y"), F.max(y).alias("most_y")
    )
    rows = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"t_{s}").alias("x")) for s in SOURCES])
    return cohorts.join(totals, "country").select(*cohorts.columns, F.inline(rows)).where("x is not null")


def _picks(seed: list[int], counts: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` countries is picked, for one number of picks per redraw."""
    redraw = np.repeat(np.arange(len(counts)), counts)
    picked = np.random.default_rng(seed).integers(0, size, counts.sum())
    return np.bincount(redraw * size + picked, minlength=len(counts) * size).reshape(len(counts), size)


def source_education_corr_range(
    education: DataFrame, energy: DataFrame, year: int = 2010, redraws: int = REDRAWS, seed: int = 1, block_countries: int = BLOCK_COUNTRIES,
) -> DataFrame:
    """Per source, its correlation with schooling and the range that 95 % of redraws lie in.

    All pairs of a country are taken each time it is picked.  Redraws without a correlation,
    as all their values are equal, are left out.  ``countries`` counts those with complete pairs.
    """
    pairs = materialized(_per_country(education, energy, year), "pairs-per-country")
    blocks = 1 + pairs.select("country").distinct().count() // block_countries
    blocked = pairs.withColumn("block", F.pmod(F.xxhash64("country"), F.lit(blocks)).cast("int"))
    sizes = {s: np.zeros(blocks, int) for s in SOURCES}
    middles = {}
    # One number for each source and block of countries.
    for row in blocked.groupBy("source", "block").agg(F.count("*").alias("countries")).collect():
        sizes[row["source"]][row["block"]] = row["countries"]
    for row in pairs.groupBy("source").agg(F.avg("x").alias("middle")).collect():
        middles[row["source"]] = row["middle"]

    def redrawn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        source, block = key
        rows = rows.sort_values("country")
        x, n = rows["x"].to_numpy() - middles[source], rows["n"].to_numpy(float)
        y, yy = rows["y"].to_numpy(), rows["yy"].to_numpy()
        sums = np.stack([n, n * x, y, n * x * x, x * y, yy], axis=1)
        bounds = [(x, x), (rows["least_y"].to_numpy(), rows["most_y"].to_numpy())]
        own, size = zlib.crc32(source.encode()), sizes[source]
        counts = np.random.default_rng([seed, own]).multinomial(size.sum(), size / size.sum(), redraws)[:, block]
        parts = []
        for start in range(0, redraws, REDRAWS_AT_ONCE):
            picks = _picks([seed, own, int(block), start], counts[start : start + REDRAWS_AT_ONCE], len(rows))
            ends = [end for low, high in bounds for end in (np.where(picks > 0, low, np.inf).min(1), np.where(picks > 0, high, -np.inf).max(1))]
            parts.append(np.column_stack([picks @ sums, *ends]))
        result = pd.DataFrame(np.concatenate(parts), columns=[*SUMS, "least_x", "most_x", "least_y", "most_y"])
        result.insert(0, "redraw", np.arange(redraws))
        result.insert(0, "source", source)
        return result

    partial = blocked.groupBy("source", "block").applyInPandas(redrawn, PARTIAL)
    whole = partial.groupBy("source", "redraw").agg(
        *[F.sum(c).alias(c) for c in SUMS], *[F.min(c).alias(c) for c in ("least_x", "least_y")], *[F.max(c).alias(c) for c in ("most_x", "most_y")],
    )
    product = lambda a, b: F.col(a + b) - F.col(a) * F.col(b) / F.col("n")
    varies = (F.col("least_x") < F.col("most_x")) & (F.col("least_y") < F.col("most_y"))
    value = F.try_divide(product("x", "y"), F.sqrt(product("x", "x") * product("y", "y")))
    ranges = whole.select("source", F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("c")).groupBy("source").agg(
        F.percentile("c", F.lit(TAIL)).alias("low"), F.percentile("c", F.lit(1 - TAIL)).alias("high")
    )
    counted = pairs.groupBy("source").agg(F.count("*").alias("countries"))
    known = F.col("correlation").isNotNull()
    return source_education_corr(education, energy, year).join(ranges, "source", "left").join(counted, "source", "left").select(
        "source", "correlation", F.when(known, F.col("low")).alias("low"), F.when(known, F.col("high")).alias("high"),
        F.coalesce("countries", F.lit(0)).alias("countries"),
    )
