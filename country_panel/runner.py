"""Run analyses by name, or all of them, and hand back each result.

Names are the job names below; the short command names the analyses have
always had (``education-variation``, ``consumo-educacao``,
``producao-educacao``, ``correlacao``, ``education-disparity-energy``) are
accepted as well.  Results stay DataFrames: nothing is fetched to the driver
unless the caller asks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel import jobs

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "schooling_gain_energy": jobs.schooling_gain_energy,
    "consumption_education": jobs.consumption_education,
    "production_education": jobs.production_education,
    "source_education_corr": jobs.source_education_corr,
    "renewable_education_rank": jobs.renewable_education_rank,
    "schooling_gain_energy_as_written": jobs.schooling_gain_energy_as_written,
    "consumption_education_as_written": jobs.consumption_education_as_written,
    "production_education_as_written": jobs.production_education_as_written,
    "source_education_corr_as_written": jobs.source_education_corr_as_written,
    "renewable_education_rank_as_written": jobs.renewable_education_rank_as_written,
}

# Short command names of the five analyses and the job each one runs.
COMMAND_NAMES = {
    "education-variation": "schooling_gain_energy",
    "consumo-educacao": "consumption_education",
    "producao-educacao": "production_education",
    "correlacao": "source_education_corr",
    "education-disparity-energy": "renewable_education_rank",
}

# What "all" runs: the five analyses over delivered lines.
DEFAULT_ANALYSES = tuple(COMMAND_NAMES.values())


def resolve(names: Iterable[str] | None) -> list[str]:
    """Job names for the requested names (``None`` or ``all`` means the five analyses)."""
    if names is None:
        return list(DEFAULT_ANALYSES)
    out: list[str] = []
    for name in names:
        if name == "all":
            out.extend(DEFAULT_ANALYSES)
            continue
        job = COMMAND_NAMES.get(name, name)
        if job not in ANALYSES:
            known = ", ".join([*ANALYSES, *COMMAND_NAMES])
            raise KeyError(f"unknown analysis {name!r}; known: {known}")
        out.append(job)
    return list(dict.fromkeys(out))


def run_named_analyses(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Each requested analysis's result, keyed by job name, in request order."""
    return {name: ANALYSES[name](spark, data_dir) for name in resolve(names)}


def as_rows(results: dict[str, DataFrame]) -> DataFrame:
    """All results in one frame: ``analysis``, ``ordinal`` (increasing in result order), ``row`` as JSON."""
    frames = [
        df.select(
            F.lit(name).alias("analysis"),
            F.monotonically_increasing_id().alias("ordinal"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        for name, df in results.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
