"""Readers for delivered lines and stored tables, and checks of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from country_panel.schema import EXPECTED_ENERGY_COLUMNS


class MissingColumnsError(ValueError):
    """A delivered file lacks columns that a load requires."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: tuple[str, ...], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


def absent_energy_columns(df: DataFrame) -> list[str]:
    """The expected wide energy measure columns that this input does not carry."""
    present = set(df.columns)
    return [c for c in EXPECTED_ENERGY_COLUMNS if c not in present]
