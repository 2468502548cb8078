"""Country-by-year education and energy analytics on Spark.

The package loads delivery files of education cohorts and wide energy
series, keeps a country dimension, checks key integrity, converts to and
from a normalized eight-table layout, and answers analytical questions
about schooling and energy at scale.  Every job is a plain
DataFrame-to-DataFrame function; :mod:`country_panel.jobs` wraps them as
``(spark, data_dir)`` callables that read the stored tables.
"""

from country_panel.schema import (
    EDUCATION_MEASURES,
    ENERGY_SUFFIXES,
    RENEWABLES,
    SOURCES,
)

__all__ = ["EDUCATION_MEASURES", "ENERGY_SUFFIXES", "RENEWABLES", "SOURCES"]
