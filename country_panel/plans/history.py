"""Energy production as it was known at the end of past months.

Revised lines replace earlier ones, so a total read today differs from the one
published before a revision.  The history keeps, for every country and year, each
line that was current when a month ended, with the months it was current for.
Of the lines of one month only the last can be current at its end, so the history
has at most one row per country, year and month, however often lines are revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from country_panel.operators.latest import latest_per_key
from country_panel.operators.lines import energy_lines
from country_panel.operators.reshape import line_total
from country_panel.schema import SOURCES, energy_column


def energy_line_history(energy: DataFrame) -> DataFrame:
    """``country, year``, the current line, its ``total_production`` and the months ``known_from`` to ``known_until``.

    Both are first days of months; ``known_until`` is the first month at whose end
    another line was current, and null for a line that still is.
    """
    measures = [c for c in (energy_column(s, "production") for s in SOURCES) if c in energy.columns]
    lines = energy_lines(energy, "country", "year", "delivered_at", *measures, require_year=True)
    monthly = latest_per_key(
        lines.withColumns({"known_from": F.trunc("delivered_at", "month"), "total_production": line_total(lines, "production")}),
        ["country", "year", "known_from"], ["total_production"], count_col=None,
    )
    following = Window.partitionBy("country", "year").orderBy("known_from")
    return monthly.withColumn("known_until", F.lead("known_from").over(following))


def energy_totals_as_known(history: DataFrame) -> DataFrame:
    """Per month and country: the years with a current line at the month's end, and their total production."""
    spans = history.groupBy("country", "known_from", "known_until").agg(
        F.count("*").alias("years"), F.sum("total_production").alias("total_production")
    )
    last = history.agg(F.max("known_from")).first()[0]
    until = F.coalesce(F.add_months("known_until", -1), F.lit(last).cast("date"))
    months = F.sequence("known_from", until, F.expr("interval 1 month"))
    return spans.withColumn("month", F.explode(months)).groupBy("month", "country").agg(
        F.sum("years").alias("years"), F.sum("total_production").alias("total_production")
    )
