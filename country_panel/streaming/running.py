"""Running aggregates over delivered line streams.

Both de-duplicate lines by ``(file_name, line_no)`` in the state store and add
each micro-batch's new lines to a :class:`RunningSums` sink, which sums them per
country, or per delivery file and day.  No watermark drops late lines: a file
that lands late still updates its own country or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from country_panel.operators.lines import LINE_KEY, education_accepted, energy_accepted, energy_lines
from country_panel.operators.reshape import line_total
from country_panel.schema import SOURCES, energy_column
from country_panel.streaming.sinks import RunningSums
from country_panel.streaming.source import run_stream

LINE = {"file_name": "string", "line_no": "bigint"}


def _run(lines: DataFrame, sink: RunningSums, checkpoint: str, name: str, until_caught_up: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: sink.write(batch, batch_id))
    return run_stream(writer, checkpoint, name, until_caught_up)


def energy_line_totals(lines: DataFrame) -> DataFrame:
    """Accepted lines (non-NULL country), each once, with production and consumption over the eight sources."""
    measures = [energy_column(s, m) for s in SOURCES for m in ("production", "consumption")
                if energy_column(s, m) in lines.columns]
    accepted = energy_lines(lines, "country", *measures)
    return accepted.select(
        *LINE_KEY, "country", F.lit(1).alias("lines"),
        line_total(accepted, "production").alias("total_production"),
        line_total(accepted, "consumption").alias("total_consumption"),
    )


def energy_totals_sink(spark: SparkSession, root: str) -> RunningSums:
    sums = {"lines": "bigint", "total_production": "double", "total_consumption": "double"}
    return RunningSums(spark, root, LINE, {"country": "string"}, sums)


def run_energy_totals(
    lines: DataFrame, sink: RunningSums, checkpoint: str, until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep per-country energy totals current as energy lines arrive."""
    return _run(energy_line_totals(lines), sink, checkpoint, "energy_totals", until_caught_up)


def _delivered(lines: DataFrame, dataset: str) -> DataFrame:
    accepted = education_accepted() if dataset == "education" else energy_accepted()
    return lines.select(
        F.lit(dataset).alias("dataset"), *LINE_KEY, F.to_date("delivered_at").alias("day"), F.lit(1).alias("lines"),
        F.when(accepted, F.lit(0)).otherwise(F.lit(1)).alias("rejected"),
    )


def delivered_lines(education_lines: DataFrame, energy_lines_: DataFrame) -> DataFrame:
    """Every line of both datasets once, with its delivery day (UTC) and whether a load rejects it.

    The day is the date of ``delivered_at`` (sessions run in UTC), so a line counts
    in its own day whenever it arrives.
    """
    both = _delivered(education_lines, "education").unionByName(_delivered(energy_lines_, "energy"))
    return both.dropDuplicates(["dataset", *LINE_KEY])


def delivery_counts_sink(spark: SparkSession, root: str) -> RunningSums:
    key = {"dataset": "string", "day": "date", "file_name": "string"}
    return RunningSums(spark, root, {"dataset": "string", **LINE}, key, {"lines": "bigint", "rejected": "bigint"})


def run_delivery_counts(
    education_lines: DataFrame, energy_lines_: DataFrame, sink: RunningSums, checkpoint: str,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Keep per-file daily delivery counts current as both datasets arrive."""
    return _run(delivered_lines(education_lines, energy_lines_), sink, checkpoint, "delivery_counts", until_caught_up)


def daily_delivery_counts(per_file: DataFrame) -> DataFrame:
    """Roll per-file counts up to one row per dataset and day: lines, files, rejected lines."""
    return per_file.groupBy("dataset", "day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("files"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    )
