"""Continuous loads of delivered lines into the warehouse fact tables.

Every micro-batch is handled like a small batch load: rejected lines are
quarantined, new country names are appended to the dimension, and the shaped
facts are committed under the micro-batch id.  Lines are known by
``(file_name, line_no)``, and those that the warehouse already holds are left
out, so a re-sent file or a replayed copy adds nothing, however late it comes.
The commit log tells which earlier micro-batches brought lines of the same
delivery files; only those are looked at, so a micro-batch costs about as much
after years as on the first day, and no state is kept beside the tables.
A micro-batch whose facts are committed is skipped, which is what makes a
restart from the last checkpoint neither lose nor double lines.
Micro-batch ids start at 0 again with a new checkpoint, so they are kept apart by
the id of the streaming query.

The facts carry no row numbers: numbering in arrival order would need the
whole history.  Country ids follow the dimension rules of a batch load (names
already known keep their ids, each new exact name gets the next free id),
assigned in the order names first arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from country_panel.operators.lines import (
    LINE_KEY,
    education_accepted,
    energy_accepted,
    one_per_line,
    quarantined,
    without_lines,
)
from country_panel.operators.reshape import unpivot_sources
from country_panel.schema import EDUCATION_MEASURES, EXPECTED_ENERGY_COLUMNS, WAREHOUSE_SCHEMAS
from country_panel.sources.warehouse import Warehouse, shape_education
from country_panel.streaming.source import run_stream

EDUCATION_LINE_COLUMNS = ["country", "year", "sex", "agefrom", "ageto", "pop", *EDUCATION_MEASURES]


def _load_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int, dataset: str, table: str, shape) -> None:
    schema = WAREHOUSE_SCHEMAS[table]
    load_id = f"{table}-{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
    # The facts come last, so with them the whole micro-batch is done.
    if warehouse.has_commit(table, load_id):
        return
    accepted = batch.where(education_accepted() if dataset == "education" else energy_accepted())
    files = batch.select("file_name").distinct()
    rejected = without_lines(quarantined(batch, dataset), warehouse.rejected_keys(dataset, f"{table}-"))
    warehouse.quarantine_rows(rejected, dataset, load_id)
    countries = warehouse.register_countries(accepted.select("country"), f"{load_id}-country")
    new = one_per_line(without_lines(accepted, warehouse.stored_keys(table, files)))
    warehouse.append_part(table, load_id, shape(new).join(countries, "country", "inner").select(*schema.fieldNames()))


def _education_facts(accepted: DataFrame) -> DataFrame:
    return shape_education(accepted)


def _energy_facts(accepted: DataFrame) -> DataFrame:
    return unpivot_sources(accepted, ["file_name", "line_no", "country", "year"]).drop("k")


def load_education_stream(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, until_caught_up: bool = True,
) -> StreamingQuery:
    """Load a stream of delivered education lines into ``education_stream``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _load_batch(warehouse, batch, batch_id, "education", "education_stream",
                    _education_facts)

    writer = lines.select(*LINE_KEY, *EDUCATION_LINE_COLUMNS).writeStream.foreachBatch(handle)
    return run_stream(writer, checkpoint, "education_facts", until_caught_up)


def load_energy_stream(
    lines: DataFrame, warehouse: Warehouse, checkpoint: str, until_caught_up: bool = True,
) -> StreamingQuery:
    """Load a stream of delivered wide energy lines into ``energy_stream`` (eight rows per line)."""
    present = [c for c in EXPECTED_ENERGY_COLUMNS if c in lines.columns]

    def handle(batch: DataFrame, batch_id: int) -> None:
        _load_batch(warehouse, batch, batch_id, "energy", "energy_stream",
                    _energy_facts)

    writer = lines.select(*LINE_KEY, "country", "year", *present).writeStream.foreachBatch(handle)
    return run_stream(writer, checkpoint, "energy_facts", until_caught_up)


def education_stream_facts(warehouse: Warehouse) -> DataFrame:
    """The committed facts of the education stream, in table column order."""
    return warehouse.table("education_stream")


def energy_stream_facts(warehouse: Warehouse) -> DataFrame:
    """The committed facts of the energy stream, in table column order."""
    return warehouse.table("energy_stream")


def rejected_lines(warehouse: Warehouse, dataset: str) -> DataFrame:
    """The lines a continuous load rejected, with the reason and the micro-batch that first met them."""
    return warehouse.quarantine(dataset).where(F.col("load").startswith(f"{dataset}_stream-")).select(
        "dataset", F.substring_index("load", "-", -1).cast("bigint").alias("batch_id"), *LINE_KEY, "reason"
    )
