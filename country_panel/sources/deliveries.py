"""Loads of whole delivery files: a file that was cut off in transfer waits until the rest has come.

The warehouse keeps a list of the files it has taken on, written before their lines
are loaded.  A file on the list is never taken on again, and a run that stopped
partway is finished by the next one under the same load id, so no line is loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.operators.lines import education_accepted, energy_accepted
from country_panel.plans.quality import reconcile_deliveries
from country_panel.schema import SOURCES
from country_panel.session import materialized
from country_panel.sources.warehouse import LOAD_ORDER, AppendLog, Warehouse

FILE = ["dataset", "file_name"]


def _actions(manifest: DataFrame, education: DataFrame, energy: DataFrame) -> DataFrame:
    """Each announced or received file's status and what follows from it."""
    nothing = (F.col("received_lines") == 0) & F.col("status").isin("missing", "uncounted")
    action = F.when(F.col("status") == "truncated", "held").when(nothing, "awaited").otherwise("loaded")
    return reconcile_deliveries(manifest, education, energy).select(*FILE, "status", action.alias("action"), "received_lines")


def _new_names(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Per file, how many names that are not among ``countries`` its lines were the first to bring."""
    place = F.struct("delivered_at", "dataset", "file_name", "line_no")
    first = lines.groupBy("country").agg(F.min(place).alias("first")).join(countries, "country", "left_anti")
    return first.groupBy("first.dataset", "first.file_name").agg(F.count("*").alias("new_countries"))


def load_complete_deliveries(warehouse: Warehouse, manifest: DataFrame, education: DataFrame, energy: DataFrame) -> DataFrame:
    """Load every file that arrived whole and was not loaded before; returns one row per file.

    ``loaded_lines`` and ``rejected_lines`` count what the warehouse holds of a loaded file.
    ``new_countries`` counts the names that this run added, each for the file that had it first.
    """
    spark, raw = warehouse.spark, {"education": education, "energy": energy}
    taken = AppendLog(spark, warehouse.path("_deliveries"), "load string, dataset string, file_name string")
    finished = AppendLog(spark, warehouse.path("_deliveries_finished"), "load string")
    actions = materialized(_actions(manifest, education, energy), "delivery-actions")
    whole = actions.where("action = 'loaded' and received_lines > 0").select(*FILE).join(taken.read(), FILE, "left_anti")
    if not whole.isEmpty():
        whole.select(F.lit(uuid.uuid4().hex[:12]).alias("load"), *FILE).write.mode("append").parquet(taken.path)
    countries = materialized(warehouse.table("country").select("country"), "countries-before")
    # Mostly one load: that of this run, and of an earlier one if it stopped.
    files = taken.read().join(finished.read(), "load", "left_anti")
    for load in sorted(row["load"] for row in files.select("load").distinct().collect()):
        def lines(dataset: str) -> DataFrame:
            own = taken.read().where((F.col("load") == load) & (F.col("dataset") == dataset))
            return raw[dataset].join(own.select("file_name"), "file_name", "left_semi")

        warehouse.load_education(lines("education"), f"{load}-education")
        warehouse.load_energy(lines("energy"), f"{load}-energy")
        finished.append([(load,)])

    accepted = {"education": education_accepted(), "energy": energy_accepted()}
    named = [raw[d].where(accepted[d]).select(F.lit(d).alias("dataset"), *LOAD_ORDER, "country") for d in raw]
    new = _new_names(named[0].unionByName(named[1]).join(taken.read(), FILE, "left_semi"), countries)
    facts = warehouse.table("education").select(F.lit("education").alias("dataset"), "file_name").unionByName(
        warehouse.table("energy").where(F.col("source") == SOURCES[0]).select(F.lit("energy").alias("dataset"), "file_name")
    )
    rejected = warehouse.quarantine("education").select(*FILE).unionByName(warehouse.quarantine("energy").select(*FILE))
    report = actions
    for counts in (facts.groupBy(*FILE).agg(F.count("*").alias("loaded_lines")), rejected.groupBy(*FILE).agg(F.count("*").alias("rejected_lines")), new):
        report = report.join(counts, FILE, "left")
    return report.select(*FILE, "status", "action", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_lines", "rejected_lines", "new_countries")])
