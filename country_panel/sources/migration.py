"""Moves a stored normalized warehouse into the fact tables and loads delivered files on top.

Stored facts keep their place among the others under the name of the table that they
come from, with their old id as line number.  Every step has a load id of its own,
so a migration that stopped is run again and does only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.operators.checks import duplicate_keys, null_violations, raise_if_any
from country_panel.operators.ids import merge_countries
from country_panel.operators.lines import education_accepted, energy_accepted
from country_panel.plans.normalized import import_education, import_energy
from country_panel.schema import SOURCES, WAREHOUSE_SCHEMAS
from country_panel.session import materialized
from country_panel.sources.warehouse import Warehouse

STORED = {"education": "stored:populacao", "energy": "stored:producao"}


def _dimension(pais: DataFrame, education: DataFrame, energy: DataFrame) -> DataFrame:
    """``id, nome`` of all stored countries and newly delivered names; a repeated name has its smallest id."""
    names = education.where(education_accepted()).select("country").unionByName(energy.where(energy_accepted()).select("country"))
    return merge_countries(pais, names).groupBy("nome").agg(F.min("id").alias("id"))


def _stored_facts(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """One table's stored facts in the layout of the warehouse, but for the country's id."""
    if table == "education":
        facts = import_education(*[tables[t] for t in ("pais", "populacao", "media_estudo", "escolaridade")])
        number = F.col("populacao_id")
    else:
        facts = import_energy(*[tables[t] for t in ("pais", "producao", "fonte", "energia", "eletricidade")])
        number = F.col("producao_id")
        place = F.array_position(F.lit(list(SOURCES)), F.col("source"))
        facts = facts.withColumn("source_id", (number - 1) * len(SOURCES) + place)
    return facts.withColumns({"file_name": F.lit(STORED[table]), "line_no": number, "row_no": number})


def migrate_warehouse(warehouse: Warehouse, tables: dict[str, DataFrame], education: DataFrame, energy: DataFrame) -> None:
    """Write countries, stored facts and delivered lines; facts without a country are quarantined.

    ``tables`` holds the normalized tables by name.  A stored and a delivered fact about the same thing both stay.
    """
    for name in ("populacao", "producao"):
        raise_if_any(duplicate_keys(tables[name], name, "id"), f"{name} unique key id")
    warehouse.seed_countries(_dimension(tables["pais"], education, energy))
    countries = warehouse.table("country")
    for table in STORED:
        load = f"stored-{table}"
        if not warehouse.has_commit(table, load):
            facts = materialized(_stored_facts(tables, table).join(countries, "country", "left"), load)
            lost = facts.where("country is null").select(F.lit(table).alias("dataset"), "file_name", "line_no", F.lit("unknown_country").alias("reason"))
            kept = facts.where("country is not null").select(*WAREHOUSE_SCHEMAS[table].fieldNames())
            raise_if_any(null_violations(kept, table, ["row_no", "country_id"], id_col="row_no"), f"{table} not-null rule")
            warehouse.quarantine_rows(lost.distinct(), table, load)
            warehouse.append_part(table, load, kept)
    warehouse.load_education(education, "delivered-education", register=False)
    warehouse.load_energy(energy, "delivered-energy", register=False)


def facts_by_origin(warehouse: Warehouse) -> DataFrame:
    """Per country, its stored and its loaded facts, and totals over both."""
    report = warehouse.table("country").select("country", "country_id")
    sums = {"education": ["population"], "energy": ["production", "consumption"]}
    for table, columns in sums.items():
        stored = F.count_if(F.col("file_name") == STORED[table])
        facts = warehouse.table(table).groupBy("country_id").agg(
            stored.alias(f"stored_{table}"), (F.count("*") - stored).alias(f"loaded_{table}"), *[F.sum(c).alias(c) for c in columns]
        )
        report = report.join(facts, "country_id", "left")
    counts = [F.coalesce(f"{origin}_{table}", F.lit(0)).alias(f"{origin}_{table}") for table in sums for origin in ("stored", "loaded")]
    return report.select("country", "country_id", *counts, "population", "production", "consumption")
