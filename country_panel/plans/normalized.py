"""Conversion between our facts and the eight-table normalized layout.

Export writes the true measure meanings (production as production).  Import
reads tables as an earlier loader stored them, whose energy measures are
crossed, and undoes the crossing.  Both directions are narrow projections
of the facts plus equi-joins on unique ids, so the only shuffles are the
joins that follow declared references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.functions.columns import nan_to_null
from country_panel.operators.reshape import source_measure
from country_panel.schema import EDUCATION_MEASURES, SOURCE_SLOTS, SOURCES

# Stored schooling and attainment columns, and the cohort-fact columns they hold.
SCHOOLING_COLUMNS = {
    "media_anos_primario": "years_primary",
    "media_anos_secundario": "years_secondary",
    "media_anos_superior": "years_tertiary",
    "media_anos_estudo": "years_total",
}
ATTAINMENT_COLUMNS = {
    "porc_sem_escolaridade": "pct_none",
    "porc_primario_alcancado": "pct_primary_attained",
    "porc_primario_completo": "pct_primary_complete",
    "porc_secundario_alcancado": "pct_secondary_attained",
    "porc_secundario_completo": "pct_secondary_complete",
    "porc_superior_alcancado": "pct_tertiary_attained",
    "porc_superior_completo": "pct_tertiary_complete",
}
SLOT_SOURCE = dict(zip(SOURCE_SLOTS, SOURCES))

# Where the earlier loader stored each true energy measure (the pairs are crossed).
STORED_ENERGY = {
    "production": "consumo",
    "consumption": "producao",
    "production_change": "mudanca_anual_consumo",
    "consumption_change": "mudanca_anual_producao",
}


def export_education(facts: DataFrame) -> dict[str, DataFrame]:
    """Cohort, schooling and attainment rows from cohort facts; ids are the row numbers."""
    populacao = facts.select(
        F.col("row_no").alias("id"), F.col("year").alias("ano"), F.col("sex").alias("sexo"),
        F.col("age_band").alias("faixa_etaria"), F.col("population").alias("quantidade"),
        F.col("country_id").alias("pais_id"),
    )
    media = facts.select(
        F.col("row_no").alias("id"), *[F.col(v).alias(k) for k, v in SCHOOLING_COLUMNS.items()],
        F.col("row_no").alias("populacao_id"),
    )
    escolaridade = facts.select(
        F.col("row_no").alias("id"), *[F.col(v).alias(k) for k, v in ATTAINMENT_COLUMNS.items()],
        F.col("row_no").alias("populacao_id"),
    )
    return {"populacao": populacao, "media_estudo": media, "escolaridade": escolaridade}


def export_energy(lines: DataFrame) -> dict[str, DataFrame]:
    """Country-year, bridge, energy and electricity rows from numbered wide energy lines.

    ``lines`` holds ``row_no``, ``country_id``, ``year`` and the wide measures.
    Slot k of line r holds ``8 * (r - 1) + k``, and the bridge, energy and
    electricity rows of that slot share the id.
    """
    def key(k: int):
        return ((F.col("row_no") - 1) * 8 + k).cast("bigint")

    producao = lines.select(
        F.col("row_no").alias("id"), F.col("year").alias("ano"), F.col("country_id").alias("pais_id"),
        *[key(k).alias(slot) for k, slot in enumerate(SOURCE_SLOTS, start=1)],
    )
    structs = [
        F.struct(
            key(k).alias("id"),
            source_measure(lines, s, "production").alias("production"),
            source_measure(lines, s, "consumption").alias("consumption"),
            source_measure(lines, s, "prod_change_twh").alias("production_change"),
            source_measure(lines, s, "cons_change_twh").alias("consumption_change"),
            source_measure(lines, s, "electricity").alias("electricity"),
            source_measure(lines, s, "share_elec").alias("electricity_share"),
        )
        for k, s in enumerate(SOURCES, start=1)
    ]
    long = lines.select(F.inline(F.array(*structs)))
    fonte = long.select("id", F.col("id").alias("energia"), F.col("id").alias("eletricidade"))
    energia = long.select(
        "id", F.col("production").alias("producao"), F.col("consumption").alias("consumo"),
        F.col("consumption_change").alias("mudanca_anual_consumo"),
        F.col("production_change").alias("mudanca_anual_producao"),
    )
    eletricidade = long.select("id", F.col("electricity").alias("producao"), F.col("electricity_share").alias("porcentagem"))
    return {"producao": producao, "fonte": fonte, "energia": energia, "eletricidade": eletricidade}


def import_education(pais: DataFrame, populacao: DataFrame, media_estudo: DataFrame, escolaridade: DataFrame) -> DataFrame:
    """Cohort facts rebuilt from stored tables by their declared references; NaN becomes NULL."""
    pop = populacao.select(
        F.col("id").alias("populacao_id"), F.col("ano").alias("year"), F.col("sexo").alias("sex"),
        F.col("faixa_etaria").alias("age_band"), F.col("quantidade").alias("population"), "pais_id",
    )
    me = media_estudo.select("populacao_id", *[nan_to_null(F.col(k)).alias(v) for k, v in SCHOOLING_COLUMNS.items()])
    es = escolaridade.select("populacao_id", *[nan_to_null(F.col(k)).alias(v) for k, v in ATTAINMENT_COLUMNS.items()])
    names = pais.select(F.col("id").alias("pais_id"), F.col("nome").alias("country"))
    joined = pop.join(me, "populacao_id", "left").join(es, "populacao_id", "left").join(names, "pais_id", "left")
    measures = [EDUCATION_MEASURES[k] for k in ("yr_sch", "yr_sch_pri", "yr_sch_sec", "yr_sch_ter")]
    return joined.select(
        "populacao_id", "country", "year", "sex", "age_band", "population", *measures,
        *ATTAINMENT_COLUMNS.values(),
    )


def import_energy(pais: DataFrame, producao: DataFrame, fonte: DataFrame, energia: DataFrame, eletricidade: DataFrame) -> DataFrame:
    """Long energy facts rebuilt from stored tables through the bridge, crossing undone."""
    structs = [F.struct(F.lit(SLOT_SOURCE[s]).alias("source"), F.col(s).alias("fonte_id")) for s in SOURCE_SLOTS]
    slots = producao.select(
        F.col("id").alias("producao_id"), F.col("ano").alias("year"), "pais_id", F.inline(F.array(*structs))
    )
    bridge = fonte.select(F.col("id").alias("fonte_id"), F.col("energia").alias("energia_id"),
                          F.col("eletricidade").alias("eletricidade_id"))
    en = energia.select(F.col("id").alias("energia_id"), *[nan_to_null(F.col(v)).alias(k) for k, v in STORED_ENERGY.items()])
    el = eletricidade.select(
        F.col("id").alias("eletricidade_id"), nan_to_null(F.col("producao")).alias("electricity"),
        nan_to_null(F.col("porcentagem")).alias("electricity_share"),
    )
    names = pais.select(F.col("id").alias("pais_id"), F.col("nome").alias("country"))
    joined = (
        slots.join(bridge, "fonte_id", "left").join(en, "energia_id", "left")
        .join(el, "eletricidade_id", "left").join(names, "pais_id", "left")
    )
    return joined.select(
        "producao_id", "source", "country", "year", "production", "consumption", "production_change",
        "consumption_change", "electricity", "electricity_share",
    )
