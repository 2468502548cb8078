"""The five analyses as they run on the stored normalized tables, quirks kept.

These read the eight-table layout exactly as an earlier loader left it:
measures crossed in ``energia``, NaN where a file had a blank, and source
keys that can drift from the bridge table.  Values are taken as stored, so a
NaN propagates into sums and means and sorts above every number.  Where the
analysis literally adds up foreign keys, so does this module, because that
is the stored-layout result users compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.functions.columns import all_not_null, pearson
from country_panel.operators.ranking import rank_by
from country_panel.plans.analyses import attach_cohorts, correlations_to_rows
from country_panel.schema import SLOT_LABELS, SOURCE_SLOTS

ELECTRICITY_SLOTS = ("hidro", "nuclear")
RENEWABLE_SLOTS = ("biocombustivel", "solar", "eolica", "hidro")


def cohort_schooling(populacao: DataFrame, media_estudo: DataFrame, years: tuple[int, int]) -> DataFrame:
    """``pais_id, ano, media_anos_estudo`` for every schooling row of a cohort in the year range."""
    pop = populacao.where(F.col("ano").between(*years)).select(
        F.col("id").alias("_pop_id"), "ano", "pais_id"
    )
    me = media_estudo.select("populacao_id", "media_anos_estudo")
    return me.join(pop, me["populacao_id"] == pop["_pop_id"], "inner").select(
        "pais_id", "ano", "media_anos_estudo"
    )


def slot_keys(producao: DataFrame, keep: list[str]) -> DataFrame:
    """One row per country-year row and source slot: ``*keep, slot, ref``."""
    structs = [F.struct(F.lit(s).alias("slot"), F.col(s).alias("ref")) for s in SOURCE_SLOTS]
    return producao.select(*keep, F.inline(F.array(*structs)))


def schooling_gain_energy_as_written(
    pais: DataFrame, populacao: DataFrame, media_estudo: DataFrame, producao: DataFrame,
    energia: DataFrame, eletricidade: DataFrame,
) -> DataFrame:
    """Schooling gain 2000-2010 with 1970-2010 slot totals, matching slot ids directly.

    The six fuel slots sum ``energia.producao`` and hydro and nuclear sum
    ``eletricidade.producao`` where that row's id equals the slot value,
    bypassing the bridge table.
    """
    coh = cohort_schooling(populacao, media_estudo, (2000, 2010)).where(F.col("ano").isin(2000, 2010))
    diff = (
        coh.groupBy("pais_id")
        .agg(
            F.avg(F.when(F.col("ano") == 2010, F.col("media_anos_estudo"))).alias("_final"),
            F.avg(F.when(F.col("ano") == 2000, F.col("media_anos_estudo"))).alias("_initial"),
        )
        .select("pais_id", (F.col("_final") - F.col("_initial")).alias("diferenca_media_estudo"))
        .where(F.col("diferenca_media_estudo").isNotNull())
    )
    keys = slot_keys(producao.where(F.col("ano").between(1970, 2010)), ["pais_id"]).where(
        F.col("ref").isNotNull()
    ).withColumn("kind", F.when(F.col("slot").isin(*ELECTRICITY_SLOTS), F.lit("l")).otherwise(F.lit("e")))
    lookup = energia.select(F.lit("e").alias("kind"), F.col("id").alias("ref"), F.col("producao").alias("value")).unionByName(
        eletricidade.select(F.lit("l").alias("kind"), F.col("id").alias("ref"), F.col("producao").alias("value"))
    )
    matched = keys.join(lookup, ["kind", "ref"], "inner")
    totals = matched.groupBy("pais_id").agg(
        *[F.sum(F.when(F.col("slot") == s, F.col("value"))).alias(f"total_{s}") for s in SOURCE_SLOTS]
    )
    names = pais.select(F.col("id").alias("pais_id"), F.col("nome").alias("pais"))
    out_cols = ["diferenca_media_estudo", *[f"total_{s}" for s in SOURCE_SLOTS]]
    rows = diff.join(names, "pais_id").join(totals, "pais_id").where(all_not_null(out_cols))
    return rows.select("pais", *out_cols).orderBy(
        F.col("diferenca_media_estudo").desc_nulls_first(), F.col("pais").asc()
    )


def bridged_energy(producao: DataFrame, fonte: DataFrame, energia: DataFrame) -> DataFrame:
    """``pais_id`` with each ``energia`` row reached through the bridge.

    Each country-year row matches every bridge row whose id is one of its
    eight slot values; a repeated id matches once and a NULL never.  The
    membership test becomes an equi-join on the exploded distinct keys, not
    a nested loop.
    """
    keys = producao.select(
        "pais_id", F.explode(F.array_distinct(F.array(*[F.col(s) for s in SOURCE_SLOTS]))).alias("fonte_id")
    ).where(F.col("fonte_id").isNotNull())
    bridge = fonte.select(F.col("id").alias("fonte_id"), F.col("energia").alias("energia_id"))
    measures = energia.select(F.col("id").alias("energia_id"), "producao", "consumo")
    return keys.join(bridge, "fonte_id").join(measures, "energia_id")


def stored_total_with_schooling(
    pais: DataFrame, populacao: DataFrame, media_estudo: DataFrame, producao: DataFrame,
    fonte: DataFrame, energia: DataFrame, measure: str, total_name: str,
) -> DataFrame:
    totals = bridged_energy(producao, fonte, energia).groupBy("pais_id").agg(F.sum(measure).alias(total_name))
    named = totals.join(pais.select(F.col("id").alias("pais_id"), "nome"), "pais_id")
    cohorts = cohort_schooling(populacao, media_estudo, (2010, 2010))
    rows = attach_cohorts(named, cohorts, "pais_id", "media_anos_estudo", "media_anos_estudo")
    return rows.select("nome", total_name, "media_anos_estudo").orderBy(
        F.col(total_name).desc_nulls_first(), F.col("nome").asc(), F.col("media_anos_estudo").asc_nulls_last()
    )


def consumption_education_as_written(pais, populacao, media_estudo, producao, fonte, energia) -> DataFrame:
    """Countries by summed ``energia.consumo`` (the crossed column), with 2010 cohort schooling."""
    return stored_total_with_schooling(pais, populacao, media_estudo, producao, fonte, energia, "consumo", "consumo_total")


def production_education_as_written(pais, populacao, media_estudo, producao, fonte, energia) -> DataFrame:
    """Countries by summed ``energia.producao`` (the crossed column), with 2010 cohort schooling."""
    return stored_total_with_schooling(pais, populacao, media_estudo, producao, fonte, energia, "producao", "producao_total")


def source_education_corr_as_written(populacao: DataFrame, media_estudo: DataFrame, producao: DataFrame) -> DataFrame:
    """Correlation of per-country sums of the stored slot keys with 2010 cohort schooling."""
    sums = producao.groupBy("pais_id").agg(*[F.sum(s).cast("double").alias(f"s_{s}") for s in SOURCE_SLOTS])
    cohorts = cohort_schooling(populacao, media_estudo, (2010, 2010))
    pairs = sums.join(cohorts, "pais_id", "inner")
    stats = pairs.agg(
        *[pearson(F.col("media_anos_estudo"), F.col(f"s_{s}")).alias(f"_c{k}") for k, s in enumerate(SOURCE_SLOTS)]
    )
    rows = correlations_to_rows(stats, list(SLOT_LABELS), "fonte", "correlacao")
    return rows.orderBy(F.col("correlacao").desc_nulls_first(), F.col("_k")).drop("_k")


def renewable_education_rank_as_written(
    pais: DataFrame, populacao: DataFrame, media_estudo: DataFrame, producao: DataFrame,
) -> DataFrame:
    """Combined rank of the mean summed renewable slot keys and mean 1980-2010 schooling."""
    names = pais.select(F.col("id").alias("pais_id"), F.col("nome").alias("pais"))
    total = sum(F.coalesce(F.col(s), F.lit(0)) for s in RENEWABLE_SLOTS)
    ren = (
        producao.where(F.col("ano").between(1980, 2010))
        .join(names, "pais_id")
        .groupBy("pais_id", "pais")
        .agg(F.avg(total).alias("media_producao_renovavel"))
    )
    edu = (
        cohort_schooling(populacao, media_estudo, (1980, 2010))
        .join(names, "pais_id")
        .groupBy("pais_id", "pais")
        .agg(F.avg("media_anos_estudo").alias("media_anos_estudo"))
    )
    r1 = rank_by(ren.select("pais", "media_producao_renovavel"), "media_producao_renovavel", "_r1")
    r2 = rank_by(edu.select("pais", "media_anos_estudo"), "media_anos_estudo", "_r2")
    joined = r1.join(r2, "pais", "inner")
    return joined.select(
        "pais", "media_producao_renovavel", "media_anos_estudo",
        ((F.col("_r1") + F.col("_r2")).cast("double") / 2.0).alias("ranking_combinado"),
    ).orderBy(F.col("ranking_combinado").asc(), F.col("pais").asc())
