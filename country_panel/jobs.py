"""Runnable jobs: each takes a session and a folder of stored tables.

``data_dir`` holds one Parquet table per name (``<name>.parquet``): the
delivered line tables ``education_rows`` and ``energy_rows`` and the eight
normalized tables of an existing warehouse.  Jobs that write (loads,
warehouse maintenance, current-state merges) write under a fresh folder in
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.operators.ids import dense_ids, merge_countries
from country_panel.operators.lines import education_accepted, energy_accepted
from country_panel.plans import ages, analyses, approx, correlations, energy_series, history, models, normalized, profiles, quality, redraws, similar, stored, trends
from country_panel.schema import EDUCATION_MEASURES, EXPECTED_ENERGY_COLUMNS, NORMALIZED_TABLES
from country_panel.session import materialized, new_run_dir
from country_panel.sources import deliveries, migration
from country_panel.sources.delivery import read_table
from country_panel.sources.warehouse import LOAD_ORDER, LoadStopped, VersionedTables, Warehouse, shape_education


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _edu_energy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    edu, en = _t(spark, data_dir, "education_rows", "energy_rows")
    return edu, en


# The five analyses over delivered lines.

def schooling_gain_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.schooling_gain_energy(*_edu_energy(spark, data_dir))


def consumption_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.consumption_education(*_edu_energy(spark, data_dir))


def production_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.production_education(*_edu_energy(spark, data_dir))


def source_education_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.source_education_corr(*_edu_energy(spark, data_dir))


def renewable_education_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.renewable_education_rank(*_edu_energy(spark, data_dir))


# The five analyses over the stored normalized tables.

def schooling_gain_energy_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.schooling_gain_energy_as_written(
        *_t(spark, data_dir, "pais", "populacao", "media_estudo", "producao", "energia", "eletricidade")
    )


def consumption_education_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.consumption_education_as_written(
        *_t(spark, data_dir, "pais", "populacao", "media_estudo", "producao", "fonte", "energia")
    )


def production_education_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.production_education_as_written(
        *_t(spark, data_dir, "pais", "populacao", "media_estudo", "producao", "fonte", "energia")
    )


def source_education_corr_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.source_education_corr_as_written(*_t(spark, data_dir, "populacao", "media_estudo", "producao"))


def renewable_education_rank_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.renewable_education_rank_as_written(
        *_t(spark, data_dir, "pais", "populacao", "media_estudo", "producao")
    )


# Per-country building blocks of the analyses.

def country_avg_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    (edu,) = _t(spark, data_dir, "education_rows")
    return analyses.country_avg_schooling(edu)


def country_avg_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    (en,) = _t(spark, data_dir, "energy_rows")
    return analyses.country_avg_renewables(en).select("country", "lines", "avg_renewable")


def rank_countries_by_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    (edu,) = _t(spark, data_dir, "education_rows")
    return analyses.rank_countries_by_schooling(edu)


# Profiles of schooling, population and energy.

def _edu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "education_rows")


def _en(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_rows")


def cohort_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cohort_population_totals(_edu(spark, data_dir))


def weighted_avg_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weighted_avg_schooling(_edu(spark, data_dir))


def attainment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.attainment_profile(_edu(spark, data_dir))


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.country_coverage(*_edu_energy(spark, data_dir))


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.country_year_panel(*_edu_energy(spark, data_dir))


def schooling_change_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.schooling_change_by_period(_edu(spark, data_dir))


def schooling_gain_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.schooling_gain_percent(_edu(spark, data_dir))


def schooling_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.schooling_by_decade(_edu(spark, data_dir))


def country_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.country_energy_totals(_en(spark, data_dir))


def country_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.country_source_totals(_en(spark, data_dir))


# Energy time series.

def energy_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series.energy_source_mix(_en(spark, data_dir))


def top_consumers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series.top_consumers_per_year(_en(spark, data_dir))


def energy_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series.energy_rolling_average(_en(spark, data_dir))


def cumulative_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series.cumulative_production(_en(spark, data_dir))


def dominant_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series.dominant_source(_en(spark, data_dir))


def fill_missing_energy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series.fill_missing_energy_years(_en(spark, data_dir))


def energy_change_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy_series.energy_change_consistency(_en(spark, data_dir))


# Correlations and the linear model.

def lagged_schooling_energy_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.lagged_schooling_energy_corr(*_edu_energy(spark, data_dir))


def source_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.source_correlation_matrix(_en(spark, data_dir))


def spearman_source_education_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.spearman_source_education_corr(*_edu_energy(spark, data_dir))


def schooling_energy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.schooling_energy_regression(*_edu_energy(spark, data_dir))


def schooling_energy_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlations.schooling_energy_elasticity(*_edu_energy(spark, data_dir))


def source_education_corr_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range within which each source's correlation with schooling moves when countries are redrawn."""
    return redraws.source_education_corr_range(*_edu_energy(spark, data_dir))


# Countries that are alike.

def match_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the energy data that may stand for those found only in the education data."""
    return similar.match_country_names(*_edu_energy(spark, data_dir))


def similar_energy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country, the five whose energy production developed most alike."""
    return similar.similar_energy_paths(_en(spark, data_dir))


# Approximate answers and sampling.

def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_countries(*_edu_energy(spark, data_dir))


def approx_schooling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_schooling_quantiles(_edu(spark, data_dir))


def approx_heavy_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_countries(_edu(spark, data_dir))


def sample_cohorts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_cohorts_by_country(_edu(spark, data_dir))


# Data quality of delivered lines.

def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_invalid_rows(*_edu_energy(spark, data_dir))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_counts(*_edu_energy(spark, data_dir))


def duplicate_cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_cohort_report(_edu(spark, data_dir))


def duplicate_country_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_country_year_report(_en(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    edu, en, pais = _t(spark, data_dir, "education_rows", "energy_rows", "pais")
    return quality.country_name_variants(edu, en, pais)


def schooling_by_common_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heads and mean schooling for the same three age groups in every country."""
    return ages.schooling_by_common_ages(_edu(spark, data_dir))


def schooling_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.schooling_gender_gap(_edu(spark, data_dir))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_deliveries(*_t(spark, data_dir, "delivery_manifest", "education_rows", "energy_rows"))


def energy_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.energy_column_coverage(_en(spark, data_dir))


# Integrity of the stored normalized tables.

def _normalized(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in NORMALIZED_TABLES}


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_required_fields(_normalized(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicate_keys(_normalized(spark, data_dir))


def check_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_orphan_references(_normalized(spark, data_dir))


def source_key_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_key_drift_report(*_t(spark, data_dir, "producao", "fonte"))


# Loads and warehouse maintenance.  Each run writes under a fresh folder of
# the session's checkpoint root.

def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


def upsert_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both datasets' names into the existing dimension and write it in place of ``pais``."""
    edu, en, pais = _t(spark, data_dir, "education_rows", "energy_rows", "pais")
    names = edu.select("country").unionByName(en.select("country"))
    merged = merge_countries(pais, names).checkpoint()
    VersionedTables(spark, new_run_dir(spark, "countries")).write_table("pais", merged.select("id", "nome"))
    return merged


def load_education_files(spark: SparkSession, data_dir: str) -> DataFrame:
    edu, pais = _t(spark, data_dir, "education_rows", "pais")
    wh = _warehouse(spark, "load-education")
    wh.seed_countries(pais)
    wh.load_education(edu)
    return wh.table("education")


def load_energy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    en, pais = _t(spark, data_dir, "energy_rows", "pais")
    wh = _warehouse(spark, "load-energy")
    wh.seed_countries(pais)
    wh.load_energy(en)
    return wh.table("energy")


def load_complete_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files but those cut off in transfer, and tell what became of each."""
    manifest, pais = _t(spark, data_dir, "delivery_manifest", "pais")
    wh = _warehouse(spark, "load-complete")
    wh.seed_countries(pais)
    return deliveries.load_complete_deliveries(wh, manifest, *_edu_energy(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    edu, en = _edu_energy(spark, data_dir)
    return _warehouse(spark, "rebuild").rebuild(en, edu)


def reload_energy_append(spark: SparkSession, data_dir: str) -> DataFrame:
    edu, en = _edu_energy(spark, data_dir)
    wh = _warehouse(spark, "reload-energy")
    wh.rebuild(en, edu)
    wh.load_energy(en)
    return wh.row_counts()


def reload_education_append(spark: SparkSession, data_dir: str) -> DataFrame:
    edu, en = _edu_energy(spark, data_dir)
    wh = _warehouse(spark, "reload-education")
    wh.rebuild(en, edu)
    wh.load_education(edu)
    return wh.row_counts()


def resume_interrupted_load(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """A rebuild stopped after ``stop_after`` batch writes, then run again to the end."""
    edu, en = _edu_energy(spark, data_dir)
    wh = _warehouse(spark, "resume")
    try:
        wh.rebuild(en, edu, stop_after=stop_after)
    except LoadStopped:
        pass
    return Warehouse(spark, wh.root).rebuild(en, edu, resume=True)


def migrate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored normalized tables and all delivered files together, and count each country's facts by origin."""
    wh = _warehouse(spark, "migrate")
    migration.migrate_warehouse(wh, _normalized(spark, data_dir), *_edu_energy(spark, data_dir))
    return migration.facts_by_origin(wh)


def merge_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, merge countries that are spellings of one another, and count each one's facts."""
    edu, en = _edu_energy(spark, data_dir)
    wh = _warehouse(spark, "merge-spellings")
    wh.rebuild(en, edu)
    spellings = wh.merge_spellings().groupBy(F.col("stays_id").alias("country_id"), F.col("stays").alias("country")).agg(
        F.array_sort(F.collect_list("country")).alias("spellings")
    )
    counts = [wh.table(t).groupBy("country_id").agg(F.count("*").alias(f"{t}_rows")) for t in ("education", "energy")]
    counted = spellings.join(counts[0], "country_id", "left").join(counts[1], "country_id", "left")
    return counted.select("country", "spellings", *[F.coalesce(f"{t}_rows", F.lit(0)).alias(f"{t}_rows") for t in ("education", "energy")])


def reset_warehouse_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the eight normalized tables empty, with the layout of the given tables."""
    schemas = {name: read_table(spark, data_dir, name).schema for name in NORMALIZED_TABLES}
    return VersionedTables(spark, new_run_dir(spark, "normalized")).reset(schemas)


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    edu, en, pais = _t(spark, data_dir, "education_rows", "energy_rows", "pais")
    merged = merge_countries(pais, edu.select("country").unionByName(en.select("country")))
    return merged.select(F.col("id").alias("country_id"), F.col("nome").alias("country"))


def export_normalized_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted education lines written as linked cohort, schooling and attainment rows."""
    (edu,) = _t(spark, data_dir, "education_rows")
    dim = _dimension(spark, data_dir).checkpoint()
    lines = edu.where(education_accepted()).select(
        *LOAD_ORDER, "country", "year", "sex", "agefrom", "ageto", "pop", *EDUCATION_MEASURES
    )
    facts = shape_education(dense_ids(lines, LOAD_ORDER, "row_no", distinct=True)).join(dim, "country", "inner")
    store = VersionedTables(spark, new_run_dir(spark, "export-education"))
    tables = normalized.export_education(materialized(facts, "education-facts"))
    for name, df in tables.items():
        store.write_table(name, df)
    store.write_table("pais", dim.select(F.col("country_id").alias("id"), F.col("country").alias("nome")))
    return store.table("populacao")


def export_normalized_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted energy lines written as country-year rows with bridge, energy and electricity rows."""
    (en,) = _t(spark, data_dir, "energy_rows")
    dim = _dimension(spark, data_dir).checkpoint()
    present = [c for c in EXPECTED_ENERGY_COLUMNS if c in en.columns]
    lines = en.where(energy_accepted()).select(*LOAD_ORDER, "country", "year", *present)
    numbered = materialized(dense_ids(lines, LOAD_ORDER, "row_no", distinct=True).join(dim, "country", "inner"), "energy-lines")
    store = VersionedTables(spark, new_run_dir(spark, "export-energy"))
    for name, df in normalized.export_energy(numbered).items():
        store.write_table(name, df)
    store.write_table("pais", dim.select(F.col("country_id").alias("id"), F.col("country").alias("nome")))
    return store.table("producao")


def import_normalized_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized.import_education(*_t(spark, data_dir, "pais", "populacao", "media_estudo", "escolaridade"))


def import_normalized_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized.import_energy(*_t(spark, data_dir, "pais", "producao", "fonte", "energia", "eletricidade"))


def merge_energy_latest(tables: VersionedTables, lines: DataFrame) -> DataFrame:
    """Merge newly delivered lines into the stored current line per country-year."""
    return tables.write_table("energy_current", quality.upsert_energy_latest(lines, tables.find("energy_current")))


def merge_education_latest(tables: VersionedTables, lines: DataFrame) -> DataFrame:
    """Merge newly delivered lines into the stored current line per cohort."""
    return tables.write_table("education_current", quality.upsert_education_latest(lines, tables.find("education_current")))


def upsert_energy_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current line per country-year, written as the current-state table."""
    return merge_energy_latest(VersionedTables(spark, new_run_dir(spark, "current-energy")), _en(spark, data_dir))


def upsert_education_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current line per cohort, written as the current-state table."""
    tables = VersionedTables(spark, new_run_dir(spark, "current-education"))
    return merge_education_latest(tables, _edu(spark, data_dir)).drop("delivered_at")


def energy_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total production as known at the end of every month, from the written history of energy lines."""
    tables = VersionedTables(spark, new_run_dir(spark, "energy-history"))
    return history.energy_totals_as_known(tables.write_table("energy_line_history", history.energy_line_history(_en(spark, data_dir))))


# Models.

def country_energy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries grouped by energy source mix with k-means run until assignments settle."""
    return models.country_energy_clusters(_en(spark, data_dir))


def country_energy_clusters_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far those clusters change between random starts and as lines arrive."""
    return models.country_energy_clusters_stability(_en(spark, data_dir))


def energy_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of each production series between the years in which its trend changed."""
    return trends.energy_trend_breaks(_en(spark, data_dir))


def schooling_forecast_from_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a ten-year schooling forecast from energy history, per held-out country."""
    return models.schooling_forecast_from_energy(*_edu_energy(spark, data_dir))


# Running analyses by name.

def run_named_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis the runner knows by default, with each result's rows as JSON."""
    from country_panel.runner import as_rows, run_named_analyses as run

    return as_rows(run(spark, data_dir))
