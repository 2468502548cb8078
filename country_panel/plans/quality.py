"""Data-quality reports on delivered lines and on the stored normalized tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from country_panel.functions.columns import normalized_name
from country_panel.operators.checks import duplicate_keys, null_violations, orphans
from country_panel.operators.latest import merge_current_state
from country_panel.operators.lines import (
    LINE_KEY,
    distinct_lines,
    education_accepted,
    education_lines,
    energy_accepted,
    energy_lines,
    quarantined,
)
from country_panel.schema import (
    ENERGY_SUFFIXES,
    EXPECTED_ENERGY_COLUMNS,
    REFERENCES,
    REQUIRED_COLUMNS,
    SOURCE_SLOTS,
    SOURCES,
    UNIQUE_COLUMNS,
    energy_column,
)

COHORT_KEY = ["country", "year", "sex", "agefrom", "ageto"]
# Lines that one task groups at a time, which bounds its memory whatever the size of the table.
LINES_PER_TASK = 250_000


def quarantine_invalid_rows(education: DataFrame, energy: DataFrame) -> DataFrame:
    """Every line a load rejects, with the first failing required field."""
    return quarantined(education, "education").unionByName(quarantined(energy, "energy"))


def _counts(raw: DataFrame, dataset: str, accepted) -> DataFrame:
    lines = distinct_lines(raw.select(*LINE_KEY, "country", *(["year", "pop"] if dataset == "education" else [])))
    ok = accepted
    return lines.agg(
        F.lit(dataset).alias("dataset"),
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count_distinct(F.when(ok, F.col("country"))).alias("countries"),
    ).select(
        "dataset", "files", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"), "countries"
    )


def load_counts(education: DataFrame, energy: DataFrame) -> DataFrame:
    """Per dataset: files, distinct lines, accepted and rejected lines, distinct names."""
    return _counts(education, "education", education_accepted()).unionByName(
        _counts(energy, "energy", energy_accepted())
    )


def duplicate_cohort_report(education: DataFrame) -> DataFrame:
    """Cohorts described by two or more accepted lines, and whether their schooling disagrees."""
    accepted = education.where(education_accepted()).select(*LINE_KEY, *COHORT_KEY, "yr_sch")
    tasks = 1 + accepted.count() // LINES_PER_TASK
    lines = distinct_lines(accepted.repartition(tasks, *COHORT_KEY))
    # Most cohorts have one line; they fall away before the distinct counts, which multiply their input.
    in_cohort = F.count("*").over(Window.partitionBy(*COHORT_KEY))
    repeated = lines.withColumn("_lines", in_cohort).where("_lines >= 2")
    report = repeated.groupBy(*COHORT_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("yr_sch").alias("distinct_schooling"),
    )
    return report.withColumn("conflicting", F.col("distinct_schooling") > 1)


def duplicate_country_year_report(energy: DataFrame) -> DataFrame:
    """Country-years described by two or more accepted energy lines.

    ``identical`` holds when every measure column has one value across the
    lines (NULL equal to NULL): per column, either all NULL, or no NULL and
    ``min = max``.  Those are partial aggregates, so no line sets are gathered.
    """
    measures = [c for c in EXPECTED_ENERGY_COLUMNS if c in energy.columns]
    lines = energy_lines(energy, "country", "year", "delivered_at", *measures)
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    ]
    for i, c in enumerate(measures):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    grouped = lines.groupBy("country", "year").agg(*aggs).where(F.col("lines") >= 2)
    same = [
        (F.col(f"_n{i}") == 0) | ((F.col(f"_n{i}") == F.col("lines")) & (F.col(f"_lo{i}") == F.col(f"_hi{i}")))
        for i in range(len(measures))
    ]
    identical = reduce(lambda a, b: a & b, same) if same else F.lit(True)
    return grouped.select(
        "country", "year", "lines", "first_delivered", "last_delivered", identical.alias("identical")
    )


def country_name_variants(education: DataFrame, energy: DataFrame, pais: DataFrame) -> DataFrame:
    """Groups of spellings that differ only in case, white space or Unicode composition.

    The normalization runs once per distinct spelling (a vectorized helper),
    not per line; line counts come from a grouped count by exact name.
    """
    edu = distinct_lines(education.where(F.col("country").isNotNull()).select(*LINE_KEY, "country"))
    en = distinct_lines(energy.where(F.col("country").isNotNull()).select(*LINE_KEY, "country"))
    per_name = edu.unionByName(en).groupBy("country").agg(F.count(F.lit(1)).alias("_lines"))
    registered = pais.where(F.col("nome").isNotNull()).select(F.col("nome").alias("country")).distinct()
    names = per_name.join(registered.withColumn("_reg", F.lit(1)), "country", "full_outer")
    spellings = names.select(
        "country", F.coalesce("_lines", F.lit(0)).alias("_lines"), F.coalesce("_reg", F.lit(0)).alias("_reg")
    ).withColumn("normalized", normalized_name(F.col("country")))
    groups = spellings.groupBy("normalized").agg(
        F.array_sort(F.collect_list("country")).alias("spellings"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_reg").cast("bigint").alias("registered"),
        F.count(F.lit(1)).alias("_n"),
    )
    return groups.where(F.col("_n") >= 2).select("normalized", "spellings", "lines", "registered")


def energy_column_coverage(energy: DataFrame) -> DataFrame:
    """For each of the 48 expected energy measure columns: present, filled and blank lines."""
    present = [c for c in EXPECTED_ENERGY_COLUMNS if c in energy.columns]
    lines = energy_lines(energy, "country", *present)
    counts = lines.agg(F.count(F.lit(1)).alias("_all"), *[F.count(c).alias(c) for c in present])
    structs = []
    for s in SOURCES:
        for suffix in ENERGY_SUFFIXES:
            c = energy_column(s, suffix)
            filled = F.col(c) if c in present else F.lit(0).cast("bigint")
            structs.append(F.struct(
                F.lit(s).alias("source"), F.lit(suffix).alias("measure"), F.lit(c in present).alias("present"),
                filled.alias("filled_lines"), (F.col("_all") - filled).alias("blank_lines"),
            ))
    return counts.select(F.inline(F.array(*structs)))


def upsert_energy_latest(energy: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current line per exact (country, year): the latest delivered, of these lines and ``current``."""
    lines = energy_lines(energy, "country", "year", "delivered_at", require_year=True)
    return merge_current_state(current, lines, ["country", "year"], []).select(
        "country", "year", "file_name", "line_no", "delivered_at", "revisions"
    )


def upsert_education_latest(education: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current line per cohort, with its schooling: the latest delivered, of these lines and ``current``."""
    lines = education_lines(education, *COHORT_KEY, "delivered_at", "yr_sch")
    return merge_current_state(current, lines, COHORT_KEY, ["yr_sch"]).select(
        *COHORT_KEY, "file_name", "line_no", "delivered_at", "yr_sch", "revisions"
    )


# Integrity of the stored normalized tables.

def check_required_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """Every NULL in a column the normalized schema declares NOT NULL."""
    by_table: dict[str, list[str]] = {}
    for table, column in REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(column)
    parts = [null_violations(tables[t], t, cols) for t, cols in by_table.items()]
    return reduce(DataFrame.unionByName, parts)


def check_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring twice or more where the schema requires uniqueness."""
    parts = [duplicate_keys(tables[t], t, c) for t, c in UNIQUE_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def check_orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references that match no parent row, for the 14 declared references.

    The eight source slots of the country-year table are checked in one anti
    join after unpivoting them, instead of eight.
    """
    parts = []
    for child, column, parent in REFERENCES:
        if child == "producao" and column in SOURCE_SLOTS:
            continue
        parts.append(orphans(tables[child], child, column, tables[parent]))
    structs = [F.struct(F.lit(s).alias("column_name"), F.col(s).alias("missing_id")) for s in SOURCE_SLOTS]
    slots = tables["producao"].select(F.col("id").alias("row_id"), F.inline(F.array(*structs)))
    slots = slots.where(F.col("missing_id").isNotNull())
    fonte_ids = tables["fonte"].select(F.col("id").alias("_parent_key")).distinct()
    parts.append(
        slots.join(fonte_ids, slots["missing_id"] == fonte_ids["_parent_key"], "left_anti").select(
            F.lit("producao").alias("table_name"), "column_name", "row_id", "missing_id"
        )
    )
    return reduce(DataFrame.unionByName, parts)


def source_key_drift_report(producao: DataFrame, fonte: DataFrame) -> DataFrame:
    """Slots where matching ids directly disagrees with following the bridge references."""
    structs = [F.struct(F.lit(s).alias("source"), F.col(s).alias("fonte_id")) for s in SOURCE_SLOTS]
    slots = producao.select(F.col("id").alias("producao_id"), F.inline(F.array(*structs))).where(
        F.col("fonte_id").isNotNull()
    )
    bridge = fonte.select(
        F.col("id").alias("_fid"), F.col("energia").alias("energia_id"), F.col("eletricidade").alias("eletricidade_id"),
        F.lit(True).alias("_found"),
    )
    joined = slots.join(bridge, slots["fonte_id"] == bridge["_fid"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    drift = (
        ~found
        | ~F.col("energia_id").eqNullSafe(F.col("fonte_id"))
        | (F.col("eletricidade_id").isNotNull() & (F.col("eletricidade_id") != F.col("fonte_id")))
    )
    return joined.where(drift).select(
        "producao_id", "source", "fonte_id", found.alias("fonte_found"), "energia_id", "eletricidade_id"
    )


def reconcile_deliveries(manifest: DataFrame, education: DataFrame, energy: DataFrame) -> DataFrame:
    """Per dataset and file, the lines that the sender announced beside those that arrived, and a verdict."""
    def arrived(raw: DataFrame, dataset: str) -> DataFrame:
        files = raw.select("file_name", "line_no").distinct().groupBy("file_name")
        return files.agg(F.count("*").alias("received")).withColumn("dataset", F.lit(dataset))

    announced = manifest.select("dataset", "file_name", "expected_lines", F.lit(True).alias("announced"))
    received = arrived(education, "education").unionByName(arrived(energy, "energy"))
    both = announced.join(received, ["dataset", "file_name"], "full").withColumn("received_lines", F.coalesce("received", F.lit(0)))
    expected, got = F.col("expected_lines"), F.col("received_lines")
    status = (
        F.when(F.col("announced").isNull(), "unannounced").when(expected.isNull(), "uncounted")
        .when((got == 0) & (expected > 0), "missing").when(got < expected, "truncated")
        .when(got > expected, "excess").otherwise("complete")
    )
    return both.select("dataset", "file_name", "expected_lines", "received_lines", status.alias("status"))
