"""Names, column meanings and table layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight energy sources, in their fixed order (k = 1 to 8).
SOURCES = ("biofuel", "coal", "solar", "wind", "gas", "fossil_fuel", "hydro", "nuclear")

# Column of the normalized country-year table that holds each source's key,
# in the same order as SOURCES.
SOURCE_SLOTS = (
    "biocombustivel", "carvao", "solar", "eolica", "gas", "combustivel_fossil", "hidro", "nuclear",
)

# Labels the stored-layout source correlation reports, in the same order as SOURCES.
SLOT_LABELS = ("bio", "carvao", "solar", "eolica", "gas", "fossil", "hidro", "nuclear")

# Sources whose production counts as renewable.
RENEWABLES = ("biofuel", "solar", "wind", "hydro")

# Sources whose schooling-gain total reads electricity output instead of production.
ELECTRICITY_SOURCES = ("hydro", "nuclear")

# Suffix of each wide energy column, and the long-form measure it becomes.
ENERGY_SUFFIXES = {
    "consumption": "consumption",
    "production": "production",
    "prod_change_twh": "production_change",
    "cons_change_twh": "consumption_change",
    "electricity": "electricity",
    "share_elec": "electricity_share",
}
# Long-form measure columns in table order.
ENERGY_MEASURES = (
    "production", "consumption", "production_change", "consumption_change", "electricity", "electricity_share",
)

# Education file columns and the cohort-fact columns they become.
EDUCATION_MEASURES = {
    "yr_sch": "years_total",
    "yr_sch_pri": "years_primary",
    "yr_sch_sec": "years_secondary",
    "yr_sch_ter": "years_tertiary",
    "lu": "pct_none",
    "lp": "pct_primary_attained",
    "lpc": "pct_primary_complete",
    "ls": "pct_secondary_attained",
    "lsc": "pct_secondary_complete",
    "lh": "pct_tertiary_attained",
    "lhc": "pct_tertiary_complete",
}
EDUCATION_REQUIRED = (
    "country", "year", "sex", "agefrom", "ageto", "pop", *EDUCATION_MEASURES,
)
ENERGY_REQUIRED = ("country", "year")

# Delivery bookkeeping columns carried by every delivered line.
DELIVERY_COLUMNS = ("file_name", "line_no", "delivered_at")


def energy_column(source: str, suffix: str) -> str:
    """Wide energy file column of one source and measure suffix."""
    return f"{source}_{suffix}"


EXPECTED_ENERGY_COLUMNS = tuple(
    energy_column(s, suffix) for s in SOURCES for suffix in ENERGY_SUFFIXES
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, D, B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()

# Our own warehouse model: one dimension and two facts (one row per line, and
# one row per energy line and source).
COUNTRY_SCHEMA = _struct(("country_id", L), ("country", S))

EDUCATION_SCHEMA = _struct(
    ("file_name", S), ("line_no", L), ("row_no", L), ("country_id", L), ("country", S),
    ("year", I), ("sex", S), ("age_band", S), ("population", L),
    *[(c, D) for c in (
        "years_total", "years_primary", "years_secondary", "years_tertiary",
        "pct_none", "pct_primary_attained", "pct_primary_complete",
        "pct_secondary_attained", "pct_secondary_complete",
        "pct_tertiary_attained", "pct_tertiary_complete",
    )],
)

ENERGY_SCHEMA = _struct(
    ("file_name", S), ("line_no", L), ("source", S), ("row_no", L), ("source_id", L),
    ("country_id", L), ("country", S), ("year", I),
    *[(m, D) for m in ENERGY_MEASURES],
)


def _without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])


# Facts a continuous load writes: lines arrive in micro-batches, so there is
# no global row numbering.  Energy columns follow the line, then the source.
EDUCATION_STREAM_SCHEMA = _without(EDUCATION_SCHEMA, "row_no")
ENERGY_STREAM_SCHEMA = _struct(
    ("file_name", S), ("line_no", L), ("source", S), ("country", S), ("country_id", L), ("year", I),
    *[(m, D) for m in ENERGY_MEASURES],
)

WAREHOUSE_SCHEMAS = {
    "country": COUNTRY_SCHEMA,
    "education": EDUCATION_SCHEMA,
    "energy": ENERGY_SCHEMA,
    "education_stream": EDUCATION_STREAM_SCHEMA,
    "energy_stream": ENERGY_STREAM_SCHEMA,
}

# The normalized eight-table layout, with its declared constraints.
NORMALIZED_SCHEMAS = {
    "pais": _struct(("id", L), ("nome", S)),
    "populacao": _struct(
        ("id", L), ("ano", I), ("sexo", S), ("faixa_etaria", S), ("quantidade", L), ("pais_id", L),
    ),
    "media_estudo": _struct(
        ("id", L), ("media_anos_primario", D), ("media_anos_secundario", D),
        ("media_anos_superior", D), ("media_anos_estudo", D), ("populacao_id", L),
    ),
    "escolaridade": _struct(
        ("id", L), ("porc_sem_escolaridade", D), ("porc_primario_alcancado", D),
        ("porc_primario_completo", D), ("porc_secundario_alcancado", D),
        ("porc_secundario_completo", D), ("porc_superior_alcancado", D),
        ("porc_superior_completo", D), ("populacao_id", L),
    ),
    "producao": _struct(("id", L), ("ano", I), ("pais_id", L), *[(s, L) for s in SOURCE_SLOTS]),
    "fonte": _struct(("id", L), ("energia", L), ("eletricidade", L)),
    "energia": _struct(
        ("id", L), ("producao", D), ("consumo", D),
        ("mudanca_anual_consumo", D), ("mudanca_anual_producao", D),
    ),
    "eletricidade": _struct(("id", L), ("producao", D), ("porcentagem", D)),
}
NORMALIZED_TABLES = tuple(NORMALIZED_SCHEMAS)

# Columns declared NOT NULL (primary keys included).
REQUIRED_COLUMNS = (
    *[(t, "id") for t in NORMALIZED_TABLES],
    ("populacao", "ano"), ("populacao", "pais_id"),
    ("media_estudo", "populacao_id"), ("escolaridade", "populacao_id"),
    ("producao", "pais_id"),
)

# Columns declared unique: every primary key and the country name.
UNIQUE_COLUMNS = (*[(t, "id") for t in NORMALIZED_TABLES], ("pais", "nome"))

# The 14 declared references: (child table, column, parent table); parents key on id.
REFERENCES = (
    ("populacao", "pais_id", "pais"),
    ("producao", "pais_id", "pais"),
    ("media_estudo", "populacao_id", "populacao"),
    ("escolaridade", "populacao_id", "populacao"),
    *[("producao", slot, "fonte") for slot in SOURCE_SLOTS],
    ("fonte", "energia", "energia"),
    ("fonte", "eletricidade", "eletricidade"),
)
