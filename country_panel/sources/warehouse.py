"""A Parquet warehouse of the country dimension and the two fact tables.

Everything under ``root`` is written once and never deleted or overwritten:

    _generations/                         one row per reset: the live generation is the latest
    _rebuilds/                            one row per rebuild start and finish
    <gen>/<table>/load=<id>/attempt=<a>/batch=<n>/   data of one batch, written by one attempt
    <gen>/_staged/                        loads whose facts are fully written, with the attempt
    <gen>/_commits/<table>/               one row per committed batch and delivery file
    <gen>/_loads/                         load manifests: first row number per load
    <gen>/_quarantine/<dataset>/          lines a load rejected, with the reason
    <gen>/_columns/<dataset>/             columns that loads missed, and files refused for them
    <gen>/_deliveries/                    delivery files taken on whole, with their load
    <gen>/_merges/                        countries merged as spellings of one another

A table is the union of its committed batch attempts, so a reader never
sees rows of an attempt that did not finish; such an attempt stays behind
unreferenced.  Dropping the tables starts a new generation, after which the
old one is no longer read.

A load numbers its lines once and deterministically (the order is a total
order over the input), checks them, and writes them once, partitioned into
batches of delivery files; batches are then committed one by one, which
writes only commit rows.  When a load stops partway, running it again with
the same load id reuses its written attempt (or, if that did not finish,
its first row number), skips committed batches and commits the rest, so
every line lands exactly once.  Loads append: loading the same files twice doubles the
facts, and row numbers continue after the existing ones.  ``rebuild`` starts
a new generation, so running it twice gives the same tables.  One writer at
a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from country_panel.functions.columns import age_band, normalized_name, scaled_population
from country_panel.operators.checks import null_violations, orphans, raise_if_any
from country_panel.operators.ids import dense_ids, max_value, merge_countries
from country_panel.operators.lines import LINE_KEY, education_accepted, energy_accepted, quarantined
from country_panel.operators.reshape import unpivot_sources
from country_panel.schema import (
    EDUCATION_MEASURES,
    EDUCATION_REQUIRED,
    EDUCATION_SCHEMA,
    ENERGY_REQUIRED,
    ENERGY_SCHEMA,
    EXPECTED_ENERGY_COLUMNS,
    NORMALIZED_SCHEMAS,
    SOURCES,
    WAREHOUSE_SCHEMAS,
)
from country_panel.session import checkpoint_root
from country_panel.sources.delivery import absent_energy_columns, require_columns

LOAD_ORDER = ["delivered_at", "file_name", "line_no"]
# Attempt recorded for a committed batch that had no rows.
EMPTY_BATCH = ""
DEFAULT_BATCHES = 4


class LoadStopped(RuntimeError):
    """A load stopped on request after committing some of its batches."""


@dataclass
class LoadReport:
    load_id: str
    table: str
    batches_written: int
    batches_skipped: int
    absent_columns: list[str]


def _new_id() -> str:
    return uuid.uuid4().hex[:12]


class AppendLog:
    """A small append-only Parquet log of bookkeeping rows."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark, self.path, self.ddl = spark, path, ddl

    def append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, self.ddl).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.ddl).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.ddl)


class Warehouse:
    """Country dimension plus education and energy facts stored as committed Parquet batches."""

    def __init__(self, spark: SparkSession, root: str, batches: int = DEFAULT_BATCHES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batches = batches
        checkpoint_root(spark)
        self._generations = AppendLog(spark, f"{self.root}/_generations", "generation string, created_at timestamp")
        self._rebuilds = AppendLog(
            spark, f"{self.root}/_rebuilds", "rebuild_id string, generation string, finished boolean, at timestamp, inputs string"
        )
        self.generation = self._current_generation() or self.reset()

    # Generations and paths.

    def _current_generation(self) -> str | None:
        row = self._generations.read().orderBy(F.col("created_at").desc()).limit(1).collect()
        return row[0]["generation"] if row else None

    def reset(self) -> str:
        """Drop every table (a missing one is no error) and start empty, typed tables."""
        self.generation = _new_id()
        self._generations.append([(self.generation, dt.datetime.now(dt.timezone.utc))])
        return self.generation

    def path(self, *parts: str) -> str:
        """A place in the folder of the live generation."""
        return "/".join([self.root, self.generation, *parts])

    def _commits(self, table: str) -> AppendLog:
        return AppendLog(self.spark, self.path("_commits", table),
                         "load string, batch int, attempt string, file_name string")

    def _loads(self) -> AppendLog:
        return AppendLog(self.spark, self.path("_loads"), "table_name string, load string, start_row_no bigint")

    # Reading.

    def committed(self, table: str) -> DataFrame:
        """``load, batch, attempt, file_name`` for every committed batch of a table."""
        return self._commits(table).read()

    def _committed_batches(self, table: str, load_id: str) -> set[int]:
        # One row per committed batch of one load: bounded by the batch count.
        rows = self.committed(table).where(F.col("load") == load_id).select("batch").distinct().collect()
        return {r["batch"] for r in rows}

    def _committed_parts(self, table: str, files: DataFrame | None = None) -> dict[tuple[str, int], str]:
        # One row per committed batch: loads times batches, or micro-batches of a stream.
        commits = self.committed(table)
        if files is not None:
            commits = commits.join(F.broadcast(files), commits["file_name"].eqNullSafe(files["file_name"]), "left_semi")
        rows = commits.select("load", "batch", "attempt").distinct().collect()
        parts: dict[tuple[str, int], str] = {}
        for r in sorted(rows, key=lambda r: (r["load"], r["batch"], r["attempt"])):
            parts.setdefault((r["load"], r["batch"]), r["attempt"])
        return parts

    def table(self, table: str) -> DataFrame:
        """The committed rows of one warehouse table, with merged countries under the name that stays."""
        rows, merged = self._stored(table), self._merges().find("country")
        if merged is None:
            return rows
        merged = merged.where("country_id != stays_id")
        if table == "country":
            return rows.join(merged, "country_id", "left_anti")
        into = merged.select("country_id", "stays_id", "stays")
        moved = {"country_id": F.coalesce("stays_id", "country_id"), "country": F.coalesce("stays", "country")}
        return rows.join(into, "country_id", "left").withColumns(moved).select(*rows.columns)

    def _merges(self) -> VersionedTables:
        return VersionedTables(self.spark, self.path("_merges"))

    def _stored(self, table: str, files: DataFrame | None = None) -> DataFrame:
        """The committed rows as they were loaded; with ``files``, only of batches that hold lines of those."""
        schema = WAREHOUSE_SCHEMAS[table]
        # A batch committed without an attempt had no rows, so it has no folder.
        paths = [self.path(table, f"load={ld}", f"attempt={a}", f"batch={b}")
                 for (ld, b), a in sorted(self._committed_parts(table, files).items()) if a != EMPTY_BATCH]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def stored_keys(self, table: str, files: DataFrame) -> DataFrame | None:
        """Keys of the stored lines that came with the delivery files in ``files`` (``file_name``), None if there are none.

        ``files`` are those of one delivery, few enough to be sent to every task.
        """
        rows = self._stored(table, files)
        if not rows.inputFiles():
            return None
        if "source" in rows.columns:
            rows = rows.where(F.col("source") == SOURCES[0])
        return rows.join(F.broadcast(files), rows["file_name"].eqNullSafe(files["file_name"]), "left_semi").select(*LINE_KEY)

    def rejected_keys(self, dataset: str, loads: str) -> DataFrame:
        """Keys of the lines rejected by the loads whose id begins with ``loads``."""
        return self.quarantine(dataset).where(F.col("load").startswith(loads)).select(*LINE_KEY)

    def row_counts(self) -> DataFrame:
        """``table_name, rows`` for the three warehouse tables."""
        counts = [(t, self.table(t).count()) for t in ("country", "education", "energy")]
        return self.spark.createDataFrame(counts, "table_name string, rows bigint")

    def quarantine(self, dataset: str) -> DataFrame:
        """Lines rejected by the loads of this generation; attempts that did not pass their checks don't count."""
        ddl = "dataset string, file_name string, line_no bigint, reason string, load string, attempt string"
        rows = AppendLog(self.spark, self.path("_quarantine", dataset), ddl).read()
        passed = self._staged_log().read().select("attempt").union(self.spark.createDataFrame([(EMPTY_BATCH,)], "attempt string"))
        return rows.withColumn("attempt", F.coalesce("attempt", F.lit(EMPTY_BATCH))).join(passed, "attempt", "left_semi").drop("attempt")

    def column_reports(self, dataset: str) -> DataFrame:
        """Columns that loads missed, per delivery file; ``file_name`` is null for a table of lines."""
        return AppendLog(
            self.spark, self.path("_columns", dataset), "load string, file_name string, refused boolean, missing array<string>"
        ).read()

    def report_columns(self, dataset: str, load_id: str, report: DataFrame) -> None:
        """Record the missing columns of one load's files, once per load id."""
        if self.column_reports(dataset).where(F.col("load") == load_id).isEmpty():
            report.select(F.lit(load_id).alias("load"), "file_name", "refused", "missing").write.mode("append").parquet(
                self.path("_columns", dataset)
            )

    # Commit protocol.

    def _commit(self, table: str, load_id: str, batch: int, attempt: str, files: DataFrame | None) -> None:
        # The commit record lists the delivery files of the batch plus one marker row,
        # written by Spark in one job after the data job succeeded.
        marker = self.spark.createDataFrame([(None,)], "file_name string")
        rows = files.unionByName(marker) if files is not None else marker
        rows.select(
            F.lit(load_id).alias("load"), F.lit(batch).cast("int").alias("batch"), F.lit(attempt).alias("attempt"),
            "file_name",
        ).write.mode("append").parquet(self.path("_commits", table))

    def _write_batch(self, table: str, load_id: str, batch: int, rows: DataFrame, with_files: bool = True) -> None:
        attempt = _new_id()
        path = self.path(table, f"load={load_id}", f"attempt={attempt}", f"batch={batch}")
        rows.write.mode("errorifexists").parquet(path)
        # The files are read from what was written, so that the rows are computed once.
        written = self.spark.read.schema("file_name string").parquet(path)
        self._commit(table, load_id, batch, attempt, written.distinct() if with_files else None)

    def _staged_log(self) -> AppendLog:
        return AppendLog(self.spark, self.path("_staged"), "table_name string, load string, attempt string")

    def _staged_attempt(self, table: str, load_id: str) -> str | None:
        rows = self._staged_log().read().where((F.col("table_name") == table) & (F.col("load") == load_id)).collect()
        return min(r["attempt"] for r in rows) if rows else None

    def _stage(self, table: str, load_id: str, rows: DataFrame) -> str:
        """Write all rows of a load once, split into batch folders by delivery file; returns the attempt."""
        attempt = _new_id()
        batched = rows.withColumn("batch", F.pmod(F.xxhash64("file_name"), F.lit(self.batches)).cast("int"))
        batched.write.partitionBy("batch").mode("errorifexists").parquet(
            self.path(table, f"load={load_id}", f"attempt={attempt}")
        )
        return attempt

    def _staged(self, table: str, load_id: str, attempt: str) -> DataFrame:
        """The staged rows of one load attempt, with their ``batch``."""
        schema = T.StructType([*WAREHOUSE_SCHEMAS[table].fields, T.StructField("batch", T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.path(table, f"load={load_id}", f"attempt={attempt}"))

    def _commit_batches(self, table: str, load_id: str, attempt: str, stop_after: int | None) -> tuple[int, int]:
        done = self._committed_batches(table, load_id)
        # Delivery files per batch: one small aggregate over the staged rows,
        # bounded by the number of delivery files.
        files = self._staged(table, load_id, attempt).select("batch", "file_name").distinct().checkpoint()
        present = {r["batch"] for r in files.select("batch").distinct().collect()}
        written = skipped = 0
        for b in range(self.batches):
            if b in done:
                skipped += 1
                continue
            if stop_after is not None and written >= stop_after:
                raise LoadStopped(f"{table} load {load_id} stopped after {written} batches")
            if b in present:
                self._commit(table, load_id, b, attempt, files.where(F.col("batch") == b).select("file_name"))
            else:
                self._commit(table, load_id, b, EMPTY_BATCH, None)
            written += 1
        return written, skipped

    def _write_load(
        self, table: str, load_id: str, facts, rejected: DataFrame, check, stop_after: int | None,
    ) -> tuple[int, int]:
        """Stage a load's facts once (unless a checked attempt exists), check them, commit batches.

        ``facts`` builds the rows; it is only called when nothing is staged yet. An
        attempt counts as staged once it has passed the checks, so a load that failed
        them can be repeated with corrected lines; only then do its rejected lines count too.
        """
        attempt = self._staged_attempt(table, load_id)
        if attempt is None:
            attempt = self._stage(table, load_id, facts())
            check(self._staged(table, load_id, attempt).drop("batch"))
            self._quarantine(rejected, table, load_id, attempt)
            self._staged_log().append([(table, load_id, attempt)])
        return self._commit_batches(table, load_id, attempt, stop_after)

    def _start_row(self, table: str, load_id: str) -> int:
        rows = self._loads().read().where((F.col("table_name") == table) & (F.col("load") == load_id)).collect()
        if rows:
            return int(rows[0]["start_row_no"])
        start = max_value(self._stored(table), "row_no")
        self._loads().append([(table, load_id, start)])
        return start

    def has_commit(self, table: str, load_id: str) -> bool:
        """Whether any batch of this load id is committed (one filtered scan, one flag back)."""
        return bool(self.committed(table).where(F.col("load") == load_id).limit(1).count())

    def append_part(self, table: str, load_id: str, rows: DataFrame) -> bool:
        """Write ``rows`` as the single batch of ``load_id`` unless it is already committed.

        Returns whether it wrote; replaying the same load id changes nothing.
        """
        if self.has_commit(table, load_id):
            return False
        self._write_batch(table, load_id, 0, rows)
        return True

    # Countries.

    def register_countries(self, names: DataFrame, load_id: str) -> DataFrame:
        """Append unseen exact names to the dimension; returns the whole dimension, merged spellings included."""
        if not self.has_commit("country", load_id):
            merged = merge_countries(self._stored("country"), names, id_col="country_id", name_col="country",
                                     name_in="country")
            new = merged.where("is_new").select("country_id", "country")
            if new.isEmpty():
                # Only the commit row: a stream merges names every micro-batch, and
                # an empty folder per batch would be listed on every read.
                self._commit("country", load_id, 0, EMPTY_BATCH, None)
            else:
                self._write_batch("country", load_id, 0, new, with_files=False)
        return self._stored("country")

    def seed_countries(self, dimension: DataFrame, load_id: str = "seed") -> None:
        """Start the dimension from an existing ``id, nome`` country table."""
        if not self.has_commit("country", load_id):
            rows = dimension.select(F.col("id").alias("country_id"), F.col("nome").alias("country"))
            self._write_batch("country", load_id, 0, rows, with_files=False)

    def merge_spellings(self) -> DataFrame:
        """Let countries whose names are spellings of one another stand as one.

        Of the spellings, the one with the most loaded lines stays.  Facts are not
        rewritten: the table of merged countries says where each belongs, and reads
        follow it, so a merge costs no more than counting lines by name.  It is always
        drawn up from all names as loaded; merging again changes nothing until new
        spellings are loaded.  Returns ``country_id, country, lines, stays_id, stays`` per spelling.
        """
        names = self._stored("country")
        one_per_line = self._stored("energy").where(F.col("source") == SOURCES[0]).select("country_id")
        facts = self._stored("education").select("country_id").unionByName(one_per_line)
        lines = facts.groupBy("country_id").agg(F.count("*").alias("lines"))
        raise_if_any(lines.join(names, "country_id", "left_anti"), "country reference of the facts to merge")
        spellings = names.join(lines, "country_id", "left").select(
            "country_id", "country", F.coalesce("lines", F.lit(0)).alias("lines"), normalized_name(F.col("country")).alias("_name")
        )
        first = F.min(F.struct(-F.col("lines"), "country", "country_id")).alias("first")
        stays = spellings.groupBy("_name").agg(first).select("_name", F.col("first.country_id").alias("stays_id"), F.col("first.country").alias("stays"))
        return self._merges().write_table("country", spellings.join(stays, "_name").drop("_name"))

    # Loads.

    def _quarantine(self, rejected: DataFrame, dataset: str, load_id: str, attempt: str) -> None:
        rejected.withColumns({"load": F.lit(load_id), "attempt": F.lit(attempt)}).write.mode("append").parquet(
            self.path("_quarantine", dataset)
        )

    def quarantine_rows(self, rejected: DataFrame, dataset: str, load_id: str) -> None:
        """Record ``dataset, file_name, line_no, reason`` of rejected rows, once per load id."""
        if self.quarantine(dataset).where(F.col("load") == load_id).isEmpty():
            self._quarantine(rejected, dataset, load_id, EMPTY_BATCH)

    def _validate(self, facts: DataFrame, table: str, key: list[str], required: list[str], countries: DataFrame) -> None:
        raise_if_any(null_violations(facts, table, required, id_col="row_no"), f"{table} not-null rule")
        dup = facts.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        raise_if_any(dup, f"{table} unique key {key}")
        raise_if_any(
            orphans(facts, table, "country_id", countries, parent_key="country_id", child_id="row_no"),
            f"{table} country reference",
        )

    def load_education(
        self, raw: DataFrame, load_id: str | None = None, register: bool = True, stop_after: int | None = None,
    ) -> LoadReport:
        """Load education lines: quarantine, register names, number rows, check, write in batches."""
        require_columns(raw, EDUCATION_REQUIRED, "education file")
        load_id = load_id or _new_id()
        # Copies of a line fall away while the lines are numbered, in the same shuffle.
        lines = raw.where(education_accepted()).select(
            *LOAD_ORDER, "country", "year", "sex", "agefrom", "ageto", "pop", *EDUCATION_MEASURES
        )
        start = self._start_row("education", load_id)
        countries = self.register_countries(lines.select("country"), f"{load_id}-country-{_new_id()}") if register else self._stored("country")
        def facts() -> DataFrame:
            numbered = dense_ids(lines, LOAD_ORDER, "row_no", start=start, distinct=True)
            return shape_education(numbered).join(countries, "country", "left").select(*EDUCATION_SCHEMA.fieldNames())

        written, skipped = self._write_load(
            "education", load_id, facts, quarantined(raw, "education"),
            lambda staged: self._validate(staged, "education", LINE_KEY, ["row_no", "country_id", "year"], countries),
            stop_after,
        )
        return LoadReport(load_id, "education", written, skipped, [])

    def load_energy(
        self, raw: DataFrame, load_id: str | None = None, register: bool = True, stop_after: int | None = None,
    ) -> LoadReport:
        """Load wide energy lines as eight source rows each; absent measure columns become NULL."""
        require_columns(raw, ENERGY_REQUIRED, "energy file")
        load_id = load_id or _new_id()
        absent = absent_energy_columns(raw)
        if absent:
            missing = self.spark.createDataFrame([(None, False, absent)], "file_name string, refused boolean, missing array<string>")
            self.report_columns("energy", load_id, missing)
        present = [c for c in EXPECTED_ENERGY_COLUMNS if c in raw.columns]
        lines = raw.where(energy_accepted()).select(*LOAD_ORDER, "country", "year", *present)
        start = self._start_row("energy", load_id)
        countries = self.register_countries(lines.select("country"), f"{load_id}-country-{_new_id()}") if register else self._stored("country")
        def facts() -> DataFrame:
            numbered = dense_ids(lines, LOAD_ORDER, "row_no", start=start, distinct=True)
            return shape_energy(numbered).join(countries, "country", "left").select(*ENERGY_SCHEMA.fieldNames())

        written, skipped = self._write_load(
            "energy", load_id, facts, quarantined(raw, "energy"),
            # The eight rows of a line differ in their source alone, so one of them stands for all.
            lambda staged: self._validate(staged.where(F.col("source") == SOURCES[0]), "energy", LINE_KEY,
                                          ["row_no", "source_id", "country_id"], countries),
            stop_after,
        )
        return LoadReport(load_id, "energy", written, skipped, absent)

    # Rebuild.

    def _unfinished_rebuild(self, inputs: str) -> tuple[str, str] | None:
        """The latest rebuild, if it stopped and covered exactly these inputs."""
        rows = self._rebuilds.read().orderBy(F.col("at").desc()).limit(1).collect()
        if not rows:
            return None
        latest = rows[0]
        if latest["finished"] or latest["inputs"] != inputs:
            return None
        return latest["rebuild_id"], latest["generation"]

    def rebuild(
        self, energy_raw: DataFrame, education_raw: DataFrame, resume: bool = True, stop_after: int | None = None,
    ) -> DataFrame:
        """Reset, then load energy and then education; resumes an unfinished rebuild.

        Countries are registered once from both datasets before either load,
        so ids run from 1 without gaps in code-point order of the names.
        ``stop_after`` stops after that many batch writes (a bounded run that
        a later call resumes).  A stopped rebuild is only resumed with the lines it
        began with; when lines came, went or changed since, everything is loaded anew.
        """
        inputs = f"{_content_key(energy_raw)} {_content_key(education_raw)}"
        unfinished = self._unfinished_rebuild(inputs) if resume else None
        if unfinished is not None:
            rebuild_id, self.generation = unfinished
        else:
            self.reset()
            rebuild_id = _new_id()
            self._rebuilds.append([(rebuild_id, self.generation, False, dt.datetime.now(dt.timezone.utc), inputs)])
        names = energy_raw.where(energy_accepted()).select("country").unionByName(
            education_raw.where(education_accepted()).select("country")
        )
        self.register_countries(names, f"{rebuild_id}-country")
        budget = stop_after
        report = self.load_energy(energy_raw, f"{rebuild_id}-energy", register=False, stop_after=budget)
        if budget is not None:
            budget = max(budget - report.batches_written, 0)
        self.load_education(education_raw, f"{rebuild_id}-education", register=False, stop_after=budget)
        self._rebuilds.append([(rebuild_id, self.generation, True, dt.datetime.now(dt.timezone.utc), inputs)])
        return self.row_counts()


def _content_key(lines: DataFrame) -> str:
    """A key of a table's columns and rows, whatever their order."""
    hashed = F.xxhash64(*[F.col(c) for c in lines.columns]).cast("decimal(38,0)")
    rows, total = lines.agg(F.count("*"), F.sum(hashed)).first()
    return f"{','.join(lines.columns)}:{rows}:{total}"


def shape_education(lines: DataFrame) -> DataFrame:
    """Cohort fact columns from accepted education lines (before country ids).

    ``row_no`` is carried when the lines are numbered (a batch load).
    """
    numbering = ["row_no"] if "row_no" in lines.columns else []
    return lines.select(
        "file_name", "line_no", *numbering, "country", "year", "sex",
        age_band().alias("age_band"), scaled_population().alias("population"),
        *[F.col(src).alias(dst) for src, dst in EDUCATION_MEASURES.items()],
    )


def shape_energy(lines: DataFrame) -> DataFrame:
    """Long energy fact columns (eight rows per line) from accepted wide lines."""
    long = unpivot_sources(lines, ["file_name", "line_no", "row_no", "country", "year"])
    return long.withColumn("source_id", ((F.col("row_no") - 1) * 8 + F.col("k")).cast("bigint")).drop("k")


class VersionedTables:
    """Named Parquet tables (such as the eight normalized ones) replaced without deleting.

    Each write goes to a new folder and a pointer log names the live version
    of every table, so replacing or resetting a table never removes files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointers = AppendLog(spark, f"{self.root}/_tables", "table_name string, path string, at timestamp")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/v={_new_id()}"
        df.write.mode("errorifexists").parquet(path)
        self._pointers.append([(name, path, dt.datetime.now(dt.timezone.utc))])
        return self.spark.read.parquet(path)

    def find(self, name: str) -> DataFrame | None:
        """The live version of a table, or None before its first write."""
        rows = self._pointers.read().where(F.col("table_name") == name).orderBy(F.col("at").desc()).limit(1).collect()
        return self.spark.read.parquet(rows[0]["path"]) if rows else None

    def table(self, name: str) -> DataFrame:
        found = self.find(name)
        if found is None:
            raise KeyError(f"no table {name!r} in {self.root}")
        return found

    def reset(self, schemas: dict[str, T.StructType] | None = None) -> DataFrame:
        """Drop and recreate the normalized tables empty; list their columns and row counts."""
        schemas = schemas or NORMALIZED_SCHEMAS
        rows = []
        for table, schema in schemas.items():
            count = self.write_table(table, self.spark.createDataFrame([], schema)).count()
            for pos, field in enumerate(schema.fields, start=1):
                rows.append((table, field.name, pos, field.dataType.simpleString(), count))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, position int, data_type string, rows bigint"
        )
