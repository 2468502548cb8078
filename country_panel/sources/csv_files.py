"""Loads of CSV delivery files, whatever columns each file has and in whatever order.

Every file's header is read for itself, so cells are found by column name per
file.  A file that lacks a required column is refused before anything of it is
written, and the other files load in full.

A quoted cell may hold line breaks, so a large file cannot simply be cut at
lines: a task that reads a block in the middle does not see whether it begins
inside a quoted cell.  A first pass finds, for each block, how it would end for
either beginning.  Chained from the start of the file, this tells how each block
really begins and how many records lie before it.  The second pass then reads
all blocks independently; only a record that a border divides is put together
from the pieces of several tasks.  Rows are never shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.schema import EDUCATION_REQUIRED, ENERGY_REQUIRED, EXPECTED_ENERGY_COLUMNS
from country_panel.session import materialized
from country_panel.sources.warehouse import Warehouse

# Cells that mean "no value". Any other text is kept as it is.
MISSING_CELLS = ("", "NA", "NaN")
TEXT_COLUMNS = ("country", "sex")
INTEGER_COLUMNS = ("year", "agefrom", "ageto")

# Complete cells, quoted or not, then a quoted one that does not end. Quotes inside a quoted cell are doubled.
OPEN_CELL = r'^(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),)*"(?:[^"]|"")*$'

BLOCK = "file_name string, block bigint, open_outside boolean, open_inside boolean, records_outside bigint, records_inside bigint, header string"
PLACED = "file_name string, block bigint, inside boolean, earlier bigint, header string, unclosed boolean"
PIECE = "file_name string, delivered_at timestamp, record bigint, value string, whole boolean, block bigint, place bigint"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The files' lines and the block they lie in, in the order of each block.

    A file is named by its path, or by its folder where that is ``file_name=<name>``.
    """
    raw = spark.read.text(folder, lineSep="\n")
    if "file_name" in raw.columns:
        # Said outright, so that a name of digits stays text.
        raw = spark.read.schema("value string, file_name string").text(folder, lineSep="\n")
    else:
        raw = raw.withColumn("file_name", F.col("_metadata.file_path"))
    return raw.select(
        "file_name", F.col("_metadata.file_block_start").alias("block"), "value",
        F.col("_metadata.file_modification_time").alias("delivered_at"),
    )


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, divided where another block begins."""
    for batch in batches:
        names, blocks = batch.column("file_name"), np.asarray(batch.column("block"))
        if len(batch):
            other = np.asarray(pc.not_equal(names[1:], names[:-1])) | (blocks[1:] != blocks[:-1])
            cuts = [0, *(np.flatnonzero(other) + 1).tolist(), len(batch)]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _ends_inside(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line would end inside a quoted cell if it began outside one, and if it began inside one."""
    continued = pc.binary_join_element_wise('"', lines, "")
    return tuple(np.asarray(pc.match_substring_regex(x, OPEN_CELL)) for x in (lines, continued))


def chained(outside: np.ndarray, inside: np.ndarray, state: bool) -> tuple[np.ndarray, bool]:
    """Whether each part in a row begins inside a quoted cell, and whether the last one ends inside.

    A part either keeps the state, or turns it round, or sets it whatever it was.
    """
    turns, sets = np.cumsum(outside & ~inside), outside == inside
    last = np.maximum.accumulate(np.where(sets, np.arange(len(sets)), -1))
    known = np.where(last < 0, state, outside[last]) ^ ((turns - np.where(last < 0, 0, turns[last])) % 2 == 1)
    states = np.append([state], known)
    return states[:-1], bool(states[-1])


def _not_blank(lines: pa.Array) -> np.ndarray:
    return ~np.asarray(pc.is_in(lines, pa.array(["", "\r"])))


def _summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block: how it ends and how many records begin in it, for either state at its start."""
    found: dict[tuple[str, int], dict] = {}
    for part in _by_block(batches):
        key, lines = (part.column("file_name")[0].as_py(), part.column("block")[0].as_py()), part.column("value")
        row = found.setdefault(key, {"ends": [False, True], "records": [0, 0], "header": None})
        steps, full = _ends_inside(lines), _not_blank(lines)
        for i in (0, 1):
            begins, row["ends"][i] = chained(*steps, row["ends"][i])
            records = np.flatnonzero(~begins & full)
            if i == 0 and key[1] == 0 and row["header"] is None and len(records):
                ends = records[1] if len(records) > 1 else len(lines)
                continued = np.flatnonzero(begins[:ends] & (np.arange(ends) > records[0]))
                row["header"] = "\n".join(lines.take(pa.array([records[0], *continued])).to_pylist())
            row["records"][i] += len(records)
    rows = [(*key, *r["ends"], *r["records"], r["header"]) for key, r in found.items()]
    schema = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("a", pa.bool_()), ("b", pa.bool_()),
                        ("m", pa.int64()), ("n", pa.int64()), ("header", pa.string())])
    yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [()] * 7, schema)], schema=schema)


def _placed(blocks: pa.Table) -> pa.Table:
    """For each block of a file: whether it begins inside a quoted cell, and the number of records before it."""
    blocks = blocks.sort_by("block")
    column = lambda name: np.asarray(blocks[name])
    inside, unclosed = chained(column("open_outside"), column("open_inside"), False)
    records = np.where(inside, column("records_inside"), column("records_outside"))
    same = lambda value: pa.array([value] * len(blocks))
    return pa.table([
        blocks["file_name"], blocks["block"], pa.array(inside), pa.array(np.cumsum(records) - records),
        same(blocks["header"][0].as_py()).cast(pa.string()), same(unclosed),
    ], ["file_name", "block", "inside", "earlier", "header", "unclosed"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each block with their number in the file, the header's being 0.

    What a block's border or a batch's end divides comes in pieces that are not ``whole``.
    """
    at = None
    for part in _by_block(batches):
        first, lines = part.slice(0, 1).to_pylist()[0], part.column("value")
        if at != (first["file_name"], first["block"]):
            at, inside, record, place = (first["file_name"], first["block"]), first["inside"], first["earlier"], 0
        begins_inside, inside = chained(*_ends_inside(lines), inside)
        wanted = pa.array(begins_inside | _not_blank(lines))
        lines, new = lines.filter(wanted), ~begins_inside[np.asarray(wanted)]
        if not len(lines):
            continue
        heads = np.flatnonzero(new | (np.arange(len(new)) == 0))
        whole = new[heads]
        whole[-1] &= not inside
        values = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(heads, len(lines)), pa.int32()), lines), "\n")
        same = lambda name: part.column(name).slice(0, 1).take(pa.array(np.zeros(len(heads), int)))
        yield pa.record_batch([
            same("file_name"), same("delivered_at"), pa.array(record + np.cumsum(new)[heads] - 1), values, pa.array(whole),
            same("block"), pa.array(place + heads),
        ], ["file_name", "delivered_at", "record", "value", "whole", "block", "place"])
        record, place = record + int(new.sum()), place + len(part)


def _cells(record: Column, width: int) -> Column:
    """The cells of a CSV record, filled up with nulls to ``width``."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(record, schema, {"escape": '"'})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def _typed(name: str, cell: Column) -> Column:
    value = F.when(~cell.isin(*MISSING_CELLS), cell)
    if name in TEXT_COLUMNS:
        return value.alias(name)
    number = value.try_cast("double")
    return (number.try_cast("int") if name in INTEGER_COLUMNS else number).alias(name)


def read_csv_files(
    spark: SparkSession, folder: str, required: tuple[str, ...], optional: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """The records of all accepted files, and a report on every file.

    Records have ``file_name``, ``line_no``, ``delivered_at`` and the named columns; one
    that a file lacks is null there, further ones are left out, and text that is no
    number reads as null in a column of numbers.  ``line_no`` counts the records after
    the header, blank lines left out.  The report has ``file_name``, ``refused`` and the
    ``missing`` columns; a file that ends inside a quoted cell was cut off and is refused too.
    An empty file has no header and no row in either.
    """
    lines = _lines(spark, folder)
    # One row for each block, which Spark cuts at ``spark.sql.files.maxPartitionBytes``.
    blocks = materialized(
        lines.select("file_name", "block", "value").mapInArrow(_summarized, BLOCK).groupBy("file_name").applyInArrow(_placed, PLACED), "csv-blocks"
    )
    headers = blocks.where("block = 0 and header is not null").select(
        "file_name", "unclosed", F.regexp_replace("header", "^\\uFEFF|\r$", "").alias("header"), F.size(F.split("header", ",")).alias("columns")
    )
    width = headers.agg(F.max("columns")).first()[0] or 1
    named = headers.withColumn("names", _cells(F.col("header"), width))
    expected = F.array(*[F.lit(c) for c in (*required, *optional)])
    lacking = F.size(F.array_except(F.array(*map(F.lit, required)), "names")) > 0
    report = named.select("file_name", (lacking | F.col("unclosed")).alias("refused"), F.array_except(expected, "names").alias("missing"))
    # Positions, not names, go along with each record.
    accepted = named.where(~lacking & ~F.col("unclosed")).select(
        "file_name", F.transform(expected, lambda c: F.array_position("names", c).cast("int") - 1).alias("positions"),
        (F.lit(width) - F.col("columns")).alias("short"),
    )

    def parsed(records: DataFrame, *more: str) -> DataFrame:
        # A record with fewer cells than the parser expects costs an exception, so it is filled up.
        full = F.concat(F.regexp_replace("value", "\r$", ""), F.repeat(F.lit(","), F.col("short")))
        cells = records.join(F.broadcast(accepted), "file_name").withColumn("cells", _cells(full, width))
        columns = [_typed(name, F.get("cells", F.col("positions")[i])) for i, name in enumerate((*required, *optional))]
        return cells.select("file_name", F.col("record").alias("line_no"), "delivered_at", *columns, *more)

    begun = lines.join(F.broadcast(blocks.select("file_name", "block", "inside", "earlier")), ["file_name", "block"])
    pieces = begun.mapInArrow(_records, PIECE).where("record > 0")
    piece = F.when(~F.col("whole"), F.struct("block", "place", "value")).alias("piece")
    read = materialized(parsed(pieces.withColumn("piece", piece), "piece"), "csv-records")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("piece")), lambda p: p["value"]), "\n")
    divided = read.where("piece is not null").groupBy("file_name", F.col("line_no").alias("record"), "delivered_at").agg(joined.alias("value"))
    return read.where("piece is null").drop("piece").unionByName(parsed(divided)), report


def load_education_csv(warehouse: Warehouse, folder: str, load_id: str | None = None) -> DataFrame:
    """Append the education files of a folder to the cohort facts; returns the report on the files."""
    records, report = read_csv_files(warehouse.spark, folder, EDUCATION_REQUIRED)
    loaded = warehouse.load_education(records, load_id)
    warehouse.report_columns("education", loaded.load_id, report)
    return report


def load_energy_csv(warehouse: Warehouse, folder: str, load_id: str | None = None) -> DataFrame:
    """Append the energy files of a folder to the energy facts; returns the report on the files."""
    records, report = read_csv_files(warehouse.spark, folder, ENERGY_REQUIRED, EXPECTED_ENERGY_COLUMNS)
    loaded = warehouse.load_energy(records, load_id)
    warehouse.report_columns("energy", loaded.load_id, report)
    return report
