"""Whitened embeddings: projected on their principal components, each with variance one.

Entries are rounded to whole steps, and rows with the same rounded vector share
one entry with its number of copies, which is its weight in the fit. Sums and
deviations are whole numbers and exact; covariances are weighted matrix products
of centred vectors, summed over tasks. Each distinct vector is whitened once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.storage import table, written

STEPS, SHIFT = 1024, 100_000
COMPONENTS = 8
# Larger entries count as not finite: their steps would not fit a long.
LARGEST = 2.0**52
NO_VARIANCE = 1e-12


class Centre(NamedTuple):
    """The mean of ``n`` vectors, as whole parts and rests: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray


class Whitener(NamedTuple):
    """``axes`` has a column for each component, scaled so that projections have variance one."""

    centre: Centre
    axes: np.ndarray
    explained: np.ndarray


def steps(embedding: Column) -> Column:
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)


def usable(embedding: Column) -> Column:
    """Whether a vector is there, with all entries finite."""
    return F.coalesce(F.forall(embedding, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _fits(largest: float) -> type:
    """The number type in which results of this size are exact."""
    return np.int64 if largest < 2.0**62 else object


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if len(batch):
            x, copies = _matrix(batch.column("x")), np.asarray(batch.column("copies"))
            kind = _fits(float(np.abs(x).max()) * float(copies.sum()))
            total = total + (copies.astype(kind) @ x.astype(kind)).astype(object)
    if isinstance(total, np.ndarray):
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.decimal128(38, 0))], ["i", "total"])


def _products(column: str, mean: Centre):
    """A task's sums of the products of each two centred coordinates, weighted by copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = np.triu_indices(len(mean.whole))
        total = np.zeros((len(mean.whole),) * 2)
        for batch in batches:
            x = _matrix(batch.column(column)) - mean.whole - mean.rest / mean.n if len(batch) else np.zeros((0, len(total)))
            total += (x * np.asarray(batch.column("copies"))[:, None]).T @ x
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "total"])

    return run


def covariance(vectors: DataFrame, column: str, mean: Centre) -> np.ndarray:
    """The covariance, divided by the number of vectors with their copies; its size depends on the dimensions alone."""
    parts = vectors.select(column, "copies").mapInArrow(_products(column, mean), "i int, j int, total double")
    out = np.zeros((len(mean.whole),) * 2)
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = out[j, i] = total / mean.n
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """The centre and leading components of distinct vectors ``x`` with their ``copies``; None without any."""
    sums = sorted(vectors.select("x", "copies").mapInArrow(_sums, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total")).collect())
    if not sums:
        return None
    n = vectors.agg(F.sum("copies")).first()[0]
    whole, rest = zip(*(divmod(int(total), n) for _, total in sums))
    centre = Centre(n, np.array(whole), np.array(rest))
    values, axes = np.linalg.eigh(covariance(vectors, "x", centre))
    kept = [k for k in np.argsort(-values)[:components] if values[k] > NO_VARIANCE * max(1.0, values.max())]
    values, axes, trace = values[kept], axes[:, kept], values.sum()
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(len(kept))])
    return Whitener(centre, axes / np.sqrt(values), values / trace)


def deviations(x: np.ndarray, centre: Centre) -> list[int]:
    """For each vector, the exact sum of ``(n * x - sum)^2`` over its dimensions.

    With small whole distances y from the centre's whole parts, this is n^2*sum(y^2) - 2n*sum(y*rest) + sum(rest^2).
    """
    y = x - centre.whole
    largest = float(np.abs(y).max(initial=0))
    y = y.astype(_fits(largest * max(largest, centre.n) * x.shape[1]))
    squares, mixed = (y * y).sum(1).astype(object), (y @ centre.rest.astype(y.dtype)).astype(object)
    return (centre.n**2 * squares - 2 * centre.n * mixed + sum(r * r for r in centre.rest.tolist())).tolist()


def _whitened(model: Whitener):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                out = (x - model.centre.whole - model.centre.rest / model.centre.n) @ model.axes
                yield pa.record_batch([
                    batch.column("key"), batch.column("copies"), pa.array(deviations(x, model.centre), pa.decimal128(38, 0)), pa.array(out.tolist(), pa.list_(pa.float64())),
                ], ["key", "copies", "deviation", "whitened"])

    return run


def whitened(embeddings: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of each row and component.

    Components count from 1 by falling variance and are fewer where vectors have
    fewer dimensions or do not vary; rows are returned only with components.
    ``n`` is the number of vectors in the fit, in which each distinct vector counts
    with its copies or, without ``weigh_copies``, once. Rows are left out whose vector
    is null, has null or non-finite entries, or has another length than most vectors
    (of lengths equally frequent, the larger counts). ``identity_error`` shows how far
    the covariance of the result is from the identity. Ids may be null or repeat.
    """
    # Two 64-bit hashes stand for a vector in the join, so that rows are shuffled without their vectors.
    key = F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b")).alias("key")
    rows = embeddings.where(usable(F.col("embedding"))).select("vec_id", steps(F.col("embedding")).alias("x"))
    distinct = written(rows.groupBy("x").agg(F.count("*").alias("copies")).select("x", "copies", key), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    distinct = distinct.where(F.size("x") == (lengths.length if lengths else 0))
    if not weigh_copies:
        distinct = distinct.withColumn("copies", F.lit(1).cast("long"))
    model = fit(distinct, components) if lengths and lengths.length else None
    if model is None or not len(model.explained):
        return rows.where("false").selectExpr(
            "vec_id", "1 as component", "0L as n", "cast(0 as decimal(38,0)) as deviation", "0D as whitened", "0D as explained", "0D as identity_error")
    each = written(distinct.mapInArrow(_whitened(model), "key struct<a: long, b: long>, copies long, deviation decimal(38,0), whitened array<double>"), "whitened")
    n, size = model.centre.n, len(model.explained)
    mean = each.select("copies", F.posexplode("whitened")).groupBy("pos").agg(F.sum(F.col("copies") * F.col("col")).alias("total")).orderBy("pos").collect()
    error = np.abs(covariance(each, "whitened", Centre(n, np.zeros(size), np.array([r.total for r in mean]))) - np.eye(size)).max()
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select("vec_id", key).join(each.drop("copies"), "key").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of all embeddings; a deviation too large for a long is null."""
    rows = whitened(table(spark, data_dir, "embeddings"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation as long)"))
