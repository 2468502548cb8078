"""Intermediate tables in the shared checkpoint folder, and joins whose broadcast is size-checked."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from country_panel.session import new_run_dir

# A join side of at most this many bytes is broadcast.
BROADCAST_BYTES = 32 << 20
# Texts go to a Python worker in batches of about so many bytes.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Lower the session's limit on bytes per Arrow batch, of which each task holds several copies on both sides."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs at most the tasks of the current step.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_enough(df: DataFrame) -> DataFrame:
    """Mark an already written table for broadcast if its rows, with all that their lists and strings hold, are small."""
    size = F.lit(16 + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            size += F.coalesce(8 * F.size(field.name), F.lit(0))
        elif isinstance(field.dataType, (BinaryType, StringType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else df


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """Bytes of all texts, by which the number of blocks of a job is chosen."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
