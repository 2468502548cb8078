"""Delivered lines read continuously from a landing folder, and running a stream.

Delivery tables land as Parquet files (one folder per arrival) under a
landing folder.  The file source takes new files oldest first by
modification time, so lines are processed in arrival order; a file that
arrives late is simply processed when it lands.  The stream's checkpoint
records which files each micro-batch took, so a restart resumes after the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_landed_lines(
    spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """A stream of delivered lines from Parquet files landing in sub-folders of ``landing``.

    ``schema`` is the delivered line layout (a stream cannot infer it).
    ``files_per_batch`` or ``bytes_per_batch`` bounds how much one micro-batch takes. Every
    micro-batch has fixed costs, so where deliveries come as many small files, bound the bytes.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(f"{landing.rstrip('/')}/*")


def run_stream(
    writer: DataStreamWriter, checkpoint: str, name: str, until_caught_up: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start a stream with its checkpoint folder.

    With ``until_caught_up`` the stream processes everything landed so far and
    stops (an ``availableNow`` run, as a scheduled job would); otherwise it
    keeps running with one micro-batch per ``interval`` and the caller owns it.
    """
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()
