"""Sinks for micro-batches that a restarted stream may replay.

Structured Streaming re-runs the last micro-batch after a restart with the
same batch id and the same input (its offsets are logged before it runs), so
a sink is exactly-once when it writes each batch id at most once.  The sinks
here write every batch into its own attempt folder and record a commit row
after the data is written; a replayed batch id that is already committed is
skipped, and an attempt that died before its commit stays unreferenced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from country_panel.sources.warehouse import AppendLog


class RunningSums:
    """Sums per key over all lines that any stream brought, each line counted once.

    A stream leaves out the lines that it has already seen by its own state.  That
    state is lost with the stream's checkpoint, so every micro-batch also stores its
    lines' identifiers, and a stream leaves out what earlier streams stored.  So the
    sums stay right when a stream starts anew, whether or not the files that the
    earlier one read are still there.

    A micro-batch adds one row per key that it touches; the current sums add these up.
    """

    def __init__(self, spark: SparkSession, root: str, line: dict[str, str], key: dict[str, str], sums: dict[str, str]):
        """``line``, ``key`` and ``sums`` give the types of the columns that identify a line, group it, and are summed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.line, self.key, self.sums = list(line), list(key), list(sums)
        ddl = lambda columns: ", ".join(f"{name} {kind}" for name, kind in columns.items())
        self._schemas = {"lines": ddl({**line, **key, **sums}), "sums": ddl({**key, **sums})}
        self._commits = AppendLog(spark, f"{self.root}/_commits", "stream string, batch_id bigint, attempt string")

    def _path(self, part: str, stream: str, attempt: str) -> str:
        return f"{self.root}/{part}/stream={stream}/attempt={attempt}"

    def _stored(self, part: str) -> DataFrame:
        """Everything committed of one part, with its ``stream`` and ``attempt``."""
        schema = T.StructType.fromDDL(f"{self._schemas[part]}, stream string, attempt string")
        commits = self._commits.read()
        if commits.isEmpty():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}").join(commits, ["stream", "attempt"], "left_semi")

    def write(self, lines: DataFrame, batch_id: int) -> bool:
        """Add one micro-batch's lines, unless it is already stored; returns whether it wrote."""
        stream = str(lines.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))
        is_own = F.col("stream") == stream
        known = self._commits.read().agg(F.max(is_own & (F.col("batch_id") == batch_id)).alias("stored"), F.max(~is_own).alias("earlier")).first()
        if known["stored"]:
            return False
        new = lines.select(*dict.fromkeys([*self.line, *self.key, *self.sums]))
        if known["earlier"]:
            new = new.join(self._stored("lines").where(~is_own).select(*self.line), self.line, "left_anti")
        attempt = uuid.uuid4().hex[:12]
        # Written first and then summed from there, as the stream's state must be gone through only once.
        new.write.mode("errorifexists").parquet(self._path("lines", stream, attempt))
        written = self.spark.read.schema(self._schemas["lines"]).parquet(self._path("lines", stream, attempt))
        written.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in self.sums]).write.parquet(self._path("sums", stream, attempt))
        self._commits.append([(stream, batch_id, attempt)])
        return True

    def current(self) -> DataFrame:
        """The sums per key over everything stored; null where no line has a value."""
        return self._stored("sums").groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in self.sums])
