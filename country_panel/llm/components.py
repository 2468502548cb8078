"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.llm.memory import handing_back
from country_panel.llm.storage import written

HELD_LINKS = 2_000_000


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b) that reaches a smaller one, and the least that it reaches."""
    nodes, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    least = np.arange(len(nodes))
    a, b = places[: len(a)], places[len(a) :]
    while len(a):
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(least, high[open_], low[open_])
        while (least[least] != least).any():
            least = least[least]
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links, up to ``HELD_LINKS`` at a time, as links to the least node that they reach."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.Table.from_batches(held)
        return pa.record_batch([pa.array(x, pa.int64()) for x in least_reachable(*(np.asarray(c) for c in links.columns))], ["u", "v"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= HELD_LINKS:
            yield stars(held)
            held, n = [], 0
    if held:
        yield stars(held)


def _joined_to_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the least node among u and all of its neighbours."""
    least = links.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return links.join(least, "u")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, which has none itself."""
    ends = links.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node that has a link.

    Nodes are of type long. Every task first contracts the links it reads. Rounds of
    two steps then replace links by links to smaller nodes until every component is a
    star around its least node. A node with very many links is summed up before the
    shuffle, and adaptive execution splits its join. Self links are ignored; nulls
    link nothing.
    """
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u != v")
    links = written(links.mapInArrow(handing_back(_contracted), "u long, v long").distinct(), "components")
    while not _all_stars(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = _joined_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = _joined_to_least(down.distinct())
        links = stars.select("u", F.col("m").alias("v")).union(stars.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = written(links.mapInArrow(handing_back(_contracted), "u long, v long").distinct(), "components")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
