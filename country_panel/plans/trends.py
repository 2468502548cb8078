"""Years in which the trend of a production series changed.

A series is cut into stretches with a straight line of their own.  More cuts always
fit better, so each costs a share of what a single line leaves unexplained.  The
cheapest division of all is found by dynamic programming: the best way to reach a
year ends in a stretch whose beginning was itself reached in the best way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from country_panel.plans.energy_series import reported_production

LEAST_YEARS = 5
CUT_COST = 0.2


def _unexplained(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The squared deviations from the best line through the points ``i`` to ``j`` (exclusive), for all i and j."""
    sums = np.cumsum(np.stack([np.ones(len(x)), x, y, x * x, x * y, y * y]), axis=1)
    sums = np.concatenate([np.zeros((6, 1)), sums], axis=1)
    n, sx, sy, sxx, sxy, syy = sums[:, None, :] - sums[:, :, None]
    n = np.maximum(n, 1)
    vx, vxy, vy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
    return np.maximum(vy - np.where(vx > 1e-9, vxy * vxy / np.where(vx > 1e-9, vx, 1), 0), 0)


def cheapest_division(years: np.ndarray, values: np.ndarray, least: int = LEAST_YEARS, cut_cost: float = CUT_COST) -> list[int]:
    """The first positions of the segments of the cheapest division; at equal cost there are fewer of them."""
    n, y = len(years), values - values.mean()
    if n < 2 * least:
        return [0]
    size = float(np.abs(y).max()) or 1.0
    cost = _unexplained(years - years.mean(), y / size)
    whole, slack = cost[0, n], 1e-11 * n
    best, segments, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        total = best[starts] + cost[starts, end] + np.where(starts > 0, cut_cost * whole, 0)
        near = np.flatnonzero(total <= total.min() + slack)
        start = near[np.argmin(segments[near])]
        best[end], segments[end], last[end] = total[start], segments[start] + 1, start
    firsts, end = [], n
    while end > 0:
        end = int(last[end])
        firsts.insert(0, end)
    return firsts


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["country", "source", "first_year", "last_year", "years", "slope"]
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.float64()]
    for batch in batches:
        rows = []
        for country, source, points in zip(*(batch.column(c).to_pylist() for c in ("country", "source", "points"))):
            years, values = (np.array([p[k] for p in points], float) for k in ("year", "p"))
            firsts = cheapest_division(years, values)
            for a, b in zip(firsts, [*firsts[1:], len(years)]):
                x = years[a:b] - years[a:b].mean()
                slope = float(x @ values[a:b] / (x @ x)) if b - a > 1 else None
                rows.append((country, source, int(years[a]), int(years[b - 1]), b - a, slope))
        yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * 6, kinds)], names)


def energy_trend_breaks(energy: DataFrame) -> DataFrame:
    """Per country and source: the segments of the series of reported years, with the change per year in each."""
    series = reported_production(energy).groupBy("country", "source").agg(F.sort_array(F.collect_list(F.struct("year", "p"))).alias("points"))
    return series.mapInArrow(_segments, "country string, source string, first_year int, last_year int, years bigint, slope double")
