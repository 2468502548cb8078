"""Whitened embeddings against a direct calculation with numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from country_panel.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "clash", "clash") for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    some = (rng.standard_normal((60, 10)) * np.arange(1, 11) / 10).astype(np.float32).astype(float).tolist()
    # A third of all rows share one vector; the last rows can't be used.
    odd = [None, [None] + some[0][1:], [math.nan] + some[0][1:], [math.inf] + some[0][1:], [3e38] + some[0][1:], some[0][:4], []]
    return list(enumerate(some + [some[5]] * 30)) + [(None, some[1]), (7, some[2])] + [(1000 + i, v) for i, v in enumerate(odd)]


def test_deviations_are_exact_for_any_size():
    rng = np.random.default_rng(2)
    for scale, n in ((500, 10), (500, 10**9), (2**61, 10**12)):
        x = rng.integers(-scale, scale, (5, 4))
        total = [int(t) for t in rng.integers(-scale, scale, 4)]
        whole, rest = zip(*(divmod(t, n) for t in total))
        found = whitening.deviations(x, whitening.Centre(n, np.array(whole), np.array(rest)))
        assert found == [sum((n * int(c) - t) ** 2 for c, t in zip(row, total)) for row in x]
