"""Trend breaks against all divisions of short series; agreement of clusterings against all pairs; merged spellings."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from country_panel.plans import trends


def unexplained(x, y):
    line = np.polyfit(x - x.mean(), y, 1) if len(x) > 1 else [0, y[0]]
    return float(((np.polyval(line, x - x.mean()) - y) ** 2).sum())


def test_no_division_is_cheaper():
    random = np.random.default_rng(6)
    for n in (1, 2, 4, 9, 10, 13, 17, 18):
        for _ in range(4):
            x = np.sort(random.choice(np.arange(1950, 2010), n, False)).astype(float)
            y = np.abs(x - random.choice(x)) * random.integers(1, 9) + random.normal(0, 3, n)
            whole = unexplained(x, y)
            cost = lambda firsts: sum(unexplained(x[a:b], y[a:b]) for a, b in zip(firsts, [*firsts[1:], n])) + 0.2 * whole * (len(firsts) - 1)
            cuts = [[0, *c] for k in range(n // 5 + 1) for c in combinations(range(1, n), k) if all(b - a >= 5 for a, b in zip([0, *c], [*c, n])) or not c]
            assert cost(trends.cheapest_division(x, y)) <= min(map(cost, cuts)) + 1e-6 * (1 + whole)
    straight = np.arange(30.0)
    assert trends.cheapest_division(straight, 1e6 + 3 * straight) == [0] and trends.cheapest_division(straight, 0 * straight) == [0]
