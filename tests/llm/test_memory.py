"""What Python workers hold at once, and what they keep between tasks."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from country_panel.llm.memory import handing_back


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


@pytest.mark.skipif(sys.platform != "linux", reason="reads the memory of this process from /proc")
def test_free_memory_goes_back_after_a_task():
    pins = []

    def run(data):
        # Arrays too small to be mapped on their own, below one that stays.
        held = [np.ones(10_000) for _ in range(2000)]
        pins.append(held[-1])
        return data

    before = resident_mb()
    handing_back(run)(pa.table({"x": [1]}))
    assert resident_mb() < before + 40
    assert list(handing_back(lambda batches: (run(b) for b in batches))(iter([1, 2]))) == [1, 2]
    assert resident_mb() < before + 40
