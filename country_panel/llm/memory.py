"""Memory that Python workers give back between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return memory that is free inside this process to the system, where its allocators can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def handing_back(run: Callable) -> Callable:
    """``run``, over batches or one group, after which the worker gives back what is free.

    Workers that wait for their next task stay beside those at work, and would keep
    what their largest arrays took.
    """

    def streamed(out: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from out
        give_back()

    def whole(data: Iterator[pa.RecordBatch] | pa.Table) -> Iterator[pa.RecordBatch] | pa.Table:
        out = run(data)
        if not isinstance(out, pa.Table):
            return streamed(out)
        give_back()
        return out

    return whole
