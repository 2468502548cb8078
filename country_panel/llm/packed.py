"""Numeric columns shuffled as one binary value per block instead of one row per number.

Values are stored byte plane by byte plane, which compresses well for sorted or small numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

FLUSH_ENTRIES = 2_000_000


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(data: bytes | pa.Buffer, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype)[:, 0]


class Sent:
    """Keys that a task has sent lately, in bounded memory, so that it sends what many copies share about once."""

    BITS = 20

    def __init__(self) -> None:
        # Every slot starts with a key that belongs to the next one, and so is never found.
        self.keys = np.arange(1, (1 << self.BITS) + 1, dtype=np.uint64)

    def new(self, keys: np.ndarray) -> np.ndarray:
        """Marks, once each, the keys that are not known to be sent, and remembers them."""
        at = np.unique(keys, return_index=True)[1]
        own = keys[at].view(np.uint64)
        slots = (own & np.uint64((1 << self.BITS) - 1)).view(np.int64)
        out = np.zeros(len(keys), bool)
        out[at] = self.keys[slots] != own
        self.keys[slots] = own
        return out


def packed_blocks(entries: Iterator[tuple[np.ndarray, ...]], most: int = FLUSH_ENTRIES) -> Iterator[pa.RecordBatch]:
    """Rows of ``block, c0, c1, ...`` from arrays of block numbers and of as many values per column.

    Entries are held until there are ``most``, then sorted by block and first column.
    """

    def flushed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        # Each column is let go as soon as it is packed.
        columns = [list(x) for x in zip(*held)]
        held.clear()
        blocks, first = np.concatenate(columns.pop(0)), np.concatenate(columns.pop(0))
        order = np.lexsort((first, blocks))
        blocks = blocks[order]
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
        packed = lambda column: pa.array([pack(x) for x in np.split(column[order], cuts[1:])], pa.binary())
        data = [packed(first)]
        del first
        while columns:
            data.append(packed(np.concatenate(columns.pop(0))))
        return pa.record_batch([pa.array(blocks[cuts], pa.int32()), *data], ["block", *(f"c{i}" for i in range(len(data)))])

    held, n = [], 0
    for arrays in entries:
        if len(arrays[0]):
            held.append(arrays)
            n += len(arrays[0])
        if n >= most:
            yield flushed(held)
            held, n = [], 0
    if held:
        yield flushed(held)


def gathered(group: pa.Table, *dtypes: type) -> list[np.ndarray]:
    """The columns ``c0, c1, ...`` of a block, over all tasks that added to it."""
    return [np.concatenate([unpack(x.as_buffer(), t) for x in group[f"c{i}"]]) for i, t in enumerate(dtypes)]
