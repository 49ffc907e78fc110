"""Helpers for Arrow code that runs inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def freeing(task: Task) -> Task:
    """Let a task return freed memory to the system when it ends; Spark keeps its Python worker for later tasks."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        libc = ctypes.CDLL(None)
        # Only the GNU C library has this call.
        if hasattr(libc, "malloc_trim"):
            libc.malloc_trim(0)

    return run


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows with equal keys, as one table each; the input must be sorted on the keys."""
    held: list[pa.RecordBatch] = []
    last: tuple = ()
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for values in columns:
            change |= values[1:] != values[:-1]
        for start, end in pairwise([0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]):
            key = tuple(values[start] for values in columns)
            if held and key != last:
                yield last, pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(start, end - start))
    if held:
        yield last, pa.Table.from_batches(held)


def byte_slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes; a longer value stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    total = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
