"""Python tasks that leave no memory behind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return memory that is no longer in use to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU C library only
    if trim:
        trim(0)


def freed(task: ArrowTask) -> ArrowTask:
    """The ``mapInArrow`` function ``task``, returning its memory to the system after each batch and when it ends.

    Otherwise a task would go on holding the most that any of its batches has needed, and so would the
    Python worker, which Spark keeps for later stages.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in task(batches):
            yield batch
            del batch
            release_memory()
        release_memory()

    return run
