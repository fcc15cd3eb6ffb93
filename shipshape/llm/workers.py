"""Memory of Spark's Python workers between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def _release() -> None:
    # Arrow and the C library each keep freed memory for themselves; glibc alone has malloc_trim.
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(task: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
           ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task``, for mapInArrow, which returns the memory it has freed to the machine when it ends.

    Spark keeps idle workers for later tasks. Without this each would go on holding the room of
    the largest texts it worked on, next to the executor's heap and the workers of the next step.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            _release()

    return run
