"""Reduce the memory footprint of Python workers.

Spark reuses workers across tasks, and their allocators retain freed memory. Without an explicit release, each worker
would stay at its peak usage from earlier tasks, even during sorts and shuffles when the executor needs that memory.
"""

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator], Iterator]


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releases_memory(task: Task) -> Task:
    """Decorate a batch iterator function to call `release_memory` after its last batch."""

    @functools.wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper
