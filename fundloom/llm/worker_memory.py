"""Limit the memory that Python workers retain between tasks.

An executor's worker pool stays at its peak size, and workers are reused in rotation. Memory retained
after a task therefore adds up across workers, even though most of them are idle.
"""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa

_caches = []
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def kept_for_step(build: Callable) -> Callable:
    """Cache a function's most recent result until the worker runs a task from a different step."""
    _caches.append(lru_cache(maxsize=1)(build))
    return _caches[-1]


@contextmanager
def task_of(step: uuid.UUID) -> Iterator[None]:
    """Clear this worker's caches from other steps on entry, and release freed memory to the OS on exit."""
    _begin_step(step)
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if _trim_heap:
            _trim_heap(0)


@lru_cache(maxsize=1)
def _begin_step(step: uuid.UUID) -> None:
    for cache in _caches:
        cache.cache_clear()
