"""Memory of Python workers, which serve many tasks one after another."""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import pyarrow as pa


def give_back_memory() -> None:
    """Return freed memory to the system; allocators otherwise keep it for as long as the worker lives."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


_kept: list[dict] = []


def kept_in_worker() -> dict:
    """A dict for what a worker's later tasks can use again; it is emptied before the worker handles a large group."""
    _kept.append({})
    return _kept[-1]


def forget_kept() -> None:
    for kept in _kept:
        kept.clear()


def tidy(function: Callable) -> Callable:
    """Run ``function``, which handles a large group at once, without what earlier work left behind, and leave nothing either."""

    @functools.wraps(function)
    def run(*args):
        forget_kept()
        give_back_memory()
        try:
            return function(*args)
        finally:
            give_back_memory()

    # Spark reads from the signature whether the function takes the group's key.
    run.__signature__ = inspect.signature(function)
    return run
