"""Memory of Python tasks: computed values kept for keys that come back, and what is free given back."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa

from gaugeqc.llm import arrow_text


class Memo(dict):
    """A dict that computes missing values; it holds at most 2 * size of the latest keys."""

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Spark keeps Python processes for later tasks, and what they hold on to counts against the
    executor's memory while the next step runs.
    """
    arrow_text.forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let the function that a Python task applies to its batches give back memory before it starts and when it is done."""

    @functools.wraps(run)
    def released(batches: Iterator) -> Iterator:
        release_memory()
        yield from run(batches)
        release_memory()

    return released
