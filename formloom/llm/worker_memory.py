"""A per-worker cache for objects that are reused across tasks.

Spark reuses a Python worker for the whole application, and its memory counts towards the executor's. Any memory
retained after one stage is therefore unavailable to all later stages.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext

T = TypeVar("T")


@dataclass
class _CacheEntry:
    argument: Any
    value: Any
    stage: int | None = None


_cache: dict[Callable, _CacheEntry] = {}
_released_in: int | None = None


def get_or_create_cached(factory: Callable[[Any], T], argument: Any) -> T:
    """Return ``factory(argument)``, cached across tasks until the argument changes or a stage evicts it as unused."""
    if factory not in _cache or _cache[factory].argument != argument:
        _cache[factory] = _CacheEntry(argument, factory(argument))
    _cache[factory].stage = _current_stage_id()
    return _cache[factory].value


def evict_stale_entries() -> None:
    """Evict entries the current stage hasn't used and release the freed memory to the OS. Runs once per stage."""
    global _released_in
    if (stage_id := _current_stage_id()) == _released_in:
        return
    _released_in = stage_id
    for factory in [
        factory for factory, entry in _cache.items() if entry.stage != stage_id
    ]:
        del _cache[factory]
    pa.default_memory_pool().release_unused()
    # glibc retains freed memory until malloc_trim is called.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _current_stage_id() -> int | None:
    context = TaskContext.get()
    return context.stageId() if context else None
