"""The one large object, such as an encoder with its cache, that a Python worker keeps between tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_held: dict[Callable, tuple[Any, Any]] = {}


def release_held() -> None:
    """Let go of the object of earlier stages, as the same workers run later ones."""
    if _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def held(build: Callable[[Any], Any], source: Any) -> Any:
    """``build(source)``, kept for later tasks of this worker until another object takes its place."""
    if build not in _held or _held[build][0] != source:
        release_held()
        _held[build] = source, build(source)
    return _held[build][1]
