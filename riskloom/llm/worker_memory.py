"""One heavy helper object per Python worker.

Spark reuses its Python workers for later tasks. A tokenizer with the words it remembers
is worth keeping between tasks of the same kind, but not beside the next kind's.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")
_held: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], T]) -> T:
    """What this worker holds under ``key``; anything else is let go first."""
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Let go of whatever this worker holds, and of what Arrow keeps for later use."""
    _held.clear()
    pa.default_memory_pool().release_unused()
