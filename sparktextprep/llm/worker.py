"""What a Python worker keeps between tasks.

Spark reuses its workers. An encoder with all it remembers is worth keeping
for the next task, but not beside the large objects of another stage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[Any, Any] = {}


def keep_only(key: Any, make: Callable[[], Any]) -> Any:
    """The object of ``key`` that this worker has from an earlier task, or a new one in place of all others."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def keep_nothing() -> None:
    """Free what earlier tasks have left."""
    _kept.clear()
