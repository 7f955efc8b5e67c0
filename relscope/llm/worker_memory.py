"""What a Python worker keeps in memory from task to task.

Spark gives a worker tasks of one job after another.  A worker keeps only
the large object that it used last, so that the memory of a finished job's
vocabulary and words is free for the next job.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_KEPT: dict[tuple[Any, ...], Any] = {}


def kept(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, made again only if the worker has kept something else since."""
    key = (make, *args)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make(*args)
    return _KEPT[key]
