"""What a Python worker remembers from task to task, such as words already hashed.

Workers serve one step of a job after the other. Only the step at work keeps its store,
so the memory of a worker does not grow with the number of steps.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_held: dict[tuple, Any] = {}


def remembered(make: Callable[..., Any], *args: Any) -> Any:
    """The store ``make(*args)`` of this worker; a new one takes the place of the last."""
    if (make, *args) not in _held:
        forget()
        _held[make, *args] = make(*args)
    return _held[make, *args]


def forget() -> None:
    """Gives the memory of the store back to the system; allocators would keep most of it."""
    if _held:
        _held.clear()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
