"""What a Python worker keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

Store = TypeVar("Store")


@lru_cache(maxsize=1)
def _stores() -> dict[Hashable, object]:
    # Spark ships functions by value, with their own copy of a module's variables.  It looks up a cached one
    # in the worker's own module, whose result lasts.
    return {}


def held(key: Hashable, make: Callable[[], Store]) -> Store:
    """The worker's store for ``key``, made if it is not there.

    Spark uses its workers again for later stages.  A worker holds one store at
    a time, so that those of earlier stages don't fill its memory.
    """
    stores = _stores()
    if key not in stores:
        stores.clear()
        stores[key] = make()
    return stores[key]
