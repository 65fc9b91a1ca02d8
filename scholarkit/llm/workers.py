"""What a Python worker keeps between tasks.

Spark's workers live on and run tasks of many stages.  Tables of words are worth
keeping for the next task of the same stage, but not beside those of other ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

Table = TypeVar("Table")

_kept: dict[Hashable, object] = {}


def give_back_memory() -> None:
    """Hand memory that is no longer in use back to the system, for the executor's other processes."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def kept(name: Hashable, make: Callable[[], Table]) -> Table:
    """This worker's table of that name, made when first asked for; one of another name is dropped."""
    if name not in _kept:
        _kept.clear()
        give_back_memory()
        _kept[name] = make()
    return _kept[name]
