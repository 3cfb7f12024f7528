"""Column helpers for fixed-length action sequences.

A history is two position-aligned arrays, newest action first: ``actions``
holds item ids and ``action_types`` the type codes (1 click, 2 add-to-cart,
3 order). Both are right-padded with 0 to exactly N. Type 0 only ever means
padding, so lengths and masks are taken from ``action_types``; item 0 is a
real item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAD = 0


def newest_first(
    time: str = "action_time", item: str = "item_id", kind: str = "action_type", day: str = "day"
) -> list[Column]:
    """The one total order of a history: time, item, type, all descending, nulls last.

    The filing day breaks the last ties (an action filed twice on different
    days), so even the long form with its day is the same on every run.
    """
    return [
        F.col(time).desc_nulls_last(),
        F.col(item).desc_nulls_last(),
        F.col(kind).desc_nulls_last(),
        F.col(day).desc_nulls_last(),
    ]


def zeros(n: int, dtype: str) -> Column:
    """An array of n zeros; constant size regardless of n."""
    return F.array_repeat(F.lit(PAD).cast(dtype), n)


def pad_to(arr: Column, n: int, dtype: str) -> Column:
    """Right-pad an array with zeros to exactly n entries (it must hold at most n)."""
    return F.concat(arr, F.array_repeat(F.lit(PAD).cast(dtype), F.lit(n) - F.size(arr)))


def history_length(types: Column | str) -> Column:
    """Number of real (non-padding) entries of an ``action_types`` array."""
    c = F.col(types) if isinstance(types, str) else types
    return F.size(F.filter(c, lambda t: t != PAD)).cast("int")


def equals(value):
    """A one-argument predicate ``x == value`` for array higher-order functions."""
    return lambda x: x == value
