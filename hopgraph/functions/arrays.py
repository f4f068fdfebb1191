"""Array-valued column helpers used by the adjacency and traversal operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_string_array() -> Column:
    """An empty ``array<string>``; a bare ``array()`` would be typed ``array<void>``."""
    return F.array().cast("array<string>")


def to_array(value: str | Column) -> Column:
    """A one-element array holding ``value``; a null value gives a null array."""
    v = _col(value)
    return F.when(v.isNotNull(), F.array(v))


def concat_arrays(arrays: str | Column) -> Column:
    """Aggregate: every element of every non-null array in the group, sorted, nulls last."""
    return F.array_sort(F.flatten(F.collect_list(_col(arrays))))


def concat_distinct_arrays(arrays: str | Column) -> Column:
    """Aggregate: elements of the group's distinct arrays (equal as whole sequences), sorted, nulls last."""
    return F.array_sort(F.flatten(F.collect_set(_col(arrays))))
