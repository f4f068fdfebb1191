"""Two-way choice and typed constants."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _value(v: Any) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def if_else(column: str | Column, equals: Any, then: Any, otherwise: Any) -> Column:
    """``then`` where ``column`` equals ``equals``, else ``otherwise``; a null input takes the else branch."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c == _value(equals), _value(then)).otherwise(_value(otherwise))


def typed_null(data_type: str) -> Column:
    """A null of the given SQL type (a bare null literal is typed ``void``)."""
    return F.lit(None).cast(data_type)
