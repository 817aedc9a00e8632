"""Small helpers shared by the column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(c) if isinstance(c, str) else c


def in_values(c: Column | str, values: Iterable[str]) -> Column:
    """Exact membership test; an empty list matches nothing (NULL stays NULL-safe false)."""
    values = list(values)
    c = as_column(c)
    if not values:
        return F.lit(False)
    return c.isin(values)


def null_safe_key_equal(left: Column, right: Column) -> Column:
    """Equality where NULL equals NULL, for joining on key columns."""
    return left.eqNullSafe(right)
