"""Unit-of-measure conversion expressed as one ``CASE`` expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargotally.functions.columns import as_column


def unit_factors(cs_to_st_factor: int = 20, base_unit: str = "ST") -> dict[str, int]:
    """Factors into single units: a case is ``cs_to_st_factor`` singles, a single is one."""
    return {"CS": int(cs_to_st_factor), base_unit: 1}


def converted_quantity(
    quantity: Column | str, unit: Column | str, factors: Mapping[str, int]
) -> Column:
    """Quantity in base units as a 64-bit integer.

    The quantity is widened before multiplying, so large case counts never overflow.
    A unit missing from ``factors`` (compared exactly) gives NULL, as does a NULL quantity.
    """
    quantity = as_column(quantity).cast("bigint")
    unit = as_column(unit)
    factor = None
    for code, value in factors.items():
        cond = unit == F.lit(code)
        factor = F.when(cond, F.lit(int(value)).cast("bigint")) if factor is None else factor.when(cond, F.lit(int(value)).cast("bigint"))
    if factor is None:
        return F.lit(None).cast("bigint")
    return quantity * factor


def converted_quantity_by_factor_column(
    quantity: Column | str, unit: Column | str, cs_factor: Column, base_unit: str = "ST"
) -> Column:
    """As :func:`converted_quantity`, with the case factor taken from a column (per-run factor)."""
    quantity = as_column(quantity).cast("bigint")
    unit = as_column(unit)
    factor = F.when(unit == F.lit("CS"), cs_factor.cast("bigint")).when(
        unit == F.lit(base_unit), F.lit(1).cast("bigint")
    )
    return quantity * factor
