"""Business-rule filters and projections.

Filters take their parameters as plain Python values, which become typed literals so
Catalyst can fold them and push simple comparisons to the scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotally.functions.codes import normalize_name
from cargotally.functions.columns import in_values
from cargotally.functions.dates import date_literal, parse_bound, parse_yyyymmdd, yyyymmdd_text
from cargotally.functions.units import converted_quantity
from cargotally.schema import BUSINESS_RENAMES


def filter_date_range(
    df: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    column: str = "fecha_proceso",
) -> DataFrame:
    """Keep dates in ``start..end``, both ends included.

    Bounds may be written ``yyyy-MM-dd`` or ``yyyyMMdd``; anything else raises before any
    row is read.  A reversed range keeps no rows.  The column must already be a date.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    return df.where(F.col(column).between(date_literal(lo), date_literal(hi)))


def filter_optional_equals(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Keep rows equal to ``value`` exactly; an empty or missing value means no filter."""
    if value is None or value == "":
        return df
    return df.where(F.col(column) == F.lit(value))


def filter_known_categories(
    df: DataFrame, column: str, categories: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Keep rows whose code is in any category's code list."""
    codes: list[str] = []
    for values in categories.values():
        codes.extend(v for v in values if v not in codes)
    return df.where(in_values(column, codes))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake_case (see ``normalize_name``) in one projection.

    Two columns that normalise to the same name raise ``ValueError`` naming both.
    """
    seen: dict[str, str] = {}
    names = []
    for original in df.columns:
        new = normalize_name(original)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
        names.append(new)
    return df.toDF(*names)


def keep_original_columns(df: DataFrame, columns: Iterable[str], suffix: str = "_original") -> DataFrame:
    """Append a copy of each listed column as ``<name><suffix>``."""
    return df.withColumns({f"{c}{suffix}": F.col(c) for c in columns})


def convert_units(
    df: DataFrame,
    factors: Mapping[str, int],
    quantity: str = "cantidad",
    unit: str = "unidad",
) -> DataFrame:
    """Express the quantity in base units as a 64-bit integer, in place.

    Units missing from ``factors`` (compared exactly) give a NULL quantity.
    """
    return df.withColumn(quantity, converted_quantity(quantity, unit, factors))


def label_base_unit(df: DataFrame, base_unit: str = "ST", unit: str = "unidad") -> DataFrame:
    """Overwrite the unit column with the base unit on every row."""
    return df.withColumn(unit, F.lit(base_unit))


def add_calendar_parts(
    df: DataFrame,
    date_column: str = "fecha_proceso",
    year_column: str = "anio_proceso",
    month_column: str = "mes_proceso",
) -> DataFrame:
    """Append the calendar year and month (1-12) of a date column."""
    return df.withColumns(
        {year_column: F.year(date_column), month_column: F.month(date_column)}
    )


def add_positive_flag(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Append a boolean: the value is above zero (NULL stays NULL)."""
    return df.withColumn(flag, F.col(column) > 0)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = BUSINESS_RENAMES) -> DataFrame:
    """Apply renames in place, keeping column order; absent source names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def add_partition_key(
    df: DataFrame, date_column: str = "fecha_proceso", key_column: str = "fecha_folder"
) -> DataFrame:
    """Append the folder key: the date as eight-digit ``yyyyMMdd`` text."""
    return df.withColumn(key_column, yyyymmdd_text(date_column))


def parse_and_require_date(df: DataFrame, column: str = "fecha_proceso") -> DataFrame:
    """Parse ``yyyyMMdd`` text in place and drop rows whose date is not valid."""
    return df.withColumn(column, parse_yyyymmdd(column)).where(F.col(column).isNotNull())
