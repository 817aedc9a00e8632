"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from cargotally.functions.codes import (
    BONUS_TYPES,
    COUNTRY_CODES,
    MATERIAL_PATTERN,
    ROUTINE_TYPES,
    UNIT_CODES,
    matches_material_pattern,
    normalize_name,
    normalize_name_column,
    strip_and_upper,
)
from cargotally.functions.columns import as_column, in_values
from cargotally.functions.dates import (
    parse_bound,
    parse_bound_column,
    parse_yyyymmdd,
    yyyymmdd_text,
)
from cargotally.functions.units import converted_quantity, unit_factors

__all__ = [
    "BONUS_TYPES",
    "COUNTRY_CODES",
    "MATERIAL_PATTERN",
    "ROUTINE_TYPES",
    "UNIT_CODES",
    "as_column",
    "converted_quantity",
    "in_values",
    "matches_material_pattern",
    "normalize_name",
    "normalize_name_column",
    "parse_bound",
    "parse_bound_column",
    "parse_yyyymmdd",
    "strip_and_upper",
    "unit_factors",
    "yyyymmdd_text",
]
