"""General DataFrame operators: cleansing, transforms, category totals, quality rules."""

from cargotally.operators.aggregate import sum_by_category, sum_total
from cargotally.operators.cleanse import (
    dedup_by_keys,
    dedup_rows,
    parse_date,
    require_in_domain,
    require_not_null,
    require_pattern,
    require_positive,
)
from cargotally.operators.quality import (
    QualityGateError,
    Rule,
    enforce_quality_gate,
    first_failure,
    summary_rules,
    violation_counts,
    violation_report,
)
from cargotally.operators.transform import (
    add_calendar_parts,
    add_partition_key,
    add_positive_flag,
    convert_units,
    filter_date_range,
    filter_known_categories,
    filter_optional_equals,
    keep_original_columns,
    label_base_unit,
    normalize_column_names,
    rename_columns,
)

__all__ = [
    "QualityGateError",
    "Rule",
    "add_calendar_parts",
    "add_partition_key",
    "add_positive_flag",
    "convert_units",
    "dedup_by_keys",
    "dedup_rows",
    "enforce_quality_gate",
    "filter_date_range",
    "filter_known_categories",
    "filter_optional_equals",
    "first_failure",
    "keep_original_columns",
    "label_base_unit",
    "normalize_column_names",
    "parse_date",
    "rename_columns",
    "require_in_domain",
    "require_not_null",
    "require_pattern",
    "require_positive",
    "sum_by_category",
    "sum_total",
    "summary_rules",
    "violation_counts",
    "violation_report",
]
