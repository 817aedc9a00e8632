"""The delivery preset: cleanse raw lines, then apply the business rules into the summary.

``cleanse_deliveries`` drops incomplete and invalid lines *before* deduplicating, so an
invalid line can never displace a valid one.  ``summarize_deliveries`` filters by range,
country and known types, converts units, relabels the unit (so case and single lines
merge), totals each category and adds calendar parts.  Together they form two shuffles:
the dedup aggregate and the summary aggregate, each combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotally.operators.aggregate import sum_by_category
from cargotally.operators.cleanse import (
    dedup_by_keys,
    dedup_rows,
    not_null_condition,
)
from cargotally.functions.codes import MATERIAL_PATTERN
from cargotally.functions.columns import in_values
from cargotally.functions.dates import parse_yyyymmdd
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
from cargotally.plans.rules import SURVIVOR_PRIORITY, DeliveryRules
from cargotally.schema import RAW_COLUMNS, SUMMARY_COLUMNS

DEFAULT_RULES = DeliveryRules()


def valid_line_condition(rules: DeliveryRules = DEFAULT_RULES, parsed_date: str = "_date"):
    """Conditions a raw line must meet before dedup, as (name, condition) pairs in order.

    The NULL test reads the raw date text; the date test reads ``parsed_date``, the
    column holding the parsed date.
    """
    return [
        ("null_required", not_null_condition(rules.required_columns)),
        ("bad_date", F.col(parsed_date).isNotNull()),
        ("bad_unit", in_values("unidad", rules.valid_units)),
        ("non_positive_quantity", F.col("cantidad") > 0),
        ("bad_material", F.col("material").rlike(MATERIAL_PATTERN)),
    ]


def valid_lines(raw: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Raw lines that pass every row rule, with ``fecha_proceso`` parsed to a date.

    The NULL, unit and quantity tests run on raw columns first, so Spark pushes them to
    the scan; the parsed-date and pattern tests follow in the same stage.
    """
    pushed = raw.where(not_null_condition(rules.required_columns))
    pushed = pushed.where(in_values("unidad", rules.valid_units) & (F.col("cantidad") > 0))
    parsed = pushed.withColumn("fecha_proceso", parse_yyyymmdd("fecha_proceso"))
    return parsed.where(F.col("fecha_proceso").isNotNull() & F.col("material").rlike(MATERIAL_PATTERN))


def deduplicate(df: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The run's dedup policy: by keys (survivor: lowest price, then unit), whole rows, or none."""
    if not rules.drop_duplicates:
        return df
    if not rules.dedup_keys:
        return dedup_rows(df)
    # Valid lines carry only the allowed units, so the unit can be packed by its rank.
    return dedup_by_keys(df, rules.dedup_keys, SURVIVOR_PRIORITY, {"unidad": rules.valid_units})


def cleanse_deliveries(raw: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Drop incomplete and invalid raw lines, parse the date, then deduplicate.

    Output: the nine raw columns with ``fecha_proceso`` a date.
    """
    return deduplicate(valid_lines(raw.select(*RAW_COLUMNS), rules), rules).select(*RAW_COLUMNS)


def summarize_deliveries(dated: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Apply the business rules to dated lines and total routine, bonus and all units.

    One row per (country, date, transport, route, product, price); NULL price is a group.
    """
    df = normalize_column_names(dated)
    df = filter_date_range(df, rules.start_date, rules.end_date)
    df = filter_optional_equals(df, "pais", rules.country)
    df = filter_known_categories(df, "tipo_entrega", rules.categories)
    df = keep_original_columns(df, ["cantidad", "unidad"])
    df = convert_units(df, rules.unit_factors)
    df = label_base_unit(df, rules.base_unit)
    keys = ["pais", "fecha_proceso", "transporte", "ruta", "material", "precio", "unidad"]
    df = sum_by_category(df, keys, rules.categories, total="total_unidades")
    df = add_calendar_parts(df)
    df = add_positive_flag(df, "unidades_bonificacion", "es_bonificada")
    return rename_columns(df).select(*SUMMARY_COLUMNS)


def lines_that_can_count(raw: DataFrame, rules: DeliveryRules) -> DataFrame:
    """``raw`` without lines whose date text lies outside the run's range.

    Valid dates are eight digits and sort the same as text, which the scan can test.  Lines
    of other dates are needed only if the dedup key leaves out the date: then they can
    outlive a line in the range.
    """
    if rules.drop_duplicates and rules.dedup_keys and "fecha_proceso" not in rules.dedup_keys:
        return raw
    first, last = (day.isoformat().replace("-", "") for day in (rules.start_date, rules.end_date))
    return raw.where(F.col("fecha_proceso").between(first, last))


def delivery_summary(raw: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """Cleanse then summarize: the rows a run of the job produces, before checks and writes."""
    return summarize_deliveries(cleanse_deliveries(lines_that_can_count(raw, rules), rules), rules)


def delivery_summary_with_key(raw: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """:func:`delivery_summary` plus ``fecha_folder``, the rows a run writes."""
    return add_partition_key(delivery_summary(raw, rules))
