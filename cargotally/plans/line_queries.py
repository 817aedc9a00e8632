"""Single-operator jobs over the raw delivery lines, one function per result.

Each function takes a session and the folder holding the input tables and returns a
lazy ``DataFrame``; the operator it exercises is applied to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargotally.functions.units import unit_factors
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
    parse_and_require_date,
    rename_columns,
)
from cargotally.plans.rules import DEFAULT_DEDUP_KEYS, REQUIRED_COLUMNS, SURVIVOR_PRIORITY
from cargotally.plans.summary import DEFAULT_RULES, cleanse_deliveries, delivery_summary, summarize_deliveries
from cargotally.functions.codes import UNIT_CODES
from cargotally.schema import RAW_COLUMNS, SUMMARY_KEYS_RENAMED
from cargotally.sources.store import distinct_partitions
from cargotally.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deliveries")


def lines_with_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding every field the job requires (country, date, transport, route,
    product, quantity)."""
    return require_not_null(_raw(spark, tables_dir), REQUIRED_COLUMNS)


def lines_with_valid_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose unit is exactly ``CS`` or ``ST``."""
    return require_in_domain(_raw(spark, tables_dir), "unidad", UNIT_CODES)


def lines_with_positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a quantity strictly above zero."""
    return require_positive(_raw(spark, tables_dir), "cantidad")


def lines_with_valid_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose product code is two capitals and six digits."""
    return require_pattern(_raw(spark, tables_dir), "material")


def lines_in_2025(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated 2025-01-01 to 2025-12-31, bounds given in the two accepted formats."""
    return filter_date_range(parse_date(_raw(spark, tables_dir)), "2025-01-01", "20251231")


def lines_of_country(spark: SparkSession, tables_dir: str, country: str | None = "SV") -> DataFrame:
    """Lines of one country (all lines when no country is given)."""
    return filter_optional_equals(_raw(spark, tables_dir), "pais", country)


def lines_of_known_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose delivery type is a routine or a bonus code."""
    return filter_known_categories(_raw(spark, tables_dir), "tipo_entrega", DEFAULT_RULES.categories)


def lines_with_parsed_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its process date parsed (NULL where invalid)."""
    return parse_date(_raw(spark, tables_dir))


def lines_with_original_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with copies of its quantity and unit before conversion."""
    return keep_original_columns(_raw(spark, tables_dir), ["cantidad", "unidad"])


def lines_in_single_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's quantity in single units (cases x 20), as a 64-bit integer."""
    return convert_units(_raw(spark, tables_dir), unit_factors(20))


def lines_with_base_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line relabelled with the base unit."""
    return label_base_unit(_raw(spark, tables_dir), "ST")


def lines_with_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its parsed date, year and month."""
    return add_calendar_parts(parse_date(_raw(spark, tables_dir)))


def lines_with_business_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line under the business column names."""
    return rename_columns(_raw(spark, tables_dir))


def dated_lines_with_folder_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a valid date, plus the folder key ``yyyyMMdd``."""
    return add_partition_key(parse_and_require_date(_raw(spark, tables_dir)))


def lines_deduplicated_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw line per duplicate key (date text unparsed), survivor: lowest price then unit."""
    return dedup_by_keys(_raw(spark, tables_dir), DEFAULT_DEDUP_KEYS, SURVIVOR_PRIORITY).select(*RAW_COLUMNS)


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with exact repeats removed."""
    return dedup_rows(_raw(spark, tables_dir))


_GROUP_WITH_UNIT = ("pais", "fecha_proceso", "transporte", "ruta", "material", "precio", "unidad")


def _known_lines_in_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = filter_known_categories(_raw(spark, tables_dir), "tipo_entrega", DEFAULT_RULES.categories)
    return convert_units(df, unit_factors(20))


def category_units_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routine and bonus units of raw known-type lines per seven-column group."""
    return sum_by_category(_known_lines_in_units(spark, tables_dir), _GROUP_WITH_UNIT, DEFAULT_RULES.categories)


def total_units_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All units of raw known-type lines per seven-column group."""
    return sum_total(_known_lines_in_units(spark, tables_dir), _GROUP_WITH_UNIT)


def cleansed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleansed by the job's rules: valid, dated, one per duplicate key."""
    return cleanse_deliveries(_raw(spark, tables_dir))


def summarized_uncleansed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business rules alone over dated lines, without cleansing or dedup."""
    return summarize_deliveries(parse_date(_raw(spark, tables_dir)))


def default_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary a default run produces from the raw lines."""
    return delivery_summary(_raw(spark, tables_dir))


def partitions_of_default_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (date folder, country) partitions a default run replaces."""
    return distinct_partitions(add_partition_key(default_summary(spark, tables_dir)))


def stored_rows_bonus_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored summary row's key, bonus units and a flag: bonus units above zero."""
    store = read_table(spark, tables_dir, "summary_store")
    return add_positive_flag(
        store.select(*SUMMARY_KEYS_RENAMED, "unidades_bonificacion"), "unidades_bonificacion", "flag"
    )
