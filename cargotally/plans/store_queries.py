"""Jobs that write the summary store, run against a store seeded from ``summary_store``.

Each function lays the stored summary out in a fresh folder under the session's
checkpoint root, runs the job (or the sink alone) against it and returns the whole
store read back with its declared schema.  The folders are never reused or removed, so
the returned lazy DataFrames stay readable.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.plans.job import run_delivery_job, run_monthly_backfill
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.summary import delivery_summary_with_key
from cargotally.schema import PARTITION_KEYS
from cargotally.sources.csv_lines import parse_csv_lines
from cargotally.sources.store import (
    plain_layout_folders,
    read_plain_layout,
    read_store,
    write_partitions,
    write_partitions_whole,
    write_plain_layout,
)
from cargotally.sources.workspace import new_work_dir
from cargotally.tables import read_table

# A one-country correction run: Guatemala, March 2025.
COUNTRY_RERUN = DeliveryRules(country="GT").with_range("2025-03-01", "2025-03-31")

# Settings of an environment that also takes kilograms and needs a price, and of one run in it.
PRICED_ENVIRONMENT = {
    "required_columns": ("fecha_proceso", "pais", "material", "cantidad", "transporte", "ruta", "precio"),
    "valid_units": ("CS", "ST", "KG"),
    "base_unit": "EA",
    "country": "GT",
}
RUN_FROM_MARCH = {"start_date": "2025-03-01", "end_date": "", "country": ""}


def seed_store(spark: SparkSession, tables_dir: str, label: str, keys=PARTITION_KEYS, layout: str = "partitioned") -> str:
    """A new store folder holding the stored summary, partitioned by ``keys``."""
    path = new_work_dir(spark, label)
    stored = read_table(spark, tables_dir, "summary_store")
    rows = stored.count()  # answered from Parquet footers, no data is read
    if layout == "plain":
        write_plain_layout(stored, path, keys, rows)
    else:
        write_partitions_whole(stored, path, keys, rows)
    return path


def default_job_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after one default run of the job over the raw lines."""
    store = seed_store(spark, tables_dir, "store")
    run_delivery_job(read_table(spark, tables_dir, "deliveries"), store)
    return read_store(spark, store)


def plain_layout_job_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after one default run, kept in plain ``yyyyMMdd/country`` folders."""
    store = seed_store(spark, tables_dir, "plain-store", layout="plain")
    run_delivery_job(read_table(spark, tables_dir, "deliveries"), store, layout="plain")
    return read_plain_layout(spark, store)


def country_rerun_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after a correction run for Guatemala, March 2025."""
    store = seed_store(spark, tables_dir, "store")
    run_delivery_job(read_table(spark, tables_dir, "deliveries"), store, COUNTRY_RERUN)
    return read_store(spark, store)


def layered_settings_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after a run whose settings come from an environment and a command line."""
    rules = DeliveryRules.from_layers(PRICED_ENVIRONMENT, RUN_FROM_MARCH)
    store = seed_store(spark, tables_dir, "store")
    run_delivery_job(read_table(spark, tables_dir, "deliveries"), store, rules)
    return read_store(spark, store)


def date_partitioned_rerun_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Guatemala March correction against a store partitioned by date only: each
    date the run produces is replaced whole, other countries' rows on it included."""
    keys = ("fecha_folder",)
    store = seed_store(spark, tables_dir, "date-store", keys=keys)
    run_delivery_job(read_table(spark, tables_dir, "deliveries"), store, COUNTRY_RERUN, keys=keys)
    return read_store(spark, store)


def monthly_backfill_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after twelve monthly runs over 2025, each validated and written alone."""
    store = seed_store(spark, tables_dir, "store")
    run_monthly_backfill(read_table(spark, tables_dir, "deliveries"), store)
    return read_store(spark, store)


def production_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every file the landing log marks ``prod`` (a file logged twice once)."""
    log = read_table(spark, tables_dir, "delivery_file_log")
    prod = log.where(F.col("env") == "prod").select("file_id")
    lines = read_table(spark, tables_dir, "delivery_files")
    return lines.join(prod, "file_id", "left_semi")


def file_job_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after a default run over the landed production CSV files."""
    store = seed_store(spark, tables_dir, "store")
    raw = parse_csv_lines(production_lines(spark, tables_dir))
    run_delivery_job(raw, store)
    return read_store(spark, store)


def overwrite_partitions_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the default summary's partitions are written over it, unchecked."""
    store = seed_store(spark, tables_dir, "store")
    rows = delivery_summary_with_key(read_table(spark, tables_dir, "deliveries")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitions(rows, store)
    finally:
        rows.unpersist()
    return read_store(spark, store)


def plain_layout_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary laid out as ``yyyyMMdd/country`` folders: each folder and its rows."""
    base = seed_store(spark, tables_dir, "plain-layout", layout="plain")
    return plain_layout_folders(spark, base)


def store_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary written as a ``key=value`` partitioned table and read back."""
    store = seed_store(spark, tables_dir, "round-trip")
    return read_store(spark, store)


def partition_inventory(store: DataFrame) -> DataFrame:
    """Rows, unit totals, bonus rows and distinct products per stored partition."""
    return store.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("unidades_rutina").alias("routine"),
        F.sum("unidades_bonificacion").alias("bonus"),
        F.sum("total_unidades").alias("total"),
        F.count_if(F.col("es_bonificada")).cast("bigint").alias("bonus_rows"),
        F.countDistinct("material_id").alias("materials"),
    )


def partition_inventory_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of the stored summary, per (date folder, country) partition."""
    return partition_inventory(read_table(spark, tables_dir, "summary_store"))


def partition_changes(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """What a write of ``new_rows`` does to each partition: replaced, added or kept,
    with its row count before and after."""
    new_counts = new_rows.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("_new"))
    old_counts = stored.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("_old"))
    both = new_counts.join(old_counts, list(PARTITION_KEYS), "full_outer")
    action = (
        F.when(F.col("_new").isNotNull() & F.col("_old").isNotNull(), "replaced")
        .when(F.col("_new").isNotNull(), "added")
        .otherwise("kept")
    )
    before = F.coalesce(F.col("_old"), F.lit(0).cast("bigint"))
    return both.select(
        *PARTITION_KEYS,
        action.alias("action"),
        before.alias("rows_before"),
        F.coalesce(F.col("_new"), before).alias("rows_after"),
    )


def partition_changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions a default run would replace, add or keep in the stored summary."""
    new_rows = delivery_summary_with_key(read_table(spark, tables_dir, "deliveries"))
    return partition_changes(new_rows, read_table(spark, tables_dir, "summary_store"))


def partition_drift(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per (date folder, country) partition in either table: how the new rows differ from
    the stored ones, matched on the summary key (NULL price equal to NULL).

    ``only_stored`` and ``only_new`` count rows whose key is in one table only;
    ``changed`` counts keys whose routine, bonus or total units differ; ``unchanged``
    the rest.  One full outer join on the key, then one aggregate per partition.
    """
    key = ["pais", "fecha_proceso", "transporte_id", "ruta_id", "material_id", "precio_unitario"]
    values = ["unidades_rutina", "unidades_bonificacion", "total_unidades"]
    old = stored.select(*key, "fecha_folder", *[F.col(v).alias(f"_old_{v}") for v in values]).withColumn("_old", F.lit(True))
    new = new_rows.select(*[F.col(k).alias(f"_n_{k}") for k in key], F.col("fecha_folder").alias("_n_folder"),
                          *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn("_new", F.lit(True))
    cond = None
    for k in key:
        eq = old[k].eqNullSafe(new[f"_n_{k}"])
        cond = eq if cond is None else cond & eq
    both = old.join(new, cond, "full_outer")
    in_old, in_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_old_{v}").eqNullSafe(F.col(f"_new_{v}"))
    return both.groupBy(
        F.coalesce("fecha_folder", "_n_folder").alias("fecha_folder"), F.coalesce("pais", "_n_pais").alias("pais")
    ).agg(
        F.count_if(in_old).cast("bigint").alias("rows_stored"),
        F.count_if(in_new).cast("bigint").alias("rows_new"),
        F.count_if(in_old & ~in_new).cast("bigint").alias("only_stored"),
        F.count_if(in_new & ~in_old).cast("bigint").alias("only_new"),
        F.count_if(in_old & in_new & ~same).cast("bigint").alias("changed"),
        F.count_if(in_old & in_new & same).cast("bigint").alias("unchanged"),
    )


def store_drift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a default run over the raw lines would change each stored partition."""
    new_rows = delivery_summary_with_key(read_table(spark, tables_dir, "deliveries"))
    return partition_drift(new_rows, read_table(spark, tables_dir, "summary_store"))
