"""Reading the named input tables under their fixed schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargotally.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A pattern that matches only the table ``name``, for streams: Spark streams from a single
    file only by a pattern, and by the same pattern from a folder of files."""
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the delivery tables (``deliveries``, ``delivery_files``, ``delivery_file_log``,
    ``summary_store``, ``run_params``) as stored under ``tables_dir``, with its declared
    schema and column order."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())
