"""Ingesting landed CSV files as a stream into the cleansed table and the summary store.

The landing log is the stream; each micro-batch names newly landed production files.
Their lines are read from the landed-lines table under the fixed schema, checked row by
row, and written to a folder of the batch's own, which no other batch changes.  Every
(date, country) partition that the batch touches is then rebuilt from the folders of all
batches and replaced in the cleansed table.

The folders, not the table being replaced, are what a rebuild reads.  So a run may stop at
any moment, also between the removal of an old partition and the arrival of the new one:
the batch is replayed and rebuilds the same partitions.  The survivor of a key is a
minimum, so any batch sizes or arrival order give the same table as cleansing everything
at once.

With a summary store, the touched partitions are also summarized from the rebuilt rows,
checked against the three invariants, and replaced; partitions reached by late rows
(older dates) are recomputed like any other.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.operators.transform import add_partition_key
from cargotally.plans.job import publish
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.summary import DEFAULT_RULES, deduplicate, summarize_deliveries, valid_lines
from cargotally.schema import FILE_LOG_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from cargotally.sources.csv_lines import parse_csv_lines
from cargotally.sources.store import read_store, write_partitions
from cargotally.sources.workspace import new_work_dir
from cargotally.tables import read_table, table_pattern
from pyspark.sql import types as T

CLEANSED_KEYS = ("fecha_proceso", "pais")
CLEANSED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "fecha_proceso" else f.dataType, True) for f in RAW_SCHEMA.fields]
)


def read_cleansed(spark: SparkSession, path: str) -> DataFrame:
    """The cleansed table (partitioned by date and country) with its declared schema."""
    return read_store(spark, path, CLEANSED_SCHEMA, RAW_COLUMNS)


def lines_of_files(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """The landed lines of some files.  The range of their ids limits what is scanned."""
    low, high = file_ids.agg(F.min("file_id"), F.max("file_id")).first()
    in_range = lines.where(F.col("file_id").between(F.lit(low), F.lit(high)))
    return in_range.join(file_ids.select("file_id").distinct(), "file_id", "left_semi")


def accepted_lines(spark: SparkSession, accepted_path: str, batch_id: int | None = None) -> DataFrame:
    """Valid lines of one batch, or of all batches, stored by date."""
    folder = "*" if batch_id is None else batch_id
    return spark.read.schema(CLEANSED_SCHEMA).option("basePath", accepted_path).parquet(f"{accepted_path}/batch={folder}")


def merge_files(
    spark: SparkSession,
    file_ids: DataFrame,
    batch_id: int,
    lines: DataFrame,
    accepted_path: str,
    cleansed_path: str,
    store_path: str | None = None,
    rules: DeliveryRules = DEFAULT_RULES,
) -> None:
    """Merge the lines of ``file_ids`` into the cleansed table (and the summary store).

    Calling it again with the same batch has the same result, whatever an interrupted call
    left behind.
    """
    fresh = valid_lines(parse_csv_lines(lines_of_files(lines, file_ids)), rules).select(*RAW_COLUMNS)
    by_date = fresh.hint("rebalance", "fecha_proceso").write.mode("overwrite").partitionBy("fecha_proceso")
    by_date.parquet(f"{accepted_path}/batch={batch_id}")

    touched = accepted_lines(spark, accepted_path, batch_id).select(*CLEANSED_KEYS).distinct()
    # At most one value for each day of the calendar; only the folders of these days are read.
    dates = [row[0] for row in touched.select("fecha_proceso").distinct().collect()]
    if not dates:
        return
    same_days = accepted_lines(spark, accepted_path).where(F.col("fecha_proceso").isin(dates))
    same_partitions = same_days.select(*RAW_COLUMNS).join(touched, list(CLEANSED_KEYS), "left_semi")
    rebuilt = deduplicate(same_partitions, rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_partitions(rebuilt, cleansed_path, CLEANSED_KEYS)
        if store_path is not None:
            publish(add_partition_key(summarize_deliveries(rebuilt, rules)), store_path)
    finally:
        rebuilt.unpersist()


def run_ingest(
    spark: SparkSession,
    log_path: str,
    lines: DataFrame,
    cleansed_path: str,
    checkpoint_path: str,
    store_path: str | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Stream every landing-log file available now through :func:`merge_files`, then stop.

    Progress lives in ``checkpoint_path``: a rerun reads only log files not yet
    committed, and a batch interrupted mid-way is replayed, harmlessly.  The accepted lines
    of each batch are kept there too, as they are numbered like the batches: with a new
    checkpoint, the log is read from its start and the tables are rebuilt from it.
    """
    reader = spark.readStream.schema(FILE_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = reader.parquet(log_path).where(F.col("env") == "prod").select("file_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_files(spark, batch, batch_id, lines, f"{checkpoint_path}/accepted", cleansed_path, store_path)

    query = (
        landed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_cleansed_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleansed table built by streaming every landed production file."""
    work = new_work_dir(spark, "stream-ingest")
    cleansed = f"{work}/cleansed"
    run_ingest(
        spark,
        table_pattern(tables_dir, "delivery_file_log"),
        read_table(spark, tables_dir, "delivery_files"),
        cleansed,
        f"{work}/checkpoint",
    )
    return read_cleansed(spark, cleansed)


def streamed_summary_store_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary store kept current by streaming every landed production file."""
    work = new_work_dir(spark, "stream-summary")
    store = f"{work}/store"
    run_ingest(
        spark,
        table_pattern(tables_dir, "delivery_file_log"),
        read_table(spark, tables_dir, "delivery_files"),
        f"{work}/cleansed",
        f"{work}/checkpoint",
        store_path=store,
    )
    return read_store(spark, store)
