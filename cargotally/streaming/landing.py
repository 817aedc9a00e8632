"""Monitoring file landings as a stream: files and lines landed per UTC hour.

The landing log is read with Structured Streaming.  Production rows are deduplicated
by file id (a file logged twice counts once), joined to the static per-file line
counts, and counted per one-hour window of landing time.  No watermark is set: the
count must include log rows however late they arrive, so windows stay open; the state
is one entry per hour plus one per file id.  The complete result is rewritten by each
micro-batch (an idempotent sink), and progress is saved in the checkpoint, so a
restart resumes without counting any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.plans.file_queries import file_name_date, line_counts, utc_date
from cargotally.schema import FILE_LOG_SCHEMA
from cargotally.sources.workspace import new_work_dir
from cargotally.tables import read_table, table_pattern


def hourly_landing_counts(log_stream: DataFrame, lines: DataFrame) -> DataFrame:
    """Streaming aggregate: per landing hour, production files, their lines, resends and
    files that landed on a UTC day after the date in their name."""
    prod = log_stream.where(F.col("env") == "prod").dropDuplicates(["file_id"])
    with_lines = prod.join(line_counts(lines), "file_id", "left")
    late = utc_date(F.col("landed_at")) > file_name_date(F.col("file_name"))
    zero = F.lit(0).cast("bigint")
    return (
        with_lines.groupBy(F.window("landed_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("lines"), zero).alias("lines"),
            F.count_if(F.col("resend_of").isNotNull()).cast("bigint").alias("resends"),
            F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_files"),
        )
        .select(F.col("window.start").alias("window_start"), "files", "lines", "resends", "late_files")
    )


def run_landing_monitor(
    spark: SparkSession,
    log_path: str,
    lines: DataFrame,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Process every landing-log file available now, then stop; rerunning with the same
    checkpoint continues where the last run stopped."""
    reader = spark.readStream.schema(FILE_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_landing_counts(reader.parquet(log_path), lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_landing_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly landing counts from streaming the whole landing log once."""
    work = new_work_dir(spark, "landing-monitor")
    out = f"{work}/hourly"
    run_landing_monitor(
        spark,
        table_pattern(tables_dir, "delivery_file_log"),
        read_table(spark, tables_dir, "delivery_files"),
        out,
        f"{work}/checkpoint",
    )
    return spark.read.parquet(out)
