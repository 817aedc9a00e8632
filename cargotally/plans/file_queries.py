"""Jobs over the landing tables: landed CSV lines and the landing log.

Typed reads, silently repaired lines, header normalising, arrival order, resend
checks and partitions that late files reach.  Joins between lines and the log are
plain equi-joins; adaptive execution broadcasts the log when its measured size allows
and splits a file with very many lines when it skews the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotally.functions.codes import normalize_name_column
from cargotally.functions.dates import parse_yyyymmdd
from cargotally.operators.ordering import global_row_number
from cargotally.schema import RAW_COLUMNS
from cargotally.sources.csv_lines import line_text, parse_csv_lines, parse_csv_lines_with_text
from cargotally.tables import read_table

INT_FIELDS = ("transporte", "ruta", "cantidad")


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def logged_files(log: DataFrame) -> DataFrame:
    """One row per file of the landing log (identical repeated log rows collapse)."""
    return log.dropDuplicates(["file_id"])


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every landed file, typed under the fixed nine-column schema."""
    return parse_csv_lines(read_table(spark, tables_dir, "delivery_files"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines the typed read repairs silently, with the first problem found:
    ``short``/``long`` field count, ``bad_integer`` or ``bad_price`` (a non-empty cell
    read as NULL)."""
    parsed = parse_csv_lines_with_text(lines, keep=("file_id", "line_no"))

    def lost(c: str) -> F.Column:
        return F.col(f"{c}_text").isNotNull() & F.col(c).isNull()

    bad_int = lost(INT_FIELDS[0]) | lost(INT_FIELDS[1]) | lost(INT_FIELDS[2])
    problem = (
        F.when(F.col("fields") < len(RAW_COLUMNS), "short")
        .when(F.col("fields") > len(RAW_COLUMNS), "long")
        .when(bad_int, "bad_integer")
        .when(lost("precio"), "bad_price")
    )
    return (
        parsed.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("file_id", "line_no", F.col("fields").cast("int").alias("fields"), "problem")
    )


def malformed_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_lines(read_table(spark, tables_dir, "delivery_files"))


def header_names(lines: DataFrame) -> DataFrame:
    """Each file's header fields: position, name as written, normalised name, and whether
    another field of the same header normalises to the same name."""
    headers = lines.where(F.col("line_no") == 1).select("file_id", line_text("line").alias("_h")).dropDuplicates(["file_id"])
    fields = headers.select("file_id", F.posexplode(F.split("_h", ",", -1)).alias("_pos", "raw_name"))
    named = fields.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name_column("raw_name").alias("name"),
    )
    same = Window.partitionBy("file_id", "name")
    return named.withColumn("collision", F.count(F.lit(1)).over(same) > 1)


def header_names_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_names(read_table(spark, tables_dir, "delivery_files"))


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def landing_order(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Files in arrival order (landing time, then id), each linked to its original."""
    files = logged_files(log)
    ranked = global_row_number(files, ["landed_at", "file_id"], "arrival")
    with_lines = ranked.join(line_counts(lines), "file_id", "left")
    return with_lines.select(
        "file_id",
        F.col("arrival").cast("bigint").alias("arrival"),
        "env",
        "landed_at",
        F.coalesce("resend_of", "file_id").alias("original_file_id"),
        F.col("resend_of").isNotNull().alias("is_resend"),
        F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"),
    )


def landing_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_order(
        read_table(spark, tables_dir, "delivery_file_log"), read_table(spark, tables_dir, "delivery_files")
    )


def resend_check(log: DataFrame, lines: DataFrame) -> DataFrame:
    """For each resent file: its line count, its original's, and whether both hold the
    same (line number, text) pairs.

    The lines are read once: each line is tagged with every resend pair it belongs to,
    as the resent side or the original side (a small mapping joined to the lines); a
    (line number, text) pair present on one side only makes the contents differ.
    """
    pairs = logged_files(log).where(F.col("resend_of").isNotNull()).select(
        "file_id", F.col("resend_of").alias("original_file_id")
    )
    sides = pairs.select(
        F.col("file_id").alias("_member"), "file_id", "original_file_id", F.lit(True).alias("_resent")
    ).unionByName(
        pairs.select(
            F.col("original_file_id").alias("_member"), "file_id", "original_file_id", F.lit(False).alias("_resent")
        )
    )
    tagged = lines.select(F.col("file_id").alias("_member"), "line_no", "line").join(sides, "_member")
    per_pair_line = tagged.groupBy("file_id", "original_file_id", "line_no", "line").agg(
        F.count_if(F.col("_resent")).alias("_a"), F.count_if(~F.col("_resent")).alias("_b")
    )
    per_pair = per_pair_line.groupBy("file_id", "original_file_id").agg(
        F.sum("_a").alias("lines"),
        F.sum("_b").alias("original_lines"),
        F.count_if((F.col("_a") == 0) | (F.col("_b") == 0)).alias("_one_sided"),
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(per_pair, ["file_id", "original_file_id"], "left").select(
        "file_id",
        "original_file_id",
        F.coalesce(F.col("lines").cast("bigint"), zero).alias("lines"),
        F.coalesce(F.col("original_lines").cast("bigint"), zero).alias("original_lines"),
        (F.coalesce(F.col("_one_sided"), zero) == 0).alias("same_content"),
    )


def resend_check_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resend_check(
        read_table(spark, tables_dir, "delivery_file_log"), read_table(spark, tables_dir, "delivery_files")
    )


def resends_by_sender(log: DataFrame, lines: DataFrame, corrected_log: DataFrame, corrected_lines: DataFrame) -> DataFrame:
    """Per sender, how many files landed, were resent, and were resent with other lines than
    their original.

    Corrected files are resends too; their ids may equal those of ordinary files.  A file
    has changed if a (line number, text) pair is only in it or only in its original.
    """
    columns = ["file_id", "sender", "resend_of"]
    files = log.select(*columns, F.lit(False).alias("corrected")).union(corrected_log.select(*columns, F.lit(True))).distinct()
    texts = lines.select("file_id", "line_no", "line", F.lit(False).alias("corrected")).union(
        corrected_lines.select("file_id", "line_no", "line", F.lit(True))
    )
    resent = files.where("resend_of is not null").select(F.struct("file_id", "corrected").alias("resend"), "resend_of")
    sides = resent.select("resend", "resend.file_id", "resend.corrected", F.lit(True).alias("own")).union(
        resent.select("resend", "resend_of", F.lit(False), F.lit(False))
    )
    places = texts.join(sides, ["file_id", "corrected"]).groupBy("resend", "line_no", "line").agg(F.min("own").alias("least"), F.max("own").alias("most"))
    changed = places.where("least = most").select("resend.file_id", "resend.corrected", F.lit(True).alias("changed")).distinct()
    return files.join(changed, ["file_id", "corrected"], "left").groupBy("sender").agg(
        F.count("*").alias("files"), F.count("resend_of").alias("resent"), F.count("changed").alias("changed")
    )


def resends_by_sender_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("delivery_file_log", "delivery_files", "corrected_file_log", "corrected_files")
    return resends_by_sender(*(read_table(spark, tables_dir, name) for name in names))


def production_files(log: DataFrame) -> DataFrame:
    """Production files of the landing log, once each."""
    return logged_files(log.where(F.col("env") == "prod"))


def late_partitions(log: DataFrame, lines: DataFrame) -> DataFrame:
    """(date, country) partitions reached by lines of production files that landed on a
    later UTC day than the line's date: late lines, files and the latest landing."""
    files = production_files(log).select("file_id", "landed_at")
    typed = parse_csv_lines(lines.join(files.select("file_id"), "file_id", "left_semi"), keep=("file_id",))
    dated = typed.select("file_id", "pais", parse_yyyymmdd("fecha_proceso").alias("fecha_proceso"))
    late = (
        dated.where(F.col("fecha_proceso").isNotNull() & F.col("pais").isNotNull())
        .join(files, "file_id")
        .where(F.col("fecha_proceso") < utc_date(F.col("landed_at")))
    )
    return late.groupBy("fecha_proceso", "pais").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.countDistinct("file_id").alias("files"),
        F.max("landed_at").alias("last_landed_at"),
    )


def late_partitions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_partitions(
        read_table(spark, tables_dir, "delivery_file_log"), read_table(spark, tables_dir, "delivery_files")
    )


def rerun_ranges(late: DataFrame) -> DataFrame:
    """The fewest correction runs that cover all ``late_partitions``: per country, its late dates
    joined into unbroken ranges, with their partitions, late lines and latest landing.

    Dates without a gap keep one distance from their position in the country's list.  The list has
    one row for each date, however many lines were late.
    """
    position = F.row_number().over(Window.partitionBy("pais").orderBy("fecha_proceso"))
    ranges = late.withColumn("_range", F.date_sub("fecha_proceso", position)).groupBy("pais", "_range")
    return ranges.agg(
        F.min("fecha_proceso").alias("start_date"),
        F.max("fecha_proceso").alias("end_date"),
        F.count("*").alias("partitions"),
        F.sum("late_lines").alias("late_lines"),
        F.max("last_landed_at").alias("last_landed_at"),
    ).drop("_range")


def rerun_ranges_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rerun_ranges(late_partitions_table(spark, tables_dir))


def file_name_date(name: F.Column) -> F.Column:
    """The date written by the first run of eight digits in a file name (NULL if none
    or not a real date)."""
    return parse_yyyymmdd(F.regexp_extract(name, "[0-9]{8}", 0))
