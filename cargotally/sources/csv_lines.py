"""Typed reads of landed delivery CSV files.

Files land either as files on storage (``read_delivery_csv``) or as a table of text
lines, one row per line with its file id and line number (``parse_csv_lines``).  Both
bind the nine fields by position under the fixed schema, skip each file's header line,
and keep a row whose cells do not parse, with NULL in those cells:

* missing fields are NULL, extra fields are ignored, an empty field is NULL;
* integers accept an optional sign and digits only (``10.0`` and `` 7`` give NULL);
* a price may hold grouping commas (``"12,50"`` reads 1250.00) and is rounded half-up
  to two places; an unreadable or too large price is NULL.

Parsing is Spark's own CSV parser (``from_csv`` / the CSV source), so it runs in the
JVM, row by row inside each task, with no Python in the loop.  Parsed rows come out of
``inline``: conditions on their fields then test the fields, where Spark would otherwise
parse the line again for each condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.schema import RAW_COLUMNS, RAW_DDL, RAW_SCHEMA

CSV_OPTIONS = {"mode": "PERMISSIVE"}
TEXT_DDL = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def read_delivery_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headered delivery CSV files under the fixed schema, bound by position."""
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


def line_text(line: Column | str = "line") -> Column:
    """The line without one final carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r\\z", "")


def data_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Data lines of every file: the header (line 1) and empty lines dropped, ``_text``
    holding the line without a final carriage return."""
    return (
        lines.where(F.col(line_no) != 1)
        .withColumn("_text", line_text(line))
        .where(F.col("_text") != "")
    )


def parse_csv_lines(
    lines: DataFrame,
    keep: Sequence[str] = (),
    line_no: str = "line_no",
    line: str = "line",
) -> DataFrame:
    """Typed delivery rows from a table of CSV lines; ``keep`` columns are carried along."""
    body = data_lines(lines, line_no, line)
    return body.select(*keep, F.inline(F.array(F.from_csv(F.col("_text"), RAW_DDL, CSV_OPTIONS))))


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_csv_lines_with_text(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`parse_csv_lines`, plus each field's raw text (``<name>_text``) and the
    line's field count (``fields``), for finding cells the typed read turned to NULL."""
    body = data_lines(lines)
    typed = F.from_csv(F.col("_text"), RAW_DDL, CSV_OPTIONS).alias("_row")
    text = F.from_csv(F.col("_text"), TEXT_DDL, CSV_OPTIONS).alias("_raw")
    parsed = F.inline(F.array(F.struct(typed, text, field_count(F.col("_text")).alias("fields"))))
    return body.select(*keep, parsed).select(
        *keep,
        "fields",
        *[F.col(f"_row.{c}").alias(c) for c in RAW_COLUMNS],
        *[F.col(f"_raw.{c}").alias(f"{c}_text") for c in RAW_COLUMNS],
    )
