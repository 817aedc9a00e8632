"""What the corpus jobs share: reading tables, storing intermediate results, row identity."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargotally.sources.workspace import new_work_dir

#: A word is a run of anything but ASCII white space.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` (``documents``, ``embeddings``, ``labels``) under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then reuse the rows instead of computing them again, also after an
    executor is lost, and see the same values each time.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """``stored``, in buckets of the column ``key``: later grouping or joining by it moves only the
    other side."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    table = f"{label}_{uuid.uuid4().hex}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("compression", "zstd").option("path", path).saveAsTable(table)
    found = spark.table(table)
    # Only the catalog knows the buckets.  The rows stay readable without the entry.
    spark.sql(f"DROP TABLE {table}")
    return found


def _hashable(kind: T.DataType) -> bool:
    if isinstance(kind, T.ArrayType):
        return _hashable(kind.elementType)
    if isinstance(kind, T.StructType):
        return all(_hashable(f.dataType) for f in kind.fields)
    return not isinstance(kind, (T.MapType, T.VariantType))


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of a row's values (maps left out), to tell rows with one id apart."""
    return F.xxhash64(*(df[f"`{f.name}`"] for f in df.schema.fields if _hashable(f.dataType)))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def characters_in(text: Column, pattern: str) -> Column:
    """How many characters of a text lie in matches of a Java pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def size_in_words(text: Column) -> Column:
    """Number of words of a text (NULL: 0)."""
    words_as_letters = F.regexp_replace(F.coalesce(text, F.lit("")), WORD_PATTERN, "x")
    return F.length(F.regexp_replace(words_as_letters, SPACE_CLASS + "+", "")).cast("long")
