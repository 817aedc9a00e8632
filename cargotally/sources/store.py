"""The stored summary table: partition-replacing writes and schema-true reads.

Two layouts are supported:

* ``key=value`` folders (``fecha_folder=20250101/pais=GT``), Spark's own layout, written
  with dynamic partition overwrite set on the write itself, so only partitions present
  in the new rows are replaced and the caller's session settings are left alone;
* a plain layout (``20250101/GT``), written once by Spark into a staging folder inside
  the table's own and then moved into place one folder per partition.  The data
  files keep every column, so the plain layout reads back without partition inference.

Before writing, rows are dealt to tasks by their partition, so each partition is written
by one task to one file.  A partition with more than ``ROWS_PER_FILE`` rows is dealt over
as many tasks as it has such shares.  The cost of opening the files is thus spread over
all cores, and no task writes more than a few shares, whatever the size of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.schema import PARTITION_KEYS, STORE_COLUMNS, STORE_SCHEMA

# Rows that one task writes to one file of a partition.
ROWS_PER_FILE = 2_000_000
# Partition folders moved at a time.
MOVES_AT_ONCE = 16

# Marks a key value that cannot name a folder as it is.
MARK = "~"


def as_folder(value: Column) -> Column:
    """A text key as a folder name: blank text, NULL and a first ``_``, ``.`` or mark, which
    Spark would take for NULL or skip, stand behind the mark."""
    marked = F.when(value.isNull(), f"{MARK}null").when(value.rlike(r"^$|^[_.~]"), F.concat(F.lit(MARK), value))
    return marked.otherwise(value)


def with_marked_keys(df: DataFrame) -> DataFrame:
    """The text partition keys of ``df`` as folder names; ``read_store`` takes the marks off.
    NULL stays NULL, which Spark's own layout keeps."""
    texts = [k for k in PARTITION_KEYS if k in df.columns and df.schema[k].dataType.simpleString() == "string"]
    return df.withColumns({k: F.when(F.col(k).isNotNull(), as_folder(F.col(k))) for k in texts})


def _without_marks(df: DataFrame) -> DataFrame:
    texts = [k for k in PARTITION_KEYS if k in df.columns and df.schema[k].dataType.simpleString() == "string"]
    return df.withColumns({k: F.regexp_replace(k, f"^{MARK}", "") for k in texts})


def arrange_for_write(df: DataFrame, keys: Sequence[str], rows: int | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Deal rows to tasks by partition before a partitioned write (see module notes).

    ``df`` is read twice, or three times if its number of ``rows`` is not given: persist it
    if it is costly.
    """
    rows = df.count() if rows is None else rows
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_file))
    files = F.ceil(F.count("*") / rows_per_file).cast("int")
    # At most one row for each ``rows_per_file`` rows of the table.
    large = df.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(files.alias("_files")).where("_files > 1")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    share = F.when(F.col("_files") > 1, F.pmod(F.xxhash64(*df.columns), F.col("_files"))).otherwise(0)
    return df.join(F.broadcast(large), same, "left").repartition(tasks, *keys, share).select(*df.columns)


def distinct_partitions(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """The partitions a write of ``df`` replaces: its distinct key tuples, as a DataFrame."""
    return df.select(*keys).distinct()


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def write_partitions(
    df: DataFrame, path: str, keys: Sequence[str] = PARTITION_KEYS, rows: int | None = None
) -> None:
    """Replace the partitions of ``path`` present in ``df``; all others keep their files.

    Writing the same rows again changes nothing; writing no rows changes nothing.
    Partition values are escaped in folder names by Spark.  ``rows``, when known, is the
    number of rows in ``df``.
    """
    (
        arrange_for_write(with_marked_keys(df), keys, rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_partitions_whole(
    df: DataFrame, path: str, keys: Sequence[str] = PARTITION_KEYS, rows: int | None = None
) -> None:
    """Create a new partitioned table at ``path`` holding exactly ``df``."""
    arrange_for_write(with_marked_keys(df), keys, rows).write.mode("errorifexists").partitionBy(*keys).parquet(path)


def read_store(
    spark: SparkSession,
    path: str,
    schema=STORE_SCHEMA,
    columns: Sequence[str] = STORE_COLUMNS,
) -> DataFrame:
    """Read a ``key=value`` partitioned table with its declared schema and column order.

    Key columns keep their declared types (``fecha_folder`` stays text with leading
    zeros) and their stored position.  A missing or empty folder gives no rows.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return _without_marks(spark.read.schema(schema).option("basePath", path).parquet(path)).select(*columns)


def read_plain_layout(
    spark: SparkSession, path: str, schema=STORE_SCHEMA, columns: Sequence[str] = STORE_COLUMNS
) -> DataFrame:
    """Read every data file under a plain-layout folder with an explicit schema."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
        .select(*columns)
    )


def plain_layout_folders(spark: SparkSession, path: str) -> DataFrame:
    """One row per leaf folder of a two-level plain layout: ``folder`` and its ``rows``."""
    # The data files keep the keys, so odd values are listed as they are.
    folder = F.concat_ws("/", *PARTITION_KEYS)
    return read_plain_layout(spark, path).groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("rows"))


def _moved(spark: SparkSession, source, target: str, aside: str | None = None) -> None:
    """Move a folder within a file system; what lies at ``target`` first goes to ``aside``."""
    fs, target, jvm = _jvm_fs(spark, target)
    if aside is not None and fs.exists(target):
        _moved(spark, target, aside)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def write_plain_layout(
    df: DataFrame, path: str, keys: Sequence[str] = PARTITION_KEYS, rows: int | None = None
) -> list[str]:
    """Replace the ``value1/value2`` folders of ``path`` present in ``df``.

    One Spark write lays the rows out by copies of the keys in a fresh staging folder
    under ``path``, so that moving a partition into place is a rename.  A folder that it
    replaces is not deleted but kept under ``path/_replaced-<run>``, which readers skip.
    A rerun after a stop replaces whole folders again, so partial folders never survive.
    Returns the relative folders written.
    """
    spark = df.sparkSession
    path, run = path.rstrip("/"), uuid.uuid4().hex
    staging = f"{path}/_staging-{run}"
    copies = [f"_key{i}" for i in range(len(keys))]
    staged = df.withColumns({c: as_folder(F.col(k).cast("string")) for c, k in zip(copies, keys)})
    arrange_for_write(staged, copies, rows).write.partitionBy(*copies).parquet(staging)
    fs, root, _ = _jvm_fs(spark, staging)

    def leaves(folder, depth):
        if depth == len(copies):
            yield folder, []
            return
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            prefix = f"{copies[depth]}="
            if status.isDirectory() and name.startswith(prefix):
                for leaf, parts in leaves(status.getPath(), depth + 1):
                    yield leaf, [name[len(prefix):]] + parts

    def place(found) -> str:
        leaf, folder = found[0], "/".join(found[1])
        _moved(spark, leaf, f"{path}/{folder}", f"{path}/_replaced-{run}/{folder}")
        return folder

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        written = list(pool.map(place, leaves(root, 0)))
    fs.delete(root, True)  # the staging folder of this run, now without partitions
    return written


def retire_partitions(spark: SparkSession, path: str, gone: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> int:
    """Take the partitions in ``gone`` (the columns ``keys``) out of the ``key=value`` table at
    ``path``; those it does not have are passed over.  Returns how many there were.

    Their folders are not deleted but kept under ``path/_retired-<run>``, which readers skip.
    """
    if not path_exists(spark, path):
        return 0
    path, run = path.rstrip("/"), uuid.uuid4().hex
    stored = spark.read.schema(STORE_SCHEMA).option("basePath", path).parquet(path)
    files = _without_marks(stored.select(*keys, F.col("_metadata.file_path").alias("_file")))
    folders = files.join(gone, list(keys), "left_semi").select(F.regexp_replace("_file", "/[^/]*$", "").alias("folder")).distinct()

    def retire(row) -> None:
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["folder"]))
        inside = "/".join(folder.toString().rstrip("/").split("/")[-len(keys):])
        _moved(spark, folder, f"{path}/_retired-{run}/{inside}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        return len(list(pool.map(retire, folders.collect())))
