"""Corrected files: the newest version of each landed file replaces the older ones.

Senders resend files, unchanged or corrected.  All files with one original are versions
of it, and only the last landed counts.  The summary is computed from the lines of the
current versions alone and replaces the stored partitions.  Partitions that only lines of
superseded versions had filled leave the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotally.plans.file_queries import production_files
from cargotally.plans.job import publish
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.store_queries import seed_store
from cargotally.plans.summary import DEFAULT_RULES, delivery_summary_with_key
from cargotally.sources.csv_lines import parse_csv_lines
from cargotally.sources.store import distinct_partitions, read_store
from cargotally.tables import read_table


def file_versions(log: DataFrame, corrected_log: DataFrame) -> DataFrame:
    """``file_id, corrected, current`` of every production file: whether it comes from the log of
    corrections, whose ids are its own, and whether it is the current version of its original.

    The last landed version is current; of several, a corrected one, then the highest id.
    """
    files = production_files(log).withColumn("corrected", F.lit(False)).unionByName(production_files(corrected_log).withColumn("corrected", F.lit(True)))
    # A corrected file that names no original is one of its own.
    original = F.struct(F.coalesce("resend_of", "file_id").alias("id"), (F.col("corrected") & F.isnull("resend_of")).alias("corrected"))
    ranked = files.select("file_id", "corrected", original.alias("original"), F.struct("landed_at", "corrected", "file_id").alias("version"))
    newest = ranked.groupBy("original").agg(F.max("version").alias("newest"))
    return ranked.join(newest, "original").select("file_id", "corrected", (F.col("version") == F.col("newest")).alias("current"))


def partitions_from_superseded_files(versions: DataFrame, lines: DataFrame, rules: DeliveryRules = DEFAULT_RULES) -> DataFrame:
    """The stored partitions that could lose all rows: those of a summary of the superseded files.

    A partition that a current file's line fills keeps it, as long as only lines of the same
    partition and type can displace each other.  Under other duplicate keys all files count.
    """
    own = not rules.drop_duplicates or not rules.dedup_keys or {"fecha_proceso", "pais", "tipo_entrega"} <= set(rules.dedup_keys)
    files = versions.where(~F.col("corrected") & (~F.col("current") | F.lit(not own)))
    found = lines.join(files.select("file_id"), "file_id", "left_semi")
    return distinct_partitions(delivery_summary_with_key(parse_csv_lines(found), rules))


def apply_corrections(
    log: DataFrame,
    lines: DataFrame,
    corrected_log: DataFrame,
    corrected_lines: DataFrame,
    store_path: str,
    rules: DeliveryRules = DEFAULT_RULES,
) -> dict[str, int]:
    """Bring the store at ``store_path`` to what the current versions of all files say.

    The three invariants are checked before any write.  Running it again changes nothing, also
    after a run that stopped part-way.  Returns the counts of the quality gate.
    """
    versions = file_versions(log, corrected_log)
    current = versions.where("current")
    landed = lines.join(current.where("not corrected").select("file_id"), "file_id", "left_semi")
    corrected = corrected_lines.join(current.where("corrected").select("file_id"), "file_id", "left_semi")
    new_rows = delivery_summary_with_key(parse_csv_lines(landed.unionByName(corrected)), rules)
    return publish(new_rows, store_path, formerly=partitions_from_superseded_files(versions, lines, rules))


def corrected_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary after all corrected files are applied."""
    store = seed_store(spark, tables_dir, "corrected-store")
    names = ("delivery_file_log", "delivery_files", "corrected_file_log", "corrected_files")
    apply_corrections(*(read_table(spark, tables_dir, name) for name in names), store)
    return read_store(spark, store)
