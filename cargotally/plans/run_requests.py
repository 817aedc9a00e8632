"""Requested runs of the job, taken from a table of run parameters.

Validation resolves defaults and rejects malformed requests before any delivery line is
read.  The summaries of all accepted runs are then computed together: dedup happens
before the range and country filters, so every run with the same dedup configuration
shares one set of survivors.  Each configuration (usually one or two) is deduplicated
once and summed per summary group for each choice of delivery types; the sums become the
rows of every run in reach without another shuffle.

Applying the requests in order to a store is expressed set-wise: each stored
partition ends with the rows of the last passing run that produced it, or keeps its old
rows; this is what applying them one after another gives, in one write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotally.functions.codes import BONUS_TYPES, ROUTINE_TYPES
from cargotally.functions.dates import parse_bound_column
from cargotally.operators.quality import summary_rules
from cargotally.operators.transform import add_partition_key
from cargotally.plans.rules import (
    DEFAULT_CS_FACTOR,
    DEFAULT_DEDUP_KEYS,
    DEFAULT_END,
    DEFAULT_START,
    KNOWN_ENVIRONMENTS,
)
from cargotally.plans.rules import DeliveryRules
from cargotally.plans.summary import deduplicate, lines_that_can_count, valid_lines
from cargotally.schema import PARTITION_KEYS, RAW_COLUMNS, STORE_COLUMNS
from cargotally.sources.store import read_store, write_partitions, write_partitions_whole
from cargotally.sources.workspace import new_work_dir
from cargotally.tables import read_table

# What tells apart the summary rows of one run, by the names of the raw lines.
SUMMARY_GROUP = ("pais", "fecha_proceso", "transporte", "ruta", "material", "precio")


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def validate_run_params(params: DataFrame) -> DataFrame:
    """One row per request: accepted or the first failing check, and resolved range and
    country (NULL for rejected requests).  Checks in order: ``unknown_env``,
    ``bad_start_date``, ``bad_end_date``, ``bad_dedup_key``."""
    start = parse_bound_column("start_date")
    end = parse_bound_column("end_date")
    known = _str_array(RAW_COLUMNS)
    keys_ok = F.coalesce(
        F.forall(F.col("dedup_keys"), lambda k: F.coalesce(F.array_contains(known, k), F.lit(False))),
        F.lit(True),
    )
    reason = (
        F.when(~F.coalesce(F.col("env").isin(list(KNOWN_ENVIRONMENTS)), F.lit(False)), "unknown_env")
        .when(F.col("start_date").isNotNull() & start.isNull(), "bad_start_date")
        .when(F.col("end_date").isNotNull() & end.isNull(), "bad_end_date")
        .when(~keys_ok, "bad_dedup_key")
    )
    accepted = reason.isNull()
    country = F.when(F.col("country").isNotNull() & (F.col("country") != ""), F.col("country"))
    return params.select(
        "run_id",
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, F.coalesce(start, F.lit(DEFAULT_START))).alias("start_date"),
        F.when(accepted, F.coalesce(end, F.lit(DEFAULT_END))).alias("end_date"),
        F.when(accepted, country).alias("country"),
    )


def resolved_runs(params: DataFrame) -> DataFrame:
    """Accepted requests with every parameter resolved, ready to drive the summaries."""
    checked = validate_run_params(params).where("accepted").drop("accepted", "reason")
    p = params.select(
        "run_id", "cs_to_st_factor", "routine_types", "bonus_types", "dedup_keys", "drop_duplicates", "requested_at"
    )
    runs = checked.join(p, "run_id")
    mode = (
        F.when(~F.coalesce(F.col("drop_duplicates"), F.lit(True)), "none")
        .when(F.size(F.coalesce(F.col("dedup_keys"), _str_array(DEFAULT_DEDUP_KEYS))) == 0, "rows")
        .otherwise("keys")
    )
    keys = F.coalesce(F.col("dedup_keys"), _str_array(DEFAULT_DEDUP_KEYS))
    cols = {
        "factor": F.coalesce(F.col("cs_to_st_factor"), F.lit(DEFAULT_CS_FACTOR)).cast("bigint"),
        "routine": F.coalesce(F.col("routine_types"), _str_array(ROUTINE_TYPES)),
        "bonus": F.coalesce(F.col("bonus_types"), _str_array(BONUS_TYPES)),
        "mode": mode,
    }
    cols["keys"] = F.when(mode == "keys", keys).otherwise(_str_array([]))
    runs = runs.withColumns(cols)
    return runs.select(
        "run_id", "requested_at", "start_date", "end_date", "country", "factor", "routine", "bonus", "mode", "keys"
    )


def _survivors(raw: DataFrame, mode: str, keys: tuple[str, ...], first: _dt.date, last: _dt.date) -> DataFrame:
    """Valid lines dated ``first`` to ``last`` after one dedup configuration: by key, whole rows, or none."""
    rules = DeliveryRules(first, last, drop_duplicates=mode != "none", dedup_keys=keys if mode == "keys" else ())
    lines = valid_lines(lines_that_can_count(raw.select(*RAW_COLUMNS), rules))
    return deduplicate(lines, rules).where(F.col("fecha_proceso").between(first, last))


def _with_policy(runs: DataFrame) -> DataFrame:
    """``runs`` that cover any date, each with its ``policy``: the smallest id among the runs with the
    same dedup configuration and the same type lists.  They differ only in reach and case factor."""
    alike = Window.partitionBy("mode", "keys", "routine", "bonus")
    return runs.where(F.col("start_date") <= F.col("end_date")).withColumn("policy", F.min("run_id").over(alike))


def quantities_by_policy(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ``policy`` and summary group, the routine, bonus and whole quantity in cases (``_cs``) and in
    single units (``_st``).

    The distinct dedup configurations are read first (at most one for each choice of columns,
    whatever the number of requests).  Each is deduplicated once, over the dates that its runs
    span, and its survivors are summed for every policy that counts their type.
    """
    runs = _with_policy(runs)
    span = (F.min("start_date").alias("first"), F.max("end_date").alias("last"))
    configs = sorted((r["mode"], tuple(r["keys"]), r["first"], r["last"]) for r in runs.groupBy("mode", "keys").agg(*span).collect())
    counted = (
        runs.groupBy("mode", "keys", "policy", "routine", "bonus")
        .agg(*span)
        .withColumn("tipo_entrega", F.explode(F.array_union("routine", "bonus")))
        .withColumn("_routine", F.array_contains("routine", F.col("tipo_entrega")))
        .withColumn("_bonus", F.array_contains("bonus", F.col("tipo_entrega")))
        .drop("routine", "bonus")
    )
    tagged = None
    # Without a run that covers a date, the range is empty.
    for mode, keys, first, last in configs or [("none", (), DEFAULT_END, DEFAULT_START)]:
        types = counted.where((F.col("mode") == mode) & (F.col("keys") == _str_array(keys))).drop("mode", "keys")
        piece = (
            _survivors(raw, mode, keys, first, last)
            .select(*SUMMARY_GROUP, "tipo_entrega", "unidad", "cantidad")
            .join(F.broadcast(types), "tipo_entrega")
            .where(F.col("fecha_proceso").between(F.col("first"), F.col("last")))
        )
        tagged = piece if tagged is None else tagged.unionByName(piece)
    sums = [
        F.sum(F.when(counts & (F.col("unidad") == unit), F.col("cantidad")).otherwise(0)).alias(f"{name}_{unit.lower()}")
        for name, counts in (("routine", F.col("_routine")), ("bonus", F.col("_bonus")), ("total", F.lit(True)))
        for unit in ("CS", "ST")
    ]
    return tagged.groupBy("policy", *SUMMARY_GROUP).agg(*sums)


def summaries_by_run(raw: DataFrame, params: DataFrame) -> DataFrame:
    """The summary rows of every accepted request, tagged with ``run_id``.

    Dedup comes before the range and country filters, so runs sharing a dedup configuration
    share its survivors, and those that also share their type lists share all sums.
    """
    runs = resolved_runs(params)
    return summaries_from_quantities(quantities_by_policy(raw, runs), runs)


def summaries_from_quantities(quantities: DataFrame, runs: DataFrame) -> DataFrame:
    """The summary rows of ``runs`` from :func:`quantities_by_policy`.

    Each group is already summed, so it becomes one row for each run that it is in reach of,
    where it lies.  Runs are found by policy and month, then by the exact range.
    """
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("interval 1 month"))
    by_month = _with_policy(runs).select(
        "run_id", "policy", "start_date", "end_date", "country", "factor", F.explode(months).alias("_month")
    )
    reach = F.col("fecha_proceso").between(F.col("start_date"), F.col("end_date")) & (
        F.col("country").isNull() | (F.col("pais") == F.col("country"))
    )
    tagged = quantities.withColumn("_month", F.trunc("fecha_proceso", "month"))
    totals = tagged.join(F.broadcast(by_month), ["policy", "_month"]).where(reach).select(
        "run_id",
        *SUMMARY_GROUP,
        *[
            (F.col(f"{name}_cs") * F.col("factor") + F.col(f"{name}_st")).alias(column)
            for name, column in (("routine", "unidades_rutina"), ("bonus", "unidades_bonificacion"), ("total", "total_unidades"))
        ],
    )
    return totals.select(
        "run_id",
        "pais",
        "fecha_proceso",
        F.col("transporte").alias("transporte_id"),
        F.col("ruta").alias("ruta_id"),
        F.col("material").alias("material_id"),
        F.col("precio").alias("precio_unitario"),
        F.lit("ST").alias("unidad_base"),
        "unidades_rutina",
        "unidades_bonificacion",
        "total_unidades",
        F.year("fecha_proceso").alias("anio_proceso"),
        F.month("fecha_proceso").alias("mes_proceso"),
        (F.col("unidades_bonificacion") > 0).alias("es_bonificada"),
    )


def quality_by_run(summaries: DataFrame, params: DataFrame) -> DataFrame:
    """Per accepted request: rows and the three invariant violation counts, and whether
    all passed.  A request with no rows passes with zeros."""
    rules = summary_rules()
    counts = summaries.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(r.violation).cast("bigint").alias(r.name) for r in rules]
    )
    accepted = validate_run_params(params).where("accepted").select("run_id")
    zero = F.lit(0).cast("bigint")
    out = accepted.join(counts, "run_id", "left").select(
        "run_id",
        F.coalesce("rows", zero).alias("rows"),
        *[F.coalesce(r.name, zero).alias(r.name) for r in rules],
    )
    passed = F.lit(True)
    for r in rules:
        passed = passed & (F.col(r.name) == 0)
    return out.withColumn("passed", passed)


def apply_runs_in_order(
    raw: DataFrame, params: DataFrame, store_path: str, log_path: str
) -> DataFrame:
    """Apply every request to the store as a scheduler would, in request order (ties by
    run id): rejected requests and those failing a check do nothing; a passing request
    replaces each partition present in its rows.  Writes the final partitions once and a
    run log (``run_id``, ``status``, ``rows``) at ``log_path``; returns the log.  Counts per run
    and partition are kept at ``<log_path>-partitions``.
    """
    runs = resolved_runs(params)
    # Kept once for all runs; the rows of each run follow from it and are never stored together.
    quantities = quantities_by_policy(raw, runs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spark, rules = raw.sparkSession, summary_rules()
        summaries = add_partition_key(summaries_from_quantities(quantities, runs))
        # One row for each run and partition, kept beside the log.
        parts_path = f"{log_path}-partitions"
        summaries.groupBy("run_id", *PARTITION_KEYS).agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(r.violation).cast("bigint").alias(r.name) for r in rules]
        ).write.mode("errorifexists").parquet(parts_path)
        parts = spark.read.parquet(parts_path)
        quality = parts.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in ("rows", *(r.name for r in rules))])
        validation = validate_run_params(params)
        passed = F.lit(True)
        for r in rules:
            passed = passed & (F.coalesce(r.name, F.lit(0)) == 0)
        log = validation.join(quality, "run_id", "left").select(
            "run_id",
            F.when(~F.col("accepted"), "rejected")
            .when(~passed, "failed_check")
            .when(F.col("rows").isNull(), "no_rows")
            .otherwise("applied")
            .alias("status"),
            F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
            "reason",
        )
        log.write.mode("errorifexists").parquet(log_path)
        applied = spark.read.parquet(log_path).where(F.col("status") == "applied").select("run_id")
        order = params.select("run_id", F.struct("requested_at", "run_id").alias("_order"))
        touched = parts.join(applied, "run_id", "left_semi").join(order, "run_id")
        winners = touched.groupBy(*PARTITION_KEYS).agg(F.max_by(F.struct("run_id", "rows"), "_order").alias("_last"))
        winners = winners.select(*PARTITION_KEYS, "_last.run_id", "_last.rows")
        rows = winners.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        last = F.broadcast(winners.drop("rows"))
        final_rows = summaries.join(last, ["run_id", *PARTITION_KEYS], "left_semi").select(*STORE_COLUMNS)
        write_partitions(final_rows, store_path, rows=rows)
        return spark.read.parquet(log_path)
    finally:
        quantities.unpersist()


def run_params_validation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run: accepted or rejected with a reason, resolved range and country."""
    return validate_run_params(read_table(spark, tables_dir, "run_params"))


def summaries_by_run_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows of every accepted run request, tagged with its run id."""
    return summaries_by_run(read_table(spark, tables_dir, "deliveries"), read_table(spark, tables_dir, "run_params"))


def quality_by_run_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invariant violation counts of every accepted run request, without raising."""
    params = read_table(spark, tables_dir, "run_params")
    sums = summaries_by_run(read_table(spark, tables_dir, "deliveries"), params)
    return quality_by_run(sums, params).select(
        "run_id", "rows", "total_positive", "parts_non_negative", "total_covers_parts", "passed"
    )


def run_sequence_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary after every requested run is applied in request order."""
    work = new_work_dir(spark, "run-sequence")
    store = f"{work}/store"
    write_partitions_whole(read_table(spark, tables_dir, "summary_store"), store)
    apply_runs_in_order(
        read_table(spark, tables_dir, "deliveries"), read_table(spark, tables_dir, "run_params"), store, f"{work}/runs"
    )
    return read_store(spark, store)
