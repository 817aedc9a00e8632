"""The batch job: cleanse, summarize, validate, then replace stored partitions.

A run computes its summary rows once (persisted), validates all three invariants in one
action and, only if they hold, writes once: every (date, country) partition present in
the new rows is replaced whole and every other stored partition keeps its files.  An
empty result writes nothing.  Rerunning the same input leaves the same store, and a run
that stopped part-way is finished by running it again, because each partition it
touches is replaced whole.  The raw input is read once: the gate's action fills the
persisted rows and the write reads them back.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotally.operators.quality import enforce_quality_gate
from cargotally.plans.rules import DeliveryRules, months_of
from cargotally.plans.summary import DEFAULT_RULES, delivery_summary_with_key
from cargotally.schema import PARTITION_KEYS, STORE_COLUMNS
from cargotally.sources.store import distinct_partitions, retire_partitions, write_partitions, write_plain_layout


def publish(
    new_rows: DataFrame,
    store_path: str,
    layout: str = "partitioned",
    keys: Sequence[str] = PARTITION_KEYS,
    formerly: DataFrame | None = None,
) -> dict[str, int]:
    """Validate ``new_rows`` (store columns) and replace their partitions in the store.

    ``formerly`` lists partitions that earlier input had rows for: those that the new rows
    leave empty are taken out of the (``key=value``) store.  Raises :class:`~cargotally.operators.quality.QualityGateError` before any write when
    an invariant fails.  Returns the violation counts (all zero) and ``rows``.
    """
    rows = new_rows.select(*STORE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = enforce_quality_gate(rows)
        if layout == "plain":
            write_plain_layout(rows, store_path, keys, counts["rows"])
        elif layout == "partitioned":
            write_partitions(rows, store_path, keys, counts["rows"])
            if formerly is not None:
                emptied = formerly.join(distinct_partitions(rows, keys), list(keys), "left_anti")
                retire_partitions(rows.sparkSession, store_path, emptied, keys)
        else:
            raise ValueError(f"unknown layout {layout!r}")
        return counts
    finally:
        rows.unpersist()


def run_delivery_job(
    raw: DataFrame,
    store_path: str,
    rules: DeliveryRules = DEFAULT_RULES,
    layout: str = "partitioned",
    keys: Sequence[str] = PARTITION_KEYS,
) -> dict[str, int]:
    """One run of the job over raw delivery lines (nine-column schema)."""
    return publish(delivery_summary_with_key(raw, rules), store_path, layout, keys)


def run_monthly_backfill(
    raw: DataFrame,
    store_path: str,
    months: Sequence[tuple[_dt.date, _dt.date]] | None = None,
    rules: DeliveryRules = DEFAULT_RULES,
) -> list[dict[str, int]]:
    """Run the job once per month, in order, each run validated before its own write.

    When the dedup key holds the date (the default), a month's run produces exactly the
    year's rows of that month, so the rows are computed once for the whole span and
    each monthly run slices them; otherwise each month is computed from the raw lines.
    """
    months = list(months) if months is not None else list(months_of(2025))
    share = (not rules.drop_duplicates) or (not rules.dedup_keys) or ("fecha_proceso" in rules.dedup_keys)
    results = []
    if share:
        span = rules.with_range(min(m[0] for m in months), max(m[1] for m in months))
        year = delivery_summary_with_key(raw, span).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for start, end in months:
                month_rows = year.where(F.col("fecha_proceso").between(F.lit(start), F.lit(end)))
                results.append(publish(month_rows, store_path))
        finally:
            year.unpersist()
    else:
        for start, end in months:
            results.append(run_delivery_job(raw, store_path, rules.with_range(start, end)))
    return results
