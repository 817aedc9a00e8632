"""Invariant checks on summary rows, written as *violation* predicates.

A rule is violated by rows where its predicate is true; a predicate that is NULL never
counts.  All counts come from one aggregate (one pass), and the gate raises on the first
failing rule in declaration order, before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named invariant: ``violation`` is true on rows that break it."""

    name: str
    violation: Column


def check_positive(total: str = "total_unidades") -> Rule:
    """Total units must be above zero."""
    return Rule("total_positive", F.col(total) <= 0)


def check_non_negative(parts: Sequence[str] = ("unidades_rutina", "unidades_bonificacion")) -> Rule:
    """No part may be negative; a row failing several parts counts once."""
    cond = None
    for p in parts:
        cond = (F.col(p) < 0) if cond is None else (cond | (F.col(p) < 0))
    return Rule("parts_non_negative", cond)


def check_total_covers_parts(
    total: str = "total_unidades",
    parts: Sequence[str] = ("unidades_rutina", "unidades_bonificacion"),
) -> Rule:
    """The total must be at least the sum of the parts (a larger total passes)."""
    added = None
    for p in parts:
        added = F.col(p) if added is None else added + F.col(p)
    return Rule("total_covers_parts", F.col(total) < added)


def summary_rules() -> list[Rule]:
    """The three invariants of the delivery summary, in gate order."""
    return [check_positive(), check_non_negative(), check_total_covers_parts()]


def violation_counts(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row with one ``bigint`` column per rule: the number of violating rows."""
    rules = list(rules) if rules is not None else summary_rules()
    return df.agg(*[F.count_if(r.violation).cast("bigint").alias(r.name) for r in rules])


def violation_report(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The counts as rows ``(rule_order, rule, violations)``, lazily."""
    rules = list(rules) if rules is not None else summary_rules()
    counts = violation_counts(df, rules)
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("rule_order"), F.lit(r.name).alias("rule"), F.col(r.name).alias("violations"))
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(entries))


def first_failure(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The first rule with violations and its count; no row when every rule passes."""
    report = violation_report(df, rules).where(F.col("violations") > 0)
    first = report.agg(F.min_by(F.struct("rule", "violations"), "rule_order").alias("f"))
    return first.where(F.col("f").isNotNull()).select("f.rule", "f.violations")


class QualityGateError(RuntimeError):
    """Raised when summary rows break an invariant; nothing has been written."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"quality gate failed: rule {rule!r} violated by {violations} rows")
        self.rule = rule
        self.violations = violations


def enforce_quality_gate(df: DataFrame, rules: Sequence[Rule] | None = None) -> dict[str, int]:
    """Run every check in one action and raise on the first failing rule, in order.

    Returns the counts when all pass, plus ``rows``, the number of rows checked (counted
    in the same aggregate).  An empty table passes.
    """
    rules = list(rules) if rules is not None else summary_rules()
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(r.violation).cast("bigint").alias(r.name) for r in rules],
    ).first()
    counts = {r.name: int(row[r.name] or 0) for r in rules}
    for r in rules:
        if counts[r.name] > 0:
            raise QualityGateError(r.name, counts[r.name])
    counts["rows"] = int(row["rows"])
    return counts
