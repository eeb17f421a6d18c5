"""Data checks and the quality report.

A rule is ``(relation, rule, severity, failures)``; ``rule`` reads
``column:test``. Row rules of one relation (not-NULL, boolean conditions) are
fused into a single aggregate with one ``count_if`` per rule; uniqueness and
relationship checks each add one aggregate or anti-join. The report is the
union of those one-row results, so it is computed in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

ERROR, WARN = "error", "warn"
REPORT_SCHEMA = "relation string, rule string, severity string, failures bigint, status string"


@dataclass(frozen=True)
class RowRule:
    """A rule failing on rows where ``fails`` is true (NULL counts as passing)."""

    rule: str
    fails: Column
    severity: str = ERROR


def not_null(col: str, severity: str = ERROR) -> RowRule:
    return RowRule(f"{col}:not_null", F.col(col).isNull(), severity)


def expression(col: str, test: str, passes: Column, severity: str = ERROR) -> RowRule:
    """Fails rows where ``passes`` is false; a NULL predicate passes."""
    return RowRule(f"{col}:{test}", F.coalesce(~passes, F.lit(False)), severity)


def row_rule_failures(df: DataFrame, relation: str, rules: Sequence[RowRule]) -> DataFrame:
    """One aggregate over ``df`` counting every rule's failing rows; one output row per rule."""
    counts = df.agg(*[F.count_if(r.fails).alias(f"_r{i}") for i, r in enumerate(rules)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(relation).alias("relation"), F.lit(r.rule).alias("rule"),
                 F.lit(r.severity).alias("severity"), F.col(f"_r{i}").cast("long").alias("failures"))
        for i, r in enumerate(rules)]))
    return counts.select(stack.alias("_x")).select("_x.*")


def unique_failures(df: DataFrame, relation: str, col: str, severity: str = ERROR) -> DataFrame:
    """Number of distinct non-NULL values of ``col`` occurring more than once."""
    dup = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(f"{col}:unique").alias("rule"),
        F.lit(severity).alias("severity"), "failures")


def relationship_failures(child: DataFrame, relation: str, col: str, parent: DataFrame, field: str,
                          severity: str = ERROR) -> DataFrame:
    """Non-NULL child rows whose ``col`` has no ``parent[field]``."""
    keys = parent.select(F.col(field).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(f"{col}:relationship").alias("rule"),
        F.lit(severity).alias("severity"), "failures")


def with_status(report: DataFrame) -> DataFrame:
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == WARN, "warn").otherwise("fail"))
    return report.withColumn("status", status)


def union_report(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_status(out)


def failed_errors(report: DataFrame) -> DataFrame:
    """Rows of an error-severity rule that failed."""
    return report.where(F.col("status") == "fail")
