"""The declared check suite over the published models.

``run_suite`` evaluates every rule of the rule table against the models of a
:class:`~fundmart.plans.models.Models` and returns the violation tables; the
``check_*`` reports and the pass/fail report are projections of them.  Row
rules of a model share one pass over it (see
:func:`fundmart.quality.checks.model_violations`).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.plans.models import MODEL_COLUMNS, Models
from fundmart.quality import checks as C

SUITE_REPORT_COLUMNS = ("rule_id", "model", "check_kind", "column_name", "failures", "status")


@dataclass
class SuiteResult:
    rules: list[C.Rule]
    rules_df: DataFrame
    violations: DataFrame
    backfill: DataFrame | None
    column_names: DataFrame | None


def run_suite(models: Models, rules: Iterable[C.Rule]) -> SuiteResult:
    rules = list(rules)
    spark = models.feeds.spark
    rules_df = C.rules_frame(spark, rules)
    row_rules = [r for r in rules if r.check_kind in C.ROW_KINDS]
    violations = C.suite_violations(lambda name: models.model(name) if name in MODEL_COLUMNS else None, row_rules)
    if violations is None:
        violations = spark.createDataFrame([], C.VIOLATION_SCHEMA)
    backfill = None
    if any(r.check_kind == C.BACKFILL_COMPLETE and r.model in MODEL_COLUMNS for r in rules):
        backfill = C.check_backfill_complete(models.fund_quarterly_history, models.monthly_metrics)
    names = None
    name_rules = [r for r in rules if r.check_kind == C.COLUMN_NAMES]
    if name_rules:
        words: list[str] = []
        for r in name_rules:
            words.extend(w for w in (r.accepted_values or ()) if w not in words)
        names = C.check_column_names(C.column_catalog(spark, MODEL_COLUMNS), words)
    return SuiteResult(rules, rules_df, violations, backfill, names)


def kind_report(result: SuiteResult, kind: str) -> DataFrame:
    """The ``check_<kind>`` report for a row-level kind."""
    if kind in C.COUNT_KINDS:
        return C.count_report(result.violations, result.rules_df, kind)
    return C.value_report(result.violations, result.rules_df, kind)


def suite_report(result: SuiteResult) -> DataFrame:
    """One row per rule: failures and 'pass' / 'fail'.

    failures is the number of violating rows for counting kinds, regex and
    length; the number of distinct offending values or combinations for
    unique, unique_combination and accepted_values; and the number of rows
    returned for backfill_complete and column_names.
    """
    per_rule = result.violations.groupBy("rule_id").agg(
        F.sum("rows").alias("row_total"), F.count(F.lit(1)).alias("value_total")
    )
    extra = []
    for kind, df in ((C.BACKFILL_COMPLETE, result.backfill), (C.COLUMN_NAMES, result.column_names)):
        ids = [r.rule_id for r in result.rules if r.check_kind == kind]
        if df is None or not ids:
            continue
        n = df.agg(F.count(F.lit(1)).alias("n"))
        rule_ids = F.explode(F.array(*[F.lit(i).cast("bigint") for i in ids])).alias("rule_id")
        extra.append(n.select(rule_ids, F.col("n").alias("row_total"), F.col("n").alias("value_total")))
    for e in extra:
        per_rule = per_rule.unionByName(e)
    joined = result.rules_df.join(per_rule, "rule_id", "left")
    by_values = F.col("check_kind").isin(C.UNIQUE, C.UNIQUE_COMBINATION, C.ACCEPTED_VALUES)
    failures = F.coalesce(F.when(by_values, F.col("value_total")).otherwise(F.col("row_total")), F.lit(0)).cast("bigint")
    return joined.select(
        "rule_id", "model", "check_kind", "column_name", failures.alias("failures"),
        F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )
