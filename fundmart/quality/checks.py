"""Declarative data-quality checks.

A check finds the rows of a model that break a declared rule.  Rules come as
a small table (one row per rule: ``rule_id, model, check_kind, column_name,
columns, min_value, max_value, strict, pattern, expected_length,
accepted_values``), so a data team changes the suite without touching code.

All row-level rules of one model are evaluated in **one pass** over it: each
row emits a (rule_id, bad_value) pair per rule it breaks, the pairs are
exploded and counted with a single ``groupBy``, which Spark combines map-side.
Only the per-rule counts (and, for value checks, the distinct offending
values) leave the executors.

Kinds and what a violation is (a NULL predicate is never a violation):

* ``not_null``            the column is NULL
* ``unique``              a non-null value held by more than one row
* ``unique_combination``  a combination of the listed columns held by more than one row, NULLs grouping together
* ``accepted_values``     a non-null value outside the list (exact comparison)
* ``regex``               a non-null value the pattern does not match as a whole string
* ``length``              a non-null value whose length differs from ``expected_length``
* ``between``             a non-null value below/above the bounds (excluding them when strict); a NULL bound is open
* ``column_pair``         ``columns = [a, b]`` both non-null and ``a < b``
* ``non_negative``        the column is below 0
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
UNIQUE_COMBINATION = "unique_combination"
ACCEPTED_VALUES = "accepted_values"
REGEX = "regex"
LENGTH = "length"
BETWEEN = "between"
COLUMN_PAIR = "column_pair"
NON_NEGATIVE = "non_negative"
BACKFILL_COMPLETE = "backfill_complete"
COLUMN_NAMES = "column_names"

COUNT_KINDS = (NOT_NULL, BETWEEN, COLUMN_PAIR, NON_NEGATIVE)
VALUE_KINDS = (ACCEPTED_VALUES, REGEX, LENGTH)
REPEAT_KINDS = (UNIQUE, UNIQUE_COMBINATION)
ROW_KINDS = COUNT_KINDS + VALUE_KINDS + REPEAT_KINDS

VIOLATION_SCHEMA = "rule_id bigint, bad_value string, rows bigint"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    check_kind: str
    column_name: str | None = None
    columns: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    strict: bool | None = None
    pattern: str | None = None
    expected_length: int | None = None
    accepted_values: tuple[str, ...] | None = None

    @staticmethod
    def from_row(row) -> Rule:
        d = row.asDict()
        return Rule(
            rule_id=int(d["rule_id"]),
            model=d["model"],
            check_kind=d["check_kind"],
            column_name=d.get("column_name"),
            columns=tuple(d.get("columns") or ()),
            min_value=d.get("min_value"),
            max_value=d.get("max_value"),
            strict=d.get("strict"),
            pattern=d.get("pattern"),
            expected_length=d.get("expected_length"),
            accepted_values=None if d.get("accepted_values") is None else tuple(d["accepted_values"]),
        )

    def evaluable(self, columns: Iterable[str]) -> bool:
        """Whether the rule carries what its kind needs and names columns the model has.

        The rule table only promises an id, a model and a kind; a rule missing
        its column, pattern, length, bounds list or key columns cannot be
        evaluated and reports no violation.
        """
        cols = set(columns)
        kind = self.check_kind
        if kind in (NOT_NULL, NON_NEGATIVE, BETWEEN, UNIQUE, ACCEPTED_VALUES, REGEX, LENGTH):
            if self.column_name is None or self.column_name not in cols:
                return False
        if kind == ACCEPTED_VALUES and self.accepted_values is None:
            return False
        if kind == REGEX and self.pattern is None:
            return False
        if kind == LENGTH and self.expected_length is None:
            return False
        if kind == UNIQUE_COMBINATION and (not self.columns or not set(self.columns) <= cols):
            return False
        if kind == COLUMN_PAIR and (len(self.columns) < 2 or not set(self.columns[:2]) <= cols):
            return False
        return kind in ROW_KINDS


def load_rules(rules: DataFrame) -> list[Rule]:
    """Bring the (small, fixed-size) rule table to the driver as :class:`Rule` objects."""
    return [Rule.from_row(r) for r in rules.orderBy("rule_id").collect()]


def whole_match(pattern: str) -> str:
    """Make a pattern match the whole string: ``$`` would also accept a trailing newline."""
    return rf"^(?:{pattern})\z"


def combination_text(cols: Iterable[str]) -> Column:
    """Values joined by '|', dates as yyyy-MM-dd, NULL written as 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def combination_key(cols: Iterable[str]) -> Column:
    """Text that is the same for equal combinations only, NULL and the text 'NULL' told apart."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in cols]))


def violation_value(rule: Rule) -> tuple[Column, Column] | None:
    """(condition, bad value) of a row-level rule; the value is NULL for counting rules."""
    kind = rule.check_kind
    c = F.col(rule.column_name) if rule.column_name else None
    none = F.lit(None).cast("string")
    if kind == NOT_NULL:
        return c.isNull(), none
    if kind == NON_NEGATIVE:
        return c < 0, none
    if kind == BETWEEN:
        cond = F.lit(False)
        if rule.min_value is not None:
            cond = cond | ((c <= F.lit(rule.min_value)) if rule.strict else (c < F.lit(rule.min_value)))
        if rule.max_value is not None:
            cond = cond | ((c >= F.lit(rule.max_value)) if rule.strict else (c > F.lit(rule.max_value)))
        return c.isNotNull() & cond, none
    if kind == COLUMN_PAIR:
        a, b = (F.col(x) for x in rule.columns[:2])
        return a.isNotNull() & b.isNotNull() & (a < b), none
    if kind == ACCEPTED_VALUES:
        return c.isNotNull() & ~c.cast("string").isin(*rule.accepted_values), c.cast("string")
    if kind == REGEX:
        return c.isNotNull() & ~c.cast("string").rlike(whole_match(rule.pattern)), c.cast("string")
    if kind == LENGTH:
        return c.isNotNull() & (F.length(c.cast("string")) != F.lit(int(rule.expected_length))), c.cast("string")
    if kind == UNIQUE:
        return c.isNotNull(), c.cast("string")
    if kind == UNIQUE_COMBINATION:
        return F.lit(True), combination_text(rule.columns)
    return None


def model_violations(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """All row-level rules of one model in one pass: (rule_id, bad_value, rows).

    Counting rules give one row with a NULL ``bad_value``; value rules give one
    row per distinct offending value; repeat rules give one row per value or
    combination held by more than one row.  Rules without violations are absent.
    """
    rules = [r for r in rules if r.evaluable(df.columns)]
    if not rules:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    hits = []
    for r in rules:
        cond, value = violation_value(r)
        # Values that contain the separator would make different combinations look alike.
        exact = combination_key(r.columns) if r.check_kind == UNIQUE_COMBINATION else F.lit(None).cast("string")
        hit = F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), value.alias("bad_value"), exact.alias("exact"))
        hits.append(F.when(cond, hit))
    exploded = df.select(F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull())).alias("h"))
    counted = exploded.groupBy("h.rule_id", "h.bad_value", "h.exact").agg(F.count(F.lit(1)).alias("rows")).drop("exact")
    repeat_ids = [r.rule_id for r in rules if r.check_kind in REPEAT_KINDS]
    if repeat_ids:
        counted = counted.where(~F.col("rule_id").isin(*repeat_ids) | (F.col("rows") > 1))
    return counted


def suite_violations(models: Callable[[str], DataFrame], rules: Iterable[Rule]) -> DataFrame:
    """Row-level violations of every model named in ``rules``, one pass per model."""
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        if r.check_kind in ROW_KINDS:
            by_model.setdefault(r.model, []).append(r)
    parts = []
    for name, rs in by_model.items():
        df = models(name)
        if df is not None:
            parts.append(model_violations(df, rs))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rules_frame(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    rows = [(r.rule_id, r.model, r.check_kind, r.column_name) for r in rules]
    return spark.createDataFrame(rows, "rule_id bigint, model string, check_kind string, column_name string")


def count_report(violations: DataFrame, rules_df: DataFrame, kind: str) -> DataFrame:
    """(rule_id, model, column_name, rows) for a counting kind, rules without violations absent."""
    r = rules_df.where(F.col("check_kind") == kind)
    return violations.join(r, "rule_id").select("rule_id", "model", "column_name", F.col("rows").cast("bigint").alias("rows"))


def value_report(violations: DataFrame, rules_df: DataFrame, kind: str) -> DataFrame:
    """(rule_id, model, column_name, bad_value, rows) for a value or repeat kind."""
    r = rules_df.where(F.col("check_kind") == kind)
    return violations.join(r, "rule_id").select(
        "rule_id", "model", "column_name", "bad_value", F.col("rows").cast("bigint").alias("rows")
    )


# --- checks that span models ------------------------------------------------

def check_backfill_complete(quarterly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Quarters with NULL net worth although a month of the quarter has one (cnpj not NULL).

    Months are matched to quarters by the calendar-quarter bucket, an
    equi-join, since a month lies in ``[quarter_start, quarter_start + 3
    months)`` exactly when its quarter bucket is ``quarter_start``.
    """
    months = (
        monthly.where(F.col("cnpj").isNotNull() & F.col("net_worth").isNotNull())
        .select("cnpj", F.trunc("month_start", "quarter").alias("quarter_start"))
        .distinct()
    )
    gaps = quarterly.where(F.col("net_worth").isNull() & F.col("cnpj").isNotNull())
    return gaps.join(months, ["cnpj", "quarter_start"], "left_semi").select("cnpj", "quarter_start")


def check_column_names(catalog: DataFrame, words: Iterable[str]) -> DataFrame:
    """(model, column_name, word) where a forbidden word is a whole '_'-separated part of the lower-cased name.

    The word list is short and fixed, so it is applied as an array literal on
    each catalog row rather than joined.
    """
    words = list(words)
    if not words:
        return catalog.select("model", "column_name", F.lit(None).cast("string").alias("word")).limit(0)
    name = F.lower(F.col("column_name"))
    hits = F.filter(
        F.array(*[F.lit(w) for w in words]),
        lambda w: F.regexp_like(name, F.concat(F.lit("(^|_)"), w, F.lit("(_|$)"))),
    )
    return catalog.select("model", "column_name", F.explode(hits).alias("word"))


def column_catalog(spark: SparkSession, schemas: Mapping[str, Iterable[str]]) -> DataFrame:
    """(model, column_name) for the given model column lists."""
    rows = [(m, c) for m, cols in schemas.items() for c in cols]
    return spark.createDataFrame(rows, "model string, column_name string")


# --- single-rule helpers for library users ----------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by more than one row, with their count."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations held by more than one row (NULLs group together), with their count."""
    return df.groupBy(*columns).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))


def check_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(whole_match(pattern)))


def check_length(df: DataFrame, column: str, n: int) -> DataFrame:
    return df.where(F.col(column).isNotNull() & (F.length(column) != n))


def check_between(df: DataFrame, column: str, min_value=None, max_value=None, strictly: bool = False) -> DataFrame:
    cond, _ = violation_value(Rule(0, "", BETWEEN, column, min_value=min_value, max_value=max_value, strict=strictly))
    return df.where(cond)


def check_column_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` and ``b`` are both set and ``a < b``."""
    return df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) < F.col(b)))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column) < 0)
