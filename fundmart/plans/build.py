"""End-to-end builds: publish views and gold tables, run the check suite.

A full build parses each raw feed, publishes the seven bronze and four silver
models as session views, and writes the six gold tables in dependency order.
Each gold table is read back from storage before later models use it, so
every downstream model starts from a materialised table instead of
re-running the whole upstream plan (this also cuts lineage: a lost executor
never forces a recompute from the raw feeds past the last written table).
The check suite then runs over the read-back tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.plans.models import BRONZE_MODELS, GOLD_MODELS, MODEL_COLUMNS, SILVER_MODELS, Models
from fundmart.quality import checks as C
from fundmart.quality.suite import run_suite, suite_report
from fundmart.session import warehouse_dir
from fundmart.sources.publish import TableStore, publish_view
from fundmart.sources.raw import QUOTES, Feeds

BUILD_SUMMARY_SCHEMA = "model string, layer string, materialization string, rows bigint"
GATE_SCHEMA = "model string, failed_rules bigint, written boolean"
CHECK_REPORT_TABLE = "check_suite_report"

# Gold tables in the order they are built; each may use those before it.
GOLD_ORDER = (
    "fct_daily_quotes",
    "dim_funds",
    "fct_distributions",
    "fund_monthly_history",
    "fund_quarterly_history",
    "fund_indicators",
)


def store_for(spark: SparkSession, raw_dir: str, root: str | None = None) -> TableStore:
    """The table store of one landing zone: ``<warehouse>/<zone name>-<short hash>``."""
    base = root or warehouse_dir(spark)
    tag = os.path.basename(os.path.normpath(raw_dir)) or "zone"
    digest = hashlib.sha1(os.path.normpath(raw_dir).encode()).hexdigest()[:10]
    return TableStore(spark, f"{base.rstrip('/')}/{tag}-{digest}", sql_names=GOLD_MODELS)


def loaded_until(feeds: Feeds, tables: tuple[str, ...], since: dt.datetime | None = None) -> dt.datetime | None:
    """Just after the newest load time of these feeds; None if nothing was loaded from ``since`` on."""
    newest = [feeds.raw(t).agg(F.max("loaded_at").alias("loaded_at")) for t in tables]
    row = reduce(DataFrame.unionByName, newest).agg(F.max("loaded_at")).first()
    if row[0] is None or (since is not None and row[0] < since):
        return None
    return row[0] + dt.timedelta(microseconds=1)


def publish_layer_views(models: Models) -> list[tuple[str, int]]:
    """Register ``bronze_<name>`` and ``silver_<name>`` views; returns (view, column count)."""
    out = []
    for layer, names in (("bronze", BRONZE_MODELS), ("silver", SILVER_MODELS)):
        for name in names:
            view = publish_view(models.model(name), layer, name)
            out.append((view, len(MODEL_COLUMNS[name])))
    return out


@dataclass
class BuildResult:
    models: Models
    published: dict[str, DataFrame]
    staged: dict


def _shared(models: Models) -> dict[str, DataFrame]:
    """Staging models of ``models`` to hand to later model sets, built (and materialised) once."""
    return {name: models.model(name) for name in BRONZE_MODELS + ("current_funds",)}


def build_gold(feeds: Feeds, store: TableStore, commit: bool = True) -> BuildResult:
    """Write the six gold tables in dependency order, each read back before use downstream.

    With ``commit=False`` the versions are written but not made current, so a
    caller can check them before publishing (see :func:`quality_gated_publish`).
    """
    published: dict[str, DataFrame] = {}
    staged = {}
    base = Models(feeds, materialize=True)
    quotes_until = loaded_until(feeds, (QUOTES,))
    for name in GOLD_ORDER:
        models = Models(feeds, upstream={**_shared(base), **published})
        df = models.model(name)
        version = store.stage(df, name)
        if commit:
            # Later merges of quotes go on from here.
            store.commit(version, watermark=quotes_until if name == "fct_daily_quotes" else None)
        staged[name] = version
        published[name] = store.open(version)
    return BuildResult(Models(feeds, upstream={**_shared(base), **published}), published, staged)


def gold_table_publish(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the six gold tables and publish them under SQL names; returns (table_name, columns, rows)."""
    build_gold(Feeds(spark, raw_dir), store_for(spark, raw_dir, root))
    tables = [(f"gold_{name}", spark.table(f"gold_{name}")) for name in GOLD_ORDER]
    rows = [(name, len(table.columns), table.count()) for name, table in tables]
    return spark.createDataFrame(rows, "table_name string, columns int, rows bigint")


def model_row_counts(models: Models, names) -> dict[str, int]:
    """Rows of each model, all counted in one job."""
    counts = [models.model(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows") for name in names]
    return dict(map(tuple, reduce(DataFrame.unionByName, counts).collect()))


def full_build(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild all seventeen models, publish views and gold tables, then run the checks.

    Returns one row per model: model, layer, materialization and rows.  The
    check report is written as the table ``check_suite_report``.
    """
    feeds = Feeds(spark, raw_dir)
    store = store_for(spark, raw_dir, root)
    publish_layer_views(Models(feeds))
    built = build_gold(feeds, store)
    final = built.models
    rules = C.load_rules(feeds.quality_rules())
    store.replace(suite_report(run_suite(final, rules)), CHECK_REPORT_TABLE)

    counts = model_row_counts(final, BRONZE_MODELS + SILVER_MODELS + GOLD_MODELS)
    layers = (("bronze", "view", BRONZE_MODELS), ("silver", "view", SILVER_MODELS), ("gold", "table", GOLD_MODELS))
    rows = [(name, layer, kind, counts[name]) for layer, kind, names in layers for name in names]
    return spark.createDataFrame(rows, BUILD_SUMMARY_SCHEMA)


def quality_gated_publish(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Build every gold table and publish only those whose declared checks all pass.

    Candidates are written as new, invisible versions; the suite runs over
    them; a passing table's version is committed, a failing table keeps its
    previous version.  The full check report is written alongside.  Returns
    one row per gold model: model, failed_rules, written.
    """
    feeds = Feeds(spark, raw_dir)
    store = store_for(spark, raw_dir, root)
    built = build_gold(feeds, store, commit=False)
    rules = C.load_rules(feeds.quality_rules())
    report = store.replace(suite_report(run_suite(built.models, rules)), CHECK_REPORT_TABLE)
    failed = {
        r["model"]: int(r["failed_rules"])
        for r in report.where(F.col("status") == "fail").groupBy("model").agg(F.count(F.lit(1)).alias("failed_rules")).collect()
    }
    rows = []
    for name in GOLD_MODELS:
        n = failed.get(name, 0)
        if n == 0:
            store.commit(built.staged[name])
        rows.append((name, n, n == 0))
    return spark.createDataFrame(rows, GATE_SCHEMA)


def flagship_refresh(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite ``fund_indicators`` alone from the published upstream tables, then check it.

    Reads the published dim_funds, fct_daily_quotes and fct_distributions, and
    the monthly metrics as the reports now give them.  When the
    zone has never been built, a full build runs first.  The fund_indicators
    checks are written as ``fund_indicators_checks``.
    """
    feeds = Feeds(spark, raw_dir)
    store = store_for(spark, raw_dir, root)
    needed = ("dim_funds", "fct_daily_quotes", "fct_distributions")
    if not all(store.exists(n) for n in needed):
        full_build(spark, raw_dir, root)
    upstream = {n: store.read(n) for n in needed}
    models = Models(feeds, upstream=upstream, materialize=True)
    upstream["monthly_metrics"] = models.monthly_metrics
    indicators = store.replace(models.fund_indicators, "fund_indicators")
    rules = [r for r in C.load_rules(feeds.quality_rules()) if r.model == "fund_indicators"]
    if rules:
        checked = Models(feeds, upstream={**upstream, "fund_indicators": indicators})
        store.replace(suite_report(run_suite(checked, rules)), "fund_indicators_checks")
    return indicators


def layer_view_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the eleven bronze and silver views; returns (view_name, columns)."""
    views = publish_layer_views(Models(Feeds(spark, raw_dir)))
    return spark.createDataFrame(views, "view_name string, columns int")
