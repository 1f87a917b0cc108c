"""The nightly run: bring the gold tables up to date and tell what changed.

The run keeps the staged rows of all feeds as state tables, so a night parses only
what was loaded since the last one.  Daily quotes are merged into the years they
fall in; the other gold tables are derived again from the states.  Old and new
versions of each table are then compared by key.  Years that a night left alone
are the same files in both versions and are only counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.plans import incremental as I
from fundmart.plans.build import CHECK_REPORT_TABLE, GOLD_ORDER, loaded_until, store_for
from fundmart.plans.models import GOLD_MODELS, Models
from fundmart.quality import checks as C
from fundmart.quality.suite import run_suite, suite_report
from fundmart.sources import raw as R
from fundmart.sources.publish import TableStore, Version

REPORT = "nightly_refresh"
CHANGES_SCHEMA = "table_name string, rows_added bigint, rows_removed bigint, rows_changed bigint, rows_unchanged bigint"
SINCE = dt.datetime(2026, 1, 1)
SAME = 1e-9  # doubles this close, relative to the larger one, are equal

# Columns that name a row of each gold table; null is a value like any other.
GOLD_KEYS = {
    "dim_funds": ("ticker",),
    "fct_daily_quotes": ("quote_key",),
    "fct_distributions": ("distribution_key",),
    "fund_indicators": ("ticker",),
    "fund_monthly_history": ("cnpj", "month_start"),
    "fund_quarterly_history": ("cnpj", "quarter_start"),
}
STATES = tuple(s for s in I.STATES if s != "stg_quotes")  # the quotes' own table is their state


def _same(a: Column, b: Column, kind: str) -> Column:
    if kind != "double":
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= SAME * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def row_changes(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row: how many keys were added, removed, changed in another column, and left unchanged."""
    kinds = dict(new.dtypes)
    before = old.select(F.struct(*new.columns).alias("old"))
    after = new.select(F.struct(*new.columns).alias("new"))
    match = [F.col("old")[k].eqNullSafe(F.col("new")[k]) for k in keys]
    both = before.join(after, match, "full_outer")
    same = F.lit(True)
    for c in new.columns:
        same = same & _same(F.col("old")[c], F.col("new")[c], kinds[c])
    outcome = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(same, "unchanged").otherwise("changed")
    return both.select(outcome.alias("outcome")).agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(f"rows_{o}") for o in ("added", "removed", "changed", "unchanged")]
    )


def version_changes(store: TableStore, old: Version, new: Version, keys: tuple[str, ...]) -> tuple[int, int, int, int]:
    """:func:`row_changes` between two versions of a table whose rows never move from one part to another."""
    shared = sorted(set(old.paths) & set(new.paths))
    kept = store.spark.read.parquet(*shared).count() if shared else 0
    sides = [[p for p in v.paths if p not in shared] for v in (old, new)]
    if not any(sides):
        return 0, 0, 0, kept
    empty = store.open(new).limit(0)
    added, removed, changed, unchanged = row_changes(*(store.spark.read.parquet(*s) if s else empty for s in sides), keys).first()
    return added, removed, changed, unchanged + kept


def _stage_gold(store: TableStore, feeds: R.Feeds, states: dict[str, Version | None], quotes: Version) -> dict[str, Version]:
    """The gold tables as the states give them, written but not yet visible."""
    upstream = {s: store.open(v) for s, v in states.items() if v is not None}
    staged = {"fct_daily_quotes": quotes}
    for name in GOLD_ORDER:
        if name not in staged:
            staged[name] = store.stage(Models(feeds, upstream=upstream).model(name), name)
        upstream[name] = store.open(staged[name])
    return staged


def nightly_refresh(spark: SparkSession, raw_dir: str, since: dt.datetime = SINCE, root: str | None = None) -> DataFrame:
    """Take in the newly loaded raw rows, publish the gold tables, run the checks; returns the changes by table.

    The first run compares with the tables as they were from the raw rows
    loaded before ``since``; later ones go on from the load time that the run
    before them covered, and change nothing if nothing was loaded.  All tables
    become current after all are written, and what a stopped run wrote is not used.
    """
    feeds, store = R.Feeds(spark, raw_dir), store_for(spark, raw_dir, root)
    last = store.current(REPORT)
    if last is None:
        covered = since
        first = Models(I.window_feeds(feeds, None, since))
        states = I.fold_batch(store, REPORT, STATES, first, {}, since)
        before = _stage_gold(store, feeds, states, I.stage_quotes(store, first.fct_daily_quotes, "fct_daily_quotes", None))
    else:
        covered = last.watermark
        states = I.states_as_of(store, REPORT, STATES, covered)
        before = {name: store.current(name) for name in GOLD_MODELS}

    until = loaded_until(feeds, R.RAW_FEEDS, covered)
    after = before
    if until is not None:
        batch = Models(I.window_feeds(feeds, covered, until))
        states = I.fold_batch(store, REPORT, STATES, batch, states, until)
        quotes = I.stage_quotes(store, batch.fct_daily_quotes, "fct_daily_quotes", before["fct_daily_quotes"])
        after = _stage_gold(store, feeds, states, quotes)
    if until is not None or last is None:
        for version in after.values():
            store.commit(version, until or covered)
        upstream = {s: store.open(v) for s, v in states.items()} | {name: store.open(v) for name, v in after.items()}
        rules = C.load_rules(feeds.quality_rules())
        store.replace(suite_report(run_suite(Models(feeds, upstream=upstream), rules)), CHECK_REPORT_TABLE)
    rows = [(name, *version_changes(store, before[name], after[name], GOLD_KEYS[name])) for name in GOLD_MODELS]
    return store.replace(spark.createDataFrame(rows, CHANGES_SCHEMA), REPORT, watermark=until or covered)
