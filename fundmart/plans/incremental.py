"""Incremental maintenance of published tables from newly loaded raw rows.

Raw rows are consumed in ``loaded_at`` order, one window of load time per
batch.  Each batch is typed once, and only that batch is parsed.

Daily quotes are merged straight into their published table, year by year: a
batch rewrites only the years it has bars of.  Other tables depend on rows of
several feeds, so each batch is merged into *state tables* that hold what later
batches need:

* the current fund records (a top-1 per cnpj, merged by rank),
* the best bars per (ticker, date) of each batch (appended; bettered ones are left out on reading),
* the staged distributions, splits, former tickers and reports (appended).

Once all batches are merged, the output is derived from the states and
published.  Readers thus never see a table that covers only some batches.
Every commit carries the load time it covers, so a restarted job resumes with
the next batch: no row is lost or applied twice, whatever the batch sizes.  A
table that a full build published, or none, has no states yet; they
are then filled from the first raw row on while the table stays as it is.  Late
rows (loaded long after their event) simply arrive in a later batch and
revise what they touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.plans import models as M
from fundmart.plans import staging as S
from fundmart.plans.build import store_for
from fundmart.session import stored
from fundmart.sources import raw as R
from fundmart.sources.publish import TableStore, Version


@dataclass(frozen=True)
class StateSpec:
    feeds: tuple[str, ...]
    new_rows: Callable[[M.Models], DataFrame]
    stage: Callable[[TableStore, DataFrame, str, Version | None], Version] = TableStore.stage_append
    read: Callable[[DataFrame], DataFrame] = lambda held: held


def _stage_funds(store: TableStore, new: DataFrame, name: str, base: Version | None) -> Version:
    return store.stage(M.current_funds(store.open(base).unionByName(new)) if base else new, name)


def stage_quotes(store: TableStore, new: DataFrame, name: str, base: Version | None) -> Version:
    """Bars merged by rank into those years of a table of bars that they fall in."""
    return store.stage_merge(new, name, base, F.year("date"), lambda bars: S.dedup_quote_versions(bars).select(*new.columns))


def _best_bars(held: DataFrame) -> DataFrame:
    """The held bars without versions that a later batch bettered, stored since several models read them."""
    return stored(S.dedup_quote_versions(held).select(*S.STG_QUOTES_COLUMNS))


STATES: dict[str, StateSpec] = {
    "current_funds": StateSpec((R.FUNDS,), lambda m: m.current_funds, _stage_funds),
    "stg_ticker_history": StateSpec((R.TICKER_HISTORY,), lambda m: m.stg_ticker_history),
    "stg_quotes": StateSpec((R.QUOTES,), lambda m: m.stg_quotes, read=_best_bars),
    "stg_distributions": StateSpec((R.DISTRIBUTIONS,), lambda m: m.stg_distributions),
    "stg_splits": StateSpec((R.SPLITS,), lambda m: m.stg_splits),
    "stg_monthly_reports": StateSpec((R.FII_MONTHLY, R.FIAGRO_MONTHLY), lambda m: m.stg_monthly_reports),
    "stg_quarterly_reports": StateSpec((R.FII_QUARTERLY,), lambda m: m.stg_quarterly_reports),
}


def batch_bounds(feeds: R.Feeds, tables: tuple[str, ...], after: dt.datetime | None, batches: int) -> list[dt.datetime]:
    """Exclusive upper load-time bounds splitting the rows loaded at or after ``after`` into windows."""
    parts = [feeds.raw(t).select("loaded_at") for t in tables]
    loads = parts[0]
    for p in parts[1:]:
        loads = loads.unionByName(p)
    if after is not None:
        loads = loads.where(F.col("loaded_at") >= F.lit(after))
    row = loads.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).collect()[0]
    if row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"] + dt.timedelta(microseconds=1)
    step = (hi - lo) / max(batches, 1)
    return [lo + step * (i + 1) for i in range(max(batches, 1) - 1)] + [hi]


def window_feeds(feeds: R.Feeds, lo: dt.datetime | None, hi: dt.datetime) -> R.Feeds:
    """The raw rows loaded in ``[lo, hi)`` of every feed."""
    overrides = {}
    for name in R.RAW_FEEDS:
        df = feeds.raw(name).where(F.col("loaded_at") < F.lit(hi))
        if lo is not None:
            df = df.where(F.col("loaded_at") >= F.lit(lo))
        overrides[name] = df
    return R.Feeds(feeds.spark, feeds.root, overrides=overrides)


def state_table(output: str, state: str) -> str:
    return f"{output}__state__{state}"


def run_incremental(
    spark: SparkSession,
    raw_dir: str,
    output: str,
    states: tuple[str, ...],
    derive: Callable[[M.Models], DataFrame],
    batches: int = 4,
    store: TableStore | None = None,
) -> DataFrame:
    """Merge the raw rows loaded since the last run into the states, then publish the output derived from them."""
    feeds = R.Feeds(spark, raw_dir)
    store = store or store_for(spark, raw_dir)
    tables = tuple(dict.fromkeys(t for s in states for t in STATES[s].feeds))
    marks = [v.watermark if (v := store.current(state_table(output, s))) else None for s in states]
    covered = None if None in marks else min(marks)
    held = states_as_of(store, output, states, covered)
    for hi in batch_bounds(feeds, tables, covered, batches):
        held = fold_batch(store, output, states, M.Models(window_feeds(feeds, covered, hi)), held, hi)
        covered = hi
    return publish_derived(store, output, derive, feeds, held, covered)


def fold_batch(
    store: TableStore, output: str, states: tuple[str, ...], batch: M.Models, held: dict[str, Version | None], watermark: dt.datetime
) -> dict[str, Version | None]:
    """Fold one batch into the states as ``held`` gives them; each is committed at ``watermark``."""
    return {
        s: store.commit(STATES[s].stage(store, STATES[s].new_rows(batch), state_table(output, s), held.get(s)), watermark) for s in states
    }


def publish_derived(
    store: TableStore,
    output: str,
    derive: Callable[[M.Models], DataFrame],
    feeds: R.Feeds,
    held: dict[str, Version | None],
    covered: dt.datetime | None,
) -> DataFrame:
    """Publish the output as the states give it, unless the current version already covers them."""
    current = store.current(output)
    if current is not None and covered is not None and current.watermark == covered:
        return store.open(current)
    upstream = {s: STATES[s].read(store.open(v)) for s, v in held.items() if v is not None}
    return store.replace(derive(M.Models(feeds, upstream=upstream)), output, watermark=covered)


def states_as_of(store: TableStore, output: str, states: tuple[str, ...], watermark: dt.datetime | None) -> dict[str, Version | None]:
    """Each state table as it was once all of them covered ``watermark`` (None if there is none)."""
    return {s: store.at(state_table(output, s), watermark) for s in states}


def daily_quotes_upsert(spark: SparkSession, raw_dir: str, batches: int = 4, store: TableStore | None = None) -> DataFrame:
    """Merge newly loaded bars by rank into the published ``fct_daily_quotes``, rewriting only the years they fall in."""
    feeds, name = R.Feeds(spark, raw_dir), "fct_daily_quotes"
    store = store or store_for(spark, raw_dir)
    current = store.current(name)
    covered = current.watermark if current else None
    for hi in batch_bounds(feeds, (R.QUOTES,), covered, batches):
        bars = M.Models(window_feeds(feeds, covered, hi)).fct_daily_quotes
        current = store.commit(stage_quotes(store, bars, name, current), hi, after=current)
        covered = hi
    return store.open(current) if current else store.replace(M.Models(feeds).fct_daily_quotes, name)


def dim_funds_upsert(spark: SparkSession, raw_dir: str, batches: int = 4) -> DataFrame:
    """Keep the published ``dim_funds`` current from newly loaded fund records."""
    return run_incremental(spark, raw_dir, "dim_funds", ("current_funds",), lambda m: m.dim_funds, batches)


def distributions_upsert(spark: SparkSession, raw_dir: str, batches: int = 4) -> DataFrame:
    """Keep the published ``fct_distributions`` current; late splits, quotes and fund records revise rows."""
    states = ("current_funds", "stg_ticker_history", "stg_quotes", "stg_distributions", "stg_splits")
    return run_incremental(spark, raw_dir, "fct_distributions", states, lambda m: m.fct_distributions, batches)


def monthly_history_upsert(spark: SparkSession, raw_dir: str, batches: int = 4) -> DataFrame:
    """Keep the published ``fund_monthly_history`` current; late quotes and reports revise their months."""
    states = ("current_funds", "stg_ticker_history", "stg_quotes", "stg_monthly_reports")
    return run_incremental(spark, raw_dir, "fund_monthly_history", states, lambda m: m.fund_monthly_history, batches)


def quarterly_history_upsert(spark: SparkSession, raw_dir: str, batches: int = 4) -> DataFrame:
    """Keep the published ``fund_quarterly_history`` current, back-filled net worth included."""
    states = (
        "current_funds", "stg_ticker_history", "stg_quotes", "stg_distributions", "stg_splits",
        "stg_monthly_reports", "stg_quarterly_reports",
    )
    return run_incremental(spark, raw_dir, "fund_quarterly_history", states, lambda m: m.fund_quarterly_history, batches)
