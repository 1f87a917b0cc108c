"""Incremental and streaming jobs end where a full rebuild ends.

Upserts run over the odd landing zone in different batch sizes, and again
after they finished (a restart that must find nothing to do).  Streams read
every feed split into several arrival files, oldest first.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundmart.plans import incremental
from fundmart.plans.models import Models
from fundmart.sources import raw as R
from fundmart.sources.publish import StaleVersion, TableStore
from fundmart.sources.raw import Feeds
from fundmart.streaming import keyed


def _order(row):
    return tuple((v is not None, v) for v in row)


def same_rows(a, b):
    cols = sorted(a.columns)
    assert sorted(b.columns) == cols
    left = sorted((tuple(r) for r in a.select(*cols).collect()), key=_order)
    right = sorted((tuple(r) for r in b.select(*cols).collect()), key=_order)
    assert len(left) == len(right)
    for x, y in zip(left, right):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert u == v


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def batch(spark, odd):
    return Models(Feeds(spark, odd))


@pytest.mark.parametrize("batches", [1, 3])
def test_quotes_and_funds_upserts_match_rebuild(spark, odd, batch, tmp_path, batches):
    store = TableStore(spark, str(tmp_path / "wh"))
    quotes = incremental.daily_quotes_upsert(spark, odd, batches, store)
    same_rows(quotes, batch.fct_daily_quotes)
    dims = incremental.run_incremental(spark, odd, "dim_funds", ("current_funds",), lambda m: m.dim_funds, batches, store)
    same_rows(dims, batch.dim_funds)


def test_distribution_and_history_upserts_match_rebuild_and_resume(spark, odd, batch, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    states = (
        "current_funds", "stg_ticker_history", "stg_quotes", "stg_distributions", "stg_splits",
        "stg_monthly_reports", "stg_quarterly_reports",
    )
    out = incremental.run_incremental(spark, odd, "fund_quarterly_history", states, lambda m: m.fund_quarterly_history, 3, store)
    same_rows(out, batch.fund_quarterly_history)
    first = store.current("fund_quarterly_history")
    again = incremental.run_incremental(spark, odd, "fund_quarterly_history", states, lambda m: m.fund_quarterly_history, 3, store)
    assert store.current("fund_quarterly_history").version == first.version
    same_rows(again, batch.fund_quarterly_history)
    dist = incremental.run_incremental(
        spark, odd, "fct_distributions", states[:5], lambda m: m.fct_distributions, 2, store
    )
    same_rows(dist, batch.fct_distributions)


def test_no_version_loses_rows_and_untouched_years_stay(spark, odd, batch, tmp_path):
    """A table that a full build published is merged into, never begun again."""
    store = TableStore(spark, str(tmp_path / "wh"))
    whole = store.replace(batch.fct_daily_quotes, "fct_daily_quotes").count()
    incremental.daily_quotes_upsert(spark, odd, 3, store)
    dims = store.replace(batch.dim_funds, "dim_funds").count()
    incremental.run_incremental(spark, odd, "dim_funds", ("current_funds",), lambda m: m.dim_funds, 3, store)
    for name, rows in (("fct_daily_quotes", whole), ("dim_funds", dims)):
        versions = [r["version"] for r in store._log(name).orderBy("version").collect()]
        assert len(versions) > 1
        for r in store._log(name).collect():
            paths = r["parts"].values() if r["parts"] else [r["path"]]
            assert spark.read.parquet(*paths).count() == rows
    before = store.current("fct_daily_quotes")
    bar = batch.fct_daily_quotes.where("year(date) = 2020").limit(1).withColumn("updated_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    after = incremental.stage_quotes(store, bar, "fct_daily_quotes", before)
    assert set(after.parts) == set(before.parts)
    assert {year for year in after.parts if after.parts[year] != before.parts[year]} == {"2020"}
    assert store.open(after).count() == whole
    store.commit(after, after=before)
    with pytest.raises(StaleVersion):
        store.commit(incremental.stage_quotes(store, bar, "fct_daily_quotes", before), after=before)


@pytest.fixture(scope="module")
def arrivals(spark, odd, tmp_path_factory):
    """The odd zone with every feed split into arrival files, oldest first."""
    root = tmp_path_factory.mktemp("arrivals")
    for name in R.RAW_FEEDS:
        df = R.read_raw(spark, odd, name)
        stamps = sorted(r[0] for r in df.select("loaded_at").distinct().collect())
        cuts = sorted({stamps[len(stamps) * k // 3] for k in (1, 2)}) if len(stamps) >= 3 else []
        edges = [None, *cuts, None]
        for lo, hi in zip(edges, edges[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col("loaded_at") >= F.lit(lo))
            if hi is not None:
                part = part.where(F.col("loaded_at") < F.lit(hi))
            part.coalesce(1).write.mode("append").parquet(str(root / f"{name}.parquet"))
    for name in (R.QUALITY_RULES,):
        R.read_table(spark, odd, name).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_streams_match_batch(spark, arrivals, batch):
    same_rows(keyed.stream_stg_quotes(spark, arrivals), batch.stg_quotes)
    same_rows(keyed.stream_latest_close(spark, arrivals), batch.latest_quote_per_ticker)
    same_rows(keyed.stream_current_funds(spark, arrivals), batch.current_funds)


def test_stream_restart_keeps_rows(spark, arrivals, batch):
    first = keyed.stream_stg_quotes(spark, arrivals)
    second = keyed.stream_stg_quotes(spark, arrivals)
    same_rows(first, second)
    same_rows(second, batch.stg_quotes)


def test_streamed_indicators_match_batch(spark, arrivals, batch):
    same_rows(keyed.stream_fund_indicators(spark, arrivals), batch.fund_indicators)
