"""Streams write each micro-batch's own updates, and their tables once a run."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from helpers import feed

from fundmart.plans.build import store_for
from fundmart.sources import raw as R
from fundmart.streaming import keyed


def _bars(spark, zone, days: list[int], close: str) -> None:
    """One more arrival file of made-up bars."""
    payloads = [json.dumps({"ticker": "ABCD11", "date": f"2024-01-{d:02d}", "close": close, "updated_at": f"2024-02-01T00:00:{d:02d}"}) for d in days]
    feed(spark, payloads, dt.datetime(2024, 2, 1)).coalesce(1).write.mode("append").parquet(str(zone / f"{R.QUOTES}.parquet"))


def _closes(table) -> dict[int, float]:
    return {r["date"].day: float(r["close_price"]) for r in table.collect()}


def test_many_files_are_one_batch_and_one_version(spark, tmp_path):
    for day in range(1, 6):
        _bars(spark, tmp_path, [day], "10")
    before = spark.conf.get(keyed.BATCH_BYTES_CONF)
    spark.conf.set(keyed.BATCH_BYTES_CONF, str(keyed.BATCH_BYTES))
    try:
        assert _closes(keyed.stream_stg_quotes(spark, str(tmp_path))) == dict.fromkeys(range(1, 6), 10.0)
    finally:
        spark.conf.set(keyed.BATCH_BYTES_CONF, before)
    store = store_for(spark, str(tmp_path))
    assert store._log("stream_stg_quotes").count() == 1
    assert store._log("stream_stg_quotes__updates").count() == 1


def test_small_batches_write_only_their_updates(spark, tmp_path):
    for day in range(1, 4):
        _bars(spark, tmp_path, [day, 9], str(day))
    assert _closes(keyed.stream_stg_quotes(spark, str(tmp_path))).keys() == {1, 2, 3, 9}
    store = store_for(spark, str(tmp_path))
    assert store._log("stream_stg_quotes").count() == 1
    updates = store.current("stream_stg_quotes__updates")
    assert [spark.read.parquet(path).count() for path in updates.paths] == [2, 2, 2]

    _bars(spark, tmp_path, [4], "4")
    table = keyed.stream_stg_quotes(spark, str(tmp_path))
    assert _closes(table).keys() == {1, 2, 3, 4, 9} and table.count() == 5
    assert len(store.current("stream_stg_quotes__updates").paths) == 1


def test_a_batch_logged_twice_counts_once(spark, tmp_path):
    store = store_for(spark, str(tmp_path))
    add = keyed.log_updates(store, "t")
    for batch, value in ((0, "a"), (1, "b"), (1, "b")):
        add(spark.createDataFrame([("k", value)], "key string, value string"), batch)
    keyed.merge_updates(store, "t", ["key"])
    assert [tuple(r) for r in store.read("t").collect()] == [("k", "b")]


def test_latest_close_stays_when_earlier_days_arrive_later(spark, tmp_path):
    for day, close in ((3, "30"), (5, "50"), (4, "40")):
        _bars(spark, tmp_path, [day], close)
    assert [tuple(r)[2:] for r in keyed.stream_latest_close(spark, str(tmp_path)).collect()] == [(dt.date(2024, 1, 5), 50)]
    _bars(spark, tmp_path, [2], "20")
    assert [tuple(r)[2:] for r in keyed.stream_latest_close(spark, str(tmp_path)).collect()] == [(dt.date(2024, 1, 5), 50)]
    assert not _has_state_store(spark, tmp_path)


def _arrive(spark, zone, name: str, *payloads: dict) -> None:
    """One more arrival file of made-up records."""
    feed(spark, [json.dumps(p) for p in payloads]).coalesce(1).write.mode("append").parquet(str(zone / f"{name}.parquet"))


def _has_state_store(spark, zone) -> bool:
    return any((Path(store_for(spark, str(zone)).root) / "_streams").glob("*/state"))


def test_newest_distribution_stays_when_older_versions_arrive_later(spark, tmp_path):
    document = {"doc_id": "7", "cnpj": "20000001000199", "ticker": "ABCD11", "base_date": "2024-01-31"}
    _arrive(spark, tmp_path, R.DISTRIBUTIONS, document | {"id": "1", "amount": "2", "updated_at": "2024-02-02T00:00:00"})
    _arrive(spark, tmp_path, R.DISTRIBUTIONS, document | {"id": "2", "amount": "1", "updated_at": "2024-02-01T00:00:00"})
    assert [r["amount"] for r in keyed.stream_distribution_dedup(spark, str(tmp_path)).collect()] == [2]
    _arrive(spark, tmp_path, R.DISTRIBUTIONS, document | {"id": "3", "amount": "3", "updated_at": "2024-02-03T00:00:00"})
    assert [r["amount"] for r in keyed.stream_distribution_dedup(spark, str(tmp_path)).collect()] == [3]
    assert not _has_state_store(spark, tmp_path)


def test_current_fund_record_stays_when_older_or_inactive_ones_arrive_later(spark, tmp_path):
    fund = {"id": "1", "cnpj": "20000001000199", "ticker": "ABCD11"}
    _arrive(spark, tmp_path, R.FUNDS, fund | {"name": "new", "updated_at": "2024-02-02T00:00:00"})
    _arrive(spark, tmp_path, R.FUNDS, fund | {"name": "old", "updated_at": "2024-02-01T00:00:00"}, fund | {"name": "undated"})
    assert [r["fund_name"] for r in keyed.stream_current_funds(spark, str(tmp_path)).collect()] == ["new"]
    _arrive(spark, tmp_path, R.FUNDS, fund | {"name": "closed", "is_active": False, "updated_at": "2024-02-03T00:00:00"})
    assert [r["fund_name"] for r in keyed.stream_current_funds(spark, str(tmp_path)).collect()] == ["new"]
    assert not _has_state_store(spark, tmp_path)


def test_bar_checks_withdraw_failures_of_replaced_bars(spark, tmp_path):
    rule = "rule_id long, model string, check_kind string, column_name string, columns array<string>, min_value double, max_value double, strict boolean, pattern string, expected_length int, accepted_values array<string>"
    rows = [(1, "stg_quotes", "non_negative", "close_price", *[None] * 7)]
    spark.createDataFrame(rows, rule).write.parquet(str(tmp_path / f"{R.QUALITY_RULES}.parquet"))
    bar = {"ticker": "ABCD11", "date": "2024-01-02"}
    _arrive(spark, tmp_path, R.QUOTES, bar | {"close": "-1", "updated_at": "2024-01-02T00:00:00"})
    assert [r["failures"] for r in keyed.stream_bar_checks(spark, str(tmp_path)).collect()] == [1]
    _arrive(spark, tmp_path, R.QUOTES, bar | {"close": "1", "updated_at": "2024-01-03T00:00:00"})
    assert [r["failures"] for r in keyed.stream_bar_checks(spark, str(tmp_path)).collect()] == [0]
    assert not _has_state_store(spark, tmp_path)


def test_indicators_follow_each_feed_by_itself(spark, tmp_path):
    fund = {"id": "1", "cnpj": "20000001000199", "ticker": "ABCD11", "updated_at": "2024-01-01T00:00:00"}
    _arrive(spark, tmp_path, R.FUNDS, fund)
    for name in (R.TICKER_HISTORY, R.DISTRIBUTIONS, R.SPLITS, R.FII_MONTHLY, R.FIAGRO_MONTHLY):
        _arrive(spark, tmp_path, name, {"id": "unusable"})
    _bars(spark, tmp_path, [2], "20")
    assert [r["latest_close_price"] for r in keyed.stream_fund_indicators(spark, str(tmp_path)).collect()] == [20]
    store = store_for(spark, str(tmp_path))
    held = {s: store.current(f"stream_fund_indicators__state__{s}").version for s in keyed.INDICATOR_STATES}

    _bars(spark, tmp_path, [3], "30")
    assert [r["latest_close_price"] for r in keyed.stream_fund_indicators(spark, str(tmp_path)).collect()] == [30]
    now = {s: store.current(f"stream_fund_indicators__state__{s}").version for s in keyed.INDICATOR_STATES}
    assert {s for s in now if now[s] != held[s]} == {"stg_quotes"}
