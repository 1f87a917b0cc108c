"""Market reports against plain loops, the loading of extracts, and the gate before publication. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from fundmart.plans import build, market
from fundmart.plans.models import Models
from fundmart.sources import raw as R
from fundmart.sources.extracts import APPEND, load_extracts, loaded_feeds
from fundmart.sources.publish import TableStore
from helpers import feeds


def test_segments_and_index_equal_plain_sums(spark):
    months = [dt.date(2023, m, 1) for m in (1, 2, 3)]
    current = [("1", "FII", " logística"), ("2", "FII", "LOGISTICA "), ("3", "FIAGRO", " "), ("4", "FII", None)]
    metrics = [
        (c, "x", m, None if c == "4" else 1000.0 * int(c), 10.0, 100.0 if c != "2" or m.month != 2 else 0.0, 9.0 + m.month)
        for c in "12345" for m in months
    ]
    paid = [("1", dt.date(2023, 2, 28), 1.5), ("1", dt.date(2023, 2, 1), 0.5), ("3", dt.date(2023, 3, 1), 1.0), ("5", dt.date(2023, 3, 1), 1.0)]
    funds = spark.createDataFrame(current, "cnpj string, fund_type string, segment string")
    reports = spark.createDataFrame(metrics, "cnpj string, fund_type string, month_start date, net_worth double, shareholder_count double, share_count double, close_price double")
    found = market.segment_monthly_overview(reports, funds, spark.createDataFrame(paid, "cnpj string, base_date date, amount double"))
    expected = defaultdict(lambda: [0, None, None, 0.0, 0.0, 0.0])
    named = {"1": ("FII", "LOGISTICA"), "2": ("FII", "LOGISTICA"), "3": ("FIAGRO", None), "4": ("FII", None)}
    for cnpj, _, month, worth, holders, shares, close in metrics:
        if cnpj in named:
            row = expected[month, *named[cnpj]]
            row[0] += 1
            row[1] = row[1] if worth is None else (row[1] or 0) + worth
            row[2] = (row[2] or 0) + holders
            if worth and shares and close:
                row[3] += close * shares
                row[4] += worth
                row[5] += shares * sum(a for c, d, a in paid if c == cnpj and d.replace(day=1) == month)
    want = {k: (n, w, h, *((pytest.approx(v / b), pytest.approx(p / v)) if v else (None, None))) for k, (n, w, h, v, b, p) in expected.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want

    returns = [("1", months[1], dt.date(2023, 1, 31), 10.0, 1.1), ("2", months[1], dt.date(2022, 12, 30), 10.0, 9.0), ("3", months[1], dt.date(2023, 1, 5), 30.0, 0.9), ("1", months[2], dt.date(2023, 2, 28), 11.0, 2.0)]
    index = market.fund_market_index(
        spark.createDataFrame(returns, "cnpj string, month_start date, prev_quote_date date, prev_close_price double, return_factor double"), reports, funds
    )
    both = (1000 * 1.1 + 3000 * 0.9) / 4000
    assert {tuple(r)[:2]: tuple(r)[2:] for r in index.collect()} == {
        ("FII", months[1]): (1, 1000.0, 1.1, pytest.approx(110)), ("FII", months[2]): (1, 1100.0, 2.0, pytest.approx(220)),
        ("FIAGRO", months[1]): (1, 3000.0, 0.9, pytest.approx(90)),
        ("ALL", months[1]): (2, 4000.0, pytest.approx(both), pytest.approx(100 * both)), ("ALL", months[2]): (1, 1100.0, 2.0, pytest.approx(200 * both)),
    }


def test_payments_counted_twice(spark):
    day = dt.date(2023, 1, 1)
    rows = [
        ("a", "1", "1", day, "Amortização", 1.0, 1), ("b", "2", "1", day, " amortizacao", 2.0, 3), ("c", None, "1", day, "AMORTIZAÇÃO", 4.0, 3),
        ("d", "1", "1", day, "", 1.0, 1), ("e", "1", "1", day, None, 8.0, None), ("f", "1", "2", day, None, 8.0, 1),
    ]
    table = spark.createDataFrame(rows, "distribution_key string, distribution_id string, cnpj string, base_date date, distribution_type string, adjusted_amount double, at int")
    versions = table.selectExpr("distribution_key", "CAST(date_add(base_date, at) AS timestamp_ntz) AS updated_at", "CAST(NULL AS timestamp_ntz) AS created_at")
    found = {r["distribution_type"]: tuple(r)[3:] for r in market.distribution_double_counts(table.drop("at"), versions).collect()}
    assert found == {"AMORTIZACAO": (3, "c", 4.0, 3.0), None: (2, "d", 1.0, 8.0)}


def test_extracts_give_the_rows_of_their_payloads(spark, tmp_path):
    lines = ['{"cnpj": "1", "ticker": "aaaa11"}', "", '{"cnpj": ', "[1]", '{"cnpj": "1", "ticker": "aaaa11"}', ' {"a": 1}\r']
    (tmp_path / "raw_funds.jsonl").write_text("".join(f"{x}\n" for x in lines), newline="")
    store = TableStore(spark, str(tmp_path / "store"))
    report = {r["table_name"]: tuple(r)[1:] for r in load_extracts(spark, str(tmp_path), store).collect()}
    assert report == {name: (6, 3) if name == R.FUNDS else (0, 0) for name in R.RAW_FEEDS}
    assert sorted(r["payload"] for r in store.read(R.FUNDS).collect()) == sorted(lines)
    assert store.read(R.FUNDS).select("loaded_at").distinct().count() == 1
    load_extracts(spark, str(tmp_path), store, APPEND)
    assert store.read(R.FUNDS).count() == 12 and store.read(R.QUOTES).count() == 0
    assert loaded_feeds(spark, "unused", store).docs(R.FUNDS).count() == 6
    load_extracts(spark, str(tmp_path), store)
    assert store.read(R.FUNDS).count() == 6


def test_only_tables_that_pass_are_published(spark, tmp_path):
    """One fund has a name; the rule for quotes fails, that for funds passes."""
    zone, root = str(tmp_path / "zone"), str(tmp_path / "tables")
    tables = {
        R.FUNDS: [json.dumps({"cnpj": "1", "ticker": "AAAA11", "name": "A"})],
        R.QUOTES: [json.dumps({"ticker": "AAAA11", "date": "2024-01-02", "close": -1})],
    }
    source = feeds(spark, tables)
    for name in R.RAW_FEEDS:
        source.raw(name).write.parquet(os.path.join(zone, f"{name}.parquet"))
    columns = (
        "rule_id bigint, model string, check_kind string, column_name string, columns array<string>, min_value double, max_value double, "
        "strict boolean, pattern string, expected_length int, accepted_values array<string>"
    )
    rules = [(1, "dim_funds", "not_null", "fund_name"), (2, "fct_daily_quotes", "non_negative", "close_price")]
    spark.createDataFrame([(*r, *[None] * 7) for r in rules], columns).write.parquet(os.path.join(zone, "quality_rules.parquet"))
    store = build.store_for(spark, zone, root)
    old = Models(feeds(spark, {})).fct_daily_quotes
    store.replace(old, "fct_daily_quotes")
    gate = {r["model"]: (r["failed_rules"], r["written"]) for r in build.quality_gated_publish(spark, zone, root).collect()}
    assert gate.pop("fct_daily_quotes") == (1, False) and set(gate.values()) == {(0, True)}
    report = {r["rule_id"]: (r["failures"], r["status"]) for r in store.read("check_suite_report").collect()}
    assert report == {1: (0, "pass"), 2: (1, "fail")}
    assert store.read("fct_daily_quotes").count() == spark.table("gold_fct_daily_quotes").count() == 0
    assert store.read("dim_funds").count() == spark.table("gold_dim_funds").count() == 1
