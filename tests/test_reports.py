"""Reports for analysts and operators on small feeds, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from fundmart import jobs
from fundmart.plans import models
from fundmart.sources import raw as R
from helpers import feed, feeds


def test_closes_are_divided_by_later_splits_of_each_owner(spark):
    day = dt.date(2024, 1, 10)
    quotes = spark.createDataFrame(
        [("AAAA11", day, 100.0), ("AAAA11", day + dt.timedelta(1), 10.0), ("AAAA11", day + dt.timedelta(2), None), ("ZZZZ11", day, 7.0)],
        "ticker string, date date, close_price double",
    )
    aliases = spark.createDataFrame([("1", "AAAA11", 1), ("1", "AAAA11", 2), ("2", "AAAA11", 2)], "cnpj string, ticker string, ticker_priority int")
    splits = spark.createDataFrame([("1", day, 10.0), ("3", day, 3.0)], "cnpj string, split_date date, split_factor double")
    found = models.split_adjusted_quotes(quotes, aliases, splits).collect()
    assert {(r["cnpj"], r["ticker"], r["date"].day, r["cumulative_split_factor"], r["split_adjusted_close"]) for r in found} == {
        ("1", "AAAA11", 10, 10.0, 10.0), ("1", "AAAA11", 11, 1.0, 10.0), ("1", "AAAA11", 12, 1.0, None),
        ("2", "AAAA11", 10, 1.0, 100.0), ("2", "AAAA11", 11, 1.0, 10.0), ("2", "AAAA11", 12, 1.0, None),
        (None, "ZZZZ11", 10, 1.0, 7.0),
    }
    assert len(found) == 7


def test_calendar_counts_days_to_payment(spark):
    rows = [("a", dt.date(2024, 1, 31), dt.date(2024, 2, 14)), ("b", dt.date(2024, 1, 31), dt.date(2024, 1, 31)), ("c", dt.date(2024, 1, 31), None)]
    matched = spark.createDataFrame(
        [(k, "1", "AAAA11", "income", b, p, 1.0) for k, b, p in rows],
        "distribution_key string, cnpj string, current_ticker string, distribution_type string, base_date date, payment_date date, amount double",
    )
    found = models.distribution_calendar(matched)
    assert {r["distribution_key"]: r["days_to_payment"] for r in found.collect()} == {"a": 14, "b": 0, "c": None}


def test_gold_names_keep_the_published_rows_and_views_follow_the_feed(spark, tmp_path):
    fund = {"cnpj": "12345678000195", "ticker": "AAAA11", "updated_at": "2024-01-01 00:00:00"}
    zone = str(tmp_path / "zone")
    for name in R.RAW_FEEDS:
        feed(spark, [json.dumps(fund)] if name == R.FUNDS else []).write.parquet(f"{zone}/{name}.parquet")
    assert {r["table_name"]: r["rows"] for r in jobs.gold_table_publish(spark, zone).collect()}["gold_dim_funds"] == 1
    assert jobs.stg_funds(spark, zone).count() == 1
    feed(spark, [json.dumps(fund | {"cnpj": "22345678000195", "ticker": "BBBB11"})]).write.mode("append").parquet(f"{zone}/{R.FUNDS}.parquet")
    assert spark.sql("SELECT ticker FROM gold_dim_funds").collect() == [("AAAA11",)]
    spark.catalog.refreshTable("bronze_stg_funds")
    assert spark.table("bronze_stg_funds").count() == 2
    jobs.gold_table_publish(spark, zone)
    assert spark.table("gold_dim_funds").count() == 2
