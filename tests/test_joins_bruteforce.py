"""The bucketed as-of and period joins against brute-force inequality joins.

The library never pairs a probe with all earlier quotes; the brute force here
does exactly that (fine on small landing zones) and ranks the pairs, so the
two must agree row for row.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundmart.plans.models import Models
from fundmart.sources.raw import Feeds

ZONES = ("sf0.01", "odd")


def zone(data_dir, name):
    return os.path.join(data_dir, name)


def top1(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=ZONES)
def models(request, spark, data_dir):
    return Models(Feeds(spark, zone(data_dir, request.param)))


def best_aliases(m):
    return m.ticker_alias_map.groupBy("cnpj", "ticker").agg(F.min("ticker_priority").alias("ticker_priority"))


def priced_quotes(m):
    return m.stg_quotes.where(F.col("close_price").isNotNull()).select(
        "ticker", F.col("date").alias("quote_date"), "close_price"
    )


def test_base_date_close_asof_matches_inequality_join(models):
    m = models
    events = m.matched_distributions.select("cnpj", "base_date").distinct()
    pairs = (
        events.join(best_aliases(m), "cnpj")
        .join(priced_quotes(m), "ticker")
        .where(F.col("quote_date") <= F.col("base_date"))
    )
    expected = top1(
        pairs, ["cnpj", "base_date"], [F.col("ticker_priority"), F.col("quote_date").desc(), F.col("ticker")]
    ).select("cnpj", "base_date", F.col("ticker").alias("quote_ticker"), "ticker_priority", "quote_date", F.col("close_price").alias("base_close_price"))
    got = m.base_date_close_asof.select(*expected.columns)
    assert rows(got) == rows(expected)


def test_month_last_close_matches_interval_join(models):
    m = models
    reports = m.monthly_reports.where(F.col("report_id").isNotNull()).select("report_id", "cnpj", "month_start")
    pairs = (
        reports.join(best_aliases(m), "cnpj")
        .join(priced_quotes(m), "ticker")
        .where((F.col("quote_date") >= F.col("month_start")) & (F.col("quote_date") < F.add_months("month_start", 1)))
    )
    expected = top1(
        pairs, ["report_id"], [F.col("ticker_priority"), F.col("quote_date").desc(), F.col("ticker")]
    ).select("report_id", F.col("ticker").alias("quote_ticker"), "ticker_priority", "quote_date", "close_price")
    got = m.month_last_close.select(*expected.columns)
    assert rows(got) == rows(expected)


def test_split_factor_matches_python_product(models):
    m = models
    splits = [(r["cnpj"], r["split_date"], float(r["split_factor"])) for r in m.stg_splits.collect()]
    got = {(r["cnpj"], r["base_date"]): (r["split_count"], r["cumulative_split_factor"]) for r in m.base_date_split_factor.collect()}
    for (cnpj, base), (count, factor) in got.items():
        applying = [f for c, d, f in splits if c == cnpj and d >= base]
        product = 1.0
        for f in applying:
            product *= f
        assert count == len(applying)
        assert factor == pytest.approx(product if applying and product != 0 else 1.0)


def test_backfill_matches_interval_join(models):
    m = models
    months = m.monthly_metrics.where(F.col("cnpj").isNotNull() & F.col("net_worth").isNotNull())
    q = m.quarterly_reports.where(F.col("cnpj").isNotNull()).select("cnpj", "quarter_start", F.col("net_worth").alias("reported_net_worth"))
    pairs = q.join(months.select("cnpj", "month_start", "net_worth"), "cnpj").where(
        (F.col("month_start") >= F.col("quarter_start")) & (F.col("month_start") < F.add_months("quarter_start", 3))
    )
    expected = top1(pairs, ["cnpj", "quarter_start"], [F.col("month_start").desc()]).select(
        "cnpj", "quarter_start", "month_start", F.col("net_worth").alias("monthly_net_worth"), "reported_net_worth"
    )
    got = m.quarter_net_worth_backfill.select(*expected.columns)
    assert rows(got) == rows(expected)
