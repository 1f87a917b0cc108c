"""Physical plans stay in the JVM and never pair rows wholesale."""

from __future__ import annotations

import os

import pytest

from fundmart.operators.asof import month_last_quotes, month_quotes
from fundmart.plans.models import Models, latest_quote_per_ticker
from fundmart.sources.raw import Feeds

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
MODELS = (
    "stg_quotes", "current_funds", "dim_funds", "distribution_yields", "monthly_metrics", "quarterly_ffo",
    "fund_indicators", "base_date_close_asof", "month_last_close", "base_date_split_factor",
    "trailing_12m_distributions",
)


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return Models(Feeds(spark, os.path.join(data_dir, "sf0.01")))


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_no_python_or_cartesian(models, name):
    text = plan_text(models.model(name))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_dedup_limits_before_the_shuffle(models):
    text = plan_text(models.stg_quotes)
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_raw_scan_reads_only_its_columns(models):
    text = models.stg_quotes._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payload:string" in text


def test_price_lookups_read_the_quotes_once(spark, data_dir, tmp_path):
    """Over stored quotes, as-of prices and latest bars each scan them a single time."""
    quotes = Models(Feeds(spark, os.path.join(data_dir, "sf0.001"))).fct_daily_quotes
    quotes.write.parquet(str(tmp_path / "quotes"))
    stored = spark.read.parquet(str(tmp_path / "quotes"))
    assert plan_text(latest_quote_per_ticker(stored)).count("FileScan") == 1
    assert plan_text(month_last_quotes(month_quotes(stored))).count("FileScan") == 1


def test_quotes_look_into_each_document_once(models):
    """However many keys may hold a field, one pass over the document reads them all."""
    assert plan_text(models.stg_quotes).count("variant_get(doc#") == 1
