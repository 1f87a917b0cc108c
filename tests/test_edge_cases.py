"""Edge cases of the parsing, ranking, pricing and window rules.

Every record below is invented for the test; each fund exercises one rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fundmart.plans.models import Models
from fundmart.sources import raw as R

from helpers import feeds

D = dt.date

FUNDS = [
    # C1: older active record and newer inactive one -> the older one is current.
    '{"id":"c1a","cnpj":"10000000000001","ticker":"CCCA11","updated_at":"2023-01-01 00:00:00"}',
    '{"id":"c1b","cnpj":"10000000000001","ticker":"CCCB11","is_active":"off","updated_at":"2024-01-01 00:00:00"}',
    # C2: registration number without digits -> '' and kept.
    '{"id":"c2","cnpj":"n/a","ticker":"NADA11"}',
    # C3: fund used for split, yield and quote-priority cases.
    '{"id":"c3","cnpj":"30000000000003","ticker":"NEWC11","updated_at":"2024-01-01 00:00:00"}',
    # C4: fund used for the monthly price-to-book and twelve-month window cases.
    '{"id":"c4","cnpj":"40000000000004","ticker":"FOUR11","updated_at":"2024-01-01 00:00:00"}',
]
HISTORY = ['{"id":"h3","cnpj":"30000000000003","ticker":"OLDC11"}']
QUOTES = [
    '{"ticker":"QQQA11","date":"2024-01-02","close":"n/a","close_price":5}',
    '{"ticker":"QQQB11","date":"2024-01-02","close":null,"close_price":5}',
    '{"ticker":"QQQC11","date":"junk","quote_date":"2024-01-02","close":1}',
    '{"ticker":"QQQD11","date":"2024-01-03","high":1,"low":2}',
    # Current ticker quoted a year before the base date; former ticker on the base date.
    '{"ticker":"NEWC11","date":"2023-03-01","close":10}',
    '{"ticker":"OLDC11","date":"2024-03-01","close":99}',
    # Fund four: close 0 at its last quote.
    '{"ticker":"FOUR11","date":"2024-01-15","close":7}',
    '{"ticker":"FOUR11","date":"2024-02-29","close":0}',
]
SPLITS = [
    '{"id":"s1","cnpj":"30000000000003","split_date":"2024-02-29","factor":2}',
    '{"id":"s2","cnpj":"30000000000003","split_date":"2024-03-01","factor":3}',
    '{"id":"s3","cnpj":"30000000000003","split_date":"2024-03-02","factor":5}',
    '{"id":"s4","cnpj":"30000000000003","split_date":"2024-03-03","factor":0,"new_quantity":2,"old_quantity":1}',
]
DISTRIBUTIONS = [
    # Same key twice with equal stamps: id "9" beats "10" as text.
    '{"id":"10","doc_id":"x","cnpj":"30000000000003","ticker":"NEWC11","base_date":"2020-01-31","amount":"1,5","updated_at":"2020-02-01 00:00:00"}',
    '{"id":"9","doc_id":"x","cnpj":"30000000000003","ticker":"NEWC11","base_date":"2020-01-31","amount":"1,5","updated_at":"2020-02-01 00:00:00"}',
    '{"id":"bad","doc_id":"y","cnpj":"30000000000003","ticker":"NEWC11","base_date":"2020-01-31","amount":"1.234,56"}',
    '{"id":"empty","doc_id":"z","cnpj":"30000000000003","ticker":"NEWC11","base_date":"2020-01-31","amount":""}',
    # Base date 2024-03-01: splits on and after it count (3 and 5), the one before does not.
    # Adjusted 0.5 * 15 = 7.5 against the year-old close 10 -> yield 0.75.
    '{"id":"p1","doc_id":"p1","cnpj":"30000000000003","ticker":"NEWC11","base_date":"2024-03-01","amount":0.5}',
    # Adjusted 1 * 15 = 15 above the close 10 -> NULL yield.
    '{"id":"p2","doc_id":"p2","cnpj":"30000000000003","ticker":"OLDC11","base_date":"2024-03-01","amount":1}',
    # Twelve months before the last quote (excluded) and on it (included).
    '{"id":"w1","doc_id":"w1","cnpj":"40000000000004","ticker":"FOUR11","base_date":"2023-02-28","amount":1}',
    '{"id":"w2","doc_id":"w2","cnpj":"40000000000004","ticker":"FOUR11","base_date":"2024-02-29","amount":2}',
]
FII_MONTHLY = [
    '{"cnpj":"40000000000004","ticker":"FOUR11","competencia":"2024-01-01","pl":1000,"numero_cotas":10}',
    '{"cnpj":"40000000000004","ticker":"FOUR11","competencia":"2024-02-01","pl":1000,"numero_cotas":10}',
    '{"id":"m4","cnpj":"40000000000004","ticker":"FOUR11","competencia":"2024-02-29","pl":1000,"numero_cotas":10,"updated_at":"2024-03-01 00:00:00"}',
    '{"id":"n1","ticker":"NOID11","competencia":"2024-05-01","pl":1}',
    '{"id":"n2","ticker":"NOID11","competencia":"2024-05-31","pl":2}',
]


@pytest.fixture(scope="module")
def models(spark):
    tables = {
        R.FUNDS: FUNDS,
        R.TICKER_HISTORY: HISTORY,
        R.QUOTES: QUOTES,
        R.SPLITS: SPLITS,
        R.DISTRIBUTIONS: DISTRIBUTIONS,
        R.FII_MONTHLY: FII_MONTHLY,
    }
    return Models(feeds(spark, tables))


def test_number_fallback_is_decided_by_first_present_key(models):
    bars = {r["ticker"]: r for r in models.stg_quotes.collect()}
    assert bars["QQQA11"]["close_price"] is None
    assert bars["QQQB11"]["close_price"] is None
    assert bars["QQQC11"]["date"] == D(2024, 1, 2)


def test_inverted_bar_without_open_and_close_stays(models):
    bar = [r for r in models.stg_quotes.collect() if r["ticker"] == "QQQD11"][0]
    assert bar["high_price"] == Decimal("1") and bar["low_price"] == Decimal("2")
    changes = {r["ticker"]: r for r in models.bar_repair_changes.collect()}
    assert changes["QQQD11"]["still_inverted"] is True


def test_locale_amounts(models):
    rows = {r["distribution_id"]: r for r in models.stg_distributions.collect()}
    assert rows["10"]["amount"] == Decimal("1.5")
    assert "bad" not in rows and "empty" not in rows


def test_cnpj_without_digits_is_empty_and_kept(models):
    cnpjs = {r["cnpj"] for r in models.stg_funds.collect()}
    assert "" in cnpjs


def test_zero_factor_wins_and_drops_the_split(models):
    ids = {r["split_id"] for r in models.stg_splits.collect()}
    assert ids == {"s1", "s2", "s3"}


def test_inactive_newer_version_does_not_retire_older(models):
    cur = {r["cnpj"]: r for r in models.current_funds.collect()}
    assert cur["10000000000001"]["ticker"] == "CCCA11"


def test_text_id_tie_break(models):
    rows = [r for r in models.distribution_dedup.collect() if r["doc_id"] == "x"]
    assert [r["distribution_id"] for r in rows] == ["9"]


def test_split_window_yield_and_priority(models):
    rows = {r["distribution_id"]: r for r in models.distribution_yields.collect()}
    p1, p2 = rows["p1"], rows["p2"]
    assert p1["cumulative_split_factor"] == pytest.approx(15.0)
    assert p1["quote_date"] == D(2023, 3, 1)
    assert p1["base_close_price"] == Decimal("10")
    assert p1["adjusted_amount"] == pytest.approx(7.5)
    assert p1["distribution_yield"] == pytest.approx(0.75)
    assert p2["adjusted_amount"] == pytest.approx(15.0)
    assert p2["distribution_yield"] is None


def test_report_without_id_gets_no_quote_and_zero_close_ratios(models):
    rows = {(r["cnpj"], r["month_start"]): r for r in models.monthly_metrics.collect()}
    assert rows[("40000000000004", D(2024, 1, 1))]["close_price"] is None
    four = rows[("40000000000004", D(2024, 2, 1))]
    assert four["report_id"] == "m4"
    assert four["close_price"] == Decimal("0")
    assert four["price_to_book_ratio"] == pytest.approx(0.0)
    ind = {r["ticker"]: r for r in models.fund_indicators.collect()}
    assert ind["FOUR11"]["price_to_book_ratio"] is None
    assert ind["FOUR11"]["dividend_yield_12m"] is None


def test_reports_without_cnpj_collapse_per_month(models):
    rows = [r for r in models.fund_monthly_history.collect() if r["cnpj"] is None]
    assert len(rows) == 1
    assert rows[0]["monthly_history_key"] is None
    assert rows[0]["close_price"] is None


def test_twelve_month_window_bounds(models):
    t12 = {r["ticker"]: r for r in models.trailing_12m_distributions.collect()}
    assert t12["FOUR11"]["distribution_count"] == 1
    assert t12["FOUR11"]["distributions_per_share_12m"] == pytest.approx(2.0)
