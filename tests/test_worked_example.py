"""A hand-worked example across every model.

Fund A was renamed from OLDA11 to AAAA11 and had a split with factor 0.5;
fund B has no quotes.  All records are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fundmart.plans.models import Models
from fundmart.sources import raw as R

from helpers import feeds

FUNDS = [
    '{"id":"1","cnpj":"11.111.111/0001-11","ticker":"olda11","nome":"Alpha","updated_at":"2023-01-01 00:00:00"}',
    '{"id":"2","fund_cnpj":"11111111000111","symbol":"aaaa11","name":"Alpha","updatedAt":"2024-02-01 00:00:00"}',
    '{"id":"3","cnpj":"22222222000122","ticker":"BBBB11","name":"Beta","type":"Fiagro"}',
]
HISTORY = ['{"id":"1","cnpj":"11111111000111","ticker":"OLDA11","valid_to":"2024-01-31"}']
QUOTES = [
    '{"ticker":"OLDA11","data_pregao":"2024-01-30","preco_fechamento":"100,00"}',
    '{"ticker":"AAAA11","date":"2024-02-28","close":49,"updated_at":"2024-02-28 18:00:00"}',
    '{"ticker":"AAAA11","date":"2024-02-28","open":51,"high":50.5,"low":50.2,"close":50,"updated_at":"2024-02-28 19:00:00"}',
    '{"ticker":"AAAA11","date":"2024-03-28","close":40}',
]
SPLITS = ['{"id":"1","cnpj":"11111111000111","last_date_prior":"2024-01-31","factor":"0,5"}']
DISTRIBUTIONS = [
    '{"id":"d1","doc_id":"100","cnpj":"11111111000111","ticker":"OLDA11","data_base":"2024-01-31","valor":"1,00","updated_at":"2024-02-01 00:00:00"}',
    '{"id":"d2","doc_id":"100","cnpj":"11111111000111","ticker":"OLDA11","data_base":"2024-01-31","valor":"1,20","updated_at":"2024-02-02 00:00:00"}',
    '{"id":"d3","doc_id":"101","cnpj":"11111111000111","ticker":"AAAA11","base_date":"2024-02-29","amount":0.5}',
    '{"id":"d4","doc_id":"102","cnpj":"11111111000111","ticker":"ZZZZ11","base_date":"2024-02-29","amount":9}',
    '{"id":"d5","doc_id":"103","cnpj":"11111111000111","ticker":"AAAA11","base_date":"2024-03-15","amount":9,"situacao_documento":"C"}',
]
FII_MONTHLY = [
    '{"id":"m1","cnpj":"11111111000111","ticker":"OLDA11","competencia":"2024-01-31","pl":900000,"numero_cotas":9000,"cotistas":500}',
    '{"id":"m2","cnpj":"11111111000111","ticker":"AAAA11","competencia":"2024-03-01","data":{"informe_mensal":{"resumo":{"patrimonio_liquido":1000000,"num_cotas_emitidas":20000},"cotistas":{"_total":520}}}}',
]
FIAGRO_MONTHLY = [
    '{"id":"m3","cnpj":"22222222000122","ticker":"BBBB11","reference_date":"2024-03-01","data":{"lista_inform":{"vl_patrimonio_liquido":300000,"nr_cot_emitidas":30000},"lista_tp_cotst":{"qtd_tot_cotst":80}}}',
]
QUARTERLY = [
    '{"id":"q1","cnpj":"11111111000111","ticker":"AAAA11","competencia":"2024-03-31","data":{"demonstracoes_contabil_financ":{"resultado_trimestral_liquido":{"financeiro":30000},"ativos_imobiliarios":{"propriedades_invest":{"receitas_venda":{"financeiro":8000},"custo_propriedades_vendidas":{"financeiro":-3000}}}}}}',
]


@pytest.fixture(scope="module")
def models(spark):
    return Models(
        feeds(
            spark,
            {
                R.FUNDS: FUNDS,
                R.TICKER_HISTORY: HISTORY,
                R.QUOTES: QUOTES,
                R.SPLITS: SPLITS,
                R.DISTRIBUTIONS: DISTRIBUTIONS,
                R.FII_MONTHLY: FII_MONTHLY,
                R.FIAGRO_MONTHLY: FIAGRO_MONTHLY,
                R.FII_QUARTERLY: QUARTERLY,
            },
        )
    )


def by(rows, key):
    return {r[key]: r for r in rows}


def test_dim_funds(models):
    rows = by(models.dim_funds.collect(), "ticker")
    assert set(rows) == {"AAAA11", "BBBB11"}
    assert rows["AAAA11"]["fund_type"] == "FII"
    assert rows["BBBB11"]["fund_type"] == "FIAGRO"
    assert rows["AAAA11"]["cnpj"] == "11111111000111"


def test_fct_daily_quotes(models):
    rows = models.fct_daily_quotes.collect()
    assert len(rows) == 3
    bar = [r for r in rows if r["ticker"] == "AAAA11" and r["date"] == dt.date(2024, 2, 28)][0]
    assert bar["open_price"] == Decimal("51")
    assert bar["high_price"] == Decimal("51")
    assert bar["low_price"] == Decimal("50")
    assert bar["close_price"] == Decimal("50")
    assert bar["quote_key"] == "72ee3c7ea0c9adc3a507dc0c95ef50c2"


def test_fct_distributions(models):
    rows = by(models.fct_distributions.collect(), "distribution_id")
    assert set(rows) == {"d2", "d3"}
    d2, d3 = rows["d2"], rows["d3"]
    assert d2["cumulative_split_factor"] == pytest.approx(0.5)
    assert d2["adjusted_amount"] == pytest.approx(0.6)
    assert d2["quote_date"] == dt.date(2024, 1, 30)
    assert d2["base_close_price"] == Decimal("100")
    assert d2["distribution_yield"] == pytest.approx(0.006)
    assert d2["distribution_key"] == "76b4b39842fae2e34d34610980bfb077"
    assert d2["original_ticker"] == "OLDA11" and d2["current_ticker"] == "AAAA11"
    assert d3["cumulative_split_factor"] == pytest.approx(1.0)
    assert d3["adjusted_amount"] == pytest.approx(0.5)
    assert d3["quote_date"] == dt.date(2024, 2, 28)
    assert d3["base_close_price"] == Decimal("50")
    assert d3["distribution_yield"] == pytest.approx(0.01)
    assert d3["distribution_key"] == "303721c8a4dc86cf2738967671523af3"


def test_distribution_resolution(models):
    outcomes = {r["trading_code"]: r["outcome"] for r in models.distribution_resolution.collect()}
    assert outcomes["ZZZZ11"] == "foreign_code"
    assert outcomes["OLDA11"] == "matched"
    assert outcomes["AAAA11"] == "matched"


def test_fund_monthly_history(models):
    rows = by(models.fund_monthly_history.collect(), "report_id")
    m1, m2, m3 = rows["m1"], rows["m2"], rows["m3"]
    assert m1["book_value_per_share"] == Decimal("100")
    assert m1["close_price"] == Decimal("100")
    assert m1["price_to_book_ratio"] == pytest.approx(1.0)
    assert m2["book_value_per_share"] == Decimal("50")
    assert m2["close_price"] == Decimal("40")
    assert m2["price_to_book_ratio"] == pytest.approx(0.8)
    assert m3["book_value_per_share"] == Decimal("10")
    assert m3["close_price"] is None and m3["price_to_book_ratio"] is None
    assert m3["fund_type"] == "FIAGRO"


def test_fund_quarterly_history(models):
    rows = models.fund_quarterly_history.collect()
    assert len(rows) == 1
    q = rows[0]
    assert q["quarter_start"] == dt.date(2024, 1, 1)
    assert q["ffo"] == Decimal("25000")
    assert q["net_income"] == Decimal("30000")
    assert q["net_worth"] == Decimal("1000000")
    assert q["distributions_per_share"] == pytest.approx(1.1)
    assert q["distribution_to_ffo_ratio"] == pytest.approx(0.000044)


def test_fund_indicators(models):
    rows = by(models.fund_indicators.collect(), "ticker")
    a, b = rows["AAAA11"], rows["BBBB11"]
    assert a["latest_close_price"] == Decimal("40")
    assert a["latest_quote_date"] == dt.date(2024, 3, 28)
    assert a["latest_month_start"] == dt.date(2024, 3, 1)
    assert a["shareholder_count"] == Decimal("520")
    assert a["price_to_book_ratio"] == pytest.approx(0.8)
    assert a["distributions_per_share_12m"] == pytest.approx(1.1)
    assert a["dividend_yield_12m"] == pytest.approx(0.0275)
    assert b["latest_month_start"] == dt.date(2024, 3, 1)
    assert b["net_worth"] == Decimal("300000")
    assert b["shareholder_count"] == Decimal("80")
    assert b["book_value_per_share"] == Decimal("10")
    for col in ("latest_quote_date", "latest_close_price", "price_to_book_ratio", "distributions_per_share_12m", "dividend_yield_12m"):
        assert b[col] is None
