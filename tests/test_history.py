"""Fund histories and returns against plain loops over the staged rows.

The feeds are made up for the tests: a few funds that change ticker, split often
and pay on the same days, with prices that are missing for months.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import random

import pytest

from fundmart.plans import history as H
from fundmart.plans.models import Models
from fundmart.sources import raw as R
from helpers import feeds

START = dt.date(2022, 1, 1)
FUNDS = {"1": "AAAA11", "2": "BBBB11", "3": "CCCC11"}


def day(n: int) -> str:
    return (START + dt.timedelta(days=n)).isoformat()


@pytest.fixture(scope="module")
def tables() -> dict[str, list[str | None]]:
    draw = random.Random(11)
    former = {"1": "OLDA11", "2": "OLDB11"}
    quotes = []
    for ticker, share in (("AAAA11", 0.2), ("OLDA11", 0.3), ("OLDB11", 0.1), ("CCCC11", 0.02), ("ZZZZ11", 0.1)):
        quotes += [
            {"ticker": ticker, "date": day(n), "close": draw.choice([None, 0, -1, *range(5, 30)])}
            for n in range(900) if draw.random() < share and not 200 < n < 280
        ]
    paid = [
        {"id": str(i), "doc_id": str(i), "cnpj": c, "ticker": FUNDS[c], "data_base": day(draw.randrange(0, 900, 5)), "valor": draw.randint(1, 9) / 10}
        for i, c in enumerate(draw.choices("123", k=250))
    ]
    splits = [{"id": str(i), "cnpj": draw.choice("12"), "split_date": day(draw.randrange(0, 900, 5)), "factor": draw.choice([2, 0.5, 3])} for i in range(25)]
    reports = [
        {"id": f"r{c}{m}", "cnpj": c, "ticker": FUNDS[c], "competencia": f"2023-{m:02}-01", "vp_cota": draw.choice([None, 8, 12])}
        for c in "123" for m in draw.sample(range(1, 13), 6)
    ]
    rows = {
        R.FUNDS: [{"id": c, "cnpj": c, "ticker": t, "updated_at": "2022-01-01 00:00:00"} for c, t in FUNDS.items()],
        R.TICKER_HISTORY: [{"id": c, "cnpj": c, "ticker": t} for c, t in former.items()],
        R.QUOTES: quotes, R.DISTRIBUTIONS: paid, R.SPLITS: splits, R.FII_MONTHLY: reports,
    }
    return {name: [json.dumps(r) for r in found] for name, found in rows.items()}


@pytest.fixture(scope="module")
def models(spark, tables) -> Models:
    return Models(feeds(spark, tables), materialize=True)


@pytest.fixture(scope="module")
def staged(models) -> dict[str, list]:
    names = ("current_funds", "ticker_alias_map", "stg_quotes", "matched_distributions", "stg_splits", "monthly_reports")
    return {name: models.model(name).collect() for name in names}


def month_end(d: dt.date) -> dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def year_before(d: dt.date) -> dt.date:
    return d.replace(year=d.year - 1, day=min(d.day, calendar.monthrange(d.year - 1, d.month)[1]))


def best_quote(staged, cnpj, accept):
    """(date, close) under the fund's current ticker, else under its former ones: latest date, then smallest ticker."""
    for priority in (1, 2):
        known = {a["ticker"] for a in staged["ticker_alias_map"] if a["cnpj"] == cnpj and a["ticker_priority"] == priority}
        found = [q for q in staged["stg_quotes"] if q["ticker"] in known and q["close_price"] is not None and accept(q)]
        if found:
            best = min(found, key=lambda q: (-q["date"].toordinal(), q["ticker"]))
            return best["date"], best["close_price"]
    return None


def test_total_returns_equal_a_replay_of_events(models, staged):
    closes = H.fund_month_closes(models.current_funds, models.ticker_alias_map, models.stg_quotes)
    found = {(r["cnpj"], r["month_start"]): tuple(r)[2:] for r in H.fund_total_returns(closes, models.matched_distributions, models.stg_splits).collect()}
    expected = {}
    for cnpj in FUNDS:
        previous = None
        for month in sorted({q["date"].replace(day=1) for q in staged["stg_quotes"]}):
            quote = best_quote(staged, cnpj, lambda q: q["date"].replace(day=1) == month and q["close_price"] > 0)
            if quote and previous:
                events = [(d["base_date"], 0, d["amount"]) for d in staged["matched_distributions"] if d["cnpj"] == cnpj]
                events += [(s["split_date"], 1, s["split_factor"]) for s in staged["stg_splits"] if s["cnpj"] == cnpj]
                shares, cash = 1.0, 0.0
                for _, is_split, value in sorted(e for e in events if previous[0] <= e[0] < quote[0]):
                    shares, cash = (shares * float(value), cash) if is_split else (shares, cash + shares * float(value))
                total = (shares * float(quote[1]) + cash) / float(previous[1])
                expected[cnpj, month] = (*previous, *quote, pytest.approx(shares), pytest.approx(cash), pytest.approx(total))
            previous = quote or previous
    assert len(expected) > 30 and found == expected


def test_month_end_indicators_stand_as_they_were(models, staged):
    args = models.dim_funds, models.ticker_alias_map, models.month_quotes, models.monthly_reports, models.matched_distributions, models.stg_splits
    found = {(r["cnpj"], r["month_end"]): r for r in H.fund_indicators_history(*args).collect()}
    expected = set()
    for cnpj, ticker in FUNDS.items():
        known = {a["ticker"] for a in staged["ticker_alias_map"] if a["cnpj"] == cnpj}
        reports = {r["month_start"]: r["book_value_per_share"] for r in staged["monthly_reports"] if r["cnpj"] == cnpj}
        ends = {month_end(q["date"]) for q in staged["stg_quotes"] if q["ticker"] in known and q["close_price"] is not None}
        for end in ends | {month_end(m) for m in reports}:
            expected.add((cnpj, end))
            row = found[cnpj, end]
            date, close = best_quote(staged, cnpj, lambda q: q["date"] <= end) or (None, None)
            assert (row["latest_quote_date"], row["latest_close_price"]) == (date, close)
            latest = max((m for m in reports if m <= end), default=None)
            book = reports.get(latest)
            assert (row["latest_month_start"], row["book_value_per_share"]) == (latest, book)
            paid = []
            for d in staged["matched_distributions"]:
                if date and d["current_ticker"] == ticker and year_before(date) < d["base_date"] <= date:
                    amount = float(d["amount"])
                    for s in staged["stg_splits"]:
                        if s["cnpj"] == d["cnpj"] and d["base_date"] <= s["split_date"] < date:
                            amount *= float(s["split_factor"])
                    paid.append(amount)
            assert row["distributions_per_share_12m"] == (pytest.approx(sum(paid)) if paid else None)
            priced = close is not None and close > 0
            assert row["price_to_book_ratio"] == (pytest.approx(float(close / book)) if priced and book else None)
            assert row["dividend_yield_12m"] == (pytest.approx(sum(paid) / float(close)) if priced and paid else None)
    assert len(expected) > 40 and found.keys() == expected


def test_later_rows_do_not_change_earlier_month_ends(spark, models, tables):
    """Without all that is dated after 2023-06-30, the rows up to then stay as they are."""
    def dated(row: str) -> str:
        fields = json.loads(row)
        return next((fields[k] for k in ("date", "data_base", "split_date", "competencia") if k in fields), "")

    earlier = Models(feeds(spark, {name: [r for r in rows if dated(r) <= "2023-06-30"] for name, rows in tables.items()}), materialize=True)
    rows = []
    for m in (models, earlier):
        args = m.dim_funds, m.ticker_alias_map, m.month_quotes, m.monthly_reports, m.matched_distributions, m.stg_splits
        found = H.fund_indicators_history(*args).where("month_end <= '2023-06-30'").orderBy("cnpj", "month_end").collect()
        rows.append([tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in found])
    assert len(rows[0]) > 20 and len(rows[0]) == len(rows[1])
    assert [tuple(getattr(v, "expected", v) for v in r) for r in rows[1]] == rows[0]


def test_master_periods(spark):
    def record(name: str | None, updated: str | None, **more) -> str:
        return json.dumps({"cnpj": "1", "ticker": "AAAA11", "name": name, "updated_at": updated, **more})

    first = record("Old", "2022-01-01 00:00:00")
    payloads = [
        first, record("New", "2022-03-01 00:00:00"), record("New", "2022-04-01 00:00:00"), record("Old", "2022-05-01 00:00:00"),
        record("Lost", "2022-06-01 00:00:00"), record(None, "2022-06-01 00:00:00"), first, record("Loaded", None), None, "[]", "{",
        json.dumps({"cnpj": "", "ticker": "BBBB11", "is_active": "false", "updated_at": "2022-01-01 00:00:00"}),
    ]
    found = H.fund_master_history(feeds(spark, {R.FUNDS: payloads}).raw(R.FUNDS)).orderBy("cnpj", "valid_from").collect()
    loaded = dt.datetime(2024, 1, 1, 0, 0, 7)
    ends = [dt.datetime(2022, m, 1) for m in (1, 3, 5, 6)] + [loaded, None]
    assert [(r["fund_name"], r["valid_from"], r["valid_to"]) for r in found[1:]] == list(zip(["Old", "New", "Old", None, "Loaded"], ends, ends[1:]))
    assert (found[0]["cnpj"], found[0]["is_active"], found[0]["valid_to"]) == ("", False, None)
