"""Values at the edge of what staging accepts; all rows are made up for the tests."""

from __future__ import annotations

import json
from decimal import Decimal

from fundmart.plans.models import Models
from fundmart.sources import raw as R
from helpers import feeds


def test_dates_with_a_line_break_and_huge_book_values(spark):
    def report(name: str, **fields) -> str:
        return json.dumps({"id": name, "cnpj": "1", "ticker": "AAAA11", "competencia": "2024-01-05", **fields})

    reports = [
        report("huge", vp_cota="1" + "0" * 27, pl=1, numero_cotas=4), report("exact", pl="20000000000000001", numero_cotas=7),
        report("broken", competencia="2024-01-05\n"), report("stamp", updated_at="2024-01-05 10:00:00\n"),
    ]
    found = {r["report_id"]: r for r in Models(feeds(spark, {R.FII_MONTHLY: reports})).stg_monthly_reports.collect()}
    assert found.keys() == {"huge", "exact", "stamp"}
    assert found["exact"]["book_value_per_share"] == Decimal("2857142857142857.285714285714")
    assert found["stamp"]["updated_at"] is None
