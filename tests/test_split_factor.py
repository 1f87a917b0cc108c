"""The bucketed split-factor operator against a direct product over all later splits."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fundmart.operators.periods import cumulative_split_factor


def test_split_factor_matches_direct_product(spark):
    rng = random.Random(7)
    start = dt.date(2020, 1, 1)
    splits = []
    for cnpj in ("A", "B", "C"):
        for _ in range(12):
            day = start + dt.timedelta(days=rng.randrange(0, 900))
            splits.append((cnpj, day, rng.choice([2.0, 0.5, 4.0, 0.25, 10.0, 0.1, 3.0])))
    splits.append(splits[0])  # a repeated split counts twice
    events = [(c, start + dt.timedelta(days=rng.randrange(-30, 960))) for c in ("A", "B", "C", "D") for _ in range(40)]
    events += [(c, d) for c, d, _ in splits[:5]]  # base dates on a split day
    s_df = spark.createDataFrame(splits, "cnpj string, split_date date, split_factor double")
    e_df = spark.createDataFrame(events, "cnpj string, base_date date")
    got = {(r["cnpj"], r["base_date"]): (r["split_count"], r["cumulative_split_factor"]) for r in cumulative_split_factor(e_df, s_df).collect()}
    assert len(got) == len(set(events))
    for (cnpj, base), (count, factor) in got.items():
        applying = [f for c, d, f in splits if c == cnpj and d >= base]
        product = 1.0
        for f in applying:
            product *= f
        assert count == len(applying)
        assert factor == pytest.approx(product if applying else 1.0, rel=1e-12)
