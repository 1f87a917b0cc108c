"""The nightly run against rebuilt tables that are compared row by row in Python."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fundmart.plans.build import store_for
from fundmart.plans.incremental import window_feeds
from fundmart.plans.models import GOLD_MODELS, Models
from fundmart.plans.nightly import GOLD_KEYS, nightly_refresh
from fundmart.sources.raw import Feeds


def rows_by_key(table, keys):
    rows = [r.asDict() for r in table.collect()]
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def equal(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and a == pytest.approx(b, rel=1e-9, abs=0))


def test_changes_match_a_comparison_of_rebuilt_tables(spark, data_dir, tmp_path):
    zone = os.path.join(data_dir, "odd")
    feeds, since = Feeds(spark, zone), dt.datetime(2023, 1, 1)
    report = {r["table_name"]: tuple(r)[1:] for r in nightly_refresh(spark, zone, since, str(tmp_path)).collect()}
    old, new = Models(window_feeds(feeds, None, since), materialize=True), Models(feeds, materialize=True)
    store = store_for(spark, zone, str(tmp_path))
    assert report.keys() == set(GOLD_MODELS)
    for name, keys in GOLD_KEYS.items():
        before, after = rows_by_key(old.model(name), keys), rows_by_key(new.model(name), keys)
        both = before.keys() & after.keys()
        same = sum(all(equal(before[k][c], after[k][c]) for c in after[k]) for k in both)
        assert report[name] == (len(after.keys() - both), len(before.keys() - both), len(both) - same, same), name
        published = rows_by_key(store.read(name), keys)
        assert published.keys() == after.keys()
        assert all(equal(published[k][c], after[k][c]) for k in after for c in after[k]), name
    again = {r["table_name"]: tuple(r)[1:] for r in nightly_refresh(spark, zone, since, str(tmp_path)).collect()}
    assert again == {name: (0, 0, 0, added + changed + kept) for name, (added, _, changed, kept) in report.items()}
