"""Graph clusters and payload quarantine against plain-Python versions."""

from __future__ import annotations

import collections
import json
import os

import pytest

from fundmart.operators.graph import identity_clusters
from fundmart.plans.models import Models
from fundmart.sources.raw import Feeds


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def zone(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_identity_clusters_match_union_find(spark, zone):
    m = Models(Feeds(spark, zone))
    links = m.stg_funds.select("cnpj", "ticker").unionByName(m.stg_ticker_history.select("cnpj", "ticker"))
    pairs = {(r["cnpj"], r["ticker"]) for r in links.collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, t in pairs:
        a, b = find(("cnpj", c)), find(("ticker", t))
        if a != b:
            parent[a] = b
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        cnpjs = [v for k, v in nodes if k == "cnpj"]
        tickers = [v for k, v in nodes if k == "ticker"]
        for kind, value in nodes:
            expected[(kind, value)] = (min(cnpjs), len(cnpjs), len(tickers))
    got = {
        (r["node_kind"], r["node"]): (r["cluster_id"], r["cluster_funds"], r["cluster_tickers"])
        for r in identity_clusters(links).collect()
    }
    assert got == expected


def _reason(payload):
    if payload is None:
        return "null"

    def no_repeats(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(payload, object_pairs_hook=no_repeats, parse_constant=no_constants)
    except ValueError:
        return "malformed"
    return None if isinstance(doc, dict) else "not_object"
