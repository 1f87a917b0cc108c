"""Building small raw feeds in tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundmart.sources import raw as R

LOADED = dt.datetime(2024, 1, 1)


def feed(spark: SparkSession, payloads: list[str | None], start: dt.datetime = LOADED) -> DataFrame:
    """A raw feed of the given payloads, loaded one second apart."""
    rows = [(p, start + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, R.RAW_SCHEMA)


def feeds(spark: SparkSession, tables: dict[str, list[str | None]]) -> R.Feeds:
    """A :class:`Feeds` over in-memory raw tables; missing feeds are empty."""
    overrides = {name: feed(spark, tables.get(name, [])) for name in R.RAW_FEEDS}
    return R.Feeds(spark, "unused", overrides=overrides)
