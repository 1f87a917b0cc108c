"""Loading extracts, text files with one JSON document a line, into stored raw tables.

Every line becomes a row, whatever it holds: empty, cut off and repeated lines are
kept for the quarantine.  The lines of all feeds are written first and become
visible table by table, each at once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.sources.publish import TableStore
from fundmart.sources.raw import RAW_FEEDS, RAW_SCHEMA, Feeds, parse_payloads

REPLACE, APPEND = "replace", "append"


def read_extract(spark: SparkSession, path: str, loaded_at: dt.datetime) -> DataFrame:
    """The lines of a file or folder as raw rows, unchanged; none if there is no such path."""
    try:
        lines = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RAW_SCHEMA)
    return lines.select(F.col("value").alias("payload"), F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))


def load_extracts(spark: SparkSession, folder: str, store: TableStore, mode: str = REPLACE, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load ``<folder>/<feed>.jsonl`` of every raw feed into ``store``; returns (table_name, rows_loaded, unusable_rows).

    ``replace`` leaves exactly the extract's rows in each table, ``append`` keeps
    earlier ones.  All rows of a load carry one load time, by default now in UTC.
    """
    if mode not in (REPLACE, APPEND):
        raise ValueError(f"mode must be {REPLACE!r} or {APPEND!r}, not {mode!r}")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    staged, counts = [], []
    for name in RAW_FEEDS:
        base = store.current(name) if mode == APPEND else None
        new = store.stage(read_extract(spark, f"{folder}/{name}.jsonl", loaded_at), name)
        staged.append((store.stage_parts(new, base), base))
        issues = parse_payloads(store.open(new)).agg(F.count(F.lit(1)).alias("rows_loaded"), F.count("payload_issue").alias("unusable_rows"))
        counts.append(issues.select(F.lit(name).alias("table_name"), "rows_loaded", "unusable_rows"))
    for version, base in staged:
        if mode == APPEND:
            store.commit(version, loaded_at, after=base)
        else:
            store.commit(version, loaded_at)
    return reduce(DataFrame.unionByName, counts)


def loaded_feeds(spark: SparkSession, folder: str, store: TableStore) -> Feeds:
    """The stored raw tables as feeds for the models; the rule table comes from ``folder``."""
    return Feeds(spark, folder, overrides={name: store.read(name) for name in RAW_FEEDS})
