"""Reading the raw landing-zone feeds.

Every raw feed has the same two columns: ``payload`` (one JSON document as
text) and ``loaded_at`` (when the landing zone received the row).  The JSON is
parsed once into a ``VariantType`` column named ``doc``; all typed fields are
then read from that column with variant paths, which Spark evaluates in the
JVM without a Python round trip.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.functions.payload import project_once

RAW_SCHEMA = "payload string, loaded_at timestamp_ntz"

FUNDS = "raw_funds"
QUOTES = "raw_quotes"
DISTRIBUTIONS = "raw_distributions"
SPLITS = "raw_splits"
TICKER_HISTORY = "raw_ticker_history"
FII_MONTHLY = "raw_fii_monthly"
FIAGRO_MONTHLY = "raw_fiagro_monthly"
FII_QUARTERLY = "raw_fii_quarterly"
QUALITY_RULES = "quality_rules"

RAW_FEEDS = (FUNDS, QUOTES, DISTRIBUTIONS, SPLITS, TICKER_HISTORY, FII_MONTHLY, FIAGRO_MONTHLY, FII_QUARTERLY)

PARSE_PARTITIONS_CONF = "spark.fundmart.parsePartitions"

# Why a raw row cannot be used.
ISSUE_NULL = "null"
ISSUE_MALFORMED = "malformed"
ISSUE_NOT_OBJECT = "not_object"


def spread(df: DataFrame) -> DataFrame:
    """Deal a feed's rows over as many partitions as ``spark.fundmart.parsePartitions`` says, if it is set.

    Parsing JSON costs far more than moving its text, so this helps where a
    feed is stored as few large row groups, which one task each would parse.
    Feeds of many files need no such shuffle.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its fixed two-column schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read any table stored as ``<root>/<name>.parquet`` with its own schema."""
    return spark.read.parquet(table_path(root, name))


def payload_issue(payload: Column, doc: Column) -> Column:
    """'null', 'malformed' or 'not_object' for an unusable payload, else NULL.

    ``try_parse_json`` yields NULL for invalid JSON, which includes empty or
    truncated text and objects repeating a key.  A valid document that does
    not start with ``{`` is an array, string, number or literal.
    """
    return (
        F.when(payload.isNull(), F.lit(ISSUE_NULL))
        .when(doc.isNull(), F.lit(ISSUE_MALFORMED))
        .when(~payload.rlike(r"^\s*\{"), F.lit(ISSUE_NOT_OBJECT))
    )


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Add the parsed document ``doc`` and the ``payload_issue`` of each raw row.

    The payload is parsed once per row, however many later filters and
    fields read the document.
    """
    with_doc = project_once(raw, raw.columns, [F.try_parse_json("payload").alias("doc")])
    return with_doc.withColumn("payload_issue", payload_issue(F.col("payload"), F.col("doc")))


def usable_docs(raw: DataFrame) -> DataFrame:
    """Raw rows whose payload is a JSON object, with the parsed ``doc`` column."""
    return parse_payloads(raw).where(F.col("payload_issue").isNull()).drop("payload_issue")


class Feeds:
    """The eight raw feeds and the rule table found under one root folder.

    Staging reads each feed through :meth:`docs`, so a feed is parsed once per
    plan; callers that reuse a feed across many actions can pass a
    pre-filtered or persisted DataFrame through ``overrides``.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return spread(read_raw(self.spark, self.root, name))

    def docs(self, name: str) -> DataFrame:
        return usable_docs(self.raw(name))

    def quality_rules(self) -> DataFrame:
        if QUALITY_RULES in self._overrides:
            return self._overrides[QUALITY_RULES]
        return read_table(self.spark, self.root, QUALITY_RULES)
