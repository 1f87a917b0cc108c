"""Identity operators: which tickers a fund is known by.

A fund (keyed by cnpj) has one current ticker and any number of former ones.
Price lookups try the current ticker first (priority 1) and the former ones
after it (priority 2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT = 1
FORMER = 2


def priority_alias_union(current: DataFrame, history: DataFrame) -> DataFrame:
    """(cnpj, ticker, ticker_priority): current tickers at 1 stacked on former ones at 2.

    Repeats are kept: a former ticker listed twice appears twice, and a current
    ticker also present in the history appears with both priorities.
    """
    cur = current.select("cnpj", "ticker", F.lit(CURRENT).cast("int").alias("ticker_priority"))
    old = history.select("cnpj", "ticker", F.lit(FORMER).cast("int").alias("ticker_priority"))
    return cur.unionByName(old)


def best_alias_priority(aliases: DataFrame) -> DataFrame:
    """One row per (cnpj, ticker) with its best (lowest) priority."""
    return aliases.groupBy("cnpj", "ticker").agg(F.min("ticker_priority").alias("ticker_priority"))


def known_code_flag(events: DataFrame, current: DataFrame, history: DataFrame, code_col: str) -> DataFrame:
    """Add ``current_ticker`` and ``fund_type`` of the event's fund and a ``code_known`` flag.

    ``code_known`` is true when the event's trading code is NULL, equals the
    fund's current ticker, or is one of the fund's former tickers.  Events
    whose cnpj is not a current fund get a NULL ``current_ticker``.  The former
    tickers are reduced to distinct (cnpj, ticker) pairs first so the left join
    never multiplies events.
    """
    fund = current.select("cnpj", F.col("ticker").alias("current_ticker"), "fund_type")
    former = history.select("cnpj", F.col("ticker").alias(code_col)).distinct().withColumn("__former", F.lit(True))
    joined = events.join(fund, "cnpj", "left").join(former, ["cnpj", code_col], "left")
    code = F.col(code_col)
    known = code.isNull() | (code == F.col("current_ticker")) | F.col("__former").isNotNull()
    return joined.withColumn("code_known", known).drop("__former")
