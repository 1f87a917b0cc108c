"""Top-1-per-key operators.

``latest_record_dedup`` keeps one version per key with ``row_number() == 1``.
Spark plans this as a *partial* ``WindowGroupLimit`` before the shuffle and a
final one after it, so a key re-published millions of times is cut down to at
most one row per map task before any data moves; a hot key never gathers its
raw versions in a single task.

``latest_by`` is the short form for "the row with the greatest X per key".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_record_dedup(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (give NULL placement explicitly).

    Rows that tie on every ordering column are interchangeable; which one is
    kept is then up to Spark.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_by(df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """For each key, the values of the row with the greatest ``order_col``.

    ``order_col`` must be unique within a key (a date per ticker, a month per
    fund) and not null.  The rows are read once, and each map task passes on one of a key.
    """
    return latest_record_dedup(df.select(*keys, order_col, *value_cols), keys, [F.col(order_col).desc()])


def newest_first(*cols: str) -> list[Column]:
    """Descending order with NULLs last for each column, the usual recency order."""
    return [F.col(c).desc_nulls_last() for c in cols]
