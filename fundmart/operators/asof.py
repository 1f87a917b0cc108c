"""Price lookups by date: backward as-of and calendar-month joins.

Spark has no native as-of join: an inequality join on ``quote_date <=
base_date`` pairs every probe with every earlier quote of its ticker.  Both
operators here turn the inequality into equi-joins on a calendar-month bucket:

* ``month_quotes`` gathers the priced daily quotes of each (ticker, month), a
  list that the calendar bounds; it is the only pass over the quotes;
* a probe finds its answer either in its own month's list or, failing that, in
  the last earlier month, found with a running ``last`` over the (ticker,
  month) table, whose size is bounded by the calendar rather than by the number
  of quotes.

Look-back is unlimited and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.operators.dedup import latest_record_dedup


def month_quotes(quotes: DataFrame) -> DataFrame:
    """(ticker, month, quotes): the days of each month that have a close, in order.

    ``quotes`` must hold at most one row per (ticker, date), as ``stg_quotes`` does.
    """
    day = F.struct(F.col("date").alias("quote_date"), F.col("close_price").cast("decimal(38,10)").alias("close_price"))
    priced = quotes.where(F.col("close_price").isNotNull())
    return priced.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(F.sort_array(F.collect_list(day)).alias("quotes"))


def month_last_quotes(months: DataFrame) -> DataFrame:
    """(ticker, month, quote_date, close_price): the last quote of each month of :func:`month_quotes`."""
    last = F.element_at("quotes", -1)
    return months.select("ticker", "month", last["quote_date"].alias("quote_date"), last["close_price"].alias("close_price"))


def asof_close(probes: DataFrame, months: DataFrame) -> DataFrame:
    """Latest non-null close on or before ``at_date`` for each distinct (ticker, at_date).

    ``months`` is what :func:`month_quotes` gives.  Returns (ticker, at_date,
    quote_date, close_price) for the probes that find a quote.
    """
    keys = probes.select("ticker", "at_date").distinct().withColumn("month", F.trunc("at_date", "month"))

    # Same month: the last day of the list on or before the probe date.
    until = F.filter("quotes", lambda q: q["quote_date"] <= F.col("at_date"))
    same_month = keys.join(months, ["ticker", "month"], "left").select("ticker", "at_date", "month", F.try_element_at(until, F.lit(-1)).alias("same"))

    # Earlier months: running last over the (ticker, month) table, probe months
    # ordered before the quote month they share so that a month never answers
    # its own probes.
    probe_months = keys.select("ticker", "month").distinct().select(
        "ticker", "month", F.lit(0).alias("kind"), F.lit(None).cast("struct<quote_date:date,close_price:decimal(38,10)>").alias("q")
    )
    data_months = months.select("ticker", "month", F.lit(1).alias("kind"), F.element_at("quotes", -1).alias("q"))
    w = Window.partitionBy("ticker").orderBy("month", "kind").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        probe_months.unionByName(data_months)
        .withColumn("prior", F.last("q", ignorenulls=True).over(w))
        .where(F.col("kind") == 0)
        .select("ticker", "month", "prior")
    )

    answered = (
        same_month.join(earlier, ["ticker", "month"], "left")
        .select("ticker", "at_date", F.coalesce(F.col("same"), F.col("prior")).alias("q"))
        .where(F.col("q").isNotNull())
    )
    return answered.select("ticker", "at_date", F.col("q.quote_date").alias("quote_date"), F.col("q.close_price").alias("close_price"))


def priority_asof_join(events: DataFrame, aliases: DataFrame, months: DataFrame) -> DataFrame:
    """Close of each (cnpj, at_date) event as of that date, best alias priority first.

    ``events`` holds (cnpj, at_date); ``aliases`` holds (cnpj, ticker,
    ticker_priority); ``months`` is what :func:`month_quotes` gives.  Any quote under a priority-1 ticker beats every
    priority-2 quote however old; within a priority the latest date wins, then
    the smallest ticker.  Returns (cnpj, at_date, quote_ticker,
    ticker_priority, quote_date, close_price) for events that find a quote.
    """
    best = aliases.groupBy("cnpj", "ticker").agg(F.min("ticker_priority").alias("ticker_priority"))
    probes = events.select("cnpj", "at_date").distinct().join(best, "cnpj")
    found = asof_close(probes.select("ticker", "at_date"), months)
    candidates = probes.join(found, ["ticker", "at_date"])
    top = latest_record_dedup(
        candidates,
        ["cnpj", "at_date"],
        [F.col("ticker_priority").asc(), F.col("quote_date").desc(), F.col("ticker").asc()],
    )
    return top.select(
        "cnpj", "at_date", F.col("ticker").alias("quote_ticker"), "ticker_priority", "quote_date", "close_price"
    )


def period_last_quote_join(reports: DataFrame, aliases: DataFrame, month_last: DataFrame, row_key: str) -> DataFrame:
    """Last close inside each report's calendar month, best alias priority first.

    ``reports`` holds (``row_key``, cnpj, month_start); all reports sharing a
    ``row_key`` compete for one answer, and a NULL key gets none.  Returns
    (``row_key``, quote_ticker, ticker_priority, quote_date, close_price).
    """
    best = aliases.groupBy("cnpj", "ticker").agg(F.min("ticker_priority").alias("ticker_priority"))
    keyed = reports.where(F.col(row_key).isNotNull()).select(row_key, "cnpj", F.col("month_start").alias("month"))
    candidates = keyed.join(best, "cnpj").join(month_last, ["ticker", "month"])
    top = latest_record_dedup(
        candidates,
        [row_key],
        [F.col("ticker_priority").asc(), F.col("quote_date").desc(), F.col("ticker").asc()],
    )
    return top.select(row_key, F.col("ticker").alias("quote_ticker"), "ticker_priority", "quote_date", "close_price")
