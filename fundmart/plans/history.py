"""Funds over time: master records, monthly total returns and month-end indicators.

Each of these looks back from many dates at once.  None pairs a date with all
that lies before it: prices and reports are first reduced to one row per month,
and what applied at a date is then carried forward along the months of a fund,
whose number the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import normalize as N
from fundmart.operators import asof, periods
from fundmart.operators.aliases import best_alias_priority
from fundmart.operators.dedup import latest_record_dedup
from fundmart.plans import fields as FS
from fundmart.plans import staging as S
from fundmart.sources.raw import usable_docs

MASTER_ATTRIBUTES = ("ticker", "fund_name", "fund_type", "administrator", "manager", "segment", "is_active")


# --- master records ----------------------------------------------------------

def fund_master_history(raw_funds: DataFrame) -> DataFrame:
    """What each fund's master record said, from when to when; the newest period is open.

    A record takes effect when it was updated, or else loaded; a payload sent
    again counts from its first load.  Of records that take effect at the same
    time, the one loaded last counts.  Going back to earlier values opens a new period,
    and a fund's periods follow one another without gaps.
    """
    first = raw_funds.groupBy("payload").agg(F.min("loaded_at").alias("loaded_at"))
    typed = S.typed_fields(usable_docs(first), FS.FUND_FIELDS, keep=("loaded_at",)).where(F.col("cnpj").isNotNull() & F.col("ticker").isNotNull())
    versions = typed.withColumn("fund_type", N.fund_type_of(F.col("fund_type"))).withColumn(
        "valid_from", F.coalesce("updated_at", "loaded_at")
    )
    order = [F.col("loaded_at").desc(), F.col("created_at").desc_nulls_last(), F.col("ticker").asc()]
    effective = latest_record_dedup(versions, ["cnpj", "valid_from"], order)
    by_time = Window.partitionBy("cnpj").orderBy("valid_from")
    values = F.struct(*MASTER_ATTRIBUTES)
    opened = effective.withColumn("before", F.lag(values).over(by_time)).where(~values.eqNullSafe(F.col("before")))
    return opened.select("cnpj", *MASTER_ATTRIBUTES, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


# --- total returns -------------------------------------------------------------

def fund_month_closes(current: DataFrame, aliases: DataFrame, stg_quotes: DataFrame) -> DataFrame:
    """(cnpj, month, quote_date, close_price): each fund's last positive close of a month, its current ticker first."""
    month_last = asof.month_last_quotes(asof.month_quotes(stg_quotes.where("close_price > 0")))
    known = best_alias_priority(aliases.join(current.select("cnpj"), "cnpj", "left_semi"))
    order = [F.col("ticker_priority").asc(), F.col("quote_date").desc(), F.col("ticker").asc()]
    return latest_record_dedup(known.join(month_last, "ticker"), ["cnpj", "month"], order).select("cnpj", "month", "quote_date", "close_price")


def _holding_end(events: DataFrame, closes: DataFrame) -> DataFrame:
    """Add ``held_to`` to events (cnpj, date): the fund's first month close after that day, if there is one.

    It is the close of the event's own month or of the next month that has one.
    """
    events = events.withColumn("month", F.trunc("date", "month"))
    own = closes.select("cnpj", "month", F.col("quote_date").alias("own"))
    months = events.select("cnpj", "month").distinct().select("cnpj", "month", F.lit(None).cast("date").alias("close"), F.lit(1).alias("asks"))
    marks = months.unionByName(closes.select("cnpj", "month", F.col("quote_date").alias("close"), F.lit(0).alias("asks")))
    # Latest month first; a month that asks comes before its own close.
    later = Window.partitionBy("cnpj").orderBy(F.col("month").desc(), F.col("asks").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = marks.withColumn("next", F.last("close", ignorenulls=True).over(later)).where("asks = 1").select("cnpj", "month", "next")
    placed = events.join(own, ["cnpj", "month"], "left").join(following, ["cnpj", "month"])
    return placed.withColumn("held_to", F.when(F.col("own") > F.col("date"), F.col("own")).otherwise(F.col("next"))).drop("own", "next", "month")


def fund_total_returns(closes: DataFrame, distributions: DataFrame, splits: DataFrame) -> DataFrame:
    """What one share bought at a fund's last month close has become at the next one.

    ``distributions`` (cnpj, base_date, amount) are paid on the shares held at that
    day's close, before the day's ``splits`` (cnpj, split_date, split_factor)
    multiply them.  Cash is not invested again.  An event changes what is held
    linearly, so the events of a day are first added up or multiplied, and
    a month then runs over its days.
    """
    paid = distributions.groupBy("cnpj", F.col("base_date").alias("date")).agg(F.sum("amount").cast("double").alias("amount"))
    split = splits.groupBy("cnpj", F.col("split_date").alias("date")).agg(F.product(F.col("split_factor").cast("double")).alias("factor"))
    days = _holding_end(paid.join(split, ["cnpj", "date"], "full_outer"), closes).where(F.col("held_to").isNotNull())
    before = Window.partitionBy("cnpj", "held_to").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    shares = F.coalesce(F.product(F.coalesce("factor", F.lit(1.0))).over(before), F.lit(1.0))
    held = days.withColumn("cash", F.coalesce("amount", F.lit(0.0)) * shares).groupBy("cnpj", F.col("held_to").alias("quote_date")).agg(
        F.product(F.coalesce("factor", F.lit(1.0))).alias("shares"), F.sum("cash").alias("cash")
    )
    by_month = Window.partitionBy("cnpj").orderBy("month")
    months = closes.select(
        "cnpj", F.col("month").alias("month_start"),
        F.lag("quote_date").over(by_month).alias("prev_quote_date"), F.lag("close_price").over(by_month).alias("prev_close_price"),
        "quote_date", "close_price",
    ).where(F.col("prev_quote_date").isNotNull())
    rows = months.join(held, ["cnpj", "quote_date"], "left")
    shares, cash = F.coalesce("shares", F.lit(1.0)), F.coalesce("cash", F.lit(0.0))
    worth = shares * F.col("close_price").cast("double") + cash
    return rows.select(
        "cnpj", "month_start", "prev_quote_date", "prev_close_price", "quote_date", "close_price",
        shares.alias("shares_held"), cash.alias("distributions_received"), (worth / F.col("prev_close_price").cast("double")).alias("return_factor"),
    )


# --- month-end indicators ------------------------------------------------------

def _months_before(date: Column) -> Column:
    return F.add_months(date, -12)


def trailing_distributions_as_of(anchors: DataFrame, distributions: DataFrame, splits: DataFrame) -> DataFrame:
    """Distributions of the twelve months up to each (ticker, day), per share as it was on that day.

    ``distributions`` holds (cnpj, current_ticker, base_date, amount).  A
    distribution meets the days of the thirteen months from its own on through an
    equi-join.  Splits from its base date until before the day count: the product
    of all from the base date on, over that of all from the day on.
    """
    anchors = anchors.select("ticker", "day").distinct().withColumn("month", F.trunc("day", "month"))
    paid = distributions.groupBy("cnpj", F.col("current_ticker").alias("ticker"), "base_date").agg(F.sum("amount").cast("double").alias("amount"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(12))).alias("ahead")
    spread = paid.select("*", ahead).withColumn("month", F.expr("add_months(trunc(base_date, 'month'), ahead)")).drop("ahead")
    pairs = spread.join(anchors, ["ticker", "month"]).where((F.col("base_date") > _months_before(F.col("day"))) & (F.col("base_date") <= F.col("day")))
    # Only funds with splits need factors.
    dates = pairs.select("cnpj", F.explode(F.array("base_date", "day")).alias("base_date")).join(splits.select("cnpj"), "cnpj", "left_semi")
    factors = periods.cumulative_split_factor(dates, splits).select("cnpj", "base_date", F.col("cumulative_split_factor").alias("since"))
    later = factors.select("cnpj", F.col("base_date").alias("day"), F.col("since").alias("later"))
    factor = F.coalesce(F.col("since") / F.col("later"), F.lit(1.0))
    rows = pairs.join(factors, ["cnpj", "base_date"], "left").join(later, ["cnpj", "day"], "left")
    return rows.groupBy("ticker", "day").agg(F.sum(F.col("amount") * factor).alias("distributions_per_share_12m"))


def fund_indicators_history(
    dim: DataFrame, aliases: DataFrame, months: DataFrame, metrics: DataFrame, distributions: DataFrame, splits: DataFrame
) -> DataFrame:
    """Each fund's close, price to book and trailing yield at the end of every month, as they stood then.

    A month counts if the fund reported for it or was quoted in it under any of
    its tickers.  What is dated after a month's end never changes its row.
    """
    funds = dim.select("cnpj", "ticker")
    reported = metrics.where(F.col("cnpj").isNotNull()).select("cnpj", F.col("month_start").alias("month"), "book_value_per_share")
    quoted = aliases.select("cnpj", "ticker").distinct().join(months.select("ticker", "month"), "ticker").select("cnpj", "month")
    ends = reported.select("cnpj", "month").unionByName(quoted).distinct().join(funds, "cnpj")

    report = F.when(F.col("reported"), F.struct(F.col("month").alias("latest_month_start"), "book_value_per_share"))
    so_far = Window.partitionBy("cnpj").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = ends.join(reported.withColumn("reported", F.lit(True)), ["cnpj", "month"], "left").select(
        "cnpj", "ticker", F.last_day("month").alias("month_end"), F.last(report, ignorenulls=True).over(so_far).alias("report")
    )

    priced = asof.priority_asof_join(rows.select("cnpj", F.col("month_end").alias("at_date")), aliases, months).select(
        "cnpj", F.col("at_date").alias("month_end"), F.col("quote_date").alias("latest_quote_date"), F.col("close_price").alias("latest_close_price")
    )
    rows = rows.join(priced, ["cnpj", "month_end"], "left")
    anchors = rows.where(F.col("latest_quote_date").isNotNull()).select("ticker", F.col("latest_quote_date").alias("day"))
    trailing = trailing_distributions_as_of(anchors, distributions, splits).withColumnRenamed("day", "latest_quote_date")
    close, book = F.col("latest_close_price"), F.col("report.book_value_per_share")
    return rows.join(trailing, ["ticker", "latest_quote_date"], "left").select(
        "cnpj", "ticker", "month_end", "latest_quote_date", "latest_close_price", "report.latest_month_start", "report.book_value_per_share",
        N.guarded_ratio(close, book, num_positive=True).alias("price_to_book_ratio"),
        "distributions_per_share_12m",
        N.guarded_ratio(F.col("distributions_per_share_12m"), close).alias("dividend_yield_12m"),
    )
