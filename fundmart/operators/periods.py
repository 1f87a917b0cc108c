"""Date-range operators: forward split factors, period sums, back-fills and trailing windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.operators.dedup import latest_by


def cumulative_split_factor(events: DataFrame, splits: DataFrame) -> DataFrame:
    """Product of the split factors dated on or after each (cnpj, base_date).

    ``events`` holds (cnpj, base_date) and is reduced to distinct pairs first,
    so same-day events do not multiply factors.  Every split row counts,
    repeats included.  Returns (cnpj, base_date, split_count,
    cumulative_split_factor), the factor being 1 when no split applies or the
    product underflows to 0.

    No event is paired with all later splits of its fund.  Splits are reduced
    to one product per (cnpj, month); a running product over that table,
    latest month first, gives every month the product of all later months.
    An event then multiplies the splits of its own month dated on or after it
    (an equi-join on (cnpj, month) that meets one month of splits) by the
    running product of the first later month, found with a running ``last``.
    Both window tables are bounded by the calendar, not by the data.
    """
    keys = events.select("cnpj", "base_date").distinct().withColumn("month", F.trunc("base_date", "month"))
    s = splits.select("cnpj", "split_date", F.trunc("split_date", "month").alias("month"), F.col("split_factor").cast("double").alias("f"))

    # Splits of the event's own month, on or after its base date.
    same = (
        keys.join(s, ["cnpj", "month"])
        .where(F.col("split_date") >= F.col("base_date"))
        .groupBy("cnpj", "base_date")
        .agg(F.product("f").alias("same_p"), F.count(F.lit(1)).alias("same_n"))
    )

    # Product and count of all splits from each split month onwards.
    monthly = s.groupBy("cnpj", "month").agg(F.product("f").alias("p"), F.count(F.lit(1)).alias("n"))
    onward = Window.partitionBy("cnpj").orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, 0)
    suffix = monthly.select(
        "cnpj", "month", F.lit(1).alias("kind"),
        F.struct(F.product("p").over(onward).alias("p"), F.sum("n").over(onward).alias("n")).alias("tail"),
    )
    probes = keys.select("cnpj", "month").distinct().select(
        "cnpj", "month", F.lit(0).alias("kind"), F.lit(None).cast("struct<p:double,n:bigint>").alias("tail")
    )
    # For a probe month, the first later split month: ordered latest first,
    # with probes placed before the split row of their own month so that a
    # month never answers its own probes.
    later = Window.partitionBy("cnpj").orderBy(F.col("month").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    after = (
        probes.unionByName(suffix)
        .withColumn("next", F.last("tail", ignorenulls=True).over(later))
        .where(F.col("kind") == 0)
        .select("cnpj", "month", "next")
    )

    rows = keys.join(same, ["cnpj", "base_date"], "left").join(after, ["cnpj", "month"], "left")
    count = (F.coalesce(F.col("same_n"), F.lit(0)) + F.coalesce(F.col("next.n"), F.lit(0))).cast("bigint")
    product = F.coalesce(F.col("same_p"), F.lit(1.0)) * F.coalesce(F.col("next.p"), F.lit(1.0))
    factor = F.when(count == 0, F.lit(1.0)).otherwise(F.coalesce(F.nullif(product, F.lit(0.0)), F.lit(1.0)))
    return rows.select("cnpj", "base_date", count.alias("split_count"), factor.alias("cumulative_split_factor"))


def period_sum(df: DataFrame, key: str, date_col: str, value_col: str, unit: str, out: str, count_out: str | None = None) -> DataFrame:
    """Sum of ``value_col`` per (key, first day of the ``unit`` holding ``date_col``)."""
    aggs = [F.sum(value_col).alias(out)]
    if count_out:
        aggs.append(F.count(F.lit(1)).alias(count_out))
    period = f"{unit}_start"
    return df.groupBy(key, F.trunc(date_col, unit).alias(period)).agg(*aggs)


def period_backfill(fine: DataFrame, key: str, fine_date: str, value_col: str, unit: str) -> DataFrame:
    """Latest non-null ``value_col`` of each (key, period) among the finer rows.

    ``fine_date`` must be unique per key, as a month is per fund.  Returns (key, ``<unit>_start``, ``fine_date``, ``value_col``) -- the last
    finer period inside each coarse one that carries a value.
    """
    period = f"{unit}_start"
    usable = fine.where(F.col(key).isNotNull() & F.col(value_col).isNotNull()).select(
        key, F.trunc(fine_date, unit).alias(period), fine_date, value_col
    )
    return latest_by(usable, [key, period], fine_date, [value_col]).select(key, period, fine_date, value_col)


def trailing_window_sum(events: DataFrame, anchors: DataFrame, key: str, event_key: str, date_col: str, anchor_col: str, value_col: str, months: int = 12) -> DataFrame:
    """Per anchor key, count and sum of events in ``(anchor - months, anchor]``.

    ``anchors`` holds one row per ``key``; each event joins at most one anchor,
    so the inner join never multiplies rows.  The anchor table has one row per
    key, so Spark broadcasts it when its measured size allows, and the sum
    then combines map-side before any shuffle.  Returns (key, ``anchor_col``,
    event_count, value_sum) for every anchor, with a count of 0 and a NULL
    sum when no event falls in the window.  Month ends clamp (29 February
    minus 12 months is 28 February).
    """
    a = anchors.select(key, anchor_col)
    ev = events.select(F.col(event_key).alias("__k"), date_col, value_col)
    lower = F.add_months(F.col(anchor_col), -months)
    in_window = ev.join(
        a,
        (F.col(key) == F.col("__k")) & (F.col(date_col) > lower) & (F.col(date_col) <= F.col(anchor_col)),
    )
    sums = in_window.groupBy(key).agg(F.count(F.lit(1)).alias("event_count"), F.sum(value_col).alias("value_sum"))
    return a.join(sums, key, "left").select(
        key, anchor_col, F.coalesce(F.col("event_count"), F.lit(0)).alias("event_count"), "value_sum"
    )
