"""The fund market as a whole: segments, indices, and payments counted twice."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
ALL_FUNDS = "ALL"

# Accented Latin capitals and the letters below their marks.
_ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)) if unicodedata.decomposition(chr(c))[:1].isdigit()}


def plain_capitals(text: Column) -> Column:
    """Text trimmed, in upper case and without accent marks; NULL if nothing is left."""
    bare = F.regexp_replace(F.translate(F.upper(text), "".join(_ACCENTED), "".join(_ACCENTED.values())), r"\p{M}", "")
    return F.nullif(F.btrim(bare, F.lit(BLANKS)), F.lit(""))


def segment_monthly_overview(metrics: DataFrame, current: DataFrame, distributions: DataFrame) -> DataFrame:
    """Funds, net worth, investors, price to book and distribution yield by month, fund type and segment.

    Both ratios are over funds with a price, shares and a positive net worth,
    weighted by market value.  Amounts count as announced.
    """
    funds = current.select("cnpj", "fund_type", plain_capitals(F.col("segment")).alias("segment"))
    paid = distributions.groupBy("cnpj", F.trunc("base_date", "month").alias("month_start")).agg(F.sum("amount").cast("double").alias("paid"))
    price, shares, worth = (F.col(c).cast("double") for c in ("close_price", "share_count", "net_worth"))
    valued = (price > 0) & (shares > 0) & (worth > 0)
    rows = metrics.drop("fund_type").join(funds, "cnpj").join(paid, ["cnpj", "month_start"], "left")
    value = F.sum(F.when(valued, price * shares))
    return rows.groupBy("month_start", "fund_type", "segment").agg(
        F.count(F.lit(1)).alias("funds"),
        F.sum("net_worth").cast("double").alias("net_worth"),
        F.sum("shareholder_count").cast("double").alias("shareholder_count"),
        (value / F.sum(F.when(valued, worth))).alias("price_to_book_ratio"),
        (F.sum(F.when(valued, shares * F.coalesce("paid", F.lit(0.0)))) / value).alias("distribution_yield"),
    )


def fund_market_index(returns: DataFrame, reports: DataFrame, current: DataFrame) -> DataFrame:
    """Monthly total-return indices of all funds and of each fund type, weighted by market value a month before."""
    earlier = F.add_months("month_start", -1)
    held = reports.where("share_count > 0").select("cnpj", F.col("month_start").alias("before"), F.col("share_count").cast("double").alias("shares"))
    counted = (
        returns.where(F.trunc("prev_quote_date", "month") == earlier).withColumn("before", earlier)
        .join(held, ["cnpj", "before"]).join(current.select("cnpj", "fund_type"), "cnpj")
        .withColumn("weight", F.col("prev_close_price").cast("double") * F.col("shares"))
    )
    months = counted.withColumn("index_name", F.explode(F.array("fund_type", F.lit(ALL_FUNDS)))).groupBy("index_name", "month_start").agg(
        F.count(F.lit(1)).alias("funds"), F.sum("weight").alias("market_value"),
        F.sum(F.col("weight") * F.col("return_factor")).alias("grown"), F.max("return_factor").alias("only"),
    )
    factor = F.when(F.col("funds") == 1, F.col("only")).otherwise(F.col("grown") / F.col("market_value"))
    so_far = Window.partitionBy("index_name").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("return_factor", factor).select(
        "index_name", "month_start", "funds", "market_value", "return_factor", (100 * F.product("return_factor").over(so_far)).alias("index_level")
    )


def distribution_double_counts(yields: DataFrame, versions: DataFrame) -> DataFrame:
    """Payments that several distribution rows announce, and by how much the older rows overstate them.

    ``versions`` gives each distribution_key its updated_at and created_at.
    """
    payment = ["cnpj", "base_date", "distribution_type"]
    rows = yields.withColumn("distribution_type", plain_capitals(F.col("distribution_type"))).join(
        versions.select("distribution_key", "updated_at", "created_at"), "distribution_key"
    )
    newest = [F.col("updated_at").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("distribution_id").desc_nulls_first(), F.col("distribution_key").desc()]
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy(*payment).orderBy(*newest)))
    first = F.col("place") == 1
    return ranked.groupBy(*payment).agg(
        F.count(F.lit(1)).alias("distributions"),
        F.max(F.when(first, F.col("distribution_key"))).alias("newest_key"),
        F.max(F.when(first, F.col("adjusted_amount"))).alias("newest_amount"),
        F.sum(F.when(~first, F.col("adjusted_amount"))).alias("excess_amount"),
    ).where("distributions > 1")
