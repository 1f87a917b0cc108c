"""Bronze layer: typed views over the raw feeds.

Each ``stg_*`` function takes the usable raw rows of its feed (columns
``payload``, ``loaded_at`` and the parsed ``doc``, see
:func:`fundmart.sources.raw.usable_docs`) and returns the typed rows.  They are
plain column projections and filters, so Catalyst fuses each into a single
scan-project-filter stage; ``stg_quotes`` adds one deduplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.functions import normalize as N
from fundmart.functions import payload as P
from fundmart.operators.dedup import latest_record_dedup, newest_first
from fundmart.plans import fields as FS

STG_FUNDS_COLUMNS = (
    "fund_id", "cnpj", "ticker", "fund_name", "fund_type", "administrator", "manager", "segment",
    "is_active", "created_at", "updated_at",
)
STG_QUOTES_COLUMNS = (
    "ticker", "date", "open_price", "high_price", "low_price", "close_price", "financial_volume",
    "trade_count", "created_at", "updated_at",
)
STG_DISTRIBUTIONS_COLUMNS = (
    "distribution_id", "doc_id", "cnpj", "ticker", "trading_code", "base_date", "payment_date", "amount",
    "distribution_type", "document_status", "is_active", "created_at", "updated_at",
)
STG_SPLITS_COLUMNS = ("split_id", "cnpj", "split_date", "split_factor", "created_at", "updated_at")
STG_TICKER_HISTORY_COLUMNS = (
    "ticker_history_id", "cnpj", "ticker", "valid_from", "valid_to", "created_at", "updated_at",
)
STG_MONTHLY_COLUMNS = (
    "report_id", "fund_type", "cnpj", "ticker", "month_start", "net_worth", "shareholder_count",
    "share_count", "book_value_per_share", "created_at", "updated_at",
)
STG_QUARTERLY_COLUMNS = (
    "report_id", "cnpj", "ticker", "quarter_start", "ffo", "net_income", "net_worth", "created_at",
    "updated_at",
)

# Version order of daily bars: newest audit stamps, then the fullest bar.
QUOTE_VERSION_ORDER = ("updated_at", "created_at", "financial_volume", "trade_count", "close_price")


def typed_fields(docs: DataFrame, fields: tuple[FS.Field, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Project every declared field out of the ``doc`` column, each evaluated once per row.

    All top-level keys are read out of the document in one pass first.
    """
    numbers = frozenset(k for f in fields if f.kind == FS.NUMBER for k in f.keys if "." not in k)
    others = frozenset(k for f in fields for k in f.keys if "." not in k) - numbers
    keys = P.ReadKeys("doc", "read_keys", texts=others, values=numbers)
    nested = any("." in k for f in fields for k in f.keys)
    docs = P.project_once(docs, tuple(dict.fromkeys((*keep, "doc") if nested else keep)), [keys.read()])
    return P.project_once(docs, keep, [f.column(keys).alias(f.name) for f in fields])


def report_status_ok(doc: str) -> Column:
    """Report documents count when their status is missing or 'A' and no extraction error is set."""
    status = P.value_text(doc, FS.REPORT_STATUS_KEY)
    error_set = P.is_present(doc, FS.EXTRACTION_ERROR_KEY) & ~P.is_json_null(doc, FS.EXTRACTION_ERROR_KEY)
    return (status.isNull() | (status == "A")) & ~error_set


def stg_funds(docs: DataFrame) -> DataFrame:
    """Every version of the fund master records, typed; rows need cnpj and ticker."""
    typed = typed_fields(docs, FS.FUND_FIELDS).withColumn("fund_type", N.fund_type_of(F.col("fund_type")))
    return typed.where(F.col("cnpj").isNotNull() & F.col("ticker").isNotNull()).select(*STG_FUNDS_COLUMNS)


def quote_versions(docs: DataFrame) -> DataFrame:
    """Typed and repaired daily bars before deduplication; rows need ticker and date.

    The raw high and low are kept as ``raw_high_price`` / ``raw_low_price``.
    """
    typed = typed_fields(docs, FS.QUOTE_FIELDS).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    o, h, l, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    return typed.select(
        "ticker", "date", "open_price",
        N.repaired_high(h, o, c).alias("high_price"),
        N.repaired_low(l, o, c).alias("low_price"),
        "close_price", "financial_volume", "trade_count", "created_at", "updated_at",
        h.alias("raw_high_price"), l.alias("raw_low_price"),
    )


def dedup_quote_versions(versions: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the best version by :data:`QUOTE_VERSION_ORDER`."""
    return latest_record_dedup(versions, ["ticker", "date"], newest_first(*QUOTE_VERSION_ORDER))


def stg_quotes(docs: DataFrame) -> DataFrame:
    """Typed daily bars with high and low repaired, one bar per ticker and day."""
    return dedup_quote_versions(quote_versions(docs)).select(*STG_QUOTES_COLUMNS)


def distribution_versions(docs: DataFrame) -> DataFrame:
    """Typed distribution documents before the validity filters (status defaults to 'A')."""
    typed = typed_fields(docs, FS.DISTRIBUTION_FIELDS)
    return typed.withColumn("document_status", F.coalesce(F.col("document_status"), F.lit("A")))


def distribution_is_kept(df: DataFrame) -> Column:
    """Valid, active, in-force distribution rows."""
    return (
        F.col("ticker").isNotNull()
        & F.col("base_date").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("document_status") == "A")
        & F.col("is_active")
        & (F.col("amount") >= 0)
        & (F.col("payment_date").isNull() | (F.col("payment_date") >= F.col("base_date")))
    )


def stg_distributions(docs: DataFrame) -> DataFrame:
    """Distribution documents that are valid, active and in force; cnpj may be NULL."""
    versions = distribution_versions(docs)
    return versions.where(distribution_is_kept(versions)).select(*STG_DISTRIBUTIONS_COLUMNS)


def split_factor(doc: str) -> Column:
    """Reported factor (first key that parses), else new over old quantity."""
    reported = P.first_parsed_number(doc, FS.SPLIT_FACTOR_KEYS, "decimal(38,12)")
    new_q = P.locale_decimal(P.value_text(doc, FS.SPLIT_NEW_QUANTITY_KEY))
    old_q = P.locale_decimal(P.value_text(doc, FS.SPLIT_OLD_QUANTITY_KEY))
    return F.coalesce(reported, N.exact_quotient(new_q, old_q, nonzero_num=True))


def split_versions(docs: DataFrame) -> DataFrame:
    typed = typed_fields(docs, FS.SPLIT_FIELDS, keep=("doc",))
    return typed.withColumn("split_factor", split_factor("doc")).drop("doc")


def stg_splits(docs: DataFrame) -> DataFrame:
    """Split events with their share factor; rows need cnpj, date and a positive factor."""
    versions = split_versions(docs)
    kept = versions.where(
        F.col("cnpj").isNotNull() & F.col("split_date").isNotNull() & (F.col("split_factor") > 0)
    )
    return kept.select(*STG_SPLITS_COLUMNS)


def stg_ticker_history(docs: DataFrame) -> DataFrame:
    """Former tickers of each fund; rows need cnpj and ticker."""
    typed = typed_fields(docs, FS.TICKER_HISTORY_FIELDS)
    return typed.where(F.col("cnpj").isNotNull() & F.col("ticker").isNotNull()).select(*STG_TICKER_HISTORY_COLUMNS)


def monthly_versions(fii_docs: DataFrame, fiagro_docs: DataFrame) -> DataFrame:
    """Both monthly feeds stacked and typed; the fund type comes from the feed."""
    tagged = fii_docs.withColumn("fund_type", F.lit(N.FII)).unionByName(
        fiagro_docs.withColumn("fund_type", F.lit(N.FIAGRO))
    )
    typed = typed_fields(tagged, FS.MONTHLY_FIELDS, keep=("fund_type", "doc"))
    derived_bv = N.exact_quotient(F.col("net_worth"), F.col("share_count"))
    return typed.select(
        "*",
        report_status_ok("doc").alias("status_ok"),
        N.month_start(F.col("reference_date")).alias("month_start"),
        F.coalesce(F.col("reported_book_value").try_cast("decimal(38,12)"), derived_bv).alias("book_value_per_share"),
    ).drop("doc")


def stg_monthly_reports(fii_docs: DataFrame, fiagro_docs: DataFrame) -> DataFrame:
    """FII and FIAGRO monthly reports in any of their three layouts, typed."""
    versions = monthly_versions(fii_docs, fiagro_docs)
    kept = versions.where(F.col("status_ok") & F.col("ticker").isNotNull() & F.col("month_start").isNotNull())
    return kept.select(*STG_MONTHLY_COLUMNS)


def derived_ffo(doc: str) -> Column:
    """Quarter result minus the eight non-recurring items (a missing item counts 0).

    27 whole digits leave room to subtract without losing a fractional one; a
    number beyond that makes the result NULL, never 0.
    """
    wide = "decimal(37,10)"
    total = P.first_present_number(doc, [FS.statement_item_key(FS.QUARTER_RESULT_ITEM)])
    for item in FS.NON_RECURRING_ITEMS:
        value = P.first_present_number(doc, [FS.statement_item_key(item)])
        total = total.try_cast(wide) - F.coalesce(value, F.lit(0).cast(wide)).try_cast(wide)
    return total.cast("decimal(38,10)")


def quarterly_versions(docs: DataFrame) -> DataFrame:
    typed = typed_fields(docs, FS.QUARTERLY_FIELDS, keep=("doc",))
    doc = "doc"
    result = P.first_present_number(doc, [FS.statement_item_key(FS.QUARTER_RESULT_ITEM)])
    return typed.select(
        "*",
        report_status_ok(doc).alias("status_ok"),
        N.quarter_start(F.col("reference_date")).alias("quarter_start"),
        F.coalesce(F.col("reported_ffo"), derived_ffo(doc)).alias("ffo"),
        F.coalesce(F.col("reported_net_income"), result).alias("net_income"),
    ).drop("doc")


def stg_quarterly_reports(docs: DataFrame) -> DataFrame:
    """FII quarterly reports, with FFO and net income derived when not reported."""
    versions = quarterly_versions(docs)
    kept = versions.where(F.col("status_ok") & F.col("ticker").isNotNull() & F.col("quarter_start").isNotNull())
    return kept.select(*STG_QUARTERLY_COLUMNS)
