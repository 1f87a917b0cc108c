"""Silver and gold models, and the lazy wiring of all seventeen models.

The model functions take and return DataFrames.  :class:`Models` builds each
one on first use from a :class:`~fundmart.sources.raw.Feeds`, and lets a caller
substitute any model with an already published table (``upstream``), which is
how the full build cuts lineage and how the flagship is refreshed alone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmart.functions import normalize as N
from fundmart.operators import asof, periods
from fundmart.operators.aliases import known_code_flag, priority_alias_union
from fundmart.operators.dedup import latest_by, latest_record_dedup, newest_first
from fundmart.plans import staging as S
from fundmart.session import stored
from fundmart.sources import raw as R

CURRENT_FUNDS_COLUMNS = S.STG_FUNDS_COLUMNS
DIM_FUNDS_COLUMNS = tuple(c for c in S.STG_FUNDS_COLUMNS if c != "fund_id")
FCT_DAILY_QUOTES_COLUMNS = ("quote_key", *S.STG_QUOTES_COLUMNS)
DISTRIBUTION_DEDUP_COLUMNS = ("distribution_key", *S.STG_DISTRIBUTIONS_COLUMNS)
DISTRIBUTION_YIELDS_COLUMNS = (
    "distribution_key", "distribution_id", "doc_id", "cnpj", "ticker", "current_ticker", "fund_type",
    "trading_code", "base_date", "payment_date", "amount", "adjusted_amount", "cumulative_split_factor",
    "quote_date", "base_close_price", "distribution_yield", "distribution_type",
)
FCT_DISTRIBUTIONS_COLUMNS = tuple("original_ticker" if c == "ticker" else c for c in DISTRIBUTION_YIELDS_COLUMNS)
MONTHLY_METRICS_COLUMNS = (
    "report_id", "cnpj", "ticker", "fund_type", "month_start", "net_worth", "shareholder_count",
    "share_count", "book_value_per_share", "quote_date", "close_price", "price_to_book_ratio",
)
QUARTERLY_FFO_COLUMNS = (
    "report_id", "cnpj", "ticker", "quarter_start", "ffo", "net_income", "net_worth",
    "distributions_per_share", "distribution_to_ffo_ratio",
)
FUND_INDICATORS_COLUMNS = (
    "cnpj", "ticker", "fund_name", "fund_type", "segment", "latest_quote_date", "latest_close_price",
    "latest_month_start", "net_worth", "shareholder_count", "book_value_per_share", "price_to_book_ratio",
    "distributions_per_share_12m", "dividend_yield_12m",
)
MONTHLY_HISTORY_COLUMNS = ("monthly_history_key", *MONTHLY_METRICS_COLUMNS)
QUARTERLY_HISTORY_COLUMNS = ("quarterly_history_key", *QUARTERLY_FFO_COLUMNS)

def report_version_order() -> list:
    """Newest report first; ties go to the greatest id as text, a missing id first."""
    return [*newest_first("updated_at", "created_at"), F.col("report_id").desc_nulls_first()]


# --- funds -----------------------------------------------------------------

def current_funds(stg_funds: DataFrame) -> DataFrame:
    """Newest active master record per cnpj ('' included), smallest ticker on ties.

    Inactive versions are dropped before ranking, so a newer inactive version
    never retires an older active one.
    """
    active = stg_funds.where(F.col("is_active"))
    order = [*newest_first("updated_at", "created_at"), F.col("ticker").asc()]
    return latest_record_dedup(active, ["cnpj"], order).select(*CURRENT_FUNDS_COLUMNS)


def dim_funds(current: DataFrame) -> DataFrame:
    """One owner per ticker: newest record, then smallest cnpj."""
    order = [*newest_first("updated_at", "created_at"), F.col("cnpj").asc()]
    return latest_record_dedup(current, ["ticker"], order).select(*DIM_FUNDS_COLUMNS)


def ticker_owner_conflicts(current: DataFrame, dim: DataFrame) -> DataFrame:
    """Current funds sharing a ticker, with the one the dimension keeps marked as owner."""
    shared = current.groupBy("ticker").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1)
    owners = dim.select("ticker", F.col("cnpj").alias("owner_cnpj"))
    rows = current.join(shared, "ticker").join(owners, "ticker", "left")
    return rows.select(
        "ticker", "cnpj", "updated_at", F.coalesce(F.col("cnpj") == F.col("owner_cnpj"), F.lit(False)).alias("is_owner")
    )


# --- quotes ----------------------------------------------------------------

def fct_daily_quotes(stg_quotes: DataFrame) -> DataFrame:
    """Daily quote fact keyed by MD5 of ticker|date."""
    return stg_quotes.select(N.md5_key(F.col("ticker"), F.col("date")).alias("quote_key"), *S.STG_QUOTES_COLUMNS)


def latest_quote_per_ticker(fct_quotes: DataFrame) -> DataFrame:
    """The bar with the greatest date of every ticker; its close stays NULL if missing."""
    latest = latest_by(fct_quotes, ["ticker"], "date", ["quote_key", "close_price"])
    return latest.select(
        "ticker", "quote_key", F.col("date").alias("latest_quote_date"), F.col("close_price").alias("latest_close_price")
    )


def bar_repair_changes(quote_rows: DataFrame) -> DataFrame:
    """Kept bars whose high or low the repair changed, or that are still inverted.

    ``quote_rows`` is the deduplicated bars with their raw high and low kept
    (see :func:`fundmart.plans.staging.quote_versions`).
    """
    high, low = F.col("high_price"), F.col("low_price")
    changed = ~high.eqNullSafe(F.col("raw_high_price")) | ~low.eqNullSafe(F.col("raw_low_price"))
    inverted = high < low
    return quote_rows.where(changed | F.coalesce(inverted, F.lit(False))).select(
        "ticker", "date", "raw_high_price", "raw_low_price", "high_price", "low_price", inverted.alias("still_inverted")
    )


# --- distributions ---------------------------------------------------------

def distribution_key(df: DataFrame):
    """MD5 of cnpj|base_date|type|trading_code|doc_id-or-distribution_id; NULL without cnpj."""
    return N.md5_key(
        F.col("cnpj"),
        F.col("base_date"),
        N.text_or_empty(F.col("distribution_type")),
        N.text_or_empty(F.col("trading_code")),
        F.coalesce(F.col("doc_id"), F.col("distribution_id"), F.lit("")),
    )


def distribution_dedup(stg_distributions: DataFrame) -> DataFrame:
    """Newest version of each distribution key; rows without cnpj have no key and are left out."""
    keyed = stg_distributions.withColumn("distribution_key", distribution_key(stg_distributions)).where(
        F.col("distribution_key").isNotNull()
    )
    order = [*newest_first("updated_at", "created_at"), F.col("distribution_id").desc_nulls_first()]
    return latest_record_dedup(keyed, ["distribution_key"], order).select(*DISTRIBUTION_DEDUP_COLUMNS)


def resolve_distributions(dedup: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicated distributions with their fund's current ticker, type and an ``outcome``.

    outcome: 'unknown_fund' (cnpj is not a current fund), 'matched' (trading
    code NULL, the current ticker, or a former ticker of the fund) or
    'foreign_code'.
    """
    flagged = known_code_flag(dedup, current, history, "trading_code")
    outcome = (
        F.when(F.col("current_ticker").isNull(), F.lit("unknown_fund"))
        .when(F.col("code_known"), F.lit("matched"))
        .otherwise(F.lit("foreign_code"))
    )
    return flagged.withColumn("outcome", outcome).drop("code_known")


def distribution_resolution(resolved: DataFrame) -> DataFrame:
    return resolved.select("distribution_key", "cnpj", "trading_code", "outcome")


def matched_distributions(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("outcome") == "matched").drop("outcome")


def base_date_split_factor(matched: DataFrame, stg_splits: DataFrame) -> DataFrame:
    """Cumulative split factor per distinct (cnpj, base_date) of the matched distributions."""
    return periods.cumulative_split_factor(matched.select("cnpj", "base_date"), stg_splits)


def base_date_close_asof(matched: DataFrame, aliases: DataFrame, months: DataFrame) -> DataFrame:
    """Close of each fund as of each base date, current ticker first; pairs without a quote are absent."""
    events = matched.select("cnpj", F.col("base_date").alias("at_date"))
    priced = asof.priority_asof_join(events, aliases, months)
    return priced.select(
        "cnpj", F.col("at_date").alias("base_date"), "quote_ticker", "ticker_priority", "quote_date",
        F.col("close_price").alias("base_close_price"),
    )


def distribution_yields(matched: DataFrame, factors: DataFrame, prices: DataFrame) -> DataFrame:
    """Split-adjusted, priced distributions and their yield."""
    rows = matched.join(factors.select("cnpj", "base_date", "cumulative_split_factor"), ["cnpj", "base_date"], "left").join(
        prices.select("cnpj", "base_date", "quote_date", "base_close_price"), ["cnpj", "base_date"], "left"
    )
    factor = F.coalesce(F.col("cumulative_split_factor"), F.lit(1.0))
    adjusted = N.split_adjusted(F.col("amount"), factor)
    return rows.select(
        "*",
    ).withColumn("cumulative_split_factor", factor).withColumn("adjusted_amount", adjusted).withColumn(
        "distribution_yield",
        N.guarded_ratio(F.col("adjusted_amount"), F.col("base_close_price"), num_at_most_den=True),
    ).select(*DISTRIBUTION_YIELDS_COLUMNS)


def fct_distributions(yields: DataFrame) -> DataFrame:
    return yields.withColumnRenamed("ticker", "original_ticker").select(*FCT_DISTRIBUTIONS_COLUMNS)


def quarterly_distributions_per_share(yields: DataFrame) -> DataFrame:
    """Split-adjusted distributions per fund and calendar quarter of the base date."""
    return periods.period_sum(
        yields, "cnpj", "base_date", "adjusted_amount", "quarter", "distributions_per_share", "distribution_count"
    )


def distribution_calendar(matched: DataFrame) -> DataFrame:
    """Announced distributions of known funds, with the days from base date to payment (NULL while unscheduled)."""
    days = F.date_diff("payment_date", "base_date").alias("days_to_payment")
    return matched.select(
        "distribution_key", "cnpj", "current_ticker", "distribution_type", "base_date", "payment_date", days, "amount"
    )


def split_adjusted_quotes(fct_quotes: DataFrame, aliases: DataFrame, stg_splits: DataFrame) -> DataFrame:
    """Closes divided by all splits of the fund dated on or after the day, so that series are comparable.

    A ticker that several funds are known by appears once for each, with that
    fund's splits; one that belongs to no fund has a NULL cnpj and factor 1.
    Factors are worked out only for funds that have splits.
    """
    owners = aliases.select("cnpj", "ticker").distinct()
    quotes = fct_quotes.select("ticker", "date", "close_price").join(owners, "ticker", "left")
    days = quotes.select("cnpj", F.col("date").alias("base_date")).join(stg_splits.select("cnpj"), "cnpj", "left_semi")
    factors = periods.cumulative_split_factor(days, stg_splits).select("cnpj", F.col("base_date").alias("date"), "cumulative_split_factor")
    factor = F.coalesce("cumulative_split_factor", F.lit(1.0))
    return quotes.join(factors, ["cnpj", "date"], "left").select(
        "cnpj", "ticker", "date", "close_price", factor.alias("cumulative_split_factor"),
        (F.col("close_price").cast("double") / factor).alias("split_adjusted_close"),
    )


# --- monthly and quarterly reports -----------------------------------------

def monthly_dedup(stg_monthly: DataFrame) -> DataFrame:
    """One report per (cnpj, month_start); reports without cnpj form one group per month."""
    return latest_record_dedup(stg_monthly, ["cnpj", "month_start"], report_version_order())


def month_last_close(monthly_reports: DataFrame, aliases: DataFrame, month_last: DataFrame) -> DataFrame:
    """Last close in each report's month per report_id, current ticker first."""
    return asof.period_last_quote_join(monthly_reports, aliases, month_last, "report_id")


def monthly_metrics(monthly_reports: DataFrame, closes: DataFrame) -> DataFrame:
    """Deduplicated monthly reports with the month's last close and price to book."""
    rows = monthly_reports.join(closes.select("report_id", "quote_date", "close_price"), "report_id", "left")
    ptb = N.guarded_ratio(F.col("close_price"), F.col("book_value_per_share"))
    return rows.withColumn("price_to_book_ratio", ptb).select(*MONTHLY_METRICS_COLUMNS)


def latest_month_per_fund(metrics: DataFrame) -> DataFrame:
    """Latest monthly report of every fund (cnpj not NULL), values as they are."""
    with_cnpj = metrics.where(F.col("cnpj").isNotNull())
    return latest_by(
        with_cnpj, ["cnpj"], "month_start", ["report_id", "ticker", "net_worth", "shareholder_count", "book_value_per_share"]
    ).select("cnpj", "report_id", "ticker", "month_start", "net_worth", "shareholder_count", "book_value_per_share")


def quarterly_dedup(stg_quarterly: DataFrame) -> DataFrame:
    return latest_record_dedup(stg_quarterly, ["cnpj", "quarter_start"], report_version_order())


def quarter_net_worth_backfill(quarterly: DataFrame, metrics: DataFrame) -> DataFrame:
    """Latest monthly net worth inside each reported quarter (cnpj not NULL)."""
    fills = periods.period_backfill(metrics, "cnpj", "month_start", "net_worth", "quarter")
    q = quarterly.where(F.col("cnpj").isNotNull()).select("cnpj", "quarter_start", F.col("net_worth").alias("reported_net_worth"))
    return q.join(fills, ["cnpj", "quarter_start"]).select(
        "cnpj", "quarter_start", "month_start", F.col("net_worth").alias("monthly_net_worth"), "reported_net_worth"
    )


def quarterly_ffo(quarterly: DataFrame, dps: DataFrame, backfill: DataFrame) -> DataFrame:
    """Deduplicated quarterly reports with distributions, back-filled net worth and payout ratio.

    The payout ratio divides a per-share sum by FFO, which is a fund total.
    """
    rows = quarterly.join(dps.select("cnpj", "quarter_start", "distributions_per_share"), ["cnpj", "quarter_start"], "left").join(
        backfill.select("cnpj", "quarter_start", "monthly_net_worth"), ["cnpj", "quarter_start"], "left"
    )
    return rows.select(
        "report_id", "cnpj", "ticker", "quarter_start", "ffo", "net_income",
        F.coalesce(F.col("net_worth"), F.col("monthly_net_worth")).alias("net_worth"),
        F.col("distributions_per_share").cast("double").alias("distributions_per_share"),
        N.guarded_ratio(F.col("distributions_per_share"), F.col("ffo")).alias("distribution_to_ffo_ratio"),
    )


def fund_monthly_history(metrics: DataFrame) -> DataFrame:
    return metrics.select(N.md5_key(F.col("cnpj"), F.col("month_start")).alias("monthly_history_key"), *MONTHLY_METRICS_COLUMNS)


def fund_quarterly_history(ffo: DataFrame) -> DataFrame:
    return ffo.select(N.md5_key(F.col("cnpj"), F.col("quarter_start")).alias("quarterly_history_key"), *QUARTERLY_FFO_COLUMNS)


# --- flagship --------------------------------------------------------------

def trailing_12m_distributions(fct_quotes: DataFrame, fct_dist: DataFrame) -> DataFrame:
    """Per quoted ticker, distributions in the twelve months ending at its latest quote."""
    anchors = fct_quotes.groupBy("ticker").agg(F.max("date").alias("latest_quote_date"))
    sums = periods.trailing_window_sum(
        fct_dist, anchors, "ticker", "current_ticker", "base_date", "latest_quote_date", "adjusted_amount"
    )
    return sums.select(
        "ticker", "latest_quote_date", F.col("event_count").cast("bigint").alias("distribution_count"),
        F.col("value_sum").cast("double").alias("distributions_per_share_12m"),
    )


def fund_indicators(dim: DataFrame, fct_quotes: DataFrame, fct_dist: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per fund: latest close, latest monthly figures, price to book, 12-month distributions and yield."""
    latest_quote = latest_quote_per_ticker(fct_quotes).drop("quote_key")
    latest_month = latest_month_per_fund(metrics).select(
        "cnpj", F.col("month_start").alias("latest_month_start"), "net_worth", "shareholder_count", "book_value_per_share"
    )
    t12 = trailing_12m_distributions(fct_quotes, fct_dist).select("ticker", "distributions_per_share_12m")
    rows = (
        dim.select("cnpj", "ticker", "fund_name", "fund_type", "segment")
        .join(latest_quote, "ticker", "left")
        .join(latest_month, "cnpj", "left")
        .join(t12, "ticker", "left")
    )
    close = F.col("latest_close_price")
    return rows.select(
        "cnpj", "ticker", "fund_name", "fund_type", "segment", "latest_quote_date", "latest_close_price",
        "latest_month_start", "net_worth", "shareholder_count", "book_value_per_share",
        N.guarded_ratio(close, F.col("book_value_per_share"), num_positive=True).alias("price_to_book_ratio"),
        "distributions_per_share_12m",
        N.guarded_ratio(F.col("distributions_per_share_12m"), close).alias("dividend_yield_12m"),
    )


# --- wiring ----------------------------------------------------------------

class Models:
    """All models over one set of feeds, each built once on first use.

    ``upstream`` maps a model name to a DataFrame that replaces its
    computation, for instance a gold table read back after publishing.

    With ``materialize=True`` the models that several others read (the
    staging models and the shared silver ones) are written once to the
    session's checkpoint folder on first use.  Downstream plans then scan that
    columnar copy instead of parsing the JSON feeds again, and lineage is cut
    there, so a lost executor recomputes from the checkpoint.  A model named in
    ``answers`` is what the caller asks for, so it is not written first.
    """

    SHARED = frozenset(
        {
            "stg_funds", "stg_quotes", "stg_distributions", "stg_splits", "stg_ticker_history",
            "stg_monthly_reports", "stg_quarterly_reports", "quote_rows", "month_quotes", "current_funds",
            "distribution_yields", "monthly_metrics",
        }
    )

    def __init__(self, feeds: R.Feeds, upstream: dict[str, DataFrame] | None = None, materialize: bool = False, answers: tuple[str, ...] = ()):
        self.feeds = feeds
        self.answers = answers
        self.upstream = dict(upstream or {})
        self.materialize = materialize

    def _given(self, name: str) -> DataFrame | None:
        return self.upstream.get(name)

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self.materialize and name in self.SHARED and name not in self.answers:
            return stored(df)
        return df

    def _pick(self, name: str, build) -> DataFrame:
        given = self._given(name)
        return given if given is not None else self._keep(name, build())

    # bronze
    @cached_property
    def stg_funds(self) -> DataFrame:
        return self._pick("stg_funds", lambda: S.stg_funds(self.feeds.docs(R.FUNDS)))

    @cached_property
    def quote_rows(self) -> DataFrame:
        """Deduplicated bars that still carry their raw high and low."""
        return self._keep("quote_rows", S.dedup_quote_versions(S.quote_versions(self.feeds.docs(R.QUOTES))))

    @cached_property
    def stg_quotes(self) -> DataFrame:
        given = self._given("stg_quotes")
        if given is not None:
            return given
        fct = self._given("fct_daily_quotes")
        if fct is not None:
            return fct.select(*S.STG_QUOTES_COLUMNS)
        return self.quote_rows.select(*S.STG_QUOTES_COLUMNS)

    @cached_property
    def stg_distributions(self) -> DataFrame:
        return self._pick("stg_distributions", lambda: S.stg_distributions(self.feeds.docs(R.DISTRIBUTIONS)))

    @cached_property
    def stg_splits(self) -> DataFrame:
        return self._pick("stg_splits", lambda: S.stg_splits(self.feeds.docs(R.SPLITS)))

    @cached_property
    def stg_ticker_history(self) -> DataFrame:
        return self._pick("stg_ticker_history", lambda: S.stg_ticker_history(self.feeds.docs(R.TICKER_HISTORY)))

    @cached_property
    def stg_monthly_reports(self) -> DataFrame:
        return self._pick("stg_monthly_reports", lambda: S.stg_monthly_reports(
            self.feeds.docs(R.FII_MONTHLY), self.feeds.docs(R.FIAGRO_MONTHLY)
        ))

    @cached_property
    def stg_quarterly_reports(self) -> DataFrame:
        return self._pick("stg_quarterly_reports", lambda: S.stg_quarterly_reports(self.feeds.docs(R.FII_QUARTERLY)))

    # silver
    @cached_property
    def current_funds(self) -> DataFrame:
        return self._pick("current_funds", lambda: current_funds(self.stg_funds))

    @cached_property
    def ticker_alias_map(self) -> DataFrame:
        return priority_alias_union(self.current_funds, self.stg_ticker_history)

    @cached_property
    def month_quotes(self) -> DataFrame:
        return self._keep("month_quotes", asof.month_quotes(self.stg_quotes))

    @cached_property
    def month_last_quotes(self) -> DataFrame:
        return asof.month_last_quotes(self.month_quotes)

    @cached_property
    def distribution_dedup(self) -> DataFrame:
        return distribution_dedup(self.stg_distributions)

    @cached_property
    def resolved_distributions(self) -> DataFrame:
        return resolve_distributions(self.distribution_dedup, self.current_funds, self.stg_ticker_history)

    @cached_property
    def distribution_resolution(self) -> DataFrame:
        return distribution_resolution(self.resolved_distributions)

    @cached_property
    def matched_distributions(self) -> DataFrame:
        return matched_distributions(self.resolved_distributions)

    @cached_property
    def base_date_split_factor(self) -> DataFrame:
        return base_date_split_factor(self.matched_distributions, self.stg_splits)

    @cached_property
    def base_date_close_asof(self) -> DataFrame:
        return base_date_close_asof(self.matched_distributions, self.ticker_alias_map, self.month_quotes)

    @cached_property
    def distribution_yields(self) -> DataFrame:
        given = self._given("distribution_yields")
        if given is not None:
            return given
        fct = self._given("fct_distributions")
        if fct is not None:
            return fct.withColumnRenamed("original_ticker", "ticker").select(*DISTRIBUTION_YIELDS_COLUMNS)
        return self._keep(
            "distribution_yields",
            distribution_yields(self.matched_distributions, self.base_date_split_factor, self.base_date_close_asof),
        )

    @cached_property
    def monthly_reports(self) -> DataFrame:
        return monthly_dedup(self.stg_monthly_reports)

    @cached_property
    def month_last_close(self) -> DataFrame:
        return month_last_close(self.monthly_reports, self.ticker_alias_map, self.month_last_quotes)

    @cached_property
    def monthly_metrics(self) -> DataFrame:
        given = self._given("monthly_metrics")
        if given is not None:
            return given
        hist = self._given("fund_monthly_history")
        if hist is not None:
            return hist.select(*MONTHLY_METRICS_COLUMNS)
        return self._keep("monthly_metrics", monthly_metrics(self.monthly_reports, self.month_last_close))

    @cached_property
    def quarterly_reports(self) -> DataFrame:
        return quarterly_dedup(self.stg_quarterly_reports)

    @cached_property
    def quarterly_distributions_per_share(self) -> DataFrame:
        return quarterly_distributions_per_share(self.distribution_yields)

    @cached_property
    def quarter_net_worth_backfill(self) -> DataFrame:
        return quarter_net_worth_backfill(self.quarterly_reports, self.monthly_metrics)

    @cached_property
    def quarterly_ffo(self) -> DataFrame:
        given = self._given("quarterly_ffo")
        if given is not None:
            return given
        hist = self._given("fund_quarterly_history")
        if hist is not None:
            return hist.select(*QUARTERLY_FFO_COLUMNS)
        return quarterly_ffo(self.quarterly_reports, self.quarterly_distributions_per_share, self.quarter_net_worth_backfill)

    # gold
    @cached_property
    def dim_funds(self) -> DataFrame:
        return self._pick("dim_funds", lambda: dim_funds(self.current_funds))

    @cached_property
    def fct_daily_quotes(self) -> DataFrame:
        return self._pick("fct_daily_quotes", lambda: fct_daily_quotes(self.stg_quotes))

    @cached_property
    def fct_distributions(self) -> DataFrame:
        return self._pick("fct_distributions", lambda: fct_distributions(self.distribution_yields))

    @cached_property
    def fund_monthly_history(self) -> DataFrame:
        return self._pick("fund_monthly_history", lambda: fund_monthly_history(self.monthly_metrics))

    @cached_property
    def fund_quarterly_history(self) -> DataFrame:
        return self._pick("fund_quarterly_history", lambda: fund_quarterly_history(self.quarterly_ffo))

    @cached_property
    def fund_indicators(self) -> DataFrame:
        return self._pick("fund_indicators", lambda: fund_indicators(
            self.dim_funds, self.fct_daily_quotes, self.fct_distributions, self.monthly_metrics
        ))

    # reports built on the models
    @cached_property
    def trailing_12m_distributions(self) -> DataFrame:
        return trailing_12m_distributions(self.fct_daily_quotes, self.fct_distributions)

    @cached_property
    def latest_quote_per_ticker(self) -> DataFrame:
        return latest_quote_per_ticker(self.fct_daily_quotes)

    @cached_property
    def latest_month_per_fund(self) -> DataFrame:
        return latest_month_per_fund(self.monthly_metrics)

    @cached_property
    def ticker_owner_conflicts(self) -> DataFrame:
        return ticker_owner_conflicts(self.current_funds, self.dim_funds)

    @cached_property
    def bar_repair_changes(self) -> DataFrame:
        return bar_repair_changes(self.quote_rows)

    def model(self, name: str) -> DataFrame:
        """A model by name (any of the seventeen, or a report above)."""
        return getattr(self, name)


BRONZE_MODELS = (
    "stg_funds", "stg_quotes", "stg_distributions", "stg_splits", "stg_ticker_history", "stg_monthly_reports",
    "stg_quarterly_reports",
)
SILVER_MODELS = ("current_funds", "distribution_yields", "monthly_metrics", "quarterly_ffo")
GOLD_MODELS = (
    "dim_funds", "fct_daily_quotes", "fct_distributions", "fund_indicators", "fund_monthly_history",
    "fund_quarterly_history",
)
ALL_MODELS = BRONZE_MODELS + SILVER_MODELS + GOLD_MODELS

# Published output columns of the seventeen models.
MODEL_COLUMNS = {
    "stg_funds": S.STG_FUNDS_COLUMNS,
    "stg_quotes": S.STG_QUOTES_COLUMNS,
    "stg_distributions": S.STG_DISTRIBUTIONS_COLUMNS,
    "stg_splits": S.STG_SPLITS_COLUMNS,
    "stg_ticker_history": S.STG_TICKER_HISTORY_COLUMNS,
    "stg_monthly_reports": S.STG_MONTHLY_COLUMNS,
    "stg_quarterly_reports": S.STG_QUARTERLY_COLUMNS,
    "current_funds": CURRENT_FUNDS_COLUMNS,
    "distribution_yields": DISTRIBUTION_YIELDS_COLUMNS,
    "monthly_metrics": MONTHLY_METRICS_COLUMNS,
    "quarterly_ffo": QUARTERLY_FFO_COLUMNS,
    "dim_funds": DIM_FUNDS_COLUMNS,
    "fct_daily_quotes": FCT_DAILY_QUOTES_COLUMNS,
    "fct_distributions": FCT_DISTRIBUTIONS_COLUMNS,
    "fund_indicators": FUND_INDICATORS_COLUMNS,
    "fund_monthly_history": MONTHLY_HISTORY_COLUMNS,
    "fund_quarterly_history": QUARTERLY_HISTORY_COLUMNS,
}
