"""Runnable jobs: each takes a SparkSession and the landing-zone folder.

The folder holds the raw feeds as ``<name>.parquet`` (``raw_funds``,
``raw_quotes``, ``raw_distributions``, ``raw_splits``, ``raw_ticker_history``,
``raw_fii_monthly``, ``raw_fiagro_monthly``, ``raw_fii_quarterly``) and the
declared check table ``quality_rules``.  Every job returns a DataFrame;
jobs that publish (views, gold tables, reports) do so before returning, and
gold tables go to the session's warehouse (see :mod:`fundmart.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.operators.graph import identity_clusters
from fundmart.plans import build, diagnostics, history, incremental, market, models, nightly
from fundmart.plans.models import Models
from fundmart.quality import checks as C
from fundmart.quality.suite import kind_report, run_suite, suite_report
from fundmart.session import stored
from fundmart.sources.publish import publish_view
from fundmart.sources.raw import FUNDS, Feeds
from fundmart.streaming import keyed


def _models(spark: SparkSession, raw_dir: str, *answers: str) -> Models:
    return Models(Feeds(spark, raw_dir), materialize=True, answers=answers)


def _bronze(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return spark.table(publish_view(Models(Feeds(spark, raw_dir)).model(name), "bronze", name))


def _silver(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """The model from stored inputs; the view of the same name holds no data and recomputes it when read."""
    publish_view(Models(Feeds(spark, raw_dir)).model(name), "silver", name)
    return _models(spark, raw_dir, name).model(name)


def _gold(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    df = _models(spark, raw_dir).model(name)
    return build.store_for(spark, raw_dir).replace(df, name)


# --- bronze ----------------------------------------------------------------

def stg_funds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of the fund master records, typed (bronze view ``bronze_stg_funds``)."""
    return _bronze(spark, raw_dir, "stg_funds")


def stg_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed daily bars with high/low repaired, one per ticker and day (``bronze_stg_quotes``)."""
    return _bronze(spark, raw_dir, "stg_quotes")


def stg_distributions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid, active, in-force distribution documents (``bronze_stg_distributions``)."""
    return _bronze(spark, raw_dir, "stg_distributions")


def stg_splits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split events with their share factor (``bronze_stg_splits``)."""
    return _bronze(spark, raw_dir, "stg_splits")


def stg_ticker_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Former tickers of each fund (``bronze_stg_ticker_history``)."""
    return _bronze(spark, raw_dir, "stg_ticker_history")


def stg_monthly_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """FII and FIAGRO monthly reports in their three layouts (``bronze_stg_monthly_reports``)."""
    return _bronze(spark, raw_dir, "stg_monthly_reports")


def stg_quarterly_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """FII quarterly reports with derived FFO and net income (``bronze_stg_quarterly_reports``)."""
    return _bronze(spark, raw_dir, "stg_quarterly_reports")


# --- silver ----------------------------------------------------------------

def current_funds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest active master record of each fund (``silver_current_funds``)."""
    return _silver(spark, raw_dir, "current_funds")


def distribution_yields(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deduplicated, resolved, split-adjusted and priced distributions with yields."""
    return _silver(spark, raw_dir, "distribution_yields")


def monthly_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One monthly report per fund and month with the month's last close and price to book."""
    return _silver(spark, raw_dir, "monthly_metrics")


def quarterly_ffo(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One quarterly report per fund and quarter with distributions, net worth and payout."""
    return _silver(spark, raw_dir, "quarterly_ffo")


# --- gold ------------------------------------------------------------------

def dim_funds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fund dimension, one owner per ticker; replaces the gold table."""
    return _gold(spark, raw_dir, "dim_funds")


def fct_daily_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily quote fact keyed by MD5 of ticker|date; replaces the gold table."""
    return _gold(spark, raw_dir, "fct_daily_quotes")


def fct_distributions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split-adjusted distribution fact; replaces the gold table."""
    return _gold(spark, raw_dir, "fct_distributions")


def fund_monthly_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly trend keyed by MD5 of cnpj|month; replaces the gold table."""
    return _gold(spark, raw_dir, "fund_monthly_history")


def fund_quarterly_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarterly FFO and payout trend keyed by MD5 of cnpj|quarter; replaces the gold table."""
    return _gold(spark, raw_dir, "fund_quarterly_history")


def fund_indicators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per fund: latest close and month, price to book, 12-month distributions and yield."""
    return _gold(spark, raw_dir, "fund_indicators")


# --- operator-level reports ------------------------------------------------

def distribution_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of each distribution key."""
    return _models(spark, raw_dir).distribution_dedup


def distribution_resolution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each deduplicated distribution: matched, unknown_fund or foreign_code."""
    return _models(spark, raw_dir).distribution_resolution


def ticker_alias_map(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every ticker each fund is known by: current at priority 1, former at 2."""
    return _models(spark, raw_dir).ticker_alias_map


def base_date_split_factor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cumulative split factor per fund and distribution base date."""
    return _models(spark, raw_dir).base_date_split_factor


def base_date_close_asof(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Close of each fund as of each base date, current ticker first."""
    return _models(spark, raw_dir).base_date_close_asof


def month_last_close(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Last close within each monthly report's month, current ticker first."""
    return _models(spark, raw_dir).month_last_close


def quarter_net_worth_backfill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest monthly net worth inside each reported quarter."""
    return _models(spark, raw_dir).quarter_net_worth_backfill


def quarterly_distributions_per_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Split-adjusted distributions per fund and calendar quarter of the base date."""
    df = _models(spark, raw_dir).quarterly_distributions_per_share
    return df.select("cnpj", "quarter_start", F.col("distributions_per_share").cast("double"), F.col("distribution_count").cast("bigint"))


def distribution_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Announced distributions per fund, with base date, payment date and the days between them."""
    return models.distribution_calendar(_models(spark, raw_dir).matched_distributions)


def split_adjusted_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily closes adjusted for all later splits of the fund."""
    m = _models(spark, raw_dir)
    return models.split_adjusted_quotes(m.fct_daily_quotes, m.ticker_alias_map, m.stg_splits)


def source_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How fresh each raw feed is, so that a stalled source is noticed before tables are rebuilt."""
    return diagnostics.source_freshness(Feeds(spark, raw_dir))


def gold_table_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the gold tables and publish each as ``gold_<name>`` for SQL readers."""
    return build.gold_table_publish(spark, raw_dir)


def trailing_12m_distributions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distributions per ticker over the twelve months ending at its latest quote."""
    return _models(spark, raw_dir).trailing_12m_distributions


def latest_quote_per_ticker(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest daily bar of every ticker."""
    return _models(spark, raw_dir).latest_quote_per_ticker


def latest_month_per_fund(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest monthly report of every fund."""
    return _models(spark, raw_dir).latest_month_per_fund


def ticker_owner_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Tickers claimed by several current funds, and which fund keeps each."""
    return _models(spark, raw_dir).ticker_owner_conflicts


def bar_repair_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily bars whose high or low the repair changed, and bars still inverted."""
    return _models(spark, raw_dir).bar_repair_changes


def fund_master_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each fund was called, and who ran it, from when to when; written as a table."""
    periods = history.fund_master_history(Feeds(spark, raw_dir).raw(FUNDS))
    return build.store_for(spark, raw_dir).replace(periods, "fund_master_history")


def fund_total_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly total return of every fund from price change, splits and distributions together."""
    m = _models(spark, raw_dir)
    closes = stored(history.fund_month_closes(m.current_funds, m.ticker_alias_map, m.stg_quotes))
    return history.fund_total_returns(closes, m.matched_distributions, m.stg_splits)


def fund_indicators_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Close, price to book and trailing yield of every fund at each month's end, as they stood then."""
    m = _models(spark, raw_dir)
    return history.fund_indicators_history(
        m.dim_funds, m.ticker_alias_map, m.month_quotes, m.monthly_reports, m.matched_distributions, m.stg_splits
    )


def segment_monthly_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Market segments over time: funds, net worth, investors, price to book and distribution yield."""
    m = _models(spark, raw_dir)
    return market.segment_monthly_overview(m.monthly_metrics, m.current_funds, m.matched_distributions)


def fund_market_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly total-return index of the whole fund market and of each fund type."""
    m = _models(spark, raw_dir)
    return market.fund_market_index(fund_total_returns(spark, raw_dir), m.monthly_reports, m.current_funds)


def distribution_double_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments that the gold tables count more than once because a correction got a new key."""
    m = _models(spark, raw_dir)
    return market.distribution_double_counts(m.distribution_yields, m.distribution_dedup)


def approx_quoted_tickers_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct tickers quoted per calendar month (HyperLogLog++, 1% standard error)."""
    q = _models(spark, raw_dir).stg_quotes
    return q.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.approx_count_distinct("ticker", 0.01).cast("double").alias("tickers_estimate")
    )


def approx_yield_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median and 90th-percentile distribution yield by fund type and base-date year.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error within
    0.01% of each group's size, one partial sketch per task.
    """
    y = _models(spark, raw_dir).distribution_yields.where(F.col("distribution_yield").isNotNull())
    agg = y.groupBy("fund_type", F.year("base_date").alias("year")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("distribution_yield", [0.5, 0.9], 10000).alias("q"),
    )
    return agg.select(
        "fund_type", F.col("year").cast("int"), F.col("events").cast("bigint"),
        F.col("q")[0].alias("yield_p50"), F.col("q")[1].alias("yield_p90"),
    )


def ticker_identity_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Funds and tickers linked directly or through chains of shared and reused tickers."""
    m = _models(spark, raw_dir)
    links = m.stg_funds.select("cnpj", "ticker").unionByName(m.stg_ticker_history.select("cnpj", "ticker"))
    return identity_clusters(links)


# --- diagnostics -----------------------------------------------------------

def payload_parse_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows whose payload is not a usable JSON object; written as a quarantine table."""
    df = diagnostics.payload_parse_quarantine(Feeds(spark, raw_dir))
    return build.store_for(spark, raw_dir).replace(df, "payload_parse_quarantine")


def staging_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Usable raw rows staging drops, with the first rule broken; written as a reject table."""
    df = diagnostics.staging_rejects(Feeds(spark, raw_dir))
    return build.store_for(spark, raw_dir).replace(df, "staging_rejects")


def unparseable_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw feed and typed field, how many present values parse to NULL."""
    return diagnostics.unparseable_values(Feeds(spark, raw_dir))


# --- checks ----------------------------------------------------------------

def _suite(spark: SparkSession, raw_dir: str, kinds: tuple[str, ...] | None = None):
    feeds = Feeds(spark, raw_dir)
    rules = C.load_rules(feeds.quality_rules())
    if kinds is not None:
        rules = [r for r in rules if r.check_kind in kinds]
    return run_suite(Models(feeds, materialize=True), rules)


def _kind(spark: SparkSession, raw_dir: str, kind: str) -> DataFrame:
    return kind_report(_suite(spark, raw_dir, (kind,)), kind)


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with NULL in a column declared mandatory, per rule."""
    return _kind(spark, raw_dir, C.NOT_NULL)


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values repeated in a column declared unique, per rule."""
    return _kind(spark, raw_dir, C.UNIQUE)


def check_unique_combination(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key combinations repeated in a model, per rule."""
    return _kind(spark, raw_dir, C.UNIQUE_COMBINATION)


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values outside a declared list, per rule."""
    return _kind(spark, raw_dir, C.ACCEPTED_VALUES)


def check_regex(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Identifiers not matching their declared format, per rule."""
    return _kind(spark, raw_dir, C.REGEX)


def check_length(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Identifiers of the wrong length, per rule."""
    return _kind(spark, raw_dir, C.LENGTH)


def check_between(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values outside declared bounds, per rule."""
    return _kind(spark, raw_dir, C.BETWEEN)


def check_column_pair(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows breaking a declared order between two columns, per rule."""
    return _kind(spark, raw_dir, C.COLUMN_PAIR)


def check_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Negative values in columns declared non-negative, per rule."""
    return _kind(spark, raw_dir, C.NON_NEGATIVE)


def check_backfill_complete(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarters left without net worth although a month of the quarter has it."""
    m = _models(spark, raw_dir)
    return C.check_backfill_complete(m.fund_quarterly_history, m.monthly_metrics)


def check_column_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Published columns whose names keep a forbidden (Portuguese) word."""
    result = _suite(spark, raw_dir, (C.COLUMN_NAMES,))
    if result.column_names is None:
        return spark.createDataFrame([], "model string, column_name string, word string")
    return result.column_names


def check_suite_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All declared checks evaluated into one pass/fail report."""
    return suite_report(_suite(spark, raw_dir))


# --- builds ----------------------------------------------------------------

def full_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild every model, publish views and gold tables, run the checks; one row per model."""
    return build.full_build(spark, raw_dir)


def quality_gated_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish each gold table only when all of its declared checks pass."""
    return build.quality_gated_publish(spark, raw_dir)


def flagship_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh fund_indicators alone from the published gold tables."""
    return build.flagship_refresh(spark, raw_dir)


def nightly_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bring the six gold tables up to date with newly loaded raw rows; one row of changes per table."""
    return nightly.nightly_refresh(spark, raw_dir)


def layer_view_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the eleven bronze and silver views; one row per view."""
    return build.layer_view_publish(spark, raw_dir)


# --- incremental -----------------------------------------------------------

def daily_quotes_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge newly loaded bars into the published fct_daily_quotes, batch by batch of load time."""
    return incremental.daily_quotes_upsert(spark, raw_dir)


def distributions_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge newly loaded rows into the published fct_distributions, batch by batch of load time."""
    return incremental.distributions_upsert(spark, raw_dir)


def monthly_history_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge newly loaded rows into the published fund_monthly_history, batch by batch of load time."""
    return incremental.monthly_history_upsert(spark, raw_dir)


def dim_funds_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge newly loaded fund records into the published dim_funds, batch by batch of load time."""
    return incremental.dim_funds_upsert(spark, raw_dir)


def quarterly_history_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge newly loaded rows into the published fund_quarterly_history, batch by batch of load time."""
    return incremental.quarterly_history_upsert(spark, raw_dir)


# --- streaming -------------------------------------------------------------

def stream_stg_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean daily bars kept current while quotes stream in."""
    return keyed.stream_stg_quotes(spark, raw_dir)


def stream_latest_close(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest bar of every ticker kept current while quotes stream in."""
    return keyed.stream_latest_close(spark, raw_dir)


def stream_distribution_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest version of each distribution key kept current while documents stream in."""
    return keyed.stream_distribution_dedup(spark, raw_dir)


def stream_current_funds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each fund's current record kept current while fund records stream in."""
    return keyed.stream_current_funds(spark, raw_dir)


def stream_bar_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily-bar check failure counts kept current while quotes stream in."""
    return keyed.stream_bar_checks(spark, raw_dir)


def stream_fund_indicators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-fund indicators kept current while every feed streams in."""
    return keyed.stream_fund_indicators(spark, raw_dir)
