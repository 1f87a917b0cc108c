"""Structured Streaming jobs that keep keyed tables current as raw rows arrive.

Each job reads a raw feed as a file stream and types the rows with the same
column rules as the batch staging models.  Of every micro-batch the best version
of each key is kept, by an order that is part of the row, so a late but better
version replaces the held one and a worse one never does.  A hot key is cut
down in each task before any row moves.

The state is the keyed table itself, not Spark's state store: a store costs
seconds for each of its partitions in every micro-batch, however few keys it
holds.  A micro-batch adds its best versions to a log of updates (see
:class:`~fundmart.sources.publish.TableStore`).  Once the available input is
consumed, the log is merged by key and order into the published table.  So each
micro-batch writes only its own updates, and the table is rewritten once a run,
however many files arrived.  A micro-batch replayed after a stop neither loses
nor doubles rows.  The stream's checkpoint lives beside its tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmart.functions import normalize as N
from fundmart.operators.dedup import latest_record_dedup
from fundmart.plans import incremental
from fundmart.plans import models as M
from fundmart.plans import staging as S
from fundmart.plans.build import store_for
from fundmart.quality import checks as C
from fundmart.sources import raw as R
from fundmart.sources.publish import TableStore, Version

BATCH = "__batch"  # number of the micro-batch that emitted a row
BATCH_BYTES_CONF = "spark.fundmart.streamBatchBytes"
BATCH_BYTES = 1 << 30


def raw_stream(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw feed read as a stream of its Parquet files, oldest first.

    A micro-batch takes as many files as fit in ``spark.fundmart.streamBatchBytes``
    (1 GiB unless set), but one at least.  A feed stored as the single file
    ``<name>.parquet`` is picked out of the landing folder by name.
    """
    reader = (
        spark.readStream.schema(R.RAW_SCHEMA)
        .option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES)))
        .option("latestFirst", "false")
    )
    path = R.table_path(raw_dir, name)
    # Asked of the storage itself, which may be any that Spark reads.
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(raw_dir)


def stream_checkpoint(spark: SparkSession, raw_dir: str, job: str) -> str:
    """Where a stream keeps its position: beside the tables it maintains, so any later session resumes it."""
    return f"{store_for(spark, raw_dir).root}/_streams/{job}"


# Micro-batch numbers are recorded in the commit log's watermark column as
# seconds after this instant, so a later run knows which batches a table covers.
_BATCH_EPOCH = dt.datetime(1970, 1, 1)


def _batch_mark(batch_id: int) -> dt.datetime:
    return _BATCH_EPOCH + dt.timedelta(seconds=batch_id)


def _batches(state: Version) -> int:
    """How many micro-batches a state covers."""
    return round((state.watermark - _BATCH_EPOCH).total_seconds()) + 1


def _covers(table: Version | None, log: Version) -> bool:
    return table is not None and table.watermark is not None and table.watermark >= log.watermark


def log_updates(store: TableStore, table: str):
    """A ``foreachBatch`` function adding the emitted rows to the updates that ``table`` does not have yet."""

    def add(updates: DataFrame, batch_id: int) -> None:
        log = store.current(f"{table}__updates")
        pending = None if log is None or _covers(store.current(table), log) else log
        numbered = updates.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        store.commit(store.stage_append(numbered, f"{table}__updates", pending), _batch_mark(batch_id))

    return add


def merge_updates(store: TableStore, table: str, keys: Sequence[str], order: Sequence[Column] = ()) -> None:
    """Merge the logged updates into ``table``: of each key the first row by ``order``, then the one that was emitted last."""
    log, held = store.current(f"{table}__updates"), store.current(table)
    if log is None or _covers(held, log):
        return
    rows = store.open(log)
    if held:
        rows = rows.unionByName(store.open(held).withColumn(BATCH, F.lit(-1).cast("bigint")))
    best = latest_record_dedup(rows, keys, [*order, F.col(BATCH).desc()]).drop(BATCH)
    store.replace(best, table, watermark=log.watermark)


def run_keyed_stream(
    spark: SparkSession,
    raw_dir: str,
    job: str,
    feed: str,
    versions: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order: Sequence[Column],
    table: str | None = None,
) -> DataFrame:
    """Take in the available rows of ``feed`` and return the job's table: of each key the first version by ``order``.

    ``versions`` types the usable rows; ``order`` may only use columns that it returns.
    """
    store, table = store_for(spark, raw_dir), table or job
    log = log_updates(store, table)

    def fold(arrived: DataFrame, batch_id: int) -> None:
        log(latest_record_dedup(versions(R.usable_docs(arrived)), keys, order), batch_id)

    query = (
        raw_stream(spark, raw_dir, feed)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", stream_checkpoint(spark, raw_dir, job))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_updates(store, table, keys, order)
    if store.exists(table):
        return store.read(table)
    return versions(R.usable_docs(spark.createDataFrame([], R.RAW_SCHEMA)))


def _greatest(*cols: str) -> list[Column]:
    """Greatest first in each column, NULL last."""
    return [F.col(c).desc_nulls_last() for c in cols]


# The remaining columns make the choice between equal versions the same whatever the batches.
BAR_ORDER = (*S.QUOTE_VERSION_ORDER, *S.STG_QUOTES_COLUMNS)


def bar_versions(docs: DataFrame) -> DataFrame:
    """Typed and repaired versions of the daily bars."""
    return S.quote_versions(docs).select(*S.STG_QUOTES_COLUMNS)


def stream_stg_quotes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean daily bar of every (ticker, date), kept current as quotes stream in."""
    return run_keyed_stream(spark, raw_dir, "stream_stg_quotes", R.QUOTES, bar_versions, ["ticker", "date"], _greatest(*BAR_ORDER))


def stream_latest_close(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest bar of every ticker: a later date wins, then the better version of that date."""
    order = _greatest("date", *BAR_ORDER)
    held = run_keyed_stream(spark, raw_dir, "stream_latest_close__held", R.QUOTES, bar_versions, ["ticker"], order)
    latest = held.select(
        "ticker",
        N.md5_key(F.col("ticker"), F.col("date")).alias("quote_key"),
        F.col("date").alias("latest_quote_date"),
        F.col("close_price").alias("latest_close_price"),
    )
    return store_for(spark, raw_dir).replace(latest, "stream_latest_close")


def stream_distribution_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest valid version of each distribution key, kept current as documents stream in."""

    def keyed(docs: DataFrame) -> DataFrame:
        kept = S.stg_distributions(docs)
        versions = kept.withColumn("distribution_key", M.distribution_key(kept)).where(F.col("distribution_key").isNotNull())
        return versions.select(*M.DISTRIBUTION_DEDUP_COLUMNS)

    order = [*_greatest("updated_at", "created_at"), F.col("distribution_id").desc_nulls_first(), *_greatest(*M.DISTRIBUTION_DEDUP_COLUMNS)]
    return run_keyed_stream(spark, raw_dir, "stream_distribution_dedup", R.DISTRIBUTIONS, keyed, ["distribution_key"], order)


def stream_current_funds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each fund's current active record, kept current as fund records stream in."""

    def active(docs: DataFrame) -> DataFrame:
        return S.stg_funds(docs).where(F.col("is_active")).select(*M.CURRENT_FUNDS_COLUMNS)

    order = [*_greatest("updated_at", "created_at"), F.col("ticker"), *[F.col(c) for c in M.CURRENT_FUNDS_COLUMNS]]
    return run_keyed_stream(spark, raw_dir, "stream_current_funds", R.FUNDS, active, ["cnpj"], order)


def bar_check_counts(held: DataFrame, rules: Sequence[C.Rule]) -> DataFrame:
    """(rule_id, check_kind, column_name, failures, status) of the bar rules over the held bars.

    Held bars are unique per (ticker, date) by construction, so the
    unique-combination rule on that key has no failure; a rule that cannot be
    evaluated reports none either.
    """
    aggs = []
    for r in rules:
        keyed_unique = r.check_kind == C.UNIQUE_COMBINATION and set(r.columns) == {"ticker", "date"}
        if keyed_unique or not r.evaluable(held.columns) or r.check_kind in C.REPEAT_KINDS:
            aggs.append(F.lit(0).cast("bigint").alias(f"r{r.rule_id}"))
            continue
        cond, _ = C.violation_value(r)
        aggs.append(F.count(F.when(cond, 1)).alias(f"r{r.rule_id}"))
    counts = held.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(r.check_kind).alias("check_kind"),
                    F.lit(r.column_name).cast("string").alias("column_name"),
                    F.col(f"r{r.rule_id}").cast("bigint").alias("failures"),
                )
                for r in rules
            ]
        )
    ).alias("x")
    out = counts.select(rows).select("x.*")
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def stream_bar_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure counts of the daily-bar checks, following the held bars as quotes stream in."""
    rules = [r for r in C.load_rules(R.read_table(spark, raw_dir, R.QUALITY_RULES)) if r.model == "stg_quotes"]
    job = "stream_bar_checks"
    held = run_keyed_stream(spark, raw_dir, job, R.QUOTES, bar_versions, ["ticker", "date"], _greatest(*BAR_ORDER), f"{job}__held")
    return store_for(spark, raw_dir).replace(bar_check_counts(held, rules), job)


INDICATOR_STATES = (
    "current_funds", "stg_ticker_history", "stg_quotes", "stg_distributions", "stg_splits", "stg_monthly_reports",
)


def stream_fund_indicators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-fund indicators kept current while quotes, distributions, reports and fund records stream in.

    Every micro-batch is folded into the same state tables the incremental jobs
    keep (current funds, best bars, staged distributions, splits, former tickers
    and monthly reports).  Each of these follows a stream of its own feeds, since
    in a common stream every state would read the rows of all feeds; the streams
    run side by side.  Once the available input is consumed, the indicators are
    derived again from those states, so a newer latest quote moves the
    twelve-month window and distributions leave it as well as enter it.  States
    are committed under the micro-batch number of their stream; a replayed batch
    starts again from the state of the batch before it.
    """
    store = store_for(spark, raw_dir)
    job = "stream_fund_indicators"

    def follow(state: str) -> StreamingQuery:
        feeds = incremental.STATES[state].feeds
        arrivals = [raw_stream(spark, raw_dir, name).withColumn("table_name", F.lit(name)) for name in feeds]

        def fold(batch_df: DataFrame, batch_id: int) -> None:
            overrides = {name: batch_df.where(F.col("table_name") == name).drop("table_name") for name in feeds}
            batch = M.Models(R.Feeds(spark, raw_dir, overrides=overrides))
            base = incremental.states_as_of(store, job, (state,), _batch_mark(batch_id - 1))
            incremental.fold_batch(store, job, (state,), batch, base, _batch_mark(batch_id))

        return (
            reduce(DataFrame.unionByName, arrivals)
            .writeStream.foreachBatch(fold)
            .option("checkpointLocation", stream_checkpoint(spark, raw_dir, f"{job}__{state}"))
            .trigger(availableNow=True)
            .start()
        )

    for query in [follow(state) for state in INDICATOR_STATES]:
        query.awaitTermination()
    held = {s: store.current(incremental.state_table(job, s)) for s in INDICATOR_STATES}
    # Each stream counts its own micro-batches; their sum grows whenever one of the states did.
    covered = _batch_mark(sum(_batches(v) for v in held.values() if v is not None))
    return incremental.publish_derived(store, job, lambda m: m.fund_indicators, R.Feeds(spark, raw_dir), held, covered)
