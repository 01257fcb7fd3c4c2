"""Named jobs over a tables folder.

Each function takes a Spark session and the folder holding the input tables (``responses``,
``bar_history``, ``bar_staging``, ``watchlist``, ``fetch_runs``; one Parquet file or folder
each) and returns the job's result as a DataFrame. Jobs that write tables place them in a fresh
folder under the session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as _F

from barflow.operators import (
    analytics,
    approx,
    audits,
    clean,
    correlations,
    dedupe,
    forecasts,
    merge,
    models,
    monitoring,
    versions,
)
from barflow.schema import BAR_COLUMNS
from barflow.plans import daily, replay, withdraw
from barflow.plans.ingest import BarStore, clean_batch, ingest, materialize_batch, stored_changes, stored_report
from barflow.session import new_scratch_dir, scratch_root
from barflow.sinks import colocated, maintenance
from barflow.sinks import tables as sink
from barflow.sinks.upsert import staged_upsert as _staged_upsert
from barflow.sources import responses as resp
from barflow.sources.tables import Tables, preview, read_bars
from barflow.streaming import ingest as stream_ingest
from barflow.streaming import monitors
from barflow.streaming.source import response_stream


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed responses, dealt over ``spark.barflow.decode.tasks`` tasks if that is set."""
    tasks = spark.conf.get("spark.barflow.decode.tasks", None)
    return resp.spread(Tables(spark, tables_dir).responses, int(tasks) if tasks else None)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the distinct usable deliveries, each field as the exact text of the body."""
    return resp.decode_records(resp.distinct_deliveries(_landed(spark, tables_dir)))


def _cleaned_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bars of every landed response with delivery and seq; copies are not removed."""
    return clean.clean_records(resp.decode_records(_landed(spark, tables_dir)), keep_position=True)


def _latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered bars reduced to the latest version per key, with their delivery."""
    return dedupe.latest_delivery_bars(_cleaned_with_position(spark, tables_dir))


# Responses and decoding ---------------------------------------------------------------------


def dedupe_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed delivery: copies stored twice by the at-least-once landing are removed."""
    return resp.distinct_deliveries(Tables(spark, tables_dir).responses)


def skip_failed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that carry bars: no transport error, status below 400, a non-empty JSON array of objects."""
    return resp.usable_responses(Tables(spark, tables_dir).responses)


def json_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bar record of every usable response, each field as the exact text of the body."""
    return _records(spark, tables_dir)


def tag_and_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw records with the requested symbol as Ticker and open/close under their stored names."""
    return clean.tag_and_rename(_records(spark, tables_dir))


def parse_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's date and minute parsed strictly; malformed text fails the job."""
    return clean.parse_keys(_records(spark, tables_dir))


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight measures of each record as doubles; text that is not a number becomes null."""
    return clean.coerce_measures(_records(spark, tables_dir))


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures with null or NaN set to 0 and a null label set to '0'."""
    return clean.fill_nulls(_records(spark, tables_dir))


def drop_empty_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled records except those whose eight measures are all 0."""
    return clean.drop_empty_bars(_records(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records rounded to the stored decimal types, with delivery and seq; invalid records fail the job."""
    return clean.conform_schema(_records(spark, tables_dir))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging batch of all landed responses; ``clean_batch`` also exposes the skipped ones."""
    return clean_batch(_landed(spark, tables_dir)).bars


def coercion_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered measure text that is not a finite number and is therefore stored as 0."""
    return clean.coercion_quarantine(_records(spark, tables_dir))


def validate_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered record and reason that would make the load fail."""
    return clean.validate_records(_records(spark, tables_dir))


def dedupe_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned bar per key from the greatest delivery, then the later body position."""
    return _latest_batch(spark, tables_dir)


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each delivered bar and the deliveries between which it was current."""
    # The request time travels with the delivery, so no join has to fetch it for every bar.
    sent = _F.struct("delivery", "requested_at").alias("delivery")
    records = resp.decode_records(_landed(spark, tables_dir).withColumn("delivery", sent))
    delivered = clean.clean_records(records, keep_position=True).withColumn("requested_at", _F.col("delivery.requested_at"))
    return versions.bar_versions(delivered.withColumn("delivery", _F.col("delivery.delivery")))


# Merge --------------------------------------------------------------------------------------


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bar_history after upserting bar_staging on (Ticker, date, minute)."""
    t = Tables(spark, tables_dir)
    return merge.upsert(t.bar_history, t.bar_staging)


def merge_upsert_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upsert with the historical rule that takes a matched row's open_price from the staging low."""
    t = Tables(spark, tables_dir)
    return merge.upsert(t.bar_history, t.bar_staging, updates=merge.COMPAT_UPDATES)


def merge_update_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar_history rows that match a staging key, after taking the staging values."""
    t = Tables(spark, tables_dir)
    return merge.update_matched(t.bar_history, t.bar_staging)


def merge_insert_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bar_history plus the staging rows whose key it lacks, nothing updated."""
    t = Tables(spark, tables_dir)
    return merge.insert_unmatched(t.bar_history, t.bar_staging)


def merge_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, rows the staging upsert updates, inserts and leaves untouched."""
    t = Tables(spark, tables_dir)
    return merge.change_summary(t.bar_history, t.bar_staging)


def staging_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging keys held more than once or with a null part, which must stop the upsert."""
    return merge.staging_key_check(Tables(spark, tables_dir).bar_staging)


# Scans --------------------------------------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the stored bar table, 12 columns in stored order."""
    return Tables(spark, tables_dir).bar_history


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 20 stored bars in no defined order, to confirm a load."""
    return preview(Tables(spark, tables_dir).bar_history, limit=20)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bar_history and bar_staging appended by column name, duplicates kept."""
    t = Tables(spark, tables_dir)
    return t.bar_history.unionByName(t.bar_staging, allowMissingColumns=True).select(*BAR_COLUMNS)


# Market analytics ---------------------------------------------------------------------------


def daily_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily bar per symbol and day: first open, last close, high, low, summed amounts."""
    return analytics.daily_ohlcv(Tables(spark, tables_dir).bar_history)


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and day, from notional and from the average."""
    return analytics.daily_vwap(Tables(spark, tables_dir).bar_history)


def most_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten symbols with the largest traded value."""
    return analytics.most_active_symbols(Tables(spark, tables_dir).bar_history)


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close log return per symbol between consecutive stored trading days."""
    return analytics.daily_returns(Tables(spark, tables_dir).bar_history)


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute of day: days seen, average volume and share of the symbol's volume."""
    return analytics.intraday_volume_profile(Tables(spark, tables_dir).bar_history)


def top_volume_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day, the three minutes with the largest volume."""
    return analytics.top_volume_minutes(Tables(spark, tables_dir).bar_history)


def minute_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log return from each priced minute to the next, over the latest delivered bars."""
    return analytics.minute_returns(_latest_batch(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of the last thirty minutes of returns, per symbol and minute."""
    return analytics.rolling_volatility(minute_returns(spark, tables_dir))


def forward_fill_session_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full 09:30-15:59 grid per symbol-day, minutes without a bar carrying the last close."""
    # The batch feeds both the minute grid and the bars joined onto it; compute it once.
    scratch_root(spark)
    return analytics.forward_fill_session_bars(_latest_batch(spark, tables_dir).checkpoint())


def excess_return_vs_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's minute return minus the index ETF's return at the same or latest earlier minute."""
    # The returns feed both sides of the as-of join; a reliable checkpoint computes them once.
    scratch_root(spark)
    return analytics.excess_return_vs_index(minute_returns(spark, tables_dir).checkpoint())


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the minute returns of every two symbols, for portfolio risk."""
    scratch_root(spark)
    return correlations.return_correlations(minute_returns(spark, tables_dir).checkpoint())


def volatility_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's volatility of a day, forecast from earlier days, next to what came."""
    return forecasts.volatility_forecast(minute_returns(spark, tables_dir))


def volume_schedule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close orders spread by a symbol's past volume curve come to the day's average price."""
    return forecasts.volume_schedule_backtest(_latest_batch(spark, tables_dir))


# Audits of stored and delivered bars --------------------------------------------------------


def date_partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day: rows, symbols and the most heavily loaded symbol."""
    return audits.date_partition_profile(Tables(spark, tables_dir).bar_history)


def distinct_keys_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day: rows, distinct keys and repeated keys."""
    return audits.distinct_keys_per_date(Tables(spark, tables_dir).bar_history)


def history_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys held by two or more rows, with copies and distinct versions."""
    return audits.history_duplicate_keys(Tables(spark, tables_dir).bar_history)


def open_price_defect_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day, how many stored bars have open_price equal to low."""
    return audits.open_price_defect_scan(Tables(spark, tables_dir).bar_history)


def bar_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose prices and amounts contradict each other, one row per broken rule."""
    return audits.bar_sanity_violations(Tables(spark, tables_dir).bar_history)


def average_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose average is more than 1% away from notional / volume."""
    return audits.average_consistency_check(Tables(spark, tables_dir).bar_history)


def minute_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day: rows, distinct minutes, first and last minute."""
    return audits.minute_coverage(Tables(spark, tables_dir).bar_history)


def missing_session_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular-session minutes for which a stored symbol-day has no bar."""
    return audits.missing_session_minutes(Tables(spark, tables_dir).bar_history)


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active watchlist symbols: last stored day and how far it lags the store."""
    t = Tables(spark, tables_dir)
    return audits.stale_symbols(t.watchlist, t.bar_history)


def bar_corrections_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered in two or more differing versions."""
    # Copies of a response add no version and no delivery, so they need not be removed first.
    return audits.bar_corrections_audit(_cleaned_with_position(spark, tables_dir))


def compat_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on which the historical and the corrected update rule store different open prices."""
    batch = materialize_batch(spark, _latest_batch(spark, tables_dir))
    return audits.compat_divergence(batch, Tables(spark, tables_dir).bar_history)


# Runs, responses and watchlist --------------------------------------------------------------


def missed_run_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days on which the daily fetch never succeeded."""
    return monitoring.missed_run_days(Tables(spark, tables_dir).fetch_runs)


def run_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scheduled day: tries, final state, success and time span."""
    return monitoring.run_retry_summary(Tables(spark, tables_dir).fetch_runs)


def skipped_responses_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that add no bars, with the reason and masked tokens."""
    return monitoring.skipped_responses_report(Tables(spark, tables_dir).responses)


def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and outcome: distinct responses and request time range."""
    return monitoring.response_status_summary(Tables(spark, tables_dir).responses)


def response_body_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable response: records, body size and distinct days."""
    return monitoring.response_body_profile(resp.usable_responses(Tables(spark, tables_dir).responses))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable responses delivering bars five or more days after their trading day."""
    return monitoring.late_deliveries(resp.usable_responses(Tables(spark, tables_dir).responses))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fields beyond the known eleven, with how often they occur."""
    usable = resp.usable_responses(Tables(spark, tables_dir).responses)
    return monitoring.schema_drift_report(resp.record_field_names(usable))


def watchlist_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist symbols that cannot be fetched as written, with a suggested fix."""
    return monitoring.watchlist_validation(Tables(spark, tables_dir).watchlist)


def symbols_never_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active watchlist symbols for which no usable response ever landed."""
    t = Tables(spark, tables_dir)
    return monitoring.symbols_never_delivered(t.watchlist, t.responses)


def unlisted_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched symbols that are not in the watchlist."""
    t = Tables(spark, tables_dir)
    return monitoring.unlisted_deliveries(t.watchlist, t.responses)


def run_symbol_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful scheduled day, active symbols without a usable response from its tries."""
    t = Tables(spark, tables_dir)
    return monitoring.run_symbol_gaps(t.fetch_runs, t.watchlist, t.responses)


def latest_symbol_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active watchlist symbol with its latest usable landed response."""
    t = Tables(spark, tables_dir)
    return monitoring.latest_symbol_responses(t.watchlist, t.responses)


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that would fill the symbol-days which the store lacks after the ingest."""
    t = Tables(spark, tables_dir)
    return monitoring.refetch_plan(t.watchlist, t.fetch_runs, ingest_bars(spark, tables_dir))


def request_rate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how fast requests were sent against the limit of five a second, and refusals."""
    return monitoring.request_rate_audit(Tables(spark, tables_dir).responses)


def intraday_poll_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol-day, the share of the session that polls delivered before the daily fetch."""
    t, poll = Tables(spark, tables_dir), monitoring.is_poll()
    sent = _F.struct("delivery", _F.when(poll, _F.col("requested_at")).alias("polled_at")).alias("delivery")
    records = resp.decode_records(_landed(spark, tables_dir).withColumn("delivery", sent))
    bars = clean.clean_records(records, keep_position=True).select("Ticker", "date", "minute", "delivery.*")
    return monitoring.intraday_poll_completeness(bars, t.responses.where(poll), t.fetch_runs, t.watchlist)


# Approximate statistics ---------------------------------------------------------------------


def approx_distinct_symbols_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols delivered per day (HyperLogLog++)."""
    # Distinct counts do not depend on copies of a response, so they need not be removed first.
    return approx.approx_distinct_symbols_per_date(_cleaned_with_position(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of minute volume per symbol."""
    return approx.approx_volume_quantiles(Tables(spark, tables_dir).bar_history)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact answered count and approximate p50 and p95 latency per symbol."""
    deliveries = Tables(spark, tables_dir).responses.select("delivery", "symbol", "latency_ms")
    return approx.approx_latency_percentiles(deliveries.dropDuplicates(["delivery"]))


def approx_heavy_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols holding a large share of landed responses (hot keys)."""
    deliveries = Tables(spark, tables_dir).responses.select("delivery", "symbol")
    return approx.approx_heavy_symbols(deliveries.dropDuplicates(["delivery"]))


# Learned profiles ---------------------------------------------------------------------------


def volume_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars scored against each symbol's usual volume at that minute."""
    profile = models.fit_volume_profile(Tables(spark, tables_dir).bar_history)
    return models.score_volume_anomalies(profile, _latest_batch(spark, tables_dir))


def response_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure propensity per symbol and UTC hour of request, smoothed towards the hour's rate."""
    t = Tables(spark, tables_dir)
    return models.fit_failure_model(monitoring.classified(t.responses), t.fetch_runs)


# Tables, layout and loads -------------------------------------------------------------------


def _new_store(spark: SparkSession, history: DataFrame | None) -> BarStore:
    """A fresh target and staging table; the target starts as ``history`` in clustered layout."""
    root = new_scratch_dir(spark, "store")
    name = _uuid.uuid4().hex[:12]
    store = BarStore(f"bars_{name}", f"{root}/target", f"bars_staging_{name}", f"{root}/staging")
    if history is not None:
        sink.clustered_write(history, store.target_path, mode="errorifexists")
    return store


def create_bar_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the target and staging tables; the existing target holds bar_history."""
    store = _new_store(spark, Tables(spark, tables_dir).bar_history)
    store.ensure(spark)
    store.ensure(spark)
    return store.target(spark)


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bar_history to a new named table, then append bar_staging to it by name."""
    t = Tables(spark, tables_dir)
    name = f"bars_{_uuid.uuid4().hex[:12]}"
    sink.write_table(t.bar_history, name, mode="replace", location=new_scratch_dir(spark, "table"))
    sink.write_table(t.bar_staging, name, mode="append")
    return sink.read_table(spark, name)


def reload_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the staging table's rows (initially bar_staging) with the cleaned batch."""
    t = Tables(spark, tables_dir)
    store = _new_store(spark, None)
    sink.write_table(t.bar_staging, store.staging_table, mode="replace", location=store.staging_path)
    batch = materialize_batch(spark, clean.clean_records(_records(spark, tables_dir)))
    sink.reload_staging(spark, batch, store.staging_table)
    return store.staging(spark)


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite bar_history partitioned by date, clustered by symbol and sorted by minute."""
    path = f"{new_scratch_dir(spark, 'clustered')}/bars"
    sink.clustered_write(Tables(spark, tables_dir).bar_history, path, mode="errorifexists")
    return read_bars(spark, path)


def staged_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate bar_staging and merge it into a store holding bar_history."""
    t = Tables(spark, tables_dir)
    store = _new_store(spark, t.bar_history)
    _staged_upsert(spark, t.bar_staging, store.target_path)
    return read_bars(spark, store.target_path)


def colocated_bar_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge bar_staging into bar_history as tables bucketed alike by bar key."""
    t, root, name = Tables(spark, tables_dir), new_scratch_dir(spark, "colocated"), _uuid.uuid4().hex[:12]
    history, staging = f"bars_{name}", f"bars_staging_{name}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    colocated.create_colocated_table(t.bar_history, history, buckets, f"{root}/history")
    colocated.create_colocated_table(t.bar_staging, staging, buckets, f"{root}/staging")
    colocated.merge_colocated(spark, history, staging, f"{root}/merged")
    return sink.read_table(spark, history)


def history_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair a store holding bar_history: one row per key stays, the others are set aside."""
    store = _new_store(spark, Tables(spark, tables_dir).bar_history)
    maintenance.remove_repeated_keys(spark, store.target_path, f"{store.target_path}-removed")
    return read_bars(spark, store.target_path)


def _ingest(spark, tables_dir, updates=merge.DEFAULT_UPDATES, responses=None, record_filter=None):
    t = Tables(spark, tables_dir)
    store = _new_store(spark, t.bar_history)
    landed = _landed(spark, tables_dir) if responses is None else responses
    return ingest(spark, landed, store, updates=updates, record_filter=record_filter).target


def ingest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed responses cleaned, reduced to the latest delivery per bar and upserted."""
    return _ingest(spark, tables_dir)


def ingest_skipped_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest with a stored report of the responses that it skipped; returns the report."""
    store, reports = _new_store(spark, Tables(spark, tables_dir).bar_history), f"{new_scratch_dir(spark, 'reports')}/skipped"
    load = ingest(spark, _landed(spark, tables_dir), store, report_path=reports)
    return stored_report(spark, reports, load.load_id)


def load_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest with a stored feed of the rows that it adds or alters; returns the feed."""
    store, feed = _new_store(spark, Tables(spark, tables_dir).bar_history), f"{new_scratch_dir(spark, 'feeds')}/changes"
    load = ingest(spark, _landed(spark, tables_dir), store, feed_path=feed)
    return stored_changes(spark, feed).where(_F.col("load_id") == load.load_id)


def refresh_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored table of daily bars, brought up to date after the ingest."""
    history, root = Tables(spark, tables_dir).bar_history, new_scratch_dir(spark, "daily-bars")
    store = _new_store(spark, history)
    daily.create_daily_bars(history, f"{root}/bars")
    ingest(spark, _landed(spark, tables_dir), store, feed_path=f"{root}/changes")
    daily.refresh_daily_bars(spark, store.target_path, f"{root}/changes", f"{root}/bars")
    return daily.read_daily_bars(spark, f"{root}/bars")


def withdraw_run(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, logical_date: _dt.date = _dt.date(2024, 4, 2)
) -> DataFrame:
    """The ingest, then the bars of one fetch run taken out again: ``run_id``, or without one the
    first successful run of ``logical_date``, if there is any."""
    t, landed = Tables(spark, tables_dir), _landed(spark, tables_dir)
    if run_id is None:
        of_day = t.fetch_runs.where((_F.col("logical_date") == _F.lit(logical_date)) & (_F.col("state") == "success"))
        run_id = of_day.agg(_F.min("run_id")).first()[0]
    store = _new_store(spark, t.bar_history)
    ingest(spark, landed, store)
    if run_id is not None:
        withdraw.withdraw_run(spark, landed, t.bar_history, store.target_path, run_id)
    return read_bars(spark, store.target_path)


def ingest_bars_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest with the historical update rule (open_price from the delivered low)."""
    return _ingest(spark, tables_dir, updates=merge.COMPAT_UPDATES)


def _scheduled_run_id(spark: SparkSession, tables_dir: str, logical_date: _dt.date):
    rows = (
        Tables(spark, tables_dir)
        .fetch_runs.where((_F.col("logical_date") == _F.lit(logical_date)) & (_F.col("state") == "success"))
        .select("run_id")
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one successful run for {logical_date}, found {len(rows)}")
    return rows[0]["run_id"]


def ingest_one_run(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, logical_date: _dt.date = _dt.date(2024, 4, 2)
) -> DataFrame:
    """Load the responses of one fetch run as one batch: ``run_id``, or without one the successful
    run of ``logical_date``."""
    run = _scheduled_run_id(spark, tables_dir, logical_date) if run_id is None else run_id
    responses = Tables(spark, tables_dir).responses.where(_F.col("run_id") == _F.lit(run))
    # One run is a small slice of the landing, so all cores can share it.
    return _ingest(spark, tables_dir, responses=resp.spread(responses, spark.sparkContext.defaultParallelism))


def backfill_dates(
    spark: SparkSession,
    tables_dir: str,
    first: _dt.date = _dt.date(2024, 3, 28),
    last: _dt.date = _dt.date(2024, 4, 3),
) -> DataFrame:
    """Re-ingest landed bars dated ``first`` to ``last`` inclusive; other dates stay as stored."""
    in_range = _F.col("date").between(_F.lit(first), _F.lit(last))
    return _ingest(spark, tables_dir, record_filter=in_range)


# Streaming ----------------------------------------------------------------------------------


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed responses into a store that starts as bar_history."""
    t = Tables(spark, tables_dir)
    store = _new_store(spark, t.bar_history)
    work = new_scratch_dir(spark, "incremental")
    stream_ingest.incremental_ingest(
        spark, t.path("responses"), store.target_path, f"{work}/versions", f"{work}/checkpoint"
    )
    return read_bars(spark, store.target_path)


def incremental_ingest_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay deliveries run by run under the historical update rule into the stored history."""
    t = Tables(spark, tables_dir)
    store = _new_store(spark, t.bar_history)
    replay.replay(spark, _landed(spark, tables_dir), store.target_path, "deliveries")
    return read_bars(spark, store.target_path)


def stream_clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bars of every landed response appended once to a bar log."""
    t = Tables(spark, tables_dir)
    work = new_scratch_dir(spark, "bar-log")
    stream = monitors.bar_log(response_stream(spark, t.path("responses")))
    monitors.run_append(stream, f"{work}/log", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/log").select("delivery", "seq", *BAR_COLUMNS)


def stream_response_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming: distinct responses per UTC hour of request and outcome."""
    t = Tables(spark, tables_dir)
    work = new_scratch_dir(spark, "response-health")
    stream = monitors.response_health(response_stream(spark, t.path("responses")))
    monitors.run_complete(stream, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select("hour", "outcome", "responses")


def stream_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming: distinct minutes and deliveries per symbol and day so far."""
    t = Tables(spark, tables_dir)
    work = new_scratch_dir(spark, "minute-counts")
    stream = monitors.minute_counts(response_stream(spark, t.path("responses")))
    monitors.run_update(stream, f"{work}/table", f"{work}/checkpoint", ["Ticker", "date"])
    return spark.read.parquet(f"{work}/table").select("Ticker", "date", "minutes", "deliveries")


def stream_latest_bar_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming: per symbol, the latest minute bar in its latest delivered version."""
    t = Tables(spark, tables_dir)
    work = new_scratch_dir(spark, "latest-bar")
    stream = monitors.latest_bar_per_symbol(response_stream(spark, t.path("responses")))
    monitors.run_complete(stream, f"{work}/table", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/table").select(*BAR_COLUMNS, "delivery")
