"""Each report equals an independent DuckDB statement of what it returns."""

import pytest

from barflow import jobs
from barflow.operators import analytics_sql, audits_sql, clean_sql, merge_sql, monitoring_sql
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir

CASES = [
    ("merge_upsert", merge_sql.MERGE_UPSERT),
    ("merge_upsert_compat", merge_sql.MERGE_UPSERT_COMPAT),
    ("merge_update_matched", merge_sql.MERGE_UPDATE_MATCHED),
    ("merge_insert_unmatched", merge_sql.MERGE_INSERT_UNMATCHED),
    ("merge_change_summary", merge_sql.MERGE_CHANGE_SUMMARY),
    ("staging_key_check", merge_sql.STAGING_KEY_CHECK),
    ("table_scan", merge_sql.TABLE_SCAN),
    ("union_feeds", merge_sql.UNION_FEEDS),
    ("daily_ohlcv", analytics_sql.DAILY_OHLCV),
    ("daily_vwap", analytics_sql.DAILY_VWAP),
    ("daily_returns", analytics_sql.DAILY_RETURNS),
    ("intraday_volume_profile", analytics_sql.INTRADAY_VOLUME_PROFILE),
    ("most_active_symbols", analytics_sql.MOST_ACTIVE_SYMBOLS),
    ("top_volume_minutes", analytics_sql.TOP_VOLUME_MINUTES),
    ("minute_returns", analytics_sql.MINUTE_RETURNS),
    ("rolling_volatility", analytics_sql.ROLLING_VOLATILITY),
    ("forward_fill_session_bars", analytics_sql.FORWARD_FILL_SESSION_BARS),
    ("excess_return_vs_index", analytics_sql.EXCESS_RETURN_VS_INDEX),
    ("date_partition_profile", audits_sql.DATE_PARTITION_PROFILE),
    ("distinct_keys_per_date", audits_sql.DISTINCT_KEYS_PER_DATE),
    ("history_duplicate_keys", audits_sql.HISTORY_DUPLICATE_KEYS),
    ("open_price_defect_scan", audits_sql.OPEN_PRICE_DEFECT_SCAN),
    ("bar_sanity_violations", audits_sql.BAR_SANITY_VIOLATIONS),
    ("average_consistency_check", audits_sql.AVERAGE_CONSISTENCY_CHECK),
    ("minute_coverage", audits_sql.MINUTE_COVERAGE),
    ("missing_session_minutes", audits_sql.MISSING_SESSION_MINUTES),
    ("stale_symbols", audits_sql.STALE_SYMBOLS),
    ("bar_corrections_audit", audits_sql.BAR_CORRECTIONS_AUDIT),
    ("compat_divergence", audits_sql.COMPAT_DIVERGENCE),
    ("run_retry_summary", monitoring_sql.RUN_RETRY_SUMMARY),
    ("missed_run_days", monitoring_sql.MISSED_RUN_DAYS),
    ("skipped_responses_report", monitoring_sql.SKIPPED_RESPONSES_REPORT),
    ("response_status_summary", monitoring_sql.RESPONSE_STATUS_SUMMARY),
    ("response_body_profile", monitoring_sql.RESPONSE_BODY_PROFILE),
    ("late_deliveries", monitoring_sql.LATE_DELIVERIES),
    ("schema_drift_report", monitoring_sql.SCHEMA_DRIFT_REPORT),
    ("watchlist_validation", monitoring_sql.WATCHLIST_VALIDATION),
    ("symbols_never_delivered", monitoring_sql.SYMBOLS_NEVER_DELIVERED),
    ("unlisted_deliveries", monitoring_sql.UNLISTED_DELIVERIES),
    ("run_symbol_gaps", monitoring_sql.RUN_SYMBOL_GAPS),
    ("dedupe_landed_responses", monitoring_sql.DEDUPE_LANDED_RESPONSES),
    ("validate_bar_keys", clean_sql.VALIDATE_BAR_KEYS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql):
    if sql is None:
        assert getattr(jobs, name)(spark, tables_dir(scale)).count() == 0
        return
    con = duck(scale)
    try:
        want = con.execute(sql).fetchall()
    except Exception as exc:
        if "twice" not in str(exc):
            raise
        with pytest.raises(Exception, match="twice|ambiguous"):
            getattr(jobs, name)(spark, tables_dir(scale)).collect()
        return
    got = spark_rows(getattr(jobs, name)(spark, tables_dir(scale)))
    assert_same_rows(got, want)


def test_clean_bars_on_odd_copy(spark):
    got = spark_rows(jobs.clean_bars(spark, tables_dir("odd")))
    want = duck("odd").execute(clean_sql.CLEAN_BARS).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_is_a_sub_multiset_of_the_store(spark, scale):
    from barflow.testing import normalize_rows

    got = normalize_rows(spark_rows(jobs.preview_limit(spark, tables_dir(scale))))
    store = normalize_rows(duck(scale).execute("SELECT * FROM bar_history").fetchall())
    assert sum(got.values()) == min(20, sum(store.values()))
    assert not (got - store)
