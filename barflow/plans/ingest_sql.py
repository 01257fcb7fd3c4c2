"""DuckDB statements that state what the batch loads return, used to test them.

The source of a load is the latest delivery per key (``DEDUPE_LATEST_DELIVERY``), merged into
``bar_history`` with plain key equality.
"""

from barflow.operators.analytics_sql import DAILY_OHLCV
from barflow.operators.clean_sql import CLEAN_BARS, DEDUPE_LATEST_DELIVERY
from barflow.operators.merge_sql import MERGE_UPSERT, TABLE_SCAN, UNION_FEEDS
from barflow.operators.monitoring_sql import MISSED_RUN_DAYS, WATCHLIST_VALIDATION

_KEYS_EQUAL = "s.Ticker = t.Ticker AND s.date = t.date AND s.minute = t.minute"
_VALUES = ["label", "high", "low", "open_price", "close_price", "average", "volume", "notional", "numberOfTrades"]


def _over_responses(responses_sql: str) -> str:
    """The latest-delivery batch computed over a subset of responses."""
    return DEDUPE_LATEST_DELIVERY.replace("FROM responses)", f"FROM ({responses_sql}))")


def _load(batch_sql: str, open_from: str = "open_price") -> str:
    updated = ", ".join(
        (f"s.{open_from} AS open_price" if c == "open_price" else f"s.{c}") for c in _VALUES
    )
    return f"""
WITH s AS (SELECT Ticker, date, minute, {", ".join(_VALUES)} FROM ({batch_sql}))
SELECT t.Ticker, t.date, t.minute, {updated}
FROM bar_history t JOIN s ON {_KEYS_EQUAL}
UNION ALL
SELECT t.* FROM bar_history t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_KEYS_EQUAL})
UNION ALL
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM bar_history t WHERE {_KEYS_EQUAL})
"""


INGEST_BARS = _load(DEDUPE_LATEST_DELIVERY)

INGEST_BARS_COMPAT = _load(DEDUPE_LATEST_DELIVERY, open_from="low")

INGEST_ONE_RUN = _load(
    _over_responses(
        "SELECT * FROM responses WHERE run_id = (SELECT run_id FROM fetch_runs "
        "WHERE logical_date = DATE '2024-04-02' AND state = 'success')"
    )
)

BACKFILL_DATES = _load(
    f"SELECT * FROM ({DEDUPE_LATEST_DELIVERY}) WHERE date BETWEEN DATE '2024-03-28' AND DATE '2024-04-03'"
)

CREATE_BAR_TABLES = TABLE_SCAN
WRITE_TABLE = UNION_FEEDS
RELOAD_STAGING = CLEAN_BARS
CLUSTERED_WRITE = TABLE_SCAN
STAGED_UPSERT = MERGE_UPSERT

REFETCH_PLAN = f"""
WITH stored AS (SELECT DISTINCT Ticker, date FROM ({INGEST_BARS})),
days AS (
  SELECT date FROM stored
  UNION SELECT logical_date FROM ({MISSED_RUN_DAYS}) WHERE isodow(logical_date) < 6
)
SELECT symbol, date, strftime(date, '%Y%m%d') AS request_range
FROM watchlist JOIN days ON date >= added_on
WHERE active AND symbol NOT IN (SELECT symbol FROM ({WATCHLIST_VALIDATION}))
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.Ticker = symbol AND s.date = days.date)
"""

_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in _VALUES)
_CHANGED = f"bar_history t JOIN s ON {_KEYS_EQUAL} WHERE NOT ({_SAME})"

#: The feed of a load, without its load_id.
LOAD_CHANGE_FEED = f"""
WITH s AS (SELECT Ticker, date, minute, {", ".join(_VALUES)} FROM ({DEDUPE_LATEST_DELIVERY}))
SELECT 'before' AS change, t.* FROM {_CHANGED}
UNION ALL SELECT 'after', s.* FROM {_CHANGED}
UNION ALL SELECT 'insert', s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM bar_history t WHERE {_KEYS_EQUAL})
"""

REFRESH_DAILY_BARS = DAILY_OHLCV.replace("FROM bar_history", f"FROM ({INGEST_BARS})")

WITHDRAW_RUN = _load(
    _over_responses(
        "SELECT * FROM responses WHERE run_id IS DISTINCT FROM (SELECT min(run_id) FROM fetch_runs "
        "WHERE logical_date = DATE '2024-04-02' AND state = 'success')"
    )
)
