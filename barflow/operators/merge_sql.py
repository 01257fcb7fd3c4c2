"""DuckDB statements that state what the merge operators return, used to test them.

Views: ``bar_history`` (target) and ``bar_staging`` (source). A source key held twice makes
the statement fail through ``error()``, as the merge does.
"""

_KEYS_EQUAL = "s.Ticker = t.Ticker AND s.date = t.date AND s.minute = t.minute"

_VALUES = ["label", "high", "low", "open_price", "close_price", "average", "volume", "notional", "numberOfTrades"]

_GUARD = """
WITH guard AS (
  SELECT CASE WHEN max(n) > 1 THEN error('merge source holds a key twice') END AS g
  FROM (SELECT count(*) AS n FROM bar_staging GROUP BY Ticker, date, minute)
)"""


def _upsert(open_from: str) -> str:
    updated = ", ".join(
        (f"s.{open_from} AS open_price" if c == "open_price" else f"s.{c}") for c in _VALUES
    )
    return f"""{_GUARD}
SELECT t.Ticker, t.date, t.minute, {updated}
FROM bar_history t JOIN bar_staging s ON {_KEYS_EQUAL}, guard WHERE guard.g IS NULL
UNION ALL
SELECT t.* FROM bar_history t
WHERE NOT EXISTS (SELECT 1 FROM bar_staging s WHERE {_KEYS_EQUAL})
UNION ALL
SELECT s.* FROM bar_staging s
WHERE NOT EXISTS (SELECT 1 FROM bar_history t WHERE {_KEYS_EQUAL})
"""


MERGE_UPSERT = _upsert("open_price")

MERGE_UPSERT_COMPAT = _upsert("low")

MERGE_UPDATE_MATCHED = f"""{_GUARD}
SELECT t.Ticker, t.date, t.minute, {", ".join(f"s.{c}" for c in _VALUES)}
FROM bar_history t JOIN bar_staging s ON {_KEYS_EQUAL}, guard WHERE guard.g IS NULL
"""

MERGE_INSERT_UNMATCHED = f"""
SELECT * FROM bar_history
UNION ALL
SELECT s.* FROM bar_staging s
WHERE NOT EXISTS (SELECT 1 FROM bar_history t WHERE {_KEYS_EQUAL})
"""

MERGE_CHANGE_SUMMARY = f"""
WITH u AS (
  SELECT t.date, count(*) AS n FROM bar_history t
  WHERE EXISTS (SELECT 1 FROM bar_staging s WHERE {_KEYS_EQUAL}) GROUP BY t.date
), i AS (
  SELECT s.date, count(*) AS n FROM bar_staging s
  WHERE NOT EXISTS (SELECT 1 FROM bar_history t WHERE {_KEYS_EQUAL}) GROUP BY s.date
), k AS (
  SELECT t.date, count(*) AS n FROM bar_history t
  WHERE NOT EXISTS (SELECT 1 FROM bar_staging s WHERE {_KEYS_EQUAL}) GROUP BY t.date
), d AS (SELECT date FROM bar_history UNION SELECT date FROM bar_staging)
SELECT d.date, coalesce(u.n, 0) AS updated_rows, coalesce(i.n, 0) AS inserted_rows,
       coalesce(k.n, 0) AS untouched_rows
FROM d LEFT JOIN u USING (date) LEFT JOIN i USING (date) LEFT JOIN k USING (date)
"""

STAGING_KEY_CHECK = """
SELECT Ticker, date, minute, count(*) AS copies FROM bar_staging
GROUP BY Ticker, date, minute
HAVING count(*) > 1 OR Ticker IS NULL OR date IS NULL OR minute IS NULL
"""

TABLE_SCAN = "SELECT * FROM bar_history"

UNION_FEEDS = "SELECT * FROM bar_history UNION ALL SELECT * FROM bar_staging"

HISTORY_DEDUPLICATION = """
SELECT * FROM bar_history
QUALIFY row_number() OVER (PARTITION BY Ticker, date, minute ORDER BY
  volume DESC NULLS LAST, notional DESC NULLS LAST, numberOfTrades DESC NULLS LAST, open_price DESC NULLS LAST,
  high DESC NULLS LAST, low DESC NULLS LAST, close_price DESC NULLS LAST, average DESC NULLS LAST, label DESC NULLS LAST) = 1
"""
