"""DuckDB statements that state what the audits return, used to test them."""

from barflow.operators.clean_sql import CONFORM_SCHEMA, DEDUPE_LATEST_DELIVERY

DATE_PARTITION_PROFILE = """
WITH s AS (SELECT date, Ticker, count(*) AS n FROM bar_history GROUP BY date, Ticker)
SELECT date, sum(n) AS rows, count(Ticker) AS symbols,
  arg_min(Ticker, (-n, Ticker)) AS top_symbol, max(n) AS top_symbol_rows
FROM s GROUP BY date
"""

DISTINCT_KEYS_PER_DATE = """
WITH k AS (SELECT date, Ticker, minute, count(*) AS n FROM bar_history GROUP BY ALL)
SELECT date, sum(n) AS rows, count(*) AS distinct_keys, count(*) FILTER (WHERE n >= 2) AS repeated_keys
FROM k GROUP BY date
"""

HISTORY_DUPLICATE_KEYS = """
WITH v AS (SELECT *, count(*) AS n FROM bar_history GROUP BY ALL)
SELECT Ticker, date, minute, sum(n) AS copies, count(*) AS versions
FROM v GROUP BY Ticker, date, minute HAVING sum(n) >= 2
"""

OPEN_PRICE_DEFECT_SCAN = """
SELECT Ticker, date, count(*) AS rows,
  count(*) FILTER (WHERE open_price = low) AS open_equals_low,
  CAST(count(*) FILTER (WHERE open_price = low) AS DOUBLE) / count(*) AS open_equals_low_share
FROM bar_history GROUP BY Ticker, date
"""

BAR_SANITY_VIOLATIONS = """
SELECT Ticker, date, minute, 'low_above_high' AS rule FROM bar_history WHERE low > high
UNION ALL SELECT Ticker, date, minute, 'open_outside_range' FROM bar_history
  WHERE open_price IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND (open_price < low OR open_price > high)
UNION ALL SELECT Ticker, date, minute, 'close_outside_range' FROM bar_history
  WHERE close_price IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND (close_price < low OR close_price > high)
UNION ALL SELECT Ticker, date, minute, 'average_outside_range' FROM bar_history
  WHERE average IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND (average < low OR average > high)
UNION ALL SELECT Ticker, date, minute, 'negative_amount' FROM bar_history
  WHERE volume IS NOT NULL AND notional IS NOT NULL AND numberOfTrades IS NOT NULL
    AND (volume < 0 OR notional < 0 OR numberOfTrades < 0)
UNION ALL SELECT Ticker, date, minute, 'zero_price_with_volume' FROM bar_history
  WHERE volume IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND open_price IS NOT NULL
    AND close_price IS NOT NULL AND average IS NOT NULL AND volume > 0
    AND (high = 0 OR low = 0 OR open_price = 0 OR close_price = 0 OR average = 0)
"""

AVERAGE_CONSISTENCY_CHECK = """
WITH b AS (
  SELECT *, CAST(notional AS DOUBLE) / CAST(volume AS DOUBLE) AS implied_average FROM bar_history
  WHERE volume > 0 AND average IS NOT NULL AND notional IS NOT NULL
)
SELECT Ticker, date, minute, average, implied_average FROM b
WHERE abs(CAST(average AS DOUBLE) - implied_average) > 0.01 * implied_average
"""

MINUTE_COVERAGE = """
SELECT Ticker, date, count(*) AS rows, count(DISTINCT minute) AS minutes,
  min(minute) AS first_minute, max(minute) AS last_minute
FROM bar_history GROUP BY Ticker, date
"""

MISSING_SESSION_MINUTES = """
WITH days AS (SELECT DISTINCT Ticker, date FROM bar_history),
g AS (
  SELECT Ticker, date, printf('%02d:%02d:00', (570 + i) // 60, (570 + i) % 60) AS minute
  FROM days, range(0, 390) t(i)
)
SELECT * FROM g
WHERE NOT EXISTS (SELECT 1 FROM bar_history b WHERE b.Ticker = g.Ticker AND b.date = g.date AND b.minute = g.minute)
"""

STALE_SYMBOLS = """
WITH l AS (SELECT Ticker, max(date) AS last_date FROM bar_history GROUP BY Ticker)
SELECT w.symbol, l.last_date,
  CAST(datediff('day', l.last_date, (SELECT max(date) FROM bar_history)) AS INTEGER) AS days_behind
FROM watchlist w LEFT JOIN l ON l.Ticker = w.symbol WHERE w.active
"""

BAR_CORRECTIONS_AUDIT = f"""
WITH c AS ({CONFORM_SCHEMA})
SELECT Ticker, date, minute,
  count(DISTINCT (label, high, low, open_price, close_price, average, volume, notional, numberOfTrades)) AS versions,
  count(DISTINCT delivery) AS deliveries, min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM c GROUP BY Ticker, date, minute
HAVING count(DISTINCT (label, high, low, open_price, close_price, average, volume, notional, numberOfTrades)) >= 2
"""

COMPAT_DIVERGENCE = f"""
WITH b AS ({DEDUPE_LATEST_DELIVERY})
SELECT Ticker, date, minute, open_price AS open_default, low AS open_compat FROM b
WHERE open_price IS DISTINCT FROM low
  AND EXISTS (SELECT 1 FROM bar_history t WHERE t.Ticker = b.Ticker AND t.date = b.date AND t.minute = b.minute)
"""
