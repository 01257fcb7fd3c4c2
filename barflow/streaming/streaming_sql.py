"""DuckDB statements that state the final results of the streaming jobs, used to test them."""

from barflow.operators.clean_sql import CONFORM_SCHEMA, DEDUPE_LATEST_DELIVERY, RESPONSE_OUTCOMES
from barflow.plans.ingest_sql import INGEST_BARS

INCREMENTAL_INGEST = INGEST_BARS

STREAM_CLEAN_BARS = CONFORM_SCHEMA

STREAM_RESPONSE_HEALTH = f"""
SELECT CAST(date_trunc('hour', timezone('UTC', requested_at)) AS TIMESTAMP) AS hour, outcome, count(*) AS responses
FROM ({RESPONSE_OUTCOMES}) GROUP BY ALL
"""

STREAM_MINUTE_COUNTS = f"""
SELECT Ticker, date, count(DISTINCT minute) AS minutes, count(DISTINCT delivery) AS deliveries
FROM ({CONFORM_SCHEMA}) GROUP BY Ticker, date
"""

STREAM_LATEST_BAR_PER_SYMBOL = f"""
WITH b AS ({DEDUPE_LATEST_DELIVERY}),
r AS (SELECT *, row_number() OVER (PARTITION BY Ticker ORDER BY date DESC, minute DESC) AS rn FROM b)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

_VALUES = ["label", "high", "low", "open_price", "close_price", "average", "volume", "notional", "numberOfTrades"]
_KEYS_EQUAL = "s.Ticker = t.Ticker AND s.date = t.date AND s.minute = t.minute"

# Replay batches: one per run_id, or one per delivery without a run; ordered by smallest delivery.
INCREMENTAL_INGEST_COMPAT = f"""
WITH rb AS (
  SELECT delivery, CASE WHEN run_id IS NOT NULL THEN 'run:' || run_id ELSE 'delivery:' || delivery END AS b
  FROM responses
), bo AS (SELECT b, min(delivery) AS batch_order FROM rb GROUP BY b),
d AS (SELECT DISTINCT rb.delivery, bo.batch_order FROM rb JOIN bo USING (b)),
c AS (SELECT c0.*, d.batch_order FROM ({CONFORM_SCHEMA}) c0 JOIN d USING (delivery)),
k AS (
  SELECT *, row_number() OVER (PARTITION BY Ticker, date, minute ORDER BY batch_order DESC, delivery DESC, seq DESC) AS rn,
         min(batch_order) OVER (PARTITION BY Ticker, date, minute) AS first_order
  FROM c
), s AS (
  SELECT Ticker, date, minute, label, high, low,
    CASE WHEN first_order < batch_order THEN low ELSE open_price END AS open_price,
    close_price, average, volume, notional, numberOfTrades
  FROM k WHERE rn = 1
)
SELECT t.Ticker, t.date, t.minute, s.label, s.high, s.low, s.low AS open_price, s.close_price, s.average,
       s.volume, s.notional, s.numberOfTrades
FROM bar_history t JOIN s ON {_KEYS_EQUAL}
UNION ALL
SELECT t.* FROM bar_history t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_KEYS_EQUAL})
UNION ALL
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM bar_history t WHERE {_KEYS_EQUAL})
"""
