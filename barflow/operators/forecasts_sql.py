"""DuckDB statements that state what the forecasts and their tests return, used to test them."""

from barflow.operators.analytics_sql import MINUTE_RETURNS
from barflow.operators.clean_sql import DEDUPE_LATEST_DELIVERY

VOLATILITY_FORECAST = f"""
WITH r AS (SELECT Ticker, date, sqrt(sum(log_return * log_return)) AS realized FROM ({MINUTE_RETURNS}) GROUP BY ALL),
k AS (
  SELECT a.Ticker, a.date, a.realized, avg(b.realized) AS mean, arg_max(b.realized, b.date) AS previous
  FROM r a JOIN r b ON a.Ticker = b.Ticker AND b.date < a.date GROUP BY ALL
), f AS (
  SELECT d.date, sum((k.previous - k.mean) * (k.realized - k.mean)) AS xy, sum((k.previous - k.mean) ** 2) AS xx
  FROM (SELECT DISTINCT date FROM k) d LEFT JOIN k ON k.date < d.date GROUP BY d.date
)
SELECT Ticker, date,
  mean + CASE WHEN xx > 0 THEN greatest(0, least(1, xy / xx)) ELSE 0 END * (previous - mean) AS forecast,
  previous, realized
FROM k JOIN f USING (date)
"""

VOLUME_SCHEDULE_BACKTEST = f"""
WITH b AS (
  SELECT Ticker, date, minute, average::DOUBLE AS price, volume::DOUBLE AS volume
  FROM ({DEDUPE_LATEST_DELIVERY}) WHERE average > 0 AND volume > 0
), w AS (
  SELECT b.*, (SELECT sum(e.volume) FROM b e WHERE e.Ticker = b.Ticker AND e.minute = b.minute AND e.date < b.date) AS weight
  FROM b
), d AS (
  SELECT Ticker, date, count(weight) AS minutes, sum(price * weight) / sum(weight) AS schedule_price,
    sum(price * volume) / sum(volume) AS vwap
  FROM w GROUP BY Ticker, date
)
SELECT *, schedule_price / vwap AS price_ratio FROM d
"""
