"""DuckDB statements that state what the market analytics return, used to test them."""

from barflow.operators.clean_sql import DEDUPE_LATEST_DELIVERY

DAILY_OHLCV = """
WITH p AS (
  SELECT *, high IS NOT NULL AND low IS NOT NULL AND open_price IS NOT NULL
            AND close_price IS NOT NULL AND average IS NOT NULL
            AND high > 0 AND low > 0 AND open_price > 0 AND close_price > 0 AND average > 0 AS priced
  FROM bar_history
)
SELECT Ticker, date,
  arg_min(open_price, (minute, open_price)) FILTER (WHERE priced) AS open,
  max(high) FILTER (WHERE priced) AS high,
  min(low) FILTER (WHERE priced) AS low,
  arg_max(close_price, (minute, -close_price)) FILTER (WHERE priced) AS close,
  sum(volume) AS volume, sum(notional) AS notional, sum(numberOfTrades) AS trades
FROM p GROUP BY Ticker, date
"""

DAILY_VWAP = """
SELECT Ticker, date,
  CAST(sum(notional) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) AS vwap_notional,
  CAST(sum(average * volume) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) AS vwap_average
FROM bar_history WHERE volume > 0 AND notional IS NOT NULL AND average IS NOT NULL
GROUP BY Ticker, date
"""

MOST_ACTIVE_SYMBOLS = """
WITH s AS (
  SELECT date, Ticker, sum(notional) AS notional FROM bar_history
  WHERE notional IS NOT NULL GROUP BY date, Ticker
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY notional DESC, Ticker) AS INTEGER) AS rank
  FROM s
)
SELECT date, rank, Ticker, notional FROM r WHERE rank <= 10
"""

# Ties in (volume, minute) are interchangeable, so the check keeps only the compared columns.
TOP_VOLUME_MINUTES = """
WITH r AS (
  SELECT Ticker, date, minute, volume,
    CAST(row_number() OVER (PARTITION BY Ticker, date ORDER BY volume DESC, minute) AS INTEGER) AS rank
  FROM bar_history WHERE volume IS NOT NULL
)
SELECT Ticker, date, rank, minute, volume FROM r WHERE rank <= 3
"""

MINUTE_RETURNS = f"""
WITH b AS ({DEDUPE_LATEST_DELIVERY}),
p AS (
  SELECT Ticker, date, minute, close_price,
    lag(minute) OVER (PARTITION BY Ticker, date ORDER BY minute) AS prev_minute,
    lag(close_price) OVER (PARTITION BY Ticker, date ORDER BY minute) AS prev_close
  FROM b WHERE close_price > 0
)
SELECT Ticker, date, minute, prev_minute,
  ln(CAST(close_price AS DOUBLE) / CAST(prev_close AS DOUBLE)) AS log_return
FROM p WHERE prev_minute IS NOT NULL
"""

RETURN_CORRELATIONS = f"""
WITH r AS ({MINUTE_RETURNS})
SELECT a.Ticker AS ticker_a, b.Ticker AS ticker_b, count(*) AS shared,
  CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
       THEN corr(a.log_return, b.log_return) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.minute = b.minute AND a.prev_minute = b.prev_minute AND a.Ticker < b.Ticker
GROUP BY a.Ticker, b.Ticker HAVING count(*) > 1
"""

_MOD = ("CAST(substr(minute, 1, 2) AS INTEGER) * 60 + CAST(substr(minute, 4, 2) AS INTEGER)")

ROLLING_VOLATILITY = f"""
WITH r AS ({MINUTE_RETURNS})
SELECT Ticker, date, minute,
  CAST(count(log_return) OVER w AS INTEGER) AS returns,
  stddev_samp(log_return) OVER w AS volatility
FROM r
WINDOW w AS (PARTITION BY Ticker, date ORDER BY {_MOD} RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

FORWARD_FILL_SESSION_BARS = f"""
WITH b AS ({DEDUPE_LATEST_DELIVERY}),
days AS (SELECT DISTINCT Ticker, date FROM b),
g AS (
  SELECT Ticker, date, printf('%02d:%02d:00', (570 + i) // 60, (570 + i) % 60) AS minute
  FROM days, range(0, 390) t(i)
),
s AS (SELECT * FROM b WHERE minute BETWEEN '09:30:00' AND '15:59:00'),
j AS (
  SELECT g.Ticker, g.date, g.minute, s.close_price, s.volume, s.Ticker IS NOT NULL AS has_bar
  FROM g LEFT JOIN s ON g.Ticker = s.Ticker AND g.date = s.date AND g.minute = s.minute
)
SELECT Ticker, date, minute,
  CASE WHEN has_bar THEN close_price
       ELSE last_value(close_price IGNORE NULLS) OVER (PARTITION BY Ticker, date ORDER BY minute
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS close_price,
  CASE WHEN has_bar THEN volume ELSE CAST(0 AS DECIMAL(15,1)) END AS volume,
  NOT has_bar AS filled
FROM j
"""

EXCESS_RETURN_VS_INDEX = f"""
WITH r AS ({MINUTE_RETURNS}),
x AS (SELECT * FROM r WHERE Ticker = 'KVQ'),
o AS (SELECT * FROM r WHERE Ticker <> 'KVQ'),
m AS (
  SELECT o.Ticker, o.date, o.minute, o.log_return, max(x.minute) AS index_minute
  FROM o LEFT JOIN x ON x.date = o.date AND x.minute <= o.minute
  GROUP BY o.Ticker, o.date, o.minute, o.log_return
)
SELECT m.Ticker, m.date, m.minute, m.index_minute, x.log_return AS index_return,
  m.log_return - x.log_return AS excess_return
FROM m LEFT JOIN x ON x.date = m.date AND x.minute = m.index_minute
"""

DAILY_RETURNS = f"""
WITH d AS (SELECT Ticker, date, close FROM ({DAILY_OHLCV}) WHERE close > 0),
l AS (
  SELECT Ticker, date, close, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
  FROM d WINDOW w AS (PARTITION BY Ticker ORDER BY date)
)
SELECT Ticker, date, prev_date, close, prev_close,
  ln(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE)) AS log_return
FROM l WHERE prev_date IS NOT NULL
"""

INTRADAY_VOLUME_PROFILE = """
WITH m AS (
  SELECT Ticker, minute, count(DISTINCT date) AS days, sum(volume) AS total_volume
  FROM bar_history WHERE volume IS NOT NULL GROUP BY Ticker, minute
)
SELECT Ticker, minute, days, CAST(total_volume AS DOUBLE) / days AS avg_volume,
  CAST(total_volume AS DOUBLE) / CAST(sum(total_volume) OVER (PARTITION BY Ticker) AS DOUBLE) AS volume_share
FROM m
"""
