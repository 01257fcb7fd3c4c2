"""DuckDB statements that state what the operational reports return, used to test them."""

from barflow.operators.clean_sql import CONFORM_SCHEMA, RESPONSE_OUTCOMES, SKIP_FAILED_RESPONSES

RUN_RETRY_SUMMARY = """
SELECT logical_date, count(*) AS tries, arg_max(state, try_number) AS final_state,
  coalesce(bool_or(state = 'success'), false) AS succeeded,
  min(started_at) AS first_started_at, max(ended_at) AS last_ended_at
FROM fetch_runs GROUP BY logical_date
"""

MISSED_RUN_DAYS = """
WITH cal AS (
  SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS logical_date
  FROM fetch_runs
), d AS (
  SELECT logical_date, count(*) AS tries, coalesce(bool_or(state = 'success'), false) AS ok
  FROM fetch_runs GROUP BY logical_date
)
SELECT cal.logical_date, coalesce(d.tries, 0) AS tries
FROM cal LEFT JOIN d USING (logical_date) WHERE NOT coalesce(d.ok, false)
"""

SKIPPED_RESPONSES_REPORT = f"""
SELECT delivery, run_id, symbol, requested_at, status, outcome AS reason,
  regexp_replace(error, 'token=[^&]*', 'token=***', 'g') AS error
FROM ({RESPONSE_OUTCOMES}) WHERE outcome <> 'ok'
"""

RESPONSE_STATUS_SUMMARY = f"""
SELECT symbol, outcome, count(*) AS responses,
  min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM ({RESPONSE_OUTCOMES}) GROUP BY symbol, outcome
"""

RESPONSE_BODY_PROFILE = f"""
SELECT delivery, symbol, CAST(json_array_length(body) AS INTEGER) AS records,
  CAST(octet_length(encode(body)) AS BIGINT) AS body_bytes,
  CAST(len(list_distinct(list_filter(json_extract_string(body, '$[*].date'), lambda d: d IS NOT NULL))) AS INTEGER) AS days
FROM ({SKIP_FAILED_RESPONSES})
"""

_PARSED_DATE = """CASE
  WHEN regexp_full_match(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(d, '^[0-9]{8}$') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE) END"""

LATE_DELIVERIES = f"""
WITH u AS ({SKIP_FAILED_RESPONSES}),
d AS (SELECT delivery, symbol, requested_at, unnest(json_extract_string(body, '$[*].date')) AS d FROM u),
m AS (SELECT delivery, symbol, requested_at, max({_PARSED_DATE}) AS bar_date FROM d GROUP BY ALL)
SELECT delivery, symbol, bar_date, requested_at,
  CAST(datediff('day', bar_date, CAST(timezone('UTC', requested_at) AS DATE)) AS INTEGER) AS lag_days
FROM m WHERE datediff('day', bar_date, CAST(timezone('UTC', requested_at) AS DATE)) >= 5
"""

SCHEMA_DRIFT_REPORT = f"""
WITH u AS ({SKIP_FAILED_RESPONSES}),
r AS (
  SELECT delivery, symbol, unnest(json_extract(body, '$[*]')) AS rec,
         unnest(generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1)) AS seq FROM u
),
f AS (SELECT DISTINCT delivery, symbol, seq, unnest(json_keys(rec)) AS field FROM r)
SELECT field, count(*) AS records, count(DISTINCT delivery) AS deliveries, count(DISTINCT symbol) AS symbols
FROM f
WHERE field NOT IN ('date', 'minute', 'label', 'high', 'low', 'open', 'close', 'average', 'volume', 'notional', 'numberOfTrades')
GROUP BY field
"""

WATCHLIST_VALIDATION = r"""
SELECT symbol,
  CASE WHEN regexp_matches(symbol, '^\s|\s$') THEN 'blank'
       WHEN regexp_matches(symbol, '[a-z]') THEN 'lower_case'
       WHEN length(symbol) > 10 THEN 'too_long'
       ELSE 'bad_character' END AS problem,
  upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS suggested
FROM watchlist WHERE NOT regexp_full_match(symbol, '[A-Z][A-Z0-9.]{0,9}')
"""

_PER_SYMBOL = f"""
SELECT symbol, count(*) AS responses, count(*) FILTER (WHERE outcome = 'ok') AS usable_responses,
  arg_max(status, delivery) AS last_status,
  min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM ({RESPONSE_OUTCOMES}) GROUP BY symbol
"""

SYMBOLS_NEVER_DELIVERED = f"""
WITH p AS ({_PER_SYMBOL})
SELECT w.symbol, coalesce(p.responses, 0) AS responses, p.last_status
FROM watchlist w LEFT JOIN p ON p.symbol = w.symbol
WHERE w.active AND coalesce(p.usable_responses, 0) = 0
"""

UNLISTED_DELIVERIES = f"""
WITH p AS ({_PER_SYMBOL})
SELECT symbol, responses, usable_responses, first_requested_at, last_requested_at FROM p
WHERE symbol NOT IN (SELECT symbol FROM watchlist)
"""

RUN_SYMBOL_GAPS = f"""
WITH days AS (SELECT DISTINCT logical_date FROM fetch_runs WHERE state = 'success'),
c AS (SELECT d.logical_date, w.symbol FROM days d, watchlist w WHERE w.active),
o AS (
  SELECT r.logical_date, x.symbol, count(*) AS attempts, count(*) FILTER (WHERE x.outcome = 'ok') AS usable
  FROM ({RESPONSE_OUTCOMES}) x JOIN fetch_runs r ON r.run_id = x.run_id GROUP BY ALL
)
SELECT c.logical_date, c.symbol, coalesce(o.attempts, 0) AS attempts
FROM c LEFT JOIN o ON o.logical_date = c.logical_date AND o.symbol = c.symbol
WHERE coalesce(o.usable, 0) = 0
"""

DEDUPE_LANDED_RESPONSES = f"""
SELECT delivery, run_id, symbol, request_range, requested_at, status, body, error, latency_ms
FROM ({RESPONSE_OUTCOMES})
"""

REQUEST_RATE_AUDIT = """
WITH q AS (SELECT DISTINCT delivery, epoch_us(requested_at) AS us, coalesce(status = 429, false) AS refused FROM responses),
r AS (
  SELECT us, refused, count(*) OVER (ORDER BY us RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS rate FROM q
)
SELECT CAST(make_timestamp(us) AS DATE) AS day, count(*) AS requests, max(rate) AS peak_rate,
  count(*) FILTER (WHERE rate > 5) AS over_limit, count(*) FILTER (WHERE refused) AS refused,
  count(*) FILTER (WHERE refused AND rate > 5) AS refused_over_limit
FROM r GROUP BY day
"""

INTRADAY_POLL_COMPLETENESS = f"""
WITH p AS (SELECT DISTINCT delivery, symbol, requested_at FROM responses WHERE run_id IS NULL AND request_range = '1d'),
b AS (SELECT logical_date, min(started_at) AS begins FROM fetch_runs GROUP BY logical_date),
c AS (
  SELECT c0.*, p.delivery AS poll
  FROM ({CONFORM_SCHEMA}) c0 LEFT JOIN b ON b.logical_date = c0.date
  LEFT JOIN p ON p.delivery = c0.delivery AND (begins IS NULL OR p.requested_at < begins)
  WHERE Ticker IN (SELECT symbol FROM p)
)
SELECT Ticker, date, any_value(poll_minutes) AS poll_minutes, count(DISTINCT poll) AS polls,
  count(DISTINCT minute) FILTER (WHERE poll IS NOT NULL AND minute BETWEEN '09:30:00' AND '15:59:00') AS minutes,
  minutes / 390 AS share
FROM c LEFT JOIN watchlist ON symbol = Ticker GROUP BY Ticker, date
"""
