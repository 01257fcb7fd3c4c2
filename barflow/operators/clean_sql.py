"""DuckDB statements that state what the cleaning chain returns, used to test it.

Each constant is a complete query over views named after the input tables (``responses``).
They are written independently of the Spark code: JSON is decoded with DuckDB's functions,
numbers are rounded through their text form, as Spark does.
"""

# Distinct deliveries with an outcome: 'ok' or the first skip reason that applies.
RESPONSE_OUTCOMES = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery ORDER BY delivery) AS copy_no
    FROM responses) WHERE copy_no = 1
)
SELECT d.* EXCLUDE (copy_no),
  CASE
    WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
    WHEN status >= 400 THEN 'http_status'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
    WHEN json_type(body) <> 'ARRAY'
      OR NOT coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                   lambda x: json_type(x) = 'OBJECT')), true)
      THEN 'not_array'
    WHEN json_array_length(body) = 0 THEN 'empty_array'
    ELSE 'ok'
  END AS outcome
FROM d
"""

SKIP_FAILED_RESPONSES = f"""
SELECT delivery, run_id, symbol, request_range, requested_at, status, body
FROM ({RESPONSE_OUTCOMES}) WHERE outcome = 'ok'
"""

# One row per record of each usable response; fields as DuckDB renders them.
RECORDS = f"""
WITH u AS ({SKIP_FAILED_RESPONSES}),
e AS (
  SELECT delivery, symbol, json_extract(body, '$[*]') AS recs FROM u
),
r AS (
  SELECT delivery, symbol, unnest(recs) AS rec, unnest(generate_series(0, len(recs) - 1)) AS seq
  FROM e
)
SELECT delivery, CAST(seq AS INTEGER) AS seq, symbol,
  json_extract_string(rec, '$.date') AS date,
  json_extract_string(rec, '$.minute') AS minute,
  json_extract_string(rec, '$.label') AS label,
  json_extract_string(rec, '$.high') AS high,
  json_extract_string(rec, '$.low') AS low,
  json_extract_string(rec, '$.open') AS open,
  json_extract_string(rec, '$.close') AS close,
  json_extract_string(rec, '$.average') AS average,
  json_extract_string(rec, '$.volume') AS volume,
  json_extract_string(rec, '$.notional') AS notional,
  json_extract_string(rec, '$.numberOfTrades') AS numberOfTrades
FROM r
"""

_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, {_NUM}) OR {c} IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"


_FEED = ["high", "low", "open", "close", "average", "volume", "notional", "numberOfTrades"]
_STORED = {"open": "open_price", "close": "close_price"}
_TYPES = {
    "high": "DECIMAL(10,3)", "low": "DECIMAL(10,3)", "open": "DECIMAL(10,3)",
    "close": "DECIMAL(10,3)", "average": "DECIMAL(10,3)", "volume": "DECIMAL(15,1)",
    "notional": "DECIMAL(20,1)", "numberOfTrades": "DECIMAL(15,1)",
}

COERCED = f"""
SELECT delivery, seq, symbol, date, minute, label,
  {", ".join(f"{_num(c)} AS {_STORED.get(c, c)}" for c in _FEED)}
FROM ({RECORDS})
"""

COERCE_MEASURES = f"""
SELECT delivery, seq, {", ".join(_STORED.get(c, c) for c in _FEED)} FROM ({COERCED})
"""

_STORED_NAMES = [_STORED.get(c, c) for c in _FEED]

FILLED = f"""
SELECT delivery, seq, symbol, date, minute, coalesce(label, '0') AS label,
  {", ".join(f"{_fill(c)} AS {c}" for c in _STORED_NAMES)}
FROM ({COERCED})
"""

FILL_NULLS = f"""
SELECT delivery, seq, label, {", ".join(_STORED_NAMES)} FROM ({FILLED})
"""

DROP_EMPTY_BARS = f"""
SELECT delivery, seq, label, {", ".join(_STORED_NAMES)} FROM ({FILLED})
WHERE NOT ({" AND ".join(f"{c} = 0" for c in _STORED_NAMES)})
"""

_DATE = """CASE
  WHEN regexp_full_match(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(date, '^[0-9]{8}$') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END"""

_MINUTE = """CASE WHEN regexp_full_match(minute, '^[0-9]{1,2}:[0-9]{2}$')
   AND CAST(split_part(minute, ':', 1) AS INTEGER) <= 23
   AND CAST(split_part(minute, ':', 2) AS INTEGER) <= 59
  THEN printf('%02d:%02d:00', CAST(split_part(minute, ':', 1) AS INTEGER),
              CAST(split_part(minute, ':', 2) AS INTEGER)) END"""

PARSE_KEYS = f"""
SELECT delivery, seq, {_DATE} AS date, {_MINUTE} AS minute FROM ({RECORDS})
"""

CONFORM_SCHEMA = f"""
SELECT delivery, seq, symbol AS Ticker, {_DATE} AS date, {_MINUTE} AS minute, label,
  {", ".join(f"CAST(CAST({_STORED.get(c, c)} AS VARCHAR) AS {_TYPES[c]}) AS {_STORED.get(c, c)}" for c in _FEED)}
FROM ({FILLED})
WHERE NOT ({" AND ".join(f"{c} = 0" for c in _STORED_NAMES)})
"""

CLEAN_BARS = f"""
SELECT Ticker, date, minute, label, {", ".join(_STORED_NAMES)} FROM ({CONFORM_SCHEMA})
"""

DEDUPE_LATEST_DELIVERY = f"""
WITH c AS (
  SELECT c0.*, row_number() OVER (PARTITION BY Ticker, date, minute ORDER BY delivery DESC, seq DESC) AS rn
  FROM ({CONFORM_SCHEMA}) c0
)
SELECT Ticker, date, minute, label, {", ".join(_STORED_NAMES)}, delivery FROM c WHERE rn = 1
"""

_VALUES = ", ".join(["label", *_STORED_NAMES])

BAR_VERSION_HISTORY = f"""
WITH c AS (
  SELECT * FROM ({CONFORM_SCHEMA})
  QUALIFY row_number() OVER (PARTITION BY Ticker, date, minute, delivery ORDER BY seq DESC) = 1
), v AS (
  SELECT * FROM c
  WINDOW k AS (PARTITION BY Ticker, date, minute ORDER BY delivery)
  QUALIFY row_number() OVER k = 1 OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER k
), sent AS (SELECT DISTINCT delivery, requested_at FROM responses)
SELECT Ticker, date, minute, {_VALUES}, row_number() OVER k AS version, delivery AS valid_from, requested_at,
  lead(delivery) OVER k AS valid_to
FROM v JOIN sent USING (delivery)
WINDOW k AS (PARTITION BY Ticker, date, minute ORDER BY delivery)
"""

COERCION_QUARANTINE = f"""
WITH r AS ({RECORDS}),
u AS (
  {" UNION ALL ".join(f"SELECT delivery, seq, symbol, '{c}' AS field, {c} AS raw_value FROM r" for c in _FEED)}
)
SELECT delivery, seq, field, symbol, raw_value FROM u
WHERE raw_value IS NOT NULL
  AND NOT coalesce(regexp_full_match(raw_value, {_NUM}) AND isfinite(TRY_CAST(raw_value AS DOUBLE)), false)
"""

# One row per record and reason that would make the load fail.
VALIDATE_BAR_KEYS = f"""
WITH f AS ({FILLED}),
c AS (
  SELECT delivery, seq, symbol,
    date IS NOT NULL AND ({_DATE}) IS NULL AS bad_date,
    minute IS NOT NULL AND ({_MINUTE}) IS NULL AS bad_minute,
    (symbol IS NULL OR date IS NULL OR minute IS NULL)
      AND NOT ({" AND ".join(f"{c} = 0" for c in _STORED_NAMES)}) AS null_key,
    {" OR ".join(f"TRY_CAST(CAST({_STORED.get(c, c)} AS VARCHAR) AS {_TYPES[c]}) IS NULL" for c in _FEED)} AS out_of_range,
    length(symbol) > 10 OR length(label) > 10 AS too_long
  FROM f
)
SELECT delivery, seq, symbol, 'bad_date' AS reason FROM c WHERE bad_date
UNION ALL SELECT delivery, seq, symbol, 'bad_minute' FROM c WHERE bad_minute
UNION ALL SELECT delivery, seq, symbol, 'null_key' FROM c WHERE null_key
UNION ALL SELECT delivery, seq, symbol, 'out_of_range' FROM c WHERE out_of_range
UNION ALL SELECT delivery, seq, symbol, 'too_long' FROM c WHERE too_long
"""
