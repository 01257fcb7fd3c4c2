"""Schemas and column lists of the minute-bar tables.

A bar is the prices and traded amounts of one symbol in one minute. Its logical key is
(Ticker, date, minute); nothing in storage enforces it.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ("Ticker", "date", "minute")

PRICES = ("high", "low", "open_price", "close_price", "average")
AMOUNTS = ("volume", "notional", "numberOfTrades")
MEASURES = PRICES + AMOUNTS

# The nine columns an upsert overwrites on a matched row.
VALUE_COLUMNS = ("label",) + MEASURES

BAR_COLUMNS = KEY + VALUE_COLUMNS

# Fields of one bar record in the feed, in feed naming.
FEED_FIELDS = (
    "date", "minute", "label", "high", "low", "open", "close",
    "average", "volume", "notional", "numberOfTrades",
)
FEED_MEASURES = ("high", "low", "open", "close", "average", "volume", "notional", "numberOfTrades")

# Feed names that differ from stored names.
FEED_RENAMES = {"open": "open_price", "close": "close_price"}

PRICE_TYPE = T.DecimalType(10, 3)
STORED_TYPES = {
    "high": PRICE_TYPE,
    "low": PRICE_TYPE,
    "open_price": PRICE_TYPE,
    "close_price": PRICE_TYPE,
    "average": PRICE_TYPE,
    "volume": T.DecimalType(15, 1),
    "notional": T.DecimalType(20, 1),
    "numberOfTrades": T.DecimalType(15, 1),
}

# Longest text the stored Ticker and label columns hold.
MAX_TEXT_LENGTH = 10

BAR_SCHEMA = T.StructType(
    [
        T.StructField("Ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("minute", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
    + [T.StructField(c, STORED_TYPES[c]) for c in MEASURES]
)

BAR_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BAR_SCHEMA.fields)

# One bar record as decoded from a response body: every field as text.
FEED_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("delivery", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("request_range", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

RESPONSE_COLUMNS = tuple(f.name for f in RESPONSE_SCHEMA.fields)

# Regular trading session, first and last minute bar of the day.
SESSION_FIRST_MINUTE = "09:30:00"
SESSION_LAST_MINUTE = "15:59:00"
SESSION_MINUTES = 390

# Outcomes of a landed response, in the order they are tested.
OUTCOME_OK = "ok"
SKIP_REASONS = ("transport_error", "http_status", "not_json", "not_array", "empty_array")
