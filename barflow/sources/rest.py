"""Parallel fetch of one day of minute bars per symbol from the intraday-prices API.

Symbols are spread over ``tasks`` Spark partitions and each task calls the API for its symbols
one after another, pacing itself at ``rate_per_second / tasks``; the tasks together stay within
the API's request-rate limit. Every answer becomes one response row (status, body, error,
latency), and failures are rows too, never exceptions, so one bad symbol does not stop the
others. Access tokens never appear in the error text.

Fetching has side effects and a retried task calls the API again, so land the result once
(``land_responses``) and run every later step from the landed files.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.schema import RESPONSE_COLUMNS
from barflow.shipping import ship_by_value

ship_by_value(__name__)

# Documented request-rate limit of the API, requests per second across all callers.
DEFAULT_RATE_PER_SECOND = 5.0

ENDPOINT = "intraday_prices"

# Answers a task holds before it passes them on.
ANSWERS_AT_ONCE = 20

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("request_range", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

# A transport takes (url, headers, timeout in seconds) and returns (status, body text).
Transport = Callable[[str, dict, float], tuple]


def http_transport(url: str, headers: dict, timeout: float) -> tuple:
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def request_url(base_url: str, symbol: str, request_range: str, token: str | None) -> str:
    query = {"range": request_range}
    if token:
        query["token"] = token
    path = urllib.parse.quote(symbol, safe="")
    return f"{base_url.rstrip('/')}/{ENDPOINT}/{path}?{urllib.parse.urlencode(query)}"


def _without_secret(text: str, token: str | None) -> str:
    if token:
        text = text.replace(token, "***").replace(urllib.parse.quote(token, safe=""), "***")
    return text


def _fetcher(base_url, token, request_range, interval, timeout, transport):
    headers = {"Accept": "application/json"}

    columns = [f.name for f in FETCH_SCHEMA.fields]

    def fetch(batches):
        next_at = time.monotonic()
        for pdf in batches:
            rows = []
            for symbol in pdf["symbol"]:
                wait = next_at - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                next_at = max(next_at, time.monotonic()) + interval
                started = time.monotonic()
                requested_at = dt.datetime.now(dt.timezone.utc)
                status = body = error = latency = None
                try:
                    status, body = transport(request_url(base_url, symbol, request_range, token), headers, timeout)
                    latency = int((time.monotonic() - started) * 1000)
                except Exception as exc:
                    error = _without_secret(f"{type(exc).__name__}: {exc}", token)
                rows.append((symbol, request_range, requested_at, status, body, error, latency))
                if len(rows) == ANSWERS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    return fetch


def fetch_responses(
    symbols: DataFrame,
    base_url: str,
    token: str | None = None,
    request_range: str = "1d",
    rate_per_second: float = DEFAULT_RATE_PER_SECOND,
    tasks: int = 4,
    timeout: float = 10.0,
    transport: Transport = http_transport,
) -> DataFrame:
    """One response row per symbol (column ``symbol``), fetched by ``tasks`` parallel tasks."""
    interval = tasks / rate_per_second
    spread = symbols.select("symbol").repartition(tasks)
    return spread.mapInPandas(
        _fetcher(base_url, token, request_range, interval, timeout, transport), FETCH_SCHEMA
    )


def land_responses(fetched: DataFrame, path: str, run_id: int | None = None, first_delivery: int = 0) -> DataFrame:
    """Write fetched responses once, with a landing sequence, and return the landed rows.

    ``delivery`` is ``first_delivery`` plus a per-row id that is unique across tasks.
    """
    landed = fetched.select(
        (F.lit(first_delivery) + F.monotonically_increasing_id()).cast("bigint").alias("delivery"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        *[c for c in FETCH_SCHEMA.fieldNames()],
    ).select(*RESPONSE_COLUMNS)
    landed.write.mode("append").parquet(path)
    return fetched.sparkSession.read.parquet(path).select(*RESPONSE_COLUMNS)


def active_symbols(watchlist: DataFrame) -> DataFrame:
    """Symbols of the watchlist that are to be fetched, exactly as written."""
    return watchlist.where(F.col("active")).select("symbol")
