"""Hand-written rows for the cleaning, merge and failure rules. All rows are made up for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barflow.operators import clean, merge
from barflow.operators.monitoring import skipped_responses_report
from barflow.schema import BAR_SCHEMA, RESPONSE_SCHEMA
from barflow.sources import responses as resp
from barflow.sources.tables import preview

DAY = dt.date(2023, 12, 1)

AAA_BODY = json.dumps(
    [
        {"date": "2023-12-01", "minute": "09:30", "label": "09:30 AM", "high": 10.5, "low": 9.5, "open": 10,
         "close": 10.25, "average": 10.1235, "volume": 100, "notional": 1012.35, "numberOfTrades": 3},
        {"date": "2023-12-01", "minute": "09:31", "label": "09:31 AM", "high": None, "low": None, "open": None,
         "close": None, "average": None, "volume": 0, "notional": 0, "numberOfTrades": 0},
        {"date": "2023-12-01", "minute": "9:32", "label": None, "high": "n/a", "low": "9.75", "open": 10,
         "close": None, "average": "NaN", "volume": 16777217, "notional": 50, "numberOfTrades": 1},
        {"date": "2023-12-01", "minute": "09:33", "label": "09:33 AM", "high": 0.0004},
        {"date": "2023-12-01", "minute": "09:34", "label": "09:34 AM", "high": "n/a", "low": ""},
        {"date": "20231201", "minute": "09:35", "label": "09:35 AM", "high": 1, "low": -1, "extra": True},
    ]
)


def responses(spark, rows):
    full = [
        (r.get("delivery", i + 1), r.get("run_id"), r["symbol"], "1d", dt.datetime(2023, 12, 2, 4, 5),
         r.get("status", 200), r.get("body"), r.get("error"), 10)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def records(spark, body, symbol="AAA"):
    return resp.decode_records(responses(spark, [{"symbol": symbol, "body": body}]))


def test_cleaning_rules(spark):
    got = {
        r["minute"]: r
        for r in clean.clean_records(records(spark, AAA_BODY)).collect()
    }
    assert sorted(got) == ["09:30:00", "09:32:00", "09:33:00", "09:35:00"]
    a = got["09:30:00"]
    assert (a.high, a.low, a.open_price, a.close_price, a.average) == (
        Decimal("10.500"), Decimal("9.500"), Decimal("10.000"), Decimal("10.250"), Decimal("10.124"))
    assert (a.volume, a.notional, a.numberOfTrades) == (Decimal("100.0"), Decimal("1012.4"), Decimal("3.0"))
    b = got["09:32:00"]
    assert b.label == "0" and b.high == 0 and b.low == Decimal("9.750") and b.average == 0
    assert b.volume == Decimal("16777217.0")
    c = got["09:33:00"]
    assert all(c[m] == 0 for m in ("high", "low", "open_price", "close_price", "average", "volume"))
    d = got["09:35:00"]
    assert d.date == DAY and d.high == 1 and d.low == -1
    assert all(r.Ticker == "AAA" and r.date == DAY for r in got.values())


def test_skipped_bodies_add_nothing(spark):
    rows = [
        {"symbol": "AAA", "body": AAA_BODY},
        {"symbol": "BBB", "body": "[]"},
        {"symbol": "CCC", "status": 429, "body": AAA_BODY},
        {"symbol": "DDD", "body": "<html>"},
        {"symbol": "EEE", "body": '{"error": "x"}'},
        {"symbol": "FFF", "status": None, "body": None, "error": "timeout"},
        {"symbol": "GGG", "body": '[{"date": "2023-12-01", "minute": "09:30", "high": 1'},
        {"symbol": "HHH", "body": "[1, 2]"},
        {"symbol": "III", "body": "[null]"},
        {"symbol": "JJJ", "body": '[{"date": "2023-12-01", "minute": "09:30", "volume": 1}, null]'},
        {"symbol": "KKK", "body": "null"},
    ]
    df = responses(spark, rows)
    cleaned = clean.clean_records(resp.decode_records(df))
    assert {r.Ticker for r in cleaned.collect()} == {"AAA"}
    reasons = {r.symbol: r.reason for r in skipped_responses_report(df).collect()}
    assert reasons == {
        "BBB": "empty_array", "CCC": "http_status", "DDD": "not_json", "EEE": "not_array",
        "FFF": "transport_error", "GGG": "not_json", "HHH": "not_array",
        "III": "not_array", "JJJ": "not_array", "KKK": "not_array",
    }
    assert {r.symbol for r in resp.usable_responses(df).collect()} == {"AAA"}


@pytest.mark.parametrize(
    "record",
    [
        {"date": "2023-02-30", "minute": "09:30", "volume": 0},
        {"date": "2023-12-01", "minute": "24:00", "volume": 0},
        {"date": "2023-12-01", "minute": "09:30:00", "volume": 0},
        {"date": None, "minute": "09:30", "volume": 5},
        {"date": "2023-12-01", "minute": "09:30", "high": 9999999.9995},
        {"date": "2023-12-01", "minute": "09:30", "high": "Infinity"},
        {"date": "2023-12-01", "minute": "09:30", "label": "ELEVENCHARS", "volume": 1},
    ],
)
def test_invalid_records_fail_the_job(spark, record):
    body = json.dumps([{"date": "2023-12-01", "minute": "09:29", "volume": 1}, record])
    with pytest.raises(Exception, match="invalid bar record"):
        clean.clean_records(records(spark, body)).collect()
    assert clean.validate_records(records(spark, body)).count() == 1


def test_null_date_on_empty_bar_is_dropped(spark):
    body = json.dumps([{"date": None, "minute": "09:30", "volume": 0}, {"date": "2023-12-01", "minute": "09:31", "volume": 2}])
    rows = clean.clean_records(records(spark, body)).collect()
    assert [r.minute for r in rows] == ["09:31:00"]


def test_long_symbol_fails(spark):
    body = json.dumps([{"date": "2023-12-01", "minute": "09:31", "volume": 2}])
    with pytest.raises(Exception, match="invalid bar record"):
        clean.clean_records(records(spark, body, symbol="ABCDEFGHIJK")).collect()


def test_parse_keys_fails_on_malformed_minute(spark):
    body = json.dumps([{"date": "2023-12-01", "minute": "9:5", "volume": 0}])
    with pytest.raises(Exception, match="malformed date or minute"):
        clean.parse_keys(records(spark, body)).collect()


def test_coercion_keeps_double_precision(spark):
    body = json.dumps([{"date": "2023-12-01", "minute": "09:31", "volume": "16777217", "high": "1e3", "low": "-", "open": "1d"}])
    row = clean.coerce_measures(records(spark, body)).first()
    assert row.volume == 16777217.0 and row.high == 1000.0 and row.low is None and row.open_price is None


def bars(spark, rows):
    full = [(t, DAY, m, "L", None, Decimal(lo), Decimal(op), Decimal(cl), None, None, None, None) for t, m, lo, op, cl in rows]
    return spark.createDataFrame(full, BAR_SCHEMA)


TARGET = [("AAA", "09:30:00", 9, 10, 11), ("AAA", "09:31:00", 9, 10, 11), ("AAA", "09:32:00", 9, 10, 11)]
SOURCE = [("AAA", "09:30:00", 8, 12, 13), ("AAA", "09:32:00", 7, 10, 0), ("BBB", "09:30:00", 19, 20, 21)]


def _cells(df):
    return {(r.Ticker, r.minute): (int(r.low), int(r.open_price), int(r.close_price)) for r in df.collect()}


def test_merge_default_and_compat_rules(spark):
    target, source = bars(spark, TARGET), bars(spark, SOURCE)
    default = _cells(merge.upsert(target, source))
    assert default == {
        ("AAA", "09:30:00"): (8, 12, 13), ("AAA", "09:31:00"): (9, 10, 11),
        ("AAA", "09:32:00"): (7, 10, 0), ("BBB", "09:30:00"): (19, 20, 21),
    }
    compat = merge.upsert(target, source, updates=merge.COMPAT_UPDATES)
    cells = _cells(compat)
    assert cells[("AAA", "09:30:00")] == (8, 8, 13) and cells[("AAA", "09:32:00")] == (7, 7, 0)
    assert cells[("BBB", "09:30:00")] == (19, 20, 21)
    assert _cells(merge.upsert(merge.upsert(target, source), source)) == default
    again = _cells(merge.upsert(compat, source, updates=merge.COMPAT_UPDATES))
    assert again[("BBB", "09:30:00")] == (19, 19, 21)


def test_merge_null_keys_never_match_and_null_values_overwrite(spark):
    target = spark.createDataFrame(
        [("AAA", DAY, "09:30:00", "L", Decimal(1), None, None, None, None, None, None, None),
         (None, DAY, "09:30:00", "L", Decimal(1), None, None, None, None, None, None, None)], BAR_SCHEMA)
    source = spark.createDataFrame(
        [("AAA", DAY, "09:30:00", "L", None, None, None, None, None, None, None, None),
         (None, DAY, "09:30:00", "L", Decimal(2), None, None, None, None, None, None, None)], BAR_SCHEMA)
    out = merge.upsert(target, source).collect()
    assert len(out) == 3
    assert [r.high for r in out if r.Ticker == "AAA"] == [None]


def test_merge_rejects_repeated_source_key(spark):
    source = bars(spark, SOURCE + [("AAA", "09:30:00", 1, 1, 1)])
    with pytest.raises(merge.DuplicateSourceKeyError):
        merge.upsert(bars(spark, TARGET), source)


def test_repeated_target_rows_are_each_updated(spark):
    target = bars(spark, TARGET + [TARGET[0]])
    out = merge.update_matched(target, bars(spark, SOURCE)).collect()
    assert sorted((r.minute, int(r.low)) for r in out) == [("09:30:00", 8), ("09:30:00", 8), ("09:32:00", 7)]


def test_token_is_masked(spark):
    # Made-up error text carrying a made-up token.
    df = responses(spark, [{"symbol": "AAA", "status": None, "body": None,
                            "error": "GET /x?range=1d&token=pk_live_123&x=1 failed; retry token=abc"}])
    err = skipped_responses_report(df).first().error
    assert "pk_live_123" not in err and "abc" not in err and err.count("token=***") == 2


def test_preview_limits(spark):
    df = bars(spark, TARGET)
    assert preview(df, None).count() == 3
    assert preview(df, 0).count() == 0
    assert preview(df, 2).count() == 2
    assert [r.minute for r in preview(df, 2, order_by=["minute"]).collect()] == ["09:30:00", "09:31:00"]


def test_backfill_range_still_validates_records_outside_it(spark):
    from barflow.plans.ingest import latest_batch

    body = json.dumps([
        {"date": "2023-12-01", "minute": "09:30", "volume": 1},
        {"date": "2023-11-31", "minute": "09:30", "volume": 0},
    ])
    df = responses(spark, [{"symbol": "AAA", "body": body}])
    in_range = F.col("date").between(F.lit(DAY), F.lit(DAY))
    with pytest.raises(Exception, match="invalid bar record"):
        latest_batch(df, record_filter=in_range).collect()
    good = json.dumps([{"date": "2023-12-01", "minute": "09:30", "volume": 1}, {"date": "2023-11-30", "minute": "09:30", "volume": 2}])
    rows = latest_batch(responses(spark, [{"symbol": "AAA", "body": good}]), record_filter=in_range).collect()
    assert [(r.date, r.minute) for r in rows] == [(DAY, "09:30:00")]
