"""Raw-text views against a plain-Python decoder; approximate statistics within their bounds."""

import json
import math

import pytest

from barflow import jobs
from barflow.operators import clean_sql
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir

FIELDS = ["date", "minute", "label", "high", "low", "open", "close", "average", "volume", "notional", "numberOfTrades"]


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def python_records(scale):
    usable = duck(scale).execute(
        f"SELECT delivery, symbol, body FROM ({clean_sql.SKIP_FAILED_RESPONSES})"
    ).fetchall()
    out = []
    for delivery, symbol, body in usable:
        for seq, rec in enumerate(json.loads(body, parse_float=str, parse_int=str, parse_constant=str)):
            out.append((delivery, seq, symbol, *[_text(rec.get(f)) for f in FIELDS]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_payload_rows_keeps_text_as_written(spark, scale):
    got = spark_rows(jobs.json_payload_rows(spark, tables_dir(scale)))
    want = python_records(scale)
    assert_same_rows(got, want)
    assert any(isinstance(r[6], str) and r[6].endswith("0") and "." in r[6] for r in got)


def test_tag_and_rename(spark):
    got = spark_rows(jobs.tag_and_rename(spark, tables_dir("sf0.01")))
    assert_same_rows(got, python_records("sf0.01"))
    assert jobs.tag_and_rename(spark, tables_dir("sf0.01")).columns[:4] == ["delivery", "seq", "Ticker", "date"]


def test_coercion_quarantine_is_complete(spark):
    got = spark_rows(jobs.coercion_quarantine(spark, tables_dir("odd")))
    want = []
    for r in python_records("odd"):
        for i, f in enumerate(FIELDS[3:]):
            v = r[6 + i]
            if v is None:
                continue
            try:
                ok = math.isfinite(float(v)) and v.strip() == v and not v.lower().startswith(("inf", "nan"))
                ok = ok and all(c in "0123456789+-.eE" for c in v)
            except ValueError:
                ok = False
            if not ok:
                want.append((r[0], r[1], f, r[2], v))
    assert want
    assert_same_rows(got, want)


def test_approx_distinct_symbols_within_five_percent(spark):
    got = {r.date: r.symbols_estimate for r in jobs.approx_distinct_symbols_per_date(spark, tables_dir("sf0.01")).collect()}
    want = dict(duck("sf0.01").execute(
        f"SELECT date, count(DISTINCT Ticker) FROM ({clean_sql.CLEAN_BARS}) GROUP BY date").fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    return any(sorted_values[r - 1] == value and abs(r - target) <= 0.01 * n for r in range(1, n + 1))


def test_approx_volume_quantiles_ranks(spark):
    rows = jobs.approx_volume_quantiles(spark, tables_dir("sf0.01")).collect()
    vols = {}
    for t, v in duck("sf0.01").execute("SELECT Ticker, CAST(volume AS DOUBLE) FROM bar_history WHERE volume IS NOT NULL").fetchall():
        vols.setdefault(t, []).append(v)
    assert {r.Ticker for r in rows} == set(vols)
    for r in rows:
        s = sorted(vols[r.Ticker])
        assert _rank_ok(s, r.p50, 0.5) and _rank_ok(s, r.p90, 0.9) and _rank_ok(s, r.p99, 0.99)


def test_approx_latency_percentiles(spark):
    rows = jobs.approx_latency_percentiles(spark, tables_dir("odd")).collect()
    lat = {}
    for s, v in duck("odd").execute(
        "SELECT symbol, latency_ms FROM (SELECT DISTINCT * FROM responses) WHERE latency_ms IS NOT NULL").fetchall():
        lat.setdefault(s, []).append(float(v))
    assert {r.symbol for r in rows} == set(lat)
    for r in rows:
        s = sorted(lat[r.symbol])
        assert r.answered == len(s) and _rank_ok(s, r.p50_ms, 0.5) and _rank_ok(s, r.p95_ms, 0.95)


def test_approx_heavy_symbols(spark):
    got = {r.symbol: r.share_estimate for r in jobs.approx_heavy_symbols(spark, tables_dir("sf0.1")).collect()}
    share = dict(duck("sf0.1").execute(
        "SELECT symbol, count(*) / sum(count(*)) OVER () FROM (SELECT DISTINCT delivery, symbol FROM responses) GROUP BY symbol").fetchall())
    assert {s for s, v in share.items() if v >= 0.05} <= set(got)
    assert not {s for s, v in share.items() if v < 0.04} & set(got)
    assert all(abs(got[s] - share[s]) <= 0.005 for s in got)
