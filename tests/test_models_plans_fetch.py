"""Learned profiles against brute-force pandas, plan shapes, and the REST fetcher."""

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators import clean, clean_sql
from barflow.sources import responses as resp
from barflow.sources import rest
from barflow.sources.tables import Tables

from conftest import duck, tables_dir


def test_volume_anomaly_model_matches_brute_force(spark):
    con = duck("sf0.01")
    hist = con.execute("SELECT Ticker, minute, CAST(volume AS DOUBLE) AS v FROM bar_history WHERE volume >= 0").df()
    hist["lv"] = np.log1p(hist["v"])
    prof = hist.groupby(["Ticker", "minute"])["lv"].agg(["count", "mean", "std"]).reset_index()
    batch = con.execute(f"SELECT Ticker, date, minute, CAST(volume AS DOUBLE) AS v FROM ({clean_sql.DEDUPE_LATEST_DELIVERY}) WHERE volume >= 0").df()
    m = batch.merge(prof, on=["Ticker", "minute"], how="left")
    ok = (m["count"] >= 3) & (m["std"] > 0)
    m["z"] = np.where(ok, (np.log1p(m["v"]) - m["mean"]) / m["std"], np.nan)
    want = {(r["Ticker"], pd.Timestamp(r["date"]).date(), r["minute"]): r["z"] for r in m.to_dict("records")}
    got = {(r.Ticker, r.date, r.minute): r.z_score for r in jobs.volume_anomaly_model(spark, tables_dir("sf0.01")).collect()}
    assert got.keys() == want.keys()
    for k, z in want.items():
        if math.isnan(z):
            assert got[k] is None
        else:
            assert got[k] == pytest.approx(z, rel=1e-9, abs=1e-9)
    flagged = [k for k, z in got.items() if z is not None and abs(z) > 3]
    assert len(flagged) < len(got) * 0.2


def test_response_failure_model_matches_brute_force(spark):
    con = duck("odd")
    from barflow.operators.clean_sql import RESPONSE_OUTCOMES

    r = con.execute(f"SELECT symbol, hour(timezone('UTC', requested_at)) AS h, outcome <> 'ok' AS f FROM ({RESPONSE_OUTCOMES})").df()
    overall = r["f"].mean()
    by_hour = r.groupby("h")["f"].agg(["count", "sum"])
    hour_rate = (by_hour["sum"] + 10 * overall) / (by_hour["count"] + 10)
    cells = r.groupby(["symbol", "h"])["f"].agg(["count", "sum"]).reset_index()
    got = {(x.symbol, x.hour): x for x in jobs.response_failure_model(spark, tables_dir("odd")).collect()}
    assert len(got) == len(cells)
    for c in cells.to_dict("records"):
        row = got[(c["symbol"], c["h"])]
        assert row.responses == c["count"] and row.failures == c["sum"]
        assert row.expected_failure_rate == pytest.approx((c["sum"] + 10 * hour_rate[c["h"]]) / (c["count"] + 10))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_jvm_stage(spark):
    records = resp.decode_records(Tables(spark, tables_dir("sf0.01")).responses)
    plan = _plan(clean.clean_records(records, keep_position=True))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = Tables(spark, tables_dir("sf0.01")).bar_history.where(F.col("minute") == "09:30:00").select("Ticker", "volume")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(minute), EqualTo(minute,09:30:00)]" in plan
    assert "ReadSchema: struct<Ticker:string,minute:string,volume:decimal(15,1)>" in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = jobs.most_active_symbols(spark, tables_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_fetch_spreads_symbols_and_keeps_the_rate(spark):
    # Made-up symbols and bodies served by an in-process transport; no network is used.
    bodies = {f"S{i:02d}": '[{"date":"2024-04-02","minute":"09:30","volume":1}]' for i in range(12)}

    def transport(url, headers, timeout):
        symbol = url.split("/")[-1].split("?")[0]
        if symbol == "S05":
            raise ConnectionError(f"refused: {url}")
        return (200, bodies[symbol]) if symbol in bodies else (404, "Unknown symbol")

    symbols = spark.createDataFrame([(s,) for s in [*bodies, "zz"]], "symbol string")
    started = time.monotonic()
    rows = rest.fetch_responses(symbols, "http://api.invalid", token="made-up-secret", rate_per_second=8, tasks=2, transport=transport).collect()
    elapsed = time.monotonic() - started
    assert sorted(r.symbol for r in rows) == sorted([*bodies, "zz"])
    failed = [r for r in rows if r.symbol == "S05"][0]
    assert failed.status is None and "made-up-secret" not in failed.error and "***" in failed.error
    assert [r.status for r in rows if r.symbol == "zz"] == [404]
    times = sorted(r.requested_at for r in rows)
    window = dt.timedelta(seconds=1)
    assert max(sum(1 for u in times if t <= u < t + window) for t in times) <= 8 + 2
    assert elapsed >= (13 / 8) - 2 * (2 / 8) - 0.5


def test_fetch_times_do_not_depend_on_the_session_time_zone(spark):
    # A made-up symbol and body served by an in-process transport.
    symbols = spark.createDataFrame([("S00",)], "symbol string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        before = time.time()
        landed = rest.fetch_responses(symbols, "http://api.invalid", tasks=1, transport=lambda *_: (200, "[]"))
        requested = landed.selectExpr("unix_micros(requested_at) / 1e6 AS at").first().at
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before <= float(requested) <= time.time()
