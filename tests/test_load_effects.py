"""What follows from a load: its change feed, the daily bars, withdrawn runs; and forecasts. All
bars and requests built here are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators import forecasts, forecasts_sql, merge, monitoring, monitoring_sql
from barflow.plans import daily, ingest_sql, withdraw
from barflow.plans.ingest import BarStore, ingest, stored_changes
from barflow.schema import BAR_SCHEMA, RESPONSE_SCHEMA
from barflow.session import new_scratch_dir
from barflow.sinks.tables import clustered_write
from barflow.sources.tables import Tables, read_bars
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir

DAY = dt.date(2024, 4, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name, sql",
    [
        ("volatility_forecast", forecasts_sql.VOLATILITY_FORECAST),
        ("volume_schedule_backtest", forecasts_sql.VOLUME_SCHEDULE_BACKTEST),
        ("request_rate_audit", monitoring_sql.REQUEST_RATE_AUDIT),
        ("intraday_poll_completeness", monitoring_sql.INTRADAY_POLL_COMPLETENESS),
        ("refresh_daily_bars", ingest_sql.REFRESH_DAILY_BARS),
        ("withdraw_run", ingest_sql.WITHDRAW_RUN),
    ],
)
def test_job_matches_duckdb(spark, name, sql, scale):
    got = spark_rows(getattr(jobs, name)(spark, tables_dir(scale)))
    assert_same_rows(got, duck(scale).execute(sql).fetchall(), digits=8)


def bar(ticker, minute, volume, label="a", day=DAY):
    return (ticker, day, minute, label, *[Decimal("1.000")] * 5, Decimal(volume), Decimal(1), Decimal(1))


def response(delivery, bars, run_id=None, symbol="A"):
    records = ", ".join(f'{{"date": "{day}", "minute": "{minute}", "high": 1, "volume": {volume}}}' for day, minute, volume in bars)
    return (delivery, run_id, symbol, "1d", dt.datetime(2024, 4, 3, 1), 200, f"[{records}]", None, 5)


def new_store(spark, name, history):
    root = new_scratch_dir(spark, "test")
    clustered_write(history, f"{root}/target", mode="errorifexists")
    return root, BarStore(name, f"{root}/target", f"{name}_staging", f"{root}/staging")


def test_a_feed_holds_exactly_what_a_merge_changes(spark):
    stored = [bar("A", "09:30:00", 1), bar("A", "09:30:00", 2), bar("A", "09:30:00", 2), bar("A", "09:31:00", 1, None), bar("B", "09:30:00", 3)]
    source = [bar("A", "09:30:00", 1), bar("A", "09:31:00", 1, "0"), bar("C", "09:30:00", 4)]
    changes = merge.row_changes(*(spark.createDataFrame(rows, BAR_SCHEMA) for rows in (stored, source)))
    want = [("before", *stored[1]), ("after", *source[0])] * 2
    want += [("before", *stored[3]), ("after", *source[1]), ("insert", *source[2])]
    assert_same_rows(spark_rows(changes), want)


def test_feeds_lead_from_the_history_to_the_loaded_store(spark):
    t = Tables(spark, tables_dir("odd"))
    root, store = new_store(spark, "fed", t.bar_history)
    first = ingest(spark, t.responses, store, feed_path=f"{root}/feed")
    again = ingest(spark, t.responses, store, feed_path=f"{root}/feed")
    feed = stored_changes(spark, f"{root}/feed")
    assert [r.load_id for r in feed.select("load_id").distinct().collect()] == [first.load_id] != [again.load_id]
    assert_same_rows(spark_rows(feed.drop("load_id")), duck("odd").execute(ingest_sql.LOAD_CHANGE_FEED).fetchall())
    rows = Counter(spark_rows(t.bar_history))
    for change in spark_rows(feed.drop("load_id")):
        rows[change[1:]] += -1 if change[0] == "before" else 1
    assert +rows == Counter(spark_rows(read_bars(spark, store.target_path)))


def test_a_refresh_makes_up_for_missed_ones_and_leaves_other_days(spark, monkeypatch):
    t = Tables(spark, tables_dir("sf0.001"))
    root, store = new_store(spark, "daily_source", t.bar_history)
    feed, days = f"{root}/feed", f"{root}/days"
    daily.create_daily_bars(t.bar_history, days)
    assert daily.refresh_daily_bars(spark, store.target_path, feed, days) == []
    half = t.responses.select(F.percentile_approx("delivery", 0.5)).first()[0]
    loads = [ingest(spark, t.responses.where(c), store, feed_path=feed).load_id for c in (f"delivery <= {half}", f"delivery > {half}")]
    with monkeypatch.context() as interrupted:
        interrupted.setattr(daily, "replace_keys", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.refresh_daily_bars(spark, store.target_path, feed, days)
    assert daily.refresh_daily_bars(spark, store.target_path, feed, days) == sorted(loads)
    assert daily.refresh_daily_bars(spark, store.target_path, feed, days) == []
    assert_same_rows(spark_rows(daily.read_daily_bars(spark, days)), duck("sf0.001").execute(ingest_sql.REFRESH_DAILY_BARS).fetchall())


def test_a_withdrawn_run_leaves_what_others_delivered(spark):
    later = DAY + dt.timedelta(1)
    history = spark.createDataFrame([bar("A", "09:31:00", 7), bar("A", "09:31:00", 8), bar("B", "09:30:00", 9)], BAR_SCHEMA)
    landed = [
        response(1, [(DAY, "09:30", 1)]),
        response(2, [(DAY, "09:30", 2), (DAY, "09:31", 2), (DAY, "09:32", 2), (DAY, "09:33", 2), (later, "09:30", 2)], run_id=5),
        response(3, [(DAY, "09:33", 3)], run_id=6),
    ]
    responses = spark.createDataFrame(landed, RESPONSE_SCHEMA)
    _, store = new_store(spark, "withdrawn", history)
    ingest(spark, responses, store)
    assert withdraw.withdraw_run(spark, responses, history, store.target_path, run_id=99) == []
    # The run alone delivered the later day, which ends up without rows.
    for _ in range(2):
        assert withdraw.withdraw_run(spark, responses, history, store.target_path, run_id=5) == [DAY, later]
        left = {(r.Ticker, r.date, r.minute, int(r.volume)) for r in read_bars(spark, store.target_path).collect()}
        assert left == {("A", DAY, f"09:3{m}:00", v) for m, v in ((0, 1), (1, 7), (1, 8), (3, 3))} | {("B", DAY, "09:30:00", 9)}


def test_requests_count_towards_the_second_after_them(spark):
    midnight = dt.datetime(2024, 4, 3)
    offsets = [-999_999, -500_000, -1, 0, 0, 1, 999_999, 1_000_000]
    sent = [(i, midnight + dt.timedelta(microseconds=o), 429 if i in (1, 5) else None) for i, o in enumerate(offsets)]
    table = spark.createDataFrame([*sent, sent[0]], "delivery long, requested_at timestamp, status int")
    found = monitoring.request_rate_audit(table).orderBy("day").collect()
    assert [tuple(r) for r in found] == [(DAY, 3, 3, 0, 1, 0), (midnight.date(), 5, 5, 0, 1, 0)]
    assert monitoring.request_rate_audit(table, limit=4).orderBy("day").collect()[1].over_limit == 3


def test_forecasts_beat_the_previous_day_and_do_not_see_the_future(spark):
    found = jobs.volatility_forecast(spark, tables_dir("sf0.1")).toPandas()
    error = lambda column: (found[column] - found["realized"]).abs().mean()
    assert len(found) > 100 and error("forecast") < 0.9 * error("previous")
    returns = spark.createDataFrame(
        [(t, DAY + dt.timedelta(d), ((d * 7 + len(t) * 3) % 5 + 1) / 100) for t in ("A", "BB", "CCC") for d in range(9)],
        "Ticker string, date date, log_return double",
    )
    until = F.col("date") <= DAY + dt.timedelta(5)
    changed = returns.withColumn("log_return", F.when(until, F.col("log_return")).otherwise(9.0))
    pick = lambda table: spark_rows(forecasts.volatility_forecast(table).where(F.col("date") <= DAY + dt.timedelta(6)).select("Ticker", "date", "forecast"))
    assert_same_rows(pick(changed), pick(returns))
