"""Crash recovery of the staged upsert, restartable streaming monitors, and merge properties."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barflow.operators import merge
from barflow.schema import BAR_SCHEMA
from barflow.session import new_scratch_dir
from barflow.sinks import tables as sink
from barflow.sinks import upsert as upsert_module
from barflow.sinks.upsert import Step, recover, replace_keys, staged_upsert
from barflow.sources.tables import Tables, read_bars
from barflow.streaming import monitors
from barflow.streaming.ingest import apply_batch, newer_than_stored
from barflow.streaming.source import response_stream
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir


class Stopped(Exception):
    """Stands for a crash."""


def _stop_once(monkeypatch, name):
    """Make the named step of a rewrite stop the job the first time it is reached."""
    real = getattr(upsert_module, name)
    calls = []

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == 1:
            raise Stopped(name)
        return real(*args, **kwargs)

    monkeypatch.setattr(upsert_module, name, stopping)


def test_interrupted_rewrite_is_completed_on_restart(spark, monkeypatch):
    t = Tables(spark, tables_dir("sf0.01"))
    target = f"{new_scratch_dir(spark, 'test')}/target"
    sink.clustered_write(t.bar_history, target, mode="errorifexists")
    before = spark_rows(read_bars(spark, target))
    expected = spark_rows(merge.upsert(t.bar_history, t.bar_staging))
    _stop_once(monkeypatch, "_swap_in")
    with pytest.raises(Stopped):
        staged_upsert(spark, t.bar_staging, target)
    assert_same_rows(spark_rows(read_bars(spark, target)), before)
    assert len(recover(spark, target)) == 1
    assert_same_rows(spark_rows(read_bars(spark, target)), expected)
    assert recover(spark, target) == []


def test_interrupted_key_replacement_is_completed_for_any_schema(spark, monkeypatch):
    # Made-up version rows on two days.
    path = f"{new_scratch_dir(spark, 'test')}/versions"
    schema = "Ticker string, date date, minute string, delivery bigint, seq int"
    first = spark.createDataFrame([("A", DAY, "09:30:00", 1, 0), ("B", DAY, "09:30:00", 1, 1)], schema)
    replace_keys(spark, first, path, ["Ticker", "date", "minute"])
    _stop_once(monkeypatch, "_swap_in")
    with pytest.raises(Stopped):
        replace_keys(spark, spark.createDataFrame([("A", DAY, "09:30:00", 7, 0)], schema), path, ["Ticker", "date", "minute"])
    late = spark.createDataFrame([("A", DAY, "09:30:00", 5, 0), ("B", DAY, "09:30:00", 5, 0)], schema)
    assert [r.Ticker for r in newer_than_stored(spark, late, path).collect()] == ["B"]


def test_a_step_written_before_the_stop_is_not_applied_again(spark):
    # Made-up bars. The historical rule gives another open price when a step is applied twice.
    target = f"{new_scratch_dir(spark, 'test')}/target"
    body = '[{"date":"2024-04-02","minute":"09:30","label":"x","high":4,"low":1,"open":3,"close":2,"average":2,"volume":5,"notional":9,"numberOfTrades":1}]'
    landed = spark.createDataFrame(
        [(1, "AAA", 200, None, body)], "delivery bigint, symbol string, status int, error string, body string"
    )
    for _ in range(2):
        apply_batch(spark, landed, target, None, updates=merge.COMPAT_UPDATES, step=Step("run", 0))
    assert [r.open_price for r in read_bars(spark, target).collect()] == [Decimal("3.000")]
    apply_batch(spark, landed, target, None, updates=merge.COMPAT_UPDATES, step=Step("run", 1))
    assert [r.open_price for r in read_bars(spark, target).collect()] == [Decimal("1.000")]


def test_merge_shuffles_no_row_of_other_dates(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    plan = merge.upsert(t.bar_history, t.bar_staging)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union")


def test_response_health_restart_does_not_double_count(spark):
    t = Tables(spark, tables_dir("odd"))
    work = new_scratch_dir(spark, "test")
    landing = f"{work}/landing"
    responses = t.responses
    half = responses.select(F.percentile_approx("delivery", 0.5)).first()[0]
    responses.where(F.col("delivery") <= half).coalesce(1).write.parquet(landing)
    monitors.run_complete(monitors.response_health(response_stream(spark, landing)), f"{work}/out", f"{work}/ck")
    # The rest lands, including a second copy of responses that were already counted.
    responses.where(F.col("delivery") > half).coalesce(1).write.mode("append").parquet(landing)
    responses.where(F.col("delivery") <= half).limit(3).coalesce(1).write.mode("append").parquet(landing)
    monitors.run_complete(monitors.response_health(response_stream(spark, landing)), f"{work}/out", f"{work}/ck")
    from barflow.streaming.streaming_sql import STREAM_RESPONSE_HEALTH

    got = spark_rows(spark.read.parquet(f"{work}/out").select("hour", "outcome", "responses"))
    assert_same_rows(got, duck("odd").execute(STREAM_RESPONSE_HEALTH).fetchall())


DAY = dt.date(2024, 4, 2)
keys = st.tuples(st.sampled_from(["AAA", "BBB", None]), st.sampled_from(["09:30:00", "09:31:00", "09:32:00"]))
values = st.integers(min_value=0, max_value=5)


def _frame(spark, rows):
    data = [(t, DAY, m, "L", Decimal(v), Decimal(v), Decimal(v), Decimal(v), Decimal(v), None, None, None) for (t, m), v in rows]
    return spark.createDataFrame(data, BAR_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    target=st.lists(st.tuples(keys, values), max_size=6),
    source=st.dictionaries(keys, values, max_size=5),
)
def test_upsert_properties(spark, target, source):
    t, s = _frame(spark, target), _frame(spark, list(source.items()))
    out = spark_rows(merge.upsert(t, s))
    # Applying the same source again changes nothing, when no source key has a null part
    # (a null key part never matches, so such a row is inserted again by every application).
    if all(k[0] is not None for k in source):
        assert_same_rows(spark_rows(merge.upsert(merge.upsert(t, s), s)), out)
    # Row count: every target row, plus the source keys the target lacks (null keys never match).
    target_keys = {k for k, _ in target if k[0] is not None}
    added = [k for k in source if k[0] is None or k not in target_keys]
    assert len(out) == len(target) + len(added)
    # Target rows whose key is not in the source are unchanged.
    untouched = [r for r in spark_rows(t) if r[0] is None or (r[0], r[2]) not in source]
    remaining = list(out)
    for row in untouched:
        assert row in remaining
        remaining.remove(row)


def _two_landings(spark, scale, run):
    """Run a streaming job over half of the responses, then over the rest plus late copies."""
    responses = Tables(spark, tables_dir(scale)).responses
    work = new_scratch_dir(spark, "test")
    landing = f"{work}/landing"
    half = responses.select(F.percentile_approx("delivery", 0.5)).first()[0]
    responses.where(F.col("delivery") <= half).coalesce(1).write.parquet(landing)
    run(response_stream(spark, landing), work)
    responses.where(F.col("delivery") > half).coalesce(1).write.mode("append").parquet(landing)
    responses.where(F.col("delivery") <= half).orderBy(F.desc("delivery")).limit(4).coalesce(1).write.mode("append").parquet(landing)
    run(response_stream(spark, landing), work)
    return work


def test_bar_log_restart_neither_repeats_nor_skips(spark):
    from barflow.operators.clean_sql import CONFORM_SCHEMA

    work = _two_landings(spark, "odd", lambda s, w: monitors.run_append(monitors.bar_log(s), f"{w}/log", f"{w}/ck"))
    got = spark_rows(spark.read.parquet(f"{work}/log"))
    assert_same_rows(got, duck("odd").execute(CONFORM_SCHEMA).fetchall())


def test_minute_counts_and_latest_bar_keep_state_across_restarts(spark):
    from barflow.streaming.streaming_sql import STREAM_LATEST_BAR_PER_SYMBOL, STREAM_MINUTE_COUNTS

    def both(stream, w):
        monitors.run_update(monitors.minute_counts(stream), f"{w}/counts", f"{w}/ck1", ["Ticker", "date"])

    work = _two_landings(spark, "odd", both)
    got = spark_rows(spark.read.parquet(f"{work}/counts").select("Ticker", "date", "minutes", "deliveries"))
    assert_same_rows(got, duck("odd").execute(STREAM_MINUTE_COUNTS).fetchall())

    def latest(stream, w):
        monitors.run_complete(monitors.latest_bar_per_symbol(stream), f"{w}/latest", f"{w}/ck2")

    work = _two_landings(spark, "odd", latest)
    cols = ["Ticker", "date", "minute", "label", "high", "low", "open_price", "close_price", "average",
            "volume", "notional", "numberOfTrades", "delivery"]
    got = spark_rows(spark.read.parquet(f"{work}/latest").select(*cols))
    assert_same_rows(got, duck("odd").execute(STREAM_LATEST_BAR_PER_SYMBOL).fetchall())
