"""Streaming jobs: final results, restarts, micro-batch sizes and late copies."""

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.plans import replay
from barflow.plans.ingest_sql import INGEST_BARS
from barflow.plans.replay import with_batch_order
from barflow.session import new_scratch_dir
from barflow.sinks import tables as sink
from barflow.sources.tables import Tables, read_bars
from barflow.streaming import streaming_sql
from barflow.streaming.ingest import incremental_ingest, replay_runs
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir

CASES = [
    ("incremental_ingest", streaming_sql.INCREMENTAL_INGEST),
    ("incremental_ingest_compat", streaming_sql.INCREMENTAL_INGEST_COMPAT),
    ("stream_clean_bars", streaming_sql.STREAM_CLEAN_BARS),
    ("stream_response_health", streaming_sql.STREAM_RESPONSE_HEALTH),
    ("stream_minute_counts", streaming_sql.STREAM_MINUTE_COUNTS),
    ("stream_latest_bar_per_symbol", streaming_sql.STREAM_LATEST_BAR_PER_SYMBOL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_duckdb(spark, name, sql):
    got = spark_rows(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    want = duck("sf0.01").execute(sql).fetchall()
    assert_same_rows(got, want)


def _land(spark, responses, folder, parts):
    """Write responses into ``folder`` as one file per delivery range, oldest first."""
    bounds = responses.select(F.percentile_approx("delivery", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("delivery") > lo)
        if hi is not None:
            cond = cond & (F.col("delivery") <= hi)
        responses.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_incremental_ingest_survives_restarts_and_late_copies(spark):
    scale = "odd"
    t = Tables(spark, tables_dir(scale))
    work = new_scratch_dir(spark, "test")
    landing, target = f"{work}/landing", f"{work}/target"
    sink.clustered_write(t.bar_history, target, mode="errorifexists")
    responses = t.responses
    _land(spark, responses, landing, 3)
    # First run sees three files, one per micro-batch.
    incremental_ingest(spark, landing, target, f"{work}/versions", f"{work}/ck", max_files_per_trigger=1)
    # More files land later: a second range and a late copy of the oldest usable responses.
    oldest = responses.orderBy("delivery").limit(5)
    oldest.coalesce(1).write.mode("append").parquet(landing)
    incremental_ingest(spark, landing, target, f"{work}/versions", f"{work}/ck", max_files_per_trigger=2)
    got = spark_rows(read_bars(spark, target))
    want = duck(scale).execute(INGEST_BARS).fetchall()
    assert_same_rows(got, want)


def test_run_by_run_replay_equals_the_one_in_steps(spark):
    scale = "sf0.001"
    t = Tables(spark, tables_dir(scale))
    work = new_scratch_dir(spark, "test")
    landing, target = f"{work}/landing", f"{work}/target"
    sink.clustered_write(t.bar_history, target, mode="errorifexists")
    keyed = with_batch_order(t.responses)
    batches = sorted(r.batch_order for r in keyed.select("batch_order").distinct().collect())
    assert len(batches) > 2
    for b in batches:
        # Each scheduled run lands its responses, then the replay runs; the second call after a
        # batch lands resumes where the first stopped.
        keyed.where(F.col("batch_order") == b).drop("batch_order").coalesce(1).write.mode("append").parquet(landing)
        replay_runs(spark, landing, target, f"{work}/ck")
    got = spark_rows(read_bars(spark, target))
    assert_same_rows(got, duck(scale).execute(streaming_sql.INCREMENTAL_INGEST_COMPAT).fetchall())
    assert_same_rows(spark_rows(jobs.incremental_ingest_compat(spark, tables_dir(scale))), got)


def test_a_stopped_replay_goes_on_after_the_last_step_it_stored(spark, monkeypatch):
    t, target = Tables(spark, tables_dir("sf0.01")), f"{new_scratch_dir(spark, 'test')}/target"
    sink.clustered_write(t.bar_history, target, mode="errorifexists")
    upsert, taken = replay.staged_upsert, []

    def stop_at_third(*args, **options):
        if len(taken) == 2:
            raise InterruptedError
        taken.append(options["step"].number)
        return upsert(*args, **options)

    with monkeypatch.context() as interrupted:
        interrupted.setattr(replay, "staged_upsert", stop_at_third)
        with pytest.raises(InterruptedError):
            replay.replay(spark, t.responses, target, "test")
    rest = replay.replay(spark, t.responses, target, "test", steps=1)
    assert len(rest) == 1 and rest[0] > taken[1] > taken[0]
    assert replay.replay(spark, t.responses, target, "test") == []
    assert_same_rows(spark_rows(read_bars(spark, target)), duck("sf0.01").execute(streaming_sql.INCREMENTAL_INGEST_COMPAT).fetchall())
