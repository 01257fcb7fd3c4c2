"""Loads into stored tables: results, layout, and what is left untouched or unchanged."""

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators.merge import COMPAT_UPDATES
from barflow.plans import ingest_sql
from barflow.session import new_scratch_dir
from barflow.sinks import tables as sink
from barflow.sinks.upsert import InvalidBatchError, staged_upsert
from barflow.sources.tables import Tables, read_bars
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir

CASES = [
    ("create_bar_tables", ingest_sql.CREATE_BAR_TABLES),
    ("write_table", ingest_sql.WRITE_TABLE),
    ("reload_staging", ingest_sql.RELOAD_STAGING),
    ("clustered_write", ingest_sql.CLUSTERED_WRITE),
    ("staged_upsert", ingest_sql.STAGED_UPSERT),
    ("ingest_bars", ingest_sql.INGEST_BARS),
    ("ingest_bars_compat", ingest_sql.INGEST_BARS_COMPAT),
    ("ingest_one_run", ingest_sql.INGEST_ONE_RUN),
    ("backfill_dates", ingest_sql.BACKFILL_DATES),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_matches_duckdb(spark, name, sql):
    got = spark_rows(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    want = duck("sf0.01").execute(sql).fetchall()
    assert_same_rows(got, want)


def _files_by_date(path):
    out = {}
    for f in glob.glob(os.path.join(path, "date=*", "*.parquet")):
        out.setdefault(os.path.basename(os.path.dirname(f)), set()).add((f, os.path.getmtime(f)))
    return out


def test_staged_upsert_rewrites_only_batch_dates(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    target = f"{new_scratch_dir(spark, 'test')}/target"
    sink.clustered_write(t.bar_history, target, mode="errorifexists")
    before = _files_by_date(target)
    dates = staged_upsert(spark, t.bar_staging, target)
    after = _files_by_date(target)
    touched = {f"date={d.isoformat()}" for d in dates}
    for folder, files in before.items():
        if folder not in touched:
            assert after[folder] == files, folder
    assert touched & set(before)
    # Running it again with the same staging gives the same rows.
    first = spark_rows(read_bars(spark, target))
    staged_upsert(spark, t.bar_staging, target)
    assert_same_rows(spark_rows(read_bars(spark, target)), first)


def test_staged_upsert_rejects_repeated_keys_and_keeps_target(spark):
    t = Tables(spark, tables_dir("odd"))
    target = f"{new_scratch_dir(spark, 'test')}/target"
    sink.clustered_write(t.bar_history, target, mode="errorifexists")
    before = spark_rows(read_bars(spark, target))
    with pytest.raises(InvalidBatchError):
        staged_upsert(spark, t.bar_staging, target)
    assert_same_rows(spark_rows(read_bars(spark, target)), before)


def test_compat_rule_changes_inserted_rows_on_second_load(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    target = f"{new_scratch_dir(spark, 'test')}/target"
    staging = t.bar_staging
    staged_upsert(spark, staging, target, updates=COMPAT_UPDATES)
    once = read_bars(spark, target)
    assert once.where(F.col("open_price") != F.col("low")).count() > 0
    staged_upsert(spark, staging, target, updates=COMPAT_UPDATES)
    twice = read_bars(spark, target)
    assert twice.where(F.col("open_price") != F.col("low")).count() == 0


def test_clustered_layout_prunes_dates(spark):
    path = f"{new_scratch_dir(spark, 'test')}/bars"
    sink.clustered_write(Tables(spark, tables_dir("sf0.01")).bar_history, path, mode="errorifexists")
    folders = glob.glob(os.path.join(path, "date=*"))
    assert len(folders) == duck("sf0.01").execute("SELECT count(DISTINCT date) FROM bar_history").fetchone()[0]
    one_day = read_bars(spark, path).where(F.col("date") == F.lit("2024-04-02").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    # Inside a file, each symbol's rows are contiguous and ordered by minute.
    for f in glob.glob(os.path.join(folders[0], "*.parquet")):
        rows = [(r.Ticker, r.minute) for r in spark.read.parquet(f).select("Ticker", "minute").collect()]
        assert rows == sorted(rows)


def test_write_table_modes(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    name = f"bars_modes_{uuid.uuid4().hex[:8]}"
    sink.write_table(t.bar_history, name, mode="replace", location=new_scratch_dir(spark, "test"))
    sink.write_table(t.bar_staging, name, mode="replace")
    assert sink.read_table(spark, name).count() == t.bar_staging.count()
    with pytest.raises(Exception):
        sink.write_table(t.bar_staging, name, mode="fail")
    with pytest.raises(ValueError):
        sink.write_table(t.bar_staging, name, mode="upsert")


def test_a_run_is_loaded_by_its_id(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    day = t.fetch_runs.where("logical_date = DATE'2024-04-02' AND state = 'success'").first()
    by_id = jobs.ingest_one_run(spark, tables_dir("sf0.001"), run_id=day.run_id)
    assert_same_rows(spark_rows(by_id), spark_rows(jobs.ingest_one_run(spark, tables_dir("sf0.001"))))
