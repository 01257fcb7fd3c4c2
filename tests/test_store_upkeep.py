"""Version history, correlations, and upkeep of stored tables. All bars are made up."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.operators import analytics_sql, clean_sql, correlations, merge_sql, monitoring, monitoring_sql, versions
from barflow.plans import ingest_sql
from barflow.plans.ingest import BarStore, ingest, stored_report
from barflow.schema import BAR_COLUMNS, BAR_DDL, BAR_SCHEMA
from barflow.session import new_scratch_dir
from barflow.sinks import colocated, maintenance, upsert
from barflow.sinks.tables import clustered_write
from barflow.sources.tables import Tables, read_bars
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir

DAY = dt.date(2024, 4, 2)


def bar(ticker, minute, volume, label="a", day=DAY):
    return (ticker, day, minute, label, *[Decimal("1.000")] * 5, Decimal(volume), Decimal(1), Decimal(1))


def bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("bar_version_history", clean_sql.BAR_VERSION_HISTORY),
        ("return_correlations", analytics_sql.RETURN_CORRELATIONS),
        ("colocated_bar_merge", merge_sql.MERGE_UPSERT),
        ("history_deduplication", merge_sql.HISTORY_DEDUPLICATION),
        ("refetch_plan", ingest_sql.REFETCH_PLAN),
    ],
)
def test_job_matches_duckdb(spark, name, sql):
    got = spark_rows(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert_same_rows(got, duck("sf0.001").execute(sql).fetchall())


def test_a_return_to_older_values_is_a_new_version(spark):
    # Made-up deliveries of one minute: 5, 5, 6 then 7 in one body, 5 again (landed twice).
    rows = [(1, 0, 5), (2, 0, 5), (3, 0, 6), (3, 4, 7), (9, 0, 5), (9, 0, 5)]
    delivered = spark.createDataFrame(
        [(*bar("A", "09:30:00", v), d, s, dt.datetime(2024, 4, d)) for d, s, v in rows],
        f"{BAR_DDL}, delivery long, seq int, requested_at timestamp",
    )
    found = versions.bar_versions(delivered).orderBy("version").collect()
    assert [(r.version, r.volume, r.valid_from, r.valid_to) for r in found] == [(1, 5, 1, 3), (2, 7, 3, 9), (3, 5, 9, None)]


def test_correlations_do_not_depend_on_blocks(spark):
    returns = []
    for s in range(9):
        for m in range(12):
            if (s * m) % 5 != 1:
                returns.append((f"S{s}", DAY + dt.timedelta(m % 2), f"{m:02}", f"{m - 1:02}", 0.0 if s == 3 else math.sin(s * m + s)))
    table = spark.createDataFrame(returns, "Ticker string, date date, minute string, prev_minute string, log_return double")
    whole, dealt = (correlations.return_correlations(table, n).collect() for n in (100, 2))
    assert len(whole) == 36
    assert_same_rows([tuple(r) for r in whole], [tuple(r) for r in dealt])
    constant = {"S0", "S3"}
    assert all((r.correlation is None) == bool({r.ticker_a, r.ticker_b} & constant) for r in whole)


def test_merging_bucketed_tables_leaves_the_history_in_place(spark):
    t, root = Tables(spark, tables_dir("sf0.001")), new_scratch_dir(spark, "test")
    colocated.create_colocated_table(t.bar_history, "placed_history", 5, f"{root}/history")
    colocated.create_colocated_table(t.bar_staging, "placed_staging", 5, f"{root}/staging")
    plan = colocated.merged_tables(spark, "placed_history", "placed_staging")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    hot = spark.table("placed_history").where("Ticker = 'KVQ'").select(F.input_file_name()).distinct().count()
    assert hot > 1
    colocated.merge_colocated(spark, "placed_history", "placed_staging")
    once = spark_rows(spark.table("placed_history"))
    colocated.merge_colocated(spark, "placed_history", "placed_staging")
    assert_same_rows(spark_rows(spark.table("placed_history")), once)
    assert len(spark.table("placed_history").inputFiles()) == 5
    twice = t.bar_staging.limit(1)
    colocated.create_colocated_table(twice.union(twice), "placed_twice", 5, f"{root}/twice")
    with pytest.raises(ValueError, match="2 times"):
        colocated.merge_colocated(spark, "placed_history", "placed_twice")
    assert_same_rows(spark_rows(spark.table("placed_history")), once)


@pytest.mark.parametrize("stop", [False, True])
def test_removed_rows_and_the_store_together_are_the_input(spark, monkeypatch, stop):
    other_day = DAY + dt.timedelta(1)
    rows = [bar("A", "09:30:00", v, label) for v, label in ((5, "a"), (7, "b"), (7, None), (7, "b"))]
    rows += [bar("a", "09:30:00", 1), bar("A", "09:31:00", 1), bar("A", "09:30:00", 1, day=other_day)]
    path = f"{new_scratch_dir(spark, 'test')}/bars"
    clustered_write(bars(spark, rows), path, mode="errorifexists")
    if stop:
        with monkeypatch.context() as interrupted:
            interrupted.setattr(upsert, "_swap_in", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                maintenance.remove_repeated_keys(spark, path, f"{path}-removed")
        assert_same_rows(spark_rows(read_bars(spark, path)), rows)
    else:
        assert maintenance.remove_repeated_keys(spark, path, f"{path}-removed") == [DAY]
    assert maintenance.remove_repeated_keys(spark, path, f"{path}-removed") == []
    kept, removed = spark_rows(read_bars(spark, path)), spark_rows(spark.read.parquet(f"{path}-removed").select(*BAR_COLUMNS))
    assert_same_rows(kept + removed, rows)
    assert len(kept) == 4 and rows[1] in kept


def test_only_scattered_dates_are_compacted(spark):
    path, later = f"{new_scratch_dir(spark, 'test')}/bars", DAY + dt.timedelta(1)
    loads = [[bar("B", "09:31:00", 1), bar("A", "09:30:00", 2)], [bar("A", "09:30:00", 2), bar("C", "09:30:00", 3, day=later)]]
    for load in loads:
        bars(spark, load).write.mode("append").partitionBy("date").parquet(path)
    assert maintenance.compact(spark, path) == [DAY]
    assert maintenance.fragmented_dates(spark, path) == [] == maintenance.compact(spark, path)
    assert_same_rows(spark_rows(read_bars(spark, path)), loads[0] + loads[1])


def test_each_load_stores_its_own_report(spark):
    t, root = Tables(spark, tables_dir("sf0.001")), new_scratch_dir(spark, "test")
    store, reports = BarStore("reported", f"{root}/target", "reported_staging", f"{root}/staging"), f"{root}/reports"
    want = duck("sf0.001").execute(monitoring_sql.SKIPPED_RESPONSES_REPORT).fetchall()
    first = ingest(spark, t.responses, store, report_path=reports)
    assert_same_rows(spark_rows(stored_report(spark, reports, first.load_id).drop("load_id")), want)
    second = ingest(spark, t.responses.where("status = 404"), store, report_path=reports)
    assert stored_report(spark, reports, second.load_id).count() == t.responses.where("status = 404").select("delivery").distinct().count()
    held = first.target.count()
    bad = t.responses.limit(1).withColumns({"status": F.lit(200), "error": F.lit(None).cast("string"), "body": F.lit('[{"date":"no date","high":1}]')})
    with pytest.raises(Exception, match="date"):
        ingest(spark, bad, store, report_path=reports)
    assert first.target.count() == held
    assert {r.load_id for r in spark.read.parquet(reports).select("load_id").distinct().collect()} == {first.load_id, second.load_id}


def test_active_symbols_come_with_their_latest_response(spark):
    t = Tables(spark, tables_dir("sf0.001"))
    found = {r.symbol: r.delivery for r in monitoring.latest_symbol_responses(t.watchlist, t.responses).collect()}
    usable = duck("sf0.001").execute(f"SELECT symbol, max(delivery) FROM ({clean_sql.SKIP_FAILED_RESPONSES}) GROUP BY symbol").fetchall()
    active = {r.symbol for r in t.watchlist.where("active").collect()}
    assert found == {s: dict(usable).get(s) for s in active}
