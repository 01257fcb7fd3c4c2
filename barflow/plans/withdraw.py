"""Undo a faulty fetch run after its bars were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.rows import keep_rows
from barflow.operators import clean, merge
from barflow.schema import KEY, VALUE_COLUMNS
from barflow.session import new_scratch_dir
from barflow.sinks.upsert import recover, rewrite_dates
from barflow.sources.responses import decode_records
from barflow.sources.tables import read_bars


def withdraw_run(spark: SparkSession, responses: DataFrame, before: DataFrame, target_path: str, run_id: int) -> list:
    """Take the bars of a run out of the store at ``target_path``; returns the dates rewritten.

    ``responses`` are all that were loaded, the run's included, and ``before`` the bars that the
    store held before them. A bar whose latest delivery is the run's takes the values of its
    latest other delivery. Without one its rows in ``before`` come back, or none. All other bars
    stay, and so do dates for which the run delivered nothing. Withdrawing a run again changes
    nothing.
    """
    recover(spark, target_path)
    of_run = F.coalesce(F.col("run_id") == run_id, F.lit(False))
    faulty = clean.clean_records(decode_records(responses.where(of_run)))
    delivered_dates = [r["date"] for r in faulty.select("date").distinct().collect()]
    if not delivered_dates:
        return []

    # Whether a delivery is the run's travels with its number, so no join has to tell it.
    sent = F.struct("delivery", of_run.alias("withdrawn")).alias("delivery")
    delivered = clean.clean_records(decode_records(responses.withColumn("delivery", sent)), keep_position=True)
    delivered = keep_rows(delivered.withColumn("_asked", F.coalesce(F.col("date").isin(delivered_dates), F.lit(False))), "_asked")
    withdrawn, order = F.col("delivery.withdrawn"), F.struct("delivery.delivery", "seq")
    latest = delivered.groupBy(*KEY).agg(
        F.max_by(withdrawn, order).alias("withdrawn"),
        F.max_by(F.struct(*VALUE_COLUMNS), F.when(~withdrawn, order)).alias("other"),
    )
    scratch = new_scratch_dir(spark, "withdrawn")
    latest.where("withdrawn").select(*KEY, "other").write.parquet(scratch)
    bars = spark.read.parquet(scratch)
    dates = sorted(r["date"] for r in bars.select("date").distinct().collect())
    if not dates:
        return []

    keys, on_dates = bars.select(*KEY), F.col("date").isin(dates)
    kept = read_bars(spark, target_path).where(on_dates).join(keys, list(KEY), "left_anti")
    earlier = before.where(on_dates).join(keys, list(KEY), "left_semi")
    others = bars.where("other IS NOT NULL").select(*KEY, "other.*")
    restored = merge.upsert(earlier, others, validate=False)
    rewrite_dates(spark, kept.unionByName(restored), target_path, dates=dates)
    return dates
