"""A stored table of daily bars that follows the minute bars load by load.

Each load leaves a feed of the rows that it added or altered. A refresh reads the feeds that the
daily table does not hold yet, computes only their symbol-days anew and replaces those. Which
feeds it holds is stored in the same step, so a refresh that was missed or interrupted is made up
for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.analytics import SYMBOL_DAY, daily_ohlcv
from barflow.plans.ingest import stored_changes
from barflow.session import new_scratch_dir
from barflow.sinks import fs
from barflow.sinks.upsert import Beside, recover, replace_keys
from barflow.sources.tables import read_bars

DAILY_COLUMNS = (*SYMBOL_DAY, "open", "high", "low", "close", "volume", "notional", "trades")


def create_daily_bars(bars: DataFrame, daily_path: str) -> None:
    """Store the daily bars of ``bars``, one partition for each date."""
    daily_ohlcv(bars).repartitionByRange(*reversed(SYMBOL_DAY)).write.partitionBy("date").parquet(daily_path)


def read_daily_bars(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.parquet(daily_path).select(*DAILY_COLUMNS)


def refresh_daily_bars(spark: SparkSession, target_path: str, feed_path: str, daily_path: str) -> list[str]:
    """Bring the daily bars up to date with the minute bars at ``target_path``; returns the ids of
    the loads taken up. Symbol-days that no such load changed are not computed."""
    recover(spark, target_path)
    recover(spark, daily_path)
    if not fs.exists(spark, feed_path):
        return []
    feed, held_path = stored_changes(spark, feed_path), f"{daily_path}-loads"
    loads = feed.select("load_id").distinct()
    if fs.exists(spark, held_path):
        held = spark.read.schema("refreshed_at timestamp, load_id string").parquet(held_path)
        loads = loads.join(held, "load_id", "left_anti")
    new = sorted(r["load_id"] for r in loads.collect())
    if not new:
        return []
    scratch = new_scratch_dir(spark, "daily")
    feed.where(F.col("load_id").isin(new)).select(*SYMBOL_DAY).distinct().write.parquet(f"{scratch}/changed")
    changed = spark.read.parquet(f"{scratch}/changed")
    dates = [r["date"] for r in changed.select("date").distinct().collect()]
    bars = read_bars(spark, target_path).where(F.col("date").isin(dates)).join(changed, list(SYMBOL_DAY), "left_semi")
    daily_ohlcv(bars).write.parquet(f"{scratch}/bars")
    taken = spark.createDataFrame([(load,) for load in new], "load_id string")
    replace_keys(
        spark,
        spark.read.parquet(f"{scratch}/bars"),
        daily_path,
        list(SYMBOL_DAY),
        replaced=changed,
        beside=[Beside(taken.select(F.current_timestamp().alias("refreshed_at"), "load_id"), held_path, "load_id")],
    )
    return new
