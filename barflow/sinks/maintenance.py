"""Upkeep of a stored bar table: removal of repeated keys and compaction of scattered files.

Both rewrite only the dates that need it, through the same pending folder as an upsert, so an
interrupted run is completed by the next one and neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.schema import BAR_COLUMNS, KEY
from barflow.session import new_scratch_dir, run_id
from barflow.sinks.upsert import Beside, recover, rewrite_dates
from barflow.sources.tables import read_bars

#: The most complete row of a key has the greatest values in this order; null is below all.
COMPLETENESS = ("volume", "notional", "numberOfTrades", "open_price", "high", "low", "close_price", "average", "label")

#: Each write job puts its own id into the names of its files.
FILE_SET = r"part-\d+-([0-9a-f-]{36})"


def split_repeated_keys(bars: DataFrame) -> DataFrame:
    """(kept, removed, the bar columns): how many copies of each distinct row stay and go.

    One copy of each key's most complete row stays. Repeated rows are counted before they are
    shuffled, so a row that occurs very often is no burden.
    """
    versions = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    best_first = Window.partitionBy(*KEY).orderBy(*(F.desc_nulls_last(c) for c in COMPLETENESS))
    kept = F.when(F.row_number().over(best_first) == 1, 1).otherwise(0)
    return versions.withColumn("kept", kept).select("kept", (F.col("copies") - F.col("kept")).alias("removed"), *BAR_COLUMNS)


def remove_repeated_keys(spark: SparkSession, path: str, removed_path: str) -> list:
    """Keep one row per key in the bar table at ``path``; returns the dates rewritten.

    The removed rows are added to the table at ``removed_path``, under a ``repair_id`` of this
    run. Both tables change together: a run that is interrupted before it is ready changes
    neither, one after that is completed by the next run on the table.
    """
    recover(spark, path)
    bars = read_bars(spark, path)
    repeated = bars.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    dates = sorted(r["date"] for r in repeated.select("date").distinct().collect())
    if not dates:
        return []
    scratch = new_scratch_dir(spark, "repeated-keys")
    split_repeated_keys(bars.where(F.col("date").isin(dates))).write.parquet(scratch)
    split = spark.read.parquet(scratch)
    removed = split.select(F.lit(run_id()).alias("repair_id"), *BAR_COLUMNS, F.explode(F.expr("array_repeat(0, removed)")).alias("copy"))
    rewrite_dates(spark, split.where("kept = 1").select(*BAR_COLUMNS), path, beside=[Beside(removed.drop("copy"), removed_path, "repair_id")])
    return dates


def fragmented_dates(spark: SparkSession, path: str) -> list:
    """Dates whose files were written by more than one job, from the file listing alone."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    sets = files.groupBy("date").agg(F.count_distinct(F.regexp_extract("path", FILE_SET, 1)).alias("sets"))
    return sorted(r["date"] for r in sets.where("sets > 1").select(F.col("date").cast("date").alias("date")).collect())


def compact(spark: SparkSession, path: str) -> list:
    """Give every date of the bar table at ``path`` one clustered set of files; returns the dates
    rewritten. Rows do not change, and dates that have one set are not read."""
    recover(spark, path)
    dates = fragmented_dates(spark, path)
    if dates:
        rewrite_dates(spark, read_bars(spark, path).where(F.col("date").isin(dates)), path)
    return dates
