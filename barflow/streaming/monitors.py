"""Streaming monitors of landed responses.

Each query keeps its state in the checkpoint, so a restart continues where the last committed
micro-batch ended and nothing is counted twice. No watermark is set: a response that lands
late still counts in its own hour and its own day.

* ``bar_log``: cleaned bars of every response once, appended to a Parquet log (exactly once
  through the file sink's commit log). Copies of a delivery are removed with streaming
  deduplication on ``delivery``, whose state holds one key per delivery seen.
* ``response_health``: distinct deliveries per (UTC hour of request, outcome).
* ``minute_counts``: per (Ticker, date), distinct minutes and distinct deliveries so far; the
  state per group is two sets bounded by the minutes of a day and the polls of a day.
* ``latest_bar_per_symbol``: per Ticker, the bar with the greatest (date, minute) in its latest
  delivered version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import clean
from barflow.operators.monitoring import utc_hour
from barflow.schema import BAR_COLUMNS
from barflow.session import new_scratch_dir
from barflow.sinks.upsert import recover, replace_keys
from barflow.sources.responses import decode_records, with_outcome


def bar_log(responses: DataFrame) -> DataFrame:
    unique = responses.dropDuplicates(["delivery"])
    cleaned = clean.clean_records(decode_records(unique), keep_position=True)
    return cleaned.select("delivery", "seq", *BAR_COLUMNS)


def response_health(responses: DataFrame) -> DataFrame:
    unique = with_outcome(responses.dropDuplicates(["delivery"]))
    return (
        unique.select(utc_hour(F.col("requested_at")).alias("hour"), "outcome")
        .groupBy("hour", "outcome")
        .agg(F.count(F.lit(1)).cast("bigint").alias("responses"))
    )


def minute_counts(responses: DataFrame) -> DataFrame:
    cleaned = clean.clean_records(decode_records(responses), keep_position=True)
    return cleaned.groupBy("Ticker", "date").agg(
        F.size(F.collect_set("minute")).cast("bigint").alias("minutes"),
        F.size(F.collect_set("delivery")).cast("bigint").alias("deliveries"),
    )


def latest_bar_per_symbol(responses: DataFrame) -> DataFrame:
    cleaned = clean.clean_records(decode_records(responses), keep_position=True)
    values = [c for c in BAR_COLUMNS if c != "Ticker"] + ["delivery"]
    latest = cleaned.groupBy("Ticker").agg(
        F.max_by(F.struct(*values), F.struct("date", "minute", "delivery", "seq")).alias("_bar")
    )
    return latest.select("Ticker", *[F.col("_bar")[c].alias(c) for c in values])


def run_append(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append a streaming result to Parquet files at ``path`` until the landed input is done."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_complete(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep ``path`` equal to the full current result of a streaming aggregation.

    Each micro-batch carries the whole result (complete mode) and overwrites the table, which
    makes a replayed micro-batch harmless.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_update(stream: DataFrame, path: str, checkpoint: str, keys: list[str]) -> None:
    """Keep a date-partitioned table at ``path`` up to date with changed groups only.

    Update mode emits the groups a micro-batch changed, with their full new values; those keys
    are replaced and every untouched date partition stays as it is.
    """
    spark = stream.sparkSession
    recover(spark, path)

    def write(batch: DataFrame, _batch_id: int) -> None:
        staged = _materialize(spark, batch)
        replace_keys(spark, staged, path, keys)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _materialize(spark: SparkSession, batch: DataFrame) -> DataFrame:
    path = new_scratch_dir(spark, "microbatch")
    batch.write.parquet(path)
    return spark.read.parquet(path)
