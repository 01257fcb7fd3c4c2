"""Incremental ingest: landed responses streamed into the bar history, surviving restarts.

Each micro-batch is decoded, cleaned and reduced to one record per key (greatest delivery,
then later body position), written once to scratch (where validation runs: a failing
micro-batch writes nothing to the target), and upserted into the target rewriting only the
dates it touches.

The target remembers which version of every delivered key it holds, in a version table of
(Ticker, date, minute, delivery, seq) partitioned by date. A micro-batch applies a record only
when it is newer than the stored version, so the final table is the same whatever the
micro-batch sizes, the order files land in, a copy of an old response landing late, or a
micro-batch replayed after a crash. No watermark is set: a correction of any age replaces the
stored bar.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import clean, dedupe, merge
from barflow.schema import BAR_COLUMNS, KEY
from barflow.session import new_scratch_dir
from barflow.sinks import fs
from barflow.sinks.upsert import Step, is_applied, recover, replace_keys, staged_upsert
from barflow.sources.responses import decode_records
from barflow.streaming.source import response_stream

VERSION_COLUMNS = (*KEY, "delivery", "seq")


def newer_than_stored(spark: SparkSession, batch: DataFrame, versions_path: str) -> DataFrame:
    """Rows of ``batch`` whose (delivery, seq) is newer than the stored version of their key.

    A write of the version table that was interrupted is completed before it is read."""
    recover(spark, versions_path)
    if not fs.exists(spark, versions_path):
        return batch
    dates = [r["date"] for r in batch.select("date").distinct().collect()]
    stored = (
        spark.read.parquet(versions_path)
        .where(F.col("date").isin(dates))
        .select(*KEY, F.col("delivery").alias("_d"), F.col("seq").alias("_s"))
    )
    joined = batch.join(stored, on=list(KEY), how="left")
    newer = F.col("_d").isNull() | (F.struct("delivery", "seq") > F.struct("_d", "_s"))
    return joined.where(newer).select(*batch.columns)


def apply_batch(
    spark: SparkSession,
    responses: DataFrame,
    target_path: str,
    versions_path: str | None,
    updates: Mapping[str, str] = merge.DEFAULT_UPDATES,
    step: Step | None = None,
) -> list:
    """Apply one batch of landed responses to the target; returns the dates rewritten.

    With a ``versions_path`` only records newer than the stored version of their key are
    applied. Without one, every record of the batch is applied, which is what an in-order
    replay under the historical rule needs; a ``step`` that the target already holds is skipped.
    """
    if step is not None and is_applied(spark, target_path, step):
        return []
    cleaned = clean.clean_records(decode_records(responses), keep_position=True)
    latest = dedupe.latest_per_key(cleaned)
    staged_path = new_scratch_dir(spark, "microbatch")
    latest.select(*BAR_COLUMNS, "delivery", "seq").write.parquet(staged_path)
    fresh = spark.read.parquet(staged_path)
    if versions_path is not None and (recover(spark, versions_path) or fs.exists(spark, versions_path)):
        fresh_path = new_scratch_dir(spark, "microbatch")
        newer_than_stored(spark, fresh, versions_path).write.parquet(fresh_path)
        fresh = spark.read.parquet(fresh_path)
    dates = staged_upsert(spark, fresh.select(*BAR_COLUMNS), target_path, updates=updates, validate=False, step=step)
    if versions_path is not None:
        replace_keys(spark, fresh.select(*VERSION_COLUMNS), versions_path, list(KEY))
    return dates


def incremental_ingest(
    spark: SparkSession,
    landing_path: str,
    target_path: str,
    versions_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every response landed so far, then stop (run-once trigger).

    The checkpoint records which landed files were read; after a stop, the next call resumes
    with the first file not yet applied and never loads one twice.
    """

    def each(batch: DataFrame, _batch_id: int) -> None:
        apply_batch(spark, batch, target_path, versions_path)

    query = (
        response_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay_runs(
    spark: SparkSession,
    landing_path: str,
    target_path: str,
    checkpoint: str,
    updates: Mapping[str, str] = merge.COMPAT_UPDATES,
) -> None:
    """Apply landed replay batches strictly in landing order, one file per micro-batch.

    Each landed file holds one replay batch (all responses of one fetch run, or one response
    without a run). The checkpoint records the files already applied, so after a stop the next
    call resumes at the first batch not yet applied. Under the historical update rule the
    result depends on that order, so no version filter is used. A batch that was written but not
    yet recorded in the checkpoint when the job stopped is not applied again.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, target_path, None, updates=updates, step=Step(checkpoint, batch_id))

    query = (
        response_stream(spark, landing_path, max_files_per_trigger=1)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
