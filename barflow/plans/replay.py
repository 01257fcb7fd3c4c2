"""Run-by-run replay of deliveries under the historical update rule.

Under that rule a matched bar takes ``open_price`` from the delivered ``low``, so the stored
result depends on the order in which fetch runs first stored each bar. A replay batch is every
response of one fetch run; a response without a run (an intraday poll or a manual backfill) is
a batch alone; batches apply in order of their smallest delivery.

Merging batches one by one would take a merge job for each. Consecutive batches can be merged at
once instead: a key's final version is its record in the last batch holding it (greatest delivery,
then later position, within that batch), and its ``open_price`` is that version's ``low`` when an
earlier batch held the key, else its own. So a replay takes a few steps of many batches each. The
store keeps the last batch it holds, and a replay that was stopped goes on after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import clean, merge
from barflow.schema import BAR_COLUMNS, KEY, VALUE_COLUMNS
from barflow.session import new_scratch_dir
from barflow.sinks.upsert import Step, last_step, staged_upsert
from barflow.sources.responses import decode_records


def with_batch_order(responses: DataFrame) -> DataFrame:
    """Responses with ``batch_order``, the smallest delivery of their replay batch."""
    runs = responses.where("run_id IS NOT NULL").groupBy("run_id").agg(F.min("delivery").alias("_first"))
    # One row for each try of a daily fetch, so the bodies need no shuffle.
    ordered = responses.join(F.broadcast(runs), "run_id", "left")
    return ordered.withColumn("batch_order", F.coalesce("_first", "delivery")).drop("_first")


def final_versions(delivered: DataFrame) -> DataFrame:
    """One row per key of some consecutive batches, ready for the merge under the historical rule.

    ``delivered`` has the bar columns, delivery, seq and batch_order."""
    reduced = delivered.groupBy(*KEY).agg(
        F.max_by(F.struct(*VALUE_COLUMNS, "batch_order"), F.struct("batch_order", "delivery", "seq")).alias("_v"),
        F.min("batch_order").alias("_first_order"),
    )
    earlier = F.col("_first_order") < F.col("_v.batch_order")
    open_price = F.when(earlier, F.col("_v.low")).otherwise(F.col("_v.open_price"))
    return reduced.select(*KEY, *[(open_price if c == "open_price" else F.col(f"_v.{c}")).alias(c) for c in VALUE_COLUMNS])


def replay(spark: SparkSession, responses: DataFrame, target_path: str, sequence: str, steps: int = 4) -> list[int]:
    """Apply the replay batches that the store at ``target_path`` lacks, strictly in order.

    ``sequence`` names the replay; the store remembers the last batch of it that it holds. Returns
    the order numbers of the last batches of the steps taken. All bars are validated before the
    first step. A run must have landed as a whole before it is replayed.
    """
    done = last_step(spark, target_path, sequence)
    ordered = with_batch_order(responses)
    if done is not None:
        ordered = ordered.where(F.col("batch_order") > done)
    # The order travels with the delivery, so no join has to fetch it for every bar.
    sent = F.struct("delivery", "batch_order").alias("delivery")
    cleaned = clean.clean_records(decode_records(ordered.withColumn("delivery", sent)), keep_position=True)
    path = new_scratch_dir(spark, "replay")
    cleaned.select(*BAR_COLUMNS, "delivery.*", "seq").write.parquet(path)
    delivered = spark.read.parquet(path)
    shares = [i / steps for i in range(1, steps)] or [0.5]
    found = delivered.agg(F.percentile_approx("batch_order", shares).alias("ends"), F.max("batch_order").alias("last")).first()
    ends = sorted({*(found["ends"] if steps > 1 else []), found["last"]}) if found["last"] is not None else []
    for after, end in zip([None, *ends], ends):
        part = delivered.where(F.col("batch_order") <= end)
        if after is not None:
            part = part.where(F.col("batch_order") > after)
        source = f"{path}-{end}"
        final_versions(part).write.parquet(source)
        staged_upsert(
            spark, spark.read.parquet(source), target_path, merge.COMPAT_UPDATES, validate=False, step=Step(sequence, end)
        )
    return ends
