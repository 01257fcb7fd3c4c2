"""The batch ingest: landed responses in, an up-to-date bar history out.

Steps: ensure the target and staging tables exist; decode and clean every usable response;
keep each bar's latest delivery (greatest delivery, then later position in the body); write
that batch once to scratch, which is where validation runs and fails the job before anything
else is written; reload staging from it; upsert staging into the target rewriting only the
batch's dates; read back a preview.

The skipped responses are returned as a lazy report; computing it parses the failed bodies
again, so it is left to the caller to run. With a ``report_path`` the ingest stores it itself, in
the same step as the bars and under the ``load_id`` of this load. A ``feed_path`` does the same
for the stored rows that the load adds or alters.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barflow.operators import clean, dedupe, merge, monitoring
from barflow.schema import BAR_COLUMNS, BAR_DDL
from barflow.session import new_scratch_dir, run_id
from barflow.sinks import tables as sink
from barflow.sinks.upsert import Beside, Feed, staged_upsert
from barflow.sources import responses as resp
from barflow.sources.tables import preview


REPORT_COLUMNS = (
    "delivery bigint, run_id bigint, symbol string, requested_at timestamp, status int, reason string, error string"
)

FEED_DDL = f"change string, {BAR_DDL}"


@dataclass
class BarStore:
    """A target table (date-partitioned) and its staging table, with their locations."""

    target_table: str
    target_path: str
    staging_table: str
    staging_path: str

    def ensure(self, spark: SparkSession) -> None:
        sink.create_table_if_absent(spark, self.target_table, self.target_path, partitioned=True)
        sink.create_table_if_absent(spark, self.staging_table, self.staging_path, partitioned=False)

    def target(self, spark: SparkSession) -> DataFrame:
        return sink.read_table(spark, self.target_table)

    def staging(self, spark: SparkSession) -> DataFrame:
        return sink.read_table(spark, self.staging_table)


@dataclass
class IngestResult:
    target: DataFrame
    skipped: DataFrame
    dates: list = field(default_factory=list)
    preview: list[Row] = field(default_factory=list)
    load_id: str | None = None


@dataclass
class CleanBatch:
    """Cleaned bars of a set of responses and the report of the responses that added none."""

    bars: DataFrame
    skipped: DataFrame


def clean_batch(responses: DataFrame, keep_position: bool = False) -> CleanBatch:
    """The staging batch of some landed responses: one bar per record of every usable
    response (copies of a delivery counted once), and the skipped responses with reasons."""
    records = resp.decode_records(resp.distinct_deliveries(responses))
    return CleanBatch(
        bars=clean.clean_records(records, keep_position=keep_position),
        skipped=monitoring.skipped_responses_report(responses),
    )


def latest_batch(responses: DataFrame, record_filter: Column | None = None) -> DataFrame:
    """Cleaned bars of the responses reduced to one per key, with their delivery.

    ``record_filter`` keeps only some cleaned records (for example a date range); records it
    drops are still validated. It is wrapped in ``coalesce`` so that no null-rejecting
    constraint is inferred from it and moved ahead of the validation.
    """
    cleaned = clean.clean_records(resp.decode_records(responses), keep_position=True)
    if record_filter is not None:
        cleaned = cleaned.where(F.coalesce(record_filter, F.lit(False)))
    return dedupe.latest_delivery_bars(cleaned)


def materialize_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Write the batch once under the scratch root and read it back."""
    path = new_scratch_dir(spark, "batch")
    batch.select(*BAR_COLUMNS).write.parquet(path)
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def ingest(
    spark: SparkSession,
    responses: DataFrame,
    store: BarStore,
    updates: Mapping[str, str] = merge.DEFAULT_UPDATES,
    record_filter: Column | None = None,
    preview_rows: int = 20,
    report_path: str | None = None,
    feed_path: str | None = None,
) -> IngestResult:
    store.ensure(spark)
    skipped, load_id, beside = monitoring.skipped_responses_report(responses), run_id(), []
    if report_path is not None:
        beside.append(Beside(skipped.select(F.lit(load_id).alias("load_id"), "*"), report_path, "load_id"))
    batch = materialize_batch(spark, latest_batch(responses, record_filter))
    sink.reload_staging(spark, batch, store.staging_table)
    # The batch holds each key once and no null key part by construction, so the upsert's own
    # validation pass is skipped.
    dates = staged_upsert(
        spark,
        store.staging(spark),
        store.target_path,
        updates=updates,
        validate=False,
        table_name=store.target_table,
        beside=beside,
        feed=Feed(feed_path, load_id) if feed_path is not None else None,
    )
    target = store.target(spark)
    return IngestResult(
        target=target,
        skipped=skipped,
        dates=dates,
        preview=preview(target, preview_rows).collect(),
        load_id=load_id,
    )


def stored_report(spark: SparkSession, report_path: str, load_id: str) -> DataFrame:
    """The report that the load ``load_id`` stored; empty if it skipped no response."""
    report = spark.read.schema(f"{REPORT_COLUMNS}, load_id string").parquet(report_path)
    return report.where(F.col("load_id") == load_id).select("load_id", *report.columns[:-1])


def stored_changes(spark: SparkSession, feed_path: str) -> DataFrame:
    """The stored rows that every load added or altered: load_id, change, the bar columns."""
    return spark.read.schema(f"{FEED_DDL}, load_id string").parquet(feed_path).select("load_id", "change", *BAR_COLUMNS)
