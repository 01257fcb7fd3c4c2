"""Durable upsert of a validated batch into a date-partitioned Parquet bar table.

Parquet has no row-level ``MERGE``, so the upsert rewrites whole date partitions:

1. finish any rewrite of this target that an earlier run left half done;
2. validate the source (no null key part, no key twice) before anything is written;
3. read only the source's dates from the target (partition pruning) and merge;
4. write the merged dates to a pending folder under the scratch root, then mark it ready;
5. overwrite those dates in the target from the pending folder (dynamic partition overwrite,
   so every other date's files stay as they are), then remove the pending folder.

A failure before step 5 leaves the target unchanged. A failure during step 5 leaves a ready
pending folder that the next run replays before doing anything else and marks as committed. One
writer per target is assumed.

A caller that applies numbered steps in order names each one with a ``Step``. The last step
applied is stored before its pending folder is given up, so no step is applied twice.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import merge
from barflow.schema import BAR_COLUMNS, KEY
from barflow.session import run_id, scratch_root
from barflow.sinks import fs
from barflow.sinks.tables import CLUSTER_COLUMNS, clustered_write
from barflow.sources.tables import read_bars

READY = "_READY"
BESIDE = "_BESIDE"
COMMITTED = "_COMMITTED"


class InvalidBatchError(ValueError):
    """The source batch cannot be merged: a null key part or a key held twice."""


@dataclass(frozen=True)
class Step:
    """Number ``number`` of the ordered steps that ``sequence`` (any text) applies to a target."""

    sequence: str
    number: int


@dataclass(frozen=True)
class Beside:
    """Rows to store in the table at ``path`` together with a rewrite of another table.

    ``partition`` is a column whose values no other run uses, so adding the rows again, after an
    interruption, replaces them.
    """

    rows: DataFrame
    path: str
    partition: str


@dataclass(frozen=True)
class Feed:
    """Where an upsert records the rows that it adds or alters, and the ``load_id`` they carry."""

    path: str
    load_id: str


def pending_root(spark: SparkSession, target_path: str) -> str:
    digest = hashlib.sha1(target_path.encode("utf-8")).hexdigest()[:16]
    return f"{scratch_root(spark)}/barflow/pending/{digest}"


def validate_batch(source: DataFrame) -> None:
    """Raise ``InvalidBatchError`` on a null key part or a repeated key (one aggregation)."""
    null_key = F.col(KEY[0]).isNull()
    for k in KEY[1:]:
        null_key = null_key | F.col(k).isNull()
    problems = (
        source.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where((F.col("copies") > 1) | null_key)
        .take(1)
    )
    if problems:
        row = problems[0]
        shown = ", ".join(f"{k}={row[k]!r}" for k in KEY)
        raise InvalidBatchError(f"batch key ({shown}) is null or held {row['copies']} times")


def _step_path(spark: SparkSession, target_path: str, sequence: str) -> str:
    digest = hashlib.sha1(sequence.encode("utf-8")).hexdigest()[:16]
    return f"{pending_root(spark, target_path)}-steps/{digest}"


def last_step(spark: SparkSession, target_path: str, sequence: str) -> int | None:
    """Number of the last step of ``sequence`` that the target holds, None if it holds none;
    completes an interrupted rewrite first."""
    recover(spark, target_path)
    path = _step_path(spark, target_path, sequence)
    return int(fs.read_text(spark, path)) if fs.exists(spark, path) else None


def is_applied(spark: SparkSession, target_path: str, step: Step) -> bool:
    """Whether the target already holds the step."""
    last = last_step(spark, target_path, step.sequence)
    return last is not None and last >= step.number


def _swap_in(spark: SparkSession, folder: str, target_path: str, note: dict) -> None:
    """Replace the target's partitions that the pending folder holds, as its note says.

    The pending folder is already clustered, so a sort within each read split (no shuffle)
    is enough to keep every symbol's rows together and ordered by minute in the target.
    """
    for i, beside in enumerate(note["beside"]):
        rows = spark.read.schema(beside["schema"]).parquet(f"{folder}/{BESIDE}-{i}")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(beside["partition"]).parquet(beside["path"])
    (
        spark.read.schema(note["schema"]).parquet(folder)
        .sortWithinPartitions(*note["order"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(note["partition"])
        .parquet(target_path)
    )
    for name in note["emptied"]:
        # A dynamic overwrite leaves partitions alone for which there is no row.
        none = spark.createDataFrame([], note["schema"]).drop(note["partition"])
        none.write.mode("overwrite").parquet(f"{target_path}/{name}")
    if note.get("step"):
        step = Step(**note["step"])
        fs.write_text(spark, _step_path(spark, target_path, step.sequence), str(step.number))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def _commit(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    target_path: str,
    partition: str,
    order: list[str],
    step: Step | None = None,
    beside: Sequence[Beside] = (),
    dates: Collection[date] = (),
) -> None:
    """Mark this run's pending folder, which holds ``rows``, as ready, swap it in and remove it.

    Partitions of ``dates`` for which there are no rows are emptied."""
    for i, b in enumerate(beside):
        b.rows.write.parquet(f"{folder}/{BESIDE}-{i}")
    filled = set(fs.list_dirs(spark, folder)) if dates else set()
    note = {
        "schema": _ddl(rows),
        "beside": [{"schema": _ddl(b.rows), "path": b.path, "partition": b.partition} for b in beside],
        "emptied": sorted({f"{partition}={d.isoformat()}" for d in dates} - filled),
        "partition": partition,
        "order": order,
        "step": asdict(step) if step else None,
    }
    fs.write_text(spark, f"{folder}/{READY}", json.dumps(note))
    _swap_in(spark, folder, target_path, note)
    fs.delete(spark, f"{folder}/{READY}")
    fs.delete(spark, folder)


def recover(spark: SparkSession, target_path: str) -> list[str]:
    """Complete rewrites that were made ready but not committed; returns the replayed runs."""
    root = pending_root(spark, target_path)
    replayed = []
    for name in fs.list_dirs(spark, root):
        folder = f"{root}/{name}"
        if fs.exists(spark, f"{folder}/{READY}") and not fs.exists(spark, f"{folder}/{COMMITTED}"):
            _swap_in(spark, folder, target_path, json.loads(fs.read_text(spark, f"{folder}/{READY}")))
            fs.write_text(spark, f"{folder}/{COMMITTED}", "")
            replayed.append(name)
    return replayed


def rewrite_dates(
    spark: SparkSession,
    rows: DataFrame,
    target_path: str,
    step: Step | None = None,
    beside: Sequence[Beside] = (),
    dates: Collection[date] = (),
) -> None:
    """Make ``rows`` all that the target holds for their dates, in clustered layout, and empty
    those of ``dates`` that have no row."""
    folder = f"{pending_root(spark, target_path)}/{run_id()}"
    clustered_write(rows, folder, mode="errorifexists")
    _commit(spark, rows, folder, target_path, "date", list(CLUSTER_COLUMNS), step, beside, dates)


def staged_upsert(
    spark: SparkSession,
    source: DataFrame,
    target_path: str,
    updates: Mapping[str, str] = merge.DEFAULT_UPDATES,
    validate: bool = True,
    table_name: str | None = None,
    step: Step | None = None,
    beside: Sequence[Beside] = (),
    feed: Feed | None = None,
) -> list:
    """Merge ``source`` into the bar table at ``target_path``; returns the dates rewritten.

    ``source`` should be materialized (a table or written files): it is read several times.
    ``beside`` is stored in the same step, also when the source is empty, and so are the rows
    that the merge adds or alters, if there is a ``feed`` for them.
    """
    recover(spark, target_path)
    if validate:
        validate_batch(source)
    dates = sorted(r["date"] for r in source.select("date").distinct().collect())
    if not dates and not beside:
        return []
    if fs.exists(spark, target_path):
        current = read_bars(spark, target_path).where(F.col("date").isin(dates))
    else:
        current = spark.createDataFrame([], source.select(*BAR_COLUMNS).schema)
    merged = merge.upsert(current, source, updates=updates, validate=False)
    if feed is not None:
        changes = merge.row_changes(current, source).select(F.lit(feed.load_id).alias("load_id"), "*")
        beside = [*beside, Beside(changes, feed.path, "load_id")]
    rewrite_dates(spark, merged, target_path, step, beside)
    if table_name is not None:
        spark.catalog.recoverPartitions(table_name)
        spark.catalog.refreshTable(table_name)
    return dates


def replace_keys(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    partition_column: str = "date",
    replaced: DataFrame | None = None,
    beside: Sequence[Beside] = (),
) -> None:
    """Make the table at ``path`` hold ``updates`` for their keys, keeping all other rows.

    Only the partitions that ``updates`` touches are read and rewritten. ``updates`` must hold
    each key once and should be materialized. With ``replaced``, keys that include those of the
    updates, its other keys lose their rows; the table is then partitioned by a date. ``beside``
    is stored in the same step. An interrupted earlier call is completed first.
    """
    recover(spark, path)
    columns = updates.columns
    touched = updates if replaced is None else replaced
    parts = [r[partition_column] for r in touched.select(partition_column).distinct().collect()]
    if not parts and not beside:
        return
    if fs.exists(spark, path):
        current = spark.read.parquet(path).select(*columns).where(F.col(partition_column).isin(parts))
        kept = current.join(touched.select(*keys), on=keys, how="left_anti")
        rows = kept.unionByName(updates)
    else:
        rows = updates
    folder = f"{pending_root(spark, path)}/{run_id()}"
    rows.write.partitionBy(partition_column).parquet(folder)
    emptied = parts if replaced is not None else ()
    _commit(spark, rows, folder, path, partition_column, keys, beside=beside, dates=emptied)
