"""Named bar tables that are divided alike by bar key, so merges leave the stored rows in place.

Both tables are bucketed on the whole key: equal keys lie in the same bucket, and a heavily loaded
symbol spreads over all of them. A merge joins bucket with bucket; only a staging batch that was
just written has ever been shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.merge import assert_unique_keys, merged_with_markers
from barflow.schema import BAR_COLUMNS, KEY
from barflow.session import new_scratch_dir
from barflow.sinks.tables import _quoted_path

#: Order of the rows in each bucket.
BUCKET_ORDER = ("date", "minute")


def _write(rows: DataFrame, name: str, buckets: int, location: str) -> None:
    writer = rows.select(*BAR_COLUMNS).write.format("parquet").option("path", location)
    writer.bucketBy(buckets, *KEY).sortBy(*BUCKET_ORDER).saveAsTable(name)


def create_colocated_table(rows: DataFrame, name: str, buckets: int, location: str) -> None:
    """Store ``rows`` as the new table ``name`` with one file in each of its ``buckets``."""
    _write(rows.repartition(buckets, *KEY), name, buckets, location)


def _buckets(spark: SparkSession, name: str) -> int:
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    if described.get("Bucket Columns") != f"[{', '.join(f'`{k}`' for k in KEY)}]":
        raise ValueError(f"table {name} is not divided by bar key")
    return int(described["Num Buckets"])


def merged_tables(spark: SparkSession, history: str, staging: str) -> DataFrame:
    """The rows of ``history`` after merging ``staging``, still in their buckets."""
    return merged_with_markers(spark.table(history), spark.table(staging)).select(*BAR_COLUMNS)


def merge_colocated(spark: SparkSession, history: str, staging: str, location: str | None = None) -> str:
    """Merge table ``staging`` into table ``history``; returns where the rows before it lie.

    The merged rows are written to ``location``, a new folder, with the layout of the history,
    which then points there in one step. A failure before that leaves the history as it was; its
    earlier files are never touched. A staging key held twice fails the merge.
    """
    buckets = _buckets(spark, history)
    if _buckets(spark, staging) != buckets:
        raise ValueError(f"tables {history} and {staging} differ in their number of buckets")
    assert_unique_keys(spark.table(staging))
    location = location or f"{new_scratch_dir(spark, 'colocated')}/bars"
    described = spark.sql(f"DESCRIBE EXTENDED {history}").where(F.col("col_name") == "Location")
    before = described.first()["data_type"]
    merged = f"{history}_merged"
    _write(merged_tables(spark, history, staging), merged, buckets, location)
    spark.sql(f"ALTER TABLE {history} SET LOCATION '{_quoted_path(location)}'")
    spark.sql(f"DROP TABLE {merged}")  # the rows stay, as the table does not own its folder
    spark.catalog.refreshTable(history)
    return before
