"""Reads of the stored tables of a tables folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.schema import BAR_COLUMNS, RESPONSE_COLUMNS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a bar table, the 12 columns in stored order.

    A date-partitioned table reads back with ``date`` last; the select restores the order.
    """
    return spark.read.parquet(path).select(*BAR_COLUMNS)


class Tables:
    """The input tables of one tables folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def responses(self) -> DataFrame:
        return self.read("responses").select(*RESPONSE_COLUMNS)

    @property
    def bar_history(self) -> DataFrame:
        return read_bars(self.spark, self.path("bar_history"))

    @property
    def bar_staging(self) -> DataFrame:
        return read_bars(self.spark, self.path("bar_staging"))

    @property
    def watchlist(self) -> DataFrame:
        return self.read("watchlist")

    @property
    def fetch_runs(self) -> DataFrame:
        return self.read("fetch_runs")


def preview(df: DataFrame, limit: int | None = 20, order_by: list[str] | None = None) -> DataFrame:
    """At most ``limit`` rows; ``None`` returns every row and 0 none.

    Without ``order_by`` the rows are whichever Spark reads first; with it the result repeats.
    """
    if limit is None:
        return df
    if limit < 0:
        raise ValueError("limit must be None or a non-negative integer")
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(limit)


def read_jdbc_bars(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    dates: list | None = None,
) -> DataFrame:
    """Read a bar table from a database over JDBC, in parallel by date when dates are given.

    Each date becomes one predicate and so one Spark partition, which spreads the read over
    the cluster and lets the database use its date ordering.
    """
    reader = spark.read
    if dates:
        predicates = [f"date = DATE '{d.isoformat()}'" for d in dates]
        df = reader.jdbc(url, table, predicates=predicates, properties=properties)
    else:
        df = reader.jdbc(url, table, properties=properties)
    return df.select(*BAR_COLUMNS)
