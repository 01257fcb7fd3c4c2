"""Bar tables: creation, writes in replace/append/fail modes, staging reload, clustered layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.schema import BAR_COLUMNS, BAR_DDL
from barflow.sinks import fs

# Write modes of the historical loader and their Spark equivalents.
WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# Layout of the stored bars: one folder per date; inside, rows ordered by symbol and minute.
CLUSTER_COLUMNS = ("date", "Ticker", "minute")


def _quoted_path(path: str) -> str:
    return path.replace("'", "\\'")


def create_table_if_absent(
    spark: SparkSession, name: str, location: str, partitioned: bool = True
) -> bool:
    """Create a Parquet bar table at ``location`` unless ``name`` exists; True if created.

    An existing table keeps its definition and rows. Files already at the location are adopted
    as the table's rows, with their date partitions registered.
    """
    if spark.catalog.tableExists(name):
        return False
    partition = "PARTITIONED BY (date)" if partitioned else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({BAR_DDL}) USING parquet {partition} "
        f"LOCATION '{_quoted_path(location)}'"
    )
    if partitioned and fs.exists(spark, location):
        spark.catalog.recoverPartitions(name)
    return True


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a bar table, the 12 columns in stored order."""
    return spark.table(name).select(*BAR_COLUMNS)


def write_table(df: DataFrame, name: str, mode: str = "replace", location: str | None = None) -> None:
    """Write bars to a named table by column name, in ``replace``, ``append`` or ``fail`` mode.

    A new table is created as Parquet (at ``location`` when given). An existing table keeps its
    definition and location: the rows are selected in the table's column order and inserted,
    replacing all of its rows in ``replace`` mode; ``fail`` raises when the table exists.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        if mode == "fail":
            raise ValueError(f"table {name} already exists")
        columns = spark.table(name).columns
        df.select(*columns).write.insertInto(name, overwrite=(mode == "replace"))
        spark.catalog.refreshTable(name)
        return
    writer = df.select(*BAR_COLUMNS).write.format("parquet").mode(WRITE_MODES[mode])
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def reload_staging(spark: SparkSession, batch: DataFrame, name: str) -> None:
    """Replace every row of staging table ``name`` with ``batch``; the definition stays.

    The insert is positional, so the batch is selected in table order. Pass a batch that is
    already materialized and validated: an overwrite empties the table before it writes.
    """
    batch.select(*BAR_COLUMNS).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def clustered(df: DataFrame) -> DataFrame:
    """Bars range-partitioned and sorted by (date, Ticker, minute).

    Range partitioning (rather than hashing on date and Ticker) splits a symbol-day that holds
    a large share of the rows across tasks, and keeps each symbol's rows contiguous and ordered
    by minute within every date folder.
    """
    return df.repartitionByRange(*CLUSTER_COLUMNS).sortWithinPartitions(*CLUSTER_COLUMNS)


def clustered_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write bars partitioned by date; with ``overwrite`` only the dates present are replaced.

    Dynamic partition overwrite leaves the files of every other date untouched.
    """
    (
        clustered(df.select(*BAR_COLUMNS))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def write_jdbc_bars(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    mode: str = "append",
    batch_size: int = 10_000,
) -> None:
    """Write bars to a database table over JDBC in ``replace``, ``append`` or ``fail`` mode.

    ``replace`` truncates the existing table instead of dropping it, so its definition
    (types, distribution and sort keys) stays, as a staging reload needs.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    (
        df.select(*BAR_COLUMNS)
        .write.mode(WRITE_MODES[mode])
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )
