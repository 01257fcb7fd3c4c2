"""Landed responses as a stream of files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barflow.schema import RESPONSE_SCHEMA


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob.

    The file source lists folders; a glob that matches exactly one file lets a single landed
    file be streamed too.
    """
    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def response_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed responses under ``path`` (Parquet files) as a streaming DataFrame.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
