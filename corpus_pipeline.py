"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it
kept. Its result is written as Parquet and read back for the next one. All stages but the last
return the columns of ``documents``; the last returns the mixed corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.decontamination import find_leaks, without_leaks
from barflow.llm.mixing import draw_mixture, plan_mixture
from barflow.llm.near_duplicates import near_duplicate_groups
from barflow.llm.repeats import kept_text, remove_repeats
from barflow.llm.stage import materialize, with_other_columns
from barflow.llm.toxicity import toxicity_scores


#: Columns that stages use by name; others pass through them untouched.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _keeps_columns(stage: Stage) -> Stage:
    """The stage for documents with further columns, whatever their names."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        done = with_other_columns(lambda used: stage(spark, used, tables_dir), docs, COLUMNS)
        return done.select(*(f"`{c}`" for c in docs.columns), *(c for c in done.columns if c not in docs.columns))

    return run


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and, if there is such a column, its number of characters."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    return docs.select(*(f"`{c}`" for c in columns))


@_keeps_columns
def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity scores accept, each row judged by its own text."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    toxic = scores.where("toxic").select(F.col("doc_id").alias("toxic_id"), "text_hash")
    return docs.join(toxic, F.col("doc_id").eqNullSafe(F.col("toxic_id")) & (F.xxhash64("text") == F.col("text_hash")), "left_anti")


@_keeps_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Rows are told apart by
    id and text, so ids may be null or repeated; a repeated row stays once."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = keyed.select("_row", "doc_id").distinct().join(groups, "_row")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    kept = keyed.join(first.select("first._row"), "_row", "left_semi").dropDuplicates(["doc_id", "_row"])
    return kept.select(*(f"`{c}`" for c in docs.columns))


@_keeps_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that occur earlier; ones that held nothing else
    go."""
    left = remove_repeats(docs, length=100).where("n_removed = 0 OR n_removed < n_bytes")
    return _with_text(left, kept_text(F.col("kept")), docs.columns)


@_keeps_columns
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; ones that held nothing else go."""
    found = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).where("n_hit = 0 OR n_hit < n_words")
    return _with_text(found, without_leaks(F.col("text"), F.col("leaks")), docs.columns)


@_keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus, mixed to weights 5, 2, 1 over the sources and dealt to shuffled shards."""
    return draw_mixture(plan_mixture(docs, weights=(5, 2, 1), max_repeats=3))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mixed corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
