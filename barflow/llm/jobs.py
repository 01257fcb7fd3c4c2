"""One function per corpus job, taking (spark, tables_dir), with production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html). Every job works on whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (
    decontamination,
    html_text,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    phrases,
    repeats,
    search,
    shingles,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold the notice of a known license, to decide whether they may be used."""
    notices = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    return licenses.find_notices(_table(spark, tables_dir, "documents"), notices)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document, to keep one of each."""
    marked = near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return marked.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without the parts that belong to its site."""
    texts = html_text.main_texts(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document. A quarter of the ids is held out from all training, to
    measure how well the scores fit labels that they have not seen."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scores = toxicity.toxicity_scores(documents.withColumn("learn", ~held_out), labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 100 bytes, and a digest of the rest."""
    left = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model trained on four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    documents = _table(spark, tables_dir, "documents").withColumn("learn", ~held_out)
    return language_model.score_texts(documents).withColumn("held_out", ~F.col("learn")).drop("learn")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    documents, items = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.leak_digests(documents, items)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weights 5, 2, 1 over the sources takes from each document, and
    in which passes and shards."""
    planned = mixing.plan_mixture(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return planned.select("doc_id", "size", "source_size", "target", "taken", "draws")


def overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return shingles.overlap_groups(_table(spark, tables_dir, "documents"), words=4, percent=85)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language, as vocabulary or for
    spotting boilerplate."""
    return phrases.collocations(_table(spark, tables_dir, "documents"), max_words=3, least=10, covered_percent=50, k=2000)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to read next to it."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)
