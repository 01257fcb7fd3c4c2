"""Mix the documents of several sources to target weights.

Every source has a target: the number of words the mix takes from it, repeats counted. Its
documents stand in a random but fixed order, cut into blocks. Whole passes over the source come
first, then one partial pass that stops exactly at the target. A splitting tree deals the blocks
that a source gives to the output shards: at each node the blocks are divided between the two
halves of the shards by a multivariate-hypergeometric draw, so every shard gets its random share
and each source's block count comes out exactly. Shards are shuffled locally.

Only one row per source passes through the driver. All else is an expression on the documents
and one search for the stopping document within a single block of each source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from barflow.llm.stage import with_other_columns

#: Blocks per source and pass.
BLOCKS = 1024

#: Largest number of sources whose one-row plans are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000

WORD = r"[^\x20\x09-\x0D]+"

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("passes", T.LongType()),
        T.StructField("rest", T.LongType()),
    ]
)


def share_out(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Targets by weight that add up to the sum of sizes, none above ``max_repeats`` sizes.

    What a capped source cannot take goes to the others by weight.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_blocks(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets; columns add up exactly."""
    rng, out = np.random.default_rng(seed), np.zeros((shards, len(blocks)), np.int64)

    def split(first: int, end: int, counts: np.ndarray) -> None:
        if end - first == 1:
            out[first] = counts
            return
        middle, total = (first + end) // 2, int(counts.sum())
        half = total * (middle - first) // (end - first)
        method = "marginals" if total < 10**9 else "count"
        left = rng.multivariate_hypergeometric(counts, half, method=method) if total else counts
        split(first, middle, left)
        split(middle, end, counts - left)

    split(0, shards, np.asarray(blocks, np.int64))
    return out


def _with_plan(docs: DataFrame, plan: DataFrame, sources: int) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    plan = F.broadcast(plan) if sources <= BROADCAST_SOURCES else plan
    return docs.join(plan, docs["source"].eqNullSafe(plan["_source"]), "left").drop("_source")


def _block(place: Column) -> Column:
    return F.shiftrightunsigned(place, 54)


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    shards: int = 64,
    seed: int = 42,
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with the part that each document has in the mix.

    Sources, in code-point order with null last, weigh ``weights``, repeated as needed; together
    they take as many words as the documents hold, none more than ``max_repeats`` times its own.
    Adds ``size`` (words in the text, null: 0), ``source_size``, ``target`` (words the mix takes
    from the source), ``taken`` (words it takes from this document) and ``draws``, an array of
    (pass, shard, words) with one entry for each time the document is used. Columns of these
    names in ``docs`` are replaced. Rows that repeat a doc_id stand at the same place of the
    order. Reruns give the same result; an empty table gives an empty one.
    """
    plan = lambda texts: _plan_mixture(texts, weights, max_repeats, shards, seed)
    return with_other_columns(plan, docs, ("doc_id", "text", "source"))


def _plan_mixture(docs: DataFrame, weights: Sequence[float], max_repeats: int, shards: int, seed: int) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "_place": F.xxhash64(F.lit(seed), "doc_id"),
        }
    )
    totals = sorted(
        docs.groupBy("source").agg(F.sum("size").alias("size")).collect(),
        key=lambda r: (r["source"] is None, (r["source"] or "").encode()),
    )
    sizes = [r["size"] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    rests = [round(t - p * s) for t, p, s in zip(targets, passes, sizes)]
    plan = spark.createDataFrame(list(zip([r["source"] for r in totals], sizes, targets, passes, rests)), PLAN_SCHEMA)

    # Where the partial pass stops: first the block, from block sums, then the place in it.
    # Places are ordered as unsigned numbers, so that blocks follow one another.
    narrow = docs.select("source", "size", "_place").withColumn("_block", _block(F.col("_place")))
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        narrow.groupBy("source", "_block")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    )
    stop_block = _with_plan(blocks, plan, len(sizes)).where("before < rest AND rest <= before + words")
    stop_block = stop_block.select(F.col("source").alias("_stop_source"), F.col("_block").alias("_stop_block"), "before", "rest")
    stop_block = F.broadcast(stop_block) if len(sizes) <= BROADCAST_SOURCES else stop_block
    places = narrow.join(
        stop_block, F.col("source").eqNullSafe(F.col("_stop_source")) & (F.col("_block") == F.col("_stop_block"))
    )
    places = places.groupBy("source", "_place").agg(F.sum("size").alias("words"), F.first("before").alias("before"), F.first("rest").alias("rest"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("_place"))
    stops = (
        places.withColumn("left", F.col("rest") - F.col("before") - running + F.col("words"))
        .where("left > 0 AND left <= words")
        .select("source", F.col("_place").alias("stop"), "left")
        .collect()
    )
    stop_at = {r["source"]: (r["stop"], r["left"]) for r in stops}

    given = [
        p * BLOCKS + ((stop_at[r["source"]][0] % 2**64 >> 54) + 1 if r["source"] in stop_at else 0)
        for p, r in zip(passes, totals)
    ]
    shares = np.cumsum(split_blocks(given, shards, seed), axis=0).T.tolist() if given else []
    rows = [
        (r["source"], s, t, p, *stop_at.get(r["source"], (None, 0)), shares[i])
        for i, (r, s, t, p) in enumerate(zip(totals, sizes, targets, passes))
    ]
    schema = T.StructType(
        PLAN_SCHEMA.fields[:4]
        + [T.StructField("_stop", T.LongType()), T.StructField("_left", T.LongType()), T.StructField("_upto", T.ArrayType(T.LongType()))]
    )
    planned = _with_plan(docs, spark.createDataFrame(rows, schema), len(sizes))
    # Same order as above: by block, unsigned, then by signed place; within a block all places
    # have the same sign.
    mine, stop = (F.struct(_block(F.col(c)), F.col(c)) for c in ("_place", "_stop"))
    partial = (
        F.when(F.col("_stop").isNull(), 0).when(mine < stop, F.col("size")).when(mine == stop, F.least("_left", "size")).otherwise(0)
    )
    planned = planned.withColumn("_partial", partial.cast("long"))
    draw = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("passes")),
        lambda p: F.struct(
            p.alias("pass"),
            F.size(F.filter("_upto", lambda upto: upto <= p * BLOCKS + _block(F.col("_place")))).alias("shard"),
            F.when(p < F.col("passes"), F.col("size")).otherwise(F.col("_partial")).alias("words"),
        ),
    )
    return planned.withColumns(
        {
            "taken": F.col("passes") * F.col("size") + F.col("_partial"),
            "draws": F.filter(draw, lambda d: d["words"] > 0),
        }
    ).drop("_place", "passes", "_stop", "_left", "_upto", "_partial")


def draw_mixture(planned: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed corpus: one row per use of a document, with ``pass``, ``shard`` and ``words``.

    Each shard's rows stand together in random order. ``words`` is below ``size`` only for the
    one document of a source at which its target is reached; its text is cut after that many
    words. Extra columns are kept, and columns named like the new ones are replaced.
    """
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("words").cast("int")), "")
    drawn = planned.drop("pass", "shard", "words").select("*", F.inline("draws")).drop("draws")
    drawn = drawn.withColumn("text", F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("text")))
    order = F.xxhash64(F.lit(seed), "doc_id", "pass")
    return drawn.repartitionByRange("shard", order).sortWithinPartitions("shard", order)
