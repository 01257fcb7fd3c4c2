"""Approximate nearest neighbours by inner product, from a permutation index.

A sample of the vectors serves as pivots. Each vector is represented by its nearest pivots in
order of nearness; near vectors see the pivots in a similar order. The index is cut into blocks
of rows, and each block posts its rows in one inverted file per pivot, with the pivot's place in
the row's order. A query adds up, over the files of its own nearest pivots, how far the places
lie apart (Spearman's footrule; a pivot missing from a list counts as standing at its end), takes
the rows with the smallest distance and reranks them by their exact inner product.

How well that distance tells near rows from others depends on the vectors: lengths that differ
much, or a direction that all share, blur it. So each block first searches exactly for a few of
its queries and sees how far down the order their neighbours stand; so many rows are reranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.llm.stage import materialize

#: Pivots, and how many of them a vector's list holds.
PIVOTS, LISTED = 256, 64

#: Rows of an index block, and queries that a task searches in it.
BLOCK_ROWS, QUERY_ROWS = 8192, 4096

#: Least share of a block that is reranked.
RERANKED = 0.1

#: Queries for which a block is searched exactly, and the share of their neighbours that have to be
#: among the reranked rows.
TRIED, FOUND = 128, 0.99


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long, so the largest inner product with a
    query, whose added component is 0, is also the smallest distance."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.concatenate((vectors, rest[:, None]), axis=1)


def _pivot_order(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :listed]


def _best(ids: np.ndarray, data: np.ndarray, query_id: int, query: np.ndarray, k: int, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` rows with the largest inner product, without the query's own.

    A fast product, whose last digits depend on a row's place, leaves out those far from the best.
    """
    rough = data @ query
    if len(ids) > k + 1:
        slack = 1e-9 * longest * np.sqrt((query**2).sum())
        near = np.flatnonzero(~(rough < np.partition(rough, -k - 1)[-k - 1] - slack))
    else:
        near = np.arange(len(ids))
    near = near[ids[near] != query_id]
    score = (data[near] * query).sum(axis=1)
    best = np.lexsort((ids[near], -score))[:k]
    return near[best], score[best]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the vectors that can take part in a search.

    Left out: null and zero vectors, those with a null or non-finite component, null ids, and
    vectors whose length is not the most frequent one (the greater on a tie).
    """
    doubles = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = doubles.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))
    sizes = kept.groupBy(F.size("embedding").alias("dims")).count().agg(F.max(F.struct("count", "dims"))["dims"])
    return kept.where(F.size("embedding") == sizes.scalar())


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, reranked: float = RERANKED) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest found, nearest first.

    ``vectors`` and ``queries`` hold (vec_id, embedding); a query is never its own neighbour.
    ``score`` is the inner product in double precision, and equal scores go to the smaller
    vec_id. At least the share ``reranked`` of all rows is compared exactly. Queries with fewer candidates get all of them. Repeated rows are searched once.
    Extra columns are ignored; no usable vector or query gives an empty result.
    """
    spark = vectors.sparkSession
    index = materialize(usable_vectors(vectors).dropDuplicates(["vec_id"]), "vectors")
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    asked = materialize(asked, "queries")
    longest = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = index.agg(F.count("*"), F.max(longest)).first()
    sample = index.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(PIVOTS).collect()
    result = "query_id long, rank int, vec_id long, score double"
    if not rows:
        return spark.createDataFrame([], result)
    pivots = _lifted(np.array([r["embedding"] for r in sample]), longest)

    blocks, parts = -(-rows // BLOCK_ROWS), max(1, -(-asked.count() // QUERY_ROWS))
    # Both sides need keys of one type: an int and an equal long are dealt to different tasks.
    own_block, own_part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, parts))
    left = index.withColumns({"block": own_block, "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    right = asked.withColumns({"part": own_part, "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if block.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("vec_id")
        ids, data = block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy())
        asked = np.stack(wanted["embedding"].to_numpy())
        listed = min(LISTED, len(pivots))
        order = _pivot_order(_lifted(data, longest), pivots, listed)
        flat = np.argsort(order, axis=None, kind="stable")
        cuts = np.searchsorted(order.ravel()[flat], np.arange(len(pivots) + 1))
        files = [(flat[a:b] // listed, (flat[a:b] % listed).astype(np.int32)) for a, b in zip(cuts[:-1], cuts[1:])]
        own = _pivot_order(np.pad(asked, ((0, 0), (0, 1))), pivots, listed)
        asked_ids = wanted["vec_id"].to_numpy()

        def apart(query: int) -> np.ndarray:
            # Footrule, less what it would be if no pivot were shared; equal ones by vec_id.
            total = np.zeros(len(ids), np.int64)
            for place, pivot in enumerate(own[query].tolist()):
                rows, places = files[pivot]
                total[rows] += np.abs(places - place) - (listed - places) - (listed - place)
            return total * len(ids) + np.arange(len(ids))

        depths = [np.zeros(1, np.int64)]
        for query in np.random.default_rng(0).permutation(len(asked))[:TRIED]:
            order = apart(query)
            nearest, _ = _best(ids, data, asked_ids[query], asked[query], k, longest)
            depths.append(np.searchsorted(np.sort(order), order[nearest]) + 1)
        deep = int(np.quantile(np.concatenate(depths), FOUND, method="higher"))
        take, found = min(len(ids), max(10 * k, int(reranked * len(ids)), deep)), []
        for query, query_id in enumerate(asked_ids):
            near = np.sort(np.argpartition(apart(query), take - 1)[:take]) if take < len(ids) else np.arange(len(ids))
            best, score = _best(ids[near], data[near], query_id, asked[query], k, longest)
            found.append((np.full(len(best), query_id), ids[near][best], score))
        query_id, vec_id, score = map(np.concatenate, zip(*found))
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    found = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
