"""Ranked lexical search: the best documents for each of many queries, with exact scores.

Documents are searched where they are: each batch of them is a shard with posting lists of its
own, sorted by falling impact, which is what a term adds to a document's score. A query reads its
lists from the top, side by side, and never looks a document up. What it has read of a document
is a lower limit of its score; what the lists can still add is an upper one. It reads on until
every document that can be among the best has one score left (the NRA algorithm). Only the best
of each shard are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.llm.buffers import LOWER, SpanHasher, chunks, word_spans
from barflow.llm.decontamination import WORD_BYTES
from barflow.llm.stage import materialize

#: Query text searched for in one pass over the documents; more queries take further passes.
PASS_BYTES = 1_000_000

#: Postings read from each list in the first step; each further step doubles what is read.
FIRST_READ = 128


def _terms(column: pa.Array, hasher: SpanHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each group of texts: its first row, the names of all terms, and each text's number of
    terms."""
    for first, end, data, bounds in chunks(column):
        data = LOWER[data]
        starts, ends, row = word_spans(WORD_BYTES[data], bounds)
        yield first, hasher.load(data).spans(starts, ends), np.bincount(row, minlength=end - first)


class Queries:
    """The distinct terms of a set of queries, numbered; ``owned`` lists those of each query."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        names: dict[int | None, list[np.ndarray]] = {i: [] for i in ids}
        for first, terms, counts in _terms(pa.array(texts, pa.string()), SpanHasher()):
            for i, part in enumerate(np.split(terms, np.cumsum(counts)[:-1])):
                names[ids[first + i]].append(part)
        self.ids = list(names)
        owned = [np.unique(np.concatenate(parts)) for parts in names.values()]
        self.terms = np.unique(np.concatenate(owned)) if owned else np.zeros(0, np.uint64)
        self.owned = [np.searchsorted(self.terms, terms) for terms in owned]

    def postings(self, column: pa.Array, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and occurrences of each query term in each text, and the texts'
        numbers of terms."""
        found, lengths = [], []
        for first, terms, counts in _terms(column, hasher):
            lengths.append(counts)
            if not len(self.terms):
                continue
            number = np.searchsorted(self.terms, terms)
            known = np.take(self.terms, number, mode="clip") == terms
            row = np.repeat(np.arange(first, first + len(counts)), counts)[known]
            found.append(np.unique(row * len(self.terms) + number[known], return_counts=True))
        place, times = map(np.concatenate, zip(*found)) if found else np.zeros((2, 0), np.int64)
        row, term = np.divmod(place, max(1, len(self.terms)))
        return row, term, times, np.concatenate(lengths) if lengths else np.zeros(0, np.int64)


def _statistics(docs: DataFrame, queries: Queries) -> dict[int, int]:
    """Documents that hold each term, by its number; -1: documents with terms, -2: all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = SpanHasher(), np.zeros(len(queries.terms) + 2, np.int64)
        for batch in batches:
            _, term, _, lengths = queries.postings(batch.column("text"), hasher)
            held[:-2] += np.bincount(term, minlength=len(queries.terms))
            held[-2:] += lengths.sum(), np.count_nonzero(lengths)
        term = np.flatnonzero(held)
        term[term >= len(queries.terms)] -= len(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "held"])

    counted = docs.select("text").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held"))
    return {term: held for term, held in counted.collect()}  # at most the terms of one pass


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest sums over ``lists`` (rows, falling impacts), and the sums.

    Equal sums are ordered by ``ids``, and only sums above 0 count. Sums are exact below 2**53.
    """
    lower, unread, read, step = np.zeros(len(ids)), np.ones((len(lists), len(ids))), 0, FIRST_READ
    while True:
        to, frontier = read + step, np.zeros(len(lists))
        for i, (rows, impacts) in enumerate(lists):
            lower[rows[read:to]] += impacts[read:to]
            unread[i, rows[read:to]] = 0
            if to < len(rows):
                frontier[i] = impacts[to]
        upper = lower + frontier @ unread
        limit = np.partition(lower, -k)[-k] if len(lower) > k else 0
        open_ = (upper >= limit) & (upper > 0)
        if (upper[open_] == lower[open_]).all():
            rows = np.flatnonzero(open_)
            rows = rows[np.lexsort((ids[rows], -lower[rows]))][:k]
            return rows, lower[rows].astype(np.int64)
        read, step = to, to


def _shard_rankings(docs: DataFrame, queries: Queries, held: dict[int, int], k: int) -> DataFrame:
    documents, terms = held.get(-1, 0), held.get(-2, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(queries.terms))], np.int64
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            row, term, times, lengths = queries.postings(batch.column("text"), hasher)
            size = 10 + 90 * lengths * documents // max(1, terms)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size[row]))
            order = np.lexsort((-impact, term))
            row, impact = row[order], impact[order].astype(np.float64)
            ends = np.searchsorted(term[order], np.arange(len(queries.terms) + 1))
            ids = batch.column("doc_id").to_numpy()
            found = []
            for number, owned in enumerate(queries.owned):
                lists = [(row[a:b], impact[a:b]) for a, b in zip(ends[owned].tolist(), ends[owned + 1].tolist()) if b > a]
                if lists:
                    rows, scores = best_of_lists(lists, ids, k)
                    found.append((np.full(len(rows), number), ids[rows], scores))
            if found:
                number, doc, score = map(np.concatenate, zip(*found))
                item = pa.array(queries.ids, pa.int64()).take(pa.array(number))
                yield pa.RecordBatch.from_arrays([item, pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each item.

    ``items`` has item_id and text. Terms are runs of digits, letters and non-ASCII characters,
    with A-Z lower-cased. A term counts more the fewer documents hold it and the more often it
    occurs in a document, short documents first; all but the logarithm is whole-number arithmetic,
    so equal scores are equal. They are ordered by doc_id. Only documents with a score above 0
    are ranked, so an item without terms, or null, has no rows. Rows of ``items`` with the same id
    make up one item. Documents without text match nothing, those with a null id are left out,
    repeated rows are ranked each, and other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()  # about PASS_BYTES
        queries = Queries([r["item_id"] for r in part], [r["text"] for r in part])
        ranked = _shard_rankings(docs.where("doc_id IS NOT NULL"), queries, _statistics(docs, queries), k)
        found.append(materialize(ranked, "shard-rankings"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
