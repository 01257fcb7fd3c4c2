"""Find and remove passages of benchmark items in training documents.

Every window of ten consecutive item words is a test phrase. Each batch of documents, a training
shard, gets an FM-index of its own, in which all phrases are searched backwards at once; their
occurrences are located from sampled suffix positions and merged into spans to remove. Words
that no item uses cannot be part of an occurrence, so the index leaves them out, along with runs
of item words shorter than the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.buffers import LOWER, SpanHasher, chunks, word_spans
from barflow.llm.fm_index import FMIndex
from barflow.llm.stage import materialize, with_other_columns

#: Item words searched for in one pass over the documents; more items take further passes.
PASS_WORDS = 2_000_000

#: Bytes of words: digits, a-z and all of UTF-8's multi-byte characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: The same as a regular expression that needs no lower-casing.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Columns that describe what was found in a document.
FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("leaks", T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("start", "end")]))),
]
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
FOUND_TYPES = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(SPAN))


class Phrases:
    """The windows of a set of items as rows of word numbers, one table per length."""

    def __init__(self, ids: Sequence[str], texts: Sequence[str], window: int) -> None:
        words, bounds = [], [0]
        for _, _, data, ends in chunks(pa.array(texts, pa.string())):
            data = LOWER[data]
            starts, stops, row = word_spans(WORD_BYTES[data], ends)
            words.append(SpanHasher().load(data).spans(starts, stops))
            bounds.extend(bounds[-1] + np.cumsum(np.bincount(row, minlength=len(ends) - 1)))
        words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, a, b in zip(ids, bounds[:-1], bounds[1:]):
            item_words = (numbers[a:b] + 1).tolist()
            for i in range(max(1, len(item_words) - window + 1) if item_words else 0):
                owners.setdefault(tuple(item_words[i : i + window]), set()).add(item)
        lengths = sorted({len(phrase) for phrase in owners})
        self.shortest = lengths[0] if lengths else 0
        self.tables = []
        for n in lengths:
            phrases = [phrase for phrase in owners if len(phrase) == n]
            self.tables.append((np.array(phrases, np.int64), [owners[phrase] for phrase in phrases]))


def _search(column: pa.Array, phrases: Phrases, hasher: SpanHasher) -> dict[str, list]:
    """What ``FOUND`` describes, for each text of a shard."""
    n_words = np.zeros(len(column), np.int64)
    kept = []  # word number, row, place in the row, start and end byte in the row
    for first, end, data, bounds in chunks(column):
        data = LOWER[data]
        starts, ends, row = word_spans(WORD_BYTES[data], bounds)
        counts = np.bincount(row, minlength=end - first)
        n_words[first:end] = counts
        words = hasher.load(data).spans(starts, ends)
        number = np.searchsorted(phrases.vocabulary, words)
        known = np.take(phrases.vocabulary, number, mode="clip") == words if len(phrases.vocabulary) else np.zeros(len(words), bool)
        runs_from, runs_to, _ = word_spans(known, np.concatenate(([0], np.cumsum(counts))))
        long = runs_to - runs_from >= phrases.shortest
        inside = np.zeros(len(words) + 1, np.int64)
        inside[runs_from[long]] += 1
        inside[runs_to[long]] -= 1
        use = np.flatnonzero(np.cumsum(inside[:-1]))
        place = use - (np.cumsum(counts) - counts)[row[use]]
        shift = bounds[row[use]]
        kept.append(np.stack([number[use] + 1, row[use] + first, place, starts[use] - shift, ends[use] - shift]))
    number, row, place, start, end = np.concatenate(kept, axis=1) if kept else np.zeros((5, 0), np.int64)

    # A symbol of its own parts words that do not follow each other in a document.
    gap = len(phrases.vocabulary) + 1
    breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(place) != 1)) + 1
    text = np.insert(number, breaks, gap)
    at = np.insert(np.arange(len(number)), breaks, -1)
    covered, item_ids = np.zeros(len(number) + 1, np.int64), [set() for _ in range(len(column))]
    if len(text):
        index = FMIndex(text)
        for table, owners in phrases.tables:
            phrase, position = index.find(table)
            word = at[position]
            np.add.at(covered, word, 1)
            np.add.at(covered, word + table.shape[1], -1)
            for doc, which in set(zip(row[word].tolist(), phrase.tolist())):
                item_ids[doc].update(owners[which])
    hit = np.flatnonzero(np.cumsum(covered[:-1]))
    leaks = [[] for _ in range(len(column))]
    cuts = np.flatnonzero((np.diff(row[hit]) != 0) | (np.diff(place[hit]) != 1)) + 1
    for span in np.split(hit, cuts) if len(hit) else []:
        leaks[row[span[0]]].append({"start": int(start[span[0]]), "end": int(end[span[-1]])})
    n_hit = np.bincount(row[hit], minlength=len(column))
    return {"n_words": n_words, "n_hit": n_hit, "item_ids": [sorted(x - {None}) for x in item_ids], "leaks": leaks}


def _merged(spans: Column) -> Column:
    """Spans in order, with overlapping ones joined."""
    join = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
        ),
    ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), join)


def _in_groups(items: DataFrame) -> tuple[DataFrame, int]:
    """(item_id, text, group) of the different items, and the number of groups, which have about
    ``PASS_WORDS`` words each."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    items = materialize(items.withColumn("words", F.regexp_count("text", F.lit(WORD))), "benchmark")
    groups = max(1, -(-(items.agg(F.sum("words")).first()[0] or 0) // PASS_WORDS))
    return items.withColumn("group", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))), groups


def _group(items: DataFrame, number: int) -> tuple[list[str], list[str]]:
    rows = items.where(F.col("group") == number).select("item_id", "text").collect()
    return [r["item_id"] for r in rows], [r["text"] for r in rows]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the benchmark passages that their texts hold.

    ``items`` has item_id and text. Words are runs of digits, letters a-z (after lower-casing
    A-Z) and non-ASCII characters. Items of fewer than ``window`` words are searched as a whole;
    items and documents without words, or null, match nothing. Adds ``n_words``, ``n_hit``
    (words inside an occurrence), ``item_ids`` (items that occur, sorted as strings; a null id
    is left out) and ``leaks``, the merged (start, end) byte spans. ``keep`` names the columns
    of ``docs`` to return, all by default; ones named like the new columns are replaced.
    """
    if keep is None:
        return with_other_columns(lambda texts: find_leaks(texts, items, window, texts.columns), docs, ("doc_id", "text"))
    added = ("n_words", "n_hit", "item_ids", "leaks")
    keep = [c for c in keep if c not in added]
    items, groups = _in_groups(items)

    def search_for(ids: list[str], texts: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases, hasher = Phrases(ids, texts, window), SpanHasher()
            for batch in batches:
                found = _search(batch.column("_text"), phrases, hasher)
                for name, kind in zip(added, FOUND_TYPES):
                    batch = batch.append_column(name, pa.array(found[name], kind))
                yield batch

        return run

    source = docs.select(*keep, F.col("text").alias("_text"))
    found = source.mapInArrow(search_for(*_group(items, 0)), T.StructType(source.schema.fields + FOUND))
    for number in range(1, groups):
        # Written results no longer need the items of their pass, so only one group is held at a time.
        found = materialize(found, "leaks")
        earlier = found.select(*keep, "_text", *(F.col(c).alias(f"_{c}") for c in added))
        leaks = _merged(F.concat("_leaks", "leaks"))
        found = (
            earlier.mapInArrow(search_for(*_group(items, number)), T.StructType(earlier.schema.fields + FOUND))
            .withColumns({"leaks": leaks, "item_ids": F.array_sort(F.array_union("_item_ids", "item_ids"))})
            .withColumn("n_hit", _words_within(F.col("_text"), F.col("leaks")))
            .select(*keep, "_text", *added)
        )
    return found.drop("_text")


def _piece(text: Column, start: Column, end: Column) -> Column:
    return F.decode(F.substr(text.cast("binary"), start + 1, end - start), "UTF-8")


def _words_within(text: Column, spans: Column) -> Column:
    count = lambda s: F.regexp_count(_piece(text, s["start"], s["end"]), F.lit(WORD)).cast("long")
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + count(s))


def without_leaks(text: Column, leaks: Column) -> Column:
    """``text`` without the given byte spans; null stays null."""
    start = lambda i: F.when(i == 0, 0).otherwise(F.get(leaks, i - 1)["end"])
    end = lambda i: F.coalesce(F.get(leaks, i)["start"], F.octet_length(text))
    rest = F.transform(F.sequence(F.lit(0), F.size(leaks)), lambda i: _piece(text, start(i), end(i)))
    return F.when(F.size(leaks) == 0, text).otherwise(F.array_join(rest, ""))


def leak_digests(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 (of the ids, sorted as strings and
    joined by commas) and contaminated."""
    return find_leaks(docs, items, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
