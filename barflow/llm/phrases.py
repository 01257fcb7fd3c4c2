"""Phrases that a corpus uses more often than their parts suggest.

Every place in a text where a phrase can start is a suffix pointer: the words that follow it, up
to the longest phrase or the end of the piece. Pointers are routed by their two leading words, so
that all occurrences of a phrase meet in one bucket, and each bucket is sorted by multikey
three-way quicksort: a pivot word parts the pointers into lesser, equal and greater ones, and only
the equal ones move on to their next word. The size of an equal part is the count of its phrase.
Parts that hold too few occurrences are abandoned at once, which leaves little to sort.

Tasks count what repeats within their own rows before anything is shuffled, so a phrase that very
many documents share is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.llm.buffers import LOWER, SpanHasher, chunks, word_spans
from barflow.llm.stage import materialize

#: Words that a task turns into pointers at once.
GROUP_WORDS = 1_000_000

#: Pointers that a bucket holds on average; the number of buckets grows with the corpus.
BUCKET_POINTERS = 500_000

#: Bytes that end a piece, across which no phrase goes, and those that part words.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = PIECE_END.copy()
BETWEEN[[0x20, 0x09]] = True

PAIR = np.uint64(0x9E3779B97F4A7C15)


def _words(batch: pa.RecordBatch, hasher: SpanHasher) -> Iterator[tuple]:
    """For each group of texts: their first row, bytes, and each word's name, start, end, row and
    whether the next word follows it in the same piece. Names differ between languages."""
    languages = batch.column("lang_hash").to_numpy().view(np.uint64)
    for first, end, data, bounds in chunks(batch.column("text")):
        data = LOWER[data]
        starts, ends, row = word_spans(~BETWEEN[data], bounds)
        names = hasher.load(data).spans(starts, ends) ^ languages[first:end][row]
        piece = np.cumsum(PIECE_END[data], dtype=np.int32)[starts] if len(starts) else starts
        follows = np.append((piece[1:] == piece[:-1]) & (row[1:] == row[:-1]), False)[: len(starts)]
        yield first, data, names, starts, ends, row, follows


def _word_counts(docs: DataFrame) -> DataFrame:
    """(name, lang, word, count) for every word of every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            found, words = [], []
            for first, data, names, starts, ends, row, _ in _words(batch, hasher):
                name, at, count = np.unique(names, return_index=True, return_counts=True)
                raw = data.tobytes()
                words += [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                found.append((name, row[at] + first, count))
            if words:
                names, rows, counts = map(np.concatenate, zip(*found))
                name, at, same = np.unique(names, return_index=True, return_inverse=True)
                columns = [
                    pa.array(name.view(np.int64)),
                    batch.column("lang").take(pa.array(rows[at])),
                    pa.array([words[i] for i in at.tolist()], pa.binary()).cast(pa.string()),
                    pa.array(np.bincount(same, counts).astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["name", "lang", "word", "count"])

    return docs.mapInArrow(run, "name long, lang string, word string, count long")


def _pointers(names: np.ndarray, follows: np.ndarray, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffix pointers of consecutive words as columns, by their leading words, and
    how often each occurs."""
    at = np.flatnonzero(follows)
    columns, open_ = [names[at] * PAIR + names[at + 1], names[at]], follows[at]
    for i in range(2, max_words):
        open_ = open_ & follows[np.minimum(at + i - 1, len(follows) - 1)]
        columns.append(np.where(open_, names[np.minimum(at + i, len(names) - 1)], np.uint64(0)))
    later = np.zeros(len(at), np.uint64)
    for column in columns[2:]:
        later = (later ^ column) * SpanHasher.MIX
    low = np.uint64(24)  # leading words decide the order, later ones bring equal pointers together
    columns = np.stack(columns)[:, np.argsort((columns[0] >> low << low) | (later >> np.uint64(40)))]
    new = np.flatnonzero(np.concatenate(([True], (columns[:, 1:] != columns[:, :-1]).any(axis=0))))
    return columns[:, new], np.diff(np.append(new, len(at))).astype(np.int32)


def _routed_pointers(docs: DataFrame, buckets: int, max_words: int) -> DataFrame:
    """(bucket, pointers, counts): the suffix pointers of each group of texts, by bucket.

    ``pointers`` holds one column after the other: a name of the two leading words, the first
    word, and the third and later words, 0 where the piece has ended. Equal pointers are one,
    with their number in ``counts``.
    """

    def dealt(words: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        names, follows = map(np.concatenate, zip(*words))
        if not follows.any():
            return
        columns, counts = _pointers(names, follows, max_words)
        bucket = ((columns[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        spans = list(zip(first.tolist(), [*first[1:].tolist(), len(bucket)]))
        packed = [[x[..., a:b].tobytes() for a, b in spans] for x in (columns, counts)]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[first]), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "pointers", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, words = SpanHasher(), []
        for batch in batches:
            for _, _, names, _, _, _, follows in _words(batch, hasher):
                words.append((names, follows))
                if sum(len(f) for _, f in words) > GROUP_WORDS:
                    yield from dealt(words)
                    words = []
        if words:
            yield from dealt(words)

    return docs.select("text", "lang_hash").mapInArrow(run, "bucket long, pointers binary, counts binary")


def frequent_prefixes(keys: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All prefixes of the columns of ``keys`` that occur at least ``least`` times.

    Gives their length, one column that starts with them, and their count. A 0 ends a column.
    Columns are first parted by a hash of their leading key, which shows most of them to be too
    rare. The others are sorted: all parts of a round are split at once, each by its own pivot.
    """
    bits = np.uint64(64 - max(1, 4 * keys.shape[1]).bit_length())
    leading = (keys[0] * SpanHasher.MIX >> bits).astype(np.int64)
    pointers = np.flatnonzero(np.bincount(leading, counts)[leading] >= least) if len(leading) else leading
    part, first, depth = np.zeros(len(pointers), np.int64), np.zeros(min(1, len(pointers)), np.int64), np.zeros(1, np.int64)
    while len(pointers):
        middle = (first + np.append(first[1:], len(pointers))) // 2
        key = keys[depth[part], pointers]
        pivot = key[middle][part]
        parts = []
        for side, inside in enumerate((key < pivot, key == pivot, key > pivot)):
            size = np.bincount(part[inside], counts[pointers[inside]], minlength=len(first)).astype(np.int64)
            frequent = size >= least
            if side == 1:
                yield depth[frequent] + 1, pointers[middle][frequent], size[frequent]
                frequent &= depth + 1 < len(keys)
                inside = inside & frequent[part]
                inside[inside] = keys[depth[part[inside]] + 1, pointers[inside]] != 0
            else:
                inside = inside & frequent[part]
            parts.append((pointers[inside], part[inside] + side * len(first)))
        pointers, old = map(np.concatenate, zip(*parts))
        first = np.flatnonzero(np.concatenate(([True], old[1:] != old[:-1]))) if len(old) else old
        depth = np.concatenate((depth, depth + 1, depth))[old[first]]
        part = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(old))))


def _counted_phrases(routed: DataFrame, max_words: int, least: int) -> DataFrame:
    """(words, a) for every phrase of two words or more that occurs at least ``least`` times."""

    def run(bucket: pa.Table) -> pa.Table:
        columns = [np.frombuffer(x, np.uint64).reshape(max_words, -1) for x in bucket.column("pointers").to_pylist()]
        columns = np.concatenate(columns, axis=1)
        counts = np.concatenate([np.frombuffer(x, np.int32) for x in bucket.column("counts").to_pylist()])
        keys = np.delete(columns, 1, axis=0)
        phrases, found = [], []
        for length, at, size in frequent_prefixes(keys, counts, least):
            first = columns[1, at]
            words = np.stack([first, columns[0, at] - first * PAIR, *columns[2:, at]]).view(np.int64).T.tolist()
            phrases += [w[: n + 1] for w, n in zip(words, length.tolist())]
            found.append(size)
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "a": np.concatenate(found) if found else np.zeros(0, np.int64)})

    return routed.groupBy("bucket").applyInArrow(run, "words array<long>, a long")


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, covered_percent: int = 50, k: int = 2000) -> DataFrame:
    """The ``k`` strongest phrases of two to ``max_words`` words of each language.

    ``docs`` has lang and text; a null lang counts as ``und``, a null text as empty. A-Z are
    lower-cased; pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs. A phrase that
    occurs ``a`` times, at least ``least``, is cut into a first part that occurs ``l`` times and a
    rest that occurs ``r`` times. Its score is a million times a * a / (l * r), rounded down, for
    the cut that gives the lowest. Phrases are left out if a longer one around them occurs at
    least ``covered_percent`` percent as often. ``n`` is the number of words of the language.

    Returns lang, rank, phrase, a, l, r, n and score, by falling score, then falling ``a``, then
    phrase. Repeated rows count as often as they occur; other columns are ignored; a language
    without such phrases, or an empty table, gives no rows.
    """
    if max_words < 2:
        raise ValueError("phrases have at least two words")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    words = materialize(
        _word_counts(docs).groupBy("name").agg(F.sum("count").alias("f"), F.first("lang").alias("lang"), F.first("word").alias("word")),
        "corpus-words",
    )
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    buckets = 1 + (words.agg(F.sum("f")).first()[0] or 0) // BUCKET_POINTERS
    phrases = materialize(_counted_phrases(_routed_pointers(docs, buckets, max_words), max_words, least), "corpus-phrases")
    frequent = words.where(F.col("f") >= least)

    counted = phrases.select("words", "a", F.lit(None).cast("string").alias("lang")).unionByName(
        frequent.select(F.array("name").alias("words"), F.col("f").alias("a"), "lang")
    )
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "words", "a", "cut", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("right")
    )
    left = counted.select(F.col("words").alias("left"), F.col("a").alias("l"), "lang")
    right = counted.select(F.col("words").alias("right"), F.col("a").alias("r"))
    exact = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) DIV ({exact['l']} * {exact['r']})")
    scored = (
        cuts.join(left, "left")
        .join(right, "right")
        .groupBy("words", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"), F.max("lang").alias("lang"))
        .select("words", "a", "lang", "cut.score", "cut.l", "cut.r")
    )
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )
    covers = phrases.where(size > 2).select(F.explode(inner).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    own = scored.join(covers, "words", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    strongest = [F.desc("score"), F.desc("a")]
    near_top = own.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*strongest))).where(F.col("rank") <= k)
    spelled = (
        near_top.select("words", F.posexplode("words").alias("place", "name"))
        .join(frequent.select("name", "word"), "name")
        .groupBy("words")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    )
    ranked = near_top.join(spelled, "words").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*strongest, "phrase"))
    )
    return ranked.where(F.col("rank") <= k).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
