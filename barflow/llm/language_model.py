"""A hidden Markov language model, trained on and applied to whole corpora.

Every text is a sequence of tokens that ends with an end token. Hidden states stand for kinds of
text, such as a language, and each emits tokens with probabilities of its own. The most frequent
words are emitted as such. All others are emitted as one of a fixed number of classes, by the
last bytes of the word, and then chosen within the class by their corpus count, with a share
left for words that never occurred. So every possible text has an exact probability.

Baum-Welch training goes over all training texts: tasks add up expected counts for their rows,
Spark sums them, and the driver, which holds one row per frequent word or class, divides. A small
sample only gives the starting point. Word counts cover the corpus and stay distributed: frequent
ones are broadcast, up to a fixed number, the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.buffers import LOWER, WHITE, SpanHasher, chunks, word_spans
from barflow.llm.stage import hash_sample, materialize

#: Hidden states, words emitted as such, classes of other words, and words whose counts are
#: broadcast.
STATES, FREQUENT, CLASSES, BROADCAST_COUNTS = 8, 20_000, 256, 200_000

#: Texts of the sample that gives the starting point, passes over it, and over the corpus.
SAMPLE_TEXTS, SAMPLE_PASSES, CORPUS_PASSES = 1500, 15, 2

#: Bytes of text that a task holds as tokens at once, and tokens that it runs the model over at once.
PIECE_BYTES, SLICE_TOKENS = 8 << 20, 500_000


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows, in batches of about ``PIECE_BYTES`` of text, however much text came in one batch.

    Tokens take many times the memory of their text. A longer text is a piece of its own.
    """
    for batch in batches:
        for first, end, *_ in chunks(batch.column("text"), PIECE_BYTES):
            yield batch.slice(first, end - first)


def _words(column: pa.Array, hasher: SpanHasher) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: hash and class of each word, and its row in the column."""
    for first, _, data, bounds in chunks(column):
        data = LOWER[data]
        starts, ends, row = word_spans(~WHITE[data], bounds)
        tail = data[ends - 1].astype(np.int64) * 31 + np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0)
        yield hasher.load(data).spans(starts, ends).view(np.int64), tail * 40503 % 65521 % CLASSES, row + first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, kind, n) of the words of each piece."""
    hasher = SpanHasher()
    for piece in _pieces(batches):
        word, kind = map(np.concatenate, zip(*(p[:2] for p in _words(piece.column("text"), hasher))))
        word, first, n = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(kind[first].astype(np.int32)), pa.array(n)], ["word", "kind", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, kind, n): how often each word occurs; ``word`` is its hash, ``kind`` its class."""
    return texts.select("text").mapInArrow(_count_words, "word long, kind int, n long").groupBy("word", "kind").agg(F.sum("n").alias("n"))


class Sequences:
    """Texts as rows of symbols, longest first, so that all still running ones stand together."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        self.symbols, self.starts = symbols, (np.cumsum(lengths) - lengths)[self.order]
        self.active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]  # texts that have a t-th token

    def steps(self) -> Iterator[tuple[int, np.ndarray]]:
        for t, n in enumerate(self.active.tolist()):
            yield n, self.starts[:n] + t


def forward(seqs: Sequences, start: np.ndarray, move: np.ndarray, emit: np.ndarray, keep: bool = False):
    """Log10 likelihood of each text by the scaled forward recursion; with ``keep`` also the
    state probabilities and scales of every token."""
    total = np.zeros(len(seqs.starts))
    states, scales = (np.zeros((len(seqs.symbols), len(start))), np.ones(len(seqs.symbols))) if keep else (None, None)
    now = np.broadcast_to(start, (len(total), len(start)))
    for t, (n, at) in enumerate(seqs.steps()):
        now = (now[:n] @ move if t else now[:n]) * emit[seqs.symbols[at]]
        scale = now.sum(axis=1)
        now = now / scale[:, None]
        total[:n] += np.log10(scale)
        if keep:
            states[at], scales[at] = now, scale
    result = np.empty_like(total)
    result[seqs.order] = total
    return result, states, scales


def expected_counts(seqs: Sequences, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, ...]:
    """Baum-Welch counts: of first states, of moves between states, of symbols by state."""
    _, states, scales = forward(seqs, start, move, emit, keep=True)
    moves, later, later_at = np.zeros_like(move), None, None
    for n, at in reversed(list(seqs.steps())):
        back = np.ones((n, len(start)))
        if later is not None:
            ahead = later * emit[seqs.symbols[later_at]] / scales[later_at][:, None]
            m = len(later_at)
            moves += move * (states[at[:m]].T @ ahead)
            back[:m] = ahead @ move.T
        later, later_at = back, at
        states[at] *= back
    firsts = states[seqs.starts].sum(axis=0)
    symbols = np.stack([np.bincount(seqs.symbols, column, len(emit)) for column in states.T], axis=1)
    return firsts, moves, symbols


def _divided(firsts: np.ndarray, moves: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """Probabilities from counts. Each state's symbols are smoothed by the whole corpus's."""
    overall = (symbols.sum(axis=1) + 0.5) / (symbols.sum() + 0.5 * len(symbols))
    emit = (symbols + 50 * overall[:, None]) / (symbols.sum(axis=0) + 50)
    moves = moves + 0.1
    return (firsts + 0.1) / (firsts + 0.1).sum(), moves / moves.sum(axis=1, keepdims=True), emit


def _encode(column: pa.Array, frequent: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """Symbols of all texts, their lengths, and hash, class and row of each word.

    Symbol 0 is the end, then come the frequent words in the (sorted) order given, then classes.
    """
    parts = list(_words(column, hasher))
    word, kind, row = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
    number = np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)
    common = frequent[number] == word if len(frequent) else np.zeros(len(word), bool)
    symbols = np.zeros(len(word) + len(column), np.int32)
    symbols[np.arange(len(word)) + row] = np.where(common, number + 1, len(frequent) + 1 + kind)
    return symbols, np.bincount(row, minlength=len(column)) + 1, word, kind, row


def _slices(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, Sequences]]:
    """Groups of similarly long texts, of about ``SLICE_TOKENS`` in all: their rows and sequences."""
    order, starts = np.argsort(-lengths, kind="stable"), np.cumsum(lengths) - lengths
    group = (np.cumsum(lengths[order]) - 1) // SLICE_TOKENS
    for rows in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
        n = lengths[rows]
        at = np.repeat(starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
        yield rows, Sequences(symbols[at], n)


def _starting_point(texts: list[str], frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """A model trained on a few texts, from states that first get random texts each."""
    symbols, lengths, *_ = _encode(pa.array(texts, pa.string()), frequent, SpanHasher())
    state, size = np.random.default_rng(5).integers(0, STATES, len(lengths)), len(frequent) + 1 + CLASSES
    counts = np.stack([np.bincount(symbols[np.repeat(state == k, lengths)], minlength=size) for k in range(STATES)], axis=1)
    model = _divided(np.ones(STATES), np.eye(STATES) * 1000 + 1, counts)
    for _ in range(SAMPLE_PASSES):
        totals = [expected_counts(seqs, *model) for _, seqs in _slices(symbols, lengths)]
        model = _divided(*(sum(x) for x in zip(*totals))) if totals else model
    return model


def _sum_expected(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, model: tuple[np.ndarray, ...]) -> np.ndarray:
    """Baum-Welch counts of all rows, by state: one row of first states, then moves, then symbols."""
    hasher, totals = SpanHasher(), np.zeros((1 + STATES + len(frequent) + 1 + CLASSES, STATES))
    for batch in batches:
        encoded = [_encode(piece.column("text"), frequent, hasher)[:2] for piece in _pieces([batch])]
        for _, seqs in _slices(*map(np.concatenate, zip(*encoded))) if encoded else []:
            firsts, moves, emitted = expected_counts(seqs, *model)
            totals += np.concatenate((firsts[None], moves, emitted))
    return totals


def train(texts: DataFrame, n_texts: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, move and emission probabilities, by Baum-Welch over all of ``texts``."""
    sample = hash_sample(texts.where(F.octet_length("text") < 20_000), "doc_id", SAMPLE_TEXTS, n_texts).select("text")
    model = _starting_point([r["text"] for r in sample.collect()], frequent)
    size = len(frequent) + 1 + CLASSES
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(CORPUS_PASSES):

        def run(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            totals = _sum_expected(batches, frequent, model)
            rows = np.flatnonzero(totals.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(c) for c in totals[rows].T)], ["item", *columns])

        schema = "item long, " + ", ".join(f"{c} double" for c in columns)
        counts = texts.select("text").mapInArrow(run, schema).groupBy("item").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        totals = np.zeros((1 + STATES + size, STATES))
        totals[counts["item"].to_numpy()] = counts[columns].to_numpy()
        model = _divided(totals[0], totals[1 : 1 + STATES], totals[1 + STATES :])
    return model


def _most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The words above the lowest count that at most ``most`` words reach, most frequent first."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    reached = np.cumsum([r["count"] for r in levels])
    lowest = [r["level"] for r, n in zip(levels, reached) if n <= most]
    top = counts.where(level >= (lowest[-1] if lowest else 2**31)).toPandas().astype({"word": "int64", "n": "int64"})
    return top.sort_values(["n", "word"], ascending=[False, True])


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, and learn, if given).

    Rows whose ``learn`` is true, all by default, are the training corpus. Returns ``doc_id``,
    ``learn``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score``, the log10 probability under smoothed single-token counts,
    and ``score``, that under the hidden Markov model. Words are split at ASCII white space after
    lower-casing A-Z; a null text is empty, so it holds just the end. An empty training corpus
    gives every token the same smoothed chance. Repeated rows stay repeated.
    """
    learn = F.coalesce(F.col("learn"), F.lit(False)) if "learn" in docs.columns else F.lit(True)
    docs = docs.select("doc_id", learn.alias("learn"), F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.where("learn")
    counts = materialize(word_counts(texts), "word-counts")
    ends = texts.count()
    top = _most_frequent(counts, BROADCAST_COUNTS)
    frequent = np.sort(top["word"].to_numpy()[:FREQUENT])
    top = top.sort_values("word")
    top_words, top_n = top["word"].to_numpy(), top["n"].to_numpy()
    kinds: pd.DataFrame = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().set_index("kind")
    kinds = kinds.reindex(range(CLASSES), fill_value=0)
    n_total, n_distinct = int(kinds["n"].sum()) + ends, int(kinds["words"].sum()) + (ends > 0)
    # What the frequent words take from their class: only the others are chosen within it.
    common = top[top["word"].isin(frequent)].groupby("kind")["n"].agg(["sum", "size"]).reindex(range(CLASSES), fill_value=0)
    within = np.log10((kinds["n"] - common["sum"] + 0.5 * (kinds["words"] - common["size"] + 1)).to_numpy(float))
    model = train(texts, ends, frequent)
    base_total = float(np.log10(n_total + 0.5 * (n_distinct + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in _pieces(batches):
            size = batch.num_rows
            symbols, lengths, word, kind, row = _encode(batch.column("text"), frequent, hasher)
            score = np.zeros(size)
            for rows, seqs in _slices(symbols, lengths):
                score[rows] = forward(seqs, *model)[0]
            classed = symbols[np.arange(len(word)) + row] > len(frequent)
            number = np.minimum(np.searchsorted(top_words, word), len(top_words) - 1)
            counted = top_words[number] == word if len(top_words) else np.zeros(len(word), bool)
            chance = np.where(counted, np.log10(top_n[number] + 0.5) if len(top_n) else 0.0, 0.0)
            base = np.bincount(row, chance, size) + np.log10(ends + 0.5) - lengths * base_total
            score += np.bincount(row[classed], (chance - within[kind])[classed], size)
            known = np.bincount(row[counted], minlength=size) + (ends > 0)
            rest, n = np.unique(np.stack([row[~counted], word[~counted]]), axis=1, return_counts=True) if len(word) else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
            offsets = np.searchsorted(rest[0], np.arange(size + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(rest[1]), pa.array(n)], ["word", "times"]))
            batch = batch.drop_columns(["text"])
            for name, values in (("n_tokens", lengths), ("n_known", known), ("base_score", base), ("score", score), ("rare", rare)):
                batch = batch.append_column(name, values if isinstance(values, pa.Array) else pa.array(values))
            yield batch

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, learn boolean, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:long,times:long>>"
    scored = docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "scored")
    rare = scored.select("row", F.inline("rare")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("chance"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
    )
    chance = F.coalesce("chance", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "learn",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_total).cast("long").alias("train_tokens"),
        (F.col("base_score") + chance).alias("base_score"),
        (F.col("score") + chance).alias("score"),
    )
