"""Toxicity scores learned by weak supervision.

1. A lexicon is mined from labelled documents: words and word beginnings that mark toxic ones.
2. Its entries are dealt to a few voters per kind. A voter votes toxic when a text holds one of
   its entries.
3. A generative label model explains how often each combination of votes occurs over all
   documents by a hidden label: expectation-maximisation finds each voter's hit and false-alarm
   rates. Voters that agree more than the hidden label explains are correlated, and their votes
   weigh less.
4. A linear classifier over the single entries is trained on the model's posterior labels and
   scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.stage import hash_sample, materialize

#: Labelled documents that the lexicon is mined from, and documents that the linear classifier
#: is trained on, about. Both samples are chosen by a hash of the id.
LABELLED_ROWS, TRAINING_ROWS = 20_000, 50_000

#: Lengths of word beginnings; 0 stands for whole words. Voters per kind.
KINDS, VOTERS = (0, 4, 5), 4

#: An entry is in at least so many toxic labelled documents and is so many times likelier in
#: toxic than in other ones.
LEAST_DOCS, LEAST_LIFT = 3, 10.0

#: Share of the entries that may mark toxic documents by chance alone.
CHANCE_SHARE = 0.05

#: From this score on a document counts as toxic.
TOXIC_FROM = 0.3

WORDS = re.compile(r"[^\W\d_]+")


def _terms(text: str) -> set[str]:
    """Distinct words and word beginnings, each led by its kind."""
    words = set(WORDS.findall(text.lower()))
    return {f"{kind}{w[:kind] if kind else w}" for kind in KINDS for w in words if len(w) >= kind}


def _likeness(text: str) -> int:
    """A value that near copies mostly share: the smallest hash of five words in a row."""
    words = text.encode().split()
    return min(crc32(b" ".join(words[i : i + 5])) for i in range(max(1, len(words) - 4)))


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) for a bounded sample of labelled rows, one of each group of near copies."""
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample = hash_sample(usable, "doc_id", LABELLED_ROWS, usable.count())
    sample = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("likeness", pa.array([_likeness(t or "") for t in batch.column("text").to_pylist()], pa.int64()))

    marked = sample.select("text", F.col("toxic").cast("int")).mapInArrow(mark, "text string, toxic int, likeness long")
    return materialize(marked.dropDuplicates(["likeness", "toxic"]), "labelled")


def _term_counts(texts: DataFrame, only: set[str] | None = None) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total.update(_terms(text or "") if only is None else _terms(text or "") & only)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["term", "docs"])

    return texts.select("text").mapInArrow(count, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def chance(toxic: int, docs: int, n_toxic: int, n_docs: int) -> float:
    """Probability that ``toxic`` or more of a term's ``docs`` documents are toxic by chance, when
    ``n_toxic`` of all ``n_docs`` are."""
    ways = lambda n, k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    return sum(exp(ways(n_toxic, k) + ways(n_docs - n_toxic, docs - k) - ways(n_docs, docs)) for k in range(toxic, min(docs, n_toxic) + 1))


def mine_lexicon(docs: DataFrame, labels: DataFrame) -> tuple[list[str], float]:
    """Entries that mark toxic documents, the clearest first, and the share of toxic labels.

    Whether a term is an entry depends on its own documents, not on their share of all toxic ones,
    so that the words of a language with few documents count as well. The Benjamini-Hochberg
    procedure bounds how many entries are there by chance.
    """
    texts = _labelled_texts(docs, labels)
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    toxic = {r["term"]: r["docs"] for r in _term_counts(texts.where("toxic = 1")).where(F.col("docs") >= LEAST_DOCS).collect()}
    clean = {r["term"]: r["docs"] for r in _term_counts(texts.where("toxic = 0"), set(toxic)).collect()}
    lift = {t: (n / n_toxic) / ((clean.get(t, 0) + 0.5) / (n_clean + 1)) for t, n in toxic.items()}
    chances = {t: chance(toxic[t], toxic[t] + clean.get(t, 0), n_toxic, n_toxic + n_clean) for t in toxic if lift[t] >= LEAST_LIFT}
    limit = max((p for i, p in enumerate(sorted(chances.values()), 1) if p <= CHANCE_SHARE * i / len(toxic)), default=-1.0)
    entries = sorted((t for t, p in chances.items() if p <= limit), key=lambda t: (-toxic[t] * np.log(lift[t]), t))
    return entries, n_toxic / max(1, n_toxic + n_clean)


def voter_of(entries: list[str]) -> np.ndarray:
    """The voter of each entry: the entries of a kind are dealt to its voters in turn."""
    seen, voters = Counter(), []
    for entry in entries:
        kind = KINDS.index(int(entry[0]))
        voters.append(kind * VOTERS + seen[kind] % VOTERS)
        seen[kind] += 1
    return np.array(voters, np.int64)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float) -> np.ndarray:
    """Posterior probability of the toxic label for each row of ``votes`` (0 or 1 per voter).

    ``counts`` says how many documents voted so. Weights below 1 keep voters that are correlated
    given the label from being counted as independent evidence.
    """
    hit, alarm, weight = np.full(votes.shape[1], 0.5), np.full(votes.shape[1], 0.01), np.ones(votes.shape[1])
    share = min(max(prior, 1e-4), 0.5)
    for _ in range(50):
        odds = votes * np.log(hit / alarm) + (1 - votes) * np.log((1 - hit) / (1 - alarm))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + odds @ weight, -30, 30)))
        toxic, clean = posterior * counts, (1 - posterior) * counts
        share = float(np.clip(toxic.sum() / counts.sum(), 1e-4, 0.5))
        hit = (toxic @ votes + 1) / (toxic.sum() + 2)
        alarm = np.minimum((clean @ votes + 0.01) / (clean.sum() + 2), hit / 2)
        left = votes - posterior[:, None] * hit - (1 - posterior[:, None]) * alarm
        spread = (left * counts[:, None]).T @ left + 1e-9 * np.eye(len(weight))
        scale = np.sqrt(np.diag(spread))
        weight = 1 / np.maximum(1, np.maximum(spread / np.outer(scale, scale), 0).sum(axis=1))
    return posterior


def fit_linear(rows: list[np.ndarray], goals: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sets of entries with soft labels."""
    row, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0)]).astype(np.int64)
    weights, bias, speed = np.zeros(size), -2.0, np.zeros(size + 1)
    for _ in range(400):
        wrong = 1 / (1 + np.exp(-bias - np.bincount(row, weights[column], len(rows)))) - goals
        slope = np.append(np.bincount(column, wrong[row], size) + 0.5 * weights, wrong.sum())
        speed += slope**2
        step = 0.5 * slope / np.sqrt(speed + 1e-12)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, float(bias)


def _entries_held(docs: DataFrame, entries: list[str]) -> DataFrame:
    """(doc_id, learn, text_hash, held): numbers of the lexicon entries in each whole text."""
    numbers = {entry: i for i, entry in enumerate(entries)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            held = []
            for text in batch.column("text").to_pylist():
                words, found = set(WORDS.findall((text or "").lower())), set()
                for word in words:
                    hits = known.get(word)
                    if hits is None:
                        hits = known[word] = tuple(numbers[t] for t in _terms(word) if t in numbers)
                    if hits:
                        found.update(hits)
                held.append(sorted(found))
                if len(known) > 500_000:
                    known.clear()
            yield batch.drop_columns(["text"]).append_column("held", pa.array(held, pa.list_(pa.int32())))

    return docs.select("doc_id", "learn", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, "doc_id long, learn boolean, text_hash long, held array<int>")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_hash, score, toxic) for every row of ``docs`` (doc_id, text, and learn, if given).

    ``labels`` (doc_id, toxic) are the labels to learn from; only documents whose ``learn`` is
    true, all by default, train the models. ``score`` lies between 0 and 1 and depends on the
    text alone; ``toxic`` is true from ``TOXIC_FROM`` on. Null and empty texts hold no entry and
    get the lowest evidence. ``text_hash``, the text's xxhash64, tells rows apart whose ids are
    null or repeated. Without toxic labels every score is 0. Repeated rows stay repeated
    and extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col("learn") if "learn" in docs.columns else F.lit(True).alias("learn"))
    entries, prior = mine_lexicon(docs.where("learn"), labels)
    held = materialize(_entries_held(docs, entries), "lexicon-entries")
    if not entries:
        return held.select("doc_id", "text_hash", F.lit(0.0).alias("score"), F.lit(False).alias("toxic"))
    voters = voter_of(entries)
    bits = (1 << voters).tolist()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [sum({bits[i] for i in row}) for row in batch.column("held").to_pylist()]
            yield batch.append_column("votes", pa.array(cast, pa.int32()))

    voted = held.where("learn").mapInArrow(vote, "doc_id long, learn boolean, text_hash long, held array<int>, votes int")
    combinations = voted.groupBy("votes").count().collect()  # at most two to the number of voters
    if not combinations:
        return held.select("doc_id", "text_hash", F.lit(0.0).alias("score"), F.lit(False).alias("toxic"))
    cast = np.array([r["votes"] for r in combinations])
    table = (cast[:, None] >> np.arange(len(KINDS) * VOTERS) & 1).astype(float)
    posterior = dict(zip(cast.tolist(), fit_label_model(table, np.array([r["count"] for r in combinations], float), prior)))
    sample = hash_sample(voted, "doc_id", TRAINING_ROWS, sum(r["count"] for r in combinations)).select("held", "votes").collect()
    weights, bias = fit_linear([np.array(r["held"], np.int64) for r in sample], np.array([posterior[r["votes"]] for r in sample]), len(entries))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.array([bias + weights[row].sum() for row in batch.column("held").to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(total, -700, 700)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(scores), pa.array(scores >= TOXIC_FROM)], ["doc_id", "text_hash", "score", "toxic"])

    return held.mapInArrow(score, "doc_id long, text_hash long, score double, toxic boolean")
