"""N-gram overlap, phrases and lexical search against brute force. All texts are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import phrases, search, shingles, stage

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdeé") for _ in range(RANDOM.randint(1, 5))) for _ in range(120)]
SCHEMA = "doc_id long, text string, lang string, node int, grams string, term int, bucket int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(n):
    return "".join(RANDOM.choice(WORDS) + RANDOM.choice([" ", " ", " ", "  ", ", ", "\t", ".\n"]) for _ in range(n))


def edited(text, times):
    words = text.split(" ")
    for _ in range(times):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(WORDS).upper()
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    texts = [prose(n) for n in (0, 1, 2, 3, 4, 5, 6, 7, 9, 12, 40, 90, 200, 200, 3000)]
    texts += [edited(t, times) for t in texts[4:] for times in (0, 1, 1, 2, 5) if t]
    texts += [f"{texts[11]} {prose(n)}" for n in (10, 30, 200)] + [None, "", " \t", "the end", "THE END", "the  end", "x" * 5000]
    return [(i * 3 - 40, t, RANDOM.choice(["en", "en", "en", "de", None, "und"])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "a", 2, 3) for r in rows], SCHEMA).repartition(3)


def overlaps(rows, words, percent):
    sets = {}
    for i, text, _ in rows:
        w = re.findall("[^\x20\x09-\x0d]+", lower(text))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words, percent, tile_grams", [(4, 85, 4_000_000), (5, 80, 4_000_000), (2, 60, 300)])
def test_overlapping_documents_are_grouped_as_all_pairs_would(docs, rows, words, percent, tile_grams):
    found = shingles.overlap_groups(docs, words, percent, tile_grams).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == overlaps(rows, words, percent)


def test_similar_sets_share_a_segment():
    numbers = np.random.default_rng(3)
    for size in [*range(1, 60), 150, 700]:
        for _ in range(20):
            grams = numbers.integers(0, 2**63, 2 * size, dtype=np.uint64) * np.uint64(2)
            inter = next(n for n in range(size, 0, -1) if 100 * (n - 1) < 85 * (2 * size - n + 1))
            a, b = np.unique(grams[:size]), np.unique(grams[size - inter : 2 * size - inter])
            classes = shingles.SizeClasses(85)
            names = [set(shingles._segment_names(s, classes).tolist()) for s in (a, b)]
            assert inter == size or names[0] & names[1]


def best_phrases(rows, max_words, least, covered_percent, k):
    counts, totals, ranked = collections.defaultdict(collections.Counter), collections.Counter(), []
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            w = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(w)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= covered_percent * f[p[i:j]]}
        own = []
        for p, a in found.items():
            if p not in covered:
                score, cut = min((1_000_000 * a * a // (f[p[:i]] * f[p[i:]]), i) for i in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        ranked += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(own)[:k], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("max_words, least, k", [(3, 10, 2000), (2, 2, 5), (4, 3, 50)])
def test_phrases_are_counted_and_ranked(docs, rows, max_words, least, k):
    found = phrases.collocations(docs, max_words, least, 50, k).collect()
    assert sorted(tuple(r) for r in found) == best_phrases(rows, max_words, least, 50, k)


def test_prefixes_are_counted_with_weights():
    numbers = np.random.default_rng(2)
    keys, counts = numbers.integers(1, 6, (3, 500)).astype(np.uint64), numbers.integers(1, 4, 500)
    keys[1, :100] = keys[2, :200] = 0
    wanted = collections.Counter()
    for column, n in zip(keys.T.tolist(), counts.tolist()):
        for length in range(1, (column + [0]).index(0) + 1):
            wanted[tuple(column[:length])] += n
    found = {}
    for length, at, size in phrases.frequent_prefixes(keys, counts, 12):
        found |= {tuple(keys[:n, i].tolist()): s for n, i, s in zip(length.tolist(), at.tolist(), size.tolist())}
    assert found == {p: n for p, n in wanted.items() if n >= 12}


@pytest.fixture(scope="module")
def items():
    return [(1, prose(30)), (2, "none of these"), (3, None), (4, WORDS[0]), (5, " ".join(WORDS)), (5, "end"), (None, "The END")]


def best_documents(rows, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = {i: collections.Counter(terms(text)) for i, text, _ in rows}
    n, total = sum(1 for c in held.values() if c), sum(c.total() for c in held.values())
    df = collections.Counter(t for c in held.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    queries = collections.defaultdict(set)
    for item, text in items:
        queries[item].update(terms(text))
    found = set()
    for item, query in queries.items():
        scores = []
        for i, c in held.items():
            m = 10 + 90 * c.total() * n // total
            scores.append((-sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in query if t in c), i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return found


@pytest.mark.parametrize("pass_bytes, first_read", [(1_000_000, 128), (40, 1)])
def test_documents_are_ranked_exactly(spark, docs, rows, items, monkeypatch, pass_bytes, first_read):
    monkeypatch.setattr(search, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(search, "FIRST_READ", first_read)
    found = search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=7).collect()
    assert {tuple(r) for r in found} == best_documents(rows, items, 7)


def test_empty_tables_give_empty_results(spark, docs, items):
    empty, queries = docs.where("false"), spark.createDataFrame(items, "item_id long, text string")
    assert shingles.overlap_groups(empty).count() == 0
    assert phrases.collocations(empty).count() == 0
    assert search.rank_documents(empty, queries).count() == 0
    assert search.rank_documents(docs, queries.where("false")).count() == 0


def test_rows_without_a_match_stay_out_of_a_join(spark):
    rows = spark.range(20000).select("id", F.lit("long text").alias("text"))
    wanted = spark.createDataFrame([(i,) for i in (None, 3, 3, 70, 19999, 50000)], "known long")
    kept = stage.possible_matches(rows, F.xxhash64("id"), wanted, F.xxhash64("known"))
    assert kept.columns == ["id", "text"] and {3, 70, 19999} <= {r["id"] for r in kept.collect()} and kept.count() < 20
    assert stage.possible_matches(rows, F.xxhash64("id"), wanted.limit(0), F.xxhash64("known")).isEmpty()
