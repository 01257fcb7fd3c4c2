"""Corpus operators against brute-force versions. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from barflow.llm import chat, decontamination, html_text, language_model, licenses, mixing, near_duplicates, neighbours, repeats, toxicity

DOC = "doc_id long, text string, source string, kept int"
RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choice("abcdefgé") for _ in range(RANDOM.randint(1, 7))) for _ in range(300)]


def sentence(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = sentence(60)
    texts = [sentence(RANDOM.randint(0, 80)) for _ in range(25)]
    texts += [f"{sentence(9)} {shared} {sentence(12)}" for _ in range(4)] + [texts[3], texts[3] + " x", "", None, " \t", "z" * 700]
    return [(i, t, f"s{i % 4}" if i % 5 else None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(3)


def test_near_duplicates_join_what_all_pairs_join(docs, rows):
    def mark(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = {r[0]: mark(r[1]) for r in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (marks[i], group[i]) for i in marks}


def test_large_buckets_are_compared_in_tiles(spark):
    marks = spark.createDataFrame([(1 << i, i) for i in range(40)], "fingerprint long, node long")
    links = near_duplicates.near_links(marks, max_bits=4, tile_rows=7).collect()
    linked = {0}
    for _ in range(40):
        linked |= {x for r in links for x in (r["a"], r["b"]) if {r["a"], r["b"]} & linked}
    assert linked == set(range(40))


def test_repeats_are_removed_byte_by_byte(docs, rows):
    seen = {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        for s in range(len(raw) - 99):
            seen.setdefault(raw[s : s + 100], (i, s))
    for r in repeats.remove_repeats(docs).collect():
        raw = (rows[r["doc_id"]][1] or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if seen[raw[s : s + 100]] != (r["doc_id"], s):
                gone[s : s + 100] = b"\1" * 100
        assert bytes(r["kept"]) == bytes(c for c, g in zip(raw, gone) if not g)
        assert (r["n_removed"], r["n_spans"]) == (sum(gone), len(re.findall(b"\1+", gone)))


def test_leaks_are_found_in_one_pass_or_several(spark, docs, rows, monkeypatch):
    words = rows[26][1].split()
    items = spark.createDataFrame([(7, " ".join(words[20:34])), (8, "Never used"), (None, None), (9, "z" * 700)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(docs, items).collect()}
    assert {i for i, r in found.items() if "7" in r["item_ids"]} == {25, 26, 27, 28}
    assert found[26]["n_hit"] == 14 and found[34]["item_ids"] == ["9"]
    monkeypatch.setattr(decontamination, "PASS_WORDS", 1)
    assert {r["doc_id"]: r for r in decontamination.find_leaks(docs, items).collect()} == found


def test_mixture_meets_every_target(docs):
    planned = mixing.plan_mixture(docs).cache()
    taken = planned.groupBy("source").agg({"taken": "sum", "target": "max", "size": "sum"}).collect()
    assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 0.5 for r in taken)
    assert planned.where("taken > 3 * size").count() == 0
    assert mixing.draw_mixture(planned).selectExpr("sum(words)").first() == planned.selectExpr("sum(taken)").first()


def test_chats_read_back_as_they_were(spark):
    marks = "\\### </turn> <turn user>\n \\\\ <\\turn"
    records = spark.createDataFrame(
        [
            (1, '{"messages": [{"role": "user", "content": "%s"}, {"role": "assistant", "content": "b", "extra": 1}]}' % "hi"),
            (2, '{"instruction": "do", "input": "", "output": "done"}'),
            (3, '{"unknown": 1}'),
        ],
        "id int, json string",
    ).selectExpr("id", "parse_json(json) AS record")
    formatted = chat.format_chats(records)
    back = {r["id"]: r["turns"] for r in formatted.select("id", chat.read_turns(formatted.formatted).alias("turns")).collect()}
    assert [tuple(t) for t in back[1]] == [("user", "hi"), ("assistant", "b")]
    assert [tuple(t) for t in back[2]] == [("user", "do"), ("assistant", "done")] and back[3] is None
    turns = spark.createDataFrame([(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, None, None)], "conv_id int, turn int, role string, text string")
    digest = chat.chat_digests(turns).first()
    assert digest["loss_sha256"] == hashlib.sha256(marks.encode()).hexdigest()
    assert digest["turns_sha256"] == hashlib.sha256(f"user\n{marks}\nassistant\n{marks}\n\n\n".encode()).hexdigest()


def test_neighbours_reach_nine_tenths_recall(spark):
    data = np.random.default_rng(1).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 600, 50):
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 120 and hits >= 108


def test_neighbours_are_found_among_many_copies_and_uneven_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 500)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 25)
    numbers = np.random.default_rng(2)
    data = numbers.normal(size=(3000, 16)) * np.exp(numbers.normal(size=(3000, 1)))
    data[1::2] = data[1]  # equal scores, of which the smallest ids count
    vectors = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        scores = (data * data[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:10]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 600 and hits >= 570


def test_page_text_leaves_out_the_site(spark):
    body = "<nav>menu</nav><div id=top>Welcome all</div><div class=x><p>Own&nbsp;text {0} &amp; more<p>second</div><script>var a='</p>'</script>"
    pages = [(i, f"http://a.example/{i}", body.format(i)) for i in range(8)]
    pages += [(8, None, None), (9, "http://b.example", "<main><h1>T</h1>one<br>two <b>th</b>ree<form>no</form></main>")]
    found = {r["page_id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Own text 3 & more second" and found[8] == "" and found[9] == "T one two three"


def test_template_parts_of_marked_articles_are_left_out(spark):
    page = "<div class=x>{1}</div><article><h2>Summary</h2><div class=tools>Print this page</div><p>Own text {0}</p><p>The end</p></article>"
    pages = [(i, "http://a.example", page.format(i, i)) for i in range(8)]
    pages += [(i, "http://b.example", page.format(0, i)) for i in range(8, 16)]  # one article on several pages
    found = {r["page_id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Summary Own text {i} The end" if i < 8 else "Summary Print this page Own text 0 The end" for i in range(16)}


def test_copies_of_a_page_are_not_its_template(spark):
    page = "<div id=top>Welcome all</div><p>Own text {}</p>"
    pages = [(i, "http://a.example", page.format(max(i, 20))) for i in range(30)]  # 21 copies and 9 others
    pages += [(i, "http://b.example", "<p>Own text 20</p>") for i in (30, 31)]
    found = {r["page_id"]: r["text"] for r in html_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Own text {max(i, 20) if i < 30 else 20}" for i in range(32)}


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'><article>Own text</article>",
        "<html class=search><body class='search-results'><main id=search>Own text</main>",
        "<article class='post with-comments'>Own text<article class=comment>no</article></article>",
        "<article class='post comments'>Own text</article>",
        "<form><nav>no</nav><article>Own text</article></form>",
        "<main>Own<div class=widget><article>text that is longer</article></div></main>",
        "<article>Own text</article><div class='related'><article>no, this is a longer teaser</article></div>",
        "<main>Own text<div class='nav-menu'>no</div><p class=navy></p></main>",
    ],
)
def test_names_around_an_article_do_not_hide_it(page):
    text = " ".join(b["text"] for b in html_text.branches(page) if b["main"])
    assert text in ("Own text", "Own text that is longer")


def test_toxicity_learns_marker_words(spark):
    texts = [(i, sentence(30) + (" vilewort" if i % 4 == 0 else ""), i % 3 > 0) for i in range(240)] + [(999, None, True)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, learn boolean")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240) if i % 3], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxic"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert {i for i, toxic in scores.items() if toxic} == {i for i in range(240) if i % 4 == 0}
    assert not any(r["toxic"] for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect())


def test_toxicity_learns_marker_words_of_a_small_language(spark):
    pairs = [f" {a} {b}" for a, b in itertools.combinations(["vilewort", "nastoid", "loathling", "scurvish"], 2)]
    marks = [pairs[i % 6] for i in range(500)] + [" mordazmente"] * 9 + [""] * 2500
    docs = spark.createDataFrame([(i, sentence(12) + mark, i % 509 < 507) for i, mark in enumerate(marks)], "doc_id long, text string, learn boolean")
    labels = docs.where("learn").selectExpr("doc_id", "int(doc_id < 509) AS toxic")
    assert {r["doc_id"] for r in toxicity.toxicity_scores(docs, labels).where("toxic").collect()} == set(range(509))


def test_rows_with_null_or_repeated_ids_are_judged_like_others(spark, tmp_path):
    clean = [sentence(30) for _ in range(240)]
    toxic = [f"{sentence(30)} vilewort" for _ in range(62)]
    spark.createDataFrame([(i, int(i >= 240)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, toxic[60]), (7, toxic[61]), (None, clean[0]), (None, "one lone text"), (None, "one lone text"), (8, "another text, same id"), (8, clean[8])]
    docs = spark.createDataFrame([*enumerate(clean + toxic[:60]), *odd], "doc_id long, text string")
    accepted = corpus_pipeline.reject_toxic(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in accepted.collect()) == sorted(clean + [t for _, t in odd[2:]])
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each(spark, accepted, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([*enumerate(clean), (None, "one lone text"), (8, "another text, same id")], key=str)


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    start, move, emit = rng.dirichlet([1] * 2), rng.dirichlet([1] * 2, 2), rng.dirichlet([1] * 3, 2).T
    text = [1, 2, 2, 0]
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        total += start[path[0]] * emit[text[0], path[0]] * np.prod([move[a, b] * emit[s, b] for a, b, s in zip(path, path[1:], text[1:])])
    found, *_ = language_model.forward(language_model.Sequences(np.array([0, *text]), np.array([1, 4])), start, move, emit)
    assert found == pytest.approx([np.log10(start @ emit[0]), np.log10(total)])


def test_language_model_scores_every_row(docs, rows):
    found = language_model.score_texts(docs).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    assert all(r["n_tokens"] == r["n_known"] == len((rows[r["doc_id"]][1] or "").split()) + 1 for r in found)


def test_language_model_needs_little_memory_for_large_batches(monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_BYTES", 1 << 20)
    monkeypatch.setattr(language_model, "SLICE_TOKENS", 50_000)
    texts = [sentence(200) for _ in range(1000)]
    frequent = np.arange(5)
    model = np.full(8, 1 / 8), np.full((8, 8), 1 / 8), np.full((6 + language_model.CLASSES, 8), 1 / 300)

    def run(copies):
        batch = pa.RecordBatch.from_arrays([pa.array(texts * copies)], ["text"])
        results, peaks = [], []
        for work in (lambda: sum(sum(b["n"].to_pylist()) for b in language_model._count_words(iter([batch]))), lambda: language_model._sum_expected(iter([batch]), frequent, model)):
            tracemalloc.start()
            results.append(work())
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
        return batch.nbytes, results, peaks

    (small, (words, counts), least), (large, (more_words, more_counts), most) = run(2), run(16)
    assert more_words == 8 * words == 16 * 200_000
    assert more_counts == pytest.approx(8 * counts)
    assert all(b - a < 2 * (large - small) for a, b in zip(least, most))


def test_license_notices_are_found(spark):
    text = f"{sentence(20)}\nReleased under the MIT License.\n{sentence(9)}"
    docs = spark.createDataFrame([(1, text), (2, licenses.NOTICES[1][1].replace("obtain", "get")), (3, "the MIT License"), (4, None)], "doc_id long, text string")
    docs = docs.union(spark.createDataFrame([(5, f"{sentence(7)} (all rights  RESERVED)"), (None, text), (6, "")], "doc_id long, text string"))
    notices = spark.createDataFrame([*licenses.NOTICES, ("none", "..."), ("none", None)], "license string, text string")
    found = {(r["doc_id"], r["license"]): r["at_word"] for r in licenses.find_notices(docs, notices).collect()}
    assert found == {(1, "MIT"): 20, (2, "Apache-2.0"): 0, (5, "proprietary"): 7, (None, "MIT"): 20}


def test_notices_are_found_as_brute_force_finds_them(spark):
    notices = [(f"n{n}", sentence(n)) for n in (1, 2, 4, 5, 6, 9, 13, 19, 20, 25, 40)]
    texts = [f"{sentence(n * 7)} {text} {sentence(5)}" for n, (_, text) in enumerate(notices)] + [sentence(3000), f"{notices[-1][1]} {notices[-1][1]}"]
    words = lambda text: re.findall(r"[^\W_]+", text.lower())
    runs = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    held = lambda text, notice, n: runs(words(notice), n) <= runs(words(text), n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs, spark.createDataFrame(notices, "license string, text string"), least=1.0).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {
        (i, name) for i, text in enumerate(texts) for name, notice in notices if held(text, notice, min(5, len(words(notice))))
    }


CLASHING = ["doc", "check", "_doc", "_text", "passes", "_place", "text_hash", "toxic_id", "_row", "host", "path", "size", "other columns", "a.b"]


def test_columns_of_any_name_pass_through(spark, docs, tmp_path):
    named = docs.select("doc_id", "text", "source", *(docs.kept.alias(c) for c in CLASHING))
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    pages = named.withColumnsRenamed({"doc_id": "page_id", "text": "html", "source": "url"})
    results = [repeats.remove_repeats(named), decontamination.find_leaks(named, items), html_text.main_texts(pages)]
    planned = mixing.plan_mixture(named)
    for result in [*results, planned]:
        kept = [c for c in CLASHING if not (c == "size" and result is planned)]
        key = "page_id" if "page_id" in result.columns else "doc_id"
        assert all(set(r[1:]) == {r[0]} for r in result.select(key, *(f"`{c}`" for c in kept)).collect())
    assert mixing.draw_mixture(planned).count() > 0
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, named, str(tmp_path))
        assert result.columns == named.columns
        assert all(set(r[1:]) == {r[0]} for r in result.select("doc_id", *(f"`{c}`" for c in CLASHING)).collect())


def test_each_shard_stands_together_and_follows_the_plan(spark, docs):
    planned = mixing.plan_mixture(docs, shards=4)
    drawn = mixing.draw_mixture(planned)
    parts = [list(p) for p in drawn.rdd.map(lambda r: r["shard"]).glom().collect()]
    order = [s for p in sorted((p for p in parts if p), key=lambda p: (p[0], p[-1])) for s in p]
    assert order == sorted(order) and len(set(order)) > 1
    uses = planned.selectExpr("doc_id", "inline(draws)").collect()
    assert sorted((r["doc_id"], r["pass"], r["shard"], r["words"]) for r in uses) == sorted(
        (r["doc_id"], r["pass"], r["shard"], r["words"]) for r in drawn.collect()
    )


def test_names_within_an_article_and_open_paragraphs():
    page = '<article>a<h2 id="comments">b</h2><code class="alert">c</code><p class="ad">no<h2>d</h2>e<div class="ad">no</div></article>'
    assert " ".join(b["text"] for b in html_text.branches(page)) == "a b c d e"


@pytest.mark.parametrize("unit", ["<div><b>", "<p>x<li>", "<table><td>x</i>"])
def test_deeply_nested_pages_take_linear_time(unit):
    assert len(html_text.branches(unit * 60_000 + "end")) > 0  # takes minutes if it is quadratic


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert mixing.draw_mixture(mixing.plan_mixture(none)).count() == 0
    assert language_model.score_texts(none).count() == 0
    assert decontamination.find_leaks(none, none.selectExpr("doc_id AS item_id", "text")).count() == 0
