"""Corpus operators against brute-force versions and held-out labels, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import conversations, languages, mixing, near_duplicates, neighbours, ngram_join, quality_model, quality_rules, set_links, url_filters
from marketlens.llm.components import connected_components
from tests.llm.rows import documents, prose

WORD = re.compile("[^\x20\x09-\x0D]+")


def _shingles(text: str | None, n: int) -> frozenset:
    w = WORD.findall((text or "").lower())
    return frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "One", "one two three", "one two three"]
    for _ in range(12):
        base = prose(rng, rng.randint(30, 80)).split()
        for edits in range(6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [_shingles(t, 5) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))]
    assert near_duplicates.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_copies_are_found_among_texts_that_are_nearly_alike(spark):
    # Most share so many words that they meet in one bucket, but only the last two are copies.
    common = [f"word{i}" for i in range(60)]
    texts = [" ".join(common + [f"own{n}x{i}" for i in range(12)]) for n in range(20)]
    found = near_duplicates.near_duplicates(documents(spark, [*texts, texts[-1] + " more"]), words=1, percent=90, bands=1, rows=1)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [*range(20), 19]


def test_texts_that_are_not_quite_alike_cost_few_comparisons(spark):
    # Any two of the 400 share 71 percent: 79,800 pairs, and no link.
    texts = documents(spark, [" ".join([f"word{i}" for i in range(60)] + [f"own{n}x{i}" for i in range(12)]) for n in range(400)])
    texts = texts.withColumnRenamed("doc_id", "id")
    keys = near_duplicates.prefixes(texts, set_links.shingle_ranks(texts, 1), 1, 80)
    none = spark.createDataFrame([], "node long, component long")
    assert set_links.cross_pairs(keys, none, 80).count() < 2000


@pytest.mark.parametrize("boundary", [None, 0, 40, 1000])
def test_joined_ngrams_equal_all_pairs(spark, boundary):
    rng = random.Random(6)
    texts = [None, "", "one", "One", "a b", "a b c", "a b c d", *("x " * n for n in range(1, 9))]
    for size in (6, 9, 14, 20, 30, 60, 90):
        base = prose(rng, size).split()
        for edits in range(8):
            copy = list(base)
            for _ in range(edits // 2):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy) + " end" * (edits % 2))
    for words, percent in ((2, 70), (1, 50)):
        sets = [_shingles(t, words) for t in texts]
        component = list(range(len(texts)))
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    low, high = sorted((component[i], component[j]))
                    component = [low if c == high else c for c in component]
        docs = documents(spark, texts).withColumnRenamed("source", "component_id")
        rows = ngram_join.similar_documents(docs, words=words, percent=percent, boundary=boundary).orderBy("doc_id").collect()
        assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), c) for s, c in zip(sets, component, strict=True)]


def test_lists_of_ngrams_are_shuffled_once(spark, monkeypatch):
    used, join_keys = [], ngram_join.join_keys
    monkeypatch.setattr(ngram_join, "join_keys", lambda sets, *args: used.append(sets) or join_keys(sets, *args))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "g")], "doc_id long, text string")
    assert sorted(tuple(r) for r in ngram_join.similar_documents(docs).collect()) == [(1, 2, 1), (2, 2, 1), (3, 1, 3)]
    assert "Exchange" not in used[0]._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(1, 41)} == {1} and found[60] == 50


def test_neighbours_are_near_exact_and_ties_go_to_smaller_ids(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[100:130] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, k=5).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id])) < 1e-9
    assert got[0] == [100, 101, 102, 103, 104] and got[100] == [0, 101, 102, 103, 104]
    hits = sum(len(set(ids) & set(sorted((i for i in range(600) if i != q), key=lambda i: (np.linalg.norm(vectors[q] - vectors[i]), i))[:5])) for q, ids in got.items())
    assert len(got) == 12 and hits >= 0.9 * 60


def _nearest(vectors, q, k):
    return [int(i) for i in np.argsort(np.linalg.norm(vectors - vectors[q], axis=1)) if i != q][:k]


def test_each_kind_of_vector_has_ten_neighbours_and_most_of_the_nearest(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[rng.integers(0, 10, 1000)] + rng.normal(size=(1000, 64)) / 1000
    vectors[2800:] *= 10
    # The extra column must not be taken for the id.
    table = spark.createDataFrame([(i, [float(x) for x in v], i + 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, id long")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, block_rows=900, query_rows=60).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 3000, 20)) and all(len(set(ids)) == 10 and q not in ids for q, ids in got.items())
    for kind in (range(0, 1000, 20), range(1000, 2800, 20), range(2800, 3000, 20)):
        hits = [len(set(got[q]) & set(_nearest(vectors, q, 10))) for q in kind]
        assert np.mean(hits) >= 9


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 2 begins 1, 3 equals 1, 4 differs in its first turn.
    turns = {1: "abc", 2: "ab", 3: "abc", 4: "xbc", 5: "b"}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, text in turns.items() for i, t in enumerate(text)] + [(6, 0, None, None), (None, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.rendered for r in conversations.format_conversations(table.unionByName(table)).collect()}
    assert set(found) == {1, 4, 5, 6}
    assert found[1] == "<|user|>\na\n<|assistant|>\nb\n<|user|>\nc\n" and found[6] == "<|user|>\n\n"


def _labelled(spark):
    """Ordinary texts, shouting and symbol-ridden ones, and rude ones."""
    rng = random.Random(8)
    good = [prose(rng, 80) for _ in range(160)]
    poor = [" ".join(w.upper() + "!!" for w in prose(rng, 80).split()) for _ in range(20)] + [" ".join(w + "$$$" for w in prose(rng, 80).split()) for _ in range(20)]
    rude = [prose(rng, 70) + " you utter nitwit " + prose(rng, 7) for _ in range(20)]
    return documents(spark, [*good, *poor, *rude, None, ""]), range(160), range(160, 200), range(200, 220)


def test_quality_is_learned_without_labels(spark):
    docs, good, poor, _ = _labelled(spark)
    verdict = {r.doc_id: r.good for r in quality_model.quality_scores(docs).collect()}
    assert len(verdict) == 222 and not verdict[220] and not verdict[221]
    assert np.mean([verdict[i] for i in good]) > 0.97 and np.mean([verdict[i] for i in poor]) < 0.05
    assert quality_model.quality_scores(docs.limit(0)).count() == 0


def test_texts_without_spaces_are_judged_like_others(spark):
    # Made-up sentences in Chinese characters and in Thai letters, and the same as shouting and symbols.
    rng = random.Random(9)
    def sentences(letters, end):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(12, 30))) + end for _ in range(8))
    own = [sentences("的一是在不了有和人这中大为上个国我以要他", "。") for _ in range(30)] + [sentences("กขคงจชซดตถทนบปผพมยรล", "") for _ in range(30)]
    docs, good, poor, _ = _labelled(spark)
    texts = [r.text for r in docs.orderBy("doc_id").collect()][:200] + own + [t.replace(" ", "!!!! $$$$ ") + "!!!!" * 40 for t in own[::3]]
    kept = [r.good for r in quality_model.quality_scores(documents(spark, texts)).orderBy("doc_id").collect()]
    assert np.mean(kept[:160]) > 0.97 and np.mean(kept[160:200]) < 0.05
    assert np.mean(kept[200:260]) > 0.95 and np.mean(kept[260:]) < 0.05


def test_outliers_are_dropped_and_good_texts_kept(spark):
    # Few texts are faulty: what many have in common is not outlying.
    rng = random.Random(8)
    good = [prose(rng, 80) for _ in range(400)]
    poor = [" ".join(w + "$" * (1 + i % 4) for w in prose(rng, 80).split()) for i in range(8)]
    labels = spark.createDataFrame([(i, 1) for i in range(1, 400, 2)], "doc_id long, quality int")
    kept = [r.kept for r in quality_rules.quality_verdicts(documents(spark, [*good, *poor, None, "short"]), labels).orderBy("doc_id").collect()]
    assert np.mean(kept[:400]) > 0.95 and not any(kept[400:])


def test_expected_tokens_reach_their_targets(spark):
    docs, good, poor, rude = _labelled(spark)
    labels = spark.createDataFrame([(i, d) for ids, d in ((good, "plain"), (poor, "poor"), (rude, "rude")) for i in ids], "doc_id long, domain string")
    weights = {"plain": 0.9, "poor": 0.06, "rude": 0.04}
    rates = mixing.mixture_rates(docs, labels, weights).collect()
    total = sum(r.n_tokens for r in rates)
    assert len(rates) == 222 and all(r.rate >= 0 for r in rates)
    for domain, weight in weights.items():
        assert abs(sum(r.domains[domain] * r.n_tokens * r.rate for r in rates) / total - weight) < 0.005
    capped = mixing.mixture_rates(docs, labels, weights, max_rate=1.0)
    assert set(good) <= {r.doc_id for r in mixing.draw(docs, capped).collect()}
    assert mixing.mixture_rates(docs.limit(0), labels, weights).count() == 0


def test_toxic_documents_go_and_clean_ones_stay(spark, scratch_dir):
    rng = random.Random(3)
    good, rude = range(400), range(400, 440)
    insult = " you utter nitwit shut that silly mouth dolt "
    docs = documents(spark, [prose(rng, 80) for _ in good] + [prose(rng, 40) + insult + prose(rng, 32) for _ in rude])
    labels = [(i, 1, int(i in rude)) for i in [*good, *rude] if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, scratch_dir).collect()}
    assert not kept & set(rude) and len(kept & set(good)) > 0.97 * len(good)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": "ta ri no me lu", "bb": "sch ung keit ver ein", "cc": "éa oui çon eau ré"}
    def rows(n):
        return [(prose(rng, 20, s), lang) for lang, s in syllables.items() for _ in range(n)]
    known = languages.learn_languages(spark.createDataFrame([*rows(30), (None, "aa"), ("x", None)], "text string, lang string"))
    tests = spark.createDataFrame([*rows(10), (None, "und"), ("", "und"), ("12 !", "und")], "text string, lang string")
    found = languages.identify_languages(tests, known).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == 33
    nothing = languages.learn_languages(tests.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(tests, nothing).collect()} == {"und"}


def test_urls_are_judged_exactly(spark):
    urls = [f"http://h{i}.org/p{i}?q" for i in range(3000)] + [None, "", "no scheme", "HTTP://A.Com#x", "x://b.COM/en/1", "x://sub.b.com/en/1", "x://notb.com/en/1"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([(f"h{i}.org", f"/p{i}") for i in range(0, 3000, 7)], "host string, path string")
    rules = [url_filters.Rule("block", "com"), url_filters.Rule("allow", "b.com", "/en/")]
    rows = url_filters.judge_urls(pages, listed, rules).orderBy("page_id").collect()
    assert [r.verdict == "block" for r in rows[:3000]] == [i % 7 == 0 for i in range(3000)]
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[3000:]] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.com", "", None, "allow"),
        ("b.com", "/en/1", "b.com/en/", "allow"), ("sub.b.com", "/en/1", "b.com/en/", "allow"), ("notb.com", "/en/1", "com/", "block")]
    assert url_filters.judge_urls(pages.limit(0), listed.limit(0), rules).count() == 0
