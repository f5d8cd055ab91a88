"""The reports over small tables that the tests write, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from marketlens.llm import byte_pairs, reports
from tests.llm.rows import prose

WORD = re.compile("[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n", "One two three", "one  two three", "naïve café 漢字 👍🏽", "x" * 9000, "a\u0000b"]


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Documents with nulls and copies, vectors with useless ones, and pages."""
    rng, root = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    # A made-up credential.
    texts = TEXTS + [prose(rng, 60) for _ in range(40)] + ["see password = hunter2hunter2 and AKIA" + "A1" * 9]
    texts += [t + " end" for t in texts[8:20]] + texts[8:12]
    docs = [(i, t, [None, "aa", "bb"][i % 3], None if i % 7 == 0 else f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{root}/documents.parquet")
    vectors = np.random.default_rng(4).normal(size=(301, 8))
    rows = [(i, [float(x) for x in v], i + 1) for i, v in enumerate(vectors)] + [(400, None, 0), (500, [0.0] * 8, 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, id long").write.parquet(f"{root}/embeddings.parquet")
    pages = [(i, f"http://h{i % 90}.org/p{i % 250}", f"<p>{'w ' * (59 + i % 3)}</p><div>{'x ' * 99}</div>") for i in range(500)]
    pages += [(900, None, None), (901, "http://WWW.example.com/en/1?q", "<p>a</p>"), (902, "http://a.example.com/en/#x", "<p>a</p>"), (903, "x://a.net/es/", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root, docs, vectors, pages


def _components(docs, words, percent):
    sets = []
    for _, text, *_ in docs:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if c == high else c for c in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label, strict=True))]


def test_tokens(spark, store):
    ranks = byte_pairs.read_ranks(spark, reports.rank_file())
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, text, *_ in store[1]:
        ids = known.encode_ordinary(text or "")
        want.append((i, len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha(text or "")))
    assert [tuple(r)[:4] for r in reports.token_digests(spark, store[0]).orderBy("doc_id").collect()] == want


def test_secrets(spark, store):
    rows = {r.doc_id: r for r in reports.secret_spans(spark, store[0]).collect()}
    i = len(TEXTS) + 40
    text = store[1][i][1]
    plain = f"assign:{text.index('password')}:{text.index(' and')},access:{text.index('AKIA')}:{len(text)}"
    assert len(rows) == len(store[1]) and (rows[i].n_assign, rows[i].n_access, rows[i].n_hex, rows[i].base_sha256, rows[i].spans) == (1, 1, 0, _sha(plain), plain)
    assert all((r.n_assign, r.base_sha256) == (0, _sha("")) for r in rows.values() if r.doc_id != i)


def test_groups_of_like_documents(spark, store):
    near = reports.near_duplicate_groups(spark, store[0]).orderBy("doc_id").collect()
    assert [tuple(r) for r in near] == [(i, n, c, i == c) for i, n, c in _components(store[1], 4, 80)]
    assert [tuple(r) for r in reports.similar_document_groups(spark, store[0]).orderBy("doc_id").collect()] == _components(store[1], 4, 85)


def test_neighbours_of_every_hundredth_vector(spark, store):
    vectors = store[2].astype(np.float32).astype(float)
    rows = reports.nearest_vectors(spark, store[0]).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"]) for r in rows] == [(q, k) for q in (0, 100, 200, 300) for k in range(1, 11)]
    assert all(abs(r.score - np.linalg.norm(vectors[r.query_id] - vectors[r.vec_id])) < 1e-9 for r in rows)
    best = {(q, int(i)) for q in (0, 100, 200, 300) for i in np.argsort(np.linalg.norm(vectors - vectors[q], axis=1))[1:11]}
    assert len(best & {(r.query_id, r.vec_id) for r in rows}) >= 36


def test_pages_with_little_text_are_blocked(spark, store):
    most: dict = {}
    for _, url, html in store[3]:
        key = url and url.split("?")[0].split("#")[0]
        most[key] = max(most.get(key, 0), len(re.findall(r"<p>(.*?)</p>", html or "")[0].split()) if html else 0)
    rows = {r.page_id: r for r in reports.page_verdicts(spark, store[0]).collect()}
    assert [rows[i].verdict for i in range(500)] == ["block" if most[store[3][i][1]] < 60 else "allow" for i in range(500)]
    assert {r.verdict for r in rows.values()} == {"allow", "block"}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in (900, 901, 902, 903)] == [
        ("", "", None, "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/", "example.com/en/", "block"), ("a.net", "/es/", "net/es/", "block")]


def test_manifest_finds_what_was_changed(spark, store):
    rows = {r.doc_id: r for r in reports.manifest_audit(spark, store[0]).collect()}
    for i, text, lang, source, n in store[1]:
        leaf = _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))
        changed = zlib.crc32(str(i).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text or "")
        assert (rows[i].leaf, rows[i].verified) == (leaf, not changed)
    assert len({r.root for r in rows.values()}) == 1 and len({r.subroot for r in rows.values()}) == 3


def test_rearranged_texts_come_back(spark, store):
    rows = reports.fill_in_middle_digests(spark, store[0]).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n, r.restored_sha256) for r in rows] == [(i, len(t or ""), _sha(t or "")) for i, t, *_ in store[1]]
