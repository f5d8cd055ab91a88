"""Rearranged texts against a plain version over Python strings."""

import hashlib
import random

import numpy as np
import pytest

from marketlens.llm.fill_in_middle import BoundarySet, Bitmap, Listed, Runs, fill_in_middle, restored_text
from tests.llm.rows import documents


def _plain_version(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_between_characters_and_come_back(spark):
    rng = random.Random(5)
    texts = [None, "", "a", "é", "<P", "P>", "one <S> two", "<<>>", "漢" * 70_000, "a👍é" * 40_000] + [
        "".join(rng.choice("ab <S>é漢👍\n") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    docs = documents(spark, texts).withColumnRenamed("source", "output")
    moved = fill_in_middle(docs)
    rows = moved.withColumn("restored", restored_text(moved.output, moved.form)).orderBy("doc_id").collect()
    assert [(r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows] == [_plain_version(i, t) for i, t in enumerate(texts)]
    assert [r.restored for r in rows] == [t or "" for t in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_markers_that_run_into_each_other_are_refused(spark):
    with pytest.raises(ValueError, match="marker"):
        fill_in_middle(documents(spark, ["a"]), markers=("aba", "<S>", "<M>"))


def test_each_kind_of_container_answers_like_the_whole_list():
    rng = np.random.default_rng(3)
    flags = np.concatenate([np.ones(65536, bool), rng.random(65536) < 0.01, rng.random(65536) < 0.5, rng.random(65536) < 0.9, np.zeros(65536, bool), rng.random(99) < 0.5])
    found = BoundarySet(flags)
    assert {type(c) for c in found.containers} == {Runs, Listed, Bitmap}
    members = np.flatnonzero(flags)
    assert (found.select(np.arange(len(members) + 1)) == np.append(members, len(flags))).all()
    at = np.arange(len(flags) + 1)
    assert (found.rank(at) == np.searchsorted(members, at)).all()
