"""Manifests against a tree built in one place."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm.merkle import folded_root, merkle_manifest, row_digest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The root, and for each node its siblings level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            first = i - i % fanout
            proof.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        nodes = [_h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "levels", "sizes"), [(8, 3, (1, 0, 8, 700)), (2, 1, (1, 2, 3, 37, 64)), (3, 2, (5, 9, 10, 28, 82, 1, 1, 1, 1, 1, 1))])
def test_roots_and_proofs_equal_those_of_one_tree(spark, fanout, levels, sizes):
    groups = [None, *(f"g{i}" for i in range(10, 30))]
    rows = [(i * 7 % 1009, groups[g], f"text {i}" if i % 5 else None) for g, n in enumerate(sizes) for i in range(n)]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit("not this"))
    leaf = {r: _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows}
    found = merkle_manifest(docs.repartition(5), row_digest(F.col("doc_id"), F.col("lang"), F.col("text")), carry=["text"], fanout=fanout, part_levels=levels)
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    want, subroots = [], []
    for g in sorted({r[1] for r in rows}, key=lambda x: (x is not None, x)):
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[0], leaf[r]))
        subroot, proofs = _tree([leaf[r] for r in own], fanout)
        subroots.append(subroot)
        want += [(r[0], r[2], leaf[r], subroot, len(subroots) - 1, proof) for r, proof in zip(own, proofs, strict=True)]
    root, upper = _tree(subroots, fanout)
    assert sorted(map(str, ((r.doc_id, r.text, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found))) == sorted(
        map(str, ((i, t, x, s, root, proof + upper[g]) for i, t, x, s, g, proof in want)))
    assert {r.folded for r in found} == {root}


def test_no_rows_and_changed_rows(spark):
    docs = spark.createDataFrame([(i, "a", "T") for i in range(20)], "doc_id long, lang string, text string")
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    assert merkle_manifest(docs.limit(0), leaf).count() == 0
    changed = row_digest(F.col("doc_id"), F.lower("text"))
    rows = merkle_manifest(docs.withColumn("changed", changed), leaf, carry=["changed"])
    assert rows.where(folded_root(F.col("changed"), F.col("proof")) == F.col("root")).count() == 0
