"""Merkle manifests against a plain tree."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from tabtext.llm import merkle, reports


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(*fields):
    return _hash(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(leaves, fanout=2):
    """Root, and per leaf the steps (before, after) up to it."""
    proofs, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(a, min(a + fanout, len(level))) for a in range(0, len(level), fanout)]
        for run in runs:
            for node in run:
                step = "".join(level[j] for j in run if j < node), "".join(level[j] for j in run if j > node)
                for leaf in members[node]:
                    proofs[leaf].append(step)
        members = [[x for node in run for x in members[node]] for run in runs]
        level = [_hash(*[level[j] for j in run]) for run in runs]
    return level[0], proofs


def _manifest(rows, fanout=2):
    """(group, leaf) -> subroot, root and steps, for rows of (group, id, leaf)."""
    groups = {}
    for group, _, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append(leaf)
    trees = {g: _tree(leaves, fanout) for g, leaves in groups.items()}
    root, above = _tree([subroot for subroot, _ in trees.values()], fanout)
    return {
        (g, leaf): (subroot, root, proof + up)
        for (g, (subroot, proofs)), up in zip(trees.items(), above)
        for leaf, proof in zip(groups[g], proofs)
    }


@pytest.mark.parametrize(("fanout", "digits"), [(2, 2), (3, 1), (2, 8)])
def test_proofs_equal_those_of_a_plain_tree(spark, fanout, digits):
    sizes = {None: 5, "": 1, "en": 41, "é": 2, "z": 16, "Z": 17}
    rows = [(g, i * 7 % 41 if i else None, _hash(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    rows += [("z", 3, _hash("another with this id"))]
    records = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, doc_id int, leaf string, tree string, size int").repartition(3)
    proven = merkle.prove_records(records, fanout=fanout, digits=digits)
    assert proven.columns == [*records.columns, "subroot", "root", "proof"]
    folded = merkle.fold_proof(F.col("leaf"), F.col("proof")).alias("folded")
    found = proven.select("*", folded).collect()
    want = _manifest(rows, fanout)
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) == want[r["lang"], r["leaf"]]
        assert r["folded"] == r["root"]


def test_one_record_and_none(spark):
    records = spark.createDataFrame([(1, None, "ab")], "doc_id int, lang string, leaf string")
    row = merkle.prove_records(records).first()
    assert (row["subroot"], row["root"], row["proof"]) == ("ab", "ab", [])
    assert merkle.prove_records(records.limit(0)).count() == 0


def test_altered_documents_fail(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    leaves = {d["doc_id"]: _record(d["doc_id"], d["source"], d["lang"], d["n_chars"], d["text"]) for d in docs}
    want = _manifest([(d["lang"], d["doc_id"], leaves[d["doc_id"]]) for d in docs])
    rows = {r["doc_id"]: r for r in reports.document_manifest(spark, folder).collect()}
    assert len(rows) == len(docs)
    for d in docs:
        row, (subroot, root, steps) = rows[d["doc_id"]], want[d["lang"], leaves[d["doc_id"]]]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaves[d["doc_id"]], subroot, root)
        assert row["proof_sha256"] == _hash(*[part for step in steps for part in step])
        altered = zlib.crc32(str(d["doc_id"]).encode()) % 7 == 0 and d["n_chars"] is not None
        assert row["verified"] is not altered and (row["folded_root"] == root) is not altered
