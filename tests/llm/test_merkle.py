"""The Merkle manifest against trees built in plain Python. All documents are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from airlens.llm.merkle import check_documents, leaf_digest

SCHEMA = "doc_id long, lang string, leaf string, received string, root int, at string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree and each leaf's siblings, nearest first."""
    beside: list[list[str]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, covered = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for i in range(len(run)):
                for leaf in under[start + i]:
                    beside[leaf] += run[:i] + run[i + 1 :]
            parents.append(digest(*run))
            covered.append([leaf for u in under[start : start + 8] for leaf in u])
        nodes, under = parents, covered
    return nodes[0], beside


def manifest(rows: list[tuple]) -> tuple[str, dict]:
    groups: dict = {}
    for doc, lang, leaf, *_ in rows:
        groups.setdefault(lang, []).append((doc is not None, doc or 0, leaf))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in langs}
    root, beside = tree([tops[g][0] for g in langs])
    out = {}
    for at, g in enumerate(langs):
        for (_, doc, leaf), siblings in zip(sorted(groups[g]), tops[g][1]):
            out.setdefault((g, doc, leaf), []).append((tops[g][0], digest(*siblings, *beside[at])))
    return root, out


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("sizes", [{"en": 530, "de": 65, "fr": 1, None: 9, "": 8}, {"en": 1}, {"en": 64}])
def test_manifest_matches_plain_trees(spark, levels, sizes):
    rows = [
        (i, lang, digest(f"{lang} {i}"), digest(f"{lang} {i}", "!" * (i % 3 == 0)), 1, "clash")
        for lang, n in sizes.items() for i in range(n)
    ]
    rows += [rows[0], (None, "en", digest("no id"), None, 1, "clash")] if len(rows) > 100 else []
    random.Random(5).shuffle(rows)
    root, want = manifest(rows)
    got: dict = {}
    for r in check_documents(
        spark.createDataFrame(rows, SCHEMA).withColumn("group_of", F.col("lang")), group="group_of", levels_per_task=levels
    ).collect():
        assert r.root == root
        got.setdefault(r.leaf, []).append((r.subroot, r.proof_sha256))
        changed = r.doc_id is None or r.doc_id % 3 == 0
        assert r.verified == (not changed) == (r.folded_root == root)
        assert (r.folded_root is None) == (r.doc_id is None)
    assert {k: sorted(v) for k, v in got.items()} == {leaf: sorted(v) for (_, _, leaf), v in want.items()}


def test_leaves_tell_null_from_empty_and_count_bytes(spark):
    rows = spark.createDataFrame([(1, "é:"), (2, None), (3, "")], "a long, b string")
    got = [r[0] for r in rows.orderBy("a").select(leaf_digest([F.col("a"), F.col("b")])).collect()]
    assert got == [digest("1:13:é:"), digest("1:2-"), digest("1:30:")]


def test_an_empty_table_has_no_manifest(spark):
    assert check_documents(spark.createDataFrame([], SCHEMA)).count() == 0
