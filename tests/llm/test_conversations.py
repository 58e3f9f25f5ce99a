"""Formatting of reply trees against a walk from every last reply. All messages are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from airlens.llm.conversations import format_reply_trees, format_threads, read_back

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, path string, kept int"


def walked(rows: list[tuple]) -> dict:
    """Tree to its paths, best first, each as (mean score, turns)."""
    trees: dict = {}
    for tree, message, parent, role, text, score, *_ in rows:
        trees.setdefault(tree, {})[message] = (parent, role or "", text or "", score or 0.0)
    out = {}
    for tree, said in trees.items():
        answered = {parent for parent, *_ in said.values()}
        paths = []
        for leaf in set(said) - answered:
            path, at = [], leaf
            while at in said:
                path.append(said[at])
                at = said[at][0]
            path.reverse()
            paths.append((-sum(p[3] for p in path) / len(path), leaf, [(r, t) for _, r, t, _ in path]))
        out[tree] = [(-score, turns) for score, _, turns in sorted(paths)]
    return out


def random_trees(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for tree in range(12):
        for message in range(draw.randint(1, 40)):
            parent = draw.randrange(message) if message and draw.random() < 0.97 else None
            text = draw.choice(["plain", "", None, "<|end|>\n", "a <|start|>user<|message|> b", "<\\|end|>", "é <", "\\"])
            rows.append((tree, message * 3, None if parent is None else parent * 3,
                         draw.choice(["user", "assistant", "system", None]), text,
                         draw.choice([None, 0.5, 1.0, 2.0]), "clash", 1))
    return rows


def test_every_branch_matches_a_walk_and_reads_back(spark):
    rows = random_trees(3)
    got: dict = {}
    for r in read_back(format_reply_trees(spark.createDataFrame(rows, SCHEMA), branches=1000)).collect():
        got.setdefault(r.tree, []).append((r.branch, r.score, [tuple(t) for t in r.turns], r.learned))
    want = walked(rows)
    assert set(got) == set(want)
    for tree, branches in got.items():
        branches.sort()
        assert [b[0] for b in branches] == list(range(1, len(want[tree]) + 1))
        for (_, score, turns, learned), (want_score, want_turns) in zip(branches, want[tree]):
            assert score == pytest.approx(want_score)
            assert turns == want_turns
            assert learned == [t for r, t in want_turns if r == "assistant"]


def test_best_branch_ring_orphan_repeated_id_and_null_tree(spark):
    rows = [
        (1, 0, None, "user", "q", 0.0), (1, 1, 0, "assistant", "bad", 1.0), (1, 2, 0, "assistant", "good", 5.0),
        (1, 2, 0, "assistant", "good", 5.0),  # a repeated row
        (2, 0, 1, "user", "ring", 1.0), (2, 1, 0, "user", "ring", 1.0), (2, 2, 1, "user", "beside the ring", 1.0),
        (3, 5, 99, "user", "answers an unknown message", 1.0),
        (None, 0, None, "user", "no tree", None), (None, 1, 0, "assistant", "reply", None),
    ]
    df = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    got = {r.tree: [t.text for t in r.turns] for r in read_back(format_reply_trees(df)).collect()}
    assert got == {1: ["q", "good"], 3: ["answers an unknown message"], None: ["no tree", "reply"]}


def test_threads_keep_every_row_in_turn_order(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", f"text {t} <|") for t in range(70)]
    rows += [(1, 3, "assistant", "text 3 <|"), (1, None, None, None), (2, 0, "user", "")]
    draw = random.Random(1)
    draw.shuffle(rows)
    got = {r.tree: r for r in read_back(
        format_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    ).collect()}
    want = sorted((t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == 1)
    assert [tuple(t) for t in got[1].turns] == [(r, x) for _, _, r, x in want]
    assert got[1].n_turns == 72 and got[2].n_turns == 1 and got[2].loss_spans == []
    for span in got[1].loss_spans:
        assert got[1].text.encode()[span.start : span.start + span.length].startswith(b"text ")


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert format_reply_trees(empty).count() == 0
    turns = empty.select(F.col("tree_id").alias("conv_id"), F.col("message_id").alias("turn"), "role", "text")
    assert format_threads(turns).count() == 0
