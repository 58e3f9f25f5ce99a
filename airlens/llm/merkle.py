"""Merkle manifest of a dataset: one digest that covers every document, and proofs for each.

Every document is a leaf. Leaves of one group (say, a language) stand in key
order; eight consecutive nodes become the digest of their joined hex digests,
level by level, until one is left: the group's subroot. Subroots, in the order of
their groups, give the root in the same way.

The trees are built in blocks. A task takes a block of ``8 ** levels_per_task``
consecutive nodes, works out the levels inside it and hands on one digest, so each
pass leaves 4096 times fewer nodes and no task ever holds more than one block,
however large a group is. On the way back every block learns the runs between it
and the root.

Checking a received copy of a document folds its new leaf up to the root. A parent
keeps a copy of its hash state before each child, so folding resumes the state at
the changed child and hashes only the new digest and the siblings to its right.

Defined results: a null value has a leaf text of its own, different from an empty
text; null groups and keys come first; rows with one key stand in the order of
their leaves, and repeated rows are leaves of their own; other columns are not
read; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.common import materialise
from airlens.operators.ranking import row_index
from airlens.operators.sizing import broadcast_if_small

CHILDREN = 8
HEX = 64  # characters of a digest
LEVELS_PER_TASK = 4
BRANCH = "slots array<int>, runs array<string>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def depth(nodes: int) -> int:
    """Levels between ``nodes`` nodes and the one on top of them."""
    levels = 0
    while nodes > 1:
        nodes = -(-nodes // CHILDREN)
        levels += 1
    return levels


def runs_by_level(digests: list[bytes], levels: int) -> tuple[list[list[bytes]], bytes]:
    """The joined digests of every run, level by level, and the digest on top."""
    found = []
    for _ in range(levels):
        runs = [b"".join(digests[i : i + CHILDREN]) for i in range(0, len(digests), CHILDREN)]
        found.append(runs)
        digests = [hashlib.sha256(r).hexdigest().encode() for r in runs]
    return found, digests[0]


def _block(table: pa.Table, levels_per_task: int) -> tuple[pa.Table, list[list[bytes]], bytes]:
    """A block's rows in order, its runs by level and its top digest."""
    table = table.sort_by("at")
    levels = min(levels_per_task, depth(table["nodes"][0].as_py()))
    return table, *runs_by_level([d.encode() for d in table["digest"].to_pylist()], levels)


def _with_block(nodes: DataFrame, levels_per_task: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / CHILDREN**levels_per_task))


def _layers(nodes: DataFrame, levels_per_task: int) -> list[DataFrame]:
    """``nodes`` and the tops of its blocks, then the tops of their blocks, until each tree has one node.

    Rows are ``(tree, at, digest, nodes)``: a node's tree, its place there and how many the tree has.
    """

    def top(table: pa.Table) -> pa.Table:
        tree, block, count = (table[c][0].as_py() for c in ("tree", "block", "nodes"))
        digest = _block(table, levels_per_task)[2].decode()
        left = -(-count // CHILDREN**levels_per_task)
        return pa.table({"tree": [tree], "at": [block], "digest": [digest], "nodes": [left]})

    layers = [nodes]
    while (layers[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        rows = _with_block(layers[-1].select("tree", "at", "digest", "nodes"), levels_per_task)
        tops = rows.groupBy("tree", "block").applyInArrow(top, "tree long, at long, digest string, nodes long")
        layers.append(materialise(tops))
    return layers


def _descend(nodes: DataFrame, above: DataFrame, levels_per_task: int) -> DataFrame:
    """The branch of every node: its place in each run up to the root, and those runs."""

    def branches(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, levels, _ = _block(table, levels_per_task)
        slots, runs = upper["slots"][0].as_py(), upper["runs"][0].as_py()
        texts = [[r.decode() for r in level] for level in levels]
        out_slots, out_runs = [], []
        for i in range(table.num_rows):
            steps = [divmod(i // CHILDREN**k, CHILDREN) for k in range(len(levels))]
            out_slots.append([slot for _, slot in steps] + slots)
            out_runs.append([texts[k][run] for k, (run, _) in enumerate(steps)] + runs)
        return pa.table({
            "tree": table["tree"], "at": table["at"], "digest": table["digest"],
            "slots": pa.array(out_slots, pa.list_(pa.int32())), "runs": pa.array(out_runs, pa.list_(pa.string())),
        })

    blocks = _with_block(nodes.select("tree", "at", "digest", "nodes"), levels_per_task).groupBy("tree", "block")
    return materialise(
        blocks.cogroup(above.select("tree", F.col("at").alias("block"), "slots", "runs").groupBy("tree", "block"))
        .applyInArrow(branches, f"tree long, at long, digest string, {BRANCH}")
    )


def _branches_above(layers: list[DataFrame], top: DataFrame, levels_per_task: int) -> DataFrame:
    """Branches of the blocks of ``layers[0]``, from ``top``, the branches of the trees' last nodes."""
    for layer in reversed(layers[1:-1]):
        top = _descend(layer, top, levels_per_task)
    return top


def resumable(run: bytes) -> list:
    """Copies of a parent's hash state, each taken before one of its children."""
    state, kept = hashlib.sha256(), []
    for i in range(0, len(run), HEX):
        kept.append(state.copy())
        state.update(run[i : i + HEX])
    return kept


def fold(digest: bytes, branch: Iterable[tuple[int, bytes, list]]) -> bytes:
    """The root that ``digest`` leads to: at each parent, its state before the child goes on from there."""
    for slot, run, states in branch:
        state = states[slot].copy()
        state.update(digest)
        state.update(run[HEX * (slot + 1) :])
        digest = state.hexdigest().encode()
    return digest


def siblings(branch: Iterable[tuple[int, bytes, list]]) -> bytes:
    return b"".join(run[: HEX * slot] + run[HEX * (slot + 1) :] for slot, run, _ in branch)


def check_documents(
    leaves: DataFrame,
    *,
    key: str = "doc_id",
    group: str = "lang",
    leaf: str = "leaf",
    received: str = "received",
    levels_per_task: int = LEVELS_PER_TASK,
) -> DataFrame:
    """The manifest of all leaves, and whether each document's received copy leads to its root.

    ``leaf`` is the digest of a document as published, ``received`` that of the
    copy to check. Returns ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of all siblings on the way to the root), ``folded_root``
    and ``verified``.
    """
    rows = materialise(leaves.select(
        F.col(key).alias("key"), F.col(group).alias("group"), F.col(leaf).alias("digest"),
        F.col(received).alias("received"),
    ))
    count, cores = rows.count(), leaves.sparkSession.sparkContext.defaultParallelism
    size = min(1_000_000, max(10_000, math.ceil(count / (2 * cores))))
    placed = row_index(rows, ["group", "key", "digest"], "row", rows_per_partition=size)
    groups = placed.groupBy("group").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("nodes"))
    trees = row_index(groups, ["group"], "tree").select(
        F.col("group").alias("_group"), F.col("tree").cast("long"), "first", "nodes"
    )
    nodes = placed.join(broadcast_if_small(trees), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("row") - F.col("first")).alias("at"), "digest", "nodes", "key", "received"
    )
    layers = _layers(nodes, levels_per_task)
    subroots = layers[-1].select(F.col("tree").alias("at"), "digest")
    if len(layers) == 1:
        subroots = materialise(subroots)
    over = _layers(
        subroots.select(F.lit(0).cast("long").alias("tree"), "at", "digest", F.lit(subroots.count()).alias("nodes")),
        levels_per_task,
    )
    root = over[-1].first()
    root = root["digest"] if root else None
    no_runs = F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs")
    top = over[-1].select("tree", "at", *no_runs)
    if len(over) > 1:
        top = _descend(over[0], _branches_above(over, top, levels_per_task), levels_per_task)
    by_tree = top.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "slots", "runs")
    above = _branches_above(layers, by_tree, levels_per_task).join(
        broadcast_if_small(subroots.select(F.col("at").alias("tree"), F.col("digest").alias("subroot"))), "tree"
    )

    def check(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, levels, _ = _block(table, levels_per_task)
        states = [[resumable(run) for run in level] for level in levels]
        shared = [
            (slot, run.encode(), resumable(run.encode()))
            for slot, run in zip(upper["slots"][0].as_py(), upper["runs"][0].as_py())
        ]
        shared_siblings = siblings(shared)
        proofs, roots = [], []
        for i, digest in enumerate(table["received"].to_pylist()):
            branch = []
            for k, level in enumerate(levels):
                run, slot = divmod(i // CHILDREN**k, CHILDREN)
                branch.append((slot, level[run], states[k][run]))
            proofs.append(hashlib.sha256(siblings(branch) + shared_siblings).hexdigest())
            roots.append(None if digest is None else fold(fold(digest.encode(), branch), shared).decode())
        same = [upper["subroot"][0].as_py()] * table.num_rows
        return pa.table({
            "key": table["key"], "leaf": table["digest"], "subroot": pa.array(same, pa.string()),
            "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()),
        })

    key_type = leaves.schema[key].dataType.simpleString()
    return (
        _with_block(nodes, levels_per_task).groupBy("tree", "block")
        .cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block"))
        .applyInArrow(check, f"key {key_type}, leaf string, subroot string, proof_sha256 string, folded_root string")
        .select(
            F.col("key").alias(key), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
            F.coalesce(F.col("folded_root") == F.lit(root).cast("string"), F.lit(False)).alias("verified"),
        )
    )
