"""Random forests on a binned table, all trees grown together.

Every feature becomes one byte, the number of its quantile bin, and the rows lie in
blocks of bounded size. Each tree level is one pass over the blocks. A task sorts its
rows into the open nodes and counts, per node and tried feature, the rows and the sum
of the target in each bin. These counts are added up per tree and searched for the best
splits on the executors; only the splits come back.

The target is rounded to as many binary digits as leave all sums exact, so that the
same rows and seed give the same trees in whatever order the blocks are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.boosting import BLOCK_SCHEMA, MODEL_SCHEMA, Tree, block_arrays, pack_blocks, saved_trees

BINS = 32
BLOCK_ROWS = 750_000
#: Blocks of a small table, so that several tasks share it.
MIN_BLOCKS = 12
CHUNK = 2**16
#: How often a row is drawn into a tree's sample with replacement: Poisson counts by a random 16-bit number.
_DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(8)]), (np.arange(2**16) + 0.5) / 2**16)


@dataclass(frozen=True)
class ForestParams:
    """Parameters of a forest; without ``bootstrap`` every tree learns from all rows."""

    n_trees: int = 100
    max_depth: int = 10
    #: Features tried at a split.
    tried: int = 9
    bootstrap: bool = True
    min_samples_leaf: int = 1
    seed: int = 42


def _open_nodes(params: ForestParams, tree: int, level: int, nodes: np.ndarray, n_features: int) -> np.ndarray:
    """The features that each open node tries, ``[node, choice]``."""
    order = np.random.default_rng([params.seed, tree, level]).random((len(nodes), n_features))
    return order.argsort(axis=1)[:, : min(params.tried, n_features)]


def node_counts(
    codes: np.ndarray, value: np.ndarray, weight: np.ndarray | None, tree: Tree, nodes: np.ndarray, tried: np.ndarray
) -> np.ndarray:
    """Rows and target sums, ``[2, choice, node, bin]``, of the open nodes; rows count ``weight`` times."""
    flat, n = codes.reshape(-1), codes.shape[1]
    slot = np.full(tree.nodes, -1)
    slot[nodes] = np.arange(len(nodes))
    start, size = np.maximum(tree.feature, 0).astype(np.int64) * n, len(nodes) * BINS
    columns = np.ascontiguousarray(tried.T) * n
    out = np.zeros((2, len(columns), size))
    for first in range(0, n, CHUNK):
        rows = np.arange(first, min(n, first + CHUNK))
        if weight is not None:
            rows = rows[weight[first : first + CHUNK] > 0]
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(tree.levels):
            node = tree.left.take(node) + (flat.take(start.take(node) + rows) > tree.bin.take(node))
        at = slot.take(node)
        rows, at = rows[at >= 0], at[at >= 0]
        times = None if weight is None else weight.take(rows).astype(float)
        total = value.take(rows) if times is None else value.take(rows) * times
        cell = at * BINS
        for j, column in enumerate(columns):
            where = cell + flat.take(column.take(at) + rows)
            out[0, j] += np.bincount(where, times, size)
            out[1, j] += np.bincount(where, total, size)
    return out.reshape(2, len(columns), -1, BINS)


def best_splits(found: np.ndarray, min_samples_leaf: int) -> np.ndarray:
    """Per node ``gain, choice, bin``, then row count and target sum of the left and of the right side; gain 0 for none."""
    left = found.cumsum(axis=3)
    whole, left = left[..., -1:], left[..., :-1]
    (left_n, left_sum), (right_n, right_sum) = left, whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_sum**2 / left_n + right_sum**2 / right_n
        before = np.nan_to_num(whole[1, 0, :, 0] ** 2 / whole[0, 0, :, 0])
    gain[(left_n < max(1, min_samples_leaf)) | (right_n < max(1, min_samples_leaf))] = -np.inf
    by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
    choice, code = np.divmod(by_node.argmax(axis=1), BINS - 1)
    node = np.arange(len(by_node))
    gained = by_node.max(axis=1) - before
    # What rounding alone can gain is no gain.
    gained = np.where(gained > 1e-12 * before, gained, 0.0)
    return np.stack([gained, choice, code, *[s[choice, node, code] for s in (left_n, left_sum, right_n, right_sum)]], axis=1)


def split_nodes(
    tree: Tree, nodes: np.ndarray, tried: np.ndarray, found: np.ndarray, min_samples_leaf: int
) -> tuple[Tree, np.ndarray]:
    """The tree with its open nodes split, and the children that may be split in turn."""
    split = np.flatnonzero(found[:, 0] > 0)
    out = Tree(tree.nodes + 2 * len(split))
    for name in ("feature", "bin", "left", "value", "gain"):
        getattr(out, name)[: tree.nodes] = getattr(tree, name)[: tree.nodes]
    gain, choice, code, left_n, left_sum, right_n, right_sum = found[split].T
    parent, child = nodes[split], tree.nodes + 2 * np.arange(len(split))
    out.feature[parent], out.bin[parent], out.left[parent] = tried[split, choice.astype(int)], code, child
    out.gain[parent] = gain
    out.value[child], out.value[child + 1] = left_sum / left_n, right_sum / right_n
    out.nodes, out.levels = tree.nodes + 2 * len(split), tree.levels + 1
    least = 2 * max(1, min_samples_leaf)
    return out, np.sort(np.concatenate([child[left_n >= least], child[right_n >= least] + 1]))


def bin_ends(laid_out: DataFrame, names: Sequence[str]) -> list[list[float]]:
    """Upper ends of all bins but the last, near even quantiles; the same partitions give the same ends.

    Of every partition and column, a thousand evenly spaced values stand for all.
    """

    def spaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        n = table.num_rows
        at = ((np.arange(min(n, 1000)) + 0.5) * (n / min(n, 1000))).astype(np.int64)
        for i, name in enumerate(names):
            yield pa.RecordBatch.from_pydict({
                "feature": np.full(len(at), i), "value": np.sort(table[name].to_numpy())[at],
                "stands_for": np.full(len(at), n * 1000 // len(at)),
            })

    sample = laid_out.select(*names).mapInArrow(spaced, "feature bigint, value double, stands_for bigint")
    shares = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    found = sample.groupBy("feature").agg(F.percentile("value", shares, F.col("stands_for")).alias("ends")).collect()
    return [r.ends for r in sorted(found, key=lambda r: r.feature)]


def fit_forest(
    rows: DataFrame, params: ForestParams, features: Sequence[str], target: str, key: str = "id", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Fit a forest on ``rows``, whose features have no missing values.

    Returns one row in the form that ``airlens.operators.boosting.predict`` reads: about the
    mean target, and trees whose values add up to the forest's distance from it.
    """
    spark, names = rows.sparkSession, [f"f{i}" for i in range(len(features))]
    n_rows = rows.count()
    if not n_rows:
        return spark.createDataFrame([], MODEL_SCHEMA)
    n_blocks = max(MIN_BLOCKS, math.ceil(n_rows / block_rows))
    laid_out = rows.select(
        key, F.lit(0).alias("part"), F.col(target).cast("double").alias("target"),
        *[F.col(f).cast("double").alias(name) for f, name in zip(features, names)],
    ).repartition(n_blocks, key).sortWithinPartitions(key).persist(StorageLevel.MEMORY_AND_DISK)
    known = laid_out.agg(F.avg("target").alias("mean"), F.min("target").alias("low"), F.max("target").alias("high")).first()
    # The last digits of a mean depend on the order of its rows.
    middle = float(f"{known.mean:.6g}")
    edges = [np.unique(found) for found in bin_ends(laid_out, names)]
    blocks = laid_out.mapInArrow(pack_blocks(names, edges), BLOCK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    _, power = math.frexp(max(known.high - middle, middle - known.low))
    scale = math.ldexp(1.0, 50 - (8 * n_rows).bit_length() - power)

    def one_level(trees: dict[int, Tree], wanted: dict[int, tuple[np.ndarray, np.ndarray]]):
        def count(held: Iterator) -> Iterator[tuple[int, np.ndarray]]:
            for row in held:
                codes, targets, _ = block_arrays(row.asDict())
                value = np.rint((targets - middle) * scale)
                for t, (nodes, tried) in wanted.items():
                    drawn = np.random.default_rng([params.seed, t, row["block"]])
                    weight = _DRAWN.take(drawn.integers(0, 2**16, len(value), np.uint16)) if params.bootstrap else None
                    yield t, node_counts(codes, value, weight, trees[t], nodes, tried)

        return count

    trees = {t: Tree(1) for t in range(params.n_trees)}
    active = {t: np.zeros(1, dtype=np.int64) for t in trees}
    try:
        for level in range(params.max_depth):
            wanted = {t: (nodes, _open_nodes(params, t, level, nodes, len(names))) for t, nodes in active.items() if len(nodes)}
            if not wanted:
                break
            sums = blocks.rdd.mapPartitions(one_level(trees, wanted)).reduceByKey(np.add, min(len(wanted), 4 * MIN_BLOCKS))
            for t, found in sums.mapValues(lambda s: best_splits(s, params.min_samples_leaf)).collect():
                trees[t], active[t] = split_nodes(trees[t], *wanted[t], found, params.min_samples_leaf)
    finally:
        blocks.unpersist()
        laid_out.unpersist()
    for tree in trees.values():
        tree.value /= scale * params.n_trees
    fitted = (0, None, n_rows, 0, None, None, middle, [0.0] * len(names), saved_trees(trees.values(), edges))
    return spark.createDataFrame([fitted], MODEL_SCHEMA, verifySchema=False)
