"""Histogram gradient boosting of many models on one binned table.

Cross-validation and parameter searches fit the same rows again and again. Here
the rows are binned once: every feature becomes one byte, the number of its
quantile bin. The table is laid out in blocks of up to ``BLOCK_ROWS`` rows, and
all models read these blocks.

* Missing values count as the median bin of a model's own training rows. One pass
  counts the bins of every part of the table; a model's training rows are the
  total minus its held-out part.
* A tree level needs, per open node, feature and bin, the sum of the residuals and
  the number of rows. If the rows fit one block, a task grows a whole model, since
  there is nothing to merge, and the models run side by side.
* Otherwise all models grow together: each level is one pass over the blocks, whose
  histograms are added up per model and searched for the best splits. The residuals
  stay in the blocks.
* Of two children only the one with fewer rows is counted; the other has the rest of
  its parent's rows.

Both ways grow the same trees, with the functions below. Trees are grown level by
level, the best splits first, until they have ``max_leaf_nodes`` leaves.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airlens.session import checkpoint_dir

BLOCK_ROWS = 1_000_000
BINS = 256
MISSING = BINS - 1
#: Trees between two checkpoints of the residuals, when models grow in passes.
TREES_PER_CHECKPOINT = 50
#: Rows handled at a time, so that what is made of them stays in the processor's cache.
CHUNK = 2**15
#: Nodes whose splits are weighed at a time.
NODES_AT_ONCE = 32
#: Histograms of a pass up to this size are added up on the driver, larger ones on the executors first.
GATHERED_BYTES = 64_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Parameters of one model; the defaults are those of the main model."""

    learning_rate: float = 0.054
    max_leaf_nodes: int = 43
    min_samples_leaf: int = 67
    max_iter: int = 365
    l2_regularization: float = 0.0
    #: Shares of rows and of features that each tree sees.
    subsample: float = 1.0
    colsample: float = 1.0
    max_depth: int | None = None
    seed: int = 42

    @property
    def levels(self) -> int:
        """Levels that a tree may have: by default two more than its leaves need."""
        return self.max_depth or math.ceil(math.log2(max(2, self.max_leaf_nodes))) + 2

    def features_of(self, turn: int, n_features: int) -> np.ndarray:
        """The features that tree ``turn`` may split on."""
        wanted = max(1, round(self.colsample * n_features))
        if wanted >= n_features:
            return np.arange(n_features)
        return np.sort(np.random.default_rng([self.seed, turn]).permutation(n_features)[:wanted])

    def rows_of(self, turn: int, block: int, n: int) -> np.ndarray:
        """Which of a block's rows tree ``turn`` learns from."""
        if self.subsample >= 1:
            return np.ones(n, dtype=bool)
        return np.random.default_rng([self.seed, turn, block]).random(n) < self.subsample


@dataclass(frozen=True)
class ModelSpec:
    """A model to fit on all rows but those of the part ``held_out`` (none: on all rows)."""

    params: BoostingParams = BoostingParams()
    held_out: int | None = None


MODEL_SCHEMA = (
    "model int, held_out int, n_train bigint, n_test bigint, train_rmse double, test_rmse double, base double, "
    "fills array<double>, trees array<struct<feature:array<int>,threshold:array<double>,left:array<int>,value:array<double>,gain:array<double>>>"
)


class Tree:
    """Nodes in the order of their making; the right child follows the left one.

    A leaf leads to itself, as no bin lies above its ``bin``.
    """

    def __init__(self, size: int):
        self.feature = np.full(size, -1, dtype=np.int32)
        self.bin = np.full(size, MISSING, dtype=np.int32)
        self.left = np.arange(size)
        self.value = np.zeros(size)
        self.gain = np.zeros(size)
        self.nodes = 1
        self.levels = 0

    def step(self, codes: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Rows one level further down; rows at a leaf stay."""
        flat, n = codes.reshape(-1), codes.shape[1]
        starts, out = np.maximum(self.feature, 0).astype(np.int64) * n, np.empty_like(node)
        for first in range(0, n, CHUNK):
            at = node[first : first + CHUNK]
            code = flat.take(starts.take(at) + np.arange(first, first + len(at)))
            out[first : first + CHUNK] = self.left.take(at) + (code > self.bin.take(at))
        return out

    def leaf_of(self, codes: np.ndarray) -> np.ndarray:
        node = np.zeros(codes.shape[1], dtype=np.int64)
        for _ in range(self.levels):
            node = self.step(codes, node)
        return node


def histograms(
    codes: np.ndarray, residual: np.ndarray, node: np.ndarray, used: np.ndarray, active: Sequence[int]
) -> np.ndarray:
    """Residual sums and row counts, ``[2, feature, active node, bin]``, over the rows in ``used``.

    Residuals are rounded to as many binary digits as leave their sums exact, nine decimal
    ones for a million rows. What is left of a node without one of its children is then exact
    too, and equally good splits stay equal.
    """
    slot = np.full(int(max(node.max(initial=0), max(active))) + 1, -1)
    slot[list(active)] = np.arange(len(active))
    at = np.where(used, slot.take(node), -1)
    rows = np.flatnonzero(at >= 0)
    _, power = np.frexp(max(residual.max(initial=0), -residual.min(initial=0)))
    scale, size = np.ldexp(1.0, 52 - len(residual).bit_length() - int(power)), len(active) * BINS
    out, every = np.zeros((2, len(codes), size)), len(rows) == len(node)
    for first in range(0, len(rows), CHUNK):
        some = rows[first : first + CHUNK]
        start, weight = at.take(some) * BINS, np.rint(residual.take(some) * scale)
        for f, code in enumerate(codes[:, first : first + CHUNK] if every else codes.take(some, axis=1)):
            cell = start + code
            out[0, f] += np.bincount(cell, weight, size)
            out[1, f] += np.bincount(cell, minlength=size)
    out[0] /= scale
    return out.reshape(2, len(codes), -1, BINS)


def best_splits(found: np.ndarray, params: BoostingParams) -> np.ndarray:
    """Per node ``gain, feature, bin``, then sum and count of the left and of the right side."""
    if found.shape[2] > NODES_AT_ONCE:
        parts = range(0, found.shape[2], NODES_AT_ONCE)
        return np.concatenate([best_splits(found[:, :, i : i + NODES_AT_ONCE], params) for i in parts])
    left = found.cumsum(axis=3)
    total = left[:, :, :, -1:]
    left = left[:, :, :, :-1]
    (left_sum, left_n), (right_sum, right_n) = left, total - left
    allowed = (left_n >= params.min_samples_leaf) & (right_n >= params.min_samples_leaf)
    # Only the allowed splits are weighed: with large leaves they are few.
    at = np.nonzero(allowed)
    penalty = params.l2_regularization + 1e-12
    gain = np.full(allowed.shape, -np.inf)
    gain[at] = left_sum[at] ** 2 / (left_n[at] + penalty) + right_sum[at] ** 2 / (right_n[at] + penalty)
    bins = gain.argmax(axis=2)
    by_feature = np.take_along_axis(gain, bins[:, :, None], axis=2)[:, :, 0]
    f, node = by_feature.argmax(axis=0), np.arange(gain.shape[1])
    b = bins[f, node]
    whole = total[0, 0, :, 0] ** 2 / (total[1, 0, :, 0] + penalty)
    sides = [side[f, node, b] for side in (left_sum, left_n, right_sum, right_n)]
    return np.stack([by_feature[f, node] - whole, f, b, *sides], axis=1)


def grow(params: BoostingParams, features: np.ndarray) -> Generator[tuple[Tree, list[int]], np.ndarray, Tree]:
    """Grow one tree on ``features``: yields the nodes to count, is sent their histograms, and returns the tree."""
    tree = Tree(2 * params.max_leaf_nodes)
    active, leaves = [0], 1
    sums = yield tree, active
    for level in range(params.levels):
        found = best_splits(sums, params)
        order = [i for i in np.argsort(-found[:, 0], kind="stable") if found[i, 0] > 1e-9]
        order = order[: params.max_leaf_nodes - leaves]
        families = []
        for i in sorted(order):
            gain, feature, code, *sides = found[i]
            node, left = active[i], tree.nodes
            tree.feature[node], tree.bin[node], tree.left[node] = features[int(feature)], code, left
            tree.gain[node] = gain
            opened = []
            for child, total, n in ((left, sides[0], sides[1]), (left + 1, sides[2], sides[3])):
                tree.value[child] = params.learning_rate * total / (n + params.l2_regularization)
                if n >= 2 * params.min_samples_leaf:
                    opened.append(child)
            if opened:
                families.append((i, left if sides[1] <= sides[3] else left + 1, opened))
            tree.nodes += 2
        leaves += len(order)
        tree.levels += bool(order)
        if not families or leaves >= params.max_leaf_nodes or level + 1 == params.levels:
            break
        counted = yield tree, [smaller for _, smaller, _ in families]
        active = [child for _, _, opened in families for child in opened]
        sums = np.stack([
            counted[:, :, k] if child == smaller else sums[:, :, i] - counted[:, :, k]
            for k, (i, smaller, opened) in enumerate(families) for child in opened
        ], axis=2)
    return tree


def fit_block(codes: np.ndarray, residual: np.ndarray, used: np.ndarray, params: BoostingParams) -> list[Tree]:
    """Boost on one block; ``residual`` ends as what the trees leave unexplained."""
    trees = []
    for turn in range(params.max_iter if used.any() else 0):
        features, sampled = params.features_of(turn, len(codes)), used & params.rows_of(turn, 0, len(residual))
        growth = grow(params, features)
        tree, wanted = next(growth)
        trees.append(tree)
        if sampled.sum() < 2 * params.min_samples_leaf:
            continue  # too few rows for any split
        node = np.zeros(len(residual), dtype=np.int64)
        seen = codes if len(features) == len(codes) else codes[features]
        while wanted:
            try:
                _, wanted = growth.send(histograms(seen, residual, node, sampled, wanted))
            except StopIteration:
                wanted = []
            node = tree.step(codes, node)
        residual -= tree.value.take(node)
    return trees


def bin_edges(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Upper ends of all bins but the last, at even quantiles of each feature."""
    shares = [i / (MISSING - 1) for i in range(MISSING - 1)]
    return [np.unique(np.array(found, dtype=float)) for found in rows.approxQuantile(list(features), shares, 1e-3)]


BLOCK_SCHEMA = "block int, n bigint, codes binary, target binary, part binary"


def _one_row(values: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], schema=schema)


def pack_blocks(features: Sequence[str], edges: list[np.ndarray]):
    """Turn a partition into one row: bin codes by feature, targets and parts, each as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        codes = np.empty((len(features), table.num_rows), dtype=np.uint8)
        for f, name in enumerate(features):
            values = table[name].to_numpy()
            codes[f] = np.where(np.isnan(values), MISSING, np.searchsorted(edges[f], values))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "n": pa.array([table.num_rows], pa.int64()),
            "codes": pa.array([codes.tobytes()], pa.binary()),
            "target": pa.array([table["target"].to_numpy().tobytes()], pa.binary()),
            "part": pa.array([table["part"].to_numpy().astype(np.int32).tobytes()], pa.binary()),
        })

    return pack


def block_arrays(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes by feature, targets and parts of a block."""
    codes = np.frombuffer(row["codes"], dtype=np.uint8).reshape(-1, row["n"])
    return codes, np.frombuffer(row["target"]), np.frombuffer(row["part"], dtype=np.int32)


def part_totals(blocks: DataFrame, n_features: int) -> dict[int, tuple[np.ndarray, float, int]]:
    """For every part of the table: rows per feature and bin, the sum of the target and the number of rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, target, parts = block_arrays(row)
                for part in np.unique(parts):
                    mine = parts == part
                    bins = np.concatenate([np.bincount(code[mine], minlength=BINS) for code in codes])
                    cell = np.flatnonzero(bins)
                    yield pa.RecordBatch.from_pydict({
                        "part": np.full(len(cell) + 1, part, dtype=np.int32),
                        "cell": np.append(cell, -1), "n": np.append(bins[cell], mine.sum()),
                        "total": np.append(np.zeros(len(cell)), target[mine].sum()),
                    })

    counts = blocks.mapInArrow(count, "part int, cell bigint, n bigint, total double")
    out: dict[int, tuple[np.ndarray, float, int]] = {}
    found = counts.groupBy("part", "cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    for part, rows in found.groupby("part"):
        bins = np.zeros(n_features * BINS, dtype=np.int64)
        cells = rows[rows["cell"] >= 0]
        bins[cells["cell"]] = cells["n"]
        whole = rows[rows["cell"] < 0].iloc[0]
        out[int(part)] = (bins.reshape(n_features, BINS), float(whole["total"]), int(whole["n"]))
    return out


@dataclass(frozen=True)
class Start:
    """What a model knows before its first tree: the mean target and the bins that stand for missing values."""

    base: float
    fills: np.ndarray


def starts(totals: dict[int, tuple[np.ndarray, float, int]], specs: Sequence[ModelSpec]) -> list[Start]:
    """Each model's start: the whole table minus its held-out part."""
    zero = (next(iter(totals.values()))[0] * 0, 0.0, 0)
    bins, target, rows = (sum((t[i] for t in totals.values()), zero[i]) for i in range(3))
    out = []
    for spec in specs:
        own = totals.get(spec.held_out, zero)
        running = (bins - own[0])[:, :MISSING].cumsum(axis=1)
        middle = (running[:, -1:] + 1) // 2
        fills = np.where(running[:, -1] > 0, (running >= np.maximum(middle, 1)).argmax(axis=1), 0)
        out.append(Start((target - own[1]) / max(1, rows - own[2]), fills.astype(np.uint8)))
    return out


def _filled(codes: np.ndarray, fills: np.ndarray) -> np.ndarray:
    missing = codes == MISSING
    return np.where(missing, fills[:, None], codes) if missing.any() else codes


def _mean_squares(residual: np.ndarray, used: np.ndarray) -> list:
    return [int(used.sum()), int((~used).sum()), float((residual[used] ** 2).sum()), float((residual[~used] ** 2).sum())]


def _for_each_model(block: DataFrame, n_models: int) -> DataFrame:
    """The only block beside every model's number, each in a partition of its own.

    The block, of bounded size, is sent once to each executor. Copies of it per model
    would be as many times its size for one task to write.
    """
    numbers = block.sparkSession.range(0, n_models, 1, n_models).select(F.col("id").cast("int").alias("model"))
    return numbers.crossJoin(F.broadcast(block))


def _fit_side_by_side(
    blocks: DataFrame, specs: Sequence[ModelSpec], first: list[Start], keep_trees: bool
) -> dict[int, tuple]:
    """One task per model, each growing all its trees on the only block."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, target, parts = block_arrays(row)
                spec, start = specs[row["model"]], first[row["model"]]
                used, residual = parts != spec.held_out, target - start.base
                trees = fit_block(_filled(codes, start.fills), residual, used, spec.params)
                yield pa.RecordBatch.from_pydict({
                    "model": pa.array([row["model"]], pa.int32()),
                    "fitted": pa.array([pickle.dumps((trees if keep_trees else [], _mean_squares(residual, used)))], pa.binary()),
                })

    models = _for_each_model(blocks, len(specs))
    return {r.model: pickle.loads(r.fitted) for r in models.mapInArrow(fit, "model int, fitted binary").collect()}


def _fit_in_passes(blocks: DataFrame, specs: Sequence[ModelSpec], first: list[Start], n_blocks: int) -> dict[int, tuple]:
    """All models together, one pass over the blocks per tree level.

    A block is its number, its codes, its rows' parts and the residuals of every model.
    """
    checkpoint_dir(blocks.sparkSession)
    kept: list[list[Tree]] = [[] for _ in specs]

    def begin(row: Row) -> tuple:
        codes, target, parts = block_arrays(row.asDict())
        codes = _filled(codes, first[0].fills) if len(first) == 1 else codes
        return row["block"], codes, parts, np.stack([target - start.base for start in first])

    def less(grown: dict[int, Tree]):
        """Blocks with the residuals that the last trees leave."""

        def update(block: tuple) -> tuple:
            number, codes, parts, left = block
            for m, tree in grown.items():
                left[m] -= tree.value.take(tree.leaf_of(_filled(codes, first[m].fills)))
            return number, codes, parts, left

        return update

    def level_sums(wanted: dict[int, tuple[Tree, list[int]]], turn: int):
        """Histograms of the wanted nodes per model."""

        def count(held: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
            sums: dict[int, np.ndarray] = {}
            for number, codes, parts, left in held:
                for m, (tree, nodes) in wanted.items():
                    params, filled = specs[m].params, _filled(codes, first[m].fills)
                    used = (parts != specs[m].held_out) & params.rows_of(turn, number, len(parts))
                    features = params.features_of(turn, len(filled))
                    seen = filled if len(features) == len(filled) else filled[features]
                    found = histograms(seen, left[m], tree.leaf_of(filled), used, nodes)
                    sums[m] = sums[m] + found if m in sums else found
            return iter(sums.items())

        return count

    n_features = len(first[0].fills)
    current = blocks.rdd.map(begin).persist(StorageLevel.MEMORY_AND_DISK)
    before = None
    for turn in range(max(s.params.max_iter for s in specs)):
        growths = {m: grow(s.params, s.params.features_of(turn, n_features)) for m, s in enumerate(specs)
                   if turn < s.params.max_iter}
        wanted = {m: next(g) for m, g in growths.items()}
        grown = {m: tree for m, (tree, _) in wanted.items()}
        while wanted:
            sums = current.mapPartitions(level_sums(wanted, turn))
            if n_blocks * sum(len(nodes) for _, nodes in wanted.values()) * n_features * 2 * BINS * 8 > GATHERED_BYTES:
                sums = sums.reduceByKey(np.add, min(n_blocks, len(wanted)))
            total: dict[int, np.ndarray] = {}
            for m, found in sums.collect():
                total[m] = total[m] + found if m in total else found
            if before is not None:
                before.unpersist()  # the first pass over the new residuals has stored them
                before = None
            wanted = {}
            for m, found in total.items():
                try:
                    wanted[m] = growths[m].send(found)
                except StopIteration:
                    kept[m].append(grown[m])
        before, current = current, current.map(less(grown)).persist(StorageLevel.MEMORY_AND_DISK)
        if (turn + 1) % TREES_PER_CHECKPOINT == 0:
            current.checkpoint()

    def errors(block: tuple) -> list[list]:
        return [_mean_squares(left, block[2] != spec.held_out) for left, spec in zip(block[3], specs)]

    measured = np.sum(current.map(errors).collect(), axis=0)
    for held in (before, current):
        if held is not None:
            held.unpersist()
    return {m: (kept[m], [int(n_train), int(n_test), *squares]) for m, (n_train, n_test, *squares) in enumerate(measured)}


def _upper_end(edges: np.ndarray, code: int) -> float:
    return float(edges[code]) if code < len(edges) else math.inf


def saved_trees(trees: Iterable[Tree], edges: list[np.ndarray]) -> list[tuple]:
    """Trees as they are stored, their splits at values instead of bins."""
    return [(
        t.feature[: t.nodes].tolist(),
        [_upper_end(edges[f], b) if f >= 0 else 0.0 for f, b in zip(t.feature[: t.nodes].tolist(), t.bin[: t.nodes].tolist())],
        t.left[: t.nodes].tolist(), t.value[: t.nodes].tolist(), t.gain[: t.nodes].tolist(),
    ) for t in trees]


def fit_models(
    rows: DataFrame,
    specs: Sequence[ModelSpec],
    features: Sequence[str],
    target: str,
    part: str = "part",
    key: str = "id",
    edges: list[np.ndarray] | None = None,
    keep_trees: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit every model of ``specs`` on ``rows`` and measure it inside and outside its held-out part.

    ``part`` numbers the parts of the table. Rows lie in blocks by ``key``, so the
    same rows give the same models. ``edges`` are the bins to use, by default even
    quantiles of ``rows``. Returns one row per model, in the form that ``predict``
    reads; an error over no rows is null. A search that needs only the errors leaves
    the trees where they were grown, with ``keep_trees=False``.
    """
    n_rows = rows.count()
    # Blocks that are read in passes are smaller, so that more tasks share them.
    n_blocks = 1 if n_rows <= block_rows else math.ceil(2 * n_rows / block_rows)
    narrow = rows.select(key, F.col(part).cast("int").alias("part"), F.col(target).cast("double").alias("target"),
                         *[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)])
    laid_out = narrow.repartition(n_blocks, key).sortWithinPartitions(key).persist()
    names = [f"f{i}" for i in range(len(features))]
    edges = edges or bin_edges(laid_out, names)
    blocks = laid_out.mapInArrow(pack_blocks(names, edges), BLOCK_SCHEMA).persist()
    try:
        totals = part_totals(blocks, len(names))
        if not totals:
            return rows.sparkSession.createDataFrame([], MODEL_SCHEMA)
        first = starts(totals, specs)
        if n_blocks == 1:
            fitted = _fit_side_by_side(blocks, specs, first, keep_trees)
        else:
            fitted = _fit_in_passes(blocks, specs, first, n_blocks)
    finally:
        blocks.unpersist()
        laid_out.unpersist()

    out = []
    for m, spec in enumerate(specs):
        trees, (n_train, n_test, train_squares, test_squares) = fitted[m]
        out.append((
            m, spec.held_out, n_train, n_test,
            math.sqrt(train_squares / n_train) if n_train else None,
            math.sqrt(test_squares / n_test) if n_test else None,
            first[m].base,
            [_upper_end(edges[f], int(code)) for f, code in enumerate(first[m].fills)],
            saved_trees(trees if keep_trees else [], edges),
        ))
    return rows.sparkSession.createDataFrame(out, MODEL_SCHEMA)


def predict(rows: DataFrame, models: DataFrame, features: Sequence[str], model: str | None = None) -> DataFrame:
    """Adds ``prediction`` by the only model, or by the one whose number stands in column ``model``.

    Fitted models have a bounded size, set by their parameters, and travel to the tasks as they are.
    """
    saved = {}
    for r in models.collect():
        trees = [[np.array(a) for a in (t.feature, t.threshold, t.left, t.value)] for t in r.trees]
        saved[r.model] = (r.base, np.array(r.fills), trees)
    only = next(iter(saved)) if len(saved) == 1 else None
    if model is None and only is None:
        raise ValueError("name the column that says which model predicts a row")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(f"_f{i}").to_numpy(zero_copy_only=False) for i in range(len(features))])
            which = batch.column("_model").to_numpy(zero_copy_only=False)
            out = np.full(batch.num_rows, np.nan)
            for m in np.unique(which):
                mine = which == m
                base, fills, trees = saved[int(m)]
                x = np.where(np.isnan(values[:, mine]), fills[:, None], values[:, mine])
                total, at = np.full(x.shape[1], base), np.arange(x.shape[1])
                for feature, threshold, left, value in trees:
                    node = np.zeros(x.shape[1], dtype=np.int64)
                    while (feature[node] >= 0).any():
                        f = feature[node]
                        node = np.where(f >= 0, left[node] + (x[f, at] > threshold[node]), node)
                    total += value[node]
                out[mine] = total
            kept = batch.select([c for c in batch.schema.names if not c.startswith(("_f", "_model"))])
            yield kept.append_column("prediction", pa.array(out))

    kept = [c for c in rows.columns if c != "prediction"]
    inputs = rows.select(
        *kept, F.lit(only).cast("int").alias("_model") if model is None else F.col(model).cast("int").alias("_model"),
        *[F.col(f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)],
    )
    schema = StructType([*rows.select(*kept).schema.fields, StructField("prediction", DoubleType())])
    return inputs.mapInArrow(apply, schema)
