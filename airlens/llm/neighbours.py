"""Nearest neighbours by inner product, from stable projections in a kd-tree.

Vectors get one more coordinate that makes all of them equally long, so that the
largest inner product is the smallest distance. A Gaussian (2-stable) matrix
projects them to ``DIMENSIONS`` numbers: for two vectors at distance ``d`` the
squared distance of the projections is ``d`` squared times a chi-square
variate. A kd-tree over the projections deals the vectors into cells.

A query visits its own cell first. It takes vectors in the order of their
projected distance, computes exact inner products and stops once the next
projected distance is too large for a better vector: the chi-square test at
``CONFIDENCE``. The k-th best found so far then tells which other cells can
hold a better one, and the query visits those in the same way.

The tree's cuts are fitted on a hashed sample of about ``SAMPLE`` vectors; every vector is
indexed. Cells with many vectors, equal ones among them, are searched in blocks
of bounded size. Null and zero vectors, those with null or non-finite
components, those of an unusual length and rows without an id take no part.
Rows that repeat an id count once, with the smallest of their vectors. With
fewer candidates than asked for, all are returned; ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.common import materialise, partitions_for
from airlens.sources.tables import read_table

NEAREST = 20
DIMENSIONS = 16
CONFIDENCE = 0.98
SAMPLE = 20_000
CELL_VECTORS = 4_000
MAX_CELLS = 4_096
BLOCK_VECTORS = 20_000
FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(share: float, freedom: int) -> float:
    """Value that a chi-square variate with an even number of degrees stays below."""

    def below(x: float) -> float:
        term = total = 1.0
        for i in range(1, freedom // 2):
            term *= x / 2 / i
            total += term
        return 1 - math.exp(-x / 2) * total

    low, high = 0.0, 100.0 * freedom
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass
class ProjectionTree:
    """The projection and the kd-tree's cuts; node ``n`` has the children ``2n`` and ``2n + 1``."""

    matrix: np.ndarray
    norm: float
    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, norm: float, cells: int) -> ProjectionTree:
        matrix = np.random.default_rng(11).standard_normal((sample.shape[1] + 1, DIMENSIONS))
        depth = max(0, math.ceil(math.log2(cells)))
        tree = cls(matrix, norm, np.zeros(2**depth, int), np.zeros(2**depth), depth)
        held = {1: tree.project(sample)}
        for node in range(1, 2**depth):
            points = held.pop(node)
            if len(points):
                axis = int(np.argmax(points.max(axis=0) - points.min(axis=0)))
                tree.axes[node], tree.cuts[node] = axis, np.median(points[:, axis])
            right = points[:, tree.axes[node]] > tree.cuts[node]
            held[2 * node], held[2 * node + 1] = points[~right], points[right]
        return tree

    def project(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Projections; a query's extra coordinate is zero."""
        rest = np.zeros(len(vectors)) if queries else self.norm**2 - (vectors**2).sum(axis=1)
        return np.c_[vectors, np.sqrt(np.maximum(rest, 0))] @ self.matrix

    def cell(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.ones(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + (points[rows, self.axes[node]] > self.cuts[node])
        return node


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of the rows that take part, one for each id."""
    vector = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(sound)
    rows = rows.where("vec_id is not null")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    fitting = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    return fitting.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1) if len(flat) else np.empty((0, 1))


def search_block(
    points: np.ndarray, ids: np.ndarray, vectors: np.ndarray, limit: float, norm: float,
    query_id: int, query: np.ndarray, place: np.ndarray, floor: float, k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` ids and scores among ``vectors`` with projections ``points``.

    ``place`` is the query's projection, ``floor`` a score that k others already reach.
    """
    apart = ((points - place) ** 2).sum(axis=1)
    order = np.argsort(apart, kind="stable")
    order = order[ids[order] != query_id]
    length = float(query @ query) + norm**2
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    at, step = 0, 4 * k
    while at < len(order):
        worst = max(floor, best[k - 1]) if len(best) >= k else floor
        if apart[order[at]] > limit * max(length - 2 * worst, 0):
            break
        near = order[at : at + step]
        best_ids = np.r_[best_ids, ids[near]]
        best = np.r_[best, (vectors[near] * query).sum(axis=1)]
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        at, step = at + step, 2 * step
    return best_ids, best


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` nearest vectors found for every query.

    ``vectors`` has the columns ``vec_id`` and ``embedding``; ``is_query`` picks
    the rows that are also queries. All rows but the query's own are candidates.
    """
    rows = materialise(usable(vectors))
    spark = rows.sparkSession
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, largest = rows.agg(F.count("*"), F.max(squared)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    one_in = partitions_for(count, SAMPLE)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(one_in)) == 0).select("vector").limit(2 * SAMPLE).collect()
    sample = np.array([r["vector"] for r in drawn]).reshape(len(drawn), -1)
    tree = ProjectionTree.fit(sample, math.sqrt(largest), min(MAX_CELLS, partitions_for(count, CELL_VECTORS)))
    limit = chi_square_quantile(CONFIDENCE, DIMENSIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = tree.project(_matrix(batch.column(1)))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), DIMENSIONS)
                columns = [*batch.columns[:2], pa.array(tree.cell(points)), lists.cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cell", "point"])

    placed = materialise(rows.mapInArrow(place, "vec_id long, vector array<double>, cell long, point array<double>"))
    edge = lambda f: F.array(*(f(F.col("point")[i]) for i in range(DIMENSIONS)))
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), edge(F.min).alias("low"), edge(F.max).alias("high")).collect()
    numbers = np.array([c["cell"] for c in cells])
    low, high = (np.array([c[side] for c in cells]) for side in ("low", "high"))
    blocks = spark.createDataFrame([(c["cell"], partitions_for(c["n"], BLOCK_VECTORS)) for c in cells], "cell long, blocks int")

    queries = placed.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"), F.col("cell").alias("cell")
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if asked.num_rows and block.num_rows:
            ids, own = block.column("vec_id").to_numpy(), _matrix(block.column("vector"))
            points = tree.project(own)
            wanted = _matrix(asked.column("vector"))
            places = tree.project(wanted, True)
            for i, (key, floor) in enumerate(zip(asked.column("query_id").to_pylist(), asked.column("floor").to_pylist())):
                found, scores = search_block(
                    points, ids, own, limit, tree.norm, key, wanted[i], places[i], floor, k
                )
                results.append((np.full(len(found), key), found, scores))
        columns = [np.concatenate(c) for c in zip(*results)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def visit(asked: DataFrame) -> DataFrame:
        """Search the named cells for ``(query_id, vector, cell, floor)`` rows."""
        asked = materialise(asked)
        # a cell's vectors are copied once for each block of its own queries, and not at all without any
        parts = F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts")
        layout = F.broadcast(blocks.join(asked.groupBy("cell").agg(parts), "cell"))
        dealt = (
            asked.join(layout, "cell")
            .withColumn("part", F.pmod(F.xxhash64("query_id"), "parts").cast("int"))
            .withColumn("block", every(F.col("blocks")))
        )
        stored = (
            placed.join(layout, "cell")
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
            .select("cell", "block", every(F.col("parts")).alias("part"), "vec_id", "vector")
        )
        keys = ["cell", "block", "part"]
        return dealt.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, FOUND)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    at_home = materialise(best(visit(queries.withColumn("floor", F.lit(float("-inf"))))))
    reached = at_home.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each further cell whose box is near enough to hold a better vector."""
        for batch in batches:
            if not batch.num_rows:
                continue
            wanted, home = _matrix(batch.column(1)), batch.column(2).to_numpy()
            floor = batch.column(3).to_numpy(zero_copy_only=False)
            reach = limit * np.maximum((wanted**2).sum(axis=1) + tree.norm**2 - 2 * floor, 0)
            for i, point in enumerate(tree.project(wanted, True)):
                gap = np.maximum(np.maximum(low - point, point - high), 0)
                near = numbers[((gap**2).sum(axis=1) <= reach[i]) & (numbers != home[i])]
                if len(near):
                    row = batch.slice(i, 1).take(pa.array(np.zeros(len(near), np.int64)))
                    columns = [row.column(0), row.column(1), pa.array(near), row.column(3)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vector", "cell", "floor"])

    further = queries.join(reached, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    elsewhere = visit(further.mapInArrow(others, "query_id long, vector array<double>, cell long, floor double"))
    found = at_home.drop("rank").unionByName(elsewhere)
    return best(found).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest stored embeddings of every twentieth one."""
    return nearest_by_inner_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
