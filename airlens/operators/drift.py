"""How far the values of one table lie from those of another, column by column.

``distance`` is the two-sample Kolmogorov-Smirnov statistic: the largest gap
between the shares of values up to any number ``x``. With ``a`` of the ``n`` values of
one table and ``b`` of the ``m`` of the other up to ``x``, the gap is ``a m - b n``
over ``n m``, so whole numbers give it exactly.

Both tables' values are counted in narrow ranges, which gives the gap at every end
of a range. Inside a range it cannot move further than the range's own values carry
it, so only those ranges are sorted that could hold a larger gap than any end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.cleaning import nan_to_null
from airlens.operators.ranks import (
    DEFAULT_VALUES_PER_TASK,
    cells_of,
    count_cells,
    range_ends,
    unpacked,
    value_blocks,
)

#: Ranges per column on larger tables.
RANGES = 1_000


def missing_percentages(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """``column_name`` and the percentage of rows without a value; null for an empty table."""
    values = [F.count(nan_to_null(F.col(c).cast("double"))).alias(c) for c in columns]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *values).unpivot(["_rows"], list(columns), "column_name", "_values")
    return counts.select(
        "column_name", F.try_divide(100.0 * (F.col("_rows") - F.col("_values")), F.col("_rows")).alias(name)
    )


def distribution_distance(
    base: DataFrame,
    other: DataFrame,
    columns: Sequence[str],
    *,
    max_values_per_task: int = DEFAULT_VALUES_PER_TASK,
) -> DataFrame:
    """``column_name, outside_pct, distance`` for every column with values in both tables.

    ``outside_pct`` is the percentage of the values of ``other`` beyond the smallest or largest of ``base``.
    """
    k, marks = len(columns), ["_in_base", "_in_other"]
    values = [F.col(c).cast("double").alias(c) for c in columns]
    one, none = F.lit(1.0), F.lit(None).cast("double")
    both = base.select(*values, one.alias(marks[0]), none.alias(marks[1])).unionByName(
        other.select(*values, none.alias(marks[0]), one.alias(marks[1]))
    )
    blocks, n_rows = value_blocks(both, [*columns, *marks])
    n_ranges = max(min(RANGES, n_rows // RANGES), -(-n_rows // max_values_per_task))
    ends = range_ends(blocks, k + 2, n_ranges)
    counts = count_cells(blocks, ends, [k, k + 1])
    outside = _outside(blocks, k)
    largest, starts, sizes = {}, [], {}
    for c in range(k):
        a, b = counts[c].astype(object)
        n, m = sum(a), sum(b)
        if not n or not m:
            continue
        gaps = (a * m - b * n).cumsum()
        before = np.append(0, gaps[:-1])
        sizes[c], largest[c] = (n, m), max(abs(gaps))
        further = np.maximum(abs(before + a * m), abs(before - b * n)) > largest[c]
        starts += [(c, int(cell), int(before[cell]), int(m), int(n)) for cell in np.flatnonzero(further) if cell % 2 == 0]
    for c, gap in _largest_inside(blocks, ends, starts).items():
        largest[c] = max(largest[c], gap)
    return base.sparkSession.createDataFrame(
        [(columns[c], 100.0 * outside.get(c, 0) / m, float(largest[c] / (n * m))) for c, (n, m) in sizes.items()],
        "column_name string, outside_pct double, distance double",
    )


def _outside(blocks: DataFrame, k: int) -> dict[int, int]:
    """Per column the values of the other table beyond those of the base."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in unpacked(batches):
            mine = values[:k, ~np.isnan(values[k])]
            low = np.where(np.isnan(mine), np.inf, mine).min(axis=1, initial=np.inf)
            high = np.where(np.isnan(mine), -np.inf, mine).max(axis=1, initial=-np.inf)
            yield pa.RecordBatch.from_pydict({"column": np.arange(k, dtype=np.int32), "low": low, "high": high})

    found = blocks.mapInArrow(extremes, "column int, low double, high double").groupBy("column").agg(F.min("low"), F.max("high"))
    limits = np.array([row[1:] for row in sorted(found.collect())]).reshape(-1, 2)

    def beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in unpacked(batches):
            mine = values[:k, ~np.isnan(values[k + 1])]
            n = ((mine < limits[:, :1]) | (mine > limits[:, 1:])).sum(axis=1)
            yield pa.RecordBatch.from_pydict({"column": np.arange(k, dtype=np.int32), "n": n})

    counted = blocks.mapInArrow(beyond, "column int, n bigint").groupBy("column").agg(F.sum("n").alias("n"))
    return {r["column"]: r["n"] for r in counted.collect()}


def _largest_inside(blocks: DataFrame, ends: list[np.ndarray], starts: list[tuple]) -> dict[int, int]:
    """Per column the largest gap inside some of its ranges.

    ``starts`` holds each range's column and number, the gap before it, and what a value
    of the base and one of the other table add to and take from the gap.
    """
    if not starts:
        return {}
    wanted: dict[int, list[int]] = {}
    for c, cell, *_ in starts:
        wanted.setdefault(c, []).append(cell)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in unpacked(batches):
            for c, cells in wanted.items():
                rows = np.flatnonzero(~np.isnan(values[c]))
                cell = cells_of(values[c][rows], ends[c])
                inside = np.isin(cell, cells)
                rows, cell = rows[inside], cell[inside]
                yield pa.RecordBatch.from_pydict({
                    "column": np.full(len(rows), c, dtype=np.int32), "cell": cell,
                    "value": values[c][rows], "base": (~np.isnan(values[-2][rows])).astype(np.int64),
                })

    whole = "decimal(38,0)"
    known = blocks.sparkSession.createDataFrame(
        [(c, cell, *map(str, rest)) for c, cell, *rest in starts], "column int, cell bigint, start string, up string, down string"
    ).select("column", "cell", *[F.col(name).cast(whole).alias(name) for name in ("start", "up", "down")])
    counted = blocks.mapInArrow(pick, "column int, cell bigint, value double, base bigint").groupBy("column", "cell", "value").agg(
        F.sum("base").alias("a"), F.sum(1 - F.col("base")).alias("b")
    )
    upto = Window.partitionBy("column", "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select("column", "cell", F.sum("a").over(upto).alias("a"), F.sum("b").over(upto).alias("b"))
    gap = F.col("start") + (F.col("a") * F.col("up")).cast(whole) - (F.col("b") * F.col("down")).cast(whole)
    found = running.join(F.broadcast(known), ["column", "cell"]).groupBy("column").agg(F.max(F.abs(gap)).alias("gap"))
    return {r["column"]: int(r["gap"]) for r in found.collect()}
