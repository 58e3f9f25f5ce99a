"""Exact quantiles by linear interpolation, without moving or sorting the whole column.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer, so a global quartile over a large table ends in one task
holding the whole column. Here the table is read twice:

* the first pass counts each group's values and sketches where its quantiles lie
  (``percentile_approx``, of bounded size), which gives every wanted quantile a
  narrow range of values that holds it;
* the second pass counts the values below each range and, one by one, those inside.
  Only these few are shuffled and ranked.

A group with few values gets the range of all values. The result is exact: if a
range misses its quantile, which the counts tell, all values are ranked instead. A
quantile at probability ``p`` over ``n`` values is
``v[k] + (v[k+1] - v[k]) * (p (n-1) - k)`` with ``k = floor(p (n-1))`` and
0-based order statistics ``v``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.cleaning import nan_to_null

#: Groups with at most this many values are ranked whole.
DEFAULT_MAX_VALUES_PER_TASK = 10_000
#: Accuracy of the sketches, and how far from its quantile a range ends, as a share of the values.
SKETCH_ACCURACY = 1_000
MARGIN = 4 / SKETCH_ACCURACY
#: With more groups than this, times columns, all values are ranked: most groups are small then.
MAX_RANGES = 50_000


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    *,
    max_values_per_task: int = DEFAULT_MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Quantiles of ``value`` per group of ``keys``, over non-null values.

    Returns ``keys``, ``n`` (the non-null count) and one double column per name.
    Groups without a non-null value are absent.
    """
    found = column_quantiles(values, [value], probs, names, keys, max_values_per_task=max_values_per_task)
    return found.drop("column_name")


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    *,
    max_values_per_task: int = DEFAULT_MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Quantiles of several columns at once: one row per (keys, column_name), with ``n`` and the names."""
    if len(probs) != len(names):
        raise ValueError("probs and names must have the same length")
    keys, spark = list(keys), df.sparkSession
    wide = df.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[nan_to_null(F.col(c).cast("double")).alias(str(i)) for i, c in enumerate(columns)],
    )
    held = [f"_k{i}" for i in range(len(keys))]
    ranges = _ranges(wide, held, len(columns), probs, max_values_per_task)
    found = _ranked(wide, held, len(columns), probs, ranges)
    if ranges is not None:
        rows = found.collect()
        if any(value is None for row in rows for value in row[len(held) + 2 :]):
            found = _ranked(wide, held, len(columns), probs, None)
        else:
            found = spark.createDataFrame(rows, found.schema)
    column_name = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("_column").cast("int") + 1)
    out = [F.col(h).alias(k) for h, k in zip(held, keys)] + [column_name.alias("column_name"), F.col("n")]
    for i, (p, name) in enumerate(zip(probs, names)):
        position = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        out.append((low + (high - low) * (position - F.floor(position))).alias(name))
    return found.select(*out)


def _ranges(
    wide: DataFrame, keys: list[str], n_columns: int, probs: Sequence[float], max_values: int
) -> DataFrame | None:
    """Per group and column the number of values and, per quantile, a range that holds it; none for many groups."""
    margin = MARGIN + 1 / max(1, max_values)
    ends = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    sketches = wide.groupBy(*keys).agg(*[
        F.struct(F.count(str(i)).alias("n"), F.percentile_approx(str(i), ends, SKETCH_ACCURACY).alias("ends")).alias(str(i))
        for i in range(n_columns)
    ])
    most = MAX_RANGES // n_columns
    groups = sketches.limit(most + 1).collect()
    if len(groups) > most:
        return None
    everything = [float("-inf"), float("inf")] * len(probs)
    rows = [
        (*group[: len(keys)], str(i), found.n, *(everything if found.n <= max_values else found.ends))
        for group in groups for i, found in enumerate(group[len(keys) :]) if found.n
    ]
    types = {f.name: f.dataType.simpleString() for f in wide.schema.fields}
    schema = [f"_r{k} {types[k]}" for k in keys] + ["_r_column string", "_n bigint"]
    schema += [f"_{end}{i} double" for i in range(len(probs)) for end in ("from", "to")]
    return wide.sparkSession.createDataFrame(rows, ", ".join(schema))


def _ranked(
    wide: DataFrame, keys: list[str], n_columns: int, probs: Sequence[float], ranges: DataFrame | None
) -> DataFrame:
    """``keys, _column, n`` and the values on both sides of every quantile; null for one outside its range."""
    group = [*keys, "_column"]
    long = wide.unpivot(keys, [str(i) for i in range(n_columns)], "_column", "_value").where(F.col("_value").isNotNull())
    value = F.col("_value")
    if ranges is None:
        counted = long.groupBy(*group, "_value").agg(F.count(F.lit(1)).alias("_w"))
        counted = counted.withColumn("_n", F.sum("_w").over(Window.partitionBy(*group))).withColumn("_at", F.lit(0))
    else:
        same = F.lit(True)
        for c in group:
            same = same & F.col(c).eqNullSafe(F.col(f"_r{c}"))
        # A value below a range counts without being told apart from the others there.
        inside = F.array(*[
            F.when(value <= F.col(f"_to{i}"), F.struct(
                F.lit(i).alias("_at"), F.when(value >= F.col(f"_from{i}"), value).alias("_value")
            )) for i in range(len(probs))
        ])
        marked = long.join(F.broadcast(ranges), same).select(*group, "_n", F.explode(inside).alias("_m"))
        marked = marked.where(F.col("_m").isNotNull()).select(*group, "_n", "_m.*")
        counted = marked.groupBy(*group, "_n", "_at", "_value").agg(F.count(F.lit(1)).alias("_w"))
    order = Window.partitionBy(*group, "_at").orderBy(F.asc_nulls_first("_value"))
    ranked = counted.withColumn("_upto", F.sum("_w").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    def at(i: int, rank: Column) -> Column:
        mine = F.lit(ranges is None) | (F.col("_at") == i)
        return F.max(F.when(mine & (F.col("_upto") - F.col("_w") <= rank) & (rank < F.col("_upto")), value))

    picks = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        picks += [at(i, F.floor(position)).alias(f"_low{i}"), at(i, F.ceil(position)).alias(f"_high{i}")]
    return ranked.groupBy(*group).agg(F.first("_n").alias("n"), *picks)


def unpivot_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, column_name, value)`` rows for the non-null values of ``columns``."""
    cast = df.select(*keys, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    long = cast.unpivot(list(keys), list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull())
