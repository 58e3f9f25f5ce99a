"""Positions in a total order, and the splits and folds derived from them.

A window ordered over the whole table runs in one task. Instead, rows are
range-partitioned on the order key (Spark samples the boundaries), sorted
within each partition and tagged with their place in the partition. The table
is then checkpointed to the shared checkpoint folder, which fixes those tags
and cuts the lineage, so a lost executor cannot renumber rows. Per-partition
counts -- one number per partition -- give each partition's offset.

Splits and folds are arithmetic on the position:

* contiguous folds (``kfold``): the first ``n mod k`` folds get one extra row;
* stratified folds (``stratified_kfold``): per class, fold sizes follow the
  deal of the class-sorted rows to folds in turn, and rows fill folds in order;
* seeded holdouts: rows are ordered by a seeded hash of the key, and the first
  ``ceil(f n)`` (per stratum, a largest-remainder quota) are the test rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.operators.sizing import broadcast_if_small
from airlens.session import checkpoint_dir

DEFAULT_ROWS_PER_PARTITION = 1_000_000


def row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    index_col: str = "row_index",
    *,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
) -> DataFrame:
    """Add a 0-based position in the order of ``order_by``, which must be unique."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    pid = F.spark_partition_id()
    tagged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_rpid", pid)
        .withColumn(
            "_rlocal", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
        )
        .checkpoint(eager=True)
    )
    sizes = sorted(
        (r["_rpid"], r["c"])
        for r in tagged.groupBy("_rpid").agg(F.count(F.lit(1)).alias("c")).collect()
    )
    offsets, running = [], 0
    for p, c in sizes:
        offsets.append((p, running))
        running += c
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_rpid int, _roff long")
    return (
        tagged.join(F.broadcast(offset_df), "_rpid")
        .withColumn(index_col, F.col("_roff") + F.col("_rlocal"))
        .drop("_rpid", "_rlocal", "_roff")
    )


def contiguous_fold(position: Column | str, n: int, k: int) -> Column:
    """1-based fold of a 0-based position when ``n`` rows are cut into ``k`` blocks."""
    pos = F.col(position) if isinstance(position, str) else position
    q, rem = divmod(n, k)
    big = (q + 1) * rem
    if q == 0:
        return (pos + 1).cast("int")
    return (
        F.when(pos < big, F.floor(pos / (q + 1)) + 1)
        .otherwise(F.lit(rem) + F.floor((pos - big) / q) + 1)
        .cast("int")
    )


def kfold(df: DataFrame, order_by: Sequence[str], k: int, fold_col: str = "fold") -> DataFrame:
    """Contiguous, unshuffled folds 1..k in the order of ``order_by``."""
    indexed = row_index(df, order_by, "_kpos")
    n = indexed.count()
    return indexed.withColumn(fold_col, contiguous_fold("_kpos", n, k)).drop("_kpos")


def stratified_fold_sizes(class_counts: Sequence[int], k: int) -> list[list[int]]:
    """Rows of each class per fold when class-sorted rows are dealt to folds in turn.

    A class with ``n`` rows, after ``o`` rows of earlier classes, gives
    zero-based fold ``i`` ``n // k`` rows, plus one when ``(i - o) mod k < n mod k``.
    """
    sizes, before = [], 0
    for n in class_counts:
        q, rem = divmod(n, k)
        sizes.append([q + (1 if (i - before) % k < rem else 0) for i in range(k)])
        before += n
    return sizes


def _fold_from_bounds(local: Column, sizes: list[int]) -> Column:
    """1-based fold for a within-class position, given the class's fold sizes."""
    expr = None
    upper = 0
    for i, s in enumerate(sizes):
        upper += s
        cond = local < upper
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr.otherwise(F.lit(len(sizes))) if expr is not None else F.lit(1)


def stratified_kfold(
    df: DataFrame, class_col: str, key: str, k: int, fold_col: str = "fold"
) -> DataFrame:
    """Unshuffled folds that keep class shares; classes in ascending order, rows by ``key``."""
    counts = sorted(
        (r[class_col], r["c"])
        for r in df.groupBy(class_col).agg(F.count(F.lit(1)).alias("c")).collect()
    )
    sizes = stratified_fold_sizes([c for _, c in counts], k)
    indexed = row_index(df, [class_col, key], "_spos")
    fold = None
    before = 0
    for (label, c), fold_sizes in zip(counts, sizes):
        local = F.col("_spos") - F.lit(before)
        branch = _fold_from_bounds(local, fold_sizes)
        cond = F.col(class_col) == F.lit(label)
        fold = F.when(cond, branch) if fold is None else fold.when(cond, branch)
        before += c
    return indexed.withColumn(fold_col, fold.cast("int")).drop("_spos")


def seeded_hash(key: Column | str, seed: int) -> Column:
    """A 64-bit seeded hash of the key: the shuffle order of a seeded split."""
    c = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)), c)


def holdout_split(
    df: DataFrame, key: str, test_share: float, seed: int, flag_col: str = "is_test"
) -> DataFrame:
    """Exactly ``ceil(test_share * n)`` test rows, chosen by a seeded hash of ``key``.

    The choice depends only on the seed and the keys, never on partitioning.
    """
    hashed = df.withColumn("_hh", seeded_hash(key, seed))
    indexed = row_index(hashed, ["_hh", key], "_hpos")
    n = indexed.count()
    n_test = math.ceil(test_share * n - 1e-9)
    return indexed.withColumn(flag_col, (F.col("_hpos") < n_test).cast("int")).drop(
        "_hh", "_hpos"
    )


def largest_remainder_quotas(counts: Sequence[tuple[object, int]], share: float) -> dict:
    """Test rows per stratum summing to ``ceil(share * n)``; each within 1 of ``share * n_s``."""
    total = sum(c for _, c in counts)
    target = math.ceil(share * total - 1e-9)
    base = {s: math.floor(share * c + 1e-9) for s, c in counts}
    extra = target - sum(base.values())
    order = sorted(counts, key=lambda sc: (-(share * sc[1] - base[sc[0]]), str(sc[0])))
    for s, _ in order[: max(0, extra)]:
        base[s] += 1
    return base


def stratified_split(
    df: DataFrame,
    strata: str,
    key: str,
    test_share: float,
    seed: int,
    flag_col: str = "is_test",
) -> DataFrame:
    """Seeded holdout keeping each stratum's share (largest-remainder quotas).

    Strata are ordered as Spark sorts them, nulls first, so the counted
    offsets line up with the positions.
    """
    counts = sorted(
        ((r[strata], r["c"]) for r in df.groupBy(strata).agg(F.count(F.lit(1)).alias("c")).collect()),
        key=lambda sc: (sc[0] is not None, sc[0]),
    )
    quotas = largest_remainder_quotas(counts, test_share)
    hashed = df.withColumn("_sh", seeded_hash(key, seed))
    indexed = row_index(hashed, [strata, "_sh", key], "_spos")
    before = 0
    quota_expr, start_expr = None, None
    for s, c in counts:
        cond = F.col(strata).isNull() if s is None else F.col(strata) == F.lit(s)
        quota_expr = (
            F.when(cond, F.lit(quotas[s])) if quota_expr is None else quota_expr.when(cond, F.lit(quotas[s]))
        )
        start_expr = (
            F.when(cond, F.lit(before)) if start_expr is None else start_expr.when(cond, F.lit(before))
        )
        before += c
    local = F.col("_spos") - start_expr
    return indexed.withColumn(flag_col, (local < quota_expr).cast("int")).drop("_sh", "_spos")


def composite_stratified_split(
    df: DataFrame, strata: Sequence[str], key: str, test_share: float, seed: int, flag_col: str = "is_test"
) -> DataFrame:
    """Seeded holdout that keeps the share of every combination of ``strata``.

    Exactly ``ceil(test_share * n)`` rows are test rows. A stratum gives the whole
    part of its share, and one more if its fraction is among the largest. Quotas
    are worked out in a table with one row per stratum, so there may be many.
    """
    strata = list(strata)
    hashed = df.withColumn("_hash", seeded_hash(key, seed))
    placed = row_index(hashed, [*strata, "_hash", key], "_place")
    share = F.lit(float(test_share)) * F.col("_rows")
    whole = F.floor(share + 1e-9)
    counts = placed.groupBy(*strata).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    parts = counts.select("_first", whole.alias("_whole"), (share - whole).alias("_fraction"), "_rows")
    sums = parts.agg(F.sum("_rows").alias("n"), F.sum("_whole").alias("given")).first()
    more = math.ceil(test_share * (sums.n or 0) - 1e-9) - (sums.given or 0)
    by_fraction = row_index(parts, [F.desc("_fraction"), "_first"], "_turn")
    quotas = by_fraction.select(
        "_first", (F.col("_first") + F.col("_whole") + (F.col("_turn") < more).cast("int")).alias("_end"),
    )
    started = counts.select(*[F.col(c).alias(f"_s_{c}") for c in strata], "_first").join(quotas, "_first")
    same = F.lit(True)
    for c in strata:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    return placed.join(broadcast_if_small(started), same).select(
        *df.columns, (F.col("_place") < F.col("_end")).cast("int").alias(flag_col)
    )
