"""Missing-value state learned on training rows and applied to any table.

* ``group_medians``: the per-group median lookup (one row per group, one
  column per reading), for example the monthly medians;
* ``fill_from_lookup``: one left join on the group key, then
  ``coalesce(value, fill)`` per column -- present values never change;
* ``global_medians``: one number per column, folded into the fill as literals;
* ``missing_indicators``: ``ismiss_<col>`` is **1 when present, 0 when
  missing**, the polarity the feature tables use;
* ``imputation_coverage``: the (group, column) cells whose statistic is
  missing, so filling leaves nulls there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.quantiles import column_quantiles, unpivot_values
from airlens.operators.sizing import broadcast_if_small

STATISTICS = ("median", "mean", "min")


def group_statistics(
    df: DataFrame, key: str, columns: Sequence[str], statistic: str = "median"
) -> DataFrame:
    """One row per non-null group key with the statistic of each column (null if none)."""
    if statistic not in STATISTICS:
        raise ValueError(f"statistic must be one of {STATISTICS}")
    groups = df.where(F.col(key).isNotNull()).select(key).distinct()
    if statistic == "median":
        long = column_quantiles(
            df.where(F.col(key).isNotNull()), columns, [0.5], ["stat"], keys=[key]
        )
        wide = long.groupBy(key).pivot("column_name", list(columns)).agg(F.first("stat"))
    else:
        fn = F.avg if statistic == "mean" else F.min
        wide = df.where(F.col(key).isNotNull()).groupBy(key).agg(
            *[fn(F.col(c)).cast("double").alias(c) for c in columns]
        )
    return groups.join(wide, key, "left").select(
        key, *[F.col(c).cast("double").alias(c) for c in columns]
    )


def group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return group_statistics(df, key, columns, "median")


def fill_from_lookup(
    df: DataFrame, lookup: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the lookup's value for the row's group; unseen groups stay null."""
    renamed = lookup.select(key, *[F.col(c).alias(f"_fill_{c}") for c in columns])
    joined = df.join(broadcast_if_small(renamed), key, "left")
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def global_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Median of every column over all non-null values, as plain numbers."""
    rows = column_quantiles(df, columns, [0.5], ["median"]).collect()
    found = {r.column_name: r.median for r in rows}
    return {c: found.get(c) for c in columns}


def most_frequent(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The most frequent value of every column, the smallest of equally frequent ones.

    All columns are counted in one pass; only one value per column comes back.
    """
    counts = unpivot_values(df, columns).groupBy("column_name", "value").agg((-F.count(F.lit(1))).alias("less"))
    first = counts.groupBy("column_name").agg(F.min(F.struct("less", "value"))["value"].alias("value"))
    found = {r.column_name: r["value"] for r in first.collect()}
    return {c: found.get(c) for c in columns}


def fill_constants(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Fill nulls of each column with a fitted constant; a missing constant leaves nulls."""
    out = []
    for c in df.columns:
        if c in values and values[c] is not None:
            out.append(F.coalesce(F.col(c), F.lit(float(values[c]))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def missing_indicators(df: DataFrame, columns: Sequence[str], prefix: str = "ismiss_") -> DataFrame:
    """Add ``<prefix><col>``: 1 when the value is present, 0 when it is missing."""
    return df.withColumns({f"{prefix}{c}": F.col(c).isNotNull().cast("int") for c in columns})


def columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The columns that have at least one null: the indicator set frozen at fit time."""
    row = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in columns]).first()
    return [c for c in columns if row[c]]


def imputation_coverage(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key, column_name, n_rows`` where a column has no value in a group that has rows."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(c) for c in columns]
    )
    long = counts.unpivot([key, "n_rows"], list(columns), "column_name", "n_values")
    return long.where(F.col("n_values") == 0).select(
        key, "column_name", F.col("n_rows").cast("long").alias("n_rows")
    )


def sparse_column_decisions(df: DataFrame, columns: Sequence[str], max_pct: float = 2.0) -> DataFrame:
    """``column_name, pct_missing, kept``: a column stays when at most ``max_pct`` percent is missing."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot(["_rows"], list(columns), "column_name", "_missing")
    pct = F.try_divide(F.col("_missing") * 100.0, F.col("_rows"))
    return long.select("column_name", pct.alias("pct_missing"), (pct <= max_pct).alias("kept"))
