"""Interquartile fences, outlier flags and counts, and month-weekday outlier rates.

Fences are ``q1 - 1.5 iqr`` and ``q3 + 1.5 iqr`` with linearly interpolated
quartiles of the non-null values. A value is an outlier strictly outside them;
a value on a fence is not, and a null never is.

Fitted state is small and materialised once: the fences of one column are two
numbers folded into the flag expression as literals, and the rate lookup has
at most one row per month and weekday, so applying either never rescans or
shuffles the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.functions.calendar import day_name, month_day
from airlens.operators.quantiles import column_quantiles, unpivot_values
from airlens.operators.sizing import broadcast_if_small

IQR_FACTOR = 1.5


def fences(df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR) -> DataFrame:
    """``column_name, q1, q3, iqr, lower, upper`` per column; nulls for a column with no values."""
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    q = column_quantiles(df, columns, [0.25, 0.75], ["q1", "q3"]).drop("n")
    iqr = F.col("q3") - F.col("q1")
    return names.join(q, "column_name", "left").select(
        "column_name",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - factor * iqr).alias("lower"),
        (F.col("q3") + factor * iqr).alias("upper"),
    )


@dataclass(frozen=True)
class Fences:
    """Fitted fences of one column."""

    column: str
    lower: float | None
    upper: float | None

    def is_outlier(self, col: Column | str | None = None) -> Column:
        """1 strictly outside the fences, else 0 (null values and unfitted fences give 0)."""
        c = F.col(col or self.column) if not isinstance(col, Column) else col
        if self.lower is None or self.upper is None:
            return F.lit(0)
        return F.when((c < F.lit(self.lower)) | (c > F.lit(self.upper)), F.lit(1)).otherwise(F.lit(0))

    def side(self, col: Column | str | None = None) -> Column:
        """'low' below the lower fence, 'high' above the upper, else null."""
        c = F.col(col or self.column) if not isinstance(col, Column) else col
        if self.lower is None or self.upper is None:
            return F.lit(None).cast("string")
        return F.when(c < F.lit(self.lower), F.lit("low")).when(c > F.lit(self.upper), F.lit("high"))


def fit_fences(df: DataFrame, column: str, factor: float = IQR_FACTOR) -> Fences:
    """Fences of one column, materialised as two numbers."""
    row = fences(df.select(column), [column], factor).first()
    return Fences(column, row["lower"], row["upper"])


def flag_outliers(df: DataFrame, column: str, flag_col: str = "is_outlier", fitted: Fences | None = None) -> DataFrame:
    """Add the 0/1 outlier flag of ``column``, fitting its fences on ``df`` unless given."""
    fitted = fitted or fit_fences(df, column)
    return df.withColumn(flag_col, fitted.is_outlier().cast("int"))


def cap_outliers(df: DataFrame, column: str, fitted: Fences | None = None) -> DataFrame:
    """Add ``<column>_outlier_imputed``: the value clamped to its fences; null stays null."""
    fitted = fitted or fit_fences(df, column)
    c = F.col(column)
    if fitted.lower is None:
        capped = c
    else:
        capped = (
            F.when(c > F.lit(fitted.upper), F.lit(fitted.upper))
            .when(c < F.lit(fitted.lower), F.lit(fitted.lower))
            .otherwise(c)
        )
    return df.withColumn(f"{column}_outlier_imputed", capped)


def outlier_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null values, outliers, and distinct outlier values."""
    f = fences(df, columns).select("column_name", "lower", "upper")
    long = unpivot_values(df, columns).join(F.broadcast(f), "column_name")
    out = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counts = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(out).alias("n_outliers"),
        F.count_distinct(F.when(out, F.col("value"))).alias("n_distinct_outliers"),
    )
    return f.select("column_name").join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers"),
        F.coalesce(F.col("n_distinct_outliers"), F.lit(0)).cast("long").alias("n_distinct_outliers"),
    )


def odds(k: Column, n: Column) -> Column:
    """Outliers over non-outliers: 0 with no outlier, null when every row is one."""
    return (
        F.when(k == 0, F.lit(0.0))
        .when(k == n, F.lit(None).cast("double"))
        .otherwise(k.cast("double") / (n - k))
    )


def monthly_outlier_odds(flagged: DataFrame, month: str = "month", flag: str = "is_outlier") -> DataFrame:
    """Per observed month: rows, outliers and their odds."""
    return (
        flagged.groupBy(month)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(flag).cast("long").alias("n_outliers"))
        .withColumn("out_nonout_ratio", odds(F.col("n_outliers"), F.col("n_rows")))
    )


def month_weekday_grid(
    df: DataFrame, counts: DataFrame | None = None, month: str = "month", weekday: str = "day_name"
) -> DataFrame:
    """Every observed month with every observed weekday, with the given per-cell counts joined.

    The weekdays are at most seven names, so the grid is the distinct months
    with that short list exploded onto each -- no join of two tables.
    """
    names = sorted(r[0] for r in df.select(weekday).distinct().collect() if r[0] is not None)
    months = df.select(month).where(F.col(month).isNotNull()).distinct()
    grid = months.select(month, F.explode(F.array(*[F.lit(n) for n in names])).alias(weekday)) if names else months.select(
        month, F.lit(None).cast("string").alias(weekday)
    ).limit(0)
    if counts is None:
        return grid
    return grid.join(counts, [month, weekday], "left")


def outlier_rate_table(
    flagged: DataFrame, month: str = "month", weekday: str = "day_name", flag: str = "is_outlier"
) -> DataFrame:
    """Month-weekday outlier rates on the full grid of observed months and weekdays.

    For a cell with ``n`` rows, ``k`` outliers and ``N`` rows overall:
    ``out_nonout_ratio`` is ``k / (n - k)`` (0 if ``k = 0``, null if ``k = n > 0``),
    ``has_outlier_proba`` is ``k / n`` (0 for an empty cell) and
    ``global_has_outlier_proba`` is ``k / N``.
    """
    cells = flagged.groupBy(month, weekday).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(flag).alias("_k")
    )
    total = flagged.count()
    grid = month_weekday_grid(flagged, cells, month, weekday)
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    k = F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    return grid.select(
        month_day(F.col(month), F.col(weekday)).alias("month_day"),
        n.alias("n_rows"),
        k.alias("n_outliers"),
        F.when(k == 0, F.lit(0.0)).when(k == n, F.lit(None).cast("double")).otherwise(k / (n - k)).alias(
            "out_nonout_ratio"
        ),
        F.when(n == 0, F.lit(0.0)).otherwise(k / n).alias("has_outlier_proba"),
        (k / F.lit(float(total)) if total else F.lit(0.0)).alias("global_has_outlier_proba"),
    )


RATE_COLUMNS = ["out_nonout_ratio", "has_outlier_proba", "global_has_outlier_proba"]


def with_month_day(df: DataFrame, date: str = "date", month: str = "month") -> DataFrame:
    """Add ``day_name`` and the ``month_day`` key used by the rate lookups."""
    return df.withColumn("day_name", day_name(date)).withColumn(
        "month_day", month_day(F.col(month), F.col("day_name"))
    )


def join_rates(df: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the three rates by ``month_day``; the lookup is broadcast once its size is checked."""
    lookup = rates.select("month_day", *RATE_COLUMNS)
    return df.join(broadcast_if_small(lookup), "month_day", how)
