"""Table profiles: schema, summary statistics, missing values, distinct counts,
grouped means and the aggregates behind the usual exploratory plots.

Wide profiles are one ``agg`` over the table (one scan, map-side partial
aggregation, a one-row result) reshaped into one row per column inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, NumericType, StringType

from airlens.functions.calendar import season_band
from airlens.operators.quantiles import column_quantiles, exact_quantiles, unpivot_values


def _missing(col: str, dtype) -> F.Column:
    c = F.col(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def rows_from_struct_list(one_row: DataFrame, structs: list[F.Column]) -> DataFrame:
    """Explode a list of same-shaped structs built on a one-row frame into rows."""
    return one_row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, Spark type, non-null count (NaN counts as null) and row count per column."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~_missing(f.name, f.dataType)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null"),
            F.col("_rows").cast("long").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return rows_from_struct_list(counts, structs)


def typed_columns(df: DataFrame) -> DataFrame:
    """Numeric (int or double) and text columns with their 1-based schema position."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, (IntegerType, LongType, DoubleType, FloatType)) or (
            isinstance(f.dataType, NumericType)
        ):
            rows.append((i + 1, f.name, "numeric"))
        elif isinstance(f.dataType, StringType):
            rows.append((i + 1, f.name, "text"))
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, kind string")


def numeric_column_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    columns = list(columns) if columns is not None else numeric_column_names(df)
    moments = df.agg(
        *[
            agg
            for i, c in enumerate(columns)
            for agg in (
                F.count(c).alias(f"_n{i}"),
                F.avg(c).alias(f"_m{i}"),
                F.stddev_samp(c).alias(f"_s{i}"),
                F.min(F.col(c).cast("double")).alias(f"_lo{i}"),
                F.max(F.col(c).cast("double")).alias(f"_hi{i}"),
            )
        ]
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("count"),
            F.col(f"_m{i}").cast("double").alias("mean"),
            F.col(f"_s{i}").cast("double").alias("stddev"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    per_column = rows_from_struct_list(moments, structs)
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    return per_column.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count (null or NaN) and unrounded percentage of rows per column."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"_m{i}").cast("long").alias("n_missing"),
            F.try_divide(F.col(f"_m{i}") * 100.0, F.col("_rows")).alias("pct_missing"),
        )
        for i, f in enumerate(fields)
    ]
    return rows_from_struct_list(counts, structs)


def columns_with_missing(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value, with their schema position."""
    return (
        missing_profile(df)
        .where(F.col("n_missing") > 0)
        .select("position", "column_name")
    )


def cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column, and the same plus one when a null is present.

    Every row is laid out as one short row per value, so that a value is counted
    without the rest of its row.
    """
    fields = df.schema.fields
    values = []
    for i, f in enumerate(fields):
        number = isinstance(f.dataType, (DoubleType, FloatType))
        values.append(F.struct(
            F.lit(i).alias("at"),
            (F.col(f.name) if number else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if number else F.col(f.name)).cast("string").alias("text"),
        ))
    distinct = df.select(F.explode(F.array(*values)).alias("v")).select("v.*").distinct()
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = distinct.groupBy("at").agg(
        F.count_if(present).alias("n_distinct"), F.count(F.lit(1)).alias("n_distinct_with_null")
    )
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "at int, column_name string")
    return names.join(F.broadcast(counts), "at", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_distinct", "n_distinct_with_null")]
    )


def group_counts(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Row count per observed combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, mean_col: str) -> DataFrame:
    """Row count and plain mean of ``value`` per group, over rows where it is present."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(value).alias(mean_col))
    )


def category_totals(df: DataFrame, value: str, month: str = "month", key: str = "country") -> DataFrame:
    """Row count and total of ``value`` per key and season band."""
    return (
        df.withColumn("season_band", season_band(month))
        .groupBy(key, "season_band")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias(f"sum_{value}"))
    )


def target_range(df: DataFrame, target: str, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Output bounds ``[low * min, high * max]`` of a target, with the count used."""
    return df.agg(
        F.count(target).alias("n"),
        (F.min(target) * low).alias("low"),
        (F.max(target) * high).alias("high"),
    )


def linear_trends(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Least-squares line of ``target`` on each column, over rows where both are present."""
    aggs = []
    for i, c in enumerate(columns):
        y, x = F.col(target), F.col(c)
        aggs += [
            F.regr_count(y, x).alias(f"_n{i}"),
            F.regr_sxx(y, x).alias(f"_sxx{i}"),
            F.regr_sxy(y, x).alias(f"_sxy{i}"),
            F.regr_syy(y, x).alias(f"_syy{i}"),
            F.regr_avgx(y, x).alias(f"_ax{i}"),
            F.regr_avgy(y, x).alias(f"_ay{i}"),
        ]
    sums = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        n, sxx, sxy, syy = (F.col(f"_{k}{i}") for k in ("n", "sxx", "sxy", "syy"))
        fit = (n >= 2) & (sxx > 0)
        slope = F.when(fit, F.try_divide(sxy, sxx))
        r2 = F.when(fit, F.when(syy == 0, F.lit(1.0)).otherwise(F.try_divide(sxy * sxy, sxx * syy)))
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                n.cast("long").alias("n"),
                slope.alias("slope"),
                F.when(fit, F.col(f"_ay{i}") - slope * F.col(f"_ax{i}")).alias("intercept"),
                r2.alias("r2"),
            )
        )
    return rows_from_struct_list(sums, structs)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max per column; the max falls in the last bin.

    A constant column puts every value in bin 1. Only non-empty bins appear.
    """
    long = unpivot_values(df, columns)
    bounds = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    raw_bin = F.floor((F.col("value") - F.col("_lo")) / width) + 1
    binned = long.join(F.broadcast(bounds), "column_name").withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .otherwise(F.least(raw_bin, F.lit(bins)))
        .cast("int"),
    )
    counts = binned.groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")
    )
    w = (F.col("_hi") - F.col("_lo")) / float(bins)
    return counts.select(
        "column_name",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * w).alias("bin_high"),
        F.col("count").cast("long").alias("count"),
    )


def box_statistics(df: DataFrame, value: str, key: str) -> DataFrame:
    """Quartiles, whiskers (extremes inside the fences, inclusive) and outlier count per group."""
    present = df.where(F.col(value).isNotNull()).select(key, value)
    q = exact_quantiles(present, [key], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    joined = present.join(q.select(key, "_lo", "_hi"), key)
    extremes = joined.groupBy(key).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).cast("long").alias("n_outliers"),
    )
    return q.join(extremes, key).select(
        key,
        F.col("n").cast("long").alias("n_rows"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def head_tail(df: DataFrame, order_by: Sequence[str], n: int, keep: Sequence[str]) -> DataFrame:
    """First and last ``n`` rows in the order of ``order_by``, tagged 'head'/'tail' with 1-based pos.

    Each end is a top-``n`` (per-partition top-n, then a merge), never a full sort.
    """
    head = df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n).select(*keep)
    tail = df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n).select(*keep)
    asc = Window.orderBy(*[F.col(c).asc() for c in order_by])
    desc = Window.orderBy(*[F.col(c).desc() for c in order_by])
    return head.select(
        F.lit("head").alias("end"), F.row_number().over(asc).cast("int").alias("pos"), *keep
    ).unionByName(
        tail.select(F.lit("tail").alias("end"), F.row_number().over(desc).cast("int").alias("pos"), *keep)
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no null (or NaN) in any column."""
    cond = F.lit(True)
    for f in df.schema.fields:
        cond = cond & ~_missing(f.name, f.dataType)
    return df.where(cond)


def by_each_factor(df: DataFrame, factors: Sequence[str], *aggregates: F.Column) -> DataFrame:
    """``factor, value`` and the aggregates over the rows with that value, for every factor in one scan.

    Values are written as text; rows without a value of a factor form a group of their own there.
    """
    factors = list(factors)
    texts = df.withColumns({f"_by_{c}": F.col(c).cast("string") for c in factors})
    keys = [f"_by_{c}" for c in factors]
    grouped = texts.groupingSets([[F.col(k)] for k in keys], *keys).agg(F.grouping_id(*keys).alias("_set"), *aggregates)
    # In a grouping set's number, the bit of the one column that it groups by is 0.
    every = 2 ** len(factors) - 1
    factor, value = F, F
    for i, (c, k) in enumerate(zip(factors, keys)):
        here = F.col("_set") == every - 2 ** (len(factors) - 1 - i)
        factor, value = factor.when(here, F.lit(c)), value.when(here, F.col(k))
    found = [c for c in grouped.columns if c not in (*keys, "_set")]
    return grouped.select(factor.alias("factor"), value.alias("value"), *found)
