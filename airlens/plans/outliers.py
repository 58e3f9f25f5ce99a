"""Outlier jobs: fences, counts, flagged rows and the month-weekday outlier rates
learned on the training target and applied to the rows to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.calendar import day_name
from airlens.operators import outliers as ops
from airlens.plans.sql import (
    CLEAN_READINGS,
    CLEAN_SCORING,
    DAY_NAME,
    FLAGGED,
    TARGET_FENCES,
    TRAINING,
    with_ctes,
)
from airlens.schema import READINGS_AND_TARGET, TARGET
from airlens.session import new_output_dir
from airlens.sources.observations import clean_readings, clean_scoring_rows

_NAMES = "(VALUES " + ", ".join(f"('{c}')" for c in READINGS_AND_TARGET) + ") AS names(column_name)"
_CASTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in READINGS_AND_TARGET)
_LONG = (
    f"long AS (UNPIVOT (SELECT {_CASTS} FROM clean) ON {', '.join(READINGS_AND_TARGET)} "
    "INTO NAME column_name VALUE value)"
)
_FENCES = (
    "fences AS (SELECT names.column_name, q.q1, q.q3, q.q3 - q.q1 AS iqr, q.q1 - 1.5 * (q.q3 - q.q1) AS lower,"
    " q.q3 + 1.5 * (q.q3 - q.q1) AS upper FROM " + _NAMES + " LEFT JOIN (SELECT column_name,"
    " quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name) q"
    " USING (column_name))"
)


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(spark, data_dir).where(F.col(TARGET).isNotNull())


def _flagged_training(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _training(spark, data_dir)
    return ops.flag_outliers(train, TARGET).withColumn("day_name", day_name("date"))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and fences of every reading and the target."""
    return ops.fences(clean_readings(spark, data_dir), READINGS_AND_TARGET)


IQR_FENCES_SQL = with_ctes(CLEAN_READINGS, _LONG, _FENCES) + "SELECT * FROM fences"


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values, outliers and distinct outlier values per reading and the target."""
    return ops.outlier_counts(clean_readings(spark, data_dir), READINGS_AND_TARGET)


OUTLIER_COUNTS_SQL = with_ctes(CLEAN_READINGS, _LONG, _FENCES) + """
SELECT f.column_name, CAST(count(l.value) AS BIGINT) AS n_values,
       CAST(count(CASE WHEN l.value < f.lower OR l.value > f.upper THEN 1 END) AS BIGINT) AS n_outliers,
       CAST(count(DISTINCT CASE WHEN l.value < f.lower OR l.value > f.upper THEN l.value END) AS BIGINT)
         AS n_distinct_outliers
FROM fences f LEFT JOIN long l USING (column_name) GROUP BY f.column_name
"""


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose target lies strictly outside its fences, with the side."""
    df = clean_readings(spark, data_dir)
    fitted = ops.fit_fences(df.where(F.col(TARGET).isNotNull()), TARGET)
    return df.select("id", "date", "site_id", TARGET, fitted.side().alias("side")).where(
        F.col("side").isNotNull()
    )


OUTLIER_ROWS_SQL = with_ctes(CLEAN_READINGS, TRAINING, TARGET_FENCES) + """
SELECT id, date, site_id, pm2_5, CASE WHEN pm2_5 < f.lo THEN 'low' ELSE 'high' END AS side
FROM clean, fence f WHERE pm2_5 < f.lo OR pm2_5 > f.hi
"""


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 target-outlier flag of every clean reading (null target gives 0)."""
    df = clean_readings(spark, data_dir)
    fitted = ops.fit_fences(df.where(F.col(TARGET).isNotNull()), TARGET)
    return df.select("id", fitted.is_outlier().cast("int").alias("is_outlier"))


FLAG_OUTLIERS_SQL = with_ctes(CLEAN_READINGS, TRAINING, TARGET_FENCES) + """
SELECT id, CAST(CASE WHEN pm2_5 < f.lo OR pm2_5 > f.hi THEN 1 ELSE 0 END AS INTEGER) AS is_outlier
FROM clean, fence f
"""


def monthly_outlier_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows, target outliers and their odds."""
    return ops.monthly_outlier_odds(_flagged_training(spark, data_dir))


MONTHLY_OUTLIER_ODDS_SQL = with_ctes(CLEAN_READINGS, TRAINING, TARGET_FENCES, FLAGGED) + """
SELECT month, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(is_outlier) AS BIGINT) AS n_outliers,
       CASE WHEN sum(is_outlier) = 0 THEN 0.0 WHEN sum(is_outlier) = count(*) THEN NULL
            ELSE sum(is_outlier) / (count(*) - sum(is_outlier)) END AS out_nonout_ratio
FROM flagged GROUP BY month
"""


def outlier_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per observed month, weekday and target-outlier flag."""
    return (
        _flagged_training(spark, data_dir)
        .groupBy("month", "day_name", "is_outlier")
        .agg(F.count(F.lit(1)).alias("count"))
    )


OUTLIER_VALUE_COUNTS_SQL = with_ctes(CLEAN_READINGS, TRAINING, TARGET_FENCES, FLAGGED) + (
    f"SELECT month, {DAY_NAME} AS day_name, is_outlier, CAST(count(*) AS BIGINT) AS count"
    " FROM flagged GROUP BY ALL"
)


def fit_outlier_rates(train: DataFrame) -> DataFrame:
    """The month-weekday rate lookup learned from training rows with a target."""
    flagged = ops.flag_outliers(train, TARGET).withColumn("day_name", day_name("date"))
    return ops.outlier_rate_table(flagged)


def outlier_rate_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month-weekday outlier odds and probabilities of the target, persisted for scoring."""
    rates = fit_outlier_rates(_training(spark, data_dir))
    out_dir = out_dir or new_output_dir(spark, "outlier-rates")
    rates.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


_RATES = """
, cells AS (SELECT month, dayname(date) AS day_name, count(*) AS n, sum(is_outlier) AS k FROM flagged GROUP BY ALL),
grid AS (SELECT m.month, d.day_name FROM (SELECT DISTINCT month FROM flagged) m
         CROSS JOIN (SELECT DISTINCT dayname(date) AS day_name FROM flagged) d),
total AS (SELECT count(*) AS total FROM flagged),
rates AS (
  SELECT CAST(g.month AS VARCHAR) || '_' || g.day_name AS month_day,
         CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, CAST(coalesce(c.k, 0) AS BIGINT) AS n_outliers,
         CASE WHEN coalesce(c.k, 0) = 0 THEN 0.0 WHEN c.k = c.n THEN NULL ELSE c.k / (c.n - c.k) END AS out_nonout_ratio,
         CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0 ELSE c.k / c.n END AS has_outlier_proba,
         coalesce(c.k, 0) / t.total AS global_has_outlier_proba
  FROM grid g LEFT JOIN cells c USING (month, day_name), total t)
"""

OUTLIER_RATE_LOOKUP_SQL = with_ctes(CLEAN_READINGS, TRAINING, TARGET_FENCES, FLAGGED) + _RATES + (
    "SELECT * FROM rates"
)


def join_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the training month-weekday rates to the clean rows to score (inner match)."""
    rates = fit_outlier_rates(_training(spark, data_dir))
    scoring = ops.with_month_day(clean_scoring_rows(spark, data_dir))
    return ops.join_rates(scoring.select("id", "month_day"), rates).select(
        "id", "month_day", *ops.RATE_COLUMNS
    )


JOIN_OUTLIER_RATES_SQL = (
    with_ctes(CLEAN_READINGS, CLEAN_SCORING, TRAINING, TARGET_FENCES, FLAGGED)
    + _RATES
    + """
SELECT s.id, r.month_day, r.out_nonout_ratio, r.has_outlier_proba, r.global_has_outlier_proba
FROM clean_scoring s JOIN rates r ON CAST(s.month AS VARCHAR) || '_' || dayname(s.date) = r.month_day
"""
)
