"""Profiling jobs over the clean readings: summaries, missing values, distinct
counts, grouped means, imputation lookups and the numbers behind the plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.calendar import day_name
from airlens.operators import drift, imputation, outliers, profile
from airlens.operators.holidays import flag_holidays
from airlens.plans.calendar import add_calendar_features
from airlens.plans.sql import (
    CALENDAR,
    CLEAN_READINGS,
    CLEAN_SCORING,
    DAY_NAME,
    SEASON_BAND,
    TRAINING,
    with_ctes,
)
from airlens.schema import READINGS, READINGS_AND_TARGET, READINGS_TABLE_COLUMNS, TARGET
from airlens.session import new_output_dir
from airlens.sources.holidays import holiday_calendar
from airlens.sources.observations import clean_readings, clean_scoring_rows, training_rows

_NUMERIC = [c for c, t in READINGS_TABLE_COLUMNS if t in ("double", "int")]
_ALL = [c for c, _ in READINGS_TABLE_COLUMNS]


def _names_values(cols: list[str]) -> str:
    return "(VALUES " + ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(cols)) + ") AS n(position, column_name)"


def _long(cols: list[str], source: str = "clean", keys: str = "") -> str:
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    k = f"{keys}, " if keys else ""
    return (
        f"(UNPIVOT (SELECT {k}{casts} FROM {source}) ON {', '.join(cols)} "
        "INTO NAME column_name VALUE value)"
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every numeric column."""
    return profile.describe(clean_readings(spark, data_dir), _NUMERIC)


DESCRIBE_COLUMNS_SQL = with_ctes(CLEAN_READINGS) + f"""
, stats AS (
  SELECT column_name, count(*) AS cnt, avg(value) AS mean, stddev_samp(value) AS sd,
         min(value) AS mn, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, max(value) AS mx
  FROM {_long(_NUMERIC)} GROUP BY column_name)
SELECT n.column_name, CAST(coalesce(cnt, 0) AS BIGINT) AS count, mean, sd AS stddev, mn AS min,
       q25, q50, q75, mx AS max
FROM {_names_values(_NUMERIC)} LEFT JOIN stats s USING (column_name)
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per column of the clean readings."""
    return profile.missing_profile(clean_readings(spark, data_dir)).drop("position")


def _missing_counts_sql() -> str:
    parts = [
        f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) - count({c}) AS n_missing, count(*) AS n_rows FROM clean"
        for i, c in enumerate(_ALL)
    ]
    return "missing AS (\n" + "\nUNION ALL\n".join(parts) + ")"


MISSING_PROFILE_SQL = with_ctes(CLEAN_READINGS, _missing_counts_sql()) + (
    "SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing,"
    " CAST(n_missing AS DOUBLE) * 100.0 / n_rows AS pct_missing FROM missing"
)


def columns_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the clean readings with at least one missing value, in schema order."""
    return profile.columns_with_missing(clean_readings(spark, data_dir)).select(
        F.col("position").cast("int").alias("position"), "column_name"
    )


COLUMNS_WITH_MISSING_SQL = with_ctes(CLEAN_READINGS, _missing_counts_sql()) + (
    "SELECT CAST(position AS INTEGER) AS position, column_name FROM missing WHERE n_missing > 0"
)


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column of the clean readings, without and with null."""
    return profile.cardinality(clean_readings(spark, data_dir))


CARDINALITY_SQL = with_ctes(CLEAN_READINGS) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct,"
    f" CAST(count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END AS BIGINT)"
    " AS n_distinct_with_null FROM clean"
    for c in _ALL
)


def distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (site, country, city) combinations with their row counts."""
    return profile.group_counts(clean_readings(spark, data_dir), ["site_id", "country", "city"])


DISTINCT_SITES_SQL = with_ctes(CLEAN_READINGS) + (
    "SELECT site_id, country, city, CAST(count(*) AS BIGINT) AS n_rows FROM clean GROUP BY ALL"
)


def target_mean_by_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean target per month and weekday."""
    df = clean_readings(spark, data_dir).withColumn("day_name", day_name("date"))
    return profile.group_mean(df, ["month", "day_name"], TARGET, "mean_pm2_5")


TARGET_MEAN_BY_MONTH_WEEKDAY_SQL = with_ctes(CLEAN_READINGS, TRAINING) + (
    f"SELECT month, {DAY_NAME} AS day_name, CAST(count(*) AS BIGINT) AS n_rows,"
    " avg(pm2_5) AS mean_pm2_5 FROM training GROUP BY ALL"
)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and date of clean readings with no missing value in any column."""
    return profile.complete_rows(clean_readings(spark, data_dir)).select("id", "date")


COMPLETE_ROWS_SQL = with_ctes(CLEAN_READINGS) + (
    "SELECT id, date FROM clean WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _ALL)
)


def earliest_latest_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` clean readings by date, then id."""
    return profile.head_tail(clean_readings(spark, data_dir), ["date", "id"], n, ["id", "date", TARGET])


EARLIEST_LATEST_ROWS_SQL = with_ctes(CLEAN_READINGS) + """
SELECT 'head' AS "end", CAST(pos AS INTEGER) AS pos, id, date, pm2_5 FROM (
  SELECT id, date, pm2_5, row_number() OVER (ORDER BY date, id) AS pos FROM clean) WHERE pos <= 5
UNION ALL
SELECT 'tail' AS "end", CAST(pos AS INTEGER) AS pos, id, date, pm2_5 FROM (
  SELECT id, date, pm2_5, row_number() OVER (ORDER BY date DESC, id DESC) AS pos FROM clean) WHERE pos <= 5
"""


def target_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds 0.8 x min and 1.2 x max of the training target."""
    return profile.target_range(clean_readings(spark, data_dir), TARGET)


TARGET_RANGE_SQL = with_ctes(CLEAN_READINGS) + (
    "SELECT CAST(count(pm2_5) AS BIGINT) AS n, min(pm2_5) * 0.8 AS low, max(pm2_5) * 1.2 AS high FROM clean"
)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and total target per country and season band."""
    return profile.category_totals(clean_readings(spark, data_dir), TARGET)


CATEGORY_TOTALS_SQL = with_ctes(CLEAN_READINGS) + (
    f"SELECT country, {SEASON_BAND} AS season_band, CAST(count(*) AS BIGINT) AS n_rows,"
    " sum(pm2_5) AS sum_pm2_5 FROM clean GROUP BY ALL"
)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of the target on each reading."""
    return profile.linear_trends(clean_readings(spark, data_dir), READINGS, TARGET)


LINEAR_TREND_SQL = with_ctes(CLEAN_READINGS) + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(n AS BIGINT) AS n,
  CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
  CASE WHEN n >= 2 AND sxx > 0 THEN ay - (sxy / sxx) * ax END AS intercept,
  CASE WHEN n >= 2 AND sxx > 0 THEN CASE WHEN syy = 0 THEN 1.0 ELSE sxy * sxy / (sxx * syy) END END AS r2
FROM (SELECT regr_count(pm2_5, {c}) AS n, regr_sxx(pm2_5, {c}) AS sxx, regr_sxy(pm2_5, {c}) AS sxy,
             regr_syy(pm2_5, {c}) AS syy, regr_avgx(pm2_5, {c}) AS ax, regr_avgy(pm2_5, {c}) AS ay FROM clean)"""
    for c in READINGS
)


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of every reading and the target."""
    return profile.histogram(clean_readings(spark, data_dir), READINGS_AND_TARGET, bins)


HISTOGRAM_SQL = with_ctes(CLEAN_READINGS) + f"""
, long AS (SELECT * FROM {_long(READINGS_AND_TARGET)}),
bounds AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM long GROUP BY column_name),
binned AS (
  SELECT l.column_name, b.lo, b.hi,
         CAST(CASE WHEN b.hi = b.lo THEN 1
                   ELSE least(floor((l.value - b.lo) / ((b.hi - b.lo) / 20.0)) + 1, 20) END AS INTEGER) AS bin
  FROM long l JOIN bounds b USING (column_name))
SELECT column_name, bin, lo + (bin - 1) * ((hi - lo) / 20.0) AS bin_low, lo + bin * ((hi - lo) / 20.0) AS bin_high,
       CAST(count(*) AS BIGINT) AS count
FROM binned GROUP BY column_name, bin, lo, hi
"""


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the target per country."""
    return profile.box_statistics(clean_readings(spark, data_dir), TARGET, "country")


BOX_STATISTICS_SQL = with_ctes(CLEAN_READINGS, TRAINING) + """
, q AS (SELECT country, count(*) AS n, quantile_cont(pm2_5, 0.25) AS q1, quantile_cont(pm2_5, 0.5) AS med,
               quantile_cont(pm2_5, 0.75) AS q3 FROM training GROUP BY country),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.country, CAST(f.n AS BIGINT) AS n_rows, f.q1, f.med AS median, f.q3,
       min(CASE WHEN t.pm2_5 BETWEEN f.lo AND f.hi THEN t.pm2_5 END) AS whisker_low,
       max(CASE WHEN t.pm2_5 BETWEEN f.lo AND f.hi THEN t.pm2_5 END) AS whisker_high,
       CAST(count(CASE WHEN t.pm2_5 < f.lo OR t.pm2_5 > f.hi THEN 1 END) AS BIGINT) AS n_outliers
FROM f JOIN training t USING (country) GROUP BY f.country, f.n, f.q1, f.med, f.q3
"""


def month_weekday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed month with every observed weekday and its row count, 0 when empty."""
    df = clean_readings(spark, data_dir).withColumn("day_name", day_name("date"))
    counts = profile.group_counts(df, ["month", "day_name"])
    grid = outliers.month_weekday_grid(df, counts)
    return grid.select("month", "day_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


MONTH_WEEKDAY_GRID_SQL = with_ctes(CLEAN_READINGS) + f"""
, d AS (SELECT month, {DAY_NAME} AS day_name FROM clean)
SELECT m.month, w.day_name, CAST(count(d.month) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT month FROM d WHERE month IS NOT NULL) m
CROSS JOIN (SELECT DISTINCT day_name FROM d) w
LEFT JOIN d ON d.month = m.month AND d.day_name = w.day_name
GROUP BY m.month, w.day_name
"""


def monthly_medians(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly median of every reading -- the imputation lookup -- persisted for scoring."""
    lookup = imputation.group_medians(clean_readings(spark, data_dir), "month", READINGS)
    out_dir = out_dir or new_output_dir(spark, "monthly-medians")
    lookup.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("month", *READINGS)


MONTHLY_MEDIANS_SQL = with_ctes(CLEAN_READINGS) + (
    "SELECT month, " + ", ".join(f"CAST(median({c}) AS DOUBLE) AS {c}" for c in READINGS)
    + " FROM clean WHERE month IS NOT NULL GROUP BY month"
)


def imputation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and reading pairs with no value to learn a monthly statistic from."""
    return imputation.imputation_coverage(clean_readings(spark, data_dir), "month", READINGS)


IMPUTATION_COVERAGE_SQL = with_ctes(CLEAN_READINGS) + "\nUNION ALL\n".join(
    f"SELECT month, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows FROM clean"
    f" WHERE month IS NOT NULL GROUP BY month HAVING count({c}) = 0"
    for c in READINGS
)


def drop_sparse_columns(spark: SparkSession, data_dir: str, max_pct: float = 2.0) -> DataFrame:
    """Which readings stay as features: those with at most ``max_pct`` percent missing."""
    return imputation.sparse_column_decisions(clean_readings(spark, data_dir), READINGS, max_pct)


DROP_SPARSE_COLUMNS_SQL = with_ctes(CLEAN_READINGS) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS DOUBLE) * 100.0 / count(*) AS pct_missing,"
    f" CAST(count(*) - count({c}) AS DOUBLE) * 100.0 / count(*) <= 2.0 AS kept FROM clean"
    for c in READINGS
)


def monthly_means_and_minima(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly mean and minimum of every reading and the target, persisted as lookups for filling."""
    found = clean_readings(spark, data_dir).groupBy("month").agg(
        *[F.struct(F.avg(c).alias("mean"), F.min(c).alias("min")).alias(c) for c in READINGS_AND_TARGET]
    )
    lookup = found.unpivot(["month"], READINGS_AND_TARGET, "column_name", "found").select(
        "month", "column_name", F.col("found.mean").alias("mean_value"), F.col("found.min").alias("min_value")
    )
    out_dir = out_dir or new_output_dir(spark, "monthly-means-and-minima")
    lookup.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


MONTHLY_MEANS_AND_MINIMA_SQL = with_ctes(CLEAN_READINGS) + "\nUNION ALL\n".join(
    f"SELECT month, '{c}' AS column_name, avg({c}) AS mean_value, min({c}) AS min_value FROM clean GROUP BY month"
    for c in READINGS_AND_TARGET
)


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, how far the rows to score lie from the training rows."""
    train = clean_readings(spark, data_dir).select("id", *READINGS)
    scoring = clean_scoring_rows(spark, data_dir).select("id", *READINGS)
    return (
        drift.missing_percentages(train, READINGS, "missing_pct_training")
        .join(drift.missing_percentages(scoring, READINGS, "missing_pct_scoring"), "column_name")
        .join(drift.distribution_distance(train, scoring, READINGS), "column_name", "left")
    )


SCORING_DRIFT_SQL = with_ctes(CLEAN_READINGS, CLEAN_SCORING) + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  (SELECT 100.0 * (count(*) - count({c})) / count(*) FROM clean) AS missing_pct_training,
  (SELECT 100.0 * (count(*) - count({c})) / count(*) FROM clean_scoring) AS missing_pct_scoring,
  (SELECT 100.0 * count(CASE WHEN {c} < lo OR {c} > hi THEN 1 END) / nullif(count({c}), 0)
   FROM clean_scoring, (SELECT min({c}) AS lo, max({c}) AS hi FROM clean) WHERE lo IS NOT NULL) AS outside_pct,
  (SELECT max(abs(a / nullif(n, 0) - b / nullif(m, 0))) FROM (
    SELECT sum(sum(t)) OVER (ORDER BY v) AS a, sum(sum(1 - t)) OVER (ORDER BY v) AS b,
           sum(sum(t)) OVER () AS n, sum(sum(1 - t)) OVER () AS m
    FROM (SELECT {c} AS v, 1 AS t FROM clean UNION ALL SELECT {c}, 0 FROM clean_scoring) WHERE v IS NOT NULL
    GROUP BY v)) AS distance"""
    for c in READINGS
)


FACTORS = ["hour", "month", "day_name", "quarter", "quarter_group", "month_pm25_rate", "is_holiday"]


def target_means_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean target per value of each calendar factor, all factors in one scan."""
    rows = training_rows(spark, data_dir).select("country", "date", "hour", "month", TARGET)
    flagged = add_calendar_features(flag_holidays(rows, holiday_calendar(spark, data_dir)))
    return profile.by_each_factor(
        flagged, FACTORS, F.count(F.lit(1)).alias("n_rows"), F.avg(TARGET).alias("mean_pm2_5")
    )


_FACTOR_SQL = {
    "hour": "hour", "month": "month", "day_name": DAY_NAME, "quarter": "quarter(date)",
    "quarter_group": "CASE WHEN quarter(date) IN (1, 4) THEN 'first_fourth' ELSE 'second_third' END",
    "month_pm25_rate": SEASON_BAND, "is_holiday": "is_holiday",
}
TARGET_MEANS_BY_FACTOR_SQL = with_ctes(
    CLEAN_READINGS, TRAINING, CALENDAR,
    "keys AS (SELECT DISTINCT holiday_country, holiday_date FROM calendar)",
    "flagged AS (SELECT t.*, CAST(k.holiday_date IS NOT NULL AS INTEGER) AS is_holiday FROM training t"
    " LEFT JOIN keys k ON k.holiday_country = t.country AND k.holiday_date = t.date)",
) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS factor, CAST({expr} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_rows,"
    f" avg(pm2_5) AS mean_pm2_5 FROM flagged GROUP BY {expr}"
    for name, expr in _FACTOR_SQL.items()
)
