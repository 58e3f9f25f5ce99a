"""Transform jobs: state fitted on the clean readings, applied unchanged to the
clean rows to score (imputation, encoders and scalers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.functions.calendar import day_name, season_band
from airlens.operators import encoding, imputation
from airlens.plans.sql import CLEAN_READINGS, CLEAN_SCORING, DAY_NAME, SEASON_BAND, with_ctes
from airlens.schema import READINGS
from airlens.sources.observations import clean_readings, clean_scoring_rows


def impute_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing readings of the rows to score with the training median of their month."""
    lookup = imputation.group_medians(clean_readings(spark, data_dir), "month", READINGS)
    scoring = clean_scoring_rows(spark, data_dir).select("id", "month", *READINGS)
    return imputation.fill_from_lookup(scoring, lookup, "month", READINGS)


IMPUTE_BY_MONTH_SQL = with_ctes(CLEAN_READINGS, CLEAN_SCORING) + (
    ", med AS (SELECT month, " + ", ".join(f"median({c}) AS {c}" for c in READINGS)
    + " FROM clean WHERE month IS NOT NULL GROUP BY month)\n"
    + "SELECT s.id, s.month, " + ", ".join(f"coalesce(s.{c}, m.{c}) AS {c}" for c in READINGS)
    + " FROM clean_scoring s LEFT JOIN med m ON s.month = m.month"
)


def impute_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing readings of the rows to score with each reading's overall training median."""
    medians = imputation.global_medians(clean_readings(spark, data_dir), READINGS)
    scoring = clean_scoring_rows(spark, data_dir).select("id", *READINGS)
    return imputation.fill_constants(scoring, medians)


IMPUTE_GLOBAL_SQL = with_ctes(CLEAN_READINGS, CLEAN_SCORING) + (
    ", med AS (SELECT " + ", ".join(f"median({c}) AS {c}" for c in READINGS) + " FROM clean)\n"
    + "SELECT s.id, " + ", ".join(f"coalesce(s.{c}, m.{c}) AS {c}" for c in READINGS)
    + " FROM clean_scoring s, med m"
)


PLACED_READINGS = ["site_latitude", "site_longitude", *READINGS]


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing readings and coordinates of the rows to score with their most frequent training value."""
    modes = imputation.most_frequent(clean_readings(spark, data_dir), PLACED_READINGS)
    return imputation.fill_constants(clean_scoring_rows(spark, data_dir).select("id", *PLACED_READINGS), modes)


IMPUTE_MOST_FREQUENT_SQL = with_ctes(
    CLEAN_READINGS,
    CLEAN_SCORING,
    *[
        f"m_{c} AS (SELECT {c} AS v FROM clean WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
        for c in PLACED_READINGS
    ],
) + "SELECT id, " + ", ".join(f"coalesce({c}, (SELECT v FROM m_{c})) AS {c}" for c in PLACED_READINGS) + " FROM clean_scoring"


def _categorical(df: DataFrame) -> DataFrame:
    return df.withColumn("day_name", day_name("date")).withColumn("season_band", season_band("month"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of country, weekday and season band learned on training rows."""
    train = _categorical(clean_readings(spark, data_dir))
    scoring = _categorical(clean_scoring_rows(spark, data_dir))
    codes = {c: encoding.fit_label_codes(train, c) for c in ("country", "day_name", "season_band")}
    return scoring.select(
        "id",
        *[encoding.label_code(c, labels).alias(f"{c}_code") for c, labels in codes.items()],
    )


def _label_sql(col: str, expr: str) -> str:
    return (
        f"{col}_codes AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code"
        f" FROM (SELECT DISTINCT {expr} AS label FROM clean WHERE {expr} IS NOT NULL))"
    )


LABEL_ENCODE_SQL = with_ctes(
    CLEAN_READINGS,
    CLEAN_SCORING,
    _label_sql("country", "country"),
    _label_sql("day_name", DAY_NAME),
    _label_sql("season_band", SEASON_BAND),
) + f"""
SELECT s.id, c.code AS country_code, d.code AS day_name_code, b.code AS season_band_code
FROM clean_scoring s
JOIN country_codes c ON c.label = s.country
JOIN day_name_codes d ON d.label = {DAY_NAME.replace('date', 's.date')}
JOIN season_band_codes b ON b.label = {SEASON_BAND.replace('month', 's.month')}
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per training weekday and season band for the rows to score."""
    train = _categorical(clean_readings(spark, data_dir))
    scoring = _categorical(clean_scoring_rows(spark, data_dir))
    cols = []
    for c in ("day_name", "season_band"):
        cols += encoding.one_hot(c, encoding.distinct_labels(train, c))
    return scoring.select("id", *cols)


ONE_HOT_ENCODE_SQL = with_ctes(CLEAN_READINGS, CLEAN_SCORING) + "SELECT id, " + ", ".join(
    [f"CAST({DAY_NAME} = '{d}' AS INTEGER) AS day_name_{d}" for d in encoding.WEEKDAYS]
    + [f"CAST({SEASON_BAND} = '{b}' AS INTEGER) AS season_band_{b}" for b in ("high", "low", "medium")]
) + " FROM clean_scoring"


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each reading of the rows to score with training mean and population deviation."""
    scales = encoding.fit_standard_scale(clean_readings(spark, data_dir), READINGS)
    scoring = clean_scoring_rows(spark, data_dir)
    return scoring.select("id", *[encoding.standard_scaled(c, scales[c]).alias(c) for c in READINGS])


STANDARD_SCALE_SQL = with_ctes(CLEAN_READINGS, CLEAN_SCORING) + (
    ", st AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in READINGS)
    + " FROM clean)\nSELECT s.id, "
    + ", ".join(
        f"CASE WHEN s.{c} IS NULL THEN NULL WHEN st.s_{c} = 0 THEN 0.0 ELSE (s.{c} - st.m_{c}) / st.s_{c} END AS {c}"
        for c in READINGS
    )
    + " FROM clean_scoring s, st"
)


def quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reading of the rows to score through its training distribution to a normal score."""
    knots = encoding.fit_quantile_normal(clean_readings(spark, data_dir), READINGS)
    scoring = clean_scoring_rows(spark, data_dir).select("id", *READINGS)
    return encoding.with_quantile_normal(scoring, knots).select("id", *READINGS)
