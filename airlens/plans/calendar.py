"""Calendar and holiday jobs over the clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions import calendar as cal
from airlens.operators import holidays as holiday_ops
from airlens.plans.sql import CALENDAR, CLEAN_READINGS, DAY_NAME, SEASON_BAND, with_ctes
from airlens.sources.holidays import holiday_calendar
from airlens.sources.observations import clean_observations, clean_readings, read_readings


def add_calendar_features(df: DataFrame, date: str = "date", month: str = "month") -> DataFrame:
    """Year, day of year, quarter and its group, weekday, month-weekday key, leap year, season band."""
    d = F.col(date)
    return df.withColumns(
        {
            "year": F.year(d).cast("int"),
            "day_of_year": F.dayofyear(d).cast("int"),
            "quarter": F.quarter(d).cast("int"),
        }
    ).withColumns(
        {
            "quarter_group": cal.quarter_group("quarter"),
            "day_name": cal.day_name(d),
            "is_leap_year": cal.is_leap_year(d),
            "month_pm25_rate": cal.season_band(month),
        }
    ).withColumn("month_day", cal.month_day(F.col(month), F.col("day_name")))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every clean reading."""
    return add_calendar_features(clean_readings(spark, data_dir)).select(
        "id", "year", "day_of_year", "quarter", "quarter_group", "day_name", "month_day",
        "is_leap_year", "month_pm25_rate",
    )


CALENDAR_FEATURES_SQL = with_ctes(CLEAN_READINGS) + f"""
SELECT id, CAST(year(date) AS INTEGER) AS year, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN quarter(date) IN (1, 4) THEN 'first_fourth' ELSE 'second_third' END AS quarter_group,
       {DAY_NAME} AS day_name, CAST(month AS VARCHAR) || '_' || {DAY_NAME} AS month_day,
       ((year(date) % 4 = 0 AND year(date) % 100 <> 0) OR year(date) % 400 = 0) AS is_leap_year,
       {SEASON_BAND} AS month_pm25_rate
FROM clean
"""


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 holiday flag of every clean reading by (country, date)."""
    df = clean_readings(spark, data_dir).select("id", "country", "date")
    return holiday_ops.flag_holidays(df, holiday_calendar(spark, data_dir)).select(
        "id", "country", "date", "is_holiday"
    )


_FLAGGED_HOLIDAYS = """
, keys AS (SELECT DISTINCT holiday_country AS country, holiday_date AS date FROM calendar)
SELECT c.id, c.country, c.date, CAST(CASE WHEN k.country IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday
FROM clean c LEFT JOIN keys k ON c.country = k.country AND c.date = k.date
"""

FLAG_HOLIDAYS_SQL = with_ctes(CLEAN_READINGS, CALENDAR) + _FLAGGED_HOLIDAYS


def holiday_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """December 2023 readings of Kenya and Ghana with their holiday flag.

    Repeated rows are exact copies, so the dates are filtered in the scan, before the clean view.
    """
    december = read_readings(spark, data_dir).where(
        (F.col("date") >= F.lit("2023-12-01").cast("date")) & (F.col("date") <= F.lit("2023-12-31").cast("date"))
    ).select("id", "country", "date")
    df = clean_observations(december).where(F.col("country").isin("Kenya", "Ghana"))
    return holiday_ops.flag_holidays(df, holiday_calendar(spark, data_dir)).select(
        "id", "country", "date", "is_holiday"
    )


HOLIDAY_CHECK_ROWS_SQL = with_ctes(CLEAN_READINGS, CALENDAR) + _FLAGGED_HOLIDAYS + (
    " WHERE c.country IN ('Kenya', 'Ghana') AND c.date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'"
)


def non_holiday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings whose date is a holiday in no country of the calendar."""
    df = clean_readings(spark, data_dir).select("id", "date")
    return holiday_ops.non_holiday_dates(df, holiday_calendar(spark, data_dir))


NON_HOLIDAY_DATES_SQL = with_ctes(CLEAN_READINGS, CALENDAR) + (
    "SELECT id, date FROM clean WHERE date NOT IN (SELECT holiday_date FROM calendar WHERE holiday_date IS NOT NULL)"
)
