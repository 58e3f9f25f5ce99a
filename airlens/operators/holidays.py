"""Holiday joins of observations against a flattened calendar.

* ``flag_holidays`` is an existence test: a left join to the *distinct*
  (country, date) keys, so several holidays on one date never add rows;
* ``non_holiday_dates`` is an anti join on the date alone, ignoring country.

Calendars hold a few hundred rows per country and year; they are broadcast
once their size is checked, and the observations are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.sizing import broadcast_if_small
from airlens.sources.holidays import holiday_keys


def flag_holidays(
    df: DataFrame,
    calendar: DataFrame,
    country: str = "country",
    date: str = "date",
    flag_col: str = "is_holiday",
) -> DataFrame:
    """Add ``is_holiday``: 1 when (country, date) is a calendar holiday, else 0."""
    keys = holiday_keys(calendar).select(
        F.col("country").alias(country), F.col("date").alias(date), F.lit(1).alias("_holiday")
    )
    joined = df.join(broadcast_if_small(keys), [country, date], "left")
    return joined.withColumn(flag_col, F.coalesce(F.col("_holiday"), F.lit(0)).cast("int")).drop(
        "_holiday"
    )


def non_holiday_dates(df: DataFrame, calendar: DataFrame, date: str = "date") -> DataFrame:
    """Rows whose date is no holiday in any country of the calendar."""
    dates = calendar.where(F.col("holiday_date").isNotNull()).select(
        F.col("holiday_date").alias(date)
    ).distinct()
    return df.join(broadcast_if_small(dates), date, "left_anti").select(*df.columns)
