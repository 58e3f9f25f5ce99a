"""Holiday calendar from stored holiday-service responses.

Each stored response holds the holidays of one country and year as a nested
document. Flattening explodes the holiday array into one row per holiday.
The date keeps its *local* calendar day: the ISO text is cut before any time or
offset, so no time-zone conversion can move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.calendar import date_only
from airlens.sources.tables import read_table, require_columns

HOLIDAY_TABLE = "holiday_responses"

CALENDAR_COLUMNS = [
    "holiday_name",
    "holiday_desc",
    "holiday_country",
    "holiday_date",
    "holiday_type",
    "holiday_types",
    "holiday_loc",
]


def flatten_holidays(responses: DataFrame) -> DataFrame:
    """One row per holiday; a response fetched twice adds no rows.

    ``holiday_types`` keeps the full type list and ``holiday_type`` its first
    element (null for an empty list).
    """
    require_columns(responses, ["response"], HOLIDAY_TABLE)
    h = responses.select(F.explode("response.holidays").alias("h"))
    return h.select(
        F.col("h.name").alias("holiday_name"),
        F.col("h.description").alias("holiday_desc"),
        F.col("h.country.name").alias("holiday_country"),
        date_only(F.col("h.date.iso")).alias("holiday_date"),
        F.get(F.col("h.type"), 0).alias("holiday_type"),
        F.col("h.type").alias("holiday_types"),
        F.col("h.locations").alias("holiday_loc"),
    ).distinct()


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened calendar of the stored responses under ``data_dir``."""
    return flatten_holidays(read_table(spark, data_dir, HOLIDAY_TABLE))


def holiday_keys(calendar: DataFrame) -> DataFrame:
    """Distinct (country, date) pairs of a calendar: the key of the holiday flag."""
    return (
        calendar.where(F.col("holiday_country").isNotNull() & F.col("holiday_date").isNotNull())
        .select(F.col("holiday_country").alias("country"), F.col("holiday_date").alias("date"))
        .distinct()
    )
