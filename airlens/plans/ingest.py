"""Ingest jobs: clean tables, the holiday calendar and schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import profile
from airlens.plans.sql import CALENDAR, CLEAN_READINGS, CLEAN_SCORING, with_ctes
from airlens.schema import READINGS_TABLE_COLUMNS, SCORING_COLUMNS
from airlens.session import new_output_dir
from airlens.sources import holidays, observations
from airlens.sources.delivered import read_delivered

_READINGS_COLS = ", ".join(c for c, _ in READINGS_TABLE_COLUMNS)
_SCORING_COLS = ", ".join(c for c, _ in SCORING_COLUMNS)


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw labelled readings and write them as Parquet; returns the written table."""
    out_dir = out_dir or new_output_dir(spark, "clean-readings")
    return observations.write_clean_table(observations.clean_readings(spark, data_dir), out_dir)


INGEST_READINGS_SQL = with_ctes(CLEAN_READINGS) + f"SELECT {_READINGS_COLS} FROM clean"


def import_csv_readings(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import labelled readings delivered as CSV into the clean table; returns the written table.

    Lines that cannot be read are written, with their files, under ``out_dir/quarantine``.
    """
    out_dir = (out_dir or new_output_dir(spark, "imported-readings")).rstrip("/")
    rows, broken = read_delivered(spark, csv_dir, READINGS_TABLE_COLUMNS)
    broken.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return observations.write_clean_table(observations.clean_observations(rows), f"{out_dir}/readings")


def ingest_scoring_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw rows to score and write them as Parquet; returns the written table."""
    out_dir = out_dir or new_output_dir(spark, "clean-scoring-rows")
    return observations.write_clean_table(observations.clean_scoring_rows(spark, data_dir), out_dir)


INGEST_SCORING_ROWS_SQL = with_ctes(CLEAN_SCORING) + f"SELECT {_SCORING_COLS} FROM clean_scoring"


def holiday_calendar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the stored holiday responses and write the calendar; returns the written table."""
    out_dir = out_dir or new_output_dir(spark, "holiday-calendar")
    calendar = holidays.holiday_calendar(spark, data_dir)
    calendar.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*holidays.CALENDAR_COLUMNS)


HOLIDAY_CALENDAR_SQL = with_ctes(CALENDAR) + (
    "SELECT holiday_name, holiday_desc, holiday_country, holiday_date, holiday_type,"
    " holiday_types, holiday_loc FROM calendar"
)


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and text columns of the readings table with their schema position."""
    return profile.typed_columns(observations.read_readings(spark, data_dir))


def _numeric_columns_sql() -> str:
    rows = []
    for i, (c, t) in enumerate(READINGS_TABLE_COLUMNS):
        kind = "numeric" if t in ("double", "int") else ("text" if t == "string" else None)
        if kind:
            rows.append(f"({i + 1}, '{c}', '{kind}')")
    return (
        "SELECT CAST(position AS INTEGER) AS position, column_name, kind FROM (VALUES "
        + ", ".join(rows)
        + ") AS t(position, column_name, kind)"
    )


NUMERIC_COLUMNS_SQL = _numeric_columns_sql()


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count per column of the readings table as stored."""
    return profile.schema_profile(observations.read_readings(spark, data_dir))


def _schema_profile_sql() -> str:
    parts = []
    for i, (c, t) in enumerate(READINGS_TABLE_COLUMNS):
        present = f"count({c})" if t != "double" else f"count(CASE WHEN NOT isnan({c}) THEN 1 END)"
        parts.append(
            f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type,"
            f" CAST({present} AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS n_rows FROM readings"
        )
    return "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _schema_profile_sql()
