"""Reading the stored Parquet tables and checking their columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """A table lacks columns that a job requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Fail with a clear message when any required column is absent."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df
