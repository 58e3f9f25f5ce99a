"""Observation tables: raw readings and rows to score, and their clean views.

The clean view is what every analysis starts from:

* one row per distinct ``id`` -- repeated rows are exact copies, so any copy
  may stand for the group;
* NaN in any double column becomes NULL, so aggregates skip it as missing;
* ``city`` and ``country`` are trimmed and case-folded to a capital first
  letter, so ``' kenya'`` and ``'KENYA'`` are the same place.

Deduplication is the one shuffle here (hash on ``id``); column pruning passes
through it, so a job that needs three columns only shuffles those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from airlens.functions.cleaning import nan_to_null, tidy_place
from airlens.schema import PLACE_COLUMNS, READINGS_TABLE_COLUMNS, SCORING_COLUMNS, TARGET
from airlens.sources.tables import read_table, require_columns

READINGS_TABLE = "readings"
SCORING_TABLE = "scoring_rows"


def clean_observations(df: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate on ``key``, turn NaN into NULL and tidy place names; keeps column order."""
    exprs = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, (DoubleType, FloatType)):
            exprs.append(nan_to_null(name).alias(name))
        elif name in PLACE_COLUMNS:
            exprs.append(tidy_place(name).alias(name))
        else:
            exprs.append(F.col(name))
    return df.dropDuplicates([key]).select(*exprs)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labelled readings, checked for every required column."""
    df = read_table(spark, data_dir, READINGS_TABLE)
    return require_columns(df, [c for c, _ in READINGS_TABLE_COLUMNS], READINGS_TABLE)


def read_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw unlabelled rows to score, checked for every required column."""
    df = read_table(spark, data_dir, SCORING_TABLE)
    return require_columns(df, [c for c, _ in SCORING_COLUMNS], SCORING_TABLE)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean view of the labelled readings (all rows, null targets included)."""
    return clean_observations(read_readings(spark, data_dir))


def clean_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean view of the rows to score."""
    return clean_observations(read_scoring_rows(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings that carry a target: the rows models and target statistics learn from."""
    return clean_readings(spark, data_dir).where(F.col(TARGET).isNotNull())


def write_clean_table(df: DataFrame, path: str) -> DataFrame:
    """Write a clean table as Parquet and return it read back from storage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
