"""Tables delivered as CSV files whose columns stand in any order, broken lines among them.

Spark matches CSV columns by place. Here every file's header is read first; files
with the same header are read together under a schema in that order, and the
parts are joined by column name. A line with missing or surplus fields, or with a
number or date that cannot be read, is set aside with its file instead of being
half read.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.session import checkpoint_dir
from airlens.sources.tables import MissingColumnsError

BROKEN = "_broken_line"
#: Stands for a value that is not there while a file is read, so that a quoted empty text differs from it.
NOTHING = "\u0000"


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Every distinct header line under ``path`` and the files that start with it."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_block_start").alias("start"),
    ).where(F.col("start") == 0)
    firsts = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    found = firsts.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return {r.header: r.files for r in found.collect()}


def read_delivered(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """The readable rows with the wanted ``(name, type)`` columns, and the broken lines as ``file, line``.

    Texts may hold commas, doubled quotes and line breaks in quotes; a quoted empty text
    stays empty, an unquoted one is null. Further columns are left out. Fails if a file
    lacks a wanted column.
    """
    types = dict(columns)
    names = [c for c, _ in columns]
    wanted = ", ".join(f"`{c}` {t}" for c, t in [*columns, (BROKEN, "string"), ("_file", "string")])
    rows = spark.createDataFrame([], wanted)
    for header, files in sorted(file_headers(spark, path).items()):
        given = next(csv.reader([header]))
        missing = [c for c in names if c not in given]
        if missing:
            raise MissingColumnsError(f"{files[0]} lacks required columns: {', '.join(missing)}")
        schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in [*given, BROKEN])
        part = (
            spark.read.schema(schema)
            .options(header=True, multiLine=True, escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN,
                     columnPruning=False, nullValue=NOTHING)
            .csv(files)
        )
        rows = rows.unionByName(part.select(*names, BROKEN, F.col("_metadata.file_path").alias("_file")))
    checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)  # parsed once, in full, for both results
    broken = rows.where(F.col(BROKEN).isNotNull()).select(F.col("_file").alias("file"), F.col(BROKEN).alias("line"))
    return rows.where(F.col(BROKEN).isNull()).select(*names), broken
