"""Text files read line by line, each line with its exact number.

Files without ids say what a line belongs to by its position alone. Spark reads a
large file in several splits, and many files side by side, so a line's place in
its partition says little. Each split knows its file and where it starts there:
lines are counted per split, and the counts of the splits before it, in the order
of file names and starts, give every line its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.operators.sizing import broadcast_if_small
from airlens.session import checkpoint_dir


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` (from 1, over all files under ``path`` in name order) and its text ``value``.

    The lines are checkpointed first, so a lost executor cannot number them anew.
    """
    checkpoint_dir(spark)
    tagged = (
        spark.read.text(path)
        .select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"))
        .withColumn("_at", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    splits = tagged.groupBy("_file", "_start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    in_order = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select(
        "_file", "_start", "_first", F.coalesce(F.sum("_lines").over(in_order), F.lit(0)).alias("_before")
    )
    return tagged.join(broadcast_if_small(before), ["_file", "_start"]).select(
        (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line"), "value"
    )
