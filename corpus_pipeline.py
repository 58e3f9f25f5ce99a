"""From raw documents to packed training sequences, stage by stage.

1. ``toxicity`` drops documents that the weakly supervised classifier rejects.
2. ``near_duplicates`` keeps one document of each near-duplicate class.
3. ``repeated_passages`` removes passages that an earlier document has.
4. ``secrets`` replaces credentials by a mark.
5. ``packing`` tokenises what is left and packs it into training sequences.

Each stage reads all that the one before has written. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.llm import near_duplicates, packing, repeats, secrets, toxicity
from airlens.session import new_output_dir
from airlens.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return repeats.drop_repeats(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a mark in place of every secret."""
    return secrets.redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids in pieces, with their places in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's rows are written and read again."""
    folder = new_output_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
