"""Incremental scoring: rows to score arrive as Parquet files and are scored as they come.

The stream reads new files in a folder, cleans them like the batch clean view
(NaN as null, tidy place names) and writes ``id, pm2_5`` predictions of a saved
submission model, one folder ``batch_id=<n>`` per batch. Which ids have been seen
is kept as keyed state in the stream's checkpoint, so a batch costs what it brings,
however much has been scored before, and a row counts once however late or often
it comes. A batch that is retried after a failure reads its own folder and adds
only what its first try has not written.

The state holds every id. For more ids than fit the executors' memory, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airlens.functions.cleaning import nan_to_null, tidy_place
from airlens.plans.submission import fit_submission_model, load_submission_model, submission_rows
from airlens.schema import PLACE_COLUMNS, SCORING_COLUMNS
from airlens.session import new_output_dir
from airlens.sources.observations import SCORING_TABLE, training_rows
from airlens.sources.tables import table_path

OUTPUT_SCHEMA = "id string, pm2_5 double"


def scoring_schema() -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in SCORING_COLUMNS))


def clean_rows(rows: DataFrame) -> DataFrame:
    exprs = []
    for c, t in SCORING_COLUMNS:
        if t == "double":
            exprs.append(nan_to_null(c).alias(c))
        elif c in PLACE_COLUMNS:
            exprs.append(tidy_place(c).alias(c))
        else:
            exprs.append(F.col(c))
    return rows.select(*exprs)


def start_scoring_stream(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    checkpoint_location: str | None = None,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Score files arriving under ``input_dir`` with the model saved in ``model_dir``.

    A stream that is started again with the same output goes on where it stopped. Its
    checkpoint lies in the output folder unless ``checkpoint_location`` names another.
    """
    output_dir = output_dir.rstrip("/")
    model = load_submission_model(spark, model_dir)
    reader = spark.readStream.schema(scoring_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    first_arrivals = clean_rows(reader.parquet(input_dir)).dropDuplicates(["id"])
    nothing = spark.createDataFrame([], OUTPUT_SCHEMA)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output_dir}/batch_id={batch_id}"
        nothing.write.mode("append").parquet(folder)  # so that there is a folder to read
        written = batch.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(folder).select("id")
        new = batch.join(written, "id", "left_anti")
        submission_rows(model.predict(new)).write.mode("append").parquet(folder)

    writer = first_arrivals.writeStream.foreachBatch(score_batch).option(
        "checkpointLocation", checkpoint_location or f"{output_dir}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """``id, pm2_5, batch_id`` of all rows scored so far."""
    return spark.read.schema(f"{OUTPUT_SCHEMA}, batch_id bigint").parquet(output_dir)


def scoring_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int = 100
) -> DataFrame:
    """Fit and save the submission model, then score the stored rows to score as they would arrive."""
    out_dir = (out_dir or new_output_dir(spark, "scoring-stream")).rstrip("/")
    fit_submission_model(training_rows(spark, data_dir), f"{out_dir}/fitted")
    # A stream reads a table that is stored as one file only through a pattern; this one matches that name alone.
    stored = table_path(data_dir, f"{{{SCORING_TABLE}}}")
    start_scoring_stream(
        spark, stored, f"{out_dir}/fitted", f"{out_dir}/scores", files_per_batch=files_per_batch
    ).awaitTermination()
    return read_scores(spark, f"{out_dir}/scores")
