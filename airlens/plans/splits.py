"""Split and fold jobs over the clean training readings, and the fold export.

Fold files are written once, as one table partitioned by ``fold``: fold ``i``'s
test set is partition ``fold=i`` and its training set the other partitions, so
the export writes the rows once instead of twenty training copies. The
manifest lists, per fold, the test path and the training paths.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.operators import outliers as outlier_ops
from airlens.operators import ranking
from airlens.operators.holidays import flag_holidays
from airlens.plans.sql import CLEAN_READINGS, FLAGGED, TARGET_FENCES, TRAINING, with_ctes
from airlens.schema import TARGET
from airlens.session import new_output_dir
from airlens.sources.holidays import holiday_calendar
from airlens.sources.observations import training_rows

N_FOLDS = 20
SEED = 42


def holdout_split(spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Seeded split of training readings: exactly ``ceil(test_share * n)`` test rows."""
    rows = training_rows(spark, data_dir).select("id")
    return ranking.holdout_split(rows, "id", test_share, seed).select("id", "is_test")


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Seeded holdout of a share of training readings that keeps each month's share."""
    rows = training_rows(spark, data_dir).select("id", "month")
    return ranking.stratified_split(rows, "month", "id", test_share, seed).select("id", "month", "is_test")


def stratified_split_by_flags(
    spark: SparkSession, data_dir: str, test_share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Seeded holdout that keeps the shares of outliers, holidays and months together."""
    rows = training_rows(spark, data_dir).select("id", "country", "date", "month", TARGET)
    flagged = flag_holidays(outlier_ops.flag_outliers(rows, TARGET), holiday_calendar(spark, data_dir))
    kept = flagged.select("id", F.col("is_outlier").cast("int").alias("is_outlier"), "is_holiday", "month")
    return ranking.composite_stratified_split(kept, ["is_outlier", "is_holiday", "month"], "id", test_share, seed)


def kfold(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Contiguous, unshuffled folds of training readings in id order."""
    rows = training_rows(spark, data_dir).select("id")
    return ranking.kfold(rows, ["id"], k).select("id", "fold")


KFOLD_SQL = with_ctes(CLEAN_READINGS, TRAINING) + f"""
, ordered AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM training),
sized AS (SELECT id, pos, n // {N_FOLDS} AS q, n % {N_FOLDS} AS rem FROM ordered)
SELECT id, CAST(CASE WHEN pos < (q + 1) * rem THEN pos // (q + 1) + 1
                     ELSE rem + (pos - (q + 1) * rem) // q + 1 END AS INTEGER) AS fold
FROM sized
"""


def assign_stratified_folds(train: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Training rows with ``is_outlier`` of the target and their stratified fold 1..k."""
    flagged = outlier_ops.flag_outliers(train, TARGET)
    return ranking.stratified_kfold(flagged, "is_outlier", "id", k)


def export_folds(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_FOLDS) -> DataFrame:
    """Assign training readings to stratified, unshuffled folds and write every fold's sets.

    Returns ``id, fold, is_outlier`` read back from the written fold files.
    """
    out_dir = (out_dir or new_output_dir(spark, "folds")).rstrip("/")
    assigned = assign_stratified_folds(training_rows(spark, data_dir), k)
    rows_path = f"{out_dir}/rows"
    assigned.write.mode("errorifexists").partitionBy("fold").parquet(rows_path)
    write_fold_manifest(spark, rows_path, k, f"{out_dir}/manifest")
    return read_folds(spark, f"{out_dir}/manifest").select(
        "id", F.col("fold").cast("int").alias("fold"), F.col("is_outlier").cast("int").alias("is_outlier")
    )


def write_fold_manifest(spark: SparkSession, rows_path: str, k: int, manifest_path: str) -> None:
    """One manifest row per fold that has rows: its number, test path and training paths."""
    written = {r["fold"] for r in spark.read.parquet(rows_path).select("fold").distinct().collect()}
    parts = {i: f"{rows_path}/fold={i}" for i in range(1, k + 1) if i in written}
    entries = [(i, parts[i], json.dumps([parts[j] for j in parts if j != i]), rows_path) for i in parts]
    manifest = spark.createDataFrame(entries, "fold int, test_path string, train_paths string, rows_path string")
    manifest.withColumn("train_paths", F.from_json("train_paths", "array<string>")).coalesce(1).write.mode(
        "errorifexists"
    ).json(manifest_path)


def read_manifest(spark: SparkSession, manifest_path: str) -> list[dict]:
    """The manifest rows (one per fold, a few paths each)."""
    schema = "fold int, test_path string, train_paths array<string>, rows_path string"
    return [r.asDict() for r in spark.read.schema(schema).json(manifest_path).orderBy("fold").collect()]


def read_folds(spark: SparkSession, manifest_path: str) -> DataFrame:
    """All exported rows with their ``fold``, read through the manifest's fold paths."""
    entries = read_manifest(spark, manifest_path)
    if not entries:
        raise ValueError(f"empty fold manifest at {manifest_path}")
    base = entries[0]["rows_path"]
    paths = [e["test_path"] for e in entries]
    return spark.read.option("basePath", base).parquet(*paths)


_STRATIFIED_FOLDS = f"""
, classes AS (SELECT is_outlier, count(*) AS n FROM flagged GROUP BY is_outlier),
offsets AS (SELECT is_outlier, n, coalesce(sum(n) OVER (ORDER BY is_outlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM classes),
sizes AS (
  SELECT is_outlier, i + 1 AS fold,
         n // {N_FOLDS} + CASE WHEN (((i - o) % {N_FOLDS}) + {N_FOLDS}) % {N_FOLDS} < n % {N_FOLDS} THEN 1 ELSE 0 END AS size
  FROM offsets, range(0, {N_FOLDS}) t(i)),
bounds AS (
  SELECT is_outlier, fold, sum(size) OVER (PARTITION BY is_outlier ORDER BY fold) - size AS lo,
         sum(size) OVER (PARTITION BY is_outlier ORDER BY fold) AS hi FROM sizes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY is_outlier ORDER BY id) - 1 AS r FROM flagged),
assigned AS (
  SELECT r.*, CAST(b.fold AS INTEGER) AS fold FROM ranked r
  JOIN bounds b ON b.is_outlier = r.is_outlier AND r.r >= b.lo AND r.r < b.hi)
"""

EXPORT_FOLDS_SQL = with_ctes(CLEAN_READINGS, TRAINING, TARGET_FENCES, FLAGGED) + _STRATIFIED_FOLDS + (
    "SELECT id, fold, CAST(is_outlier AS INTEGER) AS is_outlier FROM assigned"
)


def fold_training_summary(
    spark: SparkSession, data_dir: str, folds_dir: str | None = None, k: int = N_FOLDS
) -> DataFrame:
    """Per fold: size of the test part and count, mean, sample deviation, min and max of
    the target over its training part (all other folds), from the exported fold files.

    One scan computes per-fold moments; each fold's training figures come from
    the totals minus its own part (means and squared deviations combined
    exactly), so the rows are never read once per fold.
    """
    if folds_dir is None:
        folds_dir = new_output_dir(spark, "folds")
        export_folds(spark, data_dir, folds_dir, k)
    rows = read_folds(spark, f"{folds_dir.rstrip('/')}/manifest")
    return training_part_summary(rows, TARGET, k)


def training_part_summary(rows: DataFrame, value: str, k: int) -> DataFrame:
    v = F.col(value)
    per_fold = rows.groupBy(F.col("fold").cast("int").alias("fold")).agg(
        F.count(F.lit(1)).alias("n_i"),
        F.count(v).alias("c_i"),
        F.avg(v).alias("m_i"),
        (F.var_pop(v) * F.count(v)).alias("q_i"),
        F.min(v).alias("lo_i"),
        F.max(v).alias("hi_i"),
    )
    # The per-fold table has one row per fold, so whole-table windows over it
    # are cheap; they give the totals every fold's training part is cut from.
    everything = Window.partitionBy()
    with_totals = per_fold.withColumn("c_all", F.sum("c_i").over(everything)).withColumn(
        "m_all", F.sum(F.col("m_i") * F.col("c_i")).over(everything) / F.col("c_all")
    )
    stats = with_totals.withColumn(
        "q_all",
        F.sum(
            F.coalesce(F.col("q_i"), F.lit(0.0))
            + F.col("c_i") * F.coalesce((F.col("m_i") - F.col("m_all")) ** 2, F.lit(0.0))
        ).over(everything),
    )
    c_t = F.col("c_all") - F.col("c_i")
    m_t = F.try_divide(F.col("c_all") * F.col("m_all") - F.col("c_i") * F.col("m_i"), c_t)
    q_t = F.col("q_all") - F.coalesce(F.col("q_i"), F.lit(0.0)) - F.try_divide(
        F.col("c_i") * c_t * (F.col("m_i") - m_t) ** 2, F.col("c_all")
    )
    moments = stats.select(
        "fold",
        "n_i",
        F.col("c_all").alias("_c_all"),
        c_t.alias("n_train"),
        m_t.alias("mean_pm2_5"),
        F.when(c_t >= 2, F.sqrt(F.greatest(q_t, F.lit(0.0)) / (c_t - 1))).alias("std_pm2_5"),
    )
    folds = list(range(1, k + 1))
    # Each fold's extremes count toward every other fold's training part.
    spread = per_fold.select(
        F.explode(F.array_remove(F.array(*[F.lit(f) for f in folds]), F.col("fold"))).alias("fold"),
        "lo_i",
        "hi_i",
    )
    extremes = spread.groupBy("fold").agg(F.min("lo_i").alias("min_pm2_5"), F.max("hi_i").alias("max_pm2_5"))
    return moments.join(extremes, "fold", "left").select(
        "fold",
        F.col("n_train").cast("long").alias("n_train"),
        F.col("n_i").cast("long").alias("n_test"),
        "mean_pm2_5",
        "std_pm2_5",
        "min_pm2_5",
        "max_pm2_5",
    )


FOLD_TRAINING_SUMMARY_SQL = with_ctes(CLEAN_READINGS, TRAINING, TARGET_FENCES, FLAGGED) + _STRATIFIED_FOLDS + """
, fold_sizes AS (SELECT fold, count(*) AS n_test FROM assigned GROUP BY fold)
SELECT f.fold, CAST(count(a.id) AS BIGINT) AS n_train, CAST(f.n_test AS BIGINT) AS n_test,
       avg(a.pm2_5) AS mean_pm2_5, stddev_samp(a.pm2_5) AS std_pm2_5, min(a.pm2_5) AS min_pm2_5,
       max(a.pm2_5) AS max_pm2_5
FROM fold_sizes f JOIN assigned a ON a.fold <> f.fold
GROUP BY f.fold, f.n_test
"""
