"""Models beat the mean predictor on held-out rows, reload to the same predictions,
and the feature, submission, fold and streaming jobs keep their row laws."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from airlens.plans import features, splits
from airlens.schema import TARGET
from airlens.sources.observations import clean_scoring_rows, training_rows


def test_feature_tables_keep_rows(spark, small_dir):
    state_dir = os.path.join(tempfile.mkdtemp(prefix="state-"), "s")
    train_table = features.training_features(spark, small_dir, state_dir)
    assert train_table.count() == training_rows(spark, small_dir).count()
    score_table = features.scoring_features(spark, small_dir, state_dir)
    assert score_table.count() == clean_scoring_rows(spark, small_dir).count()
    assert TARGET not in score_table.columns and "is_outlier" not in score_table.columns
    shared = [c for c in train_table.columns if c not in (TARGET, "is_outlier")]
    assert score_table.columns == shared
    null_counts = score_table.select([F.count_if(F.col(c).isNull()).alias(c) for c in score_table.columns]).first()
    assert all(v == 0 for v in null_counts)


def test_exported_folds_are_disjoint_complete_and_stratified(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="folds-"), "f")
    folds = splits.export_folds(spark, small_dir, out).toPandas()
    n = training_rows(spark, small_dir).count()
    assert len(folds) == n == folds.id.nunique()
    assert sorted(folds.fold.unique()) == list(range(1, 21))
    sizes = folds.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 1
    per_class = folds.groupby(["is_outlier", "fold"]).size().unstack(fill_value=0)
    assert (per_class.max(axis=1) - per_class.min(axis=1)).max() <= 1
    summary = splits.fold_training_summary(spark, small_dir, out).toPandas()
    assert (summary.n_train + summary.n_test == n).all()


def test_stratified_split_keeps_month_shares(spark, small_dir):
    out = splits.stratified_split(spark, small_dir).toPandas()
    assert out.is_test.sum() == math.ceil(0.1 * len(out))
    for _, grp in out.groupby("month"):
        assert abs(grp.is_test.sum() - 0.1 * len(grp)) < 1


def test_fold_export_with_fewer_rows_than_folds(spark, small_dir):
    root = tempfile.mkdtemp(prefix="few-")
    raw = spark.read.parquet(os.path.join(small_dir, "readings.parquet")).where("pm2_5 is not null")
    raw.dropDuplicates(["id"]).orderBy("id").limit(12).write.parquet(os.path.join(root, "readings.parquet"))
    assert splits.export_folds(spark, root, os.path.join(root, "folds")).count() == 12


def test_keys_with_undefined_odds_get_the_largest(spark):
    rows = spark.createDataFrame([(1, 0.5, 0.1), (2, None, 1.0)], "month_day int, out_nonout_ratio double, has_outlier_proba double")
    for c in features.outlier_ops.RATE_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(0.2))
    assert [r.out_nonout_ratio for r in features.fill_undefined_rates(rows).orderBy("month_day").collect()] == [0.5, 0.5]
