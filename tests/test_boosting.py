"""Boosting on a shared binned table: the trees themselves, held-out parts, and rows in several blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.operators import boosting as b
from airlens.operators.boosting import BoostingParams, ModelSpec

SMALL = BoostingParams(learning_rate=0.3, max_leaf_nodes=6, min_samples_leaf=5, max_iter=12, l2_regularization=0.5)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    n = 600
    x = rng.normal(size=(3, n)).round(2)
    y = 10 + 4 * (x[0] > 0) + x[1] ** 2 + rng.normal(scale=0.1, size=n)
    data = [
        (f"r{i:04d}", None if i % 7 == 0 else float(x[0, i]), float("nan") if i % 11 == 0 else float(x[1, i]),
         float(x[2, i]), float(y[i]), i % 4)
        for i in range(n)
    ]
    return spark.createDataFrame(data, "id string, a double, b double, c double, y double, part int").persist()


def best_by_trial(x: np.ndarray, y: np.ndarray, params: BoostingParams) -> tuple[float, int, float]:
    """Gain, feature and threshold of the best first split, trying every one."""
    def score(values: np.ndarray) -> float:
        return values.sum() ** 2 / (len(values) + params.l2_regularization)

    best = (-np.inf, -1, 0.0)
    for f in range(len(x)):
        for threshold in np.unique(x[f])[:-1]:
            left = x[f] <= threshold
            if min(left.sum(), (~left).sum()) >= params.min_samples_leaf:
                gain = score(y[left]) + score(y[~left]) - score(y)
                if gain > best[0] + 1e-9:
                    best = (gain, f, float(threshold))
    return best


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 30, size=(4, 300)).astype(np.uint8)
    y = rng.normal(size=300) + 2 * (codes[2] > 11)
    y -= y.mean()
    gain, feature, threshold = best_by_trial(codes, y, SMALL)
    found = b.best_splits(b.histograms(codes, y, np.zeros(300, dtype=np.int64), np.ones(300, dtype=bool), [0]), SMALL)[0]
    assert found[0] == pytest.approx(gain) and (int(found[1]), found[2]) == (feature, threshold)
    left = codes[feature] <= threshold
    assert found[3:] == pytest.approx([y[left].sum(), left.sum(), y[~left].sum(), (~left).sum()])


def test_blocks_passes_and_held_out_parts_agree(rows):
    few = BoostingParams(0.8, 6, 5, 3, 0.5)
    specs = [ModelSpec(few, held_out=p) for p in range(4)] + [ModelSpec(BoostingParams(0.1, 4, 9, 2))]
    edges = b.bin_edges(rows, ["a", "b", "c"])
    whole, split = (
        b.fit_models(rows, specs, ["a", "b", "c"], "y", edges=edges, block_rows=n).orderBy("model").collect()
        for n in (1000, 200)
    )
    for one, other in zip(whole, split):
        assert (one.n_train, one.n_test) == (other.n_train, other.n_test) == ((450, 150) if one.model < 4 else (600, 0))
        assert one.fills == other.fills and [t.feature for t in one.trees] == [t.feature for t in other.trees]
        assert one.train_rmse == pytest.approx(other.train_rmse)
        assert one.test_rmse == (None if one.model == 4 else pytest.approx(other.test_rmse))
        assert max(sum(f < 0 for f in t.feature) for t in one.trees) <= specs[one.model].params.max_leaf_nodes
    assert len(whole[0].trees) == 3 and len(whole[4].trees) == 2


def test_each_tree_sees_its_share_of_rows_and_features(rows):
    params = BoostingParams(0.3, 6, 5, 8, subsample=0.5, colsample=0.34)
    fitted, again = (b.fit_models(rows, [ModelSpec(params)], ["a", "b", "c"], "y").first() for _ in range(2))
    assert fitted == again
    used = [{f for f in t.feature if f >= 0} for t in fitted.trees]
    assert all(len(u) == 1 for u in used) and set().union(*used) == {0, 1, 2}
    assert 200 < params.rows_of(0, 0, 600).sum() < 400
    few = BoostingParams(0.8, 6, 5, 2, subsample=0.5, colsample=0.67)
    blocks = b.fit_models(rows, [ModelSpec(few)], ["a", "b", "c"], "y", block_rows=300).first()
    assert len(blocks.trees) == 2 and all(len({f for f in t.feature if f >= 0}) <= 2 for t in blocks.trees)


def test_saved_models_predict_what_was_measured(spark, rows, tmp_path):
    specs = [ModelSpec(SMALL, held_out=p) for p in range(4)]
    b.fit_models(rows, specs, ["a", "b", "c"], "y").write.parquet(str(tmp_path / "models"))
    models = spark.read.parquet(str(tmp_path / "models"))
    out = b.predict(rows.withColumn("prediction", F.lit("clash")), models, ["a", "b", "c"], model="part")
    errors = {r.part: r.e for r in out.groupBy("part").agg(
        F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2)).alias("e")).collect()}
    assert errors == {r.held_out: pytest.approx(r.test_rmse) for r in models.collect()}
    assert max(errors.values()) < 0.6 * rows.agg(F.stddev("y")).first()[0]
    with pytest.raises(ValueError):
        b.predict(rows, models, ["a", "b", "c"])


def test_missing_columns_one_row_and_no_rows(spark, rows):
    nothing = rows.withColumn("a", F.lit(None).cast("double"))
    fitted = b.fit_models(nothing, [ModelSpec(SMALL)], ["a", "b"], "y").first()
    assert all(f != 0 for t in fitted.trees for f in t.feature)
    one = b.fit_models(rows.limit(1), [ModelSpec(SMALL)], ["a", "b"], "y").first()
    assert (one.n_train, one.train_rmse) == (1, 0.0)
    assert b.fit_models(rows.limit(0), [ModelSpec(SMALL)], ["a", "b"], "y").count() == 0


def test_only_the_smaller_of_two_children_is_counted():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 200, size=(3, 900)).astype(np.uint8)
    y = 3.0 * (codes[0] > 150) + (codes[1] > 40) + rng.normal(size=900)
    y -= y.mean()
    growth, used, node = b.grow(BoostingParams(0.5, 12, 5), np.arange(3)), np.ones(900, dtype=bool), np.zeros(900, dtype=int)
    (tree, wanted), levels = next(growth), 0
    with pytest.raises(StopIteration):
        while True:
            found = b.histograms(codes, y, node, used, wanted)
            if levels:
                assert found[1, 0].sum() <= 450
            _, wanted = growth.send(found)
            node, levels = tree.step(codes, node), levels + 1
    leaf = tree.leaf_of(codes)
    assert levels > 2 and len(np.unique(leaf)) == 12
    for n in np.unique(leaf):
        assert tree.value[n] == pytest.approx(0.5 * y[leaf == n].mean(), abs=1e-6)


def test_passes_leave_no_query_plans_behind(spark, rows, monkeypatch):
    def refuse(*_):
        raise AssertionError("each tree would add to the plan of the next")

    plans = []
    kept = type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *a: plans.append(1) or kept(df, *a))
    monkeypatch.setattr(type(rows), "checkpoint", refuse)
    monkeypatch.setattr(b, "TREES_PER_CHECKPOINT", 2)
    fitted = b.fit_models(rows, [ModelSpec(BoostingParams(0.5, 4, 5, 5))], ["a", "b", "c"], "y", block_rows=400).first()
    assert len(fitted.trees) == 5 and len(plans) == 2


def test_many_models_share_one_copy_of_the_rows(spark):
    block = spark.createDataFrame([(0, bytearray(b"codes"))], "block int, codes binary")
    models = b._for_each_model(block, 7)
    assert "Exchange RoundRobin" not in models._jdf.queryExecution().executedPlan().toString()
    assert [len(rows) for rows in models.rdd.glom().collect()] == [1] * 7
    assert sorted(r.model for r in models.collect()) == list(range(7))
