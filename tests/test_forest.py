"""Forests grown in passes over blocks of a binned table."""

from __future__ import annotations

import numpy as np
import pytest

from airlens.operators.boosting import predict
from airlens.operators.forest import ForestParams, fit_forest

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 3))
    y = np.where(x[:, 0] > 0.3, 10.0, -5.0) + 2 * x[:, 1] + rng.normal(size=3000) * 0.1
    return spark.createDataFrame(
        [(f"r{i}", *map(float, v), float(t)) for i, (v, t) in enumerate(zip(x, y))], "id string, a double, b double, c double, y double"
    ).persist()


def _told(rows, forest):
    told = predict(rows, forest, FEATURES).toPandas().sort_values("id")
    return told.prediction.to_numpy(), told.y.to_numpy()


def test_a_forest_explains_most_of_the_target_and_repeats_itself(rows):
    params = ForestParams(n_trees=20, max_depth=6, tried=2)
    told, target = _told(rows, fit_forest(rows, params, FEATURES, "y"))
    assert np.sqrt(np.mean((told - target) ** 2)) < 0.2 * target.std()
    again, _ = _told(rows.repartition(5), fit_forest(rows.repartition(5), params, FEATURES, "y"))
    assert (told == again).all()


def test_trees_on_all_rows_do_not_depend_on_the_blocks(rows):
    params = ForestParams(n_trees=3, max_depth=5, tried=2, bootstrap=False)
    one, other = (fit_forest(rows, params, FEATURES, "y", block_rows=n).first() for n in (750_000, 100))
    assert [t.left for t in one.trees] == [t.left for t in other.trees]
    assert [t.feature for t in one.trees] == [t.feature for t in other.trees]


def test_leaves_keep_their_least_number_of_rows_and_their_mean(rows):
    forest = fit_forest(rows, ForestParams(1, 4, 3, bootstrap=False, min_samples_leaf=200), FEATURES, "y")
    told, target = _told(rows, forest)
    for value in np.unique(told):
        assert (told == value).sum() >= 200
        assert value == pytest.approx(target[told == value].mean(), abs=1e-6)


def test_a_constant_target_gives_a_single_leaf(spark):
    rows = spark.createDataFrame([(str(i), float(i), 7.1) for i in range(50)], "id string, a double, y double")
    forest = fit_forest(rows, ForestParams(2, 3, 1), ["a"], "y")
    assert [len(t.left) for t in forest.first().trees] == [1, 1]
    assert predict(rows, forest, ["a"]).first().prediction == pytest.approx(7.1)
