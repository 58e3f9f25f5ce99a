"""Exact quantiles and positions against brute-force pandas and NumPy results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airlens.operators import quantiles
from airlens.operators.quantiles import column_quantiles, exact_quantiles
from airlens.operators.ranking import (
    holdout_split,
    kfold,
    largest_remainder_quotas,
    row_index,
    stratified_fold_sizes,
    stratified_kfold,
    stratified_split,
)


def _values(spark, rows):
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("limit", [2_000_000, 7])
def test_exact_quantiles_match_numpy(spark, limit):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("a", 57), ("b", 1), ("c", 200)):
        vals = np.round(rng.standard_cauchy(n), 2)
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("d", None)]
    out = exact_quantiles(
        _values(spark, rows), ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"],
        max_values_per_task=limit,
    ).toPandas().set_index("g")
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, grp in pdf.groupby("g"):
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert out.loc[g, name] == pytest.approx(np.quantile(grp.v, p), abs=1e-12)
        assert out.loc[g, "n"] == len(grp)
    assert "d" not in out.index


def test_fixture_fences_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    row = column_quantiles(df, ["x"], [0.25, 0.75], ["q1", "q3"]).first()
    assert (row.q1, row.q3, row.n) == (2.0, 4.0, 5)


def test_median_of_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert column_quantiles(df, ["x"], [0.5], ["m"]).first().m == 2.5


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as string) as k").repartition(7)
    out = row_index(df, ["k"], rows_per_partition=600).toPandas()
    assert sorted(out.row_index) == list(range(5000))
    assert list(out.sort_values("row_index").k) == sorted(out.k)


def test_kfold_sizes(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(8)], "id string")
    out = kfold(df, ["id"], 3).toPandas().sort_values("id")
    assert list(out.fold) == [1, 1, 1, 2, 2, 2, 3, 3]


def test_stratified_kfold_fixture(spark):
    rows = [(f"r{i}", c) for i, c in enumerate("aaaabbbb")]
    df = spark.createDataFrame(rows, "id string, cls string")
    out = stratified_kfold(df, "cls", "id", 3).toPandas().sort_values("id")
    assert list(out.fold) == [1, 1, 2, 3, 1, 2, 2, 3]
    assert stratified_fold_sizes([4, 4], 3) == [[2, 1, 1], [1, 2, 1]]


def test_holdout_is_exact_and_partition_free(spark):
    df = spark.range(0, 1001).selectExpr("concat('ID_', id) as id")
    a = holdout_split(df.repartition(3), "id", 0.25, 42).toPandas().set_index("id").is_test
    b = holdout_split(df.repartition(11), "id", 0.25, 42).toPandas().set_index("id").is_test
    assert a.sum() == math.ceil(0.25 * 1001)
    assert (a.sort_index() == b.sort_index()).all()


def test_stratified_split_quotas(spark):
    rows = [(f"id{i}", 1 + i % 7) for i in range(503)]
    df = spark.createDataFrame(rows, "id string, month int")
    out = stratified_split(df, "month", "id", 0.1, 42).toPandas()
    assert out.is_test.sum() == math.ceil(0.1 * 503)
    for _, grp in out.groupby("month"):
        assert abs(grp.is_test.sum() - 0.1 * len(grp)) < 1
    q = largest_remainder_quotas([(1, 15), (2, 15)], 0.1)
    assert sum(q.values()) == 3


def test_large_groups_keep_their_null_key(spark):
    rows = [(g, float(v)) for g in ("a", None) for v in range(101)]
    out = exact_quantiles(_values(spark, rows), ["g"], "v", [0.5], ["m"], max_values_per_task=7)
    assert {r.g: (r.n, r.m) for r in out.collect()} == {"a": (101, 50.0), None: (101, 50.0)}


def test_a_range_that_misses_its_quantile_does_not_matter(spark, monkeypatch):
    sound = quantiles._ranges

    def shifted(*args):
        found = sound(*args)
        return found if found is None else found.withColumns({"_from0": F.lit(90.0), "_to0": F.lit(95.0)})

    monkeypatch.setattr(quantiles, "_ranges", shifted)
    out = exact_quantiles(_values(spark, [("a", float(v)) for v in range(101)]), ["g"], "v", [0.5], ["m"])
    assert [(r.n, r.m) for r in out.collect()] == [(101, 50.0)]
