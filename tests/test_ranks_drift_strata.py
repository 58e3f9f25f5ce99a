"""Column ranks, distribution distances, composite strata and modes on small built tables."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from airlens.operators import drift, imputation, ranking
from airlens.plans import splits


def test_distance_of_the_worked_example(spark):
    base = spark.createDataFrame([(1.0, None), (2.0, 1.0), (3.0, None)], "x double, gone double")
    other = spark.createDataFrame([(2.0, None), (3.0, None), (9.0, None), (None, None)], "x double, gone double")
    found = drift.distribution_distance(base, other, ["x", "gone"]).collect()
    assert [(r.column_name, r.outside_pct, r.distance) for r in found] == [
        ("x", pytest.approx(100 / 3), pytest.approx(1 / 3))
    ]
    missing = {r.column_name: r.pct for r in drift.missing_percentages(other, ["x", "gone"], "pct").collect()}
    assert missing == {"x": 25.0, "gone": 100.0}


@pytest.mark.parametrize("per_task", [10, 1_000_000])
def test_distance_matches_both_distribution_functions(spark, per_task):
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=300).round(1), rng.normal(0.4, 2, size=170).round(1)
    shares = [abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate([a, b])]
    frames = [spark.createDataFrame([(float(v),) for v in values], "x double") for values in (a, b)]
    found = drift.distribution_distance(*frames, ["x"], max_values_per_task=per_task).first()
    assert found.distance == pytest.approx(max(shares))
    assert found.outside_pct == pytest.approx(100 * ((b < a.min()) | (b > a.max())).mean())
    assert drift.distribution_distance(frames[0], frames[0], ["x"]).first().distance == 0


def test_only_ranges_that_can_hold_the_largest_gap_are_sorted(spark, monkeypatch):
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=2000), rng.normal(1, 1, size=1500)
    sorted_ranges = []
    inside = drift._largest_inside
    monkeypatch.setattr(drift, "_largest_inside", lambda blocks, ends, starts: sorted_ranges.extend(starts) or inside(blocks, ends, starts))
    frames = [spark.createDataFrame([(float(v),) for v in values], "x double") for values in (a, b)]
    found = drift.distribution_distance(*frames, ["x"], max_values_per_task=50).first()
    assert found.distance == pytest.approx(max(abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate([a, b])))
    assert 0 < len(sorted_ranges) < 20  # of 70


def check_shares(rows: list, strata: list[str]) -> None:
    assert sum(r.is_test for r in rows) == math.ceil(0.1 * len(rows) - 1e-9)
    sizes, tests = Counter(), Counter()
    for r in rows:
        stratum = tuple(r[s] for s in strata)
        sizes[stratum] += 1
        tests[stratum] += r.is_test
    assert all(abs(tests[s] - 0.1 * n) < 1 for s, n in sizes.items())


def test_composite_strata_keep_their_shares_whatever_the_order(spark):
    draw = random.Random(6)
    rows = [(f"k{i}", draw.choice([0, 0, 0, 0, 1]), draw.choice([None, "a", "b"]), i % 7) for i in range(501)]
    rows.append(("alone", 9, "z", 99))
    df = spark.createDataFrame(rows, "id string, flag int, kind string, month int")
    strata = ["flag", "kind", "month"]
    first = ranking.composite_stratified_split(df, strata, "id", 0.1, 42).collect()
    check_shares(first, strata)
    again = ranking.composite_stratified_split(df.orderBy("month").repartition(3), strata, "id", 0.1, 42).collect()
    assert sorted(first) == sorted(again)
    assert ranking.composite_stratified_split(df.limit(0), strata, "id", 0.1, 42).count() == 0


def test_split_by_outliers_holidays_and_months(spark, small_dir):
    check_shares(splits.stratified_split_by_flags(spark, small_dir).collect(), ["is_outlier", "is_holiday", "month"])


def test_equally_frequent_values_give_the_smallest(spark):
    rows = spark.createDataFrame([(5.0, None), (2.0, None), (5.0, None), (2.0, None), (9.0, None), (None, None)], "x double, y double")
    assert imputation.most_frequent(rows, ["x", "y"]) == {"x": 2.0, "y": None}
