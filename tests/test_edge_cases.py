"""Edge cases on small inputs built here, and brute-force checks of the operators."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airlens.functions import calendar as cal
from airlens.functions.cleaning import nan_to_null, tidy_place
from airlens.operators import  holidays, imputation, outliers, profile
from airlens.sources.holidays import flatten_holidays
from airlens.sources.observations import clean_observations


def test_fences_flags_and_caps(spark):
    df = spark.createDataFrame([(float(v),) if v is not None else (None,) for v in (1, 2, 3, 4, 100, None)], "x double")
    f = outliers.fences(df, ["x"]).first()
    assert (f.lower, f.upper) == (-1.0, 7.0)
    flagged = outliers.flag_outliers(df, "x").toPandas()
    assert list(flagged.is_outlier) == [0, 0, 0, 0, 1, 0]
    capped = outliers.cap_outliers(df, "x").toPandas()["x_outlier_imputed"].tolist()
    assert capped[:5] == [1.0, 2.0, 3.0, 4.0, 7.0] and math.isnan(capped[5])


def test_value_on_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 7)], "x double")
    assert outliers.flag_outliers(df, "x").agg(F.sum("is_outlier")).first()[0] == 0


def test_group_fill_leaves_unfillable_nulls(spark):
    train = spark.createDataFrame(
        [(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, None), (2, None)], "month int, x double"
    )
    score = spark.createDataFrame([(1, None), (2, None), (3, None), (1, 5.0)], "month int, x double")
    for stat, want in (("median", 2.5), ("mean", 4.0), ("min", 1.0)):
        lookup = imputation.group_statistics(train, "month", ["x"], stat)
        out = {(r.month, r.x) for r in imputation.fill_from_lookup(score, lookup, "month", ["x"]).collect()}
        assert out == {(1, want), (2, None), (3, None), (1, 5.0)}


def test_presence_flags_are_one_when_present(spark):
    df = spark.createDataFrame([(5.0,), (None,)], "x double")
    assert [r.ismiss_x for r in imputation.missing_indicators(df, ["x"]).collect()] == [1, 0]


def test_sparse_column_rule(spark):
    rows = [(None if i < 2 else 1.0, None if i < 3 else 1.0) for i in range(100)]
    df = spark.createDataFrame(rows, "a double, b double")
    kept = {r.column_name: r.kept for r in imputation.sparse_column_decisions(df, ["a", "b"]).collect()}
    assert kept == {"a": True, "b": False}


def test_local_date_ignores_offset(spark):
    for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        df = spark.createDataFrame([("2023-03-21T00:24:20+03:00",), ("2023-12-12",), ("2024-01-01 10:00:00",)], "s string")
        got = [r.d for r in df.select(cal.date_only("s").alias("d")).collect()]
        assert got == [dt.date(2023, 3, 21), dt.date(2023, 12, 12), dt.date(2024, 1, 1)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_weekday_key_and_leap_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), 2), (dt.date(2023, 1, 2), 1)], "d date, m int")
    rows = df.select(
        cal.month_day("m", cal.day_name("d")).alias("k"), cal.is_leap_year("d").alias("leap"),
        cal.quarter_group(F.quarter("d")).alias("g"),
    ).collect()
    assert [(r.k, r.leap, r.g) for r in rows] == [("2_Thursday", True, "first_fourth"), ("1_Monday", False, "first_fourth")]


def test_holiday_flag_never_multiplies_rows(spark):
    calendar = spark.createDataFrame(
        [("Kenya", dt.date(2023, 12, 12)), ("Kenya", dt.date(2023, 12, 12))], "holiday_country string, holiday_date date"
    )
    rows = spark.createDataFrame(
        [("a", "Kenya", dt.date(2023, 12, 12)), ("b", "Ghana", dt.date(2023, 12, 12))], "id string, country string, date date"
    )
    out = {r.id: r.is_holiday for r in holidays.flag_holidays(rows, calendar).collect()}
    assert out == {"a": 1, "b": 0}


def test_flatten_holidays_keeps_two_on_one_date_and_drops_refetch(spark):
    # Made-up holiday responses for the test.
    h = [("A", "d", {"name": "Kenya"}, {"iso": "2023-12-12"}, ["National holiday"], "All"),
         ("B", "d", {"name": "Kenya"}, {"iso": "2023-12-12T08:00:00+03:00"}, [], "All")]
    holidays_struct = [dict(name=a, description=b, country=c, date=d, type=e, locations=f) for a, b, c, d, e, f in h]
    schema = (
        "country_code string, year int, response struct<holidays: array<struct<name: string, description: string, "
        "country: struct<name: string>, date: struct<iso: string>, type: array<string>, locations: string>>>"
    )
    responses = spark.createDataFrame([("KE", 2023, {"holidays": holidays_struct})] * 2, schema)
    out = flatten_holidays(responses).orderBy("holiday_name").collect()
    assert [(r.holiday_name, r.holiday_date, r.holiday_type) for r in out] == [
        ("A", dt.date(2023, 12, 12), "National holiday"), ("B", dt.date(2023, 12, 12), None)
    ]


def test_clean_view(spark):
    # Made-up raw rows: a repeated id, a NaN reading and untidy place names.
    df = spark.createDataFrame(
        [("x", " kenya", "NAIROBI ", float("nan")), ("x", " kenya", "NAIROBI ", float("nan")), ("y", "KENYA", "nairobi", 1.5)],
        "id string, country string, city string, v double",
    )
    rows = sorted(clean_observations(df).collect())
    assert [(r.id, r.country, r.city, r.v) for r in rows] == [("x", "Kenya", "Nairobi", None), ("y", "Kenya", "Nairobi", 1.5)]
    assert spark.range(1).select(nan_to_null(F.lit(float("inf"))).alias("v")).first().v == float("inf")
    assert spark.range(1).select(tidy_place(F.lit("\tghana ")).alias("v")).first().v == "Ghana"


def test_box_statistics_whiskers(spark):
    df = spark.createDataFrame([("k", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    r = profile.box_statistics(df, "v", "g").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_histogram_constant_and_max_bins(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.column_name, r.bin): r["count"] for r in profile.histogram(df, ["a", "b"], 2).collect()}
    assert rows == {("a", 1): 1, ("a", 2): 2, ("b", 1): 3}


def test_rates_on_fixture(spark):
    rows = [(1, "Monday", f) for f in (1, 0, 0, 0)] + [(1, "Tuesday", 0), (1, "Tuesday", 0), (2, "Monday", 1)]
    df = spark.createDataFrame(rows, "month int, day_name string, is_outlier int")
    got = {r.month_day: r for r in outliers.outlier_rate_table(df).collect()}
    assert got["1_Monday"].out_nonout_ratio == pytest.approx(1 / 3)
    assert got["1_Monday"].has_outlier_proba == pytest.approx(1 / 4)
    assert got["1_Monday"].global_has_outlier_proba == pytest.approx(1 / 7)
    assert got["1_Tuesday"].out_nonout_ratio == 0.0
    assert got["2_Monday"].out_nonout_ratio is None and got["2_Monday"].has_outlier_proba == 1.0
    assert got["2_Tuesday"].n_rows == 0 and got["2_Tuesday"].has_outlier_proba == 0.0
    assert sum(r.global_has_outlier_proba for r in got.values()) == pytest.approx(2 / 7)


def test_distinct_values_are_counted_without_the_rest_of_their_rows(spark):
    rows = spark.createDataFrame(
        [("a", 1, 0.0, None), ("b", 1, -0.0, None), ("c", None, 2.5, None), ("c", 3, None, None)],
        "name string, n int, x double, nothing string",
    )
    found = {r.column_name: (r.n_distinct, r.n_distinct_with_null) for r in profile.cardinality(rows).collect()}
    assert found == {"name": (3, 3), "n": (2, 3), "x": (2, 3), "nothing": (0, 1)}
    assert {tuple(r)[1:] for r in profile.cardinality(rows.limit(0)).collect()} == {(0, 0)}
    plan = profile.cardinality(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
