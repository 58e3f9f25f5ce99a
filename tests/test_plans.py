"""Physical plans stay on the JVM and read only the columns a job needs."""

from __future__ import annotations

import pytest

from airlens.plans import calendar, profiling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(profiling.target_mean_by_month_weekday(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("sulphurdioxide" not in s for s in schemas)


def test_date_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(calendar.holiday_check_rows(spark, small_dir))
    assert "GreaterThanOrEqual(date,2023-12-01)" in plan
