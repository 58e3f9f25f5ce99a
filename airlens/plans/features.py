"""Model-ready feature tables: fitted on training readings, applied to any rows.

The steps, in order: calendar fields and season band; the target-outlier flag
(training only); the three month-weekday outlier rates; the holiday flag;
presence flags of readings that had gaps in training (1 present, 0 missing,
taken before filling); monthly-median filling with an overall-median fallback;
and the decision which readings stay (at most 2% missing in training).

``FeatureState`` is everything learned from training rows. It is a handful of
small tables and numbers, written once as Parquet and JSON, so scoring never
rereads training rows and never needs a target. Scoring keeps every row: the
rate and holiday lookups are left joins, and unmatched keys get 0.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import holidays as holiday_ops
from airlens.operators import imputation
from airlens.operators import outliers as outlier_ops
from airlens.operators.sizing import broadcast_if_small
from airlens.plans.calendar import add_calendar_features
from airlens.plans.outliers import fit_outlier_rates
from airlens.schema import READINGS, TARGET
from airlens.session import new_output_dir
from airlens.sources.holidays import holiday_calendar, holiday_keys
from airlens.sources.observations import clean_scoring_rows, training_rows

CALENDAR_COLUMNS = ["year", "day_of_year", "quarter", "quarter_group", "day_name", "month_day", "is_leap_year",
                    "month_pm25_rate"]


@dataclass
class FeatureState:
    fences: outlier_ops.Fences
    rates: DataFrame
    holidays: DataFrame
    indicator_columns: list[str]
    kept_readings: list[str]
    monthly_medians: DataFrame
    overall_medians: dict[str, float | None]

    def save(self, path: str) -> None:
        path = path.rstrip("/")
        spark = self.rates.sparkSession
        self.rates.write.mode("errorifexists").parquet(f"{path}/rates")
        self.holidays.write.mode("errorifexists").parquet(f"{path}/holidays")
        self.monthly_medians.write.mode("errorifexists").parquet(f"{path}/monthly_medians")
        scalars = {
            "fences": [self.fences.column, self.fences.lower, self.fences.upper],
            "indicator_columns": self.indicator_columns,
            "kept_readings": self.kept_readings,
            "overall_medians": self.overall_medians,
        }
        spark.createDataFrame([(json.dumps(scalars),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{path}/scalars")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        path = path.rstrip("/")
        scalars = json.loads(spark.read.text(f"{path}/scalars").first()[0])
        column, lower, upper = scalars["fences"]
        return cls(
            fences=outlier_ops.Fences(column, lower, upper),
            rates=spark.read.parquet(f"{path}/rates"),
            holidays=spark.read.parquet(f"{path}/holidays"),
            indicator_columns=scalars["indicator_columns"],
            kept_readings=scalars["kept_readings"],
            monthly_medians=spark.read.parquet(f"{path}/monthly_medians"),
            overall_medians=scalars["overall_medians"],
        )


def fit_feature_state(train: DataFrame, calendar: DataFrame, max_missing_pct: float = 2.0) -> FeatureState:
    """Learn every piece of feature state from training rows that carry a target.

    The state takes several passes over the training rows, so they are kept
    (memory, spilling to disk) for the fit instead of being read and
    deduplicated again for every pass.
    """
    train = train.persist()
    try:
        fences = outlier_ops.fit_fences(train, TARGET)
        decisions = imputation.sparse_column_decisions(train, READINGS, max_missing_pct).collect()
        kept = [r.column_name for r in decisions if r.kept]
        rates = fit_outlier_rates(train).select("month_day", *outlier_ops.RATE_COLUMNS)
        rates = fill_undefined_rates(rates)
        return FeatureState(
            fences=fences,
            rates=broadcast_if_small(rates),
            holidays=broadcast_if_small(holiday_keys(calendar)),
            indicator_columns=imputation.columns_with_nulls(train, READINGS),
            kept_readings=kept,
            monthly_medians=broadcast_if_small(imputation.group_medians(train, "month", READINGS)),
            overall_medians=imputation.global_medians(train, READINGS),
        )
    finally:
        train.unpersist()


def fill_undefined_rates(rates: DataFrame) -> DataFrame:
    """Give a key whose rows are all outliers, and whose odds are undefined, the largest odds seen."""
    largest = rates.agg(*(F.max(c).alias(c) for c in outlier_ops.RATE_COLUMNS)).first()
    return rates.fillna({c: largest[c] for c in outlier_ops.RATE_COLUMNS if largest[c] is not None})


def apply_features(df: DataFrame, state: FeatureState, with_target: bool) -> DataFrame:
    """The model-ready table for ``df``; the target and its outlier flag only when asked."""
    out = add_calendar_features(df)
    rates = state.rates
    out = out.join(broadcast_if_small(rates), "month_day", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0.0)) for c in outlier_ops.RATE_COLUMNS}
    )
    out = holiday_ops.flag_holidays(out, state.holidays.select(
        F.col("country").alias("holiday_country"), F.col("date").alias("holiday_date")
    ))
    out = imputation.missing_indicators(out, state.indicator_columns)
    out = imputation.fill_from_lookup(out, state.monthly_medians, "month", READINGS)
    out = imputation.fill_constants(out, state.overall_medians)
    columns = ["id", "month", *CALENDAR_COLUMNS, *outlier_ops.RATE_COLUMNS, "is_holiday"]
    columns += [f"ismiss_{c}" for c in state.indicator_columns] + state.kept_readings
    if with_target:
        out = out.withColumn("is_outlier", state.fences.is_outlier(TARGET).cast("int"))
        columns += ["is_outlier", TARGET]
    return out.select(*columns)


def training_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model-ready training table, with its fitted state written for scoring."""
    out_dir = (out_dir or new_output_dir(spark, "feature-state")).rstrip("/")
    train = training_rows(spark, data_dir)
    state = fit_feature_state(train, holiday_calendar(spark, data_dir))
    state.save(out_dir)
    return apply_features(train, FeatureState.load(spark, out_dir), with_target=True)


def scoring_features(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The rows to score with the training features, from saved training state only."""
    if state_dir is None:
        state_dir = new_output_dir(spark, "feature-state")
        fit_feature_state(training_rows(spark, data_dir), holiday_calendar(spark, data_dir)).save(state_dir)
    state = FeatureState.load(spark, state_dir)
    return apply_features(clean_scoring_rows(spark, data_dir), state, with_target=False)
