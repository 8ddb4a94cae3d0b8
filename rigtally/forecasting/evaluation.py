"""Forecast evaluation metrics. Scored facts have ``actual``, ``predicted`` and ``baseline``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigtally.functions.calendar import month_label, quarter_label
from rigtally.functions.money import money_total, percent_difference
from rigtally.functions.stats import r_squared, rmse, has_multiple_values
from rigtally.operators.features import TEST, TRAIN
from rigtally.operators.profiling import unpivot_columns


def error_aggregates() -> list[Column]:
    """Return aggregates for actual and predicted totals, their percent error and row-level RMSE."""
    actual = money_total("actual")
    predicted = F.sum("predicted")
    return [
        actual.alias("actual"),
        predicted.alias("predicted"),
        percent_difference(predicted, actual).alias("error_pct"),
        rmse("actual", "predicted").alias("rmse"),
        rmse("actual", "baseline").alias("baseline_rmse"),
    ]


def compute_quarterly_backtest(scored: DataFrame) -> DataFrame:
    """Compute totals and errors by geounit and quarter. Unscored quarters show actuals only."""
    quarter = quarter_label("fiscal_month").alias("quarter_label")
    return scored.groupBy("geounit", quarter, "data_split").agg(
        F.count("*").alias("fact_rows"), *error_aggregates()
    )


def compute_holdout_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the train and test row counts and the test metrics."""
    is_test = F.col("data_split") == TEST
    actual = F.when(is_test, F.col("actual"))
    return scored.agg(
        F.count_if(~is_test).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        rmse(actual, "predicted").alias("test_rmse"),
        r_squared(actual, "predicted").alias("test_r2"),
        rmse(actual, "baseline").alias("baseline_rmse"),
    )


def compute_period_totals(scored: DataFrame) -> DataFrame:
    """Compute actual and predicted totals by month and by quarter.

    ``at_boundary`` flags the last training period and the first test period at each granularity.
    """
    periods = F.create_map(
        F.lit("month"),
        month_label("fiscal_month"),
        F.lit("quarter"),
        quarter_label("fiscal_month"),
    )
    label = F.col("period_label")
    window = Window.partitionBy("period_kind")
    last_train = F.max(F.when(F.col("data_split") == TRAIN, label)).over(window)
    first_test = F.min(F.when(F.col("data_split") == TEST, label)).over(window)
    has_both_splits = last_train.isNotNull() & first_test.isNotNull()
    totals = [
        money_total("actual").alias("actual"),
        F.sum("predicted").alias("predicted"),
    ]
    return (
        scored.groupBy("fiscal_month", "data_split")
        .agg(F.count("*").alias("fact_rows"), *totals)
        .select("*", F.explode(periods).alias("period_kind", "period_label"))
        .groupBy("period_kind", "period_label", "data_split")
        .agg(F.sum("fact_rows").alias("fact_rows"), *totals)
        .withColumn("at_boundary", has_both_splits & label.isin(last_train, first_test))
    )


def compute_baseline_metrics(facts: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compute test metrics per target and geounit for a baseline that predicts the training mean.

    Its MSE is the test variance plus the squared difference of the two means, so one pass suffices.
    """
    value = F.col("column_value")
    train, test = (
        F.when(F.col("data_split") == split, value) for split in (TRAIN, TEST)
    )
    squared_bias = F.pow(F.avg(test) - F.avg(train), 2)
    return (
        unpivot_columns(facts, targets, keep=["geounit", "data_split"])
        .groupBy(F.col("column_name").alias("target"), "geounit")
        .agg(
            F.count(train).alias("train_rows"),
            F.count(test).alias("test_rows"),
            F.avg(train).alias("train_mean"),
            F.sqrt(F.var_pop(test) + squared_bias).alias("rmse"),
            F.when(
                has_multiple_values(test),
                0 - F.try_divide(squared_bias, F.var_pop(test)),
            ).alias("r2"),
        )
        .filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
    )
