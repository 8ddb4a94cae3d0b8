"""Per-geounit forecasting models for revenue or operating cell-months."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.forecasting.boosting import BoostSettings
from rigtally.forecasting.evaluation import (
    compute_baseline_metrics,
    compute_quarterly_backtest,
)
from rigtally.forecasting.model import Forecaster, fit_forecaster, score
from rigtally.operators.features import TEST, TRAIN, time_split
from rigtally.presets import FOCUS_GEOUNITS, GEOUNIT_SPLIT, TimeSplit
from rigtally.session import run_together
from rigtally.sources.literals import create_literal_df

FEATURES = ("country", "billing_account", "rig_name", "well_type", "well_count")

REVENUE = "tickets_revenue"
CELL_MONTHS = "operating_cell_month"

# Hyperparameters by target. The revenue settings are the tuned values used by the business. The
# other settings and the leaf size minimized error on the last quarter of the training period.
SETTINGS = {
    REVENUE: BoostSettings(
        max_rounds=383, learning_rate=0.0533, tree_depth=5, subsample=0.874, patience=30
    ),
    CELL_MONTHS: BoostSettings(
        max_rounds=1000, learning_rate=0.1, tree_depth=4, patience=50
    ),
}

# Maps each geounit to its model, or to None if it has no training rows.
RegionalModels = Mapping[str, Forecaster | None]


def prepare_regional_facts(
    facts: DataFrame,
    geounits: Sequence[str] = FOCUS_GEOUNITS,
    split: TimeSplit = GEOUNIT_SPLIT,
) -> DataFrame:
    """Filter facts to the given geounits and label them as train or test in ``data_split``."""
    return time_split(facts.filter(F.col("geounit").isin(*geounits)), split)


def fit_models(
    split_facts: DataFrame,
    target: str,
    settings: BoostSettings | None = None,
    geounits: Sequence[str] = FOCUS_GEOUNITS,
) -> RegionalModels:
    """Fit one model per geounit concurrently, each distributed across the whole cluster.

    The test set is used to select each model's best round, so test error is slightly optimistic.
    """

    def fit_geounit(geounit: str) -> Forecaster | None:
        train_df, test_df = (
            _filter_geounit_split(split_facts, geounit, split_name)
            for split_name in (TRAIN, TEST)
        )
        return fit_forecaster(
            train_df, test_df, FEATURES, target, settings or SETTINGS[target]
        )

    tasks = {geounit: partial(fit_geounit, geounit) for geounit in geounits}
    return run_together(split_facts.sparkSession, tasks)


def score_test_facts(
    models: RegionalModels, split_facts: DataFrame, target: str
) -> DataFrame:
    """Score each test row with its geounit's model."""
    scored_dfs = [
        score(model, _filter_geounit_split(split_facts, geounit, TEST), target)
        for geounit, model in models.items()
    ]
    return reduce(DataFrame.unionByName, scored_dfs)


def backtest(models: RegionalModels, split_facts: DataFrame, target: str) -> DataFrame:
    """Return actuals by geounit and quarter, with predictions and errors for the test quarters."""
    history_df = score(None, split_facts.filter(F.col("data_split") == TRAIN), target)
    return compute_quarterly_backtest(
        history_df.unionByName(score_test_facts(models, split_facts, target))
    )


def build_importance_table(spark: SparkSession, models: RegionalModels) -> DataFrame:
    """Return the features of each fitted model, ranked by importance."""
    rows = [
        (model.target, geounit, feature, model.train_rows, importance, rank_no)
        for geounit, model in models.items()
        if model
        for rank_no, (feature, importance) in enumerate(
            model.importances().items(), start=1
        )
    ]
    return create_literal_df(
        spark,
        rows,
        "target string, geounit string, feature string, train_rows bigint, importance double, "
        "rank_no int",
    )


def build_learning_curves(
    models: RegionalModels, split_facts: DataFrame, target: str
) -> DataFrame:
    """Return train and test RMSE for every completed round, with the training-mean baseline."""
    round_metrics = [
        (geounit, round_no, train_rmse, test_rmse, round_no == model.rounds - 1)
        for geounit, model in models.items()
        if model
        for round_no, (train_rmse, test_rmse) in enumerate(
            zip(model.trees.train_rmse, model.trees.validation_rmse)
        )
    ]
    curves_df = create_literal_df(
        split_facts.sparkSession,
        round_metrics,
        "geounit string, round_no int, train_rmse double, test_rmse double, is_best boolean",
    )
    return curves_df.join(
        compute_baseline_metrics(split_facts, [target]), "geounit"
    ).select(
        "geounit",
        "round_no",
        "train_rows",
        "test_rows",
        "train_rmse",
        "test_rmse",
        F.col("rmse").alias("baseline_rmse"),
        "is_best",
    )


def _filter_geounit_split(
    split_facts: DataFrame, geounit: str, split_name: str
) -> DataFrame:
    return split_facts.filter(
        (F.col("geounit") == geounit) & (F.col("data_split") == split_name)
    )
