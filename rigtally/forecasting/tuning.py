"""Feature selection, tuning and backtesting for the global revenue model across all geounits."""

import math
import random
import statistics
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.forecasting.boosting import BoostSettings
from rigtally.forecasting.evaluation import error_aggregates
from rigtally.forecasting.model import (
    Forecaster,
    fit_forecaster,
    prepare_training_set,
    score,
)
from rigtally.functions.calendar import quarter_label
from rigtally.functions.stats import rmse
from rigtally.operators.features import FIT, TEST, TRAIN, VALIDATE, ordered_holdout
from rigtally.presets import GLOBAL_SPLIT, SEED, WALK_FORWARD_QUARTERS, DateRange
from rigtally.schemas import FACT_DIMENSIONS, FACT_KEYS
from rigtally.session import run_together
from rigtally.sources.literals import create_literal_df

TARGET = "tickets_revenue"
FEATURES = (*FACT_DIMENSIONS, "well_count", "operating_days", "operating_cell_month")

WALK_FORWARD_SETTINGS = BoostSettings(max_rounds=100)


@dataclass(frozen=True)
class SearchSettings:
    """The budget and inclusive hyperparameter ranges for a random search."""

    selection_rounds: int = 50
    trials: int = 10
    max_rounds: tuple[int, int] = (50, 100)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    tree_depth: tuple[int, int] = (4, 6)
    subsample: tuple[float, float] = (0.5, 1.0)
    min_leaf_rows: tuple[int, int] = (5, 50)
    patience: int = 20
    final_rounds: int = 100
    seed: int = SEED

    def draw(self) -> list[BoostSettings]:
        """Sample hyperparameters for each trial. Learning rate and leaf size are log-uniform."""
        rng = random.Random(self.seed)

        def log_uniform(low: float, high: float) -> float:
            return math.exp(rng.uniform(math.log(low), math.log(high)))

        return [
            BoostSettings(
                max_rounds=rng.randint(*self.max_rounds),
                learning_rate=log_uniform(*self.learning_rate),
                tree_depth=rng.randint(*self.tree_depth),
                subsample=rng.uniform(*self.subsample),
                min_leaf_rows=round(log_uniform(*self.min_leaf_rows)),
                patience=self.patience,
                seed=self.seed,
            )
            for _ in range(self.trials)
        ]


SEARCH = SearchSettings()


@dataclass(frozen=True)
class FeatureSelection:
    """Feature importances from a short preliminary fit."""

    train_rows: int
    importances: dict[str, float]

    @property
    def features(self) -> list[str]:
        """The features with importance at or above the median, sorted by name."""
        median = statistics.median(self.importances.values())
        return sorted(
            name
            for name, importance in self.importances.items()
            if importance >= median
        )


@dataclass(frozen=True)
class Trial:
    """A tuning trial's hyperparameters, best round and validation error at that round."""

    settings: BoostSettings
    fit_rows: int
    validate_rows: int
    rounds: int
    rmse: float
    baseline_rmse: float


def select_features(
    train: DataFrame, search: SearchSettings = SEARCH
) -> FeatureSelection:
    """Estimate feature importances by fitting a few boosting rounds on all features."""
    model = fit_forecaster(
        train, None, FEATURES, TARGET, BoostSettings(search.selection_rounds)
    )
    if model is None:
        return FeatureSelection(0, dict.fromkeys(FEATURES, 0.0))
    return FeatureSelection(model.train_rows, model.importances())


def run_trials(
    train: DataFrame, features: Sequence[str], search: SearchSettings = SEARCH
) -> list[Trial]:
    """Run a random search, fitting on the first 80% of the rows and validating on the rest.

    All trials share one encoded copy of the data and each pass over it. Returns an empty list if
    either the fit or the validation split is empty.
    """
    holdout_df = ordered_holdout(train, FACT_KEYS)
    training_set = prepare_training_set(
        side(holdout_df, FIT), side(holdout_df, VALIDATE), features, TARGET
    )
    if training_set is None or not training_set.validation_rows:
        return []
    fit_mean = F.lit(training_set.space.encoder.mean)
    baseline_rmse = side(holdout_df, VALIDATE).agg(rmse(TARGET, fit_mean)).first()[0]
    row_counts = (training_set.train_rows, training_set.validation_rows)
    return [
        Trial(
            model.settings,
            *row_counts,
            model.rounds,
            min(model.trees.validation_rmse),
            baseline_rmse
        )
        for model in training_set.fit_each(search.draw())
    ]


def get_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest validation error, choosing the earliest on ties."""
    return min(trials, key=lambda trial: trial.rmse)


def fit_tuned(
    split_facts: DataFrame, search: SearchSettings = SEARCH
) -> Forecaster | None:
    """Select features and tune hyperparameters on the training set, then refit on all of it.

    The test set is used only to select the best round of the final fit. Returns None if there are
    no training rows.
    """
    train = side(split_facts, TRAIN)
    features = select_features(train, search).features
    trials = run_trials(train, features, search)
    settings = get_best_trial(trials).settings if trials else search.draw()[0]
    final_settings = replace(settings, max_rounds=search.final_rounds)
    return fit_forecaster(
        train, side(split_facts, TEST), features, TARGET, final_settings
    )


def run_walk_forward_backtest(
    facts: DataFrame,
    quarters: Sequence[DateRange] = WALK_FORWARD_QUARTERS,
    train_start: date = GLOBAL_SPLIT.train.first,
    settings: BoostSettings = WALK_FORWARD_SETTINGS,
) -> DataFrame:
    """Return totals and errors for each quarter, using a model trained only on earlier months."""

    def backtest_quarter(quarter: DateRange) -> DataFrame:
        train_range = DateRange(train_start, quarter.first - timedelta(days=1))
        train = facts.filter(train_range.contains("fiscal_month"))
        model = fit_forecaster(train, None, FEATURES, TARGET, settings)
        scored_df = score(model, facts.filter(quarter.contains("fiscal_month")), TARGET)
        train_rows = model.train_rows if model else 0
        return scored_df.withColumn("train_rows", F.lit(train_rows).cast("bigint"))

    tasks = {quarter: partial(backtest_quarter, quarter) for quarter in quarters}
    return (
        reduce(DataFrame.unionByName, run_together(facts.sparkSession, tasks).values())
        .filter(F.col("train_rows") > 0)
        .groupBy(quarter_label("fiscal_month").alias("quarter_label"), "train_rows")
        .agg(F.count("*").alias("test_rows"), *error_aggregates())
    )


def side(split_facts: DataFrame, name: str) -> DataFrame:
    """Return the rows whose ``data_split`` equals ``name``."""
    return split_facts.filter(F.col("data_split") == name)


def build_selection_table(
    spark: SparkSession, selection: FeatureSelection
) -> DataFrame:
    """Return one row per feature, with its importance and whether it was selected."""
    rows = [
        (feature, selection.train_rows, importance, feature in selection.features)
        for feature, importance in selection.importances.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "feature string, train_rows bigint, importance double, selected boolean",
    )


def importance_table(spark: SparkSession, model: Forecaster | None) -> DataFrame:
    """Return the features ranked by importance, or an empty DataFrame if ``model`` is None."""
    ranked = model.importances().items() if model else ()
    rows = [
        (feature, importance, rank_no)
        for rank_no, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_literal_df(
        spark, rows, "feature string, importance double, rank_no int"
    )


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, numbered from 1."""
    rows = [
        (
            trial_no,
            trial.fit_rows,
            trial.validate_rows,
            trial.settings.max_rounds,
            trial.settings.learning_rate,
            trial.settings.tree_depth,
            trial.settings.subsample,
            trial.rounds,
            trial.rmse,
            trial.baseline_rmse,
            trial is get_best_trial(trials),
        )
        for trial_no, trial in enumerate(trials, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "trial_no int, fit_rows bigint, validate_rows bigint, max_rounds int, "
        "learning_rate double, tree_depth int, subsample double, rounds int, rmse double, "
        "baseline_rmse double, is_best boolean",
    )
