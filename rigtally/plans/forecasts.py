"""Forecasting queries: model inputs, the per-geounit models, and the global model."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rigtally.forecasting import evaluation, regional, tuning
from rigtally.forecasting.encoding import build_encoding_report
from rigtally.forecasting.model import Forecaster, score
from rigtally.jobs.forecasts import backtest_geounits, tune_forecast
from rigtally.operators import features
from rigtally.operators.facts import build_revenue_facts
from rigtally.plans.inputs import load_facts, stage_facts
from rigtally.presets import FOCUS_GEOUNITS, GEOUNIT_SPLIT, GLOBAL_SPLIT
from rigtally.schemas import FACT_DIMENSIONS, FACT_KEYS, TICKETS
from rigtally.session import run_together
from rigtally.sources.scratch import new_scratch_dir, materialize
from rigtally.sources.tables import load


def model_frame(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the features, both targets and the time-based split for the per-geounit models."""
    return _load_regional_facts(spark, input_dir).select(
        "fiscal_month", "geounit", *regional.FEATURES, *regional.SETTINGS, "data_split"
    )


def baseline_forecast_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute test metrics for a baseline that predicts each geounit's training mean."""
    facts = _load_regional_facts(spark, input_dir)
    return evaluation.compute_baseline_metrics(facts, list(regional.SETTINGS))


def ordered_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the training fact keys chronologically: 80% for fitting, 20% for validation."""
    keys = build_revenue_facts(load(spark, input_dir, TICKETS)).select(*FACT_KEYS)
    return features.ordered_holdout(_filter_training_facts(keys), FACT_KEYS)


def category_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the target encoding of each dimension value in the revenue model."""
    facts = features.time_split(
        build_revenue_facts(load(spark, input_dir, TICKETS)), GLOBAL_SPLIT
    )
    return build_encoding_report(
        materialize(facts.drop("well_count")), FACT_DIMENSIONS, tuning.TARGET
    )


def revenue_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a revenue model per geounit on 2023 and compare it with actuals by quarter."""
    staging_dir = stage_facts(_load_regional_facts(spark, input_dir))
    return backtest_geounits(spark, staging_dir, staging_dir, regional.REVENUE).table


def cell_month_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a cell-month model per geounit on 2023 and compare it with actuals by quarter."""
    staging_dir = stage_facts(_load_regional_facts(spark, input_dir))
    return backtest_geounits(
        spark, staging_dir, staging_dir, regional.CELL_MONTHS
    ).table


def revenue_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each fact row in the first half of 2024 with its geounit's revenue model."""
    facts = materialize(_load_regional_facts(spark, input_dir))
    models = regional.fit_models(facts, regional.REVENUE)
    scored = regional.score_test_facts(models, facts, regional.REVENUE)
    return scored.select(*FACT_KEYS, "well_count", "actual", "predicted")


def learning_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute training and test error per boosting round for each geounit's cell-month model."""
    facts = materialize(_load_regional_facts(spark, input_dir))
    models = regional.fit_models(facts, regional.CELL_MONTHS)
    return regional.build_learning_curves(models, facts, regional.CELL_MONTHS)


def geounit_feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return feature importances for each geounit's revenue and cell-month models."""
    facts = materialize(_load_regional_facts(spark, input_dir))
    tasks = {
        target: partial(regional.fit_models, facts, target)
        for target in regional.SETTINGS
    }
    target_models = run_together(spark, tasks)
    tables = [
        regional.build_importance_table(spark, models)
        for models in target_models.values()
    ]
    return reduce(DataFrame.unionByName, tables)


def walk_forward_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retrain the revenue model before each of four quarters and test it on that quarter."""
    facts = materialize(_load_global_facts(spark, input_dir))
    return tuning.run_walk_forward_backtest(
        facts, settings=tuning.WALK_FORWARD_SETTINGS
    )


def select_by_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all 13 features by importance in a short training run and select the top half."""
    selection = tuning.select_features(
        _filter_training_facts(_load_global_facts(spark, input_dir)), tuning.SEARCH
    )
    return tuning.build_selection_table(spark, selection)


def tuning_trials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate ten random search trials for the revenue model on a chronological holdout."""
    train = materialize(_filter_training_facts(_load_global_facts(spark, input_dir)))
    selection = tuning.select_features(train, tuning.SEARCH)
    return tuning.build_trial_table(
        spark, tuning.run_trials(train, selection.features, tuning.SEARCH)
    )


def tuned_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select features, then tune, fit, evaluate, save and summarize the global revenue model."""
    staging_dir = stage_facts(_load_global_facts(spark, input_dir))
    return tune_forecast(spark, staging_dir, staging_dir, tuning.SEARCH).table


def actual_vs_predicted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare actual revenue with the tuned model's predictions by month and by quarter."""
    facts = materialize(_load_global_facts(spark, input_dir))
    model = tuning.fit_tuned(facts, tuning.SEARCH)
    return evaluation.compute_period_totals(score(model, facts, tuning.TARGET))


def saved_model_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every fact row with the tuned model before and after a save/load round trip."""
    facts = materialize(load_facts(spark, input_dir))
    model = loaded_model = tuning.fit_tuned(
        features.time_split(facts, GLOBAL_SPLIT), tuning.SEARCH
    )
    if model:
        model_dir = new_scratch_dir(spark, "model")
        model.save(model_dir)
        loaded_model = Forecaster.load(spark, model_dir)
    scored = score(model, facts, tuning.TARGET)
    scored_before_save = scored.withColumnRenamed("predicted", "predicted_before_save")
    return score(loaded_model, scored_before_save, tuning.TARGET).select(
        *FACT_KEYS, "actual", "predicted", "predicted_before_save"
    )


def tuned_feature_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return feature importances for the tuned revenue model."""
    facts = materialize(_load_global_facts(spark, input_dir))
    return tuning.importance_table(spark, tuning.fit_tuned(facts, tuning.SEARCH))


def _load_regional_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return regional.prepare_regional_facts(
        load_facts(spark, input_dir, FOCUS_GEOUNITS, GEOUNIT_SPLIT.months)
    )


def _load_global_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return features.time_split(
        load_facts(spark, input_dir, months=GLOBAL_SPLIT.months), GLOBAL_SPLIT
    )


def _filter_training_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(GLOBAL_SPLIT.train.contains("fiscal_month"))
