"""Jobs that train, save and apply models. ``facts_dir`` is the output directory of the fact job."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.forecasting import evaluation, regional, tuning
from rigtally.forecasting.boosting import BoostSettings
from rigtally.forecasting.model import Forecaster, score
from rigtally.jobs.results import JobResult, finalize_job
from rigtally.operators.features import time_split
from rigtally.presets import FOCUS_GEOUNITS, GEOUNIT_SPLIT, GLOBAL_SPLIT, TimeSplit
from rigtally.schemas import FACT_KEY_FIELDS, FACTS, Table, fields_of_type
from rigtally.session import run_together
from rigtally.sources.datasets import Dataset

GLOBAL_MODEL = "revenue_model"

SCORED_FACTS = Table(
    "scored_facts", (*FACT_KEY_FIELDS, *fields_of_type("double", "actual", "predicted"))
)


def regional_model_location(model_dir: str, target: str, geounit: str) -> str:
    """Return the path where ``backtest_geounits`` saves a geounit's model."""
    return f"{model_dir}/{target}_model_{geounit}"


def backtest_geounits(
    spark: SparkSession,
    facts_dir: str,
    model_dir: str,
    target: str = regional.REVENUE,
    settings: BoostSettings | None = None,
    geounits: Sequence[str] = FOCUS_GEOUNITS,
    split: TimeSplit = GEOUNIT_SPLIT,
) -> JobResult:
    """Train and save one model per geounit, and compare predictions with actuals by quarter."""
    facts = regional.prepare_regional_facts(
        _read_facts(spark, facts_dir, split), geounits, split
    )
    models = regional.fit_models(facts, target, settings, geounits)
    save_tasks = {
        geounit: partial(
            model.save, regional_model_location(model_dir, target, geounit)
        )
        for geounit, model in models.items()
        if model
    }
    run_together(spark, save_tasks)
    return finalize_job(
        f"{target} backtest",
        regional.backtest(models, facts, target),
        importances=regional.build_importance_table(spark, models),
    )


def tune_forecast(
    spark: SparkSession,
    facts_dir: str,
    model_dir: str,
    search: tuning.SearchSettings = tuning.SEARCH,
    split: TimeSplit = GLOBAL_SPLIT,
) -> JobResult:
    """Select features, then tune, evaluate and save the global revenue model.

    The result is a single row describing the saved model and its test metrics.
    """
    facts = time_split(_read_facts(spark, facts_dir, split), split)
    model = tuning.fit_tuned(facts, search)
    features, hyperparams = tuning.FEATURES, {}
    if model:
        model.save(f"{model_dir}/{GLOBAL_MODEL}")
        features, hyperparams = model.space.features, {
            **vars(model.settings),
            "rounds": model.rounds,
        }

    scored = score(model, facts, tuning.TARGET)
    param_types = {
        "rounds": "int",
        "learning_rate": "double",
        "tree_depth": "int",
        "subsample": "double",
    }
    summary = evaluation.compute_holdout_metrics(scored).select(
        "train_rows",
        "test_rows",
        F.lit(",".join(sorted(features))).alias("features"),
        *[
            F.lit(hyperparams.get(name)).cast(dtype).alias(name)
            for name, dtype in param_types.items()
        ],
        "test_rmse",
        "test_r2",
        "baseline_rmse",
    )
    return finalize_job(
        "tuned forecast",
        summary,
        periods=evaluation.compute_period_totals(scored).orderBy(
            "period_kind", "period_label"
        ),
        importances=tuning.importance_table(spark, model),
    )


def score_facts(spark: SparkSession, facts_dir: str, model_dir: str) -> JobResult:
    """Score every fact with the saved revenue model and write the predictions to ``facts_dir``."""
    model = Forecaster.load(spark, f"{model_dir}/{GLOBAL_MODEL}")
    dataset = Dataset(spark, facts_dir, SCORED_FACTS)
    dataset.replace(score(model, Dataset(spark, facts_dir, FACTS).read(), model.target))
    return JobResult(dataset.read())


def _read_facts(spark: SparkSession, facts_dir: str, split: TimeSplit) -> DataFrame:
    return Dataset(spark, facts_dir, FACTS).read(
        where=split.months.contains("fiscal_month")
    )
