"""Tests for forecasting models, using synthetic facts with a known signal and the sample data.

Each boosting round runs several Spark jobs regardless of row count, so most tests use few rounds.
"""

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigtally.forecasting import boosting, regional, tuning
from rigtally.forecasting.boosting import BoostSettings, find_early_stopping_rounds
from rigtally.forecasting.encoding import PRIOR_WEIGHT, TargetEncoder, encoded_name
from rigtally.forecasting.model import Forecaster, fit_forecaster, prepare_training_set
from rigtally.jobs import forecasts as jobs
from rigtally.plans import forecasts, forecasts_sql, ledger, ledger_sql
from rigtally.plans.inputs_sql import FACTS as FACTS_SQL
from rigtally.presets import DateRange, TimeSplit
from rigtally.schemas import FACT_DIMENSIONS, FACT_KEYS, FACTS
from rigtally.sources.datasets import Dataset
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.samples import make_dataframe

TARGET = "tickets_revenue"
FEATURES = ["rig_name", "billing_account", "country", "well_count"]
FAST_BOOST_SETTINGS = BoostSettings(
    max_rounds=8, learning_rate=0.3, subsample=0.8, min_leaf_rows=5, patience=3
)
FAST_SEARCH = tuning.SearchSettings(
    selection_rounds=4,
    trials=3,
    max_rounds=(3, 5),
    tree_depth=(3, 4),
    patience=2,
    final_rounds=5,
)


def rmse(rows, prediction_col="predicted"):
    return math.sqrt(np.mean([(row.actual - row[prediction_col]) ** 2 for row in rows]))


def collect_predictions(model, facts_df):
    return model.predict(facts_df).select(*FACT_KEYS, "predicted").collect()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic facts whose targets depend on well count and rig. Accounts are noise; one rig is new in 2024."""
    rng = random.Random(0)
    rows = []
    for i in range(2400):
        year, month = divmod(2022 * 12 + 9 + i % 21, 12)
        rig = rng.randrange(51 if year == 2024 else 50)
        well_count = rng.randint(1, 6)
        rows.append(
            dict.fromkeys(FACT_DIMENSIONS, "same")
            | {
                "fiscal_month": date(year, month + 1, 1),
                "geounit": rng.choice(["APG", "QTG", "ECP" if year == 2024 else "NAO"]),
                "rig_name": f"rig {rig}",
                "billing_account": f"account {i}",
                "well_count": well_count,
                TARGET: round(
                    1000 * well_count + 40 * (rig * 7 % 50) + rng.gauss(0, 100), 2
                ),
                "operating_days": rng.random(),
                "operating_cell_month": rng.random() + (well_count % 2 + rig % 2) / 2,
            }
        )
    return make_dataframe(spark, FACTS, rows).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def train(planted):
    return planted.filter("year(fiscal_month) < 2024")


@pytest.fixture(scope="module")
def held_out(planted):
    return planted.filter("year(fiscal_month) = 2024")


@pytest.fixture(scope="module")
def model(train, held_out):
    return fit_forecaster(train, held_out, FEATURES, TARGET, FAST_BOOST_SETTINGS)


@pytest.fixture
def facts_dir(spark, planted, output_dir):
    Dataset(spark, output_dir, FACTS).replace(planted)
    return output_dir


@pytest.fixture
def short_budgets(monkeypatch):
    monkeypatch.setattr(
        regional, "SETTINGS", dict.fromkeys(regional.SETTINGS, FAST_BOOST_SETTINGS)
    )
    monkeypatch.setattr(tuning, "SEARCH", FAST_SEARCH)
    monkeypatch.setattr(
        tuning, "WALK_FORWARD_SETTINGS", replace(FAST_BOOST_SETTINGS, patience=None)
    )


@pytest.mark.parametrize(
    "errors, expected",
    [([], (0, 2)), ([3, 2, 1], (2, 4)), ([3, 2, 2, 2], (1, 3)), ([1, 2, 2, 0], (0, 2))],
)
def test_find_early_stopping_rounds(errors, expected):
    assert find_early_stopping_rounds(errors, patience=2) == expected


def test_model_learns_signal_and_ignores_noise(model, held_out):
    scored_df = model.predict(held_out.withColumn("actual", F.col(TARGET)))
    rows = scored_df.withColumn("mean", F.lit(model.train_mean)).collect()
    assert rmse(rows) < rmse(rows, "mean") / 4
    assert any(row.rig_name == "rig 50" for row in rows)
    importances = model.importances()
    assert list(importances)[:2] == ["well_count", "rig_name"]
    assert importances["country"] == importances["billing_account"] == 0
    assert sum(importances.values()) == pytest.approx(100)


def test_model_is_independent_of_input_partitioning(model, train, held_out):
    refitted_model = fit_forecaster(
        train.repartition(5),
        held_out.repartition(3),
        FEATURES,
        TARGET,
        FAST_BOOST_SETTINGS,
    )
    assert_same_rows(
        collect_predictions(refitted_model, held_out),
        collect_predictions(model, held_out),
    )


def test_validation_data_does_not_leak_into_training(train, held_out, monkeypatch):
    monkeypatch.setattr(boosting, "OPENING_ROUNDS", 3)
    original_curve, perturbed_curve = (
        fit_forecaster(
            train, validation_df, FEATURES, TARGET, FAST_BOOST_SETTINGS
        ).trees.train_rmse
        for validation_df in (held_out, held_out.withColumn(TARGET, -F.col(TARGET)))
    )
    assert 3 < len(perturbed_curve) < len(original_curve)
    assert perturbed_curve == original_curve[: len(perturbed_curve)]


def test_boosting_continues_until_early_stopping(train, held_out, monkeypatch):
    monkeypatch.setattr(boosting, "OPENING_ROUNDS", 5)
    settings = replace(
        FAST_BOOST_SETTINGS, max_rounds=500, learning_rate=0.6, patience=2
    )
    model = fit_forecaster(train, held_out, FEATURES, TARGET, settings)
    errors = model.trees.validation_rmse
    assert 5 < len(errors) == model.rounds + 2 < 500
    model_rmse = rmse(
        model.predict(held_out.withColumn("actual", F.col(TARGET))).collect()
    )
    assert model_rmse == pytest.approx(min(errors), rel=1e-5)
    assert model.trees.train_rmse[-1] < model.trees.train_rmse[0]


def test_resumed_boosting_matches_single_fit(train, held_out, monkeypatch):
    training_set = prepare_training_set(train, held_out, FEATURES, TARGET)
    settings = replace(FAST_BOOST_SETTINGS, max_rounds=12, subsample=1.0, patience=12)
    single_fit = training_set.fit(settings)
    monkeypatch.setattr(boosting, "OPENING_ROUNDS", 3)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 4)
    resumed_fit = training_set.fit(settings)
    assert resumed_fit.trees.train_rmse == pytest.approx(
        single_fit.trees.train_rmse, rel=1e-7
    )
    assert resumed_fit.trees.validation_rmse == pytest.approx(
        single_fit.trees.validation_rmse, rel=1e-7
    )
    assert resumed_fit.trees.train_rmse == sorted(
        resumed_fit.trees.train_rmse, reverse=True
    )
    assert_same_rows(
        collect_predictions(resumed_fit, held_out),
        collect_predictions(single_fit, held_out),
    )


def test_default_hyperparameters_match_business_requirements():
    revenue, cell_months = (
        regional.SETTINGS[name] for name in (TARGET, regional.CELL_MONTHS)
    )
    assert replace(revenue, min_leaf_rows=1) == BoostSettings(
        383, 0.0533, 5, 0.874, 1, patience=30
    )
    assert (cell_months.max_rounds, cell_months.patience, cell_months.seed) == (
        1000,
        50,
        42,
    )
    ranges = (50, 100), (0.01, 0.3), (4, 6), (0.5, 1.0)
    assert tuning.SEARCH == tuning.SearchSettings(
        50, 10, *ranges, patience=20, final_rounds=100
    )
    assert tuning.WALK_FORWARD_SETTINGS.max_rounds == 100


@pytest.mark.parametrize("subsample", [0.874, 0.01])
def test_small_training_set_preserves_settings_and_max_rounds(
    train, held_out, monkeypatch, subsample
):
    monkeypatch.setattr(boosting, "OPENING_ROUNDS", 2)
    settings = replace(FAST_BOOST_SETTINGS, subsample=subsample)
    small_df = train.limit(9)
    unvalidated_model = fit_forecaster(
        small_df, held_out.limit(0), FEATURES, TARGET, settings
    )
    assert (unvalidated_model.settings, unvalidated_model.rounds) == (
        settings,
        settings.max_rounds,
    )
    validated_model = fit_forecaster(small_df, held_out, FEATURES, TARGET, settings)
    assert (
        len(validated_model.trees.validation_rmse) > 2
        and np.isfinite(validated_model.trees.validation_rmse).all()
    )


def test_training_partitioning_is_independent_of_core_count(spark, train, monkeypatch):
    monkeypatch.setattr("rigtally.forecasting.model.MIN_ROWS_PER_TASK", 200)
    partition_layouts = []
    for cores in (2, 500):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = prepare_training_set(train, None, FEATURES, TARGET).rows
        partition_layouts.append(df.select(F.spark_partition_id(), "place").collect())
    assert (
        partition_layouts[0] == partition_layouts[1] and partition_layouts[0][-1][0] > 2
    )


def test_importances_are_percentages_of_error_reduction(spark, train, tmp_path):
    well_count = F.pmod(F.xxhash64("billing_account"), F.lit(4)) + 1
    rig = F.crc32("billing_account") % 2
    signal = {
        "well_count": well_count,
        "rig_name": rig.cast("string"),
        TARGET: 1000.0 * well_count + 900 * rig,
    }
    settings = replace(regional.SETTINGS[regional.CELL_MONTHS], max_rounds=30)
    for depth in (settings.tree_depth, 1):
        fitted_model = fit_forecaster(
            train.withColumns(signal),
            None,
            FEATURES,
            TARGET,
            replace(settings, tree_depth=depth),
        )
        fitted_model.save(str(tmp_path))
        for importances in (
            fitted_model.importances(),
            Forecaster.load(spark, str(tmp_path)).importances(),
        ):
            assert (
                importances["well_count"],
                importances["rig_name"],
            ) == pytest.approx((86, 14), abs=1.5)


@pytest.mark.parametrize("rows", [1, 200])
def test_constant_target_gives_constant_predictions(train, held_out, rows):
    constant_df = train.limit(rows).withColumn(TARGET, F.lit(0.1))
    model = fit_forecaster(
        constant_df, held_out.limit(0), FEATURES, TARGET, FAST_BOOST_SETTINGS
    )
    assert set(model.importances().values()) == {0}
    assert all(
        row.predicted == pytest.approx(0.1)
        for row in collect_predictions(model, held_out)
    )


def test_loaded_model_matches_original_without_broadcast_joins(
    spark, model, planted, tmp_path, as_if_large
):
    model.save(str(tmp_path))
    loaded_model = Forecaster.load(spark, str(tmp_path))
    assert (loaded_model.settings, loaded_model.rounds) == (
        model.settings,
        model.rounds,
    )
    assert loaded_model.importances() == pytest.approx(model.importances())
    assert_same_rows(
        collect_predictions(loaded_model, planted), collect_predictions(model, planted)
    )


def test_training_rows_use_out_of_fold_target_encoding(spark):
    values = [("a", 0, 10.0), ("a", 1, 40.0), ("b", 0, 10.0)]
    df = spark.createDataFrame(values, "x string, f int, y double")
    encoder = TargetEncoder.fit(df, ["x"], "y", 20.0, F.col("f"))

    def smoothed_mean(*targets):
        return (sum(targets) + 20 * PRIOR_WEIGHT) / (len(targets) + PRIOR_WEIGHT)

    out_of_fold_df = encoder.transform(df, F.col("f")).select(
        "x", "f", encoded_name("x")
    )
    expected = [("a", 0, smoothed_mean(40)), ("a", 1, smoothed_mean(10)), ("b", 0, 20)]
    assert_same_rows(out_of_fold_df.collect(), expected)
    inference_df = encoder.transform(
        spark.createDataFrame([("a",), ("unseen",)], "x string")
    )
    assert_same_rows(
        inference_df.collect(), [("a", smoothed_mean(10, 40)), ("unseen", 20)]
    )


def test_backtest_saves_model_per_geounit_with_history(spark, planted, facts_dir):
    result = jobs.backtest_geounits(
        spark, facts_dir, facts_dir, settings=FAST_BOOST_SETTINGS
    )
    quarters = {(row.geounit, row.quarter_label): row for row in result.table.collect()}
    assert len(quarters) == 6 + 6 + 4 + 2
    for (geounit, _), row in quarters.items():
        if geounit != "ECP" and row.data_split == "test":
            assert row.rmse < row.baseline_rmse
            assert row.error_pct == pytest.approx(
                100 * (row.predicted / row.actual - 1)
            )
        else:
            assert row[-4:] == (None,) * 4
    assert {row.geounit for row in result.reports["importances"]} == {
        "APG",
        "QTG",
        "NAO",
    }

    loaded_model = Forecaster.load(
        spark, jobs.regional_model_location(facts_dir, TARGET, "APG")
    )
    quarter_df = planted.filter("geounit = 'APG' and fiscal_month >= '2024-04-01'")
    total = sum(row.predicted for row in collect_predictions(loaded_model, quarter_df))
    assert total == pytest.approx(quarters["APG", "2024Q2"].predicted)


def test_cell_month_backtest_with_custom_geounit_and_time_split(spark, facts_dir):
    split = TimeSplit(
        DateRange.of_months("..2023-06"), DateRange.of_months("2023-07..2023-09")
    )
    result = jobs.backtest_geounits(
        spark,
        facts_dir,
        facts_dir,
        regional.CELL_MONTHS,
        FAST_BOOST_SETTINGS,
        ["NAO"],
        split,
    )
    *train_quarters, test_quarter = result.table.orderBy("quarter_label").collect()
    assert [row.quarter_label for row in train_quarters] == [
        "2022Q4",
        "2023Q1",
        "2023Q2",
    ]
    assert (
        test_quarter[:3] == ("NAO", "2023Q3", "test")
        and test_quarter.rmse < 0.8 * test_quarter.baseline_rmse
    )


@pytest.mark.parametrize(
    "query, target",
    [
        (forecasts.revenue_backtest, TARGET),
        (forecasts.cell_month_backtest, regional.CELL_MONTHS),
    ],
)
def test_backtests_beat_baselines(spark, data_dir, monkeypatch, query, target):
    # Use production settings with fewer rounds; more rounds could only improve the best score.
    capped_settings = replace(regional.SETTINGS[target], max_rounds=20)
    monkeypatch.setitem(regional.SETTINGS, target, capped_settings)
    input_dir = str(data_dir / "sf0.1")
    quarters_df = query(spark, input_dir).checkpoint()
    expected_sql = f"""
        SELECT geounit, year(fiscal_month) || 'Q' || quarter(fiscal_month) AS quarter_label,
            data_split, count(*) AS fact_rows, sum({target}) AS actual
        FROM ({forecasts_sql.MODEL_FRAME}) GROUP BY ALL
    """
    assert_matches_sql(
        quarters_df.select(quarters_df.columns[:5]), input_dir, expected_sql
    )
    sse_reduction = Counter()
    for row in quarters_df.filter("data_split = 'test'").collect():
        sse_reduction[row.geounit] += row.fact_rows * (
            row.baseline_rmse**2 - row.rmse**2
        )
        assert row.error_pct == pytest.approx(100 * (row.predicted / row.actual - 1))
    assert len(sse_reduction) == 4 and min(sse_reduction.values()) > 0


def test_tuned_model_queries_are_consistent_on_sample_data(
    spark, ordinary, short_budgets
):
    (summary,) = forecasts.tuned_forecast(spark, ordinary).collect()
    assert summary.train_rows > 1000 and summary.test_rmse < summary.baseline_rmse
    assert 1 <= summary.rounds <= FAST_SEARCH.final_rounds

    ranked = forecasts.tuned_feature_importance(spark, ordinary).collect()
    assert (
        ",".join(sorted(row.feature for row in ranked)) == summary.features
        and len(ranked) >= 7
    )
    assert sum(row.importance for row in ranked) == pytest.approx(100)

    periods_df = forecasts.actual_vs_predicted(spark, ordinary).filter(
        "data_split = 'train'"
    )
    month_totals, quarter_totals = (
        periods_df.groupBy("period_kind")
        .sum("fact_rows", "actual", "predicted")
        .collect()
    )
    assert month_totals[1:] == pytest.approx(quarter_totals[1:])
    assert month_totals[1] == summary.train_rows and month_totals[3] == pytest.approx(
        month_totals[2], rel=0.1
    )


def test_ledger_model_scores_every_row_and_beats_mean_baseline(spark, ordinary):
    scored_df = ledger.ledger_revenue_model(spark, ordinary)
    expected_sql = f"FROM ({ledger_sql.LEDGER_FEATURES}) WHERE revenue IS NOT NULL"
    assert_matches_sql(
        scored_df.drop("data_split", "predicted"), ordinary, expected_sql
    )
    split_df = ledger.ledger_random_split(spark, ordinary).dropna(subset="revenue")
    assert_same_rows(
        *[df.select("revenue", "data_split").collect() for df in (scored_df, split_df)]
    )

    rows = scored_df.withColumnRenamed("revenue", "actual").collect()
    assert len({(*row[:5], row.predicted) for row in rows}) == len(
        {row[:5] for row in rows}
    )
    train_mean = np.mean([row.actual for row in rows if row.data_split == "train"])
    test_rows = [row for row in rows if row.data_split == "test"]
    assert rmse(test_rows) < math.sqrt(
        np.mean([(row.actual - train_mean) ** 2 for row in test_rows])
    )


def test_tuned_model_is_saved_reported_and_scored(spark, facts_dir):
    result = jobs.tune_forecast(spark, facts_dir, facts_dir, FAST_SEARCH)
    (summary,) = result.table.collect()
    assert {"well_count", "rig_name"} <= set(summary.features.split(","))
    top_feature = result.reports["importances"][0]
    assert (top_feature.feature, top_feature.rank_no) == ("well_count", 1)

    scored_rows = jobs.score_facts(spark, facts_dir, facts_dir).table.collect()
    test_rows = [row for row in scored_rows if row.fiscal_month.year == 2024]
    assert (summary.train_rows, summary.test_rows) == (
        len(scored_rows) - len(test_rows),
        len(test_rows),
    )
    assert summary.test_rmse == pytest.approx(rmse(test_rows))
    variance = np.var([row.actual for row in test_rows])
    assert summary.test_r2 == pytest.approx(1 - rmse(test_rows) ** 2 / variance)
    assert summary.test_rmse < summary.baseline_rmse

    periods = {row.period_label: row for row in result.reports["periods"]}
    boundary_labels = {label for label, row in periods.items() if row.at_boundary}
    assert boundary_labels == {"2023-12", "2024-01", "2023Q4", "2024Q1"}
    q2_predicted = sum(row.predicted for row in test_rows if row.fiscal_month.month > 3)
    assert periods["2024Q2"].predicted == pytest.approx(q2_predicted)


def test_sampled_hyperparameters_are_in_range_and_deterministic():
    trials = tuning.SEARCH.draw()
    assert trials == tuning.SEARCH.draw() and len(set(trials)) == 10
    for name in ("max_rounds", "learning_rate", "tree_depth", "subsample"):
        low, high = getattr(tuning.SEARCH, name)
        assert all(low <= getattr(settings, name) <= high for settings in trials)


def test_feature_selection_uses_median_importance_threshold(
    spark, ordinary, short_budgets
):
    rows = forecasts.select_by_importance(spark, ordinary).collect()
    importances = [row.importance for row in rows]
    assert (len(rows), sum(importances)) == (13, pytest.approx(100))
    assert all(
        row.selected == (row.importance >= np.median(importances)) for row in rows
    )


def test_best_trial_beats_mean_baseline(spark, ordinary, short_budgets):
    trials = forecasts.tuning_trials(spark, ordinary).collect()
    (best,) = [trial for trial in trials if trial.is_best]
    assert best.rmse == min(trial.rmse for trial in trials) < best.baseline_rmse
    splits = [row[-1] for row in run_sql(ordinary, forecasts_sql.ORDERED_HOLDOUT)[1]]
    assert (best.fit_rows, best.validate_rows) == (
        splits.count("fit"),
        splits.count("validate"),
    )


def test_walk_forward_trains_only_on_prior_quarters(spark, ordinary, short_budgets):
    quarters = (
        forecasts.walk_forward_backtest(spark, ordinary)
        .orderBy("quarter_label")
        .collect()
    )
    assert [row.quarter_label for row in quarters] == [
        "2023Q3",
        "2023Q4",
        "2024Q1",
        "2024Q2",
    ]
    history_sql = (
        f"FROM ({FACTS_SQL}) WHERE fiscal_month BETWEEN '2022-10-01' AND '2023-06-01'"
    )
    expected_train_rows = len(run_sql(ordinary, history_sql)[1])
    for row in quarters:
        assert row.train_rows == expected_train_rows and row.rmse < row.baseline_rmse
        expected_train_rows += row.test_rows


def test_learning_curves_respect_early_stopping(spark, awkward, short_budgets):
    rows = forecasts.learning_curve(spark, awkward).orderBy("round_no").collect()
    assert rows
    for geounit in {row.geounit for row in rows}:
        curve = [row for row in rows if row.geounit == geounit]
        (best,) = [row for row in curve if row.is_best]
        assert best == min(curve, key=lambda row: row.test_rmse)
        expected_rounds = min(
            best.round_no + FAST_BOOST_SETTINGS.patience + 1,
            FAST_BOOST_SETTINGS.max_rounds,
        )
        assert [row.round_no for row in curve] == list(range(expected_rounds))


def test_predictions_cover_all_test_facts_in_focus_geounits(
    spark, awkward, short_budgets
):
    scored_df = forecasts.revenue_predictions(spark, awkward).checkpoint()
    expected_sql = f"""
        SELECT {", ".join(FACT_KEYS)}, well_count, tickets_revenue AS actual FROM ({FACTS_SQL})
        WHERE geounit IN ('APG', 'QTG', 'ECP', 'NAO')
            AND fiscal_month BETWEEN '2024-01-01' AND '2024-06-01'
    """
    assert_matches_sql(scored_df.drop("predicted"), awkward, expected_sql)
    assert all(math.isfinite(row.predicted) for row in scored_df.collect())


def test_save_and_load_preserves_predictions_for_all_facts(
    spark, awkward, short_budgets
):
    rows = forecasts.saved_model_scoring(spark, awkward).collect()
    assert len(rows) == len(run_sql(awkward, FACTS_SQL)[1])
    assert all(math.isfinite(row.predicted) for row in rows)
    assert all(row.predicted == row.predicted_before_save for row in rows)


def test_importances_are_ranked_within_each_model(spark, awkward, short_budgets):
    rows = forecasts.geounit_feature_importance(spark, awkward).collect()
    assert {row.target for row in rows} == set(regional.SETTINGS)
    for key in {row[:2] for row in rows}:
        ranked = sorted(
            (r for r in rows if r[:2] == key), key=lambda r: (-r.importance, r.feature)
        )
        assert [row.rank_no for row in ranked] == [1, 2, 3, 4, 5]
        assert sum(row.importance for row in ranked) in (0, pytest.approx(100))


@pytest.mark.parametrize(
    "query",
    [
        forecasts.revenue_backtest,
        forecasts.cell_month_backtest,
        forecasts.tuning_trials,
        forecasts.tuned_feature_importance,
        forecasts.actual_vs_predicted,
        forecasts.walk_forward_backtest,
        ledger.ledger_revenue_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_tuned_forecast_returns_null_metrics_for_empty_input(spark, empty):
    (row,) = forecasts.tuned_forecast(spark, empty).collect()
    assert tuple(row) == (0, 0, ",".join(sorted(tuning.FEATURES)), *[None] * 7)
