"""Test that boosting on synthetic data matches MLlib's trees with far fewer jobs and tasks."""

import pickle
import time
import tracemalloc
import uuid
import zlib
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from rigtally.forecasting import blocks, boosting, encoding, trees
from rigtally.forecasting.boosting import BoostSettings
from rigtally.forecasting.model import prepare_training_set
from rigtally.sources.scratch import materialize

SETTINGS = BoostSettings(max_rounds=3, learning_rate=0.3, tree_depth=3, subsample=0.7)


def make_prepared_rows(spark, count):
    a, b, noise = (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(1000)) for n in range(3))
    y = a * (b % 7) + noise
    df = spark.range(count).select("id", a.alias("a"), (b % 7).alias("b"), y.alias("y"))
    df = df.union(df.filter("id % 9 = 1"))
    return prepare_training_set(
        df.filter("id % 5 > 0"), df.filter("id % 5 = 0"), ["a", "b"], "y", ["id"]
    )


def count_jobs_and_tasks(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # Job status is updated asynchronously, shortly after the result is returned.
    time.sleep(1)
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, stage_ids))
    return np.array([len(job_ids), sum(stage.numCompletedTasks for stage in stages)])


def make_block(bins, label):
    fit_state = SimpleNamespace(bins=np.array(bins, np.uint8), prediction=0.0, drawn=())
    is_train = np.ones(len(label), bool)
    return SimpleNamespace(
        label=label, copies=None, is_train=is_train, fits={0: fit_state}
    )


def measure_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def build_first_two_levels(block):
    tree = trees.Tree([np.arange(9.0)] * 2, 2)
    root_histogram = blocks.compute_histogram(block, 0, tree)
    tree.add_level(*trees.find_best_splits(root_histogram, [9, 9], 1))
    return tree, [root_histogram, blocks.compute_histogram(block, 0, tree)]


@pytest.mark.parametrize("count", [500, 30_000])
def test_trees_aggregated_across_tasks_match_mllib(spark, monkeypatch, count):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 10_000)
    training_set = make_prepared_rows(spark, count)
    fitted = training_set.fit(SETTINGS).trees
    train_df = training_set.rows.filter("is_train")
    validation_df = training_set.rows.filter("NOT is_train")
    params = {"maxIter": 3, "maxDepth": 3, "minInstancesPerNode": 20, "stepSize": 0.15}
    mllib_model = GBTRegressor(
        subsamplingRate=0.7, weightCol="copies", seed=42, **params
    ).fit(train_df)
    for actual_rmse, df in (
        (fitted.train_rmse, train_df),
        (fitted.validation_rmse, validation_df),
    ):
        expected_rmse = np.sqrt(mllib_model.evaluateEachIteration(df, "squared"))
        assert actual_rmse == pytest.approx(expected_rmse, rel=1e-8)
    actual, expected = (
        [row.prediction for row in model.transform(validation_df).collect()]
        for model in (fitted.model, mllib_model)
    )
    assert actual == pytest.approx(expected)


def test_subsample_rehashing_matches_spark_xxhash64(spark):
    hash_rows = (
        spark.range(50).select(F.xxhash64("id"), F.xxhash64(F.xxhash64("id"))).collect()
    )
    initial_hashes, expected_hashes = map(np.array, zip(*hash_rows))
    sample_mask, next_hashes = blocks.draw(initial_hashes, 0.0, np.array([3]))
    assert np.flatnonzero(sample_mask).tolist() == [3]
    assert next_hashes.view(np.int64).tolist() == expected_hashes.tolist()


def test_tasks_per_level_are_independent_of_partition_count(spark, monkeypatch):
    monkeypatch.setattr("rigtally.forecasting.model.MIN_ROWS_PER_TASK", 100)
    training_set = make_prepared_rows(spark, 1_000)
    one_round_counts = count_jobs_and_tasks(
        spark, lambda: training_set.fit(replace(SETTINGS, max_rounds=1))
    )
    five_round_counts = count_jobs_and_tasks(
        spark, lambda: training_set.fit(replace(SETTINGS, max_rounds=5))
    )
    assert 0 < (five_round_counts - one_round_counts)[1] <= 2 * 4 * SETTINGS.tree_depth


def test_batched_fits_share_spark_jobs(spark):
    training_set = make_prepared_rows(spark, 1_000)

    def count_jobs(rounds):
        param_grid = [
            replace(SETTINGS, max_rounds=rounds, learning_rate=r)
            for r in (0.1, 0.2, 0.3)
        ]
        return count_jobs_and_tasks(spark, lambda: training_set.fit_each(param_grid))[0]

    assert 0 < count_jobs(5) - count_jobs(1) < 2 * 4 * SETTINGS.tree_depth


def test_batched_fits_match_individual_fits(spark, monkeypatch):
    monkeypatch.setattr("rigtally.forecasting.model.MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 1_000)
    training_set = make_prepared_rows(spark, 1_000)
    param_grid = [
        SETTINGS,
        BoostSettings(max_rounds=5, tree_depth=1, patience=1, seed=7),
    ]
    for batched_fit, settings in zip(
        training_set.fit_each(param_grid), param_grid, strict=True
    ):
        individual_fit = training_set.fit(settings)
        assert batched_fit.trees.validation_rmse == pytest.approx(
            individual_fit.trees.validation_rmse
        )
        assert batched_fit.importances() == pytest.approx(individual_fit.importances())


def test_large_split_computes_histogram_for_smaller_child_only():
    ids = np.arange(50_000)
    block = make_block([ids % 10, ids % 7], 5.0 * (ids % 10 == 0) + np.sin(ids))
    tree, level_histograms = build_first_two_levels(block)
    assert level_histograms[1][3, :, 0].sum(axis=1).tolist() == [5_000, 0]
    full_histogram = blocks.compute_histogram(block, 0, replace(tree, inferred={}))
    np.testing.assert_allclose(
        tree.open_histogram(level_histograms), full_histogram, rtol=1e-8
    )


def test_outliers_cause_no_precision_loss_in_sibling_histogram():
    ids = np.arange(50_000)
    block = make_block([ids % 10, ids % 7], 1e12 * (ids % 10 == 0) + np.sin(ids))
    tree, level_histograms = build_first_two_levels(block)
    full_histogram = blocks.compute_histogram(block, 0, replace(tree, inferred={}))
    np.testing.assert_array_equal(tree.open_histogram(level_histograms), full_histogram)


def test_histogram_subtraction_gives_same_trees_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("rigtally.forecasting.model.MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 500)
    training_set = make_prepared_rows(spark, 1_000)
    baseline = training_set.fit(SETTINGS).trees
    monkeypatch.setattr(trees, "MIN_INFERRED_ROWS", 1)
    with_subtraction = training_set.fit(SETTINGS).trees
    assert with_subtraction.validation_rmse == pytest.approx(
        baseline.validation_rmse, rel=1e-8
    )
    assert with_subtraction.explained == pytest.approx(baseline.explained, rel=1e-8)


def test_one_task_selects_splits_for_multiple_fits(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "as_one_model", lambda *_: None)
    training_set = make_prepared_rows(spark, 1_000)

    def measure_fit(depth):
        param_grid = [
            BoostSettings(1, tree_depth=depth, min_leaf_rows=n) for n in range(1, 6)
        ]
        return count_jobs_and_tasks(spark, lambda: training_set.fit_each(param_grid))

    assert (measure_fit(2) - measure_fit(1)).tolist() == [1, 3 + 2]


def test_single_task_training_runs_one_job_per_tree(spark):
    training_set = make_prepared_rows(spark, 1_000)
    one_round_counts = count_jobs_and_tasks(
        spark, lambda: training_set.fit(replace(SETTINGS, max_rounds=1))
    )
    five_round_counts = count_jobs_and_tasks(
        spark, lambda: training_set.fit(replace(SETTINGS, max_rounds=5))
    )
    assert (five_round_counts - one_round_counts).tolist() == [4, 4]


def test_binning_is_exact_for_adjacent_floats_without_upcasting():
    offsets = np.arange(-8, 9) * 2.0**-23
    distinct = np.concatenate([offsets - 1.5, [0], offsets + 1.5])
    bin_edges = (distinct[:-1] + distinct[1:]) / 2
    values = np.tile(distinct.astype(np.float32), (5, 1_000))
    bins, peak_bytes = measure_peak_memory(
        lambda: blocks._bin_values(values, [bin_edges] * 5)
    )
    np.testing.assert_array_equal(bins, np.searchsorted(bin_edges, values))
    assert peak_bytes < values.nbytes


def test_block_lineage_is_truncated_after_first_round(spark, monkeypatch):
    lineages = []
    original_whole_trees = boosting._whole_trees

    def whole_trees_spy(cached_rdd, shapes):
        lineages.append(cached_rdd.toDebugString().decode())
        return original_whole_trees(cached_rdd, shapes)

    monkeypatch.setattr(boosting, "_whole_trees", whole_trees_spy)
    make_prepared_rows(spark, 1_000).fit(SETTINGS)
    assert ["ShuffledRowRDD" in lineage for lineage in lineages] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("fold", [None, 2])
def test_target_encodings_are_broadcast_as_float32(spark, fold):
    df = spark.range(200).selectExpr("id", "string(id % 17) AS rig", "sqrt(id) AS y")
    feature_space = prepare_training_set(df, None, ["rig"], "y", ["id"]).space
    fold = None if fold is None else F.lit(fold)
    vectors_df = feature_space.vectorize(df, fold)
    plan = vectors_df._jdf.queryExecution().executedPlan().toString()
    assert "as float" in plan.partition("BroadcastExchange")[2]
    full_precision_rows = feature_space.encoder.transform(df, fold).collect()
    actual = {row.id: row.features[0] for row in vectors_df.collect()}
    assert actual == {
        row.id: float(np.float32(row["_rig_encoded"])) for row in full_precision_rows
    }


@pytest.fixture
def in_three_tasks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr("rigtally.forecasting.model.MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "as_one_model", lambda *_: None)
    return make_prepared_rows(spark, 1_000)


def test_small_level_of_single_fit_skips_split_selection_task(spark, in_three_tasks):
    def measure_fit(depth):
        return count_jobs_and_tasks(
            spark, lambda: in_three_tasks.fit(BoostSettings(1, tree_depth=depth))
        )

    assert (measure_fit(2) - measure_fit(1)).tolist() == [1, 3]


def test_collected_histograms_respect_bin_limit_and_give_identical_models(
    in_three_tasks, monkeypatch
):
    nonempty_bin_counts = []
    original_decompress = zlib.decompress

    def decompress_spy(compressed):
        _, (_, _, sums, _) = pickle.loads(original_decompress(compressed))
        nonempty_bin_counts.append(np.count_nonzero(sums[3]))
        return original_decompress(compressed)

    monkeypatch.setattr(trees, "MIN_INFERRED_ROWS", 1)
    monkeypatch.setattr(zlib, "decompress", decompress_spy)
    models, collected_bins = [], []
    for bin_limit in (0, 500, 100_000):
        nonempty_bin_counts.clear()
        monkeypatch.setattr(boosting, "COLLECTED_BINS", bin_limit)
        models.append(in_three_tasks.fit(SETTINGS).trees)
        collected_bins.append(sum(nonempty_bin_counts))
    assert models[0] == models[1] == models[2]
    assert 0 == collected_bins[0] < collected_bins[1] <= 500 < collected_bins[2]


def test_training_rows_are_shuffled_and_stored_as_float_arrays(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("rigtally.forecasting.model.materialize", materialize_spy)
    make_prepared_rows(spark, 100)
    dtypes = {dtype for _, dtype in materialized_dfs[-1].dtypes}
    assert "array<float>" in dtypes and "vector" not in dtypes


def test_target_encoding_aggregates_each_row_into_its_own_fold_only(spark, monkeypatch):
    monkeypatch.setattr(encoding, "materialize", lambda df: df)
    rows = [("a", 0, 1.0), ("a", 0, 2.0), ("a", 1, 7.0), ("a", 2, None), ("b", 3, 4.0)]
    train_df = spark.createDataFrame(rows, "rig string, fold int, y double")
    lookup_df = encoding.TargetEncoder.fit(
        train_df, ["rig"], "y", 6.0, F.col("fold")
    ).book
    plan = lookup_df._jdf.queryExecution().executedPlan().toString()
    assert plan.rpartition("HashAggregate")[2].count("partial_sum") == 1
    assert sorted(map(tuple, lookup_df.drop("column_name").collect())) == [
        ("a", 4, 4.0, [6.5, 3.0, 4.0, 4.0, 4.0]),
        ("b", 1, 5.0, [5.0, 5.0, 5.0, 6.0, 5.0]),
    ]
