"""Fit, save and load a forecasting model together with its features and target encodings."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.forecasting.boosting import (
    NUMBERS,
    BoostedTrees,
    BoostSettings,
    fit_boosted_trees,
)
from rigtally.forecasting.encoding import FOLDS, TargetEncoder, encoded_name
from rigtally.functions.stats import has_multiple_values
from rigtally.operators.cleaning import text_columns
from rigtally.schemas import FACT_KEYS
from rigtally.sources.datasets import CommitLog
from rigtally.sources.scratch import materialize

# Tasks that sample and pack training rows need enough rows to justify their startup overhead.
# The task count is capped at PREFERRED_TASKS unless tasks would exceed MAX_ROWS_PER_TASK.
PREFERRED_TASKS = 64
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class FeatureSpace:
    """Converts fact rows to feature vectors.

    A feature is ``ignored`` (always set to 0) if it or the target was constant in training.
    """

    features: Sequence[str]
    ignored: Sequence[str]
    encoder: TargetEncoder

    def vectorize(self, facts: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add the ``features`` vector column."""
        return _with_feature_vectors(self.as_numbers(facts, fold)).drop(NUMBERS)

    def as_numbers(self, facts: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add the features as the ``NUMBERS`` column, a float array half the size of a vector."""
        encoded_names = {name: encoded_name(name) for name in self.encoder.columns}
        feature_cols = [
            F.lit(0.0) if name in self.ignored else F.col(encoded_names.get(name, name))
            for name in self.features
        ]
        return (
            self.encoder.transform(facts, fold, "float")
            .withColumn(NUMBERS, F.array(*[col.cast("float") for col in feature_cols]))
            .drop(*encoded_names.values())
        )


@dataclass(frozen=True)
class Forecaster:
    """A fitted model that predicts one measure of the fact table."""

    target: str
    space: FeatureSpace
    settings: BoostSettings
    trees: BoostedTrees
    train_rows: int

    @property
    def train_mean(self) -> float:
        """The mean of the target in the training data, used as the baseline prediction."""
        return self.space.encoder.mean

    @property
    def rounds(self) -> int:
        """The number of boosting rounds retained in the model."""
        return self.trees.model.getNumTrees

    def predict(self, facts: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column. Predictions are finite even for unseen categories."""
        scored_df = self.trees.model.transform(self.space.vectorize(facts))
        return scored_df.select(
            *facts.columns, (F.col("prediction") + self.train_mean).alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's percentage of the training error reduction, in descending order."""
        total_gain = sum(self.trees.explained) or 1.0
        percentages = [100 * gain / total_gain for gain in self.trees.explained]
        return dict(
            sorted(
                zip(self.space.features, percentages),
                key=lambda item: (-item[1], item[0]),
            )
        )

    def save(self, path: str) -> None:
        """Save all artifacts needed for scoring as the latest model version at ``path``."""
        encoder = self.space.encoder
        spark = encoder.book.sparkSession
        metadata = {
            "target": self.target,
            "features": list(self.space.features),
            "ignored": list(self.space.ignored),
            "encoded": list(encoder.columns),
            "settings": asdict(self.settings),
            "train_rows": self.train_rows,
            "train_mean": self.train_mean,
            "explained": list(self.trees.explained),
        }
        with CommitLog(spark, path).writing("model") as model_dir:
            self.trees.model.save(f"{model_dir}/trees")
            encoder.book.drop("out_of_fold").write.parquet(f"{model_dir}/encodings")
            single_row_df = spark.range(1, numPartitions=1)
            single_row_df.select(F.lit(json.dumps(metadata))).write.text(
                f"{model_dir}/description"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load the latest model version at ``path``, using only its saved artifacts."""
        model_dir = CommitLog(spark, path).latest().folder
        metadata = json.loads(spark.read.text(f"{model_dir}/description").first().value)
        encodings_df = spark.read.parquet(f"{model_dir}/encodings")
        encoder = TargetEncoder(
            metadata["encoded"], metadata["train_mean"], encodings_df
        )
        return cls(
            metadata["target"],
            FeatureSpace(metadata["features"], metadata["ignored"], encoder),
            BoostSettings(**metadata["settings"]),
            BoostedTrees(
                GBTRegressionModel.load(f"{model_dir}/trees"), metadata["explained"]
            ),
            metadata["train_rows"],
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, materialized rows that can be reused to fit multiple models."""

    target: str
    space: FeatureSpace
    rows: DataFrame
    train_rows: int
    validation_rows: int

    def fit(self, settings: BoostSettings) -> Forecaster:
        """Fit one model. Validation rows are used only to select the number of rounds."""
        return self.fit_each([settings])[0]

    def fit_each(self, candidates: Sequence[BoostSettings]) -> list[Forecaster]:
        """Fit one model per candidate configuration, sharing each pass over the data."""
        return [
            Forecaster(self.target, self.space, settings, trees, self.train_rows)
            for settings, trees in zip(
                candidates, fit_boosted_trees(self.rows, candidates)
            )
        ]


def prepare_training_set(
    train_df: DataFrame,
    validation_df: DataFrame | None,
    features: Sequence[str],
    target: str,
    key: Sequence[str] = FACT_KEYS,
) -> TrainingSet | None:
    """Fit target encodings on ``train_df`` and encode both inputs; return None if it is empty.

    Each input is read once. Rows with the same ``key`` get the same fold and subsamples.
    """

    def select_columns(df: DataFrame, is_train: bool) -> DataFrame:
        key_hash = F.xxhash64(*key).alias("place")
        return df.select(key_hash, F.lit(is_train).alias("is_train"), *features, target)

    combined_df = select_columns(train_df, True)
    combined_df = materialize(
        combined_df
        if validation_df is None
        else combined_df.union(select_columns(validation_df, False))
    )
    train_df = combined_df.filter("is_train")
    train_cols = {
        name: F.when(F.col("is_train"), F.col(name)) for name in (*features, target)
    }
    variation_checks = [
        has_multiple_values(train_cols[name]) & has_multiple_values(train_cols[target])
        for name in features
    ]
    total_rows, train_rows, target_mean, *usable_flags = combined_df.agg(
        F.count("*"),
        F.count_if("is_train"),
        F.avg(train_cols[target]),
        *variation_checks,
    ).first()
    if not train_rows:
        return None
    ignored = [name for name, is_usable in zip(features, usable_flags) if not is_usable]
    categorical = [
        name
        for name in features
        if name in text_columns(train_df) and name not in ignored
    ]
    fold = F.when(F.col("is_train"), F.pmod("place", F.lit(FOLDS)).cast("int"))
    space = FeatureSpace(
        features,
        ignored,
        TargetEncoder.fit(train_df, categorical, target, target_mean, fold),
    )
    encoded_df = _repartition_deterministically(
        space.as_numbers(combined_df, fold), F.col(target) - target_mean, train_rows
    )
    return TrainingSet(
        target,
        space,
        _with_feature_vectors(encoded_df),
        train_rows,
        total_rows - train_rows,
    )


def fit_forecaster(
    train_df: DataFrame,
    validation_df: DataFrame | None,
    features: Sequence[str],
    target: str,
    settings: BoostSettings,
) -> Forecaster | None:
    """Fit a single model, or return None if there are no training rows."""
    training_set = prepare_training_set(train_df, validation_df, features, target)
    return training_set.fit(settings) if training_set else None


def score(model: Forecaster | None, facts: DataFrame, target: str) -> DataFrame:
    """Add the ``actual``, ``predicted`` and ``baseline`` (training mean) columns.

    ``predicted`` and ``baseline`` are null if ``model`` is None.
    """
    scored_df = facts.withColumn("actual", F.col(target))
    if model is None:
        null_double = F.lit(None).cast("double")
        return scored_df.withColumns(
            {"predicted": null_double, "baseline": null_double}
        )
    return model.predict(scored_df).withColumn("baseline", F.lit(model.train_mean))


def _repartition_deterministically(
    encoded_df: DataFrame, label: Column, train_rows: int
) -> DataFrame:
    """Partition using only the key hash and row count, so every cluster fits the same model.

    Partitioning affects the fit because candidate splits and initial subsamples are drawn per
    partition.
    """
    min_partitions = math.ceil(train_rows / MAX_ROWS_PER_TASK)
    max_partitions = math.ceil(train_rows / MIN_ROWS_PER_TASK)
    return materialize(
        encoded_df.groupBy(
            "place", "is_train", NUMBERS, _reduce_precision(label).alias("label")
        )
        .agg(F.count("*").cast("double").alias("copies"))
        .repartition(max(min_partitions, min(PREFERRED_TASKS, max_partitions)), "place")
        .sortWithinPartitions("place")
    )


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(NUMBERS)))


def _reduce_precision(value: Column) -> Column:
    """Round to single precision so that noise from summation order does not change a split."""
    return value.cast("float").cast("double")
