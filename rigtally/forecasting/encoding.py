"""Target encoding: represent each category by the smoothed mean target of its rows.

MLlib's encoders hold every distinct value in one process, and the cardinality of rig names grows
with the data. Here the encodings stay in a lookup table, which is broadcast only if it is small.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions.money import total
from rigtally.operators.features import TRAIN, estimate_broadcast_sizes, join_encoding
from rigtally.operators.profiling import unpivot_columns
from rigtally.sources.scratch import materialize

# Smooth each category's mean by adding this many pseudo-observations of the global mean.
PRIOR_WEIGHT = 1.0
FOLDS = 5


@dataclass(frozen=True)
class TargetEncoder:
    """Target encodings fitted on training rows. Unseen categories get the global ``mean``."""

    columns: Sequence[str]
    mean: float
    book: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str],
        target: str,
        mean: float,
        fold: Column,
    ) -> "TargetEncoder":
        """Compute each category's encoding, plus an out-of-fold encoding for each fold."""
        unpivoted = unpivot_columns(
            train.withColumn("_fold", fold), columns, keep=[target, "_fold"]
        )
        fold_stats = unpivoted.groupBy("column_name", "column_value", "_fold").agg(
            F.count("*").alias("rows"),
            total(target).alias("total"),
            F.count(target).alias("known"),
        )

        def compute_encoding(fold_filter: Column) -> Column:
            sums = (
                total(F.when(fold_filter, F.col(name))) for name in ("total", "known")
            )
            return _smoothed_mean(*sums, mean)

        out_of_fold = [
            compute_encoding(F.col("_fold") != held_out) for held_out in range(FOLDS)
        ]
        encodings = fold_stats.groupBy("column_name", "column_value").agg(
            F.sum("rows").alias("rows"),
            compute_encoding(F.lit(True)).alias("encoded"),
            F.array(*out_of_fold).alias("out_of_fold"),
        )
        return cls(columns, mean, materialize(encodings))

    def transform(
        self, rows: DataFrame, fold: Column | None = None, precision: str = "double"
    ) -> DataFrame:
        """Add an ``encoded_name(column)`` column for each categorical column.

        When encoding training rows, pass ``fold`` (null for all other rows) to prevent target
        leakage: a rare category would otherwise reveal its row's target and the trees would
        overfit. The encodings are cast to the ``precision`` type before any broadcast or shuffle.
        """
        entry = F.col("encoded").cast(precision)
        encoding = F.col("_entry")
        if fold is not None:
            entry = F.array_append(
                F.col("out_of_fold").cast(f"array<{precision}>"), entry
            )
            encoding = F.get(encoding, F.coalesce(fold, F.lit(FOLDS)))
        for column in self.columns:
            rows = join_encoding(
                rows, self.book, column, entry.alias("_entry"), self._sizes
            )
            rows = rows.withColumn(
                encoded_name(column), F.coalesce(encoding, F.lit(self.mean))
            )
            rows = rows.drop("_entry")
        return rows

    @cached_property
    def _sizes(self) -> dict[str, int]:
        return estimate_broadcast_sizes(self.book)


def encoded_name(column: str) -> str:
    """Return the output column name that ``TargetEncoder.transform`` uses for a feature."""
    return f"_{column}_encoded"


def build_encoding_report(
    facts: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Report the encoding of every category in ``facts``, fitted on the ``train`` split only."""
    labeled = facts.withColumn(
        "_known", F.when(F.col("data_split") == TRAIN, F.col(target))
    )
    mean = labeled.agg(F.avg("_known")).first()[0]
    return (
        unpivot_columns(labeled, columns, keep=["_known"])
        .withColumnsRenamed({"column_name": "feature", "column_value": "feature_value"})
        .groupBy("feature", "feature_value")
        .agg(
            F.count("_known").alias("train_rows"),
            F.avg("_known").alias("value_mean"),
            F.lit(mean).cast("double").alias("overall_mean"),
            F.lit(PRIOR_WEIGHT).alias("prior_weight"),
            _smoothed_mean(total("_known"), F.count("_known"), mean).alias("encoded"),
        )
    )


def _smoothed_mean(target_sum: Column, rows: Column, mean: float | None) -> Column:
    prior = F.lit(mean).cast("double") * PRIOR_WEIGHT
    return (target_sum + prior) / (rows + PRIOR_WEIGHT)
