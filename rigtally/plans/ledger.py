"""Queries for ledger feature engineering and model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.ledger_features import build_ledger_features, fit_ledger_model
from rigtally.operators import features
from rigtally.operators.cleaning import clean_ledger, text_columns
from rigtally.operators.profiling import describe
from rigtally.plans.inputs import load_scoped_ledger
from rigtally.sources.scratch import new_scratch_dir


def ledger_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return service revenue lines for the ticketed business line, with null strings filled."""
    return clean_ledger(load_scoped_ledger(spark, input_dir))


def ledger_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics of revenue across the service revenue lines."""
    return describe(load_scoped_ledger(spark, input_dir), ["revenue"])


def ledger_label_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the label encoding table for the string columns of the service revenue lines."""
    lines = ledger_scope(spark, input_dir)
    return features.build_encoding_table(lines, text_columns(lines)).withColumnRenamed(
        "rows", "ledger_lines"
    )


def ledger_feature_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the string columns by mutual information with revenue and select the top four."""
    lines = ledger_scope(spark, input_dir)
    return features.rank_by_mutual_information(lines, text_columns(lines), "revenue")


def ledger_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export revenue and the top four encoded features to CSV; return them as ``code_<rank>``."""
    return _rename_features_by_rank(
        build_ledger_features(spark, input_dir, new_scratch_dir(spark, "ledger")).table
    )


def ledger_random_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a reproducible 80/20 random split of the service revenue lines."""
    return features.random_split(load_scoped_ledger(spark, input_dir))


def ledger_revenue_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a revenue model on the top four features using the random split and score every line."""
    return _rename_features_by_rank(
        fit_ledger_model(spark, input_dir, new_scratch_dir(spark, "ledger")).table
    )


def _rename_features_by_rank(table: DataFrame) -> DataFrame:
    """Rename the leading feature columns by rank and list their original names in ``features``."""
    selected = table.columns[: features.NUM_SELECTED_FEATURES]
    renames = {
        name: f"code_{rank_no}" for rank_no, name in enumerate(selected, start=1)
    }
    return table.withColumnsRenamed(renames).select(
        F.lit(",".join(selected)).alias("features"), "*"
    )
