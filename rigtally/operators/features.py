"""Feature engineering: label encoding, feature selection and data splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.functions.money import nan_to_null
from rigtally.operators.joins import lookup_join, estimate_row_bytes
from rigtally.operators.ordering import rank_summary, with_ordered_sums, with_row_number
from rigtally.operators.profiling import unpivot_columns, value_counts
from rigtally.presets import SEED, TimeSplit
from rigtally.sources.literals import create_literal_df

TRAIN, TEST = "train", "test"
FIT, VALIDATE = "fit", "validate"

TARGET_BINS = 16
MAX_CLASSES = 31
NUM_SELECTED_FEATURES = 4


def build_encoding_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each string column's values to a zero-based ``code`` and a count in ``rows``.

    Codes follow code point order. Unlike with ``StringIndexer``, the mapping stays in a DataFrame,
    so high-cardinality columns such as IDs can also be encoded.
    """
    counts = (
        unpivot_columns(df, columns)
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("rows"))
    )
    numbered = with_ordered_sums(
        counts, ["column_value"], {"place": F.lit(1)}, by=["column_name"]
    )
    code = (F.col("place") - 1).alias("code")
    return numbered.select("column_name", "column_value", code, "rows")


def estimate_broadcast_sizes(encodings: DataFrame) -> dict[str, int]:
    """Estimate the broadcast size in bytes of each column's entries in an encoding table."""
    return dict(
        encodings.groupBy("column_name")
        .agg(F.sum(estimate_row_bytes(encodings)))
        .collect()
    )


def join_encoding(
    df: DataFrame,
    encodings: DataFrame,
    column: str,
    encoding_expr: Column,
    sizes: dict[str, int],
) -> DataFrame:
    """Look up each row's ``column`` value and add ``encoding_expr``, or null if unmatched.

    ``encodings`` must have ``column_name``, ``column_value`` and each value's count in ``rows``.
    """
    column_encodings = encodings.filter(F.col("column_name") == column)
    return lookup_join(
        df.withColumn("column_value", named(column)),
        column_encodings.select("column_value", encoding_expr),
        ["column_value"],
        lookup_bytes=sizes.get(column, 0),
        key_rows=column_encodings.select("column_value", "rows"),
    ).drop("column_value")


def label_encode(
    df: DataFrame, encodings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Encode string columns using a stored or materialized ``build_encoding_table`` result."""
    sizes = estimate_broadcast_sizes(encodings)
    encoded = df
    for column in columns:
        joined = join_encoding(
            encoded, encodings, column, F.col("code").alias("_code"), sizes
        )
        encoded = joined.withColumn(column, F.col("_code")).drop("_code")
    return encoded


def rank_by_mutual_information(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    num_bins: int = TARGET_BINS,
    max_classes: int = MAX_CLASSES,
    selected: int = NUM_SELECTED_FEATURES,
) -> DataFrame:
    """Rank categorical features by their mutual information with a numeric target, in nats.

    The target is discretized into ``num_bins`` equal-frequency bins, and rows with a missing target
    are dropped. Each feature keeps its ``max_classes`` most frequent values and pools the rest;
    otherwise ID columns would always rank highest.
    """
    valid_df = df.filter(nan_to_null(target).isNotNull())
    binned = valid_df.withColumn(
        "_bin", _equal_frequency_bin(valid_df, target, num_bins)
    )
    joint_counts = _count_by_class_and_bin(binned, features, max_classes)

    def marginal_count(*keys: str) -> Column:
        return F.sum("rows").over(Window.partitionBy("feature", *keys))

    count, n = F.col("rows"), marginal_count()
    term = (
        count
        / n
        * F.log(count * n / (marginal_count("class") * marginal_count("_bin")))
    )
    zero_terms = create_literal_df(
        df.sparkSession,
        [(name, 0.0) for name in features],
        "feature string, term double",
    )
    scores = (
        joint_counts.repartition("feature")
        .select("feature", term.alias("term"))
        .unionByName(zero_terms)
        .groupBy("feature")
        .agg(F.sum("term").alias("score"))
    )
    ranked = rank_summary(scores, [F.round("score", 9).desc(), "feature"])
    return ranked.withColumn("selected", F.col("rank_no") <= selected)


def time_split(facts: DataFrame, split: TimeSplit) -> DataFrame:
    """Filter facts to the training and test months and label them in ``data_split``."""
    is_train = split.train.contains("fiscal_month")
    is_test = split.test.contains("fiscal_month")
    split_label = F.when(is_train, TRAIN).otherwise(TEST)
    return facts.filter(is_train | is_test).withColumn("data_split", split_label)


def ordered_holdout(
    df: DataFrame, order_by: Sequence[str], fit_pct: int = 80
) -> DataFrame:
    """Add ``row_no`` and label the first ``fit_pct`` percent ``fit`` and the rest ``validate``."""
    is_fit = F.col("row_no") * 100 <= F.col("_all_rows") * fit_pct
    return (
        with_row_number(df, order_by, "row_no", total="_all_rows")
        .withColumn("data_split", F.when(is_fit, FIT).otherwise(VALIDATE))
        .drop("_all_rows")
    )


def random_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Label rows ``train`` or ``test`` based on a hash of their values.

    Unlike ``randomSplit``, this is independent of input order and partitioning, needs no sort,
    and keeps duplicate rows in the same split to prevent leakage into the test set.
    """
    row_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(named, df.columns)), 11)
        / 2.0**53
    )
    return df.withColumn(
        "data_split", F.when(row_hash < test_fraction, TEST).otherwise(TRAIN)
    )


def _count_by_class_and_bin(
    df: DataFrame, features: Sequence[str], max_classes: int
) -> DataFrame:
    """Count rows by feature, bin and ``class`` (the value's frequency rank, or null if pooled)."""
    joint_counts = (
        unpivot_columns(df, features, keep=["_bin"])
        .groupBy(F.col("column_name").alias("feature"), "column_value", "_bin")
        .agg(F.count("*").alias("rows"))
    )
    # A struct join key adds no null filter to either side, so both can reuse one scan of the input.
    join_key = F.struct("feature", "column_value")
    # Spark applies the rank limit within each task, so only each task's top values are shuffled.
    frequency_window = Window.partitionBy("feature").orderBy(
        F.desc("rows"), "column_value"
    )
    top_classes = (
        joint_counts.groupBy("feature", "column_value")
        .agg(F.sum("rows").alias("rows"))
        .select(
            join_key.alias("key"), F.row_number().over(frequency_window).alias("class")
        )
        .filter(F.col("class") <= max_classes)
    )
    return (
        joint_counts.withColumn("key", join_key)
        .join(F.broadcast(top_classes), "key", "left")
        .groupBy("feature", "class", "_bin")
        .agg(F.sum("rows").cast("double").alias("rows"))
    )


def _equal_frequency_bin(df: DataFrame, target: str, num_bins: int) -> Column:
    """Return the bin index: floor(``num_bins`` * fraction of rows with a smaller target)."""
    cumulative_counts = with_ordered_sums(
        value_counts(df, [target]),
        ["value"],
        running={"end": "weight"},
        totals={"n": "weight"},
    )
    bin_no = F.call_function(
        "div", (F.col("end") - F.col("weight")) * num_bins, F.col("n")
    )
    lower_edges = cumulative_counts.groupBy(bin_no).agg(F.min("value")).collect()
    bin_expr = F.lit(0)
    for bin_index, edge in sorted(lower_edges):
        bin_expr = F.when(F.col(target) >= edge, bin_index).otherwise(bin_expr)
    return bin_expr
