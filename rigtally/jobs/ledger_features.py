"""Jobs that select the most informative ledger features and train a revenue model on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.forecasting.boosting import BoostSettings
from rigtally.forecasting.evaluation import compute_holdout_metrics
from rigtally.forecasting.model import prepare_training_set, score
from rigtally.functions import named
from rigtally.jobs.results import JobResult, finalize_job
from rigtally.operators.cleaning import clean_ledger, filter_ledger_scope, text_columns
from rigtally.operators.features import (
    NUM_SELECTED_FEATURES,
    TRAIN,
    build_encoding_table,
    label_encode,
    rank_by_mutual_information,
    random_split,
)
from rigtally.operators.profiling import summarize
from rigtally.schemas import LEDGER, Field, Table, fields_of_type
from rigtally.session import run_together
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.datasets import CSV, Dataset
from rigtally.sources.scratch import materialize
from rigtally.sources.tables import load

LEDGER_MODEL = "ledger_revenue_model"
MODEL_SETTINGS = BoostSettings(max_rounds=50, min_leaf_rows=50)

FEATURE_SCORES = Table(
    "ledger_feature_scores",
    (
        Field("feature"),
        Field("score", "double"),
        Field("rank_no", "int"),
        Field("selected", "boolean"),
    ),
)
CATEGORY_CODES = Table(
    "ledger_code_book",
    (
        *fields_of_type("string", "column_name", "column_value"),
        *fields_of_type("bigint", "code", "rows"),
    ),
)


def build_feature_schema(feature_cols: Sequence[str] = ()) -> Table:
    """Build the feature table schema for the selected columns."""
    return Table(
        "ledger_features",
        (*fields_of_type("bigint", *feature_cols), Field("revenue", "double")),
    )


def build_ledger_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = CSV,
    label: str = "run",
    *,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Write revenue and its four most informative ledger features, label-encoded and in rank order.

    The feature scores and encoding table are also written, so codes can be mapped back to text.
    """
    in_scope = filter_ledger_scope(load(spark, input_dir, LEDGER, csv=csv))
    ledger = clean_ledger(in_scope)

    def write_features() -> DataFrame:
        feature_cols, encodings = _select_and_encode_features(ledger, output_dir, label)
        dataset = Dataset(spark, output_dir, build_feature_schema(feature_cols))
        encoded = label_encode(
            ledger.select(*map(named, feature_cols), "revenue"), encodings, feature_cols
        )
        dataset.replace(encoded, label, file_format)
        return dataset.read()

    results = run_together(
        spark,
        {"table": write_features, "summary": lambda: summarize(in_scope).collect()},
    )
    top_scores = _read_top_scores(spark, output_dir)
    return finalize_job(
        "ledger features",
        results["table"],
        kept_lines=results["summary"],
        selected=top_scores,
    )


def fit_ledger_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: BoostSettings = MODEL_SETTINGS,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Train a booked revenue model on the four selected features, save it and score every line.

    The model is fitted on the training set of a random split. Test lines influence only feature
    selection and encoding. Lines with missing revenue are dropped.
    """
    ledger = clean_ledger(
        random_split(filter_ledger_scope(load(spark, input_dir, LEDGER, csv=csv)))
    )
    feature_cols, encodings = _select_and_encode_features(
        ledger.drop("data_split"), output_dir, "model"
    )
    row_hash = F.xxhash64(*map(named, ledger.columns)).alias("_line")
    labeled = ledger.dropna(subset="revenue").select(
        *feature_cols, "revenue", "data_split", row_hash
    )
    train = labeled.filter(F.col("data_split") == TRAIN)
    training_set = prepare_training_set(
        train, None, feature_cols, "revenue", key=["_line"]
    )
    model = training_set and training_set.fit(settings)
    if model:
        model.save(f"{output_dir}/{LEDGER_MODEL}")
    scored = materialize(
        label_encode(score(model, labeled, "revenue"), encodings, feature_cols)
    )
    predictions = scored.select(*feature_cols, "revenue", "data_split", "predicted")
    return finalize_job(
        "ledger model", predictions, errors=compute_holdout_metrics(scored)
    )


def read_ledger_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored feature table."""
    *feature_cols, _ = Dataset(spark, output_dir, build_feature_schema()).log.columns()
    return Dataset(spark, output_dir, build_feature_schema(feature_cols)).read()


def _select_and_encode_features(
    ledger: DataFrame, output_dir: str, label: str
) -> tuple[list[str], DataFrame]:
    """Return the top features and their encodings; write the encodings and all text column scores."""
    spark = ledger.sparkSession
    scores = rank_by_mutual_information(ledger, text_columns(ledger), "revenue")
    Dataset(spark, output_dir, FEATURE_SCORES).replace(scores, label)
    feature_cols = [
        row.feature for row in _read_top_scores(spark, output_dir).collect()
    ]
    encodings = Dataset(spark, output_dir, CATEGORY_CODES)
    encodings.replace(build_encoding_table(ledger, feature_cols), label)
    return feature_cols, encodings.read()


def _read_top_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    scores = Dataset(spark, output_dir, FEATURE_SCORES).read()
    return scores.orderBy("rank_no").limit(NUM_SELECTED_FEATURES).drop("selected")
