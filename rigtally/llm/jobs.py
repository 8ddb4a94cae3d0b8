"""Jobs that run a corpus operator on an input directory, then write and summarize the result.

Each result is written to a new Parquet directory. The summary is computed from that output to avoid
running the operator twice, and has either a single row or one per rule, language or licence.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.results import JobResult, finalize_job
from rigtally.llm import language, queries
from rigtally.sources import filesystem

Query = Callable[[SparkSession, str], DataFrame]
Summary = Callable[[DataFrame], DataFrame]


def _summarize_totals(**aggregates: str) -> Summary:
    """Build a summary function that computes the row count and the named SQL aggregates."""
    agg_exprs = [f"{aggregate} AS {name}" for name, aggregate in aggregates.items()]
    return lambda df: df.selectExpr("count(*) AS rows", *agg_exprs)


def _summarize_label_counts(column: str) -> Summary:
    """Build a summary function that counts rows per label in a comma-separated column.

    Rows with no labels are counted under the empty string.
    """

    def count_labels(df: DataFrame) -> DataFrame:
        labels = df.select(F.explode(F.split(column, ",")).alias("label"))
        counts = labels.groupBy("label").agg(F.count("*").alias("rows"))
        return counts.orderBy(F.desc("rows"), "label")

    return count_labels


_REMOVED_LINES_SUMMARY = _summarize_totals(
    changed="count_if(n_removed_lines > 0)", lines="sum(n_removed_lines)"
)

SUMMARIES: dict[Query, Summary] = {
    queries.source_mix: _summarize_totals(words="sum(size)", taken="sum(taken)"),
    queries.document_token_counts: _summarize_totals(
        tokens="sum(n_tokens)", over_limit="count_if(over_limit)"
    ),
    queries.document_languages: _summarize_label_counts("lang_pred"),
    queries.quality_verdicts: _summarize_label_counts("broken_rules"),
    queries.documents_without_boilerplate: _REMOVED_LINES_SUMMARY,
    queries.pages_without_boilerplate: _REMOVED_LINES_SUMMARY,
    queries.repeated_passages: _summarize_totals(
        bytes="sum(n_bytes)", removed="sum(n_removed)"
    ),
    queries.benchmark_leaks: _summarize_totals(
        contaminated="count_if(contaminated)",
        reparameterised="count_if(reparameterised)",
    ),
    queries.near_duplicates: _summarize_totals(
        with_duplicates="count_if(group_size > 1)", largest_group="max(group_size)"
    ),
    queries.license_labels: _summarize_label_counts("labels"),
    queries.formatted_chats: _summarize_totals(
        conversations="count_if(part = 0)", turns="sum(n_turns)"
    ),
}


def store_query(
    spark: SparkSession, query: Query, input_dir: str, output_dir: str
) -> JobResult:
    """Run a query from ``SUMMARIES``, write its result and report its ``summary``."""
    output_df = _write_to_new_folder(
        spark, partial(query, spark, input_dir), output_dir
    )
    return finalize_job(query.__name__, output_df, summary=SUMMARIES[query](output_df))


def train_languages(spark: SparkSession, input_dir: str, model_dir: str) -> None:
    """Train a language identification model on the labelled documents and save it."""
    model = language.train(queries.read(spark, input_dir, "documents"))
    if not model.languages:
        raise ValueError(f"No document of {input_dir} has both a language and a letter")
    language.save_model(spark, model, model_dir)


def identify_languages(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> JobResult:
    """Predict and write each document's language using a saved model. Labels are not required."""
    docs = queries.read(spark, input_dir, "documents")
    model = language.load_model(spark, model_dir)
    output_df = _write_to_new_folder(spark, partial(model.predict, docs), output_dir)
    return finalize_job(
        "languages", output_df, summary=_summarize_label_counts("lang_pred")(output_df)
    )


def _write_to_new_folder(
    spark: SparkSession, compute: Callable[[], DataFrame], output_dir: str
) -> DataFrame:
    """Write the result of ``compute`` to a new Parquet directory and read it back.

    Most operators trigger Spark jobs before the write, so fail fast if the directory exists.
    """
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    compute().write.parquet(output_dir, compression="zstd")
    return spark.read.parquet(output_dir)
