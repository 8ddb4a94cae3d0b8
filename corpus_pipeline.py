"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
directory, so losing an executor recomputes at most one stage. All stages but the last preserve the
input columns, including extra ones, and pass an empty DataFrame through. See the operators'
docstrings for how they handle nulls, long texts, ties and duplicate rows.

    spark-submit --py-files rigtally.zip corpus_pipeline.py --input corpus --output mix

With ``--work``, completed stages are saved in that directory so a later run can resume from them.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rigtally.jobs.results import JobResult, finalize_job
from rigtally.llm import boilerplate, decontamination, mixing, quality, simhash
from rigtally.llm.queries import SOURCE_WEIGHTS, read
from rigtally.llm.storage import write_checkpoint, load_or_compute
from rigtally.session import build_session
from rigtally.sources import filesystem
from rigtally.sources.scratch import new_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty. Rows with a null source form one group.
    """
    stripped = boilerplate.strip_boilerplate(docs, host_col="source")
    return stripped.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``; keep null texts."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: document passages, each assigned to a shard and block."""
    return mixing.plan_mix(docs, SOURCE_WEIGHTS).passages()


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]

# Maps a stage to the input table it reads in addition to the documents.
SIDE_INPUTS = {"benchmark_decontamination": "benchmark"}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in an input directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_checkpoint(stage(spark, docs, sf_dir), name)
    return docs


def run_restartable(spark: SparkSession, input_dir: str, work_dir: str) -> JobResult:
    """Like ``run``, but checkpoint each stage in ``work_dir`` and report its output row count.

    Stages already completed for the same input files are skipped, so an interrupted run resumes
    where it stopped and a new benchmark reruns only the last two stages. Changes to the stage
    logic are not detected; they require a new ``work_dir``.
    """

    def fingerprint_table(table: str) -> str:
        return filesystem.fingerprint(spark, f"{input_dir}/{table}.parquet")

    docs = read(spark, input_dir, "documents")
    version = fingerprint_table("documents")
    funnel = [Row(stage="input", rows=docs.count())]
    for name, stage in STAGES:
        if name in SIDE_INPUTS:
            version += f"-{fingerprint_table(SIDE_INPUTS[name])}"
        compute = partial(stage, spark, docs, input_dir)
        docs = load_or_compute(spark, compute, f"{work_dir}/{name}", version)
        funnel.append(Row(stage=name, rows=docs.count()))
    return finalize_job("corpus pipeline", docs, funnel=funnel)


def main() -> None:
    """Build the training mix and write it to a new directory, in reading order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder to create")
    parser.add_argument(
        "--work", help="folder that keeps finished stages for a later run"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rigtally").setLevel(logging.INFO)

    spark = build_session()
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    work_dir = args.work or new_scratch_dir(spark, "stages")
    mix = run_restartable(spark, args.input, work_dir).table
    mix.orderBy("shard", "slot", "offset").write.parquet(args.output)


if __name__ == "__main__":
    main()
