"""Parquet storage for intermediate tables that are too large for an uncompressed checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rigtally.sources.datasets import PARQUET, CommitLog
from rigtally.sources.scratch import new_scratch_dir


def write_checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in shared scratch storage so it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, compute: Callable[[], DataFrame], location: str, version: str
) -> DataFrame:
    """Load the table at ``location``, computing it first unless its latest commit is ``version``.

    Interrupted writes are ignored, and earlier commits are left in place.
    """
    commit_log = CommitLog(spark, location)
    if version not in [commit.label for commit in commit_log.commits()[-1:]]:
        with commit_log.writing(PARQUET, label=version) as path:
            compute().write.parquet(path, compression="zstd")
    return spark.read.parquet(commit_log.latest().folder)
