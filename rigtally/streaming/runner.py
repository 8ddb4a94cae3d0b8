"""Helpers for reading input tables as streams and writing each micro-batch exactly once."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rigtally.schemas import Table
from rigtally.sources import filesystem
from rigtally.sources.datasets import Dataset

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval``, the query processes available files and stops."""

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, input_dir: str, table: Table, trigger_config: TriggerConfig
) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet`` as a file stream with the declared schema."""
    location = f"{input_dir}/{table.name}.parquet"
    if filesystem.is_file(spark, location):
        # The file source requires a directory or a glob, so express a single file as a glob.
        location = (
            re.sub(r"([\\\[\]{}*?])", r"\\\1", input_dir) + f"/{{{table.name}.parquet}}"
        )
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    return reader.parquet(location)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured.

    Spark's default store holds all state on the heap and runs out of memory as the state grows.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def start_foreach_batch_query(
    stream_df: DataFrame,
    target: Dataset,
    merge: Callable[[DataFrame, str], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call ``merge`` with each micro-batch and a label that is stable across replays.

    The checkpoint is stored inside the target dataset, so the two are moved or dropped together.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: merge(batch_df, f"batch-{batch_id}"))
        .option("checkpointLocation", f"{target.log.location}/_stream")
        .trigger(**trigger)
        .start()
    )


def start_upsert_query(
    aggregated_df: DataFrame,
    target: Dataset,
    trigger_config: TriggerConfig,
    delete_if: Column | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``target``."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if target.has(label):
            # The batch is already committed, but Spark only saves its state when it is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            target.upsert(batch_df, label, delete_if)
            target.compact()

    return start_foreach_batch_query(
        aggregated_df, target, upsert_batch, trigger_config
    )
