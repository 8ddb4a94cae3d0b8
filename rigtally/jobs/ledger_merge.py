"""Incremental, exactly-once merge of delivered ledger files into monthly totals."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.functions.money import money_total
from rigtally.jobs.results import JobResult
from rigtally.operators import deliveries
from rigtally.operators.cleaning import filter_ledger_scope
from rigtally.operators.joins import lookup_join
from rigtally.operators.monthly import ledger_revenue
from rigtally.schemas import LEDGER, Field, Table
from rigtally.sources.datasets import Dataset
from rigtally.sources.line_files import load_deliveries
from rigtally.sources.tables import load

INITIAL_LOAD_LABEL = "opening"

LEDGER_TOTALS = Table(
    "ledger_totals",
    (
        Field("geounit"),
        Field("month_end", "date"),
        Field("ledger_revenue", "double"),
        Field("added_lines", "bigint"),
    ),
    key=("geounit", "month_end"),
)
MERGED_RECORDS = replace(
    deliveries.build_record_table(LEDGER), name="merged_ledger_records"
)
MERGED_FILES = Table("merged_ledger_files", (Field("file_name"),))


def merge_ledger_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> JobResult:
    """Merge each delivered ledger file into the stored monthly totals exactly once.

    The first run initializes the totals from the input ledger table. Files are identified by name.
    """
    totals = Dataset(spark, output_dir, LEDGER_TOTALS)
    records = Dataset(spark, output_dir, MERGED_RECORDS)
    merged_files = Dataset(spark, output_dir, MERGED_FILES)
    if not totals.exists():
        initial_totals = ledger_revenue(
            filter_ledger_scope(load(spark, input_dir, LEDGER))
        )
        totals.replace(
            initial_totals.withColumn("added_lines", F.lit(0)), INITIAL_LOAD_LABEL
        )

    def apply_delivery(label: str) -> None:
        delivery_records = records.read_written(label)
        totals.upsert(
            _add_delivery_to_totals(
                totals.read(), deliveries.accepted(delivery_records)
            ),
            label,
        )
        merged_files.append(delivery_records.select("file_name").distinct(), label)

    # Recover from a run that wrote its records but was interrupted before it finished applying them.
    if records.exists() and not merged_files.has(records.log.latest().label):
        apply_delivery(records.log.latest().label)

    lines = load_deliveries(spark, input_dir).filter(F.col("feed") == LEDGER.name)
    if merged_files.exists():
        lines = lookup_join(lines, merged_files.read(), ["file_name"], "left_anti")
    new_records = deliveries.classify_records(lines, LEDGER)
    if not new_records.isEmpty():
        label = f"delivery-{len(records.log.commits()) + 1}"
        records.append(new_records, label)
        apply_delivery(label)
        totals.compact()
        merged_files.compact()
    return JobResult(totals.read())


def _add_delivery_to_totals(
    totals: DataFrame, delivery_records: DataFrame
) -> DataFrame:
    deltas = ledger_revenue(filter_ledger_scope(delivery_records)).withColumn(
        "added_lines", F.col("ledger_lines")
    )
    return (
        totals.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*LEDGER_TOTALS.key)
        .agg(
            money_total("ledger_revenue").alias("ledger_revenue"),
            F.sum("added_lines").alias("added_lines"),
            F.sum("ledger_lines").alias("new_lines"),
        )
        .filter(F.col("new_lines") > 0)
    )
