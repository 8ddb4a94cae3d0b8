"""Incrementally update the activity and fact tables from deliveries of new and late-arriving rows.

State holds only aggregates of earlier rows, partitioned by month. All aggregates for an activity
share one partition (``home``), the month it was first seen, and a narrow index table maps each
activity to its partition. A delivery looks up its activities in the index and reads only their
partitions. Deltas are then applied to the stored facts, so only affected months are read.

A long-running (``standing``) activity, such as the catch-all, spans many months and is affected by
nearly every delivery. Its ``home`` is null, and facts with its tickets are partitioned separately.

Every write is tagged with the delivery's label, committed once, and computed from the state before
that label. Merges are therefore idempotent: retrying or accidentally replaying a delivery is safe.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.functions.calendar import cell_months, month_start, months_apart
from rigtally.functions.money import money_total, total
from rigtally.jobs.results import JobResult
from rigtally.operators import facts, intervals
from rigtally.operators.joins import lookup_join, estimate_row_bytes
from rigtally.schemas import (
    ACTIVITIES,
    FACT_KEY_FIELDS,
    FACT_KEYS,
    FACTS,
    JOURNAL,
    TICKETS,
    Field,
    Table,
    fields_of_type,
)
from rigtally.session import run_together
from rigtally.sources.csv_files import DEFAULT_CSV_DIALECT, CsvDialect
from rigtally.sources.datasets import Dataset
from rigtally.sources.scratch import materialize
from rigtally.sources.tables import load

# An activity is long-running once its first and last months are at least this far apart.
LONG_RUNNING_MONTHS = 3
# Number of ID range predicates pushed down to scans of tables with one row per activity.
ID_RANGES = 32
# Line numbers in a CSV delivery are offset by a multiple of this, to sort after earlier deliveries.
LINES_PER_DELIVERY = 1 << 40

_PARTITION_MONTH_FIELD = Field("home", "date")

JOURNAL_PARTITION_INDEX = Table(
    "journal_homes", (Field("activity_id"), _PARTITION_MONTH_FIELD)
)
JOURNAL_DAYS = Table(
    "journal_days",
    (
        Field("activity_id"),
        Field("day", "date"),
        Field(
            "first_row", "struct<start_ts:timestamp_ntz,line_no:bigint,geounit:string>"
        ),
        Field(
            "last_row",
            "struct<start_ts:timestamp_ntz,line_no:bigint,end_ts:timestamp_ntz>",
        ),
        Field("days", "bigint"),
        _PARTITION_MONTH_FIELD,
    ),
    partition_by=("home",),
)
# ``share`` is the operating days allocated to each of the activity's ticket rows in the stored facts.
TICKET_ALLOCATIONS = Table(
    "ticket_shares",
    (
        Field("activity_id"),
        _PARTITION_MONTH_FIELD,
        *fields_of_type("date", "first_month", "last_month"),
        Field("ticket_rows", "bigint"),
        Field("share", "double"),
    ),
    key=("activity_id",),
)
FACT_TICKETS = Table(
    "fact_tickets",
    (
        Field("activity_id"),
        *FACT_KEY_FIELDS,
        Field("rows", "bigint"),
        _PARTITION_MONTH_FIELD,
    ),
    partition_by=("home",),
)
FACT_WELLS = Table(
    "fact_wells", (*FACT_KEY_FIELDS, Field("well_name")), partition_by=("fiscal_month",)
)
# The fact table plus a ``standing`` flag that is hidden from readers. Once set, it is never cleared.
MERGED_FACTS = replace(
    FACTS,
    fields=(*FACTS.fields, Field("standing", "boolean")),
    partition_by=("fiscal_month", "standing"),
)


def merge_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    delivery: str,
    csv: CsvDialect = DEFAULT_CSV_DIALECT,
) -> JobResult:
    """Merge a directory of new journal and ticket rows into the fact table.

    Journal rows read from CSV sort after those of all earlier deliveries in source order.
    """
    commit_count = len(Dataset(spark, output_dir, JOURNAL_DAYS).log.commits())
    journal = load(
        spark,
        input_dir,
        JOURNAL,
        csv=csv,
        lines_before=commit_count * LINES_PER_DELIVERY,
    )
    merge_arrivals(
        load(spark, input_dir, TICKETS, csv=csv), journal, output_dir, delivery
    )
    return JobResult(Dataset(spark, output_dir, FACTS).read())


def merge_arrivals(
    tickets: DataFrame, journal: DataFrame, output_dir: str, label: str
) -> None:
    """Merge one delivery into the activity table and then into the fact table."""
    get_dataset = partial(Dataset, journal.sparkSession, output_dir)
    if _is_applied(
        label,
        get_dataset(FACTS),
        get_dataset(JOURNAL_PARTITION_INDEX),
        get_dataset(JOURNAL_DAYS),
    ):
        return
    merge_journal(journal, output_dir, label)
    merge_tickets(
        tickets, output_dir, label, get_dataset(ACTIVITIES).read_written(label)
    )


def merge_journal(journal: DataFrame, output_dir: str, label: str) -> None:
    """Upsert the activities affected by the given journal rows.

    A late-arriving row may split or merge interval chains anywhere in its activity. Daily summaries
    can be merged in any order, so they are the only state needed from earlier rows.
    """
    spark = journal.sparkSession
    activities, partition_index, journal_days = (
        Dataset(spark, output_dir, table)
        for table in (ACTIVITIES, JOURNAL_PARTITION_INDEX, JOURNAL_DAYS)
    )
    if _is_applied(label, activities, partition_index, journal_days):
        return
    incoming = materialize(intervals.summarize_days(journal))
    new_partition = _partition_month(
        month_start(F.min("day")), month_start(F.max("day"))
    ).alias("new_home")
    incoming_ids = materialize(incoming.groupBy("activity_id").agg(new_partition))
    indexed = partition_index.read_before(
        label, _build_id_range_filter(incoming_ids, partition_index)
    ).withColumn("known", F.lit(True))
    partition = F.when(F.col("known"), F.col("home")).otherwise(F.col("new_home"))
    affected = materialize(
        incoming_ids.join(indexed, "activity_id", "left").withColumn("home", partition)
    )

    # An activity has one summary per day and delivery, so even the catch-all causes no skew here.
    new_activities = affected.filter(F.col("known").isNull()).sortWithinPartitions(
        "activity_id"
    )
    new_summaries = incoming.join(affected, "activity_id")
    run_together(
        spark,
        {
            partition_index: partial(partition_index.append, new_activities, label),
            journal_days: partial(journal_days.append, new_summaries, label),
        },
    )
    existing = journal_days.read_before(label, _build_month_filter(affected, "home"))
    summaries = incoming.unionByName(
        existing.join(affected, "activity_id", "left_semi").drop("home")
    )
    activities.upsert(
        intervals.merge_daily_summaries(intervals.merge_days(summaries)), label
    )

    activities.compact(_sort_by_activity_id)
    partition_index.compact(_sort_by_activity_id)
    journal_days.compact(partial(intervals.merge_days, keep=["home"]))


def merge_tickets(
    tickets: DataFrame,
    output_dir: str,
    label: str,
    changed_activities: DataFrame | None = None,
) -> None:
    """Upsert the facts affected by the given tickets or by ``changed_activities``.

    A new ticket reduces the days allocated to every other ticket of its activity, in any month.
    Operating days are read from the activity table in ``output_dir``.
    """
    spark = tickets.sparkSession
    merged_facts, activities, allocations, links, wells = (
        Dataset(spark, output_dir, table)
        for table in (
            MERGED_FACTS,
            ACTIVITIES,
            TICKET_ALLOCATIONS,
            FACT_TICKETS,
            FACT_WELLS,
        )
    )
    if _is_applied(label, merged_facts, allocations, links, wells):
        return
    incoming = materialize(
        facts.prepare_ticket_lines(tickets)
        .groupBy("activity_id", *FACT_KEYS, "well_name")
        .agg(
            F.count("*").alias("rows"),
            money_total("net_value").alias("tickets_revenue"),
        )
    )
    affected = _compute_allocation_updates(
        incoming, changed_activities, activities, allocations, label
    )
    join_allocations = partial(
        lookup_join,
        lookup=affected,
        on=["activity_id"],
        how="inner",
        lookup_bytes=affected.agg(F.sum(estimate_row_bytes(affected))).first()[0] or 0,
        # An activity has no more links than ticket rows, so these counts detect every skewed key.
        key_rows=affected.select("activity_id", "ticket_rows"),
    )

    dated_tickets = incoming.filter(F.col("fiscal_month").isNotNull())
    existing_wells = wells.read_before(
        label, _build_month_filter(dated_tickets, "fiscal_month")
    )
    new_wells = materialize(
        _find_new_rows(dated_tickets.select(*FACT_WELLS.columns), existing_wells)
    )
    new_links = join_allocations(dated_tickets)
    existing_links = join_allocations(
        links.read_before(label, _build_month_filter(affected, "home")).drop("home")
    )
    deltas = run_together(
        spark,
        {
            allocations: partial(
                allocations.upsert, affected.sortWithinPartitions("activity_id"), label
            ),
            links: partial(links.append, new_links, label),
            wells: partial(wells.append, new_wells, label),
            merged_facts: lambda: materialize(
                _compute_fact_deltas(new_links, existing_links, new_wells)
            ),
        },
    )[merged_facts]

    # Facts known to be flagged are in the ``standing`` partition; any other may be in either partition.
    long_running_filter = F.col("standing") & _build_month_filter(
        deltas, "fiscal_month"
    )
    full_month_filter = _build_month_filter(
        deltas.filter(~F.col("was_standing")), "fiscal_month"
    )
    existing_facts = merged_facts.read_before(
        label, long_running_filter | full_month_filter
    )
    merged_facts.upsert(_apply_fact_deltas(existing_facts, deltas), label)

    merged_facts.compact()
    wells.compact()
    allocations.compact(_sort_by_activity_id)
    links.compact(_compact_links)


def with_previous_values(
    dataset: Dataset, as_of: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return current rows with their values as of an earlier delivery (null for newer rows).

    ``columns`` maps each added column name to the source column whose previous value it holds.
    """
    join_keys = list(dataset.table.key)
    previous_cols = [F.col(source).alias(alias) for alias, source in columns.items()]
    snapshot = dataset.read(as_of).select(*join_keys, *previous_cols)
    return (
        dataset.read()
        .join(snapshot, join_keys, "left")
        .select(*dataset.table.columns, *columns)
    )


def get_activity_changes(activities: Dataset, as_of: str) -> DataFrame:
    """Return current activities with their operating days at ``as_of`` and their change type."""
    value_cols = [name for name in ACTIVITIES.columns if name not in ACTIVITIES.key]
    previous_cols = {f"previous_{name}": name for name in value_cols}
    previous_values = F.struct(
        *[F.col(previous).alias(name) for previous, name in previous_cols.items()]
    )
    previous_days = F.col("previous_operating_days")
    change_kind = (
        F.when(previous_days.isNull(), "inserted")
        .when(previous_values == F.struct(*value_cols), "unchanged")
        .otherwise("updated")
    )
    return with_previous_values(activities, as_of, previous_cols).select(
        *ACTIVITIES.columns,
        previous_days.alias("previous_days"),
        change_kind.alias("change_kind"),
    )


def _is_applied(label: str, target: Dataset, *state_datasets: Dataset) -> bool:
    """Return whether the delivery is already applied to ``target``; raise if it cannot be merged."""
    if target.was_rebuilt():
        raise ValueError(
            f"{target.log.location} was built by a full job, which keeps no state to merge with; "
            "give deliveries an output folder of their own"
        )
    applied = target.labels()
    incomplete = (
        set().union(*[dataset.labels() for dataset in state_datasets])
        - applied
        - {label}
    )
    if incomplete and label not in applied:
        raise ValueError(
            f"Delivery {min(incomplete)!r} was stopped halfway; apply it again first"
        )
    return label in applied


def _compute_allocation_updates(
    incoming: DataFrame,
    changed_activities: DataFrame | None,
    activities: Dataset,
    allocations: Dataset,
    label: str,
) -> DataFrame:
    """Return ``TICKET_ALLOCATIONS`` rows, plus previous values, for affected activities with tickets."""
    month = F.col("fiscal_month")
    updates = incoming.select("activity_id", "rows", month)
    if changed_activities is not None:
        updates = updates.unionByName(
            changed_activities.select("activity_id"), allowMissingColumns=True
        )
    month_bounds = F.min(month).alias("earliest"), F.max(month).alias("latest")
    updates = materialize(
        updates.groupBy("activity_id").agg(F.sum("rows").alias("rows"), *month_bounds)
    )
    id_filter = _build_id_range_filter(updates, activities)
    first_month = F.least("first_month", "earliest")
    last_month = F.greatest("last_month", "latest")
    ticket_rows = F.zeroifnull("ticket_rows") + F.zeroifnull("rows")
    is_new = F.col("ticket_rows").isNull()
    return materialize(
        updates.join(allocations.read_before(label, id_filter), "activity_id", "left")
        .join(activities.read(where=id_filter), "activity_id", "left")
        .filter(ticket_rows > 0)
        .select(
            "activity_id",
            F.when(is_new, _partition_month(first_month, last_month))
            .otherwise(F.col("home"))
            .alias("home"),
            first_month.alias("first_month"),
            last_month.alias("last_month"),
            ticket_rows.alias("ticket_rows"),
            (F.zeroifnull("operating_days") / ticket_rows).alias("share"),
            _is_long_running(first_month, last_month).alias("standing"),
            F.col("share").alias("old_share"),
            _is_long_running(F.col("first_month"), F.col("last_month")).alias(
                "was_standing"
            ),
        )
    )


def _find_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct rows not in ``existing``, using one shuffle and avoiding a sort-merge join."""
    flagged = rows.withColumn("known", F.lit(False)).union(
        existing.withColumn("known", F.lit(True))
    )
    return (
        flagged.groupBy(*rows.columns)
        .agg(_any_true("known"))
        .filter("NOT known")
        .drop("known")
    )


def _compute_fact_deltas(
    new_links: DataFrame, existing_links: DataFrame, new_wells: DataFrame
) -> DataFrame:
    """Return each fact's measure deltas and whether it is known to have been flagged ``standing``."""
    row_count, share = F.col("rows"), F.col("share")
    share_delta = share - F.col("old_share")
    flag_changed = F.col("standing") != F.col("was_standing")
    delta_dfs = [
        new_links.withColumn("operating_days", row_count * share).drop("was_standing"),
        existing_links.filter((share_delta != 0) | flag_changed).withColumn(
            "operating_days", row_count * share_delta
        ),
        new_wells.withColumn("well_count", F.lit(1)),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), delta_dfs
    )
    return unioned.groupBy(*FACT_KEYS).agg(
        *_fact_aggregates(), _any_true("was_standing")
    )


def _apply_fact_deltas(existing_facts: DataFrame, deltas: DataFrame) -> DataFrame:
    flagged_deltas = deltas.withColumn("changed", F.lit(True))
    return (
        existing_facts.unionByName(flagged_deltas, allowMissingColumns=True)
        .groupBy(*FACT_KEYS)
        .agg(*_fact_aggregates(), _any_true("changed"))
        .filter("changed")
        .withColumn(
            "operating_cell_month", cell_months("operating_days", "fiscal_month")
        )
    )


def _fact_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("well_count")).alias("well_count"),
        money_total("tickets_revenue").alias("tickets_revenue"),
        total("operating_days").alias("operating_days"),
        _any_true("standing"),
    ]


def _any_true(flag_col: str) -> Column:
    return (F.count_if(flag_col) > 0).alias(flag_col)


def _is_long_running(first_month: Column, last_month: Column) -> Column:
    return (months_apart(first_month, last_month) >= LONG_RUNNING_MONTHS).eqNullSafe(
        True
    )


def _partition_month(first_month: Column, last_month: Column) -> Column:
    return F.when(~_is_long_running(first_month, last_month), first_month)


def _build_month_filter(rows: DataFrame, month_col: str) -> Column:
    """Build a predicate matching the values of ``month_col`` found in ``rows``, including null."""
    values = [
        value
        for (value,) in rows.select(F.col(month_col).cast("string"))
        .distinct()
        .collect()
    ]
    months = [F.lit(value).cast("date") for value in values if value]
    return F.col(month_col).isin(months) | (
        F.col(month_col).isNull() & F.lit(None in values)
    )


def _build_id_range_filter(rows: DataFrame, dataset: Dataset) -> Column:
    """Build a range predicate covering the activity IDs in ``rows``, so Parquet skips most others."""
    if not dataset.exists():
        return F.lit(False)
    ranges = (
        rows.select("activity_id")
        .repartitionByRange(ID_RANGES, "activity_id")
        .groupBy(F.spark_partition_id())
        .agg(F.min("activity_id"), F.max("activity_id"))
        .collect()
    )
    return reduce(
        or_,
        [F.col("activity_id").between(*bounds) for _, *bounds in ranges],
        F.lit(False),
    )


def _sort_by_activity_id(rows: DataFrame) -> DataFrame:
    return rows.orderBy("activity_id")


def _compact_links(links: DataFrame) -> DataFrame:
    return links.groupBy("activity_id", *FACT_KEYS, "home").agg(
        F.sum("rows").alias("rows")
    )
