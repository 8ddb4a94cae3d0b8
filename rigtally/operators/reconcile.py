"""Reconcile tickets against the ledger, by month and by ticket.

The two sources are unioned into one table of *entries* and then aggregated. This is equivalent to
a full outer join but needs only one shuffle of partial sums, regardless of key skew, and it works
unchanged on two streams. Filter the ledger with ``cleaning.filter_ledger_scope`` first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigtally.functions.calendar import fiscal_month, month_start, months_apart
from rigtally.functions.money import format_dollars, money_total, percent, round_even
from rigtally.functions.text import base_ticket
from rigtally.operators.cleaning import in_slice, ticket_in_slice
from rigtally.operators.ordering import rank_summary, get_top_rows
from rigtally.presets import RECONCILED_MONTHS, UNKNOWN, DateRange

TICKETS_ONLY = "tickets_only"
LEDGER_ONLY = "ledger_only"
SIDES = (TICKETS_ONLY, LEDGER_ONLY)
VARIANCE_CAUSES = ("unkeyed", TICKETS_ONLY, LEDGER_ONLY, "repriced", "shifted")


def reconcile_by_month(
    tickets_df: DataFrame,
    ledger_df: DataFrame,
    months: DateRange = RECONCILED_MONTHS,
    geounits: Sequence[str] | None = None,
) -> DataFrame:
    """Sum each source's revenue by geounit and month, using 0 where a source has no rows."""
    filtered_tickets_df = tickets_df.filter(
        F.col("geounit").isNotNull() & ticket_in_slice(geounits, months)
    )
    filtered_ledger_df = ledger_df.filter(
        in_slice(geounits, "month_date", months.whole_months)
    )
    return (
        _union_sources(filtered_tickets_df, filtered_ledger_df)
        .groupBy("geounit", "month_start")
        .agg(*_revenue_sum_exprs())
    )


def rank_source_variance(monthly_df: DataFrame) -> DataFrame:
    """Rank geounits by ledger revenue minus ticket revenue, in descending order."""
    totals_df = (
        monthly_df.groupBy("geounit")
        .agg(
            round_even(money_total("tickets_revenue")).alias("tickets_revenue"),
            round_even(money_total("ledger_revenue")).alias("ledger_revenue"),
        )
        .withColumn("difference", _revenue_difference())
        .withColumn("difference_pct", percent("difference", "tickets_revenue"))
        .withColumn("difference_label", format_dollars("difference"))
    )
    max_revenue = F.max(F.greatest("tickets_revenue", "ledger_revenue")).over(
        Window.partitionBy()
    )
    ranked_df = rank_summary(totals_df, [F.desc("difference"), "geounit"])
    return ranked_df.withColumn("greatest_total", max_revenue)


def compute_match_status(tickets_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return each base ticket's minimum ID and unmatched ``side`` (null if in both sources)."""
    in_tickets = F.bool_or("ticketed")
    in_ledger = ~F.bool_and("ticketed")
    return (
        _get_entries_with_ticket_id(tickets_df, ledger_df)
        .groupBy("base_ticket")
        .agg(
            F.when(~in_ledger, TICKETS_ONLY)
            .when(~in_tickets, LEDGER_ONLY)
            .alias("side"),
            F.min("ticket_id").alias("ticket_id"),
        )
        .select("side", "base_ticket", "ticket_id")
    )


def find_unmatched_tickets(tickets_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the base tickets that appear in only one of the two sources."""
    return compute_match_status(tickets_df, ledger_df).filter(F.col("side").isNotNull())


def find_unmatched_by_geounit(
    tickets_df: DataFrame,
    ledger_df: DataFrame,
    geounits: Sequence[str] | None,
    months: DateRange,
) -> DataFrame:
    """Return one row per unmatched base ticket and geounit in the selected geounits and months.

    Matches outside the selection still count. As in the fact table, a ticket's null geounit
    becomes ``Unknown``.
    """
    is_ticket = F.col("ticketed")
    filled_geounit = F.coalesce("geounit", F.when(is_ticket, UNKNOWN))
    selected_geounit = F.when(
        in_slice(geounits, "month_start", months), F.col("geounit")
    )
    # The window runs after aggregation, so each partition has only one row per geounit.
    ticket_window = Window.partitionBy("base_ticket")
    side = F.when(F.sum("ledger_lines").over(ticket_window) == 0, TICKETS_ONLY).when(
        F.sum("ticket_rows").over(ticket_window) == 0, LEDGER_ONLY
    )
    return (
        _get_entries_with_ticket_id(tickets_df, ledger_df)
        .withColumn("geounit", filled_geounit)
        .groupBy("base_ticket", selected_geounit.alias("geounit"))
        .agg(*_row_count_exprs(), F.min("ticket_id").alias("ticket_id"))
        .select("geounit", side.alias("side"), "base_ticket", "ticket_id")
        .dropna(subset=["geounit", "side"])
    )


def unmatched_count_exprs() -> list[Column]:
    """Return aggregate expressions that count the unmatched tickets on each side."""
    return [F.count_if(F.col("side") == side).alias(side) for side in SIDES]


def get_first_unmatched_per_side(unmatched_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` of the lowest unmatched ticket IDs on each side."""
    tickets_only_df, ledger_only_df = (
        get_top_rows(unmatched_df.filter(F.col("side") == side), ["ticket_id"], limit)
        for side in SIDES
    )
    return tickets_only_df.union(ledger_only_df).select("side", "rank_no", "ticket_id")


def reconcile_by_ticket(tickets_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return both sources' row counts and revenue, plus a match status, per base ticket."""
    status = (
        F.when(F.col("ledger_lines") == 0, TICKETS_ONLY)
        .when(F.col("ticket_rows") == 0, LEDGER_ONLY)
        .when(F.col("difference") == 0, "matched")
        .otherwise("differs")
    )
    return (
        _get_entries_with_ticket_id(tickets_df, ledger_df)
        .groupBy("base_ticket")
        .agg(*_row_count_exprs(), *_revenue_sum_exprs())
        .withColumns(
            {name: round_even(name) for name in ("tickets_revenue", "ledger_revenue")}
        )
        .withColumn("difference", _revenue_difference())
        .withColumn("status", status)
    )


def variance_breakdown(
    tickets_df: DataFrame, ledger_df: DataFrame, months: DateRange = RECONCILED_MONTHS
) -> DataFrame:
    """Break down ledger minus ticket revenue per geounit and month by ``VARIANCE_CAUSES``.

    ``unkeyed`` entries have no ticket ID. A base ticket is ``repriced`` if the other source has it
    in the same geounit and month, and ``shifted`` if only in a different geounit or month.
    """
    ticket_totals_df = (
        _union_sources(tickets_df, ledger_df)
        .groupBy("base_ticket", "geounit", "month_start")
        .agg(*_row_count_exprs(), *_revenue_sum_exprs())
    )
    # After aggregation, each partition has one row per geounit and month, regardless of key skew.
    ticket_window = Window.partitionBy("base_ticket")
    cause = (
        F.when(F.col("base_ticket").isNull(), "unkeyed")
        .when(F.sum("ledger_lines").over(ticket_window) == 0, TICKETS_ONLY)
        .when(F.sum("ticket_rows").over(ticket_window) == 0, LEDGER_ONLY)
        .when((F.col("ticket_rows") > 0) & (F.col("ledger_lines") > 0), "repriced")
        .otherwise("shifted")
    )
    variance = F.col("ledger_revenue") - F.col("tickets_revenue")
    variance_exprs = {"difference": variance} | {
        name: F.when(F.col("cause") == name, variance) for name in VARIANCE_CAUSES
    }
    return (
        ticket_totals_df.withColumn("cause", cause)
        .filter(_in_reconciliation_scope(months))
        .groupBy("geounit", "month_start")
        .agg(
            *[
                round_even(money_total(amount)).alias(name)
                for name, amount in variance_exprs.items()
            ]
        )
    )


def posting_lag(tickets_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Aggregate base tickets by the lag in months from first fiscal month to first posting."""
    is_ticket = F.col("ticketed")
    month = F.col("month_start")
    lag = months_apart(
        F.min(F.when(is_ticket, month)), F.min(F.when(~is_ticket, month))
    )
    total_base_tickets = F.sum("bases").over(Window.partitionBy())
    return (
        _get_entries_with_ticket_id(tickets_df, ledger_df)
        .filter(month.isNotNull())
        .groupBy("base_ticket")
        .agg(lag.alias("lag_months"), *_revenue_sum_exprs())
        .filter(F.col("lag_months").isNotNull())
        .groupBy("lag_months")
        .agg(
            F.count("*").alias("bases"),
            money_total("tickets_revenue").alias("tickets_revenue"),
        )
        .withColumn("share_pct", percent("bases", total_base_tickets))
        .select("lag_months", "bases", "share_pct", "tickets_revenue")
    )


def _union_sources(tickets_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    ticket_entries_df = tickets_df.select(
        F.lit(True), "ticket_id", "geounit", fiscal_month("end_ts"), "net_value"
    )
    ledger_entries_df = ledger_df.select(
        F.lit(False), "ticket_number", "geounit", month_start("month_date"), "revenue"
    )
    columns = ("ticketed", "ticket_id", "geounit", "month_start", "amount")
    entries_df = ticket_entries_df.toDF(*columns).unionByName(
        ledger_entries_df.toDF(*columns)
    )
    return entries_df.withColumn("base_ticket", base_ticket("ticket_id"))


def _get_entries_with_ticket_id(
    tickets_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    return _union_sources(tickets_df, ledger_df).filter(F.col("ticket_id").isNotNull())


def _in_reconciliation_scope(months: DateRange) -> Column:
    return F.col("geounit").isNotNull() & months.contains("month_start")


def _row_count_exprs() -> list[Column]:
    is_ticket = F.col("ticketed")
    return [
        F.count_if(is_ticket).alias("ticket_rows"),
        F.count_if(~is_ticket).alias("ledger_lines"),
    ]


def _revenue_sum_exprs() -> list[Column]:
    is_ticket = F.col("ticketed")
    amount = F.col("amount")
    return [
        money_total(F.when(is_ticket, amount)).alias("tickets_revenue"),
        money_total(F.when(~is_ticket, amount)).alias("ledger_revenue"),
    ]


def _revenue_difference() -> Column:
    return round_even(F.col("ledger_revenue") - F.col("tickets_revenue"))
