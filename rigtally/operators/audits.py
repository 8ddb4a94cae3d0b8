"""Reconciliation checks of the fact table against the tickets and the journal."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigtally.functions.money import (
    format_dollars,
    money_total,
    percent,
    round_even,
    total,
)
from rigtally.operators.cleaning import fill_missing_text
from rigtally.operators.facts import prepare_ticket_lines, count_tickets_per_activity
from rigtally.operators.intervals import filter_valid_intervals

HALF_CENT = 0.005


def ticket_controls() -> list[Column]:
    """Return the ticket aggregate expressions used by ``compare_control_totals``."""
    return [
        F.count("*").alias("ticket_rows"),
        F.count_if(F.col("end_ts").isNull()).alias("undated_rows"),
        money_total("net_value").alias("revenue_before"),
    ]


def fact_controls() -> list[Column]:
    """Return the fact aggregate expressions used by ``compare_control_totals``."""
    return [
        F.count("*").alias("fact_rows"),
        money_total("tickets_revenue").alias("revenue_after"),
    ]


def compare_control_totals(control_totals: DataFrame) -> DataFrame:
    """Compare revenue before and after the roll-up, given one row of ticket and fact totals."""
    difference = round_even(F.col("revenue_after") - F.col("revenue_before")).alias(
        "difference"
    )
    return control_totals.select(
        "ticket_rows",
        "undated_rows",
        "fact_rows",
        "revenue_before",
        "revenue_after",
        difference,
    )


def audit_revenue_conservation(tickets: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row of revenue before and after the roll-up, which drops only undated tickets."""
    ticket_totals = tickets.agg(*ticket_controls())
    fact_totals = facts.agg(*fact_controls())
    combined = ticket_totals.unionByName(fact_totals, allowMissingColumns=True)
    return compare_control_totals(
        combined.agg(*[F.max(name).alias(name) for name in combined.columns])
    )


def has_zero_revenue() -> Column:
    """Return a predicate for facts whose revenue rounds to zero cents."""
    return F.abs("tickets_revenue") < HALF_CENT


def find_zero_revenue_facts(facts: DataFrame) -> DataFrame:
    """Return the facts whose revenue rounds to zero cents."""
    return facts.filter(has_zero_revenue())


def period_controls(geounit: str, fiscal_month: date) -> list[Column]:
    """Return the fact aggregate expressions used by ``period_total``."""
    in_scope = (F.col("geounit") == geounit) & (F.col("fiscal_month") == fiscal_month)
    revenue = money_total(F.when(in_scope, F.col("tickets_revenue")))
    return [
        F.count_if(in_scope).alias("period_rows"),
        round_even(revenue).alias("period_revenue"),
    ]


def period_total(
    control_totals: DataFrame, geounit: str, fiscal_month: date
) -> DataFrame:
    """Report a geounit's revenue for a fiscal month, given one row of ``period_controls``."""
    return control_totals.select(
        F.lit(geounit).alias("geounit"),
        F.lit(fiscal_month).alias("fiscal_month"),
        F.col("period_rows").alias("fact_rows"),
        F.col("period_revenue").alias("tickets_revenue"),
        format_dollars("period_revenue").alias("revenue_label"),
    )


def audit_day_allocation(tickets: DataFrame, activities: DataFrame) -> DataFrame:
    """Break down operating days per geounit: allocated to facts, on undated tickets or unbilled."""
    ticket_counts = count_tickets_per_activity(
        tickets, F.count("end_ts").alias("dated_rows")
    )
    days = F.col("operating_days")
    n_tickets = F.col("ticket_rows")
    n_dated = F.col("dated_rows")
    return (
        fill_missing_text(activities, ["geounit"])
        .join(ticket_counts, "activity_id", "left")
        .groupBy("geounit")
        .agg(
            F.count("*").alias("activities"),
            F.sum(days).alias("journal_days"),
            total(days * (n_dated / n_tickets)).alias("allocated_days"),
            total(days * ((n_tickets - n_dated) / n_tickets)).alias("undated_days"),
            F.sum(F.when(n_tickets.isNull(), days).otherwise(0)).alias("unbilled_days"),
        )
    )


def find_unbilled_activities(tickets: DataFrame, activities: DataFrame) -> DataFrame:
    """Return activities with no matching ticket. Their days are not allocated to any fact."""
    unbilled = activities.join(
        count_tickets_per_activity(tickets), "activity_id", "left_anti"
    )
    return unbilled.select(*activities.columns)


def journal_coverage(tickets: DataFrame, journal: DataFrame) -> DataFrame:
    """Summarise tickets whose activity has no valid journal row, by geounit and fiscal month."""
    logged_activities = (
        filter_valid_intervals(journal)
        .select("activity_id", F.lit(True).alias("logged"))
        .distinct()
    )
    # Pre-aggregate to one row per activity, geounit and month to avoid a skewed join.
    ticket_totals = (
        prepare_ticket_lines(tickets.filter(F.col("end_ts").isNotNull()))
        .groupBy("geounit", "fiscal_month", "activity_id")
        .agg(F.count("*").alias("rows"), money_total("net_value").alias("revenue"))
    )
    is_unmatched = F.col("logged").isNull()
    matched_rows = F.col("ticket_rows") - F.col("unmatched_rows")
    return (
        ticket_totals.join(logged_activities, "activity_id", "left")
        .groupBy("geounit", "fiscal_month")
        .agg(
            F.sum("rows").alias("ticket_rows"),
            F.sum(F.when(is_unmatched, F.col("rows")).otherwise(0)).alias(
                "unmatched_rows"
            ),
            money_total(F.when(is_unmatched, F.col("revenue"))).alias(
                "unmatched_revenue"
            ),
        )
        .withColumn("matched_pct", percent(matched_rows, "ticket_rows"))
    )
