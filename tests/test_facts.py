"""Tests for allocation, the fact table and reconciliation, using a hand-calculated example."""

from datetime import date

import pytest

from rigtally.operators import audits, facts, reconcile
from rigtally.operators.cleaning import clean_tickets, filter_ledger_scope
from rigtally.schemas import ACTIVITIES, FACT_MEASURES, LEDGER, TICKETS
from tests.comparison import assert_same_rows
from tests.samples import NAN, at, make_dataframe


@pytest.fixture
def activities(spark):
    days = {"A1": 1, "A2": 4, "A3": 3, "unbilled": 9}
    rows = [
        {"activity_id": name, "operating_days": count} for name, count in days.items()
    ]
    return make_dataframe(spark, ACTIVITIES, rows)


@pytest.fixture
def tickets(spark):
    columns = ("activity_id", "geounit", "well_name", "end_ts", "net_value")
    rows = [
        ("A2", "APG", "W1", at("2023-01-25"), 100.0),
        ("A2", "APG", "W2", at("2023-01-26"), 200.0),
        ("A3", "QTG", "W3", at("2023-12-31"), 50.0),
        ("A3", "QTG", "W3", None, 10.0),
        ("not logged", "QTG", None, at("2024-01-05"), NAN),
        (None, "APG", "W1", at("2024-02-10"), 0.0),
        ("A1", "APG", "W1", at("2023-01-20 08:30"), 25.0),
    ]
    return make_dataframe(spark, TICKETS, [dict(zip(columns, row)) for row in rows])


def test_fact_table(tickets, activities):
    facts_df = facts.ticket_facts(tickets, activities)
    assert_same_rows(
        facts_df.select("fiscal_month", "geounit", *FACT_MEASURES).collect(),
        [
            (date(2023, 1, 1), "APG", 1, 125, 3, 3 / 31),
            (date(2023, 2, 1), "APG", 1, 200, 2, 2 / 28),
            (date(2024, 1, 1), "QTG", 2, 50, 1.5, 1.5 / 31),
            (date(2024, 2, 1), "APG", 1, 0, 0, 0),
        ],
    )


def test_keep_time_groups_tickets_by_time_of_day(tickets, activities):
    facts_df = facts.ticket_facts(tickets, activities, keep_time=True)
    facts_2023_df = facts_df.filter("year(fiscal_month) = 2023")
    assert_same_rows(
        facts_2023_df.select(
            "fiscal_month", "tickets_revenue", "operating_cell_month"
        ).collect(),
        [
            (at("2023-01-01 00:00"), 100, 2 / 31),
            (at("2023-01-01 08:30"), 25, 1 / 31),
            (at("2023-02-01 00:00"), 200, 2 / 28),
        ],
    )


def test_only_undated_revenue_is_dropped(tickets, activities):
    audit_df = audits.audit_revenue_conservation(
        tickets, facts.ticket_facts(tickets, activities)
    )
    assert tuple(audit_df.first()) == (7, 1, 4, 385.0, 375.0, -10.0)


def test_every_operating_day_is_accounted_for(tickets, activities):
    audit_df = audits.audit_day_allocation(tickets, activities)
    assert tuple(audit_df.first()) == ("Unknown", 4, 17, 6.5, 1.5, 9)


def test_cleaning_skips_missing_columns_and_is_idempotent(tickets):
    cleaned_df = clean_tickets(tickets.select("well_name", "end_ts", "net_value"))
    assert ("Unknown", at("2024-01-05"), 0.0) in cleaned_df.collect()
    assert ("W3", None, 10.0) in cleaned_df.collect()
    assert clean_tickets(cleaned_df).collect() == cleaned_df.collect()


def test_source_variance(spark, tickets):
    columns = ("geounit", "month_date", "business_line", "gl_category", "revenue")
    rows = [
        ("APG", date(2023, 1, 1), "WLES", "Service Revenue", 390.0),
        ("ECP", date(2023, 1, 1), "WLES", "Service Revenue", 40.0),
        ("APG", date(2023, 1, 1), "OTHER", "Service Revenue", 999.0),
        ("APG", date(2023, 1, 1), "WLES", "Product Revenue", 999.0),
        ("APG", date(2022, 9, 30), "WLES", "Service Revenue", 999.0),
    ]
    ledger_df = filter_ledger_scope(
        make_dataframe(spark, LEDGER, [dict(zip(columns, row)) for row in rows])
    )
    assert_same_rows(
        reconcile.rank_source_variance(
            reconcile.reconcile_by_month(tickets, ledger_df)
        ).collect(),
        [
            ("APG", 325, 390, 65, 20, "$65.00", 1, 390),
            ("ECP", 0, 40, 40, None, "$40.00", 2, 390),
            ("QTG", 50, 0, -50, -100, "$-50.00", 3, 390),
        ],
    )
