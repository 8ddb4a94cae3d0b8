"""Check reconciliations and audits against hand-computed results on a small synthetic dataset."""

from datetime import date

import pytest

from rigtally.jobs.review import review_geounits
from rigtally.plans.catalog import QUERIES
from rigtally.presets import DateRange
from rigtally.schemas import CAPACITY, EXPORT_LINES, JOURNAL, LEDGER, TICKETS
from tests.comparison import assert_same_rows
from tests.samples import NAN, at, write_input_tables

MARCH, APRIL, MAY = (date(2023, month, 1) for month in (3, 4, 5))

EXPECTED = {
    "ticket_amount_reconciliation": [
        ("1.A", 2, 1, 150, 150, 0, "matched"),
        ("2.A", 1, 1, 200, 180, -20, "differs"),
        ("3", 1, 1, 30, 30, 0, "matched"),
        ("4.", 1, 1, 0, 0, 0, "matched"),
        ("5.a", 1, 0, 7, 0, -7, "tickets_only"),
        ("5.A", 0, 1, 0, 9, 9, "ledger_only"),
    ],
    "variance_breakdown": [
        ("APG", MARCH, -47, 1, -7, 9, -20, -30),
        ("APG", APRIL, 0, 0, 0, 0, 0, 0),
        ("APG", MAY, 30, 0, 0, 0, 0, 30),
    ],
    "posting_lag": [(-1, 1, 25, 0), (0, 2, 50, 350), (2, 1, 25, 30)],
    "journal_coverage": [("APG", MARCH, 6, 3, 38, 50), ("APG", APRIL, 1, 0, 0, 100)],
    "export_schema_inference": [
        ("other", "a.csv", 1, "whole", "bigint", 2, 2),
        ("other", "a.csv", 2, "with gap", "double", 2, 1),
        ("other", "a.csv", 3, "a,b", "double", 2, 2),
        ("other", "a.csv", 4, "day", "string", 2, 1),
        ("other", "b.csv", 1, "alone", "string", 0, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ticket_rows = [
        ("1.A.x", "logged", "2023-03-10", 100.0),
        ("1.A.y.z", "logged", "2023-02-26", 50.0),
        ("2.A.x", "logged", "2023-03-25 23:59", 200.0),
        ("3", "no end", "2023-03-01", 30.0),
        ("4..x", "logged", "2023-03-26", NAN),
        ("5.a.x", "LOGGED", "2023-03-02", 7.0),
        (None, None, "2023-03-03", 1.0),
    ]
    ledger_rows = [
        ("1.A", MARCH, 150.0, "WLES"),
        ("2.A.other", date(2023, 3, 31), 180.0, "WLES"),
        ("3", MAY, 30.0, "WLES"),
        ("4.", MARCH, None, "WLES"),
        ("5.A", MARCH, 9.0, "WLES"),
        ("5.a", MARCH, 7.0, "another line"),
        (None, MARCH, 2.0, "WLES"),
    ]
    lines_by_file = {
        "a.csv": [
            'whole,with gap,"a,b",day',
            "1,2,3.5,2023-03-01",
            "-4,NA,6,",
            "too,short",
            '1,2,3,"',
        ],
        "b.csv": ["alone"],
    }
    start = {"start_ts": at("2023-03-01")}
    tables = {
        TICKETS: [
            {
                "ticket_id": i,
                "activity_id": a,
                "end_ts": at(end),
                "net_value": v,
                "geounit": "APG",
            }
            for i, a, end, v in ticket_rows
        ],
        LEDGER: [
            dict(zip(("ticket_number", "month_date", "revenue", "business_line"), row))
            | {"geounit": "APG", "gl_category": "Service Revenue"}
            for row in ledger_rows
        ],
        JOURNAL: [
            {
                "line_no": 1,
                "activity_id": "logged",
                **start,
                "end_ts": at("2023-03-04"),
            },
            {"line_no": 2, "activity_id": "no end", **start},
        ],
        CAPACITY: [{"geounit": "APG", "year_month": "2023/3", "cell_month": 0.5}],
        EXPORT_LINES: [
            {"feed": "other", "file_name": name, "line_no": line_no, "line": line}
            for name, lines in lines_by_file.items()
            for line_no, line in enumerate(lines)
        ],
    }
    return write_input_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder).collect(), EXPECTED[name])


def test_review_matches_tickets_outside_date_range(spark, folder):
    review = review_geounits(
        spark, folder, ["APG"], DateRange.of_months("2023-03..2023-03")
    )
    assert_same_rows(
        review.table.collect(), [("APG", 1, 388, 341, -47, 3 / 31, 0.5, None, 1, 1)]
    )
    assert review.reports["gaps"] == [("APG", "$-47.00", "-12.11%")]
    assert review.reports["unmatched"] == [(1, 1)]
    assert sorted(review.reports["first_unmatched"]) == [
        ("ledger_only", 1, "5.A"),
        ("tickets_only", 1, "5.a.x"),
    ]
    assert [row.quarter_label for row in review.reports["quarterly"]] == ["2023Q1"]
    assert len(review.reports["correlations"]) == 2 * 4
