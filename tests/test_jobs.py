"""Tests for job outputs, reports, and recovery after an interrupted run."""

import csv
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rigtally.jobs import (
    deliveries,
    ledger_features,
    operations,
    reconciliation,
    refresh,
    reports,
)
from rigtally.operators import monthly
from rigtally.operators.deliveries import build_record_table
from rigtally.plans import (
    deliveries_sql,
    detail_sql,
    facts_sql,
    inputs_sql,
    ledger_sql,
    reconciliation_sql,
    revenue_sql,
    updates_sql,
)
from rigtally.schemas import (
    ACTIVITIES,
    CAPACITY,
    EXPORT_LINES,
    FACTS,
    JOURNAL,
    LEDGER,
    TICKETS,
)
from rigtally.sources import datasets
from rigtally.sources.datasets import CommitLog
from rigtally.sources.tables import SchemaError, load
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.interruption import stopped_before_commit
from tests.samples import generate_edge_case_tables, write_input_tables


def read_csv_rows(spark, output_dir, name):
    """Read a dataset's latest commit with the csv module, as an external consumer would."""
    commit_dir = CommitLog(spark, f"{output_dir}/{name}").latest().folder
    rows = []
    for path in sorted(Path(commit_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def count_completed_writes(spark, output_dir):
    """Return the commit count for each dataset that has at least one commit."""
    logs = {
        path.name: CommitLog(spark, str(path)) for path in Path(output_dir).iterdir()
    }
    return {name: len(log.commits()) for name, log in logs.items() if log.commits()}


def test_activities_and_facts_are_stored_as_csv_and_reported(
    spark, awkward, output_dir, caplog
):
    for _ in range(2):
        activities = operations.build_activities(spark, awkward, output_dir)
    stored = read_csv_rows(spark, output_dir, ACTIVITIES.name)
    assert list(stored[0]) == ACTIVITIES.columns
    days = [row[2] for row in run_sql(awkward, inputs_sql.ACTIVITIES)[1]]
    summary = {row.column_name: row for row in activities.reports["summary"]}[
        "operating_days"
    ]
    assert (len(stored), summary.row_count, summary.max_value) == (
        len(days),
        len(days),
        max(days),
    )

    with caplog.at_level(logging.INFO, "rigtally"):
        facts = operations.build_facts(spark, awkward, output_dir)
    assert_matches_sql(facts.table, awkward, inputs_sql.FACTS)
    assert list(read_csv_rows(spark, output_dir, FACTS.name)[0]) == FACTS.columns
    assert_same_rows(
        facts.reports["revenue"], run_sql(awkward, facts_sql.CONSERVATION_AUDIT)[1]
    )
    assert_same_rows(
        facts.reports["spot_check"], run_sql(awkward, facts_sql.PERIOD_TOTAL)[1]
    )
    columns_with_nulls = {
        name for name, nulls in facts.reports["nulls_after_cleaning"] if nulls
    }
    assert columns_with_nulls == {"start_ts", "end_ts"}
    zero_revenue_count = len(run_sql(awkward, facts_sql.ZERO_REVENUE_AUDIT)[1])
    assert f"{zero_revenue_count} facts have zero revenue" in caplog.text
    assert [row.tickets_revenue for row in facts.reports["zero_revenue_sample"]] == [
        0
    ] * 5
    assert len(facts.reports["first_rows"]) == 5


def test_fact_reports_share_scans(spark, awkward, output_dir, monkeypatch):
    tickets_read, facts_read = (spark.sparkContext.accumulator(0) for _ in range(2))

    def track_reads(df, accumulator):
        increment = F.udf(lambda: accumulator.add(1), "boolean").asNondeterministic()
        return df.filter(increment().isNull())

    operations.build_activities(spark, awkward, output_dir, "parquet")
    read = datasets.read_written_csv
    tickets_df = load(spark, awkward, TICKETS)
    monkeypatch.setattr(
        datasets, "read_written_csv", lambda *args: track_reads(read(*args), facts_read)
    )
    monkeypatch.setattr(operations, "SAMPLE_ROWS", 0)
    result = operations.store_facts(track_reads(tickets_df, tickets_read), output_dir)
    (revenue,) = result.reports["revenue"]
    # Building the facts alone scans the tickets twice: once to count and once to aggregate.
    assert tickets_read.value == (2 + 1) * revenue.ticket_rows
    assert facts_read.value == revenue.fact_rows


def test_build_facts_requires_stored_activities(spark, awkward, output_dir):
    with pytest.raises(FileNotFoundError, match="activities"):
        operations.build_facts(spark, awkward, output_dir)


def test_export_unmatched_writes_single_column_files(spark, awkward, output_dir):
    (sizes,) = reconciliation.export_unmatched(spark, awkward, output_dir).reports[
        "sizes"
    ]
    expected = run_sql(awkward, reconciliation_sql.UNMATCHED_TICKET_EXPORT)[1]
    for side, table in reconciliation.UNMATCHED_ID_TABLES.items():
        ids = sorted(row[2] for row in expected if row[0] == side)
        stored = sorted(
            read_csv_rows(spark, output_dir, table.name),
            key=lambda row: row["ticket_id"],
        )
        assert stored == [{"ticket_id": ticket_id} for ticket_id in ids]
        assert sizes[side] == len(ids) > 0


def test_wide_matrix_has_a_column_per_geounit_case_variant(spark, awkward, output_dir):
    reports.build_revenue_matrix(spark, awkward, output_dir)
    stored = read_csv_rows(spark, output_dir, reports.REVENUE_MATRIX)
    rows_by_month = {row.pop("month_end"): row for row in stored}
    for month, geounit, _, revenue in run_sql(
        awkward, revenue_sql.LEDGER_REVENUE_MATRIX
    )[1]:
        cell = rows_by_month[str(month)].pop("apg (2)" if geounit == "apg" else geounit)
        assert (float(cell) if cell else None) == revenue
    assert not any(rows_by_month.values())


def test_pivot_columns_are_unique_and_exceeding_limit_raises(spark, monkeypatch):
    geounits = ["A", "A (2)", "MONTH", "a"]
    rows = [("2024-01", geounit, 1.0) for geounit in geounits]
    df = spark.createDataFrame(rows, "month string, geounit string, amount double")
    wide_df = monthly.build_wide_matrix(
        df, "month", "amount", monthly.get_pivot_columns(df)
    )
    assert wide_df.columns == ["month", "A", "A (2)", "MONTH (2)", "a (3)"]
    monkeypatch.setattr(monthly, "MAX_MATRIX_COLUMNS", 3)
    with pytest.raises(ValueError, match="more than 3"):
        monthly.get_pivot_columns(df)


def test_revenue_matrix_falls_back_to_long_format_above_column_limit(
    spark, awkward, output_dir, monkeypatch, caplog
):
    monkeypatch.setattr(monthly, "MAX_MATRIX_COLUMNS", 3)
    long_df = reports.build_revenue_matrix(spark, awkward, output_dir).table
    assert_matches_sql(long_df, awkward, revenue_sql.LEDGER_REVENUE_MATRIX)
    assert (
        len(read_csv_rows(spark, output_dir, reports.REVENUE_MATRIX)) == long_df.count()
    )
    assert "one row per cell" in caplog.text


def test_ledger_features_preserve_column_names(spark, ordinary, output_dir):
    result = ledger_features.build_ledger_features(spark, ordinary, output_dir)
    selected_sql = (
        f"FROM ({ledger_sql.LEDGER_FEATURE_SCORES}) WHERE selected ORDER BY rank_no"
    )
    expected = [row[0] for row in run_sql(ordinary, selected_sql)[1]]
    assert list(read_csv_rows(spark, output_dir, "ledger_features")[0]) == [
        *expected,
        "revenue",
    ]
    assert [row.feature for row in result.reports["selected"]] == expected


def test_report_counts(spark, awkward):
    def count_rows(sql):
        return len(run_sql(awkward, sql)[1])

    scope = reports.report_ledger_revenue(spark, awkward).reports["scope"]
    assert scope == [(count_rows("FROM ledger"), count_rows(inputs_sql.SCOPED_LEDGER))]
    (split,) = reports.report_activity_detail(spark, awkward).reports["split"]
    assert split.rows_sharing_an_activity == count_rows(
        detail_sql.DUPLICATE_ACTIVITY_ROWS
    )


def test_profile_file_handles_arbitrary_csv(spark, tmp_path):
    (tmp_path / "any.csv").write_text("No.,Amount,Note\n1,2.5,x\nNA,-3,\n3,N/A,7\n")
    profile_df = reports.profile_file(spark, str(tmp_path / "any.csv")).table
    assert profile_df.select(
        "column_name", "data_type", "null_count", "mean_value"
    ).collect() == [
        ("No.", "bigint", 1, 2.0),
        ("Amount", "double", 1, -0.25),
        ("Note", "string", 1, None),
    ]


def test_reported_quartiles_are_exact(spark, tmp_path):
    (tmp_path / "any.csv").write_text("x\n1\n2\n3\n4\n")
    (row,) = reports.profile_file(spark, str(tmp_path / "any.csv")).table.collect()
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 3.25)


def test_rejected_rows_are_stored_once_with_reason(spark, tmp_path, output_dir):
    # Synthetic files, intentionally malformed.
    feed_dir = tmp_path / "exports" / "capacity"
    feed_dir.mkdir(parents=True)
    lines = [
        "CellMonth,YearMonth",
        "0.5,2023/4",
        "",
        "1,FY24",
        '"1,2023/4',
        "1,2023/4,x",
    ]
    (feed_dir / "a.csv").write_text("\n".join(lines))
    (feed_dir / "b.csv").write_text("YearMonth\n2023/4\n")
    for _ in range(2):
        result = deliveries.load_feed(spark, str(tmp_path), output_dir, CAPACITY)
    assert result.table.drop("year_month").collect() == [("a.csv", 2, None, 0.5)]
    assert sorted(deliveries.read_rejected(spark, output_dir, CAPACITY).collect()) == [
        ("a.csv", 4, "bad_value", "1,FY24"),
        ("a.csv", 5, "malformed", '"1,2023/4'),
        ("a.csv", 6, "malformed", "1,2023/4,x"),
        ("b.csv", 2, "missing_column", "2023/4"),
    ]


def test_exports_to_facts_resumes_after_interruption(spark, tmp_path, output_dir):
    input_dir = write_input_tables(
        tmp_path / "in", {EXPORT_LINES: generate_edge_case_tables()[EXPORT_LINES]}
    )
    with stopped_before_commit(FACTS.name):
        deliveries.exports_to_facts(spark, input_dir, output_dir)
    commit_counts = {
        build_record_table(JOURNAL).name: 1,
        build_record_table(TICKETS).name: 1,
        ACTIVITIES.name: 1,
    }
    assert count_completed_writes(spark, output_dir) == commit_counts
    for _ in range(2):
        facts_df = deliveries.exports_to_facts(spark, input_dir, output_dir).table
    assert count_completed_writes(spark, output_dir) == commit_counts | {FACTS.name: 1}
    assert_matches_sql(facts_df, input_dir, deliveries_sql.EXPORTS_TO_FACTS)

    deliveries.exports_to_facts(spark, input_dir, output_dir, edition="2")
    assert set(count_completed_writes(spark, output_dir).values()) == {2}


def test_full_refresh_resumes_and_reprocesses_changed_inputs(
    spark, tmp_path, output_dir
):
    input_dir = write_input_tables(tmp_path / "in", generate_edge_case_tables())
    with stopped_before_commit(FACTS.name):
        refresh.full_refresh(spark, input_dir, output_dir)
    assert {FACTS.name, operations.PANEL.name}.isdisjoint(
        count_completed_writes(spark, output_dir)
    )

    totals_df = refresh.full_refresh(spark, input_dir, output_dir).table
    assert_matches_sql(totals_df, input_dir, updates_sql.FULL_REFRESH)
    commit_counts = count_completed_writes(spark, output_dir)
    assert set(commit_counts.values()) == {1}

    write_input_tables(
        input_dir, {CAPACITY: [{"geounit": "NAO", "year_month": "2023/5"}]}, part="late"
    )
    totals_df = refresh.full_refresh(spark, input_dir, output_dir).table
    assert_matches_sql(totals_df, input_dir, updates_sql.FULL_REFRESH)
    assert count_completed_writes(spark, output_dir) == commit_counts | {
        operations.PANEL.name: 2
    }


def test_full_refresh_validates_all_inputs_before_writing(spark, tmp_path, output_dir):
    input_dir = write_input_tables(
        tmp_path / "in", {JOURNAL: [], TICKETS: [], LEDGER: []}
    )
    Path(input_dir, "capacity.csv").write_text("Geounit,YearMonth\n")
    with pytest.raises(SchemaError, match="cell_month"):
        refresh.full_refresh(spark, input_dir, output_dir)
    assert not Path(output_dir).exists()
