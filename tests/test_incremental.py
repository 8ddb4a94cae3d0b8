"""Tests that incremental loads match a full run regardless of batching, interruptions and replays."""

from pathlib import Path

import pytest

from rigtally.jobs import incremental, ledger_merge, operations
from rigtally.operators import intervals
from rigtally.operators.deliveries import get_rejected_records
from rigtally.plans import deliveries_sql, inputs_sql, updates_sql
from rigtally.schemas import ACTIVITIES, EXPORT_LINES, FACTS, JOURNAL, LEDGER, TICKETS
from rigtally.sources import datasets
from rigtally.sources.datasets import Dataset
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.interruption import stopped_before_commit
from tests.samples import (
    at,
    generate_edge_case_tables,
    make_dataframe,
    write_input_tables,
)


def merge_batch(spark, output_dir, label, tickets=(), journal=()):
    incremental.merge_arrivals(
        make_dataframe(spark, TICKETS, tickets),
        make_dataframe(spark, JOURNAL, journal),
        output_dir,
        label,
    )


def interval(line_no, activity, start, end):
    return {
        "line_no": line_no,
        "activity_id": activity,
        "start_ts": at(start),
        "end_ts": at(end),
    }


def ticket(activity, end):
    return {
        "activity_id": activity,
        "rig_name": activity,
        "end_ts": at(end),
        "net_value": 1.0,
    }


def test_interrupted_and_replayed_batches_match_full_run(
    spark, awkward, output_dir, monkeypatch
):
    monkeypatch.setattr(datasets, "COMPACT_AFTER", 2)
    tables = generate_edge_case_tables()
    failing_tables = (
        incremental.JOURNAL_DAYS,
        ACTIVITIES,
        incremental.FACT_TICKETS,
        FACTS,
    )
    batches = [
        (f"part-{n}", tables[TICKETS][n::4], tables[JOURNAL][n::4]) for n in range(4)
    ]
    for batch, failing_table in zip(batches, failing_tables):
        with stopped_before_commit(failing_table.name):
            merge_batch(spark, output_dir, *batch)
        merge_batch(spark, output_dir, *batch)
        merge_batch(spark, output_dir, *batches[0])
    for table, sql in {
        ACTIVITIES: inputs_sql.ACTIVITIES,
        FACTS: inputs_sql.FACTS,
    }.items():
        assert_matches_sql(Dataset(spark, output_dir, table).read(), awkward, sql)


def test_batch_rewrites_only_affected_rows(spark, output_dir):
    merge_batch(
        spark,
        output_dir,
        "january",
        [ticket(activity, "2023-01-20") for activity in "abc"],
        [
            interval(n, activity, "2023-01-10", "2023-01-13")
            for n, activity in enumerate("abc")
        ],
    )
    late_interval = interval(9, "b", "2023-01-01", "2023-01-10")
    merge_batch(
        spark, output_dir, "march", [ticket("a", "2023-03-01")], [late_interval]
    )

    changed_df = Dataset(spark, output_dir, ACTIVITIES).read_written("march")
    assert changed_df.select("activity_id", "operating_days").collect() == [("b", 13)]
    restated_df = Dataset(spark, output_dir, FACTS).read_written("march")
    assert_same_rows(
        restated_df.selectExpr(
            "rig_name", "month(fiscal_month)", "operating_days"
        ).collect(),
        [("a", 1, 2), ("a", 3, 2), ("b", 1, 13)],
    )


def test_small_batch_prunes_other_month_partitions(spark, output_dir, as_if_large):
    months = {name: f"2023-0{number}" for number, name in enumerate("abcde", start=1)}
    activity_months = [
        (activity, month)
        for name, month in months.items()
        for activity in (name, "catch-all")
    ]
    merge_batch(
        spark,
        output_dir,
        "history",
        [ticket(activity, f"{month}-20") for activity, month in activity_months],
        [
            interval(0, activity, f"{month}-10", f"{month}-11")
            for activity, month in activity_months
        ],
    )
    # Corrupt the files in the other month partitions so that any read of them fails.
    original_contents = {
        file: file.read_bytes()
        for file in Path(output_dir).glob("*/*/*=2023-0[1-4]-01/**/*.parquet")
        if file.parent.name != "standing=true"
    }
    assert (
        len({file.relative_to(output_dir).parts[0] for file in original_contents}) == 4
    )
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    late_intervals = [
        interval(1, activity, "2023-05-01", "2023-05-08")
        for activity in ("e", "catch-all")
    ]
    new_tickets = [ticket(activity, "2023-05-02") for activity in ("e", "catch-all")]
    merge_batch(spark, output_dir, "may", new_tickets, late_intervals)
    for file, content in original_contents.items():
        file.write_bytes(content)

    facts_df = Dataset(spark, output_dir, FACTS).read()
    assert_same_rows(
        facts_df.select(
            "rig_name", "well_count", "tickets_revenue", "operating_days"
        ).collect(),
        [(name, 1, 1, 2) for name in "abcd"]
        + [("e", 1, 2, 10), ("catch-all", 1, 2, 6), *[("catch-all", 1, 1, 3)] * 4],
    )


def count_exchanges(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange")


def test_daily_summaries_are_merged_and_chained_in_one_shuffle(spark, capsys):
    rows = [
        interval(1, "a", "2023-01-10", "2023-01-10"),
        interval(2, "a", "2023-01-10", "2023-01-13"),
        interval(3, "a", "2023-01-13", "2023-01-14"),
    ]
    early_df, late_df = (
        intervals.summarize_days(make_dataframe(spark, JOURNAL, batch))
        for batch in (rows[:1], rows[1:])
    )
    stored_df = spark.createDataFrame(
        early_df.union(late_df).collect(), early_df.schema
    )
    merged_df = intervals.merge_daily_summaries(intervals.merge_days(stored_df))
    assert count_exchanges(merged_df, capsys) == 1
    assert merged_df.select("activity_id", "operating_days").collect() == [("a", 5)]


def test_new_wells_are_found_in_one_shuffle(spark, capsys, as_if_large):
    incoming_df, existing_df = (
        spark.createDataFrame([(well,) for well in wells], "well_name string")
        for wells in (["a", "a", "b", None], ["b", "c", None])
    )
    new_df = incremental._find_new_rows(incoming_df, existing_df)
    assert count_exchanges(new_df, capsys) == 1
    assert new_df.collect() == [("a",)]


def test_interrupted_batch_blocks_new_batches(spark, output_dir):
    with stopped_before_commit(ACTIVITIES.name):
        merge_batch(spark, output_dir, "monday")
    with pytest.raises(ValueError, match="'monday' was stopped"):
        merge_batch(spark, output_dir, "tuesday")


def test_merging_into_full_job_output_raises(spark, empty, output_dir):
    operations.build_activities(spark, empty, output_dir)
    with pytest.raises(ValueError, match="full job"):
        incremental.merge_delivery(spark, empty, output_dir, "late")


def test_each_ledger_file_is_merged_once(spark, tmp_path, output_dir):
    tables = generate_edge_case_tables()
    early_lines = [
        line for line in tables[EXPORT_LINES] if line["file_name"] == "a.csv"
    ]
    late_lines = [line for line in tables[EXPORT_LINES] if line["file_name"] != "a.csv"]
    input_dir = write_input_tables(
        tmp_path / "in", {LEDGER: tables[LEDGER], EXPORT_LINES: early_lines}
    )
    with stopped_before_commit(ledger_merge.MERGED_FILES.name):
        ledger_merge.merge_ledger_files(spark, input_dir, output_dir)
    write_input_tables(input_dir, {EXPORT_LINES: late_lines}, part="late")
    with stopped_before_commit(ledger_merge.LEDGER_TOTALS.name):
        ledger_merge.merge_ledger_files(spark, input_dir, output_dir)
    for _ in range(2):
        totals_df = ledger_merge.merge_ledger_files(spark, input_dir, output_dir).table

    expected_sql = (
        f"SELECT * EXCLUDE (previous_revenue) FROM ({updates_sql.LEDGER_EXPORT_MERGE})"
    )
    assert_matches_sql(totals_df, input_dir, expected_sql)
    rejected_sql = f"SELECT * EXCLUDE (feed) FROM ({deliveries_sql.REJECTED_RECORDS}) WHERE feed = 'ledger'"
    records_df = Dataset(spark, output_dir, ledger_merge.MERGED_RECORDS).read()
    assert_matches_sql(get_rejected_records(records_df), input_dir, rejected_sql)
