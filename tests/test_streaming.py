"""Check that streaming results match batch results across micro-batches and restarts."""

import pytest

from rigtally.plans import updates_sql
from rigtally.plans.inputs import load_activities
from rigtally.schemas import ACTIVITIES, FACTS, JOURNAL, LEDGER, RECONCILIATION, TICKETS
from rigtally.sources.datasets import Dataset
from rigtally.streaming import live
from rigtally.streaming.runner import TriggerConfig
from tests.comparison import assert_matches_sql
from tests.interruption import stopped_after_commit, stopped_before_commit
from tests.samples import generate_edge_case_tables, write_input_tables

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAMS = {
    live.stream_ticket_revenue: (
        live.TICKET_REVENUE,
        updates_sql.STREAM_TICKET_MONTHLY_REVENUE,
    ),
    live.stream_reconciliation: (RECONCILIATION, updates_sql.STREAM_RECONCILE_MONTHLY),
    live.stream_open_items: (live.OPEN_ITEMS, updates_sql.STREAM_UNMATCHED_TICKETS),
    live.stream_activities: (ACTIVITIES, updates_sql.STREAM_OPERATING_DAYS),
    live.stream_facts: (FACTS, updates_sql.STREAM_TICKET_FACTS),
}


@pytest.mark.parametrize("start", STREAMS)
def test_stream_recovers_from_failures_around_commit(
    spark, awkward, tmp_path, output_dir, start
):
    table, sql = STREAMS[start]
    tables = generate_edge_case_tables()
    input_dir = str(tmp_path / "in")
    if table is FACTS:
        Dataset(spark, output_dir, ACTIVITIES).replace(load_activities(spark, awkward))

    def write_input_part(part, *sources):
        rows_by_source = {source: tables[source][part::3] for source in sources}
        write_input_tables(input_dir, rows_by_source, f"part-{part}")

    def run_stream():
        start(spark, input_dir, output_dir, ONE_FILE_PER_BATCH).awaitTermination()

    write_input_part(2, JOURNAL, TICKETS, LEDGER)
    with stopped_before_commit(table.name):
        run_stream()
    with stopped_after_commit(table.name):
        run_stream()
    write_input_part(0, JOURNAL, TICKETS)
    run_stream()
    write_input_part(1, JOURNAL, TICKETS, LEDGER)
    write_input_part(0, LEDGER)
    run_stream()
    assert_matches_sql(Dataset(spark, output_dir, table).read(), awkward, sql)


def test_matched_item_is_closed_and_not_reopened(spark, tmp_path, output_dir):
    input_dir = str(tmp_path / "in")
    in_scope = {"business_line": "WLES", "gl_category": "Service Revenue"}

    def process_batch(part, ticket_ids, ledger_ticket_numbers):
        rows_by_source = {
            TICKETS: [{"ticket_id": ticket_id} for ticket_id in ticket_ids],
            LEDGER: [
                {"ticket_number": number, **in_scope}
                for number in ledger_ticket_numbers
            ],
        }
        write_input_tables(input_dir, rows_by_source, part)
        live.stream_open_items(spark, input_dir, output_dir).awaitTermination()
        return Dataset(spark, output_dir, live.OPEN_ITEMS).read().collect()

    assert process_batch("monday", ["1.S1.b"], []) == [
        ("tickets_only", "1.S1", "1.S1.b")
    ]
    assert process_batch("tuesday", [], ["1.S1"]) == []
    assert process_batch("wednesday", ["1.S1.a"], []) == []
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
