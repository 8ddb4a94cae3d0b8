"""Tests for input readers, CSV round trips and stored datasets. All test data is synthetic."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rigtally.functions.text import MISSING_TOKENS
from rigtally.jobs.deliveries import export_table
from rigtally.schemas import CAPACITY, JOURNAL, LEDGER, TICKETS, Field, Table
from rigtally.sources import datasets, filesystem, scratch
from rigtally.sources.datasets import CSV, Dataset
from rigtally.sources.line_files import read_lines
from rigtally.sources.tables import SchemaError, load
from tests.comparison import assert_same_rows
from tests.samples import EDGE_CASE_TEXTS, at, make_dataframe, write_input_tables

STOCK = Table("stock", (Field("item"), Field("count", "bigint")), key=("item",))

any_text = st.one_of(
    st.sampled_from(EDGE_CASE_TEXTS),
    st.text(),
    st.text('",\\\r\n \t#\0\ufeff ', max_size=6),
)
any_tickets = st.lists(
    st.fixed_dictionaries(
        {
            "ticket_id": any_text,
            "well_name": any_text,
            "end_ts": st.none()
            | st.datetimes(datetime(1, 1, 2), datetime(9999, 12, 30)),
            "net_value": st.none() | st.floats(allow_nan=False),
        }
    ),
    min_size=30,
    max_size=60,
)
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def stock(spark, **counts):
    return make_dataframe(
        spark, STOCK, [{"item": item, "count": count} for item, count in counts.items()]
    )


def content(dataset, as_of=None):
    return sorted(map(tuple, dataset.read(as_of).collect()))


@few_examples
@given(rows=any_tickets)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    tickets_df = make_dataframe(spark, TICKETS, rows)
    for source_df in (
        tickets_df.select(*rows[0]),
        tickets_df.select("ticket_id").dropna(),
    ):
        stored_df = datasets.publish(
            source_df, str(tmp_path_factory.mktemp("csv")), "rows", CSV
        )
        assert sorted(map(repr, stored_df.collect())) == sorted(
            map(repr, source_df.collect())
        )


@few_examples
@given(rows=any_tickets)
def test_export_preserves_values_except_missing_value_tokens(
    spark, tmp_path_factory, rows
):
    data_dir = write_input_tables(tmp_path_factory.mktemp("export"), {TICKETS: rows})
    exported_df = export_table(spark, data_dir, data_dir, TICKETS).table.select(
        *rows[0]
    )
    expected = [
        [
            None if row[name] in MISSING_TOKENS else row[name]
            for name in exported_df.columns
        ]
        for row in rows
    ]
    assert_same_rows(exported_df.collect(), expected, tolerance=0)


def test_single_column_csv_rejects_nulls(spark, output_dir):
    with pytest.raises(PySparkException, match="cannot hold a null"):
        datasets.publish(spark.sql("SELECT string(NULL) AS id"), output_dir, "ids", CSV)


def test_csv_input_is_read_by_header_name(spark, tmp_path):
    (tmp_path / "journal.csv").write_bytes(
        b"\xef\xbb\xbfJournal Activity end time,Note v1.0,Activity ID,Sl Geounit (Code),"
        b"Journal Activity start time\r\n"
        b'2023-01-11 06:00:00,"say ""x"", y",007,NA,2023-01-10\r\n'
        b"NULL,,8, APG,2023-01-10T08:30:00\r\n"
    )
    journal_df = load(spark, str(tmp_path), JOURNAL).orderBy("line_no").drop("line_no")
    assert journal_df.columns == [
        "end_ts",
        "Note v1.0",
        "activity_id",
        "geounit",
        "start_ts",
    ]
    assert journal_df.collect() == [
        (at("2023-01-11 06:00"), 'say "x", y', "007", None, at("2023-01-10")),
        (None, None, "8", " APG", at("2023-01-10 08:30")),
    ]


def test_csv_input_with_unparseable_value_fails(spark, tmp_path):
    (tmp_path / "capacity.csv").write_text(
        'Geounit,YearMonth,CellMonth\nAPG,2023/4,"1,5"\n'
    )
    with pytest.raises(
        PySparkException, match="Unreadable double in column 'CellMonth': 1,5"
    ):
        load(spark, str(tmp_path), CAPACITY).collect()


def test_inputs_are_validated_and_cast_to_schema(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 7 AS ticket_number, 'APG' AS geounit, '2023-01-05' AS month_date, 1.25BD AS revenue"
    )
    source_df.write.parquet(str(tmp_path / "ledger.parquet"))
    with pytest.raises(
        SchemaError, match="lacks the columns: business_line, gl_category$"
    ):
        load(spark, str(tmp_path), LEDGER)
    with pytest.raises(FileNotFoundError, match="tickets"):
        load(spark, str(tmp_path), TICKETS)
    ledger_df = load(spark, str(tmp_path), LEDGER, needed=["revenue"])
    assert ledger_df.collect() == [("7", "APG", date(2023, 1, 5), 1.25)]


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "journal").mkdir()
    (tmp_path / "journal" / "a+b 100%.csv").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        actual = read_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.line for row in actual] == lines
    assert [row.line_no for row in actual] == list(range(1, 400))
    assert actual[0] == ("a+b 100%.csv", "journal", 1, "line 1")


def test_replace_supersedes_but_retains_previous_versions(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), STOCK)
    dataset.replace(stock(spark, a=1), "monday", CSV)
    snapshot_df = dataset.read()
    dataset.replace(stock(spark, b=2), "tuesday")
    assert content(dataset) == [("b", 2)]
    assert snapshot_df.collect() == content(dataset, "monday") == [("a", 1)]
    assert dataset.is_at("tuesday") and not dataset.is_at("monday")


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), STOCK)
    dataset.replace(stock(spark, a=1))
    with pytest.raises(KeyboardInterrupt), dataset.log.writing("parquet") as write_dir:
        stock(spark, half=0).write.parquet(write_dir)
        raise KeyboardInterrupt
    assert content(dataset) == [("a", 1)]
    dataset.replace(stock(spark, b=2))
    assert content(dataset) == [("b", 2)]
    states = dataset.log.folder_states()
    assert (states[write_dir], states[dataset.log.latest().folder]) == (
        "unfinished",
        "current",
    )
    assert sorted(states.values()) == ["current", "superseded", "unfinished"]


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path, monkeypatch):
    dataset = Dataset(spark, str(tmp_path), STOCK)
    delete_condition = F.col("count") == 0
    dataset.upsert(stock(spark, a=1, b=1, c=1, never=0), "first", delete_condition)
    dataset.upsert(stock(spark, b=2, c=0, d=2, e=2), "second", delete_condition)
    dataset.upsert(stock(spark, b=3, e=0), "third", delete_condition)
    expected = [("a", 1), ("b", 3), ("d", 2)]
    assert content(dataset) == expected

    monkeypatch.setattr(datasets, "COMPACT_AFTER", 2)
    dataset.compact()
    dataset.upsert(stock(spark, b=99), "second")
    assert content(dataset) == expected
    assert len({Path(file).parent for file in dataset.read().inputFiles()}) == 1


def test_dataset_rejects_invalid_operations(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), STOCK)
    with pytest.raises(FileNotFoundError):
        dataset.read()
    with pytest.raises(ValueError, match="label"):
        dataset.replace(stock(spark), "../elsewhere")
    with pytest.raises(ValueError, match="upsert"):
        dataset.append(stock(spark), "first")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    before = filesystem.fingerprint(spark, str(tmp_path))
    assert filesystem.fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "a.csv").write_text("12")
    assert filesystem.fingerprint(spark, str(tmp_path)) != before


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_dir(spark, "x").startswith(checkpoint_dir)
    assert scratch.new_scratch_dir(spark, "x") != scratch.new_scratch_dir(spark, "x")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
