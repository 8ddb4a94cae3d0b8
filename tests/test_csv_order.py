"""Test row order, line numbers and timestamp formats of CSV files on disk. All data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from rigtally.jobs import deliveries, incremental, operations
from rigtally.schemas import ACTIVITIES, CAPACITY, JOURNAL, TICKETS
from rigtally.sources.csv_files import CsvDialect
from rigtally.sources.datasets import Dataset
from rigtally.sources.tables import load
from tests.samples import at, write_input_tables

HEADER = ",".join(field.header for field in JOURNAL.delivered_fields)
# In this order the rows form one 5-day chain; reversed, they form a 5-day and a 1-day chain.
TIED_RECORDS = ["A,APG,2023-01-10,2023-01-10", "A,QTG,2023-01-10,2023-01-14"]
US_CSV_STYLE = CsvDialect(time_format="MM/dd/yyyy HH:mm")


def write_file(path, *records, filler=0):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *[",,,"] * filler, *records]) + "\n")


@pytest.fixture(params=["128m", "700"])
def any_split_size(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("fillers", [(500, 0), (0, 500)])
def test_ties_are_broken_by_file_name_regardless_of_file_size(
    spark, tmp_path, any_split_size, fillers
):
    for name, record, filler in zip(("1.csv", "2.csv"), TIED_RECORDS, fillers):
        write_file(tmp_path / "journal.csv" / name, record, filler=filler)
    journal_rows = load(spark, str(tmp_path), JOURNAL).orderBy("line_no").collect()
    assert [row.line_no for row in journal_rows] == list(range(1, 503))
    assert [row.geounit for row in journal_rows if row.geounit] == ["APG", "QTG"]


def test_incremental_csv_loads_match_full_load(spark, tmp_path, output_dir):
    for day, record, filler in zip(("monday", "tuesday"), TIED_RECORDS, (9, 0)):
        write_file(
            tmp_path / "all" / "journal.csv" / f"{day}.csv", record, filler=filler
        )
        write_file(tmp_path / day / "journal.csv", record, filler=filler)
        incremental.merge_delivery(
            spark, write_input_tables(tmp_path / day, {TICKETS: []}), output_dir, day
        )
    full_df = operations.build_activities(
        spark, str(tmp_path / "all"), str(tmp_path / "full")
    ).table
    incremental_df = Dataset(spark, output_dir, ACTIVITIES).read()
    assert (
        incremental_df.collect()
        == full_df.collect()
        == [("APG", "A", 5, at("2023-01-10"), at("2023-01-14"))]
    )


def test_rejected_and_first_rows_report_source_line_numbers(
    spark, tmp_path, output_dir, any_split_size
):
    # 02:30 on that day falls in the daylight saving time gap of the session time zone.
    records = ["A,APG,2023-03-12,2023-03-13", "A,APG,03/12/2023 02:30,03/14/2023 08:00"]
    write_file(tmp_path / "files" / "march.csv", *records, filler=998)
    result = deliveries.trace_activities(
        spark, str(tmp_path / "files"), output_dir, US_CSV_STYLE
    )
    expected = [
        (
            "APG",
            "A",
            3,
            at("2023-03-12 02:30"),
            at("2023-03-14 08:00"),
            "march.csv",
            1001,
        )
    ]
    assert result.table.collect() == result.reports["first_rows"] == expected
    rejected_rows = deliveries.read_rejected(spark, output_dir, JOURNAL).collect()
    assert rejected_rows == [("march.csv", 1000, "bad_value", records[0])]


def test_load_supports_custom_time_format(spark, tmp_path):
    write_file(tmp_path / "journal.csv", "A,APG,03/14/2023 08:00,NA")
    (row,) = load(spark, str(tmp_path), JOURNAL, csv=US_CSV_STYLE).collect()
    assert (row.start_ts, row.end_ts) == (at("2023-03-14 08:00"), None)
    with pytest.raises(PySparkException, match="Unreadable timestamp_ntz"):
        load(spark, str(tmp_path), JOURNAL).collect()


def test_embedded_newlines_raise_unless_multi_line_is_enabled(spark, tmp_path):
    (tmp_path / "capacity.csv").write_text(
        'CellMonth,Geounit,YearMonth\n1,"A\nB",2023/4\n'
    )
    capacity_df = load(spark, str(tmp_path), CAPACITY, csv=CsvDialect(multi_line=True))
    assert capacity_df.collect() == [(1.0, "A\nB", "2023/4")]
    with pytest.raises(Exception, match="MALFORMED"):
        load(spark, str(tmp_path), CAPACITY).select("geounit").collect()
