"""Test the command-line interface."""

import functools
import inspect
from datetime import date

import pytest

from rigtally import cli
from rigtally.plans.catalog import QUERIES
from rigtally.plans.revenue_sql import CAPACITY_MONTHLY
from rigtally.presets import GEOUNIT_SPLIT, DateRange, TimeSplit
from rigtally.sources.csv_files import CsvDialect
from rigtally.sources.datasets import Dataset
from rigtally.streaming.live import TICKET_REVENUE
from tests.comparison import assert_matches_sql


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_an_argument(command):
    parameters = list(inspect.signature(cli.COMMANDS[command]).parameters.values())[1:]
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= set(cli.ARGUMENTS)


def test_query_writes_result_to_path_reported_by_stored_command(
    spark, awkward, output_dir, capsys
):
    path_args = ["--input", awkward, "--output", output_dir]
    cli.main(["query", "capacity_monthly", *path_args, "--format", "parquet"])
    capsys.readouterr()
    cli.main(["stored", "--output", output_dir])
    state, result_dir = capsys.readouterr().out.split()
    assert state == "current"
    assert_matches_sql(spark.read.parquet(result_dir), awkward, CAPACITY_MONTHLY)


def test_job_prints_table_and_logs_reports(spark, awkward, output_dir, capsys, caplog):
    cli.main(
        ["load", "capacity", "--input", awkward, "--output", output_dir, "--rows", "2"]
    )
    assert "cell_month" in capsys.readouterr().out
    assert "malformed" in caplog.text


def test_stream_processes_available_data_and_stops(spark, awkward, output_dir):
    cli.main(["stream", "ticket-revenue", "--input", awkward, "--output", output_dir])
    assert not Dataset(spark, output_dir, TICKET_REVENUE).read().isEmpty()


def test_options_are_passed_to_jobs(monkeypatch, spark):
    calls = []
    for name in ("backtest", "review"):
        spy = functools.wraps(cli.COMMANDS[name])(
            lambda _, **kwargs: calls.append(kwargs)
        )
        monkeypatch.setitem(cli.COMMANDS, name, spy)
    cli.main(
        "backtest --facts f --models m --geounits A B --test 2024-03..2024-04".split()
    )
    cli.main(
        "review --input i --months ..2023-02 --time-format yyyyMMdd --multi-line".split()
    )
    backtest_kwargs, review_kwargs = calls
    assert backtest_kwargs["geounits"] == ["A", "B"]
    test_range = DateRange(date(2024, 3, 1), date(2024, 4, 30))
    assert backtest_kwargs["split"] == TimeSplit(GEOUNIT_SPLIT.train, test_range)
    assert review_kwargs["months"] == DateRange(last=date(2023, 2, 28))
    assert review_kwargs["csv"] == CsvDialect(time_format="yyyyMMdd", multi_line=True)


def test_rejects_overlapping_training_and_test_months(capsys):
    with pytest.raises(SystemExit):
        cli.main("tune --facts f --models m --test 2023-06..2023-09".split())
    assert "must end before" in capsys.readouterr().err


def test_missing_input_exits_with_error_message(spark, tmp_path, output_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["activities", "--input", str(tmp_path), "--output", output_dir])
    assert "No journal.parquet or journal.csv" in capsys.readouterr().err
