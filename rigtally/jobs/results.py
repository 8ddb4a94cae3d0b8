"""Job results: an output table and small diagnostic reports for manual review."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row

from rigtally.session import run_together

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output table and its reports, keyed by name."""

    table: DataFrame
    reports: dict[str, list[Row]] = field(default_factory=dict)


def finalize_job(
    job_name: str,
    table: DataFrame,
    **reports: DataFrame | Callable[[], DataFrame] | list[Row]
) -> JobResult:
    """Collect the reports concurrently and log them. Report size must not grow with the data.

    A report is a list of rows, a DataFrame, or a callable if building the DataFrame runs Spark jobs.
    """

    def collect_report(
        report: DataFrame | Callable[[], DataFrame] | list[Row],
    ) -> list[Row]:
        if isinstance(report, list):
            return report
        return (report if isinstance(report, DataFrame) else report()).collect()

    actions = {
        name: partial(collect_report, report) for name, report in reports.items()
    }
    collected = run_together(table.sparkSession, actions)
    for name, rows in collected.items():
        logger.info(
            "%s, %s:\n%s", job_name, name, _format_table(rows) if rows else "none"
        )
    return JobResult(table, collected)


def _format_table(rows: Sequence[Row]) -> str:
    lines = [
        list(rows[0].asDict()),
        *([_format_cell(value) for value in row] for row in rows),
    ]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)


def _format_cell(value: object) -> str:
    if value is None:
        return "-"
    return str(round(value, 4) if isinstance(value, float) else value)
