"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rigtally.plans import (
    activities,
    deliveries,
    detail,
    facts,
    forecasts,
    ledger,
    panel,
    profiles,
    reconciliation,
    revenue,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    activities,
    facts,
    detail,
    revenue,
    reconciliation,
    panel,
    profiles,
    deliveries,
    ledger,
    updates,
    forecasts,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
