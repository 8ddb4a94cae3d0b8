"""Business settings that the operators use as defaults."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. An omitted end is unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def of_months(cls, text: str) -> "DateRange":
        """Parse a range of whole months such as ``2023-01..2023-12``; either bound is optional."""
        first, last = (
            date.fromisoformat(f"{bound}-01") if bound else None
            for bound in text.split("..")
        )
        return cls(first, last).whole_months

    @property
    def whole_months(self) -> "DateRange":
        """The range covering every month whose first day falls within this range."""
        one_day = timedelta(days=1)
        first = self.first and _month_end(self.first - one_day) + one_day
        return DateRange(first, self.last and _month_end(self.last))

    def contains(self, column: str) -> Column:
        """Return a predicate that is true where the date column is non-null and in range."""
        date_col = F.col(column)
        in_range = date_col.isNotNull()
        if self.first is not None:
            in_range &= date_col >= self.first
        if self.last is not None:
            in_range &= date_col <= self.last
        return in_range


@dataclass(frozen=True)
class TimeSplit:
    """A chronological train/test split by fiscal month."""

    train: DateRange
    test: DateRange

    def __post_init__(self) -> None:
        if not (
            self.train.last and self.test.first and self.train.last < self.test.first
        ):
            raise ValueError(
                "The training months must end before the test months begin"
            )

    @property
    def months(self) -> DateRange:
        """The range from the start of the training period to the end of the test period."""
        return DateRange(self.train.first, self.test.last)


# Placeholder for missing strings; treated as a regular value downstream.
UNKNOWN = "Unknown"

# Last day of the calendar month that still belongs to the fiscal month of the same name.
FISCAL_CLOSE_DAY = 25

# The ledger scope that field tickets are booked to: wireline service revenue.
BUSINESS_LINE = "WLES"
GL_CATEGORY = "Service Revenue"

# Geounits that have their own monthly panel and models.
FOCUS_GEOUNITS = ("APG", "QTG", "ECP", "NAO")

# Reporting windows.
ALL_MONTHS = DateRange()
RECONCILED_MONTHS = DateRange(first=date(2022, 10, 1))
PANEL_MONTHS = DateRange(date(2023, 4, 1), date(2024, 6, 30))

# Geounit and month filters for the recurring reviews; None selects all geounits.
REVIEWS = {
    "picked": (("BVK", "QTG", "ZEV"), DateRange(date(2023, 1, 1), date(2023, 12, 31))),
    "all": (None, ALL_MONTHS),
}

# Train/test windows for the per-geounit models and the global model.
TEST_MONTHS = DateRange(date(2024, 1, 1), date(2024, 6, 30))
GEOUNIT_SPLIT = TimeSplit(DateRange(date(2023, 1, 1), date(2023, 12, 31)), TEST_MONTHS)
GLOBAL_SPLIT = TimeSplit(DateRange(date(2022, 10, 1), date(2023, 12, 31)), TEST_MONTHS)
WALK_FORWARD_QUARTERS = (
    DateRange(date(2023, 7, 1), date(2023, 9, 30)),
    DateRange(date(2023, 10, 1), date(2023, 12, 31)),
    DateRange(date(2024, 1, 1), date(2024, 3, 31)),
    DateRange(date(2024, 4, 1), date(2024, 6, 30)),
)

# Every run of the fact job reports revenue for this geounit and fiscal month as a spot check.
SPOT_CHECK_GEOUNIT = "APG"
SPOT_CHECK_MONTH = date(2022, 11, 1)

# Restatement reports compare the figures as of this date with the current figures.
YEAR_END_CLOSE = date(2023, 12, 31)

SEED = 42
