"""Business date ranges."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start {self.start}"
            )

    @classmethod
    def single(cls, day: date) -> "Period":
        return cls(day, day)

    @property
    def opening_day(self) -> date:
        """The day before ``start``, whose closing balances are the period's opening balances."""
        return self.start - ONE_DAY

    def days(self) -> list[date]:
        return [
            self.start + ONE_DAY * n for n in range((self.end - self.start).days + 1)
        ]

    def steps(self, max_days: int) -> Iterator["Period"]:
        """Yield consecutive subperiods of at most ``max_days`` days."""
        if max_days < 1:
            raise ValueError("a step is at least one day long")
        for step_start in self.days()[::max_days]:
            yield Period(
                step_start, min(step_start + ONE_DAY * (max_days - 1), self.end)
            )

    def each_day(self) -> Column:
        """Return an expression that explodes a row into one row per day of the period."""
        return F.explode(F.sequence(F.lit(self.start), F.lit(self.end)))


def report_period(report_date: date) -> Period:
    """Return the month a report covers. Reports are dated the first day of the following month."""
    if report_date.day != 1:
        raise ValueError(
            f"a report date must be the first day of a month, not {report_date}"
        )
    last_day = report_date - ONE_DAY
    return Period(last_day.replace(day=1), last_day)


def filter_by_period(
    facts: DataFrame, date_column: str, period: Period | None
) -> DataFrame:
    """Filter facts to the period, or to non-null dates if no period is given."""
    if period is None:
        return facts.filter(f"{date_column} is not null")
    return facts.filter(
        f"{date_column} >= date'{period.start}' and {date_column} <= date'{period.end}'"
    )
