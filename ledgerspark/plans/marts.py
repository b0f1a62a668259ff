"""Populate the daily turnover and balance marts.

Every job overwrites only the date partitions it computes and logs a run per mart and date, so it
is safe to rerun. A date range is computed in a single Spark plan rather than day by day.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerspark.operators.balances import build_balance_mart, build_opening_balance
from ledgerspark.operators.lookups import RateLookup
from ledgerspark.operators.runs import CHECK_SEED, FILL_BALANCES, FILL_TURNOVER, SUCCESS
from ledgerspark.operators.turnover import build_turnover_mart
from ledgerspark.periods import ONE_DAY, Period, filter_by_period
from ledgerspark.schemas import BALANCE_MART, TURNOVER_MART
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.runlog import RunLog, Step
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse

# Log message prefixes that distinguish computed days from seeded ones.
_BUSINESS_DAY = "business day"
_OPENING_DAY = "opening day"


class MissingDatesError(LookupError):
    """A mart has not been computed for dates that a job depends on."""


class StaleDatesError(MissingDatesError):
    """A mart's latest run for some dates did not succeed or is older than its upstream runs."""


class _MartRunState:
    """The latest run per mart and date, if successful, for a period and the preceding day."""

    def __init__(self, log: RunLog, period: Period):
        successful_runs = log.latest_by_date(FILL_TURNOVER, FILL_BALANCES).filter(
            F.col("status") == SUCCESS
        )
        runs = filter_by_period(
            successful_runs, "on_date", Period(period.opening_day, period.end)
        ).collect()
        self._runs: dict[tuple[str, date], Row] = {
            (run.dag_id, run.on_date): run for run in runs
        }

    def is_finished(self, process: str, day: date) -> bool:
        return (process, day) in self._runs

    def is_seeded(self, day: date) -> bool:
        run = self._runs.get((FILL_BALANCES, day))
        return run is not None and run.message.startswith(_OPENING_DAY)

    def is_current(self, day: date) -> bool:
        """Check if a day's balances are seeded, or finished and no older than their inputs."""
        balance_run = self._runs.get((FILL_BALANCES, day))
        upstream_runs = map(
            self._runs.get, [(FILL_TURNOVER, day), (FILL_BALANCES, day - ONE_DAY)]
        )
        return self.is_seeded(day) or all(
            balance_run and run and run.start_ts <= balance_run.start_ts
            for run in upstream_runs
        )


def read_dates(table: Table, days: Collection[date]) -> DataFrame:
    """Read a mart's date partitions, raising if any is missing. Empty partitions are allowed."""
    if missing := sorted(set(map(str, days)) - table.partitions()):
        raise MissingDatesError(
            f"{table.spec.name} has not been filled for {', '.join(missing)}"
        )
    return table.read(days)


def overwrite_dates(table: Table, df: DataFrame, days: Collection[date]) -> None:
    """Overwrite a mart's partitions for the given dates with ``df``."""
    if len(days) == 1:
        table.write_partition(df, *days)
    else:
        table.replace_partitions(df, days)


class Marts:
    """A warehouse's daily turnover and balance marts, computed from its ledger or a given one.

    Seeding a day that has no snapshot would erase its stored balances and corrupt all later ones,
    so it raises an error unless ``allow_empty_seed`` is set.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ledger: Ledger | None = None,
        allow_empty_seed: bool = False,
    ):
        self.allow_empty_seed = allow_empty_seed
        self.log = warehouse.log
        self.ledger = ledger or warehouse.ledger
        self.turnover = warehouse.table(TURNOVER_MART)
        self.balances = warehouse.table(BALANCE_MART)

    def fill_turnover(self, days: Collection[date]) -> None:
        """Overwrite the given dates' turnover; a date without postings gets an empty partition."""
        self._fill_turnover(days, Period(min(days), max(days)))

    def seed_balances(self, day: date) -> None:
        """Seed the balance mart from the loaded snapshot for ``day``."""
        self._check_seed(day)
        self._seed(day)

    def fill_balances(self, period: Period) -> None:
        """Recompute and overwrite a period's balances from stored turnover and opening balances."""
        days = period.days()
        with self._step(FILL_BALANCES, days):
            opening_balances = read_dates(self.balances, [period.opening_day])
            turnover = read_dates(self.turnover, days)
            balances = build_balance_mart(
                self.ledger.accounts, turnover, opening_balances, period
            )
            overwrite_dates(self.balances, balances, days)

    def refresh(
        self, period: Period, seed: bool = False, days_per_step: int | None = None
    ) -> None:
        """Populate both marts for a period, turnover first, stopping at the first failure.

        With ``seed``, the preceding day's balances come from the snapshot; otherwise they must
        already be in the mart. ``days_per_step`` writes a long period's balances in batches to
        limit the work lost on failure.
        """
        if seed:
            self._check_seed(period.opening_day)
        rates = self._fill_turnover(period.days(), period)
        if seed:
            self._seed(period.opening_day, rates)
        self._roll_forward(period, days_per_step)

    def close_day(self, day: date) -> None:
        """Add one business day, reading only its postings and the previous day's balances."""
        self.refresh(Period.single(day))

    def resume(
        self, period: Period, seed: bool = False, days_per_step: int | None = None
    ) -> None:
        """Resume an interrupted ``refresh``, using the run log to skip finished days."""
        extended_period = self._with_later_days(period)
        run_state = _MartRunState(self.log, extended_period)
        if pending_days := [
            day
            for day in period.days()
            if not run_state.is_finished(FILL_TURNOVER, day)
        ]:
            self.fill_turnover(pending_days)
        if seed and not run_state.is_finished(FILL_BALANCES, period.opening_day):
            self.seed_balances(period.opening_day)
        if pending_days := [
            day for day in extended_period.days() if not run_state.is_current(day)
        ]:
            self._roll_forward(
                Period(pending_days[0], extended_period.end), days_per_step
            )

    def require_current(self, period: Period) -> None:
        """Raise unless the marts are complete and current from the seed date to the period end."""
        partitions = self.balances.partitions()
        first_day = period.opening_day
        while str(first_day - ONE_DAY) in partitions:
            first_day -= ONE_DAY
        run_state = _MartRunState(self.log, Period(first_day, period.end))
        seed_days = filter(
            run_state.is_seeded, Period(first_day, period.opening_day).days()
        )
        days_since_seed = Period(max(seed_days, default=first_day), period.end).days()
        stale_days = [day for day in days_since_seed if not run_state.is_current(day)]
        stale_days += [
            day
            for day in period.days()
            if not run_state.is_finished(FILL_TURNOVER, day)
        ]
        if stale_days:
            raise StaleDatesError(
                f"the marts are stale or unfinished from {min(stale_days)}; resume them"
            )

    def restate(self, new_postings: DataFrame, period: Period) -> list[date]:
        """Restate the marts for back-dated postings already added to the ledger.

        Returns the posting dates that fall within the period. Turnover is recomputed for those
        dates only, and balances from the earliest of them onward.
        """
        dates = (
            filter_by_period(new_postings, "oper_date", period)
            .select("oper_date")
            .distinct()
        )
        days = sorted(day for (day,) in dates.collect())
        if days:
            self.fill_turnover(days)
            self._roll_forward(Period(days[0], period.end))
        return days

    def control_totals(self) -> DataFrame:
        """Return the latest ``status``, ``row_count`` and ``total_rub`` by mart and logged date."""
        turnover = self.turnover.read()
        balances = self.balances.read()
        amounts = turnover.selectExpr(
            f"'{FILL_TURNOVER}' as dag_id", "on_date", "debet_amount_rub as amount"
        ).union(balances.selectExpr(f"'{FILL_BALANCES}'", "on_date", "balance_out_rub"))
        totals = amounts.groupBy("dag_id", "on_date").agg(
            F.expr("count(1) as row_count"), F.expr("sum(amount) as total_rub")
        )
        return (
            self.log.latest_by_date(FILL_TURNOVER, FILL_BALANCES)
            .join(totals, ["dag_id", "on_date"], "left")
            .selectExpr(
                "dag_id",
                "on_date",
                "status",
                "coalesce(row_count, 0) as row_count",
                "coalesce(total_rub, 0) as total_rub",
            )
        )

    def _fill_turnover(self, days: Collection[date], period: Period) -> RateLookup:
        """Overwrite turnover and return the rate lookup, which also covers the opening day."""
        with self._step(FILL_TURNOVER, days):
            postings = self.ledger.postings
            if set(days) != set(period.days()):
                postings = postings.filter(F.col("oper_date").isin(*days))
            rates = RateLookup.build(
                self.ledger.rates, Period(period.opening_day, period.end)
            )
            turnover = build_turnover_mart(
                postings, self.ledger.accounts, rates, period
            )
            overwrite_dates(self.turnover, turnover, days)
        return rates

    def _check_seed(self, day: date) -> None:
        """Guard against overwriting a day's stored balances with an empty snapshot."""
        if self.allow_empty_seed or str(day) not in self.balances.partitions():
            return
        with self.log.step(CHECK_SEED, _OPENING_DAY, [day]):
            snapshot = filter_by_period(
                self.ledger.snapshots, "on_date", Period.single(day)
            )
            if snapshot.isEmpty() and not self.balances.read([day]).isEmpty():
                raise ValueError(
                    f"there is no snapshot of {day} to replace its stored balances"
                )

    def _seed(self, day: date, rates: RateLookup | None = None) -> None:
        with self.log.step(FILL_BALANCES, _OPENING_DAY, [day]):
            rates = rates or RateLookup.build(self.ledger.rates, Period.single(day))
            opening_balances = build_opening_balance(self.ledger.snapshots, rates, day)
            overwrite_dates(self.balances, opening_balances, [day])

    def _with_later_days(self, period: Period) -> Period:
        """Extend a period over the consecutive stored days whose balances depend on it."""
        partitions = self.balances.partitions()
        end = period.end
        while str(end + ONE_DAY) in partitions:
            end += ONE_DAY
        return Period(period.start, end)

    def _roll_forward(self, period: Period, days_per_step: int | None = None) -> None:
        extended_period = self._with_later_days(period)
        for batch in (
            extended_period.steps(days_per_step) if days_per_step else [extended_period]
        ):
            self.fill_balances(batch)

    def _step(self, process: str, days: Collection[date]) -> Step:
        return self.log.step(process, _BUSINESS_DAY, days)
