"""Point-in-time lookups of account versions and exchange rates for dated facts.

A range join compares each fact with every interval for its join key. For keys with many intervals,
the week is added to the join key so that each fact is compared with at most seven.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.accounting import (
    ROUBLE_CODES,
    is_rouble,
    ledger_account,
    side_sign,
)
from ledgerspark.functions.money import to_roubles
from ledgerspark.operators.skew import (
    HotKeys,
    Salting,
    fits_broadcast,
    join_on,
    skew_join,
)
from ledgerspark.operators.temporal import (
    covers,
    resolve_effective_intervals,
    expand_days,
)
from ledgerspark.periods import Period
from ledgerspark.schemas import ACCOUNTS, RATE_TYPE, RATES
from ledgerspark.sources.scratch import checkpoint_measured

# An account with more intervals than this is looked up by week.
LONG_HISTORY_THRESHOLD = 64

# Dates outside this range are clamped to the first or last weekly bucket. Lookups remain exact,
# and open-ended intervals explode to a bounded number of rows.
_INDEXED_DAYS = Period(date(1990, 1, 1), date(2040, 1, 1))

_BOUNDS = ("valid_from", "valid_to")


def _week(date_col: str) -> str:
    clamped = f"greatest(least({date_col}, date'{_INDEXED_DAYS.end}'), date'{_INDEXED_DAYS.start}')"
    return f"unix_date({clamped}) div 7"


_WEEKS = f"sequence({_week('valid_from')}, {_week('valid_to')})"


def detect_lookup_hot_keys(
    facts: DataFrame, date_col: str, prefixes: Sequence[str]
) -> HotKeys:
    """Return the hot keys for all account and rate lookups on the same facts."""
    return HotKeys(
        facts, _week(date_col), *[f"{prefix}account_rk" for prefix in prefixes]
    )


def _join_by_week(
    facts: DataFrame,
    date_col: str,
    intervals: DataFrame,
    join_key: str,
    weekly_row_count: int,
    salting: Callable[[], Salting] | None,
) -> DataFrame:
    """Left join each fact to the interval covering its date, using weekly buckets."""
    weekly_intervals = intervals.withColumn("_week", F.expr(f"explode({_WEEKS})"))
    joined = skew_join(
        facts.withColumn("_week", F.expr(_week(date_col))),
        weekly_intervals.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"}),
        [join_key, "_week"],
        weekly_row_count,
        condition=covers(date_col, "_from", "_to"),
        salting=salting,
    )
    return joined.drop("_week", "_from", "_to")


def classify_accounts(
    accounts: DataFrame, rouble_codes: Sequence[str] = ROUBLE_CODES
) -> DataFrame:
    """Add each version's ``ledger_account``, ``is_rouble`` and the ``sign`` of a debit."""
    return accounts.selectExpr(
        "*",
        f"{ledger_account('account_number')} as ledger_account",
        f"{is_rouble('currency_code', rouble_codes)} as is_rouble",
        f"{side_sign('char_type')} as sign",
    )


def build_account_intervals(
    accounts: DataFrame, attributes: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Build non-overlapping validity intervals per account, with stored or derived attributes."""
    return resolve_effective_intervals(
        classify_accounts(accounts), ACCOUNTS, attributes, period
    )


def attach_account(
    daily_df: DataFrame,
    accounts: DataFrame,
    attributes: Sequence[str],
    period: Period | None = None,
    only: Callable[[DataFrame], DataFrame] | None = None,
    most_rows: Callable[[], int] | None = None,
) -> DataFrame:
    """Add account attributes as of ``on_date``, or nulls if no version is effective.

    Expects one row per account and day, so no key skew. Use ``AccountLookup`` for postings.

    ``only`` filters the intervals; excluded ones count as missing versions. Daily aggregates are
    partitioned by account and day, so joining on account alone would reshuffle them. Given a
    period, intervals too large to broadcast are exploded to days and joined on both keys, unless
    the result would exceed ``most_rows``, the upper bound on the row count of ``daily_df``.
    """
    intervals = build_account_intervals(accounts, attributes, period)
    if only:
        intervals = only(intervals)
    if period and most_rows:
        total_days = F.expr("nvl(sum(datediff(valid_to, valid_from) + 1), 0)")
        intervals, stats = checkpoint_measured(intervals, days=total_days)
        if fits_broadcast(intervals, stats["rows"]):
            intervals = F.broadcast(intervals)
        elif stats["days"] <= most_rows():
            # Spark's size estimate ignores the explode, so without a hint it might broadcast this.
            daily_versions = expand_days(intervals).drop(*_BOUNDS).hint("merge")
            return join_on(daily_df, daily_versions, ["account_rk", "on_date"])
    return join_on(
        daily_df, intervals, ["account_rk"], condition=covers("on_date")
    ).drop(*_BOUNDS)


@dataclass(frozen=True)
class AccountLookup:
    """Account intervals, resolved and counted once, for joining to individual postings."""

    _flagged: DataFrame
    rows: int
    _weekly_rows: int

    @classmethod
    def build(cls, accounts: DataFrame, attributes: Sequence[str]) -> Self:
        return cls.of(build_account_intervals(accounts, attributes))

    @classmethod
    def of(cls, intervals: DataFrame) -> Self:
        is_long = F.expr(
            f"count(1) over (partition by account_rk) > {LONG_HISTORY_THRESHOLD}"
        )
        flagged, stats = checkpoint_measured(
            intervals.withColumn("_is_long", is_long),
            weekly_rows=F.expr(f"sum(if(_is_long, size({_WEEKS}), 0))"),
        )
        return cls(flagged, stats["rows"], stats["weekly_rows"] or 0)

    @property
    def intervals(self) -> DataFrame:
        return self._flagged.drop("_is_long")

    def attach(
        self,
        facts: DataFrame,
        date_col: str = "oper_date",
        prefixes: Sequence[str] = ("",),
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Add ``<prefix><attribute>`` for each ``<prefix>account_rk`` as of ``date_col``."""
        attributes = self.intervals.drop("account_rk", *_BOUNDS).columns
        hot = hot or detect_lookup_hot_keys(facts, date_col, prefixes)
        joined = facts
        for prefix in prefixes:
            key = f"{prefix}account_rk"
            salting = partial(hot.salting, key)
            names = {name: prefix + name for name in ["account_rk", *attributes]}
            short_history = (
                self._flagged.filter("not _is_long")
                .drop("_is_long")
                .withColumnsRenamed(names)
            )
            if not fits_broadcast(short_history, self.rows):
                # Spark estimates size from the compressed files and would otherwise broadcast it.
                short_history = short_history.hint("shuffle_hash")
            joined = skew_join(
                joined,
                short_history,
                [key],
                self.rows,
                "left",
                covers(date_col),
                salting,
            )
            joined = joined.drop(*_BOUNDS)
            if self._weekly_rows:
                long_history = self._flagged.filter("_is_long").selectExpr(
                    f"account_rk as {key}",
                    *_BOUNDS,
                    f"struct({', '.join(attributes)}) as _long",
                )
                merged = {
                    names[name]: F.nvl(names[name], f"_long.{name}")
                    for name in attributes
                }
                joined = _join_by_week(
                    joined, date_col, long_history, key, self._weekly_rows, salting
                )
                joined = joined.withColumns(merged).drop("_long")
        return joined


@dataclass(frozen=True)
class RateLookup:
    """Exchange rate intervals, resolved and counted once."""

    _intervals: DataFrame
    _weekly_rows: int

    @classmethod
    def build(cls, rates: DataFrame, period: Period | None = None) -> Self:
        intervals, stats = checkpoint_measured(
            resolve_effective_intervals(rates, RATES, ["reduced_cource"], period),
            weekly_rows=F.expr(f"sum(size({_WEEKS}))"),
        )
        return cls(intervals, stats["weekly_rows"] or 0)

    def quoted(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``currency_rk`` has an exchange rate on any date."""
        currencies = self._intervals.select("currency_rk").distinct()
        return df.join(F.broadcast(currencies), "currency_rk", "semi")

    def attach(
        self,
        facts: DataFrame,
        date_col: str,
        prefix: str = "",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Add the exchange rate for ``<prefix>currency_rk`` as of ``date_col``.

        ``<prefix>quote`` is the effective rate, or null. ``<prefix>rate`` is the rate to apply,
        which defaults to 1 without a quote. Expired rates are not carried forward.
        """
        currency = f"{prefix}currency_rk"
        quote = f"{prefix}quote"
        intervals = self._intervals.toDF(currency, *_BOUNDS, quote)
        salting = partial(hot.salting, _week(date_col), "_week") if hot else None
        joined = _join_by_week(
            facts, date_col, intervals, currency, self._weekly_rows, salting
        )
        return joined.selectExpr(
            "*", f"nvl({quote}, cast(1 as {RATE_TYPE})) as {prefix}rate"
        )


def convert_currency(
    facts: DataFrame,
    rates: RateLookup,
    date_col: str,
    amount_cols: Sequence[str],
    prefix: str = "",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the rate as of ``date_col`` and ``<amount>_rub`` for each amount column."""
    converted = [
        f"{to_roubles(name, f'{prefix}rate')} as {name}_rub" for name in amount_cols
    ]
    return rates.attach(facts, date_col, prefix, hot).selectExpr("*", *converted)
