"""Test resolving versions into effective intervals against a brute-force daily lookup."""

from datetime import date, timedelta
from random import Random

import pytest

from ledgerspark.operators import temporal
from ledgerspark.periods import Period, report_period
from ledgerspark.schemas import CURRENCIES
from tests.support.frames import assert_same_rows, create_df, jan, collect_rows
from tests.support.odd_rows import EXTREME_DATES, intervals

JANUARY = Period(jan(1), jan(31))


@pytest.fixture(scope="module")
def versions():
    rng = Random(1)
    return {
        entity: [
            (entity, start, end, str(start))
            for start, end in intervals(rng, max_versions)
        ]
        for entity, max_versions in enumerate([1, 2, 3, 5, 40] * 60)
    }


def get_latest_effective_version(history, period):
    effective_versions = [
        row
        for row in history
        if max(row[1], period.start) <= min(row[2] or date.max, period.end)
    ]
    return max(effective_versions, default=None)


def create_versions_df(spark, versions):
    return create_df(
        spark, CURRENCIES, [row for history in versions.values() for row in history]
    )


@pytest.mark.parametrize("period", [None, JANUARY, Period.single(jan(9))])
def test_each_day_is_covered_once_by_its_latest_version(spark, versions, period):
    resolved_df = temporal.resolve_effective_intervals(
        create_versions_df(spark, versions), CURRENCIES, ["currency_code"], period
    )
    days = [*EXTREME_DATES, date(2051, 1, 1), *map(jan, range(-6, 90))]
    actual = [
        (entity, day, code)
        for entity, valid_from, valid_to, code in collect_rows(resolved_df)
        for day in days
        if valid_from <= day <= (valid_to or date.max)
    ]
    expected = [
        (entity, day, version[3])
        for entity, history in versions.items()
        for day in (period.days() if period else days)
        if (version := get_latest_effective_version(history, Period.single(day)))
    ]
    assert_same_rows(actual, expected)


def test_selects_latest_version_effective_at_any_time_in_period(spark, versions):
    expected = filter(
        None,
        (
            get_latest_effective_version(history, JANUARY)
            for history in versions.values()
        ),
    )
    assert_same_rows(
        temporal.get_latest_versions_in_period(
            create_versions_df(spark, versions), CURRENCIES, JANUARY
        ),
        expected,
    )


def test_resolves_deeply_nested_version_intervals(spark):
    depth = 20_000
    nested_versions = [
        (1, jan(1) - timedelta(n), jan(1) + timedelta(n), str(n)) for n in range(depth)
    ]
    resolved_df = temporal.resolve_effective_intervals(
        create_df(spark, CURRENCIES, nested_versions), CURRENCIES, ["currency_code"]
    )
    days = [jan(1) + timedelta(n) for n in range(1 - depth, depth)]
    assert_same_rows(
        resolved_df, [(1, day, day, str(abs((day - jan(1)).days))) for day in days]
    )


def test_merge_runs_splits_on_gaps_and_changes_and_treats_nulls_as_equal(spark):
    schema = {
        "entity": "int",
        "valid_from": "date",
        "valid_to": "date",
        "value": "string",
    }
    rows = [
        (1, jan(1), jan(2), None),
        (1, jan(3), jan(3), None),
        (1, jan(5), jan(6), None),
    ]
    rows += [(1, jan(7), jan(8), "a"), (1, jan(9), None, "a")]
    assert_same_rows(
        temporal.merge_runs(create_df(spark, schema, rows), "entity", ["value"]),
        [(1, jan(1), jan(3), None), (1, jan(5), jan(6), None), (1, jan(7), None, "a")],
    )


def test_report_period_is_month_before_report_date():
    assert report_period(date(2016, 3, 1)) == Period(
        date(2016, 2, 1), date(2016, 2, 29)
    )
    assert report_period(jan(32)).opening_day == date(2017, 12, 31)
    with pytest.raises(ValueError, match="first day"):
        report_period(jan(31))


def test_period_splits_into_steps():
    assert list(JANUARY.steps(15)) == [
        Period(jan(1), jan(15)),
        Period(jan(16), jan(30)),
        Period.single(jan(31)),
    ]
    with pytest.raises(ValueError, match="before its start"):
        Period(jan(2), jan(1))
