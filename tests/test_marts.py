"""Test the mart and report jobs against a ledger with hand-calculated results."""

import shutil

import pytest

from ledgerspark.analytics.monitoring import get_mart_date_statuses
from ledgerspark.operators.runs import (
    CHECK_SEED,
    FILL_BALANCES,
    FILL_FORM_101,
    FILL_TURNOVER,
)
from ledgerspark.periods import Period
from ledgerspark.plans.books import Books
from ledgerspark.plans.marts import Marts, MissingDatesError, StaleDatesError
from ledgerspark.plans.report import build_and_export_report, fill_report
from ledgerspark.schemas import FORM_101, POSTINGS
from ledgerspark.sources.warehouse import Warehouse
from tests.support import golden
from tests.support.frames import assert_same_rows, create_df, jan, collect_rows
from tests.support.golden import create_golden_ledger

JANUARY = Period(jan(1), jan(31))


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("filled")
    Marts(Warehouse(spark, str(root)), create_golden_ledger(spark)).refresh(
        JANUARY, seed=True
    )
    return root


@pytest.fixture
def marts(spark, warehouse, filled):
    """Return an isolated copy of the January marts for each test."""
    shutil.copytree(filled, warehouse.root)
    return Marts(warehouse, create_golden_ledger(spark))


def collect_balances(marts):
    return {
        (account, day): amounts
        for day, account, *amounts in collect_rows(marts.balances.read())
    }


def test_turnover(marts):
    assert_same_rows(
        marts.turnover.read(),
        [
            (jan(9), 1, 288, 288, 100, 100),
            (jan(9), 2, 100, 100, None, None),
            (jan(9), 3, None, None, 5, 288),
            (jan(10), 3, 2, 114, None, None),
            (jan(10), 4, None, None, 114, 114),
            (jan(12), 2, 30, 30, None, None),
            (jan(12), 4, None, None, 30, 30),
            (jan(15), 4, None, None, 69, 69),
            (jan(15), 5, 1, 1, None, None),
            (jan(31), 1, 7, 7, 7, 7),
        ],
    )


def test_balances(marts):
    balances = collect_balances(marts)
    assert len(balances) == 177
    days = [jan(day) for day in (0, 1, 9, 10, 12, 15, 16, 31)]
    by_account = {
        account: [balances.get((account, day), [None])[0] for day in days]
        for account in (1, 2, 3, 4, 5, 6, 9)
    }
    assert by_account == {
        1: [1000, 1000, 812, 812, 812, 812, 812, 812],
        2: [500, 500, 600, 600, 630, 630, 630, 630],
        3: [10, 10, 15, 13, 13, 13, 13, 13],
        4: [200, 200, 200, 314, None, 69, 69, 69],
        5: [None, 0, 0, 0, 0, 1, 1, 1],
        6: [70, 70, 70, 70, 70, 70, 70, None],
        9: [5, None, None, None, None, None, None, None],
    }
    assert [balances[3, day][1] for day in days] == [
        576,
        576,
        864,
        750,
        750,
        750,
        750,
        750,
    ]


def test_report_from_stored_marts_matches_report_from_postings(warehouse, marts):
    assert fill_report(warehouse, jan(32), marts.ledger) == 5
    assert_same_rows(warehouse.table(FORM_101).read(), golden.EXPECTED_REPORT)
    assert_same_rows(Books(marts.ledger, JANUARY).report, golden.EXPECTED_REPORT)


def test_report_requires_first_of_month_and_populated_marts(warehouse, marts):
    with pytest.raises(ValueError, match="first day"):
        fill_report(warehouse, jan(31), marts.ledger)
    with pytest.raises(MissingDatesError, match="2018-02-28"):
        fill_report(warehouse, jan(60), marts.ledger)
    assert_same_rows(
        warehouse.log.runs(FILL_FORM_101).select("status"), [("Error",)] * 2
    )


def test_close_day_preserves_earlier_partitions_and_requires_previous_day(marts):
    january_files = set(
        marts.balances.read().inputFiles() + marts.turnover.read().inputFiles()
    )
    marts.close_day(jan(32))
    assert_same_rows(marts.balances.read([jan(32)]), [(jan(32), 2, 1629, 1629)])
    assert january_files < set(
        marts.balances.read().inputFiles() + marts.turnover.read().inputFiles()
    )
    with pytest.raises(MissingDatesError, match="2018-02-02"):
        marts.close_day(jan(34))


def test_rerunning_a_day_clears_it_and_restates_all_later_balances(
    spark, warehouse, marts
):
    remaining_postings = [row for row in golden.POSTINGS if row[0] != jan(12)]
    Marts(warehouse, create_golden_ledger(spark, remaining_postings)).refresh(
        Period.single(jan(12))
    )
    assert_same_rows(marts.turnover.read([jan(12)]), [])
    assert collect_balances(marts)[2, jan(31)] == [600, 600]
    statuses_df = get_mart_date_statuses(warehouse.log.events(), JANUARY)
    assert_same_rows(statuses_df.groupBy("state").count(), [("done", 62)])


def test_late_postings_restate_only_affected_turnover_dates(spark, warehouse, marts):
    late_postings = [
        (jan(3), 2, 1, 1, 1),
        (jan(20), 2, 1, 2, 2),
        (jan(40), 2, 1, 4, 4),
        (None, 2, 1, 8, 8),
    ]
    unaffected_files = marts.turnover.read([jan(9)]).inputFiles()
    updated_marts = Marts(
        warehouse, create_golden_ledger(spark, golden.POSTINGS + late_postings)
    )
    assert updated_marts.restate(
        create_df(spark, POSTINGS, late_postings), JANUARY
    ) == [jan(3), jan(20)]
    assert (
        updated_marts.restate(create_df(spark, POSTINGS, late_postings[2:]), JANUARY)
        == []
    )
    assert marts.turnover.read([jan(9)]).inputFiles() == unaffected_files
    assert collect_balances(marts)[2, jan(31)] == [633, 633]


def test_failed_run_resumes_from_run_log(spark, tmp_path, marts, monkeypatch):
    failing_marts = Marts(Warehouse(spark, str(tmp_path / "failing")), marts.ledger)
    original_replace_partitions = failing_marts.balances.replace_partitions

    def fail_on_second_step(df, days):
        if jan(21) in days:
            original_replace_partitions(df.limit(1))
            raise OSError("made-up failure " * 50)
        original_replace_partitions(df, days)

    monkeypatch.setattr(
        failing_marts.balances, "replace_partitions", fail_on_second_step
    )
    with pytest.raises(OSError, match="made-up"):
        failing_marts.refresh(JANUARY, seed=True, days_per_step=20)
    errors_df = (
        failing_marts.log.runs(FILL_BALANCES)
        .filter("status = 'Error'")
        .selectExpr("on_date", "length(message)")
    )
    assert_same_rows(errors_df, [(jan(day), 200) for day in range(21, 32)])

    resumed_marts = Marts(Warehouse(spark, str(tmp_path / "failing")), marts.ledger)
    resumed_marts.resume(JANUARY, seed=True)
    resumed_marts.resume(JANUARY, seed=True)
    assert collect_balances(resumed_marts) == collect_balances(marts)
    runs_df = resumed_marts.log.runs(FILL_TURNOVER, FILL_BALANCES).filter(
        f"job_id = '{resumed_marts.log.job_id}'"
    )
    assert_same_rows(
        runs_df.select("dag_id", "on_date", "status"),
        [(FILL_BALANCES, jan(day), "Success") for day in range(21, 32)],
    )


def test_resume_recomputes_balances_older_than_their_turnover(spark, warehouse, marts):
    updated_marts = Marts(
        warehouse,
        create_golden_ledger(spark, [*golden.POSTINGS, (jan(30), 2, 1, 5, 5)]),
    )
    updated_marts.fill_turnover([jan(30)])
    stale_df = get_mart_date_statuses(warehouse.log.events(), JANUARY).filter(
        "state = 'stale'"
    )
    assert_same_rows(stale_df.select("dag_id", "on_date"), [(FILL_BALANCES, jan(30))])
    updated_marts.resume(JANUARY)
    assert collect_balances(marts)[2, jan(31)] == [635, 635]


def test_empty_seed_does_not_overwrite_balances_unless_allowed(warehouse, marts):
    original_balances = collect_balances(marts)
    refresh_period = Period(jan(21), jan(31))
    with pytest.raises(ValueError, match="no snapshot of 2018-01-20"):
        marts.refresh(refresh_period, seed=True)
    assert collect_balances(marts) == original_balances
    assert_same_rows(warehouse.log.runs(CHECK_SEED).select("status"), [("Error",)])
    marts.require_current(JANUARY)

    Marts(warehouse, marts.ledger, allow_empty_seed=True).refresh(
        refresh_period, seed=True
    )
    assert collect_balances(marts)[2, jan(31)] == [0, 0]


def test_report_is_not_exported_from_stale_or_failed_marts(warehouse, marts, tmp_path):
    path = tmp_path / "form_101.csv"
    path.write_text("the filed report")
    with pytest.raises(OSError, match="made-up"), marts.log.step(
        FILL_BALANCES, "day", [jan(25)]
    ):
        raise OSError("made-up failure")
    with pytest.raises(StaleDatesError, match="from 2018-01-25"):
        build_and_export_report(warehouse, jan(32), str(path), marts.ledger)
    marts.fill_turnover([jan(9)])
    with pytest.raises(StaleDatesError, match="from 2018-01-09"):
        build_and_export_report(warehouse, jan(32), str(path), marts.ledger)
    assert (
        path.read_text() == "the filed report"
        and not warehouse.table(FORM_101).partitions()
    )
    assert_same_rows(
        warehouse.log.runs(FILL_FORM_101).select("status"), [("Error",)] * 2
    )

    marts.resume(JANUARY)
    build_and_export_report(warehouse, jan(32), str(path), marts.ledger)
    assert "30102" in path.read_text()


def test_staleness_propagates_to_next_month(marts):
    marts.close_day(jan(32))
    marts.require_current(Period.single(jan(32)))
    marts.fill_turnover([jan(9)])
    with pytest.raises(StaleDatesError, match="from 2018-01-09"):
        marts.require_current(Period.single(jan(32)))
