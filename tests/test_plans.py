"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from ledgerspark.operators.balances import build_balance_mart
from ledgerspark.queries import activity, controls, monitoring, positions, reports
from ledgerspark.queries.common import JANUARY, build_january_books
from ledgerspark.sources.scratch import checkpoint


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> list[str]:
    """Return the details of each plan node with the given operator name."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.account_period_sheet,
        reports.daily_trial_balance,
        positions.average_daily_balance,
        controls.double_entry_check,
        controls.reversal_matching,
        activity.turnover_spikes,
        monitoring.run_history,
    ],
)
def test_plan_has_no_python_udf_nested_loop_join_or_single_partition(
    spark, data_dir, plan_of, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, data_dir)),
    )


def test_report_scans_postings_once_with_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(build_january_books(spark, data_dir).report)
    (scan,) = (scan for scan in steps(plan, "Scan parquet") if "oper_date" in scan)
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in scan
    assert "LessThanOrEqual(oper_date,2018-01-31)" in scan
    assert "entered_at" not in scan


def test_balance_mart_shuffles_turnover_once_without_joins(spark, data_dir, plan_of):
    books = build_january_books(spark, data_dir)
    checkpointed_dfs = map(checkpoint, (books.turnover, books.opening))
    plan = plan_of(
        build_balance_mart(books.ledger.accounts, *checkpointed_dfs, JANUARY)
    )
    assert sum("credit_amount" in exchange for exchange in steps(plan, "Exchange")) == 1
    assert "Join" not in plan


def test_leg_valuation_avoids_shuffle_with_small_lookups(spark, data_dir, plan_of):
    assert not steps(
        plan_of(activity.posting_legs_in_roubles(spark, data_dir)), "Exchange"
    )


def test_ranking_applies_group_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(activity.top_accounts_per_ledger(spark, data_dir))
    assert any("Partial" in limit for limit in steps(plan, "WindowGroupLimit"))
