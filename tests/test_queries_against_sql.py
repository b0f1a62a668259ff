"""Test each query against its reference SQL run in DuckDB."""

import pytest

from ledgerspark.queries import (
    activity,
    controls,
    dimensions,
    estimates,
    marts,
    monitoring,
    network,
    positions,
    reports,
    streams,
)
from tests.support.frames import assert_same_rows

SQL_BY_QUERY = {
    activity.account_statement: activity.STATEMENTS_SQL,
    activity.audit_sample: activity.MONETARY_UNIT_SAMPLE_SQL,
    activity.ledger_correspondence: activity.CORRESPONDENCE_SQL,
    activity.posting_legs_in_roubles: activity.ROUBLE_LEGS_SQL,
    activity.top_accounts_per_ledger: activity.TOP_ACCOUNTS_SQL,
    activity.turnover_spikes: activity.TURNOVER_SPIKES_SQL,
    controls.double_entry_check: controls.DAILY_PROOF_SQL,
    controls.duplicate_postings: controls.REPEATED_POSTINGS_SQL,
    controls.late_posting_profile: controls.LATENESS_PROFILE_SQL,
    controls.missing_rate_exposure: controls.UNCONVERTED_TURNOVER_SQL,
    controls.month_end_controls: controls.CONTROL_FINDINGS_SQL,
    controls.postings_without_account: controls.UNBOOKED_LEGS_SQL,
    controls.reversal_matching: controls.REVERSAL_PAIRS_SQL,
    controls.snapshot_reconciliation: controls.SNAPSHOT_RECONCILIATION_SQL,
    dimensions.account_directory_export: dimensions.ACCOUNT_DIRECTORY_SQL,
    dimensions.account_reference_audit: dimensions.ACCOUNT_FAULTS_SQL,
    dimensions.account_version_timeline: dimensions.ACCOUNT_TIMELINE_SQL,
    dimensions.daily_rate_calendar: dimensions.RATE_CALENDAR_SQL,
    dimensions.version_interval_audit: dimensions.INTERVAL_FAULTS_SQL,
    estimates.approx_busiest_accounts: estimates.BUSIEST_ACCOUNTS_SQL,
    marts.account_balance_mart: marts.ACCOUNT_BALANCE_SQL,
    marts.account_turnover_mart: marts.ACCOUNT_TURNOVER_SQL,
    marts.close_business_day: marts.DAY_SHEET_SQL,
    marts.opening_balance_seed: marts.OPENING_BALANCE_SQL,
    marts.refresh_daily_marts: marts.CONTROL_TOTALS_SQL,
    marts.restate_late_postings: marts.LATE_POSTING_CHANGES_SQL,
    monitoring.mart_dates_to_rerun: monitoring.MART_DATE_STATES_SQL,
    monitoring.marts_run_during_loads: monitoring.CALCULATIONS_DURING_LOADS_SQL,
    monitoring.run_history: monitoring.RUN_HISTORY_SQL,
    monitoring.run_statistics: monitoring.RUN_STATISTICS_SQL,
    network.circular_transfers: network.SAME_DAY_CIRCLES_SQL,
    network.funds_trace: network.FUNDS_TRACE_SQL,
    positions.average_daily_balance: positions.BALANCE_STATISTICS_SQL,
    positions.balance_intervals: positions.BALANCE_INTERVALS_SQL,
    positions.currency_position: positions.OPEN_POSITIONS_SQL,
    positions.dormant_accounts: positions.DORMANT_BALANCES_SQL,
    positions.negative_balance_spells: positions.NEGATIVE_SPELLS_SQL,
    positions.revaluation_difference: positions.EXCHANGE_DIFFERENCES_SQL,
    reports.account_period_sheet: reports.PERIOD_SHEET_SQL,
    reports.compare_form_101_copy: reports.EDITED_AMOUNTS_SQL,
    reports.daily_trial_balance: reports.DAILY_TRIAL_BALANCE_SQL,
    reports.export_form_101: reports.FORM_101_SQL,
    reports.file_form_101_when_ready: reports.FILING_ATTEMPTS_SQL,
    reports.form_101_backfill: reports.FORM_101_TWO_MONTHS_SQL,
    reports.form_101_report: reports.FORM_101_SQL,
    reports.form_101_roll_forward_check: reports.ROLL_FORWARD_BREAKS_SQL,
    reports.form_101_rollup: reports.CHART_SUBTOTALS_SQL,
    reports.import_form_101_copy: reports.EDITED_COPY_SQL,
    streams.stream_account_balances: streams.CLOSING_BALANCES_SQL,
    streams.stream_account_turnover: streams.ALL_TURNOVER_SQL,
    streams.stream_distinct_postings: streams.DISTINCT_POSTINGS_SQL,
    streams.stream_form_101: reports.FORM_101_SQL,
    streams.stream_hourly_volume: streams.HOURLY_VOLUME_SQL,
    streams.stream_posting_validation: streams.VALIDATION_COUNTS_SQL,
    streams.stream_run_history: monitoring.RUN_HISTORY_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    actual = query(spark, data_dir).toArrow()
    expected = duck.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
