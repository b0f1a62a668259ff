"""Test streaming recovery from a crash between writing a batch and committing its checkpoint."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark.periods import Period
from ledgerspark.plans.load import load_process
from ledgerspark.schemas import (
    EXTRACT_ARCHIVE,
    LOG_EVENTS,
    SNAPSHOTS,
    TIMED_POSTINGS,
    TURNOVER_MART,
)
from ledgerspark.sources.tables import Table
from ledgerspark.streaming import marts, postings, sinks
from ledgerspark.streaming.extracts import stream_upserts
from ledgerspark.streaming.feeds import run_available_now, read_feed
from ledgerspark.streaming.runs import live_run_history, read_live_runs
from ledgerspark.streaming.sinks import LiveTable
from tests.support import golden
from tests.support.frames import create_arrow_table, assert_same_rows, create_df, jan
from tests.support.golden import create_golden_ledger

JANUARY = Period(jan(1), jan(31))
ENTERED_AT = datetime(2018, 1, 12, 9, 30)
POSTINGS = [(*row, ENTERED_AT) for row in golden.POSTINGS]
OUT_OF_ORDER_BATCHES = [POSTINGS[3:], POSTINGS[:3]]


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Run a job on two batches, inject a crash on the second, then rebuild and restart it."""

    def run(spec, batches, build_writer):
        feed_dir = tmp_path / "feed"
        feed_dir.mkdir()
        pq.write_table(create_arrow_table(spec, batches[0]), feed_dir / "first.parquet")
        writer = build_writer(read_feed(spark, str(feed_dir), spec.ddl))
        run_available_now(writer)

        def crash_after(write):
            def write_then_crash(*args):
                write(*args)
                raise OSError("made-up crash")

            return write_then_crash

        pq.write_table(
            create_arrow_table(spec, batches[1]), feed_dir / "second.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up"
        ):
            patch.setattr(Table, "merge", crash_after(Table.merge))
            patch.setattr(LiveTable, "_write", crash_after(LiveTable._write))
            run_available_now(writer)
        run_available_now(build_writer(read_feed(spark, str(feed_dir), spec.ddl)))

    return run


def test_form_101_with_dimensions_too_large_to_broadcast(
    spark, warehouse, as_if_large, run_with_crash
):
    ledger = create_golden_ledger(spark)
    run_with_crash(
        TIMED_POSTINGS,
        OUT_OF_ORDER_BATCHES,
        lambda feed: marts.live_form_101(feed, warehouse, ledger, jan(32)),
    )
    report = LiveTable(warehouse, marts.spec_for_period(marts.LIVE_FORM_101, JANUARY))
    assert_same_rows(report.read(), golden.EXPECTED_REPORT)


def test_balances_with_validity_gap_closure_inactive_accounts_and_nulls(
    spark, warehouse, run_with_crash
):
    ledger = create_golden_ledger(spark)
    edge_cases = [
        (jan(15), 4, None, None, 8, None),
        (None, 1, 2, 9, 9, None),
        (jan(0), 1, 2, 9, 9, None),
    ]
    run_with_crash(
        TIMED_POSTINGS,
        [[*POSTINGS[:4], *POSTINGS[5:], *edge_cases], POSTINGS[:1]],
        lambda feed: marts.stream_balances(feed, warehouse, ledger, jan(32)),
    )
    table = LiveTable(warehouse, marts.spec_for_period(marts.LIVE_BALANCES, JANUARY))
    assert_same_rows(
        table.read(),
        [(1, 912, 912, jan(31)), (2, 730, 730, jan(12)), (3, 13, 750, jan(10))]
        + [(4, 0, 0, jan(15)), (5, 0, 0, None)],
    )
    last_batch_df = spark.read.parquet(f"{table.path}/batches=1_1")
    assert_same_rows(last_batch_df, [(1, 100, 100, jan(9)), (2, 100, 100, jan(9))])


def test_batch_writes_are_idempotent_append_only_and_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLDERS_TO_COMBINE", 2)
    table = LiveTable(warehouse, marts.LIVE_TURNOVER)
    batch_df = create_df(
        spark, TURNOVER_MART, [(jan(1), 1, 5, 5, None, None), (jan(2), 1, 0, 0, 7, 7)]
    )
    for batch_id in (0, 1, 1, 2, 3):
        table.add(batch_df, batch_id)
    compacted_files = set(table.read().inputFiles())
    assert (
        all("batches=0_3" in path for path in compacted_files)
        and len(table.superseded()) == 6
    )
    table.add(batch_df.limit(1), 4)
    assert compacted_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(), [(jan(1), 1, 25, 25, None, None), (jan(2), 1, 0, 0, 28, 28)]
    )


def test_sink_rejects_replay_after_checkpoint_loss(spark, warehouse):
    table = LiveTable(warehouse, marts.LIVE_TURNOVER)
    batch_df = create_df(spark, TURNOVER_MART, [(jan(1), 1, 5, 5, None, None)])
    table.add(batch_df, 7)
    with pytest.raises(ValueError, match="ahead of the saved progress"):
        table.add(batch_df, 0)


def test_deduplicates_postings_across_batches(warehouse, run_with_crash):
    null_row = (None,) * 5
    batches = [
        [*POSTINGS[:4], (*null_row, None)],
        [(*row, None) for row in [*golden.POSTINGS, null_row]],
    ]
    run_with_crash(
        TIMED_POSTINGS,
        batches,
        lambda feed: postings.distinct_postings(feed, warehouse),
    )
    stored_df = LiveTable(warehouse, postings.DISTINCT_POSTINGS).read()
    assert_same_rows(stored_df, [*golden.POSTINGS, null_row])


def test_validation_quarantines_invalid_postings(spark, warehouse, run_with_crash):
    ledger = create_golden_ledger(spark)
    run_with_crash(
        TIMED_POSTINGS,
        OUT_OF_ORDER_BATCHES[::-1],
        lambda feed: postings.validate_postings(feed, warehouse, ledger),
    )
    invalid_rows = [POSTINGS[3], POSTINGS[6]]
    accepted_df = LiveTable(warehouse, postings.ACCEPTED_POSTINGS).read()
    assert_same_rows(accepted_df, [row for row in POSTINGS if row not in invalid_rows])
    quarantined_df = LiveTable(warehouse, postings.QUARANTINED_POSTINGS).read()
    assert_same_rows(quarantined_df, [(*row, "not_in_force") for row in invalid_rows])


def test_hourly_volume_with_dimensions_too_large_to_broadcast(
    spark, warehouse, as_if_large, run_with_crash
):
    ledger = create_golden_ledger(spark)
    run_with_crash(
        TIMED_POSTINGS,
        OUT_OF_ORDER_BATCHES,
        lambda feed: postings.monitor_volume(feed, warehouse, ledger),
    )
    hourly_volume_df = LiveTable(warehouse, postings.HOURLY_VOLUME).read()
    assert_same_rows(
        hourly_volume_df, [(ENTERED_AT.replace(minute=0), 7, 3, jan(9), 1607)]
    )


def test_run_history_handles_start_event_arriving_after_finish_event(
    warehouse, run_with_crash
):
    started_at = datetime(2018, 1, 1, 1)
    ended_at = datetime(2018, 1, 1, 2)
    batches = [
        [
            (1, None, ended_at, "Error", "x" * 900),
            (2, "export_f101", started_at, "Running", "writing"),
        ],
        [(1, "load_ft_posting_f", started_at, "Running", "reading")],
    ]
    run_with_crash(LOG_EVENTS, batches, lambda feed: live_run_history(feed, warehouse))
    assert_same_rows(
        read_live_runs(warehouse),
        [
            (1, "load_ft_posting_f", started_at, ended_at, "Error", "x" * 500),
            (2, "export_f101", started_at, None, "Running", "writing"),
        ],
    )


def test_late_arriving_older_file_fills_missing_columns_without_overwriting(
    warehouse, run_with_crash
):
    def build_archive_row(file_id, content):
        return (
            file_id,
            "balances.csv",
            SNAPSHOTS.name,
            datetime(2018, 3, file_id),
            content,
        )

    batches = [
        [
            build_archive_row(3, b"on_date;account_rk;balance_out\n1.1.18;5;"),
            build_archive_row(2, b"no such column"),
        ],
        [
            build_archive_row(
                1, b"on_date;account_rk;balance_out;currency_rk\n1.1.18;5;10;7"
            )
        ],
    ]
    run_with_crash(
        EXTRACT_ARCHIVE,
        batches,
        lambda feed: stream_upserts(feed, warehouse, SNAPSHOTS),
    )
    assert_same_rows(warehouse.table(SNAPSHOTS).read(), [(jan(1), 5, 7, None)])
    rejected_df = warehouse.log.runs(load_process(SNAPSHOTS)).filter("rejected")
    assert_same_rows(rejected_df.select("file_id", "status"), [(2, "Error")])
