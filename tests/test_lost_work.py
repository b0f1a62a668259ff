"""Tests for recovery from repeated shuffle output loss, as caused by executor failures.

Spark recomputes individual tasks after some of their original output has already been consumed.
Rows are dropped or duplicated if a retried task does not partition its rows deterministically.
"""

from contextlib import suppress
from random import Random
from threading import Event, Thread

import pytest
from py4j.protocol import Py4JJavaError

from ledgerspark.queries import activity, controls
from ledgerspark.session import settings
from tests.support.frames import assert_same_rows

FAILURES_PER_SHUFFLE = 2


@pytest.fixture
def losses(spark, as_if_large):
    """Remove shuffle map outputs while stages read them, and yield the affected shuffle IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    map_tracker = spark_env.mapOutputTracker()
    manager_id = spark_env.blockManager().blockManagerId()
    status = spark.sparkContext.statusTracker()
    rng = Random(9)
    failed_shuffle_ids, stop_event = [], Event()

    def remove_random_map_output(shuffle_id: int) -> None:
        # Spark may have cleaned the shuffle up in the meantime.
        with suppress(Py4JJavaError):
            shuffle_status = map_tracker.shuffleStatuses().apply(shuffle_id)
            shuffle_status.removeMapOutput(
                int(rng.random() * len(shuffle_status.mapStatuses())), manager_id
            )
            map_tracker.incrementEpoch()
            failed_shuffle_ids.append(shuffle_id)

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            stages = filter(None, map(status.getStageInfo, status.getActiveStageIds()))
            if any(
                0 < stage.numCompletedTasks < stage.numTasks / 2 for stage in stages
            ):
                shuffle_ids = sorted(
                    map(int, map_tracker.shuffleStatuses().keys().mkString(" ").split())
                )
                for shuffle_id in shuffle_ids[-3:]:
                    if failed_shuffle_ids.count(shuffle_id) < FAILURES_PER_SHUFFLE:
                        remove_random_map_output(shuffle_id)
                stop_event.wait(0.3)

    thread = Thread(target=inject_failures, daemon=True)
    multi_wave_partitions = str(4 * max(spark.sparkContext.defaultParallelism, 8))
    with settings(spark, {"spark.sql.shuffle.partitions": multi_wave_partitions}):
        thread.start()
        yield failed_shuffle_ids
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            controls.double_entry_check, controls.DAILY_PROOF_SQL, id="salted_joins"
        ),
        pytest.param(
            activity.account_statement, activity.STATEMENTS_SQL, id="running_totals"
        ),
    ],
)
def test_result_is_correct_after_shuffle_loss(
    spark, data_dir, duck, losses, query, statement
):
    assert_same_rows(query(spark, data_dir), duck.sql(statement).fetchall())
    assert losses
