"""Tests that journal entries per task are bounded regardless of compression ratio."""

from pyspark.sql import functions as F

from ledgerspark.operators import balances
from ledgerspark.queries.common import build_january_books
from tests.support.frames import assert_same_rows, collect_rows


def test_task_entry_limit_adds_partitions_without_changing_balances(
    spark, data_dir, monkeypatch
):
    books = build_january_books(spark, data_dir)
    expected = collect_rows(books.spans())
    monkeypatch.setattr(balances, "MAX_TASK_ENTRIES", len(expected) // 10)
    spans = collect_rows(books.spans().withColumn("task", F.spark_partition_id()))
    assert len({span[-1] for span in spans}) >= 10
    assert_same_rows([span[:-1] for span in spans], expected)
