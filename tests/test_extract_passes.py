"""Tests that skew detection does not require an extra scan of the extract files."""

from dataclasses import replace

from ledgerspark.operators import skew
from ledgerspark.operators.extracts import read_extracts
from ledgerspark.schemas import SNAPSHOTS
from ledgerspark.session import settings
from ledgerspark.sources.inbox import Inbox
from tests.support.frames import assert_same_rows, jan


def test_files_are_scanned_once_after_inspection(spark, tmp_path, as_if_large):
    for index, accounts in enumerate([range(200), [200], [201]]):
        records = "".join(f"2018-01-01;{account}\n" for account in accounts)
        (tmp_path / f"ft_balance_f_{index}.csv").write_text(
            f"on_date;account_rk\n{records}"
        )
    extracts = read_extracts(Inbox(spark, str(tmp_path)).delivery(SNAPSHOTS))
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    instrumented_df = extracts.records.mapInArrow(count_lines, extracts.records.schema)
    typed_df = replace(extracts, records=instrumented_df).typed_rows(
        extracts.readable, SNAPSHOTS
    )
    assert_same_rows(
        typed_df.select(*SNAPSHOTS.key), [(jan(1), account) for account in range(202)]
    )
    assert lines_read.value == 205


def test_salt_buckets_are_proportional_to_known_row_counts(spark):
    sizes = [("large", 740), ("medium", 250), ("small", 10), ("empty", None)]
    counts = spark.createDataFrame(sizes, "source string, records bigint")
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        salting = skew.counted_salting(counts, "source", "records")
    assert_same_rows(
        counts.select("source", salting.ways),
        [("large", 24), ("medium", 8), ("small", 1), ("empty", 1)],
    )
