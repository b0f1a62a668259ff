"""Tests for the shuffle cost of schema inference, using synthetic extract files."""

from dataclasses import replace
from datetime import datetime

from ledgerspark.operators.extracts import read_extracts
from ledgerspark.operators.inference import infer_columns
from ledgerspark.schemas import EXTRACT_ARCHIVE
from ledgerspark.session import settings
from ledgerspark.sources.inbox import read_archive_batch
from ledgerspark.sources.scratch import checkpoint
from tests.support.frames import assert_same_rows, create_df
from tests.support.work import count_shuffled_rows


def test_aggregates_before_shuffle_and_treats_repeated_header_as_data(spark):
    records = "".join(f"{n}.0;n{n:04}\n" for n in range(1, 2_000))
    contents = [f"code;name\n{records};\n", "id\n1\nid\n", "id\n"]
    rows = [
        (n, "x.csv", "x", datetime(2018, 3, 1), s.encode())
        for n, s in enumerate(contents)
    ]
    extracts = read_extracts(
        read_archive_batch(create_df(spark, EXTRACT_ARCHIVE, rows))
    )
    extracts = replace(extracts, records=checkpoint(extracts.records))
    expected = [
        (0, "code", "whole_text", 0, "000", "999"),
        (0, "name", "text", 1, "n0001", "n1999"),
        (1, "id", "text", 0, "1", "id"),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        shuffled_row_count = count_shuffled_rows(
            spark, lambda: assert_same_rows(infer_columns(extracts), expected)
        )
    assert shuffled_row_count < 100
