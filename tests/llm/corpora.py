"""Small test corpora and helpers. All text is synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df, collect_rows

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string"}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc digest row spans start lines removed score size node block n_words anchors".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (9004, "one"),
    (9005, "Ünï­cöde İstanbul ΟΔΟΣ 汉字 😀 é \x00 \x1f nul"),
    (9006, "w" * 5000 + " " + "w" * 4999 + "v"),
    (None, "a row without an id"),
    (None, None),
    (9007, "the same row twice"),
    (9007, "the same row twice"),
    (9007, "the same id with another text"),
    (-(2**63), "the smallest id"),
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) rows with extra, conflicting columns."""
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return (
        create_df(spark, DOCUMENT_COLUMNS, rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def generate_words(rng: Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def sort_in_corpus_order(spark: SparkSession, rows: list[tuple]) -> list[tuple]:
    """Deduplicate rows and sort them by ID (nulls last), then by text hash."""
    distinct_df = create_df(spark, DOCUMENT_COLUMNS, rows).distinct()
    return collect_rows(
        distinct_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    )


def positions_to_spans(positions: set[int]) -> list[dict]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]


def assert_same_nested_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order. Rows may contain lists."""
    assert sorted(collect_rows(actual_df), key=repr) == sorted(expected, key=repr)
