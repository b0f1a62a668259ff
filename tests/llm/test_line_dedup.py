"""Test line deduplication against a sequential reference implementation."""

from random import Random

import pytest

from ledgerspark.llm.line_dedup import drop_duplicate_lines, remove_duplicate_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    positions_to_spans,
    assert_same_nested_rows,
    documents,
    sort_in_corpus_order,
)
from tests.support.frames import assert_same_rows, create_df

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_lines_removed", "removed_lines")


def reference_line_dedup(sorted_rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted_rows:
        lines, removed = text.split("\n") if text else [], set()
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\v\f"))
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            line_numbers, contents = zip(
                *non_blank_lines[start : start + window_size], strict=True
            )
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        cleaned = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            cleaned,
            len(lines),
            len(removed),
            positions_to_spans(removed),
        )
    return results


def test_removes_duplicate_lines_within_and_across_documents(spark):
    rows = [
        (2, "x\na\n\n b \nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "k\nl\nm\nk\nl\nm"),
    ]
    assert_same_rows(
        remove_duplicate_lines(documents(spark, rows)).select(*RESULT_COLUMNS[:4]),
        [
            (1, "a\nb\nc\nd", 4, 0),
            (2, "x\ny", 7, 5),
            (3, "a\nb", 2, 0),
            (4, "k\nl\nm", 6, 3),
        ],
    )


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_on_skewed_windows_and_edge_cases(spark, as_if_large, size):
    rng = Random(3)
    lines = ["a", "b", " b\r", "c", "d", "", " ", "é"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(200)]
    rows += [
        (rng.choice([None, 7, 500 + i]), f"{i}\nhot\nhotter\nhottest")
        for i in range(100)
    ]
    rows += [
        (8000, "\n".join(str(i % 20_000) for i in range(50_000))),
        *EDGE_CASE_ROWS,
        *rows[:20],
    ]
    expected = reference_line_dedup(sort_in_corpus_order(spark, rows), size)
    result_df = remove_duplicate_lines(documents(spark, rows), size)
    passthrough_values = tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    assert_same_nested_rows(
        result_df.select(*RESULT_COLUMNS, *CONFLICTING_COLUMNS),
        [expected[row] + passthrough_values for row in rows],
    )


def test_drop_duplicate_lines_preserves_schema_and_updates_n_chars(spark):
    columns = {
        "n_chars": "int",
        "text": "string",
        "n_lines": "string",
        "doc_id": "bigint",
    }
    rows = [
        (99, "a\nb\nc", "own", 1),
        (6, "a\nb\nc\n", None, 2),
        (8, "a\nb\nc\nñu", None, 3),
    ]
    docs_df = create_df(
        spark, columns, [*rows, (None, None, None, 4), (0, "", None, 5)]
    )
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df,
        [rows[0], (2, "ñu", None, 3), (None, None, None, 4), (0, "", None, 5)],
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).count() == 0
