"""Test passage deduplication against a brute-force sliding-window implementation."""

import re
from random import Random

import pytest

from ledgerspark.llm import suffix_dedup
from ledgerspark.llm.suffix_dedup import remove_duplicate_passages
from ledgerspark.session import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    positions_to_spans,
    assert_same_nested_rows,
    documents,
    sort_in_corpus_order,
    generate_words,
)


def reference_suffix_dedup(sorted_rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted_rows:
        matches = re.findall(r"(\S+)(\s*)", text or "", re.ASCII)
        words, removed = [word for word, _ in matches], set()
        for start in range(len(words) - window_size + 1):
            if (window := " ".join(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        retained_text = "".join(
            word + whitespace
            for i, (word, whitespace) in enumerate(matches)
            if i not in removed
        )
        cleaned = text and re.match(r"\s*", text, re.ASCII)[0] + retained_text
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            positions_to_spans(removed),
            cleaned,
        )
    return results


def test_minimum_duplicate_passage_length_is_50_words(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [words, ["own", *words[5:55], "end"], ["own", *words[7:56], "fin"]]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert_same_nested_rows(
        remove_duplicate_passages(documents(spark, rows)),
        [
            (0, 60, 0, [], rows[0][1]),
            (1, 52, 50, [{"start": 1, "end": 51}], "own end"),
            (2, 51, 0, [], rows[2][1]),
        ],
    )


@pytest.mark.parametrize(
    ("passage", "seed", "vocabulary", "part"),
    [(50, 12, 5000, 1000), (9, 3, 3, 20), (4, 4, 9, 5)],
)
def test_matches_reference_on_overlaps_skewed_seeds_and_edge_cases(
    spark, as_if_large, monkeypatch, passage, seed, vocabulary, part
):
    monkeypatch.setattr(suffix_dedup, "PART_SUFFIXES", part)
    rng = Random(passage)
    sources, rows = [generate_words(rng, 200, vocabulary) for _ in range(4)], []
    for doc_id in rng.sample(range(1000), 150):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(200)
            words += generate_words(rng, rng.randrange(30), vocabulary)
            words += rng.choice(sources)[start : start + rng.randrange(120)]
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words),
            )
        )
    rows += [
        (2000, "la " * 300),
        (2001, " ".join(generate_words(rng, 20_000, 10**6) * 2)),
    ]
    rows += [*EDGE_CASE_ROWS, *rows[:10], (None, rows[0][1]), (None, rows[1][1])]
    expected = reference_suffix_dedup(sort_in_corpus_order(spark, rows), passage)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        result_df = remove_duplicate_passages(documents(spark, rows), passage, seed)
        assert_same_nested_rows(result_df, [expected[row] for row in rows])


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).count() == 0
