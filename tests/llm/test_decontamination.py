"""Test decontamination against a brute-force n-gram search."""

from collections import defaultdict
from random import Random

import pytest

from ledgerspark.llm import decontamination
from ledgerspark.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    positions_to_spans,
    assert_same_nested_rows,
    documents,
    generate_words,
    tokenize,
)
from tests.support.frames import assert_same_rows, create_df

ITEM_COLUMNS = {"item_id": "bigint", "text": "string", "window": "int"}
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return create_df(spark, ITEM_COLUMNS, [(*item, 1) for item in items])


def reference_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), positions_to_spans(
            matched_positions
        ), sorted(map(str, matched_ids - {None}))


def test_ngram_matching_ignores_case_and_punctuation(spark):
    items = [(10, "a b c d e f g h i j k"), (9, "Two words"), (11, "!?")]
    rows = [
        (1, "x B, c-D e\nf g_h i j K! two WORDS"),
        (2, "a b c d e f g h i x k"),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    assert_same_nested_rows(
        find_contamination(docs_df, benchmark_df),
        [
            (1, 13, 12, [{"start": 1, "end": 13}], ["10", "9"]),
            (2, 11, 0, [], []),
            (3, 0, 0, [], []),
        ],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id > 1")
    )


@pytest.mark.parametrize(
    ("gram", "vocabulary", "cells"), [(5, 2, 1), (2, 300, 1 << 10)]
)
def test_matches_reference_on_excerpts_short_items_and_edge_cases(
    spark, as_if_large, monkeypatch, gram, vocabulary, cells
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_CELLS", cells)
    rng = Random(gram)
    texts = [
        generate_words(rng, length, vocabulary) for length in (7, 9, 10, 11, 25, 40, 40)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(texts)]
    items += [
        (20, None),
        (21, ""),
        (None, "row without"),
        (22, "ONE"),
        (100, items[4][1]),
        items[0],
    ]
    rows = [
        (8000, " ".join(generate_words(rng, 40_000, vocabulary) + texts[5])),
        *EDGE_CASE_ROWS,
    ]
    for i in range(200):
        excerpt = rng.choice(texts)[rng.randrange(4) :][: rng.randrange(5, 30)]
        padding = [generate_words(rng, rng.randrange(8), vocabulary) for _ in range(2)]
        rows.append((i % 190, " ".join(padding[0] + excerpt + padding[1])))
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), gram=gram
    )
    assert_same_nested_rows(result_df, reference_contamination(rows, items))


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_same_nested_rows(result_df, [(1, 2, 0, [], [])])
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
