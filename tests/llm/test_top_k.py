"""Tests for top-k vector search against a brute-force reference implementation."""

from operator import mul
from random import Random

import pytest

from ledgerspark.llm import top_k
from ledgerspark.llm.top_k import quantise, top_k_search
from tests.support.frames import assert_same_rows


def create_vectors_df(spark, rows):
    ddl = "vec_id bigint, embedding array<bigint>, score string, query string"
    return spark.createDataFrame([(*row, "own", "own") for row in rows], ddl)


def reference_top_k(queries, rows, k):
    def filter_valid(vectors):
        return [
            (n, tuple(v)) for n, v in vectors if None not in (n, v) and None not in v
        ]

    for query_id, query in set(filter_valid(queries)):
        scores = [
            (-sum(map(mul, query, v)), n)
            for n, v in filter_valid(rows)
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(("largest", "bins"), [(2, 4), (2**28, 1 << 16)])
def test_matches_reference_with_ties_edge_cases_and_many_tiles(
    spark, monkeypatch, largest, bins
):
    monkeypatch.setattr(top_k, "TILE_COMPONENTS", 200)
    rng = Random(bins)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-20, 120)
    ]
    rows += [(n, [largest, 1, 0, -1]) for n in range(200, 270)]
    rows += [
        (300, None),
        (303, [1, None]),
        (306, []),
        (309, [0] * 4),
        (312, [3]),
        (None, [9] * 4),
    ]
    rows += [*rows[20:24], (3, [1, 1, 1, 1])]
    queries = [row for row in rows if row[0] is None or row[0] % 3 == 0]
    result_df = top_k_search(
        create_vectors_df(spark, queries), create_vectors_df(spark, rows), 5, bins
    )
    assert_same_rows(result_df, reference_top_k(queries, rows, 5))


def test_handles_fewer_than_k_candidates(spark):
    df = create_vectors_df(spark, [(1, [2, 0]), (2, [-3, 1]), (3, [5, 5])])
    assert_same_rows(top_k_search(df.limit(1), df, 5), [(1, 1, 3, 10), (1, 2, 2, -6)])
    assert_same_rows(top_k_search(df.limit(1), df.limit(1), 5), [])


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.sql(
        "select array(0.5F, -0.001F, float('nan'), float('-inf'), null) as v"
    )
    assert df.select(quantise("v", 256)).first()[0] == [128, -1, None, None, None]


def test_raises_when_scores_could_overflow(spark):
    large_values_df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k_search(large_values_df, large_values_df, 1)
    result_df = top_k_search(
        create_vectors_df(spark, [(3, [2**21 + 1])]), large_values_df, 1, bins=1 << 16
    )
    assert_same_rows(result_df, [(3, 1, 1, 2**61 + 2**40)])


def test_empty_input_returns_no_rows(spark):
    assert (
        top_k_search(
            create_vectors_df(spark, []), create_vectors_df(spark, []), 5
        ).count()
        == 0
    )
