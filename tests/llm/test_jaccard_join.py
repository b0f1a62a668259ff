"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from ledgerspark.llm import jaccard_join
from ledgerspark.llm.arrays import mix64, lengths_to_offsets
from ledgerspark.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from ledgerspark.llm.voronoi import ShingleSets, find_spanning_edges
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    tokenize,
)
from tests.support.frames import assert_same_rows


def label_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def find_similar_pairs(sets, threshold):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def reference_jaccard_clusters(rows, shingle_size, threshold):
    texts = [tokenize(text) for _, text in rows]
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in texts
    ]
    labels = label_components(len(rows), find_similar_pairs(sets, threshold))
    for (doc_id, _), shingles, label in zip(rows, sets, labels, strict=True):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        ]
        yield doc_id, len(shingles), min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def generate_near_duplicates(rng, count):
    """Generate texts by making small edits to earlier ones, forming dense clusters and chains."""
    texts = [generate_words(rng, rng.randrange(40, 90)) for _ in range(5)]
    while len(texts) < count:
        words = list(rng.choice([texts[0], texts[-1], rng.choice(texts)]))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = generate_words(
                rng, rng.randrange(2), 20
            )
        texts.append(words)
    return texts


class PivotCountingSets(ShingleSets):
    pivots = 0

    def __init__(self, sets):
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.array(
            [value for shingle_set in sets for value in shingle_set], np.int64
        ).view(np.uint64)
        super().__init__(mix64(shingles), lengths_to_offsets(sizes), sizes)

    def measure(self, *args):
        self.pivots += 1
        return super().measure(*args)


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "19/20", "1"])
@pytest.mark.parametrize("seed", range(3))
def test_spanning_edges_connect_home_members_to_all_similar_sets(seed, threshold):
    rng, threshold = Random(seed), Fraction(threshold)
    sets = [
        {hash(tuple(words[i : i + 3])) for i in range(len(words))}
        for words in generate_near_duplicates(rng, 250)
    ]
    rng.shuffle(sets)
    is_home = np.array([seed == 0 or rng.random() < 0.5 for _ in sets])
    edges = list(
        find_spanning_edges(
            PivotCountingSets(sets), is_home, np.arange(len(sets)), threshold
        )
    )
    similar_pairs = set(find_similar_pairs(sets, threshold))
    labels = label_components(len(sets), edges)
    assert {tuple(sorted(edge)) for edge in edges} <= similar_pairs
    assert all(
        labels[i] == labels[j] for i, j in similar_pairs if is_home[i] or is_home[j]
    )


def test_dense_near_duplicate_cluster_needs_few_pivots():
    sets = PivotCountingSets(
        [{*range(100), -i} for i in range(1, 3000)] + [set(range(50))]
    )
    edges = find_spanning_edges(
        sets, np.ones(3000, bool), np.arange(3000), Fraction(4, 5)
    )
    assert len(list(edges)) == 2998 and sets.pivots < 20


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def build_text(start, stop):
        return " ".join(f"W{i}" for i in range(start, stop))

    rows = [
        (3, build_text(0, 20)),
        (2, build_text(0, 17).lower()),
        (1, build_text(0, 15)),
    ]
    rows += [(4, build_text(4, 20)), (5, build_text(100, 120))]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), 1, 0.85),
        [(1, 15, 1, 3, True), (2, 17, 1, 3, False), (3, 20, 1, 3, False)]
        + [(4, 16, 4, 1, True), (5, 20, 5, 1, True)],
    )


@pytest.mark.parametrize(
    ("size", "threshold", "task_members"), [(5, "0.8", 1000), (4, "0.85", 12)]
)
def test_matches_reference_on_near_duplicates_and_edge_cases(
    spark, as_if_large, monkeypatch, size, threshold, task_members
):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", task_members)
    call_counts = Counter()
    for name in ("_divide", "_pair_pieces"):

        def count_calls(
            *args, name=name, method=getattr(jaccard_join._SimilarityJoin, name)
        ):
            call_counts[name] += 1
            return method(*args)

        monkeypatch.setattr(jaccard_join._SimilarityJoin, name, count_calls)
    rng = Random(size)
    long_text = generate_words(rng, 30_000)
    texts = [
        *generate_near_duplicates(rng, 300),
        long_text,
        long_text[:28_000],
        ["one"],
        ["One", "two"],
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True),
        *EDGE_CASE_ROWS,
    ]
    result_df = cluster_near_duplicates(documents(spark, rows), size, float(threshold))
    assert_same_rows(
        result_df.drop("is_first"),
        reference_jaccard_clusters(rows, size, Fraction(threshold)),
    )
    assert len(call_counts) == (2 if task_members < len(rows) else 0)


def test_duplicates_in_large_sparse_component_are_not_paired(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_MEMBERS", 100)
    original_pair_pieces = jaccard_join._SimilarityJoin._pair_pieces
    call_stats = []

    def spy_pair_pieces(join, members_df):
        call_stats.append(
            (members_df.count() > 2900, members_df.filter("home and crowd > 2").count())
        )
        return original_pair_pieces(join, members_df)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_pair_pieces", spy_pair_pieces)
    chain = [(i, f"w{i} w{i + 1} common{i % 2}") for i in range(3000)]
    duplicates = [(5000 + i, "w7 w8 common1") for i in range(150)]
    result_df = cluster_near_duplicates(documents(spark, chain + duplicates), 1, 0.5)
    assert_same_rows(
        result_df.groupBy("component_size").count(), [(1, 2999), (151, 151)]
    )
    # Only the two adjacent documents in the chain still need to be compared with the duplicates.
    assert call_stats == [(True, 2)]


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(generate_words(Random(1), 100))
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (None, text),
        (8, None),
        (8, None),
        (9, ""),
    ]
    passthrough_values = tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        [row + passthrough_values for row in rows[:1] + rows[4:]],
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
