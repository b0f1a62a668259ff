"""Test the Pitman-Yor model against a serial Gibbs sampler."""

from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pytest

from ledgerspark.llm import pitman_yor, tallies
from ledgerspark.llm.arrays import lengths_to_offsets, row_sums
from ledgerspark.llm.pitman_yor import Prior, fit_pitman_yor
from ledgerspark.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    sample_table_counts,
    log_stirling,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, tokenize
from tests.support.frames import assert_same_rows, collect_rows

END_TOKEN = None
VOCABULARY = [f"w{i}" for i in range(60)]


class ChineseRestaurantFranchise:
    """Hierarchical Chinese restaurant process that tracks table sizes per context and word."""

    def __init__(self, prior, vocabulary_size, rng):
        self.prior = prior
        self.dishes = vocabulary_size
        self.rng = rng
        self.sizes = defaultdict(list)
        self.customers = Counter()
        self.tables = Counter()

    def pull(self, context, word):
        parent_probability = (
            self.probability(context[1:], word) if context else 1 / self.dishes
        )
        return (
            self.prior.strength + self.prior.discount * self.tables[context]
        ) * parent_probability

    def probability(self, context, word):
        discounted_count = sum(
            size - self.prior.discount for size in self.sizes[context, word]
        )
        return (discounted_count + self.pull(context, word)) / (
            self.prior.strength + self.customers[context]
        )

    def move(self, context, word, delta):
        sizes = self.sizes[context, word]
        seating_weights = [size - self.prior.discount for size in sizes] + [
            self.pull(context, word)
        ]
        weights = seating_weights if delta > 0 else sizes
        (table,) = self.rng.choices(range(len(weights)), weights)
        previous_table_count = len(sizes)
        sizes.append(0)
        sizes[table] += delta
        sizes[:] = filter(None, sizes)
        self.customers[context] += delta
        if len(sizes) != previous_table_count:
            self.tables[context] += delta
            if context:
                self.move(context[1:], word, delta)


def events(text, order):
    tokens = ["<start>"] * (order - 1) + tokenize(text) + [END_TOKEN]
    return [
        (tuple(tokens[i - order + 1 : i]), tokens[i])
        for i in range(order - 1, len(tokens))
    ]


def generate_markov_text(rng):
    """Generate text from a second-order Markov chain."""
    word_ids = [0, 0]
    for _ in range(rng.randrange(10, 40)):
        candidates = [
            int(rng.paretovariate(0.8)),
            word_ids[-1] * 7 + 1,
            sum(word_ids[-2:]) + 2,
        ]
        word_ids.append(rng.choice(candidates) % len(VOCABULARY))
    return " ".join(VOCABULARY[word_id] for word_id in word_ids[2:])


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so a few kilobytes span multiple blocks, shards and sampling rounds."""
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(tallies, "SHARD_BYTES", 4000)
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 500)


@pytest.mark.parametrize("weight", [0.01, 1.0, 30.0, 3000.0])
@pytest.mark.parametrize("customers", [2, 7, MAX_TABULATED_CUSTOMERS + 1, 1500])
def test_sampled_table_counts_follow_conditional_distribution(customers, weight):
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling(0.8, 1500)[
        customers, table_counts
    ] + table_counts * np.log(weight)
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    std = np.sqrt(probabilities @ (table_counts - mean) ** 2)
    inputs = (np.full(20_000, float(value)) for value in (customers, weight))
    samples = sample_table_counts(*inputs, 0.8, np.random.default_rng(1))
    assert 1 <= samples.min() and samples.max() <= customers
    assert abs(samples.mean() - mean) < 0.1 * std + 0.01
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.02)


def test_stirling_numbers_equal_sum_over_seating_arrangements():
    one_table = (1 - 0.3) * (2 - 0.3)
    two_tables = 3 * (1 - 0.3)
    assert np.exp(log_stirling(0.3, 3)[3]) == pytest.approx(
        [0, one_table, two_tables, 1]
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_serial_gibbs_sampler(spark, small_blocks, order):
    rng, prior = Random(order), Prior(order)
    train_texts, held_out_texts = (
        [generate_markov_text(rng) for _ in range(count)] for count in (150, 60)
    )
    model = fit_pitman_yor(documents(spark, enumerate(train_texts)), prior)

    train_events = [event for text in train_texts for event in events(text, order)]
    train_vocabulary = {word for _, word in train_events}
    sampler = ChineseRestaurantFranchise(prior, len(train_vocabulary) + 1, rng)
    texts = held_out_texts + train_texts
    probabilities = []
    for sweep in range(14):
        for event in train_events:
            for delta in (-1, 1) if sweep else (1,):
                sampler.move(*event, delta)
        probabilities.append(
            [sampler.probability(*e) for text in texts for e in events(text, order)]
        )
    offsets = lengths_to_offsets([len(events(text, order)) for text in texts])
    expected = row_sums(np.log10(np.mean(probabilities[6:], axis=0)), offsets)

    scored_df = model.score(documents(spark, enumerate(texts))).select(
        "doc_id", "score", "base_score"
    )
    _, scores, base_scores = np.array(sorted(collect_rows(scored_df))).T
    # Per-document scores are noisy with only three samples; summing them averages out the noise.
    assert scores == pytest.approx(expected, rel=0.05, abs=1)
    for split in (slice(None, len(held_out_texts)), slice(len(held_out_texts), None)):
        assert scores[split].sum() == pytest.approx(expected[split].sum(), rel=0.005)
        assert scores[split].sum() > 0.85 * base_scores[split].sum()


def test_counts_are_exact_on_edge_cases(spark, small_blocks):
    rng = Random(5)
    train_rows = [*EDGE_CASE_ROWS, (1, "The the THE É é"), (2, "hot pair " * 20_000)]
    rows = [
        *train_rows,
        (3, "the É unseen hot"),
        *((i, generate_markov_text(rng)) for i in range(10, 30)),
    ]
    counts = Counter(
        word for _, text in train_rows for word in [*tokenize(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[word] for word in [*tokenize(text), END_TOKEN]]
        base_score = sum(
            log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                round(base_score, 5),
                True,
            )
        )

    model = fit_pitman_yor(documents(spark, train_rows), burn_in=0, samples=1)
    valid_score_expr = "score < 0 and abs(log10(perplexity) * n_tokens + score) < 1e-6"
    result_df = model.score(documents(spark, rows))
    assert model.train_tokens == counts.total()
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "n_tokens", "n_known", "round(base_score, 5)", valid_score_expr
        ),
        expected,
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_pitman_yor(documents(spark, []), burn_in=0, samples=1)
    assert model.score(documents(spark, [])).count() == 0
    assert_same_rows(
        model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
