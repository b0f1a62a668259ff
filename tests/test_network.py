"""Test graph analyses against Python reference implementations, including extremely long chains."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from ledgerspark.analytics import network
from ledgerspark.operators import graphs
from ledgerspark.queries import network as queries
from ledgerspark.queries.shared_sql import WITH_LEGS
from ledgerspark.schemas import POSTINGS
from ledgerspark.session import settings
from tests.support.frames import assert_same_rows, create_df, jan, collect_rows
from tests.support.work import count_shuffled_rows


def transfers(spark, rows):
    """Create a postings DataFrame from (day, payer, payee) tuples."""
    return create_df(
        spark, POSTINGS, [(day, payee, payer, 1, 1) for day, payer, payee in rows]
    )


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited, rows = set(neighbours) - {None}, []
    while unvisited:
        component = [unvisited.pop()]
        for vertex in component:
            component += neighbours[vertex] & unvisited
            unvisited -= neighbours[vertex]
        component_id = min(component)
        rows += [(vertex, component_id, len(component)) for vertex in component]
    return rows


@pytest.fixture
def small_slices(monkeypatch, as_if_large):
    monkeypatch.setattr(graphs, "MIN_SLICE_LINKS", 40)
    monkeypatch.setattr(graphs, "MAX_SLICE_LINKS", 400)


def test_ledger_components_match_reference(spark, data_dir, duck):
    edges = duck.sql(
        "select debet_account_rk, credit_account_rk from ft_posting_f"
    ).fetchall()
    assert_same_rows(
        queries.account_components(spark, data_dir),
        reference_connected_components(edges),
    )


def test_components_of_long_chains_across_partitions(spark, small_slices):
    rng = Random(6)
    edges = [*pairwise(range(1_500)), *pairwise(rng.sample(range(-2_000, 0), 1_500))]
    edges += [
        (5_000, 5_000),
        (5_001, None),
        (None, None),
        *((9_000, 9_001 + n) for n in range(1_500)),
    ]
    rng.shuffle(edges)
    postings_df = transfers(spark, [(None, *edge) for edge in edges])
    assert_same_rows(
        network.components(postings_df), reference_connected_components(edges)
    )


def test_trace_funds_follows_long_chain_in_chronological_order(spark):
    chain = [(jan(1 + n // 1_000), n, n + 1) for n in range(3_000)]
    postings_df = transfers(
        spark, [*chain, (jan(2), 3_000, 3_001), (jan(9), 0, 2_000), (jan(9), 5, 0)]
    )
    known_accounts_df = spark.range(1, 3_002).toDF("account_rk")
    expected = [(payee, day, payee in (1, 2_000)) for day, _, payee in chain]
    assert_same_rows(network.trace_funds(postings_df, known_accounts_df), expected)


def test_map_slices_processes_large_partition_in_bounded_chunks(spark):
    edges_df = spark.range(0, 3_000_000, 1, 1)
    chunk_sizes_df = graphs.map_slices(
        edges_df, lambda ids: ([len(ids)],), "links bigint"
    )
    sizes = [size for (size,) in collect_rows(chunk_sizes_df)]
    assert sum(sizes) == 3_000_000 and max(sizes) < 1_100_000


def test_funds_are_traced_across_partitions(spark, small_slices):
    rng = Random(7)
    rows = [(jan(rng.randint(1, 4)), *rng.sample(range(150), 2)) for _ in range(500)]
    earliest_arrival = dict.fromkeys(range(4), jan(0))
    for _ in rows:
        for day, payer, payee in rows:
            if (
                earliest_arrival.get(payer, jan(9))
                <= day
                < earliest_arrival.get(payee, jan(9))
            ):
                earliest_arrival[payee] = day
    direct_payees = {payee for _, payer, payee in rows if payer < 4}
    assert_same_rows(
        network.trace_funds(
            transfers(spark, rows), spark.range(4, 150).toDF("account_rk")
        ),
        [
            (account, day, account in direct_payees)
            for account, day in earliest_arrival.items()
            if account >= 4
        ],
    )


def test_flow_pagerank_matches_twenty_reference_iterations(spark, data_dir, duck):
    flows = duck.sql(f"""{WITH_LEGS}
        select account_rk, counter_account_rk, cast(sum(amount_rub) as double) from legs
        where side = 'debet' and amount_rub > 0 and account_rk != counter_account_rk group by all
    """).fetchall()
    accounts = {account for flow in flows for account in flow[:2]}
    outflow = Counter()
    for payer, _, amount in flows:
        outflow[payer] += amount
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(scores[account] for account in accounts - outflow.keys())
        contributions = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for payer, payee, amount in flows:
            contributions[payee] += scores[payer] * amount / outflow[payer]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * total
            for account, total in contributions.items()
        }
    actual_scores = dict(collect_rows(queries.account_flow_rank(spark, data_dir)))
    assert actual_scores == pytest.approx(scores, rel=1e-10)


def test_flow_pagerank_iteration_shuffles_far_fewer_rows_than_edges(spark, as_if_large):
    legs_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id div 200 as account_rk",
        "id % 200 as counter_account_rk",
        *[f"1 as {name}" for name in ("amount", "rate", "amount_rub")],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        one_iteration_rows = count_shuffled_rows(
            spark, lambda: network.compute_flow_pagerank(legs_df, iterations=1)
        )
        two_iteration_rows = count_shuffled_rows(
            spark, lambda: network.compute_flow_pagerank(legs_df, iterations=2)
        )
    assert two_iteration_rows - one_iteration_rows < 2_000


def test_flow_pagerank_with_salted_hub(spark, as_if_large):
    legs_df = spark.range(1, 1_000).selectExpr(
        "0L as account_rk",
        "id as counter_account_rk",
        "2 as amount",
        "3 as rate",
        "6 as amount_rub",
    )
    base_score = (0.15 + 0.85 * 0.999) / 1_000
    expected = dict.fromkeys(range(1, 1_000), base_score + 0.85 / 1_000 / 999) | {
        0: base_score
    }
    assert dict(
        collect_rows(network.compute_flow_pagerank(legs_df, iterations=1))
    ) == pytest.approx(expected, rel=1e-12)


def test_finds_cycles_through_clearing_account(spark, as_if_large):
    hub_edges = [(jan(1), *edge) for n in range(1, 30_000) for edge in [(0, n), (n, 0)]]
    postings_df = transfers(
        spark,
        [*hub_edges, (jan(1), 5, 3), (jan(1), 5, 3), (jan(1), 3, 5), (jan(2), 7, 8)],
    )
    assert_same_rows(
        network.find_same_day_cycles(postings_df),
        [(jan(1), 0, 5, 3, 4), (jan(1), 0, 3, 5, 3)],
    )


def test_clearing_account_edges_are_not_replicated(spark, as_if_large):
    hub_edges = [
        (jan(1), *edge) for n in range(2, 2_000) for edge in [(0, n), (n, 0), (1, n)]
    ]
    postings_df = transfers(spark, [*hub_edges, (jan(1), 0, 1)])
    cycles = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: cycles.extend(collect_rows(network.find_same_day_cycles(postings_df))),
    )
    assert_same_rows(cycles, [(jan(1), 0, 1, n, 3) for n in range(2, 2_000)])
    assert shuffled_rows < 10 * len(hub_edges)
