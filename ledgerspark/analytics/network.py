"""Graph analytics on the ledger, with edges from the debited account to the credited account.

Connected components and fund tracing follow paths of any length. One hop per Spark job would make
their runtime proportional to the longest path, so in each iteration every task fully traverses
its own slice of the edges, and Spark shuffles only the results that cross slices.
"""

from contextlib import ExitStack
from functools import partial, reduce
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.graphs import (
    MIN_SLICE_LINKS,
    connected_components,
    map_slices,
    repartition_edges,
)
from ledgerspark.operators.skew import (
    SALT,
    HotKeys,
    Salting,
    detect_salting,
    join_on,
    skew_join,
)
from ledgerspark.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_measured,
    spilled,
)

_UNREACHABLE_DAY = 2**31 - 1

# Larger partitions allow more map-side aggregation of PageRank contributions before the shuffle.
_FLOWS_PER_TASK = 4_000_000


def transfers(postings: DataFrame) -> DataFrame:
    """Return dated, positive postings between different accounts as payer-to-payee edges."""
    return postings.filter(
        "oper_date is not null and debet_account_rk != credit_account_rk and debet_amount > 0"
    ).selectExpr("oper_date", "debet_account_rk as payer", "credit_account_rk as payee")


def components(postings: DataFrame) -> DataFrame:
    """Return the ID (smallest account key) and size of each account's connected component."""
    edges = postings.selectExpr(
        "coalesce(debet_account_rk, credit_account_rk) as one",
        "coalesce(credit_account_rk, debet_account_rk) as other",
    ).filter("one is not null")
    return connected_components(edges).toDF(
        "account_rk", "component_rk", "component_size"
    )


def _find_local_arrivals(edges: DataFrame) -> DataFrame:
    """Return the accounts whose earliest arrival improves within a slice, with the new ``day``."""

    def relax_edges(
        day, payer, payee, payer_reached, payee_reached
    ) -> tuple[np.ndarray, np.ndarray]:
        accounts, endpoint_indices = np.unique(
            np.concatenate([payer, payee]), return_inverse=True
        )
        previous_arrival = np.empty(len(accounts), dtype=day.dtype)
        previous_arrival[endpoint_indices] = np.concatenate(
            [payer_reached, payee_reached]
        )
        arrival = previous_arrival.copy()
        payer, payee = endpoint_indices.reshape(2, -1)
        while (traversable := arrival[payer] <= day).any():
            np.minimum.at(arrival, payee[traversable], day[traversable])
            can_improve = day < arrival[payee]
            day = day[can_improve]
            payer = payer[can_improve]
            payee = payee[can_improve]
        return accounts[arrival < previous_arrival], arrival[arrival < previous_arrival]

    columns = ("day", "payer", "payee", "payer_reached", "payee_reached")
    return map_slices(edges.select(*columns), relax_edges, "account_rk bigint, day int")


def _prune_edges(edges: DataFrame, updates: DataFrame, update_count: int) -> DataFrame:
    """Apply updated arrival days and keep the edges that can still reach their payee earlier."""
    hot_keys = HotKeys(edges, "payer", "payee")
    for endpoint in ("payer", "payee"):
        salting = partial(hot_keys.salting, endpoint)
        edges = (
            skew_join(
                edges,
                updates.toDF(endpoint, "earlier"),
                [endpoint],
                update_count,
                salting=salting,
            )
            .withColumn(f"{endpoint}_reached", F.nvl("earlier", f"{endpoint}_reached"))
            .drop("earlier")
        )
    return edges.filter("day < payee_reached")


def trace_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find the earliest date funds from unknown accounts could have reached each known account.

    Unknown accounts are those missing from the account dimension. Dates along a transfer path
    must be non-decreasing. A transfer is pruned once it no longer precedes its payee's earliest
    known arrival.
    """
    known_accounts, known_count = checkpoint_with_count(
        accounts.select("account_rk").distinct()
    )
    all_edges = transfers(postings).selectExpr(
        "unix_date(oper_date) as day", "payer", "payee"
    )
    hot_keys = HotKeys(all_edges, "payer", "payee")
    salting_fns = {
        endpoint: partial(hot_keys.salting, endpoint) for endpoint in ("payer", "payee")
    }
    payees = known_accounts.toDF("payee")
    edges_to_known = skew_join(
        all_edges, payees, ["payee"], known_count, "semi", salting=salting_fns["payee"]
    )
    payers = known_accounts.selectExpr("account_rk as payer", "true as payer_known")
    edges = (
        skew_join(
            edges_to_known, payers, ["payer"], known_count, salting=salting_fns["payer"]
        )
        .selectExpr(
            "day",
            "payer",
            "payee",
            f"if(payer_known, {_UNREACHABLE_DAY}, day) as payer_reached",
            f"{_UNREACHABLE_DAY} as payee_reached",
        )
        .distinct()
    )
    with ExitStack() as spills:
        edges, initial_count = spills.enter_context(spilled(edges))
        direct_edges = edges.filter(f"payer_reached < {_UNREACHABLE_DAY}")
        arrivals = [
            checkpoint(
                direct_edges.selectExpr("payee as account_rk", "day", "true as direct")
            )
        ]
        edge_count = initial_count
        while edge_count:
            updates = _find_local_arrivals(
                repartition_edges(
                    edges, edge_count, initial_count, "day", "payer", "payee"
                )
            )
            updates, update_count = checkpoint_with_count(
                updates.groupBy("account_rk").agg(F.expr("min(day) as day"))
            )
            if not update_count:
                break
            arrivals.append(updates.withColumn("direct", F.lit(False)))
            # Delete the previous spill as soon as the pruned edges are written.
            with spills.pop_all():
                edges, edge_count = spills.enter_context(
                    spilled(_prune_edges(edges, updates, update_count))
                )

    return (
        reduce(DataFrame.union, arrivals)
        .groupBy("account_rk")
        .agg(
            F.expr("date_from_unix_date(min(day)) as first_reached"),
            F.expr("bool_or(direct) as direct"),
        )
    )


def compute_flow_pagerank(
    debit_legs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over accounts, weighted by the rouble flow between them.

    Each score is the damped sum of incoming contributions plus a uniform base score. The base is
    chosen so that the scores sum to 1, which also redistributes the scores of dangling nodes
    (accounts with no outgoing flows).
    """
    flows, flow_count = checkpoint_with_count(
        debit_legs.filter("amount_rub > 0 and counter_account_rk != account_rk")
        .groupBy("account_rk", F.col("counter_account_rk").alias("payee"))
        .agg(F.expr("sum(double(amount) * double(rate)) as flow"))
    )
    nodes, node_count = checkpoint_with_count(
        flows.selectExpr(
            "stack(2, account_rk, flow, payee, null) as (account_rk, flow)"
        )
        .groupBy("account_rk")
        .agg(F.sum("flow").alias("outflow"))
    )
    scores = nodes.select("account_rk", F.lit(1 / max(node_count, 1)).alias("score"))
    if not node_count:
        return scores

    # Zero-weight self-loops keep accounts with no incoming flows in every iteration's result.
    flows = flows.union(nodes.selectExpr("account_rk", "account_rk", "0D"))
    # Partition the flows once, so each iteration shuffles only the scores and their partial sums.
    parallelism = flows.sparkSession.sparkContext.defaultParallelism
    num_partitions = ceil(
        max(
            flow_count / _FLOWS_PER_TASK, min(flow_count / MIN_SLICE_LINKS, parallelism)
        )
    )
    salting = detect_salting(flows, ["account_rk"])
    join_keys = ["account_rk", SALT]

    def copartition_with_flows(df: DataFrame) -> DataFrame:
        return (
            salting.replicate(df)
            .repartition(num_partitions, *join_keys)
            .hint("shuffle_hash")
        )

    flows = salting.spread(flows).repartition(num_partitions, *join_keys)
    shares = join_on(
        flows, copartition_with_flows(nodes), join_keys, "inner"
    ).selectExpr(*join_keys, "payee", "nvl(flow / outflow, 0) as share")

    shares.persist()
    try:
        # Spark reuses a cached DataFrame's partitioning only after the cache is materialized.
        shares.count()
        for _ in range(iterations):
            contributions = join_on(
                shares, copartition_with_flows(scores), join_keys, "inner"
            ).groupBy("payee")
            received, metrics = checkpoint_measured(
                contributions.agg(
                    F.expr(f"{damping}D * sum(score * share) as received")
                ),
                in_all=F.expr("sum(received)"),
            )
            base_score = (1 - metrics["in_all"]) / node_count
            scores = received.selectExpr(
                "payee as account_rk", f"received + {base_score}D as score"
            )
    finally:
        shares.unpersist()
    return scores


def find_same_day_cycles(postings: DataFrame) -> DataFrame:
    """Find same-day transfer cycles of three accounts, listing the smallest account key first.

    Each cycle is enumerated only from its lowest-degree account, by pairing that account's edges
    to higher-degree neighbours. This bounds the edges paired per account to roughly the square
    root of the edge count, and avoids pairing the neighbours of a hub such as a clearing account.
    """
    daily_transfers = transfers(postings).groupBy("oper_date", "payer", "payee")
    edges, edge_count = checkpoint_with_count(
        daily_transfers.agg(F.expr("count(1) as transfers"))
    )
    degrees, node_count = checkpoint_with_count(
        edges.selectExpr("explode(array(payer, payee)) as account_rk")
        .groupBy("account_rk")
        .count()
    )
    edges_with_degrees = edges
    hot_keys = HotKeys(edges, "payer", "payee")
    for endpoint in ("payer", "payee"):
        endpoint_degrees = degrees.toDF(endpoint, f"{endpoint}_links")
        salting = partial(hot_keys.salting, endpoint)
        edges_with_degrees = skew_join(
            edges_with_degrees,
            endpoint_degrees,
            [endpoint],
            node_count,
            "inner",
            salting=salting,
        )
    to_higher_degree = F.expr("(payer_links, payer) < (payee_links, payee)")

    out_edges = edges_with_degrees.filter(to_higher_degree).selectExpr(
        "oper_date", "payer as start", "payee as payer", "transfers as leaving"
    )
    in_edges = edges_with_degrees.filter(~to_higher_degree).selectExpr(
        "oper_date", "payee as start", "payer as payee", "transfers as returning"
    )
    candidate_cycles = out_edges.join(in_edges, ["oper_date", "start"])

    # The number of cycles an edge closes is bounded by its payer's in-degree and its payee's
    # out-degree. Only an edge between two hot accounts can therefore be a hot key and need
    # replication, which avoids computing the candidate cycles just to detect skew.
    def salting() -> Salting:
        incoming = hot_keys.salting("payee", "payer")
        outgoing = hot_keys.salting("payer", "payee")
        return Salting(F.least(incoming.ways, outgoing.ways))

    join_keys = ["oper_date", "payer", "payee"]
    cycles = skew_join(
        candidate_cycles, edges, join_keys, edge_count, "inner", salting=salting
    )
    canonical_rotation = """array_min(array(
        array(start, payer, payee), array(payer, payee, start), array(payee, start, payer)
    ))"""
    return cycles.withColumn("circle", F.expr(canonical_rotation)).selectExpr(
        "oper_date",
        "circle[0] as first_rk",
        "circle[1] as second_rk",
        "circle[2] as third_rk",
        "leaving + transfers + returning as transfers",
    )
