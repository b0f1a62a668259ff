"""Test joins and running totals on skewed data where one key holds a third of the rows."""

from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from ledgerspark.analytics.activity import build_account_statements
from ledgerspark.analytics.network import find_same_day_cycles
from ledgerspark.operators.legs import Valuation
from ledgerspark.operators.running import RunningTotal, running_totals
from ledgerspark.operators.skew import detect_salting, skew_join
from ledgerspark.queries.common import JANUARY
from ledgerspark.session import settings
from ledgerspark.sources.ledger import Ledger
from tests.support.frames import assert_same_rows, create_df, collect_rows

NUM_ROWS = 60_000
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "24"}


def max_task_row_fraction(df):
    """Return the largest fraction of rows handled by a single task in the final stage."""
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def facts(spark):
    return spark.range(0, NUM_ROWS, 1, 24).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 5000, 1)) as key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, facts, how):
    lookup_df = spark.range(0, 4000).selectExpr("id div 2 as key", "id as value")
    assert_same_rows(
        skew_join(facts, lookup_df, ["key"], 4000, how),
        facts.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, as_if_large, facts
):
    lookup_df = spark.range(0, 5000).selectExpr("id as key", "-id as value")
    with settings(spark, MANY_PARTITIONS_CONF):
        assert max_task_row_fraction(facts.join(lookup_df, "key")) > 1 / 3
        assert max_task_row_fraction(skew_join(facts, lookup_df, ["key"], 5000)) < 1 / 8


@pytest.mark.parametrize(
    ("rows", "extra_bytes", "is_broadcast"),
    [(5000, 0, True), (50_000, 0, False), (5000, 400, False)],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, facts, capsys, rows, extra_bytes, is_broadcast
):
    lookup_df = (
        spark.range(0, 10**7)
        .selectExpr("id as key", "-id as value")
        .filter("key % 2000 = 0")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        skew_join(facts, lookup_df, ["key"], rows, extra_bytes=extra_bytes).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.fixture
def searches(monkeypatch):
    """Capture the optimized plan of each DataFrame scanned for hot keys."""
    plans = []
    original_freq_items = DataFrame.freqItems

    def spy_freq_items(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_freq_items(df, *args)

    monkeypatch.setattr(DataFrame, "freqItems", spy_freq_items)
    return plans


@pytest.mark.parametrize("value", [Valuation.legs, Valuation.postings])
def test_valuation_detects_hot_keys_once_before_joins(
    spark, data_dir, as_if_large, searches, value
):
    ledger = Ledger.from_folder(spark, data_dir)
    value(Valuation.build(ledger.accounts, ledger.rates), ledger.postings)
    assert len(searches) == 1 and "Join" not in searches[0]


def test_cycle_search_detects_hot_keys_once_before_joins(
    spark, data_dir, as_if_large, searches
):
    find_same_day_cycles(Ledger.from_folder(spark, data_dir).postings)
    assert len(searches) == 1 and "Join" not in searches[0]


def test_statements_detect_hot_keys_once_before_joins(
    spark, data_dir, as_if_large, searches
):
    ledger = Ledger.from_folder(spark, data_dir)
    build_account_statements(
        ledger.postings, ledger.accounts, ledger.snapshots, JANUARY
    )
    assert len(searches) == 1 and "Join" not in searches[0]


@pytest.fixture
def data(spark):
    rng = Random(5)
    amounts = [None, Decimal("0.0000000001"), Decimal("-123456789012345678.9012345678")]
    rows = [
        (
            rng.choice([None, 1, 1, rng.randint(2, 300)]),
            rng.choice([None, 1, 2]),
            rng.choice(amounts),
            1,
        )
        for _ in range(5_000)
    ]
    return create_df(
        spark, {"a": "int", "b": "int", "amount": "decimal(38,10)", "one": "int"}, rows
    )


def test_running_totals_match_window_functions(as_if_large, data):
    totals = {
        "overall": RunningTotal("one"),
        "in_a": RunningTotal("one", within=("a",)),
        "in_b": RunningTotal("amount", within=("a", "b")),
    }
    numbered_df = data.selectExpr(
        "*",
        "row_number() over (order by a nulls last, b nulls last, amount nulls last) as overall",
    )
    expected_df = numbered_df.selectExpr(
        "*",
        "sum(one) over (partition by a order by overall)",
        "nvl(sum(amount) over (partition by a, b order by overall), 0)",
    )
    assert_same_rows(running_totals(data, ["a", "b", "amount"], totals), expected_df)


@pytest.mark.parametrize("is_large", ["a = 1", "a is null", "false"])
def test_processing_small_groups_separately_preserves_totals(
    as_if_large, data, is_large
):
    order_cols = ["a", "b", "amount"]
    totals = {
        "in_b": RunningTotal("amount", ("a", "b")),
        "in_a": RunningTotal("one", ("a",)),
    }
    expected_df = running_totals(data, order_cols, totals)
    actual_df = running_totals(data, order_cols, totals, F.expr(is_large))
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_global_running_total_rejects_large_group_predicate(facts):
    with pytest.raises(ValueError, match="over all rows"):
        running_totals(facts, ["key"], {"line": RunningTotal("key")}, F.expr("key = 7"))


def test_running_totals_distribute_identical_rows_across_partitions(
    spark, as_if_large, facts
):
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = running_totals(
            facts.withColumn("one", F.lit(1)),
            ["key"],
            {"line": RunningTotal("one", ("key",))},
        )
        row_numbers = sorted(
            number for _, _, number in collect_rows(numbered_df.filter("key = 7"))
        )
        assert row_numbers == list(range(1, facts.filter("key = 7").count() + 1))
        assert max_task_row_fraction(numbered_df) < 1 / 5


def test_running_total_group_keys_must_be_leading_order_columns(facts):
    with pytest.raises(ValueError, match="leading order columns"):
        running_totals(facts, ["key"], {"line": RunningTotal("key", within=("other",))})


def test_key_is_replicated_in_proportion_to_its_share_of_fact_rows(spark, facts):
    with settings(spark, MANY_PARTITIONS_CONF):
        replicated_df = detect_salting(facts, ["key"]).replicate(
            spark.range(5000).toDF("key")
        )
    replica_counts = Counter(key for key, _ in collect_rows(replicated_df))
    assert replica_counts == dict.fromkeys(range(5000), 1) | {7: 33}
