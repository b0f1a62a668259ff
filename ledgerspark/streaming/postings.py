"""Deduplication, validation and monitoring of a posting feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerspark.functions.money import total
from ledgerspark.operators.legs import DEBIT, SIDES, Valuation
from ledgerspark.operators.lookups import AccountLookup
from ledgerspark.schemas import POSTINGS, ROUBLE_TYPE, TIMED_POSTINGS
from ledgerspark.session import ROCKSDB_STATE_STORE_CONF
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.accounts import prune_account_lookup
from ledgerspark.streaming.sinks import (
    LIVE,
    LiveSpec,
    LiveTable,
    build_foreach_batch_writer,
)

ACCEPTED = "accepted"

DISTINCT_POSTINGS = LiveSpec(LIVE, "distinct_postings", POSTINGS.columns)
ACCEPTED_POSTINGS = LiveSpec(LIVE, "accepted_postings", TIMED_POSTINGS.columns)
QUARANTINED_POSTINGS = LiveSpec(
    LIVE, "quarantined_postings", {**TIMED_POSTINGS.columns, "outcome": "string"}
)

HOURLY_VOLUME = LiveSpec(
    LIVE,
    "hourly_volume",
    {
        "hour_start": "timestamp_ntz",
        "postings": "bigint",
        "back_dated": "bigint",
        "oldest_oper_date": "date",
        "debet_rub": ROUBLE_TYPE,
    },
    key=("hour_start",),
    aggregates=(("oldest_oper_date", "min"),),
)


def distinct_postings(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate postings, appending the first occurrence of each to ``DISTINCT_POSTINGS``.

    Duplicates can arrive at any time, so the state retains every posting. In return, the cost of a
    batch depends only on its size. Uses the on-disk RocksDB state store unless the session has
    already configured one.
    """
    for name, value in ROCKSDB_STATE_STORE_CONF.items():
        warehouse.spark.conf.set(name, warehouse.spark.conf.get(name, value))
    table = LiveTable(warehouse, DISTINCT_POSTINGS)
    # Unlike streaming dropDuplicates, an aggregation combines duplicates before the shuffle. In a
    # stream, current_timestamp is the batch timestamp, which stays the same on a retry.
    aggregated_df = (
        feed.withColumn("batch_time", F.current_timestamp())
        .groupBy(*POSTINGS.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )

    def append_new(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_df.filter("first_seen = last_seen"), batch_id)

    return build_foreach_batch_writer(
        aggregated_df, warehouse, table.spec.name, append_new
    ).outputMode("update")


def with_validation_outcome(postings: DataFrame, accounts: AccountLookup) -> DataFrame:
    """Add an ``outcome`` column with the first failed validation rule, or ``accepted``."""
    outcome_expr = f"""case
        when oper_date is null then 'no_date'
        when credit_account_rk is null or debet_account_rk is null then 'no_account'
        when credit_amount is null or debet_amount is null then 'no_amount'
        when credit_sign is null or debet_sign is null then 'not_in_force'
        else '{ACCEPTED}'
    end as outcome"""
    enriched_df = accounts.attach(postings, prefixes=[f"{side}_" for side in SIDES])
    return enriched_df.selectExpr(*postings.columns, outcome_expr)


def validate_postings(
    feed: DataFrame, warehouse: Warehouse, ledger: Ledger
) -> DataStreamWriter:
    """Append every posting to either ``ACCEPTED_POSTINGS`` or ``QUARANTINED_POSTINGS``."""
    accounts = AccountLookup.build(ledger.accounts, ["sign"])

    def route_batch(postings: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(
            with_validation_outcome(postings, prune_account_lookup(postings, accounts))
        )
        is_valid = F.col("outcome") == ACCEPTED
        LiveTable(warehouse, ACCEPTED_POSTINGS).add(
            validated_df.filter(is_valid), batch_id
        )
        LiveTable(warehouse, QUARANTINED_POSTINGS).add(
            validated_df.filter(~is_valid), batch_id
        )

    return build_foreach_batch_writer(
        feed, warehouse, "posting_validation", route_batch
    )


def count_validation_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count accepted and quarantined postings by date and outcome."""
    accepted = (
        LiveTable(warehouse, ACCEPTED_POSTINGS)
        .read()
        .withColumn("outcome", F.lit(ACCEPTED))
    )
    return (
        accepted.unionByName(LiveTable(warehouse, QUARANTINED_POSTINGS).read())
        .groupBy("oper_date", "outcome")
        .agg(F.expr("count(1) as postings"))
    )


def hourly_volume(postings: DataFrame, valuation: Valuation) -> DataFrame:
    """Aggregate posting counts, back-dated counts and rouble debit totals by hour of entry."""
    has_debit_leg = "oper_date is not null and debet_account_rk is not null"
    return (
        valuation.postings(postings.filter("entered_at is not null"), [DEBIT])
        .groupBy(F.window("entered_at", "1 hour").start.alias("hour_start"))
        .agg(
            F.expr("count(1) as postings"),
            F.expr("count_if(oper_date < cast(entered_at as date)) as back_dated"),
            F.expr("min(oper_date) as oldest_oper_date"),
            F.expr(f"{total('debet_amount_rub', has_debit_leg)} as debet_rub"),
        )
    )


def monitor_volume(
    feed: DataFrame, warehouse: Warehouse, ledger: Ledger
) -> DataStreamWriter:
    """Maintain ``HOURLY_VOLUME``."""
    table = LiveTable(warehouse, HOURLY_VOLUME)
    valuation = Valuation.build(ledger.accounts, ledger.rates)

    def process_batch(postings: DataFrame, batch_id: int) -> None:
        batch_valuation = Valuation(
            prune_account_lookup(postings, valuation.accounts), valuation.rates
        )
        table.add(hourly_volume(postings, batch_valuation), batch_id)

    return build_foreach_batch_writer(feed, warehouse, table.spec.name, process_batch)
