"""Approximate aggregation and machine learning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.analytics import anomalies, models, sketches
from ledgerspark.operators.legs import DEBIT
from ledgerspark.periods import Period
from ledgerspark.queries.common import FEBRUARY, JANUARY, build_valued_legs
from ledgerspark.sources.ledger import Ledger

FORECAST_HORIZON = Period(date(2018, 2, 15), FEBRUARY.end)
FORECAST_TRAINING = Period(JANUARY.start, FORECAST_HORIZON.opening_day)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per ledger account by day, week and month."""
    ledger = Ledger.from_folder(spark, data_dir)
    return sketches.active_accounts(ledger.postings, ledger.accounts)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting amount quantiles per ledger account and side."""
    return sketches.estimate_amount_quantiles(build_valued_legs(spark, data_dir))


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 0.5% of the postings on the debit or credit side."""
    return sketches.find_frequent_accounts(Ledger.from_folder(spark, data_dir).postings)


BUSIEST_ACCOUNTS_SQL = " union all ".join(f"""
    select '{side}' as side, {side}_account_rk as account_rk, count(*) as postings,
           cast(sum(count(*)) over () as bigint) as total_postings
    from ft_posting_f where {side}_account_rk is not null group by {side}_account_rk
    qualify postings * 200 >= total_postings
    """ for side in ("credit", "debet"))


def turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast debit turnover per ledger account for the second half of February."""
    debit_legs_df = build_valued_legs(spark, data_dir, [DEBIT])
    return models.forecast_turnover(debit_legs_df, FORECAST_TRAINING, FORECAST_HORIZON)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by posting frequency and amount."""
    return models.segment_accounts(build_valued_legs(spark, data_dir))


def account_side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of being an asset account from its postings."""
    ledger = Ledger.from_folder(spark, data_dir)
    return models.classify_sides(ledger.postings, ledger.accounts)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's anomaly score from its amount, counterparty and entry time."""
    ledger = Ledger.from_folder(spark, data_dir)
    return anomalies.score_postings(ledger.postings, ledger.accounts, ledger.rates)
