"""Tests for sketch error bounds and model performance on held-out data."""

from datetime import datetime, timedelta
from math import ceil, floor
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.analytics import anomalies, models, sketches
from ledgerspark.functions.accounting import ASSET, LIABILITY
from ledgerspark.operators.legs import DEBIT
from ledgerspark.queries import estimates
from ledgerspark.queries.common import build_valued_legs
from ledgerspark.queries.shared_sql import WITH_LEGS
from ledgerspark.schemas import ACCOUNTS, RATES, TIMED_POSTINGS
from ledgerspark.sources.ledger import Ledger
from ledgerspark.sources.tables import empty_table
from tests.support.frames import assert_same_rows, create_df, jan, collect_rows


@pytest.fixture(scope="module")
def larger_dir(test_data):
    """Return the path of a dataset with enough postings to evaluate a model."""
    return str(test_data / "sf0.01")


def test_active_accounts(spark, data_dir, duck):
    exact = duck.sql(f"""{WITH_LEGS}
        select grain, cast(date_trunc(grain, oper_date) as date), ledger_account,
               count(*), count(distinct account_rk)
        from (select *, unnest(['day', 'week', 'month']) as grain from legs) group by all
    """).fetchall()
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_active_accounts(spark, data_dir))
    }
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )


def test_active_accounts_at_high_cardinality(spark):
    postings = spark.range(200_000).selectExpr(
        "date'2018-01-01' + int(id % 4) as oper_date",
        "id div 2 as credit_account_rk",
        "0L as debet_account_rk",
        "1 as credit_amount",
        "1 as debet_amount",
    )
    counts = sketches.active_accounts(postings, empty_table(spark, ACCOUNTS)).select(
        "active_accounts"
    )
    assert sorted(n for (n,) in collect_rows(counts)) == pytest.approx(
        [50_000] * 4 + [100_000] * 2, rel=0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, duck):
    groups = duck.sql(f"""{WITH_LEGS}
        select ledger_account, side, list(amount_rub order by amount_rub)
        from legs where amount_rub is not null group by all
    """).fetchall()
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_amount_quantiles(spark, data_dir))
    }
    assert len(estimated) == len(groups)
    for *group_key, values in groups:
        leg_count, *quantiles = estimated[tuple(group_key)]
        assert leg_count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(floor((probability - 0.005) * leg_count), 1)
            high = min(ceil((probability + 0.005) * leg_count) + 1, leg_count)
            assert float(values[low - 1]) <= estimate <= float(values[high - 1])


def test_forecast_reports_exact_actuals_and_baselines(spark, data_dir, duck):
    training = estimates.FORECAST_TRAINING.days()
    horizon = estimates.FORECAST_HORIZON.days()
    rows = duck.sql(f"""{WITH_LEGS}
        select ledger_account, oper_date, coalesce(sum(amount_rub), 0)
        from legs where side = 'debet' and ledger_account is not null group by all
    """).fetchall()
    turnover = {(ledger, day): amount for ledger, day, amount in rows}
    expected = [
        (
            ledger,
            day,
            turnover.get((ledger, day), 0),
            sorted(
                turnover.get((ledger, training_day), 0) for training_day in training
            )[22],
        )
        for ledger in {ledger for ledger, day in turnover if day in training}
        for day in horizon
    ]
    forecast = collect_rows(estimates.turnover_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in forecast], expected)
    assert all(0 <= row[4] < float("inf") for row in forecast)


def test_forecast_beats_baseline_without_data_leakage(spark, larger_dir):
    forecast = collect_rows(estimates.turnover_forecast(spark, larger_dir))
    actual, baseline, predicted = np.array([row[2:] for row in forecast], dtype=float).T
    assert abs(actual - predicted).sum() < abs(actual - baseline).sum()

    train = build_valued_legs(spark, larger_dir, [DEBIT]).where(
        F.col("oper_date") <= estimates.FORECAST_TRAINING.end
    )
    refit = models.forecast_turnover(
        train, estimates.FORECAST_TRAINING, estimates.FORECAST_HORIZON
    )
    assert_same_rows(refit.drop("actual_rub"), [row[:2] + row[3:] for row in forecast])


def test_segments_are_compact_and_independent_of_row_order(spark, data_dir, duck):
    segmented = sorted(collect_rows(estimates.account_segments(spark, data_dir)))
    expected = duck.sql(f"""{WITH_LEGS}
        select ln(1 + count_if(side = 'debet')), ln(1 + count_if(side = 'credit')),
               ln(1 + coalesce(avg(abs(amount_rub)), 0))
        from legs group by account_rk order by account_rk
    """).fetchall()
    features = np.array([row[1:4] for row in segmented])
    segments = np.array([row[4] for row in segmented])
    assert features == pytest.approx(np.array(expected))
    assert set(segments) == set(range(8))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()

    shuffled = build_valued_legs(spark, data_dir).repartition(5, "counter_account_rk")
    assert sorted(collect_rows(models.segment_accounts(shuffled))) == segmented


def area_under_curve(scores, is_positive):
    margins = scores[is_positive][:, None] - scores[~is_positive]
    return (np.sign(margins).mean() + 1) / 2


def test_side_classifier_generalizes_to_holdout_accounts(spark, larger_dir):
    ledger = Ledger.from_folder(spark, larger_dir)
    classified = (
        estimates.account_side_classifier(spark, larger_dir).toArrow().to_pandas()
    )
    assert set(classified.split) == {"train", "test", "unlabelled"}
    assert (
        (classified.predicted_side == ASSET) == (classified.asset_probability >= 0.5)
    ).all()

    holdout = classified[classified.split == "test"].set_index("account_rk")
    postings = ledger.postings.toArrow().to_pandas()
    debits, credits = (
        postings[name].value_counts().reindex(holdout.index, fill_value=0).to_numpy()
        for name in ("debet_account_rk", "credit_account_rk")
    )
    is_asset = (holdout.known_side == ASSET).to_numpy()
    baseline_auc = area_under_curve(debits / (debits + credits), is_asset)
    assert (
        area_under_curve(holdout.asset_probability.to_numpy(), is_asset)
        >= baseline_auc - 0.02
    )

    relabelled = F.expr(
        f"if(account_rk % {models.HOLDOUT_MODULUS} = 0, '{ASSET}', char_type)"
    )
    refit = models.classify_sides(
        ledger.postings, ledger.accounts.withColumn("char_type", relabelled)
    )
    assert_same_rows(
        refit.select("account_rk", "asset_probability"),
        zip(classified.account_rk, classified.asset_probability, strict=True),
    )


def test_side_classifier_returns_neutral_probability_with_single_class(spark, data_dir):
    ledger = Ledger.from_folder(spark, data_dir)
    single_class_accounts = ledger.accounts.withColumn("char_type", F.lit(LIABILITY))
    classified = models.classify_sides(ledger.postings, single_class_accounts)
    assert_same_rows(
        classified.select("asset_probability", "predicted_side").distinct(),
        [(0.5, ASSET)],
    )


def test_every_posting_gets_a_finite_anomaly_score(spark, data_dir):
    scored = estimates.posting_anomaly_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scored.select(list(TIMED_POSTINGS.columns)),
        Ledger.from_folder(spark, data_dir).postings,
    )
    assert all(0 <= score < 1_000 for score in scored["score"].to_pylist())


def test_injected_anomalies_get_highest_scores(spark):
    rng, noon = Random(8), datetime(2018, 1, 9, 12)
    inliers = [
        (jan(9), 10 + n % 4, n % 4, *[rng.randint(50, 200)] * 2, noon)
        for n in range(800)
    ]
    outliers = {
        "amount": (jan(9), 10, 0, 90_000_000, 90_000_000, noon),
        "counterparty": (jan(9), 12, 1, 100, 100, noon),
        "timing": (jan(9), 13, 3, 100, 100, noon + timedelta(days=20, hours=14)),
    }
    postings = create_df(spark, TIMED_POSTINGS, [*inliers, *outliers.values()])
    scored = anomalies.score_postings(
        postings, empty_table(spark, ACCOUNTS), empty_table(spark, RATES)
    )
    assert_same_rows(
        scored.orderBy(F.desc("score"))
        .limit(3)
        .select("main_reason", *TIMED_POSTINGS.columns),
        [(reason, *row) for reason, row in outliers.items()],
    )
