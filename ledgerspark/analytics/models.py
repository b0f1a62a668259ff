"""Forecasting, clustering and classification models trained on account postings."""

from math import log, log2, sqrt
from statistics import median

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.accounting import ASSET, LIABILITY
from ledgerspark.functions.money import total
from ledgerspark.operators.legs import CREDIT, DEBIT, explode_posting_legs
from ledgerspark.periods import Period, filter_by_period
from ledgerspark.schemas import ACCOUNTS
from ledgerspark.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_measured,
)

# Weekdays are bucketed by posting volume on a log scale with this base.
_VOLUME_STEP = 1.5

SEGMENT_FEATURES = ("log_debits", "log_credits", "log_size")
_CELLS_PER_STDDEV = 32
_GRID_PARTITIONS = 8
_SEED = 101

# Every fifth account is held out from the side classifier's training set.
HOLDOUT_MODULUS = 5


def _classify_weekdays(daily_turnover: DataFrame, training_period: Period) -> list[int]:
    """Return each weekday's log-scale volume bucket relative to the median, Monday first."""
    legs_by_date = dict(
        filter_by_period(daily_turnover, "on_date", training_period)
        .groupBy("on_date")
        .sum("legs")
        .collect()
    )
    volumes = [
        1
        + median(
            [
                legs_by_date.get(day, 0)
                for day in training_period.days()
                if day.weekday() == weekday
            ]
            or [0]
        )
        for weekday in range(7)
    ]
    return [round(log(volume / median(volumes), _VOLUME_STEP)) for volume in volumes]


def forecast_turnover(
    debit_legs: DataFrame, training_period: Period, horizon: Period
) -> DataFrame:
    """Forecast each ledger account's daily debit turnover, with actuals and a baseline.

    Weekdays are bucketed by bank-wide posting volume. The forecast is the ledger account's median
    over the training days in the same bucket; a mean would be dominated by outlier postings.
    The baseline is its median over all training days. Days without a leg count as 0.
    """
    full_period = Period(
        min(training_period.start, horizon.start), max(training_period.end, horizon.end)
    )
    daily_turnover = checkpoint(
        filter_by_period(
            debit_legs.filter("ledger_account is not null"), "oper_date", full_period
        )
        .groupBy("ledger_account", F.col("oper_date").alias("on_date"))
        .agg(F.expr("count(1) as legs"), F.expr(f"{total('amount_rub')} as actual_rub"))
    )
    day_class = F.get(
        F.lit(_classify_weekdays(daily_turnover, training_period)), F.weekday("on_date")
    )
    active_accounts = (
        filter_by_period(daily_turnover, "on_date", training_period)
        .select("ledger_account")
        .distinct()
    )

    def build_daily_series(period: Period) -> DataFrame:
        date_spine = active_accounts.withColumn("on_date", period.each_day())
        return date_spine.join(
            daily_turnover, ["ledger_account", "on_date"], "left"
        ).withColumns(
            {"actual_rub": F.expr("nvl(actual_rub, 0)"), "day_class": day_class}
        )

    # A ledger account's history holds only one value per training day.
    histories = (
        build_daily_series(training_period)
        .groupBy("ledger_account")
        .agg(
            F.expr("sort_array(collect_list(struct(actual_rub, day_class))) as history")
        )
    )
    return (
        build_daily_series(horizon)
        .join(histories, "ledger_account")
        .withColumn(
            "alike", F.expr("filter(history, past -> past.day_class = day_class)")
        )
        .withColumn(
            "baseline_rub", F.expr("history[(size(history) - 1) >> 1].actual_rub")
        )
        .selectExpr(
            "ledger_account",
            "on_date",
            "actual_rub",
            "baseline_rub",
            """greatest(0D, cast(
                coalesce(get(alike, (size(alike) - 1) >> 1).actual_rub, baseline_rub) as double
            )) as forecast_rub""",
        )
    )


def _squared_distance(centre: list[float]) -> Column:
    coordinates = zip(SEGMENT_FEATURES, centre, strict=True)
    return F.expr(
        " + ".join(f"pow({name} - {value}D, 2)" for name, value in coordinates)
    )


def segment_accounts(legs: DataFrame, num_segments: int = 8) -> DataFrame:
    """Cluster accounts by debit count, credit count and mean posting amount.

    K-means runs on a fine grid with cells weighted by account count. The grid is much smaller than
    the account set and is independent of row order, so results are reproducible. Segments are
    numbered in ascending order of posting amount.
    """
    mean_amount = "try_divide(cast(sum(abs(amount_rub)) as double), count(amount_rub))"
    features, metrics = checkpoint_measured(
        legs.groupBy("account_rk").agg(
            F.expr(f"log1p(count_if(side = '{DEBIT}')) as log_debits"),
            F.expr(f"log1p(count_if(side = '{CREDIT}')) as log_credits"),
            F.expr(f"log1p(nvl({mean_amount}, 0)) as log_size"),
        ),
        variance=F.expr(" + ".join(f"var_pop({name})" for name in SEGMENT_FEATURES)),
    )
    # Round to a power of two so that floating-point noise in the variance cannot shift the grid.
    cell_size = 2.0 ** round(log2(sqrt(metrics["variance"] or 1) / _CELLS_PER_STDDEV))
    cell = F.array(
        *[F.rint(F.col(name) / cell_size) * cell_size for name in SEGMENT_FEATURES]
    )
    grid, num_cells = checkpoint_with_count(
        features.groupBy(cell.alias("cell"))
        .count()
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
    )
    if num_cells < 2:
        return features.withColumn("segment", F.lit(0))

    kmeans = KMeans(
        k=num_segments, weightCol="count", seed=_SEED, maxIter=100, tol=cell_size / 4
    )
    model = kmeans.fit(grid.withColumn("features", array_to_vector("cell")))
    centres = sorted(
        (centre.tolist() for centre in model.clusterCenters()),
        key=lambda coords: coords[::-1],
    )
    distances = F.array(*map(_squared_distance, centres))
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return features.withColumn("segment", nearest_index.cast("int"))


def _build_account_features(postings: DataFrame) -> DataFrame:
    """Build each account's ``features``: debit/credit imbalance by count and amount, and volume."""
    account_stats = (
        explode_posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            F.expr(f"count_if(side = '{DEBIT}') as debits"),
            F.expr(f"count_if(side = '{CREDIT}') as credits"),
            F.expr(
                f"sum(if(side = '{DEBIT}', abs(cast(amount as double)), 0)) as debited"
            ),
            F.expr("sum(abs(cast(amount as double))) as moved"),
        )
    )
    features = """array(
        debits / (debits + credits),
        (debits + 2) / (debits + credits + 4),
        tanh((debits - credits) / sqrt(debits + credits) / 2),
        coalesce(try_divide(debited, moved), 0.5),
        ln(debits + credits)
    )"""
    return account_stats.selectExpr("account_rk", f"{features} as features")


def classify_sides(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate each account's probability of being an asset from its postings.

    A logistic regression is fitted on the ``train`` split, with ``test`` held out for evaluation.
    It also predicts a side for ``unlabelled`` accounts, whose side is missing or misspelled.
    """
    latest_side = F.max_by("char_type", ACCOUNTS.start)
    labels = accounts.groupBy("account_rk").agg(
        F.when(latest_side.isin(ASSET, LIABILITY), latest_side).alias("known_side")
    )
    split = f"""case
        when known_side is null then 'unlabelled'
        when account_rk % {HOLDOUT_MODULUS} = 0 then 'test'
        else 'train'
    end"""
    examples, metrics = checkpoint_measured(
        labels.join(_build_account_features(postings), "account_rk").withColumn(
            "split", F.expr(split)
        ),
        sides=F.expr("size(collect_set(if(split = 'train', known_side, null)))"),
    )

    probability = F.lit(0.5)
    if metrics["sides"] == 2:
        training_data = examples.filter("split = 'train'").select(
            array_to_vector("features").alias("features"),
            (F.col("known_side") == ASSET).cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, maxIter=30).fit(training_data)
        terms = [
            f"{weight}D * features[{index}]"
            for index, weight in enumerate(model.coefficients)
        ]
        log_odds = F.expr(" + ".join([f"{model.intercept}D", *terms]))
        # Round to six decimals to hide noise from summing gradients in nondeterministic order.
        probability = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return examples.select(
        "account_rk",
        "known_side",
        "split",
        probability.alias("asset_probability"),
        F.when(probability >= 0.5, ASSET).otherwise(LIABILITY).alias("predicted_side"),
    )
