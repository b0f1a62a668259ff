"""Anomaly scoring of postings against the history of their debit and credit accounts.

Each account has one profile per side, covering its amount distribution, counterparty frequencies
and entry times. A posting gets three component scores, each measuring how far its log-likelihood
(natural log) falls below that of a typical posting. Each component takes the higher score of the
two accounts. The components are non-negative and sum to ``score``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.legs import SIDES, Valuation
from ledgerspark.operators.skew import HotKeys, skew_join
from ledgerspark.schemas import TIMED_POSTINGS
from ledgerspark.sources.scratch import checkpoint, checkpoint_with_count

SCORE_COMPONENTS = ("amount", "counterparty", "timing")

# Pseudo-count and variance of the prior on log amounts. The prior smooths accounts with little
# history, so that a second posting is not flagged just for differing from the first.
_PRIOR_POSTINGS = 4
_PRIOR_VARIANCE = 2.0

# Log amounts are modelled with a Student's t-distribution to allow for heavy tails.
_DEGREES_OF_FREEDOM = 8

# Estimated extra bytes per row for a profile's arrays.
_PROFILE_BYTES = 200

_ACCOUNT_KEY_COLUMNS = tuple(f"{side}_account_rk" for side in SIDES)

# Entry time slot: the three-hour bucket of the day, and whether entry was late, on time or early.
_TIME_SLOT_SQL = """coalesce(
    hour(entered_at) div 3 + 8 * (1 + cast(sign(datediff(entered_at, oper_date)) as int)), -1
)"""


def _unpivot_sides(df: DataFrame, shared_cols: list[str], *side_cols: str) -> DataFrame:
    values = ", ".join(
        ", ".join([f"'{side}'", *(f"{side}_{name}" for name in side_cols)])
        for side in SIDES
    )
    stack_expr = f"stack({len(SIDES)}, {values}) as (side, {', '.join(side_cols)})"
    return df.selectExpr(*shared_cols, stack_expr).filter("account_rk is not null")


def _size(side: str) -> str:
    return f"log1p(abs(double({side}_amount) * {side}_rate))"


def _build_account_profiles(
    enriched_postings: DataFrame, pair_counts: DataFrame
) -> DataFrame:
    """Build one ``profile`` per side and account. Its time slot map has at most 25 keys."""
    with_log_amounts = enriched_postings.withColumns(
        {f"{side}_size": F.expr(_size(side)) for side in SIDES}
    )
    account_stats = (
        _unpivot_sides(with_log_amounts, ["slot"], "account_rk", "size")
        .groupBy("side", "account_rk", "slot")
        .agg(
            F.expr("count(1) as legs"),
            F.expr("count(size) as sized"),
            F.expr("sum(size) as sizes"),
            F.expr("sum(size * size) as squares"),
        )
        .groupBy("side", "account_rk")
        .agg(
            *[F.sum(name).alias(name) for name in ("sized", "sizes", "squares")],
            F.expr("map_from_entries(collect_list(struct(slot, legs))) as slots"),
            F.expr("sum(legs * ln(legs)) / sum(legs) as usual_slot"),
        )
    )
    counterparty_stats = (
        _unpivot_sides(pair_counts, ["meetings"], "account_rk")
        .groupBy("side", "account_rk")
        .agg(F.expr("sum(meetings * ln(meetings)) / sum(meetings) as usual_partner"))
    )
    fields = ("sized", "sizes", "squares", "slots", "usual_slot", "usual_partner")
    return account_stats.join(
        counterparty_stats, ["side", "account_rk"], "left"
    ).select("side", "account_rk", F.struct(*fields).alias("profile"))


def _anomaly_score_exprs(side: str) -> dict[str, str]:
    """Return the SQL for each score component on one side; null when there is no baseline."""
    profile = f"{side}_profile"
    log_amount = _size(side)
    # Use leave-one-out statistics so that a posting cannot bias its own baseline.
    other_count = f"nullif({profile}.sized - 1, 0)"
    mean = f"(({profile}.sizes - {log_amount}) / {other_count})"
    sum_of_squares = f"({profile}.squares - {log_amount} * {log_amount} - {other_count} * pow({mean}, 2))"
    prior_sum_of_squares = _PRIOR_POSTINGS * _PRIOR_VARIANCE
    variance = f"(({sum_of_squares} + {prior_sum_of_squares}) / ({other_count} + {_PRIOR_POSTINGS}))"
    t_squared = (
        f"pow({log_amount} - {mean}, 2) / ({variance} * (1 + 1 / {other_count}))"
    )
    return {
        "amount": f"{(_DEGREES_OF_FREEDOM + 1) / 2} * log1p({t_squared} / {_DEGREES_OF_FREEDOM})",
        "counterparty": f"{profile}.usual_partner - ln(meetings)",
        "timing": f"{profile}.usual_slot - ln({profile}.slots[slot])",
    }


def score_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return every posting with its component scores, total ``score`` and ``main_reason``."""
    valued_postings = Valuation.build(accounts, rates).postings(postings)
    select_exprs = [
        *TIMED_POSTINGS.columns,
        *[f"{side}_rate" for side in SIDES],
        f"{_TIME_SLOT_SQL} as slot",
    ]
    enriched_postings = checkpoint(valued_postings.selectExpr(*select_exprs))
    aggregated_pairs = (
        enriched_postings.dropna(subset=_ACCOUNT_KEY_COLUMNS)
        .groupBy(*_ACCOUNT_KEY_COLUMNS)
        .agg(F.expr("count(1) as meetings"))
    )
    pair_counts, num_pairs = checkpoint_with_count(aggregated_pairs)
    profiles, num_profiles = checkpoint_with_count(
        _build_account_profiles(enriched_postings, pair_counts)
    )

    pair_key = ", ".join(_ACCOUNT_KEY_COLUMNS)
    hot_keys = HotKeys(enriched_postings, pair_key, *_ACCOUNT_KEY_COLUMNS)
    # Most pairs occur only once, so join only repeated pairs and default unmatched counts to 1.
    repeated_pairs = pair_counts.filter("meetings > 1")
    salting = partial(hot_keys.salting, pair_key)
    has_both_accounts = " and ".join(
        f"{key_col} is not null" for key_col in _ACCOUNT_KEY_COLUMNS
    )
    scored = (
        skew_join(
            enriched_postings,
            repeated_pairs,
            _ACCOUNT_KEY_COLUMNS,
            num_pairs,
            salting=salting,
        )
        .withColumn(
            "meetings", F.expr(f"if({has_both_accounts}, nvl(meetings, 1), null)")
        )
        .withColumns({component: F.lit(0.0) for component in SCORE_COMPONENTS})
    )
    for side, key_col in zip(SIDES, _ACCOUNT_KEY_COLUMNS, strict=True):
        side_profiles = (
            profiles.filter(F.col("side") == side)
            .drop("side")
            .toDF(key_col, f"{side}_profile")
        )
        salting = partial(hot_keys.salting, key_col)
        scored = skew_join(
            scored,
            side_profiles,
            [key_col],
            num_profiles,
            salting=salting,
            extra_bytes=_PROFILE_BYTES,
        )
        # A profile is much larger than a posting, so score and drop it before the next shuffle.
        max_scores = {
            component: F.expr(f"rint(greatest({component}, ({score_expr}) * 1e4))")
            for component, score_expr in _anomaly_score_exprs(side).items()
        }
        scored = scored.withColumns(max_scores).drop(f"{side}_profile", f"{side}_rate")

    component_exprs = [
        f"{component} / 1e4 as {component}_score" for component in SCORE_COMPONENTS
    ]
    score_structs = ", ".join(
        f"struct({component}_score as score, '{component}' as aspect)"
        for component in SCORE_COMPONENTS
    )
    return (
        scored.selectExpr(*TIMED_POSTINGS.columns, *component_exprs)
        .withColumn(
            "score",
            F.expr(" + ".join(f"{component}_score" for component in SCORE_COMPONENTS)),
        )
        .withColumn(
            "main_reason",
            F.expr(f"if(score > 0, greatest({score_structs}).aspect, null)"),
        )
    )
