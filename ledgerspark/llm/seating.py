"""Blocked Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. Given the rest
of the model, ``c`` customers occupy ``t`` tables with probability proportional to ``S(c, t) *
weight**t``. ``S`` is the generalised Stirling number, which sums over all such arrangements, and
``weight`` is the weight of a new table: the restaurant's backoff mass times the probability of the
dish in its parent.
"""

from functools import cache

import numpy as np

from ledgerspark.llm.arrays import run_offsets

# Above this customer count, use a saddle-point approximation instead of the lookup table.
MAX_TABULATED_CUSTOMERS = 128

_BISECTION_STEPS = 48
_MIN_LOG_SLACK = -60.0
# At this success probability, a binomial distribution is effectively a Poisson distribution.
_MIN_PROBABILITY = 1e-4


@cache
def log_stirling(discount: float, customers: int) -> np.ndarray:
    """Compute ``log S(c, t)`` for all ``c`` and ``t`` up to ``customers``."""
    log_s = np.full((customers + 1, customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, customers):
        t = np.arange(1, c + 1)
        log_s[c + 1, t] = log_s[c, t] + np.log(c - discount * t)
        log_s[c + 1, t + 1] = np.logaddexp(log_s[c + 1, t + 1], log_s[c, t])
    return log_s


def sample_table_counts(
    customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count for each dish."""
    tables = np.minimum(customers, 1.0)
    log_s = log_stirling(discount, MAX_TABULATED_CUSTOMERS)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
    ]
    for group_idx in np.split(exact_idx, run_offsets(customers[exact_idx]))[1:-1]:
        num_customers = int(customers[group_idx[0]])
        candidates = np.arange(1, num_customers + 1)[:, None]
        logits = log_s[num_customers, candidates] + candidates * np.log(
            weight[group_idx]
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[group_idx] += (
            cumulative < rng.random(len(group_idx)) * cumulative[-1]
        ).sum(axis=0)

    approx_idx = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    mean, variance = estimate_extra_table_moments(
        customers[approx_idx], weight[approx_idx], discount
    )
    # Sample the count with the smaller mean: customers who open a table, or those who join one.
    max_extra = customers[approx_idx] - 1
    smaller_mean = np.maximum(np.minimum(mean, max_extra - mean), _MIN_PROBABILITY)
    trials = np.ceil(
        smaller_mean / np.clip(1 - variance / smaller_mean, _MIN_PROBABILITY, 1)
    )
    draws = np.minimum(
        rng.binomial(trials.astype(np.int64), smaller_mean / trials), max_extra
    )
    tables[approx_idx] += np.where(mean <= max_extra / 2, draws, max_extra - draws)
    return tables


def estimate_extra_table_moments(
    customers: np.ndarray, weight: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and variance of the table count minus one, for large customer counts.

    Tables are modelled as a Poisson process with sizes exponentially tilted by ``1 - slack`` so
    that their expected total matches the customer count. Both moments are then corrected for
    conditioning on that total.
    """
    low = np.full(len(customers), _MIN_LOG_SLACK)
    high = np.zeros(len(customers))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        slack = np.exp(mid)
        first_mean = (1 - discount) * (1 - slack) / slack
        extra_mean = weight * (1 - slack) * slack ** (discount - 1)
        exceeds_total = first_mean + extra_mean > customers - 1
        low = np.where(exceeds_total, mid, low)
        high = np.where(exceeds_total, high, mid)
    poisson_mean = weight * (1 - slack**discount) / discount
    # The second and third cumulants of the total number of customers.
    extra_kappa2 = extra_mean * (1 + first_mean)
    kappa2 = first_mean / slack + extra_kappa2
    kappa3 = first_mean * (2 - slack) / slack**2 + extra_mean * (
        (1 + first_mean) ** 2 + first_mean / slack
    )
    mean_correction = (kappa3 * extra_mean / kappa2 - extra_kappa2) / (2 * kappa2)
    return poisson_mean + mean_correction, poisson_mean - extra_mean**2 / kappa2
