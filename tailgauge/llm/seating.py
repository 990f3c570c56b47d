"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so only those
counts are sampled. With discount d and strength s, a restaurant with T tables draws an auxiliary
variable ``x ~ Gamma(s / d + T)``. Dishes are conditionally independent given x: a dish with c
customers and parent probability p has t tables with probability proportional to
``S(c, t) * (d * x * p) ** t``, where S are the generalised Stirling numbers. A sweep can therefore
resample all dishes in all restaurants at once.
"""

from itertools import pairwise

import numpy as np

from tailgauge.llm.batches import find_runs

# Stirling numbers are precomputed up to this customer count. Above it, table counts are sampled
# with the mean and variance from a saddle-point approximation of their generating function.
_MAX_PRECOMPUTED = 64
_BISECTION_STEPS = 26


def initial_table_counts(customers: np.ndarray, discount: float) -> np.ndarray:
    """Return initial table counts based on their power-law growth with the customer count."""
    return np.floor(customers**discount).astype(np.int64)


class TableCountSampler:
    """Reusable sampler of table counts for dishes with fixed customer counts."""

    def __init__(self, customers: np.ndarray, discount: float):
        self._customers = customers
        self._discount = discount
        self._crowded = np.flatnonzero(customers > _MAX_PRECOMPUTED)
        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= _MAX_PRECOMPUTED)
        )
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices], kind="stable")
        ]
        self._alike = [
            exact_indices[run] for run in find_runs(customers[exact_indices])
        ]
        self._log_stirling = _log_stirling(discount).astype(np.float32)

    def draw_tables(self, rates: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each dish's table count given its rate ``x * p``."""
        tables = np.minimum(self._customers, 1)
        for indices in self._alike:
            n_customers = self._customers[indices[0]]
            log_rates = np.log(self._discount * rates[indices])
            weights = np.multiply.outer(
                np.arange(n_customers), log_rates, dtype=np.float32
            )
            weights += self._log_stirling[n_customers, 1 : n_customers + 1, None]
            weights -= weights.max(axis=0)
            np.exp(weights, out=weights)
            for prev_row, row in pairwise(weights):
                row += prev_row
            tables[indices] += (
                weights < rng.random(len(indices), np.float32) * weights[-1]
            ).sum(axis=0)
        tables[self._crowded] += self._further_tables(rates[self._crowded], rng)
        return tables

    def _further_tables(
        self, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the number of tables beyond the first using the saddle-point approximation.

        Table sizes have the generating function ``1 - (1 - z) ** d``.
        """
        d = self._discount
        other_customers = self._customers[self._crowded] - 1
        low = np.full(len(rates), -60.0)
        high = np.full(len(rates), 60.0)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            odds = np.exp(mid)
            too_high = odds * (1 - d + rates * d * (1 + odds) ** -d) > other_customers
            low = np.where(too_high, low, mid)
            high = np.where(too_high, mid, high)
        mean_tables = rates * -np.expm1(-d * np.log1p(odds))
        mean_customers = rates * d * odds * (1 + odds) ** -d
        customer_variance = (1 - d) * odds * (1 + odds) + mean_customers * (
            1 + (1 - d) * odds
        )
        trials = np.ceil(
            np.clip(
                (mean_tables / mean_customers) ** 2 * customer_variance,
                mean_tables,
                other_customers,
            )
        )
        return rng.binomial(
            trials.astype(np.int64), np.minimum(mean_tables / trials, 1)
        )


def _log_stirling(discount: float) -> np.ndarray:
    """Precompute the log generalised Stirling numbers ``ln S(c, t)``.

    In the recurrence, each customer starts a new table or joins one with weight ``c - d * t``.
    """
    stirling = np.zeros((_MAX_PRECOMPUTED + 1, _MAX_PRECOMPUTED + 1))
    stirling[1, 1] = 1
    tables = np.arange(1, _MAX_PRECOMPUTED + 1)
    for c in range(1, _MAX_PRECOMPUTED):
        stirling[c + 1, 1:] = (
            stirling[c, :-1] + (c - discount * tables) * stirling[c, 1:]
        )
    return np.log(stirling, out=np.full_like(stirling, -np.inf), where=stirling > 0)
