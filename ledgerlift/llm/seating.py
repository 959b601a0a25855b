"""Vectorised Gibbs sampling routines for the Pitman-Yor Chinese restaurant process.

Each sample is deterministic given its own seed, so results are reproducible across task retries
and independent of how rows are partitioned.
"""

from __future__ import annotations

from functools import cache
from itertools import count

import numpy as np

from ledgerlift.llm.ragged import run_starts, splitmix64

# Stirling numbers are precomputed up to this customer count; larger counts use the asymptotic form.
_STIRLING_TABLE_SIZE = 256
_NORMAL_APPROX_MIN_TABLES = 50


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Resample the table count of each dish given its customer count.

    The probability of ``t`` tables is proportional to ``S(customers, t) * weight ** t``, where the
    generalised Stirling number ``S`` sums over all seating arrangements with ``t`` tables.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    is_large = (customers > _STIRLING_TABLE_SIZE) & (
        weights > discount * _NORMAL_APPROX_MIN_TABLES
    )
    for mask, sampler in (
        (is_large, _sample_tables_normal_approx),
        (~is_large & (customers > 1), _sample_tables_stirling),
    ):
        if mask.any():
            tables[mask] = sampler(
                customers[mask], weights[mask], discount, seeds[mask]
            )
    return tables


def sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample unit-scale gamma variates using Marsaglia-Tsang rejection sampling."""
    samples = _sample_uniform(seeds, 0) ** (1 / shapes)
    pending = np.arange(len(shapes))
    for step in count(1, 3):
        if not len(pending):
            return samples
        centre = shapes[pending] + 2 / 3
        normal = _sample_normal(seeds[pending], step)
        cube = np.maximum(1 + normal / np.sqrt(9 * centre), 1e-100) ** 3
        log_threshold = normal**2 / 2 + centre * (1 - cube + np.log(cube))
        accepted = np.log(_sample_uniform(seeds[pending], step + 2)) < log_threshold
        samples[pending[accepted]] *= (centre * cube)[accepted]
        pending = pending[~accepted]


def _sample_tables_stirling(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample table counts by inverse CDF, batched by customer count to share a Stirling table row."""
    rows = np.minimum(customers, _STIRLING_TABLE_SIZE + 1).astype(np.int16)
    order = np.argsort(rows, kind="stable")
    tables = np.empty(len(rows), np.int64)
    log_weights = np.log(np.maximum(weights, 1e-300))
    uniforms = _sample_uniform(seeds, 0)
    for indices in np.split(order, run_starts(rows[order])[1:]):
        row = rows[indices[0]]
        scores = np.outer(np.arange(1, row + 1), log_weights[indices])
        scores += _log_stirling(discount)[row, 1 : row + 1, None]
        scores -= scores.max(axis=0)
        np.cumsum(np.exp(scores, out=scores), axis=0, out=scores)
        tables[indices] = 1 + np.count_nonzero(
            scores < uniforms[indices] * scores[-1], axis=0
        )
    return tables


def _sample_tables_normal_approx(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample table counts from a normal approximation at the generating function's saddle point."""
    other_customers = customers - 1
    low = np.full(len(other_customers), -700.0)
    high = np.zeros(len(other_customers))
    for _ in range(60):
        log_gap = (low + high) / 2
        below_root = weights * -np.expm1(log_gap) > other_customers * np.exp(
            (1 - discount) * log_gap
        )
        low = np.where(below_root, log_gap, low)
        high = np.where(below_root, high, log_gap)
    mean = weights * -np.expm1(discount * low) / discount
    variance = mean - other_customers * np.exp(low) / (1 + discount * np.expm1(low))
    samples = np.rint(
        mean + np.sqrt(np.maximum(variance, 0)) * _sample_normal(seeds, 0)
    )
    return 1 + np.clip(samples, 0, other_customers)


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Build a lookup table of ``log S(c, t)`` at ``[c, t]``. The last row is the asymptotic form."""
    tables = np.arange(1, _STIRLING_TABLE_SIZE + 2)
    values = np.full((_STIRLING_TABLE_SIZE + 2, _STIRLING_TABLE_SIZE + 2), -np.inf)
    values[1, 1] = 0
    for customers in range(1, _STIRLING_TABLE_SIZE):
        existing_table_term = values[customers, 1:] + np.log(
            np.maximum(customers - discount * tables, 1e-300)
        )
        values[customers + 1, 1:] = np.logaddexp(
            values[customers, :-1], existing_table_term
        )
    values[-1, 1:] = np.log(tables) - np.log(tables * discount).cumsum()
    return values


def _sample_uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    return ((splitmix64(seeds, step) >> np.uint64(12)) + 0.5) / 2**52


def _sample_normal(seeds: np.ndarray, step: int) -> np.ndarray:
    radius = np.sqrt(-2 * np.log(_sample_uniform(seeds, step)))
    return radius * np.cos(2 * np.pi * _sample_uniform(seeds, step + 1))
