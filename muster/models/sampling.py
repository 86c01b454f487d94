"""Resample per-cell row counts deterministically from each cell's hash, regardless of partitioning.

The hash selects one of ``LEVELS`` evenly spaced quantiles of the count's distribution. Models
therefore depend on the data and the seed, but not on the number of blocks or tasks.
"""

import math
from functools import cache
from statistics import NormalDist

import numpy as np

LEVEL_BITS = 12
LEVELS = 2**LEVEL_BITS

# Larger counts use a normal approximation instead of the quantile lookup table.
MAX_TABULATED = 255


def random_levels(keys: np.ndarray, *seed: int) -> np.ndarray:
    """Return a uniform quantile level per label and 64-bit cell key, using multiply-shift hashing."""
    multipliers, offsets = (
        np.random.SeedSequence(seed).generate_state(4, np.uint64).reshape(2, 2, 1)
    )
    levels = keys * (multipliers | 1)
    levels += offsets
    levels >>= 64 - LEVEL_BITS
    return levels.view(np.int64)


def thinned(counts: np.ndarray, levels: np.ndarray, share: float) -> np.ndarray:
    """Apply ``CountSampler.thinned`` to counts that are sampled only once."""
    return CountSampler(counts).thinned(levels, share)


def bootstrapped(counts: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Apply ``CountSampler.bootstrapped`` to counts that are sampled only once."""
    return CountSampler(counts).bootstrapped(levels)


class CountSampler:
    """Resamples row counts, precomputing the state that is shared across samples."""

    def __init__(self, counts: np.ndarray) -> None:
        self._table_rows = counts * LEVELS
        self._large = np.flatnonzero(counts > MAX_TABULATED)
        self._large_counts = counts.take(self._large)

    def thinned(self, levels: np.ndarray, share: float) -> np.ndarray:
        """Return the counts after Bernoulli sampling, keeping each row with probability ``share``."""
        approx_counts = np.minimum(
            self._normal(levels, share, share * (1 - share)), self._large_counts
        )
        return self._look_up(_binomial_quantiles(share), levels, approx_counts)

    def bootstrapped(self, levels: np.ndarray) -> np.ndarray:
        """Return the counts after a Poisson bootstrap, giving each row a Poisson(1) weight."""
        return self._look_up(
            _poisson_quantiles(), levels, self._normal(levels, 1.0, 1.0)
        )

    def _normal(self, levels: np.ndarray, mean: float, variance: float) -> np.ndarray:
        counts = self._large_counts
        deviations = _normal_quantiles().take(levels.take(self._large)) * np.sqrt(
            variance * counts
        )
        return np.maximum(np.rint(mean * counts + deviations), 0)

    def _look_up(
        self, quantiles: np.ndarray, levels: np.ndarray, approx_counts: np.ndarray
    ) -> np.ndarray:
        sampled_counts = quantiles.take(self._table_rows + levels, mode="clip").astype(
            float
        )
        sampled_counts.put(self._large, approx_counts)
        return sampled_counts


@cache
def _binomial_quantiles(share: float) -> np.ndarray:
    return _quantiles_of_sums([1 - share, share])


@cache
def _poisson_quantiles() -> np.ndarray:
    return _quantiles_of_sums([1 / (math.e * math.factorial(k)) for k in range(16)])


def _quantiles_of_sums(pmf: list[float]) -> np.ndarray:
    """Tabulate quantiles of the sum of n independent draws from ``pmf``, indexed by (n, level)."""
    table, sum_pmf = [], np.ones(1)
    for _ in range(MAX_TABULATED + 1):
        table.append(np.searchsorted(sum_pmf.cumsum(), _level_midpoints()))
        sum_pmf = np.convolve(sum_pmf, pmf)
    return np.array(table, np.uint16)


@cache
def _normal_quantiles() -> np.ndarray:
    return np.array(list(map(NormalDist().inv_cdf, _level_midpoints())))


def _level_midpoints() -> np.ndarray:
    return (np.arange(LEVELS) + 0.5) / LEVELS
