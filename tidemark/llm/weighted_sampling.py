"""LSH band keys from improved consistent weighted sampling (ICWS; Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity. Each sample is drawn independently from all shingles of a text, so this holds for
texts of any length.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.arrays import splitmix64, expand_spans
from tidemark.llm.text import RaggedArray

# Rank threshold for first-pass candidate shingles. Affects performance only, never the samples.
_PRUNING_BOUND = 4.0


def compute_band_keys(
    shingles: RaggedArray, weights: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Hash each band's samples into one key per text and band. All texts without shingles get the same keys."""
    keys = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64), (len(shingles.sizes), 1)
    )
    if len(weights):
        for draw_index in range(rows_per_band):
            keys = splitmix64(
                splitmix64(keys)
                + draw_samples(shingles, weights, num_bands, draw_index)
            )
    return keys.view(np.int64)


def draw_samples(
    shingles: RaggedArray, weights: np.ndarray, num_samples: int, draw_index: int
) -> np.ndarray:
    """Draw ``num_samples`` samples per text, each a hash of the selected shingle and its quantized weight.

    The shingle with the minimum rank is selected. Scaled by the text's total weight, that rank is exponential with
    mean 1. Candidates are pruned with a cheap lower bound; if none ranks below the threshold, all ranks are computed.
    """
    shingle_to_text = shingles.owners
    sizes = shingles.sizes
    total_weights = np.bincount(shingle_to_text, weights, len(sizes)).astype(np.float32)
    low_bits = shingles.values.astype(np.uint32)
    high_bits = (shingles.values >> np.uint64(32)).astype(np.uint32)
    log_weights = np.log(weights.astype(np.float32))
    seeds = splitmix64(
        np.arange(8 * num_samples, dtype=np.uint64)
        + np.uint64(8 * num_samples * draw_index + 1)
    )
    seeds = (seeds.astype(np.uint32) | np.uint32(1)).reshape(4, 2, num_samples)
    samples = np.zeros((num_samples, len(sizes)), np.uint64)
    min_ranks = np.full((num_samples, len(sizes)), np.inf)

    def update_samples(sample_indices: np.ndarray, shingle_indices: np.ndarray) -> None:
        text_indices = shingle_to_text[shingle_indices]
        hash_halves = (low_bits[shingle_indices], high_bits[shingle_indices])
        u1, u2, u3, beta = (
            _hash_to_uniform(*hash_halves, *seed.take(sample_indices, 1))
            for seed in seeds
        )
        # Ioffe's r and c are independent Gamma(2, 1) variates, since exp_variate / c is uniform and independent of c.
        exp_variate = -np.log(1 - u1)
        c = exp_variate - np.log(u3)
        r = -np.log(exp_variate / c * u2)
        steps = np.floor(log_weights[shingle_indices] / r + beta)
        ranks = c * np.exp(-r * (steps - beta + 1)) * total_weights[text_indices]

        flat_indices = sample_indices * len(sizes) + text_indices
        group_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        min_ranks.put(
            flat_indices[group_starts], np.minimum.reduceat(ranks, group_starts)
        )
        argmins = np.flatnonzero(ranks == min_ranks.take(flat_indices))
        argmins = argmins[argmins.searchsorted(group_starts)]
        samples.put(
            flat_indices[argmins],
            shingles.values[shingle_indices[argmins]]
            + splitmix64(steps[argmins].astype(np.int64).view(np.uint64)),
        )

    # Lower bound for pruning: rank >= c * exp(-r) * total_weight / weight, and c * exp(-r) >= u1 * u2.
    thresholds = (_PRUNING_BOUND * weights / total_weights[shingle_to_text]).astype(
        np.float32
    )
    lower_bounds = (
        _hash_to_uniform(low_bits, high_bits, *u1_seeds)
        * _hash_to_uniform(low_bits, high_bits, *u2_seeds)
        for u1_seeds, u2_seeds in zip(seeds[0].T, seeds[1].T)
    )
    candidates = [np.flatnonzero(bound <= thresholds) for bound in lower_bounds]
    update_samples(
        np.repeat(np.arange(num_samples), list(map(len, candidates))),
        np.concatenate(candidates),
    )
    # Fall back to all shingles where no candidate ranks below the threshold, with a margin for rounding error.
    sample_indices, text_indices = np.nonzero(
        (min_ranks > 0.99 * _PRUNING_BOUND) & (sizes > 0)
    )
    update_samples(
        np.repeat(sample_indices, sizes[text_indices]),
        expand_spans(shingles.starts[text_indices], sizes[text_indices]),
    )
    return samples.T


def _hash_to_uniform(
    low_bits: np.ndarray, high_bits: np.ndarray, seed_a: np.ndarray, seed_b: np.ndarray
) -> np.ndarray:
    """Map the 32-bit halves of hashes to uniform floats in the open interval (0, 1), using two odd seeds."""
    bits = low_bits * seed_a
    bits ^= high_bits
    bits *= seed_b
    bits >>= np.uint32(8)
    bits |= np.uint32(1)
    return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)
