"""Suffix arrays via DC3, difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from epitally.llm.arrays import ranges, find_runs
from epitally.llm.words import uint64_windows


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Return the 1-based lexicographic rank of each suffix of an array of positive integers."""
    n = len(symbols)
    if n < 2:
        return np.ones(n, np.int64)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Rank the triples at positions 1 and 2 modulo 3, and recurse if the ranks are not unique.
    # If `n` is 1 modulo 3, it acts as a sentinel so that no suffix reads past the first class.
    mod1 = np.arange(1, n + 1, 3)
    mod2 = np.arange(2, n, 3)
    sample = np.concatenate([mod1, mod2])
    sample_ranks = _dense_ranks(
        _pairs(_pairs(text[sample], text[sample + 1]), text[sample + 2])
    )
    if sample_ranks.max() < len(sample_ranks):
        sample_ranks = suffix_ranks(sample_ranks)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = sample_ranks
    sorted_sample = np.empty_like(sample)
    sorted_sample[sample_ranks - 1] = sample
    sorted_sample = sorted_sample[sorted_sample < n]

    # Advancing a non-sample suffix and a sample suffix by one or two puts both in the sample.
    mod1_keys = _pairs(text[:n], rank[1 : n + 1])
    mod2_keys = _pairs(_pairs(text[:n], text[1 : n + 1]), rank[2 : n + 2])
    sorted_mod0 = 3 * _fast_argsort(mod1_keys[::3])
    is_mod1 = sorted_sample % 3 == 1
    mod0_ranks = np.arange(len(sorted_mod0))
    mod0_ranks += np.searchsorted(
        mod1_keys[sorted_sample[is_mod1]], mod1_keys[sorted_mod0]
    )
    mod0_ranks += np.searchsorted(
        mod2_keys[sorted_sample[~is_mod1]], mod2_keys[sorted_mod0]
    )

    is_free = np.ones(n, bool)
    is_free[mod0_ranks] = False
    rank[sorted_mod0], rank[sorted_sample] = mod0_ranks, np.flatnonzero(is_free)
    return rank[:n] + 1


def min_substring_owners(
    data: np.ndarray, bounds: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each `length`-byte substring of a segment, return the minimum owner of any occurrence.

    `bounds` splits `data` into segments, each with one owner and at least `length` bytes.
    Suffixes with a common prefix are adjacent in the suffix array, so comparing each with its
    predecessor finds all duplicate substrings.
    """
    n_substrings = np.diff(bounds) - length + 1
    starts = ranges(bounds[:-1], n_substrings)
    order = _fast_argsort(suffix_ranks(data.astype(np.int64) + 1)[starts])
    windows, starts = uint64_windows(data), starts[order]
    offsets = sorted({*range(0, length - 8, 8), length - 8})
    run_starts, run_lengths = find_runs(
        *(windows[starts + offset] for offset in offsets)
    )
    min_owners = np.empty(len(order), np.int64)
    min_owners[order] = np.repeat(
        np.minimum.reduceat(np.repeat(owners, n_substrings)[order], run_starts),
        run_lengths,
    )
    return min_owners


def _pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode `(major, minor)` pairs as integers that preserve their lexicographic order."""
    base = int(minor.max()) + 1
    if (int(major.max()) + 1) * base >= 1 << 63:
        major = _dense_ranks(major)
    return major * base + minor


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    order = _fast_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return ranks


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute `argsort`, using a much faster plain sort when key and index fit in one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)
