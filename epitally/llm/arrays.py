"""NumPy helpers for hashes, sorted runs and variable-length lists."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Maps column names to arrays of equal length.
Records = dict[str, np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def take(records: Records, indexer: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: column[indexer] for name, column in records.items()}


def concatenate(parts: Sequence[Records]) -> Records:
    """Concatenate one or more sets of records."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(GOLDEN)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash over each window of `width` hashes in O(log width) passes."""
    if width == 1:
        return hashes
    half_width = width // 2
    half_hashes = window_hashes(hashes, half_width)
    combined = (
        half_hashes[:-half_width] * np.uint64(pow(GOLDEN, half_width, 1 << 64))
        + half_hashes[half_width:]
    )
    return (
        combined[:-1] * np.uint64(GOLDEN) + hashes[width - 1 :]
        if width % 2
        else combined
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each sliding window's first minimum, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    minima &= index_mask
    return minima.view(np.int64)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(spans: Records, keys: Sequence[str]) -> Records:
    """Sort and merge overlapping or adjacent `[start, end)` spans, grouped by `keys`."""
    spans = take(
        spans, np.lexsort([spans[name] for name in ("start", *reversed(keys))])
    )
    _, group_sizes = find_runs(*(spans[name] for name in keys))
    # Offset each group past the previous one so a single running maximum works for all groups.
    offsets = np.repeat(np.arange(len(group_sizes)) << 32, group_sizes)
    running_max_end = np.maximum.accumulate(spans["end"] + offsets)
    is_span_start = np.ones(len(offsets), bool)
    is_span_start[1:] = (spans["start"] + offsets)[1:] > running_max_end[:-1]
    ends = (running_max_end - offsets)[np.roll(is_span_start, -1)]
    return take(spans, is_span_start) | {"end": ends.astype(spans["end"].dtype)}


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow ListArray by splitting `values` at the offsets in `starts`."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def nest_by_key(records: Records, key: str) -> pa.RecordBatch:
    """Group consecutive records by `key`, collecting each remaining column into a list."""
    starts, _ = find_runs(records[key])
    list_columns = {
        name: to_list_array(column, starts)
        for name, column in records.items()
        if name != key
    }
    return pa.record_batch({key: records[key][starts], **list_columns})


def lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search `sorted_keys` for `values` and return the matching indices in each array."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    matched_indices = np.flatnonzero(sorted_keys[positions] == values)
    return matched_indices, positions[matched_indices]
