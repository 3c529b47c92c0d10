"""Build suffix arrays over small text shards and find the first occurrence of each byte window across shards."""

import numpy as np

from erari.llm.arrays import (
    batches_of,
    search_sorted,
    read_uint64_windows,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
)

# Two ranks and a position are packed into one 63-bit sort key, which limits the shard size.
_INDEX_BITS = 21
MAX_SHARD_BYTES = 2**_INDEX_BITS - 8
_INITIAL_SORT_DEPTH = 5
_LANE = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic byte order.

    Uses prefix doubling as in Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that
    share their first ``depth`` bytes form a group, which is sorted by the ranks of the suffixes
    ``depth`` bytes ahead, doubling the depth. Singleton groups are fully sorted and skip later rounds.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    suffix_array = np.empty(size, np.int64)
    # Descending sentinel ranks past the end sort a short suffix before a longer one that continues with zero bytes.
    ranks = np.concatenate(
        [np.empty(size, np.int32), np.arange(_INITIAL_SORT_DEPTH, dtype=np.int32)[::-1]]
    )
    positions = suffixes = np.arange(size)
    keys = (
        read_uint64_windows(data, ">")[:size] >> (64 - 8 * _INITIAL_SORT_DEPTH)
    ).astype(np.int64)
    depth = _INITIAL_SORT_DEPTH
    while len(positions):
        packed = np.sort(keys << _INDEX_BITS | suffixes)
        suffix_array[positions] = suffixes = packed & (2**_INDEX_BITS - 1)
        is_group_start = mark_run_starts(packed >> _INDEX_BITS)
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(positions * is_group_start) + _INITIAL_SORT_DEPTH
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << _INDEX_BITS | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``limit``.

    Following Kasai et al. (2001), the LCP drops by at most one from one text position to the next,
    so each comparison resumes from there. The text is split into lanes that are processed in lockstep.
    """
    size = len(data)
    uint64_windows = read_uint64_windows(data)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array])[:size]
    lcp = np.empty(size, np.int32)
    match_lengths = np.zeros(size // _LANE + 1, np.int64)
    for step in range(min(_LANE, size)):
        starts = np.arange(step, size, _LANE)
        prev_starts = predecessors[step::_LANE].astype(np.int64)
        max_lengths = np.minimum(size - np.maximum(starts, prev_starts), limit)
        match_lengths = np.maximum(match_lengths[: len(starts)] - 1, 0)
        active_lanes = np.flatnonzero(match_lengths < max_lengths)
        while len(active_lanes):
            offsets = match_lengths[active_lanes]
            diff_bits = (
                uint64_windows[starts[active_lanes] + offsets]
                ^ uint64_windows[prev_starts[active_lanes] + offsets]
            )
            match_lengths[active_lanes] = offsets + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            active_lanes = active_lanes[diff_bits == 0]
            active_lanes = active_lanes[
                match_lengths[active_lanes] < max_lengths[active_lanes]
            ]
        lcp[step::_LANE] = match_lengths = np.minimum(match_lengths, max_lengths)
    return lcp[suffix_array]


def find_first_occurrences(
    data: np.ndarray,
    sizes: np.ndarray,
    owner_ids: np.ndarray,
    window_size: int,
    shard_bytes: int,
) -> np.ndarray:
    """For each ``window_size``-byte window of each text, return the smallest owner id among texts that contain it.

    ``data`` holds the concatenated texts in ascending order of ``owner_ids``. They are indexed in
    shards of about ``shard_bytes``. Each shard's suffix array yields its distinct windows in sorted
    order, and these are merged by binary search into the windows of the preceding shards.
    """
    offsets = lengths_to_offsets(sizes)
    merged_windows = np.empty(0, f"S{window_size}")
    merged_owners = owner_ids[:0]
    results = [owner_ids[:0]]
    for batch in batches_of(sizes, shard_bytes):
        text = data[offsets[batch.start] : offsets[batch.stop]]
        window_counts = sizes[batch] - window_size + 1
        codes, first_starts = _factorize_windows(
            text,
            ranges(lengths_to_offsets(sizes[batch])[:-1], window_counts),
            window_size,
        )
        distinct_windows = np.ndarray(
            len(text) - window_size + 1, merged_windows.dtype, text, strides=(1,)
        )[first_starts]
        first_owners = np.repeat(owner_ids[batch], sizes[batch])[first_starts]
        positions, found = search_sorted(distinct_windows, merged_windows)
        first_owners[found] = merged_owners[positions[found]]
        results.append(first_owners[codes])
        if batch.stop < len(sizes):
            merged_windows = np.insert(
                merged_windows, positions[~found], distinct_windows[~found]
            )
            merged_owners = np.insert(
                merged_owners, positions[~found], first_owners[~found]
            )
    return np.concatenate(results)


def _factorize_windows(
    text: np.ndarray, starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the windows at ``starts`` in sorted order. Return each window's code and each code's first offset."""
    suffix_array = build_suffix_array(text)
    run_ids = np.cumsum(
        compute_lcp_array(text, suffix_array, window_size) < window_size
    )
    is_window_start = np.zeros(len(text), bool)
    is_window_start[starts] = True
    selected = np.flatnonzero(is_window_start[suffix_array])
    suffix_array = suffix_array[selected]
    is_run_start = mark_run_starts(run_ids[selected])
    codes = np.empty(len(text), np.int32)
    codes[suffix_array] = np.cumsum(is_run_start) - 1
    return codes[starts], np.minimum.reduceat(
        suffix_array, np.flatnonzero(is_run_start)
    )
