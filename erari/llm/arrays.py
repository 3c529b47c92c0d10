"""Small numpy and Arrow helpers for the work inside tasks.

Rows of varying length are held flat: one array of values, and ``offsets`` with row ``i`` at
``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of this many bytes, which keeps a task's arrays small and in the processor's cache.
SLICE_BYTES = 1 << 20

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers in which every bit depends on every other."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_windows(values: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """For each position that has room, a hash of the ``width`` values that follow ``step`` apart."""
    count = max(len(values) - (width - 1) * step, 0)
    hashes = np.zeros(count, np.uint64)
    for start in range(0, width * step, step):
        hashes += values[start : start + count]
        hashes *= _GOLDEN
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def find_true_runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of marked positions."""
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_covered_runs(marks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs covered by overlapping windows that begin at the marked positions."""
    starts, ends = find_true_runs(marks)
    ends = ends + width - 1
    apart = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.concatenate([starts[:1], starts[apart + 1]]), np.concatenate(
        [ends[apart], ends[-1:]]
    )


def search_sorted(
    wanted: np.ndarray, among: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By binary search, the place of each value in a sorted array, and whether it is there."""
    places = np.searchsorted(among, wanted)
    found = (
        among.take(places, mode="clip") == wanted
        if len(among)
        else np.zeros(len(wanted), bool)
    )
    return places, found


def read_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For each position and for the end, the eight bytes from there on as one number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def batches_of(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of rows. A run exceeds ``limit`` by at most the size of its last row."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in order, as binary arrays of about ``limit`` bytes. Null becomes empty."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        filled = chunk.cast(pa.large_binary()).fill_null(b"")
        for rows in batches_of(pc.binary_length(filled).to_numpy() + 1, limit):
            yield filled[rows]
            # Arrow would otherwise hold on to what the work on this slice has freed.
            pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an array of texts without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row's values as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sort_table(rows: pa.Table, *columns: str) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in columns])


def iter_groups(
    rows: pa.RecordBatch | pa.Table, column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch | pa.Table]]:
    """Each value of a column without nulls, in ascending order, with its rows."""
    rows, done = rows.sort_by(column), 0
    for group in pc.value_counts(rows[column]):
        yield group["values"], rows.slice(done, group["counts"].as_py())
        done += group["counts"].as_py()
