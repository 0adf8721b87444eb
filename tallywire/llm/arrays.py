"""NumPy and Arrow helpers for executor tasks, which process whole texts in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PIECE_BYTES = 1 << 21
# The multiplier must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch, in order. Word ``i`` is ``vocabulary[codes[i]]``, from text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return segment_sums(values, self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on ASCII whitespace (space and U+0009 to U+000D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    rows = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty].astype(np.intp),
        rows,
        offsets,
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    binary_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_chunk_bounds(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges whose ``sizes`` total about ``chunk_size`` each. Rows are never split."""
    chunk_starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // chunk_size)
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[start:end]
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, texts: Column
) -> Column:
    """Apply ``func`` to chunks of ``texts`` as an Arrow UDF. The column must not contain nulls."""

    def process_batch(batch: pa.Array) -> pa.Array:
        bounds = iter_chunk_bounds(pc.binary_length(batch).to_numpy(), PIECE_BYTES)
        return pa.concat_arrays([func(batch[start:end]) for start, end in bounds])

    return arrow_udf(process_batch, return_type)(texts)


def to_struct_array(**fields) -> pa.StructArray:
    """Zip equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment ``sizes`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(HASH_BASE)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash modulo 2**64 of every window of ``width`` consecutive 64-bit ``symbols``."""
    num_windows = max(len(symbols) - width + 1, 0)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols * np.full(len(symbols), HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.full(
        num_windows, pow(HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()


class Intervals(NamedTuple):
    """Sorted, disjoint, half-open intervals over positions in concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merging(
        cls, window_starts: np.ndarray, width: int, offsets: np.ndarray
    ) -> "Intervals":
        """Merge overlapping or adjacent windows within each text. ``window_starts`` must be sorted ascending."""
        group_ids = np.cumsum(np.diff(window_starts, prepend=window_starts[:1]) > width)
        run_starts = find_run_starts(
            group_ids, np.searchsorted(offsets, window_starts, side="right")
        )
        return cls(
            window_starts[run_starts],
            window_starts[np.roll(run_starts, -1) - 1] + width,
        )

    def mask(self, size: int) -> np.ndarray:
        """Return a boolean mask of length ``size`` marking the positions covered by an interval."""
        edges = np.concatenate(([0], np.column_stack(self).ravel(), [size]))
        return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))

    def by_text(self, offsets: np.ndarray) -> pa.Array:
        """Group the intervals by text, with ``start`` and ``end`` relative to the beginning of that text."""
        list_offsets = np.searchsorted(self.starts, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        return pa.ListArray.from_arrays(
            list_offsets,
            to_struct_array(
                start=self.starts - text_starts, end=self.ends - text_starts
            ),
        )
