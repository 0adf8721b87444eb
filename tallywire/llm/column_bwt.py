"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array for many short strings.

The strings are processed from their last column to their first. Each iteration inserts the suffixes starting at
one column, adding one symbol per string to the BWT (Bauer, Cox and Rosone, 2013; Cox, Garofalo, Rosone and
Sciortino, 2016). The BWT and the longest common prefix (LCP) array are stored in files. An iteration reads the
previous files sequentially, writes new ones with its rows merged in, and computes the next insertion positions
in the same pass. It holds only one chunk and a few integers per string in memory.
"""

import uuid
from contextlib import closing
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

# Precedes the first byte of each string. It never occurs in UTF-8 and sorts last.
SENTINEL = 0xFF
CHUNK_ROWS = 1 << 17
_ALPHABET = np.arange(256, dtype=np.uint8)


class SuffixIndex(NamedTuple):
    """One row per suffix in sorted order, including empty suffixes. Ties put the longer string first.

    ``bwt`` is the byte preceding the suffix and ``lcp`` is the length of its common prefix with the previous
    row. The suffix is the last ``lengths`` bytes of the string at index ``strings``.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    strings: np.ndarray
    lengths: np.ndarray


class _Insertions(NamedTuple):
    """The ascending ``rows`` inserted in one iteration, with their LCPs to the rows ``above`` and ``below``."""

    rows: np.ndarray
    strings: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _Chunk(NamedTuple):
    """Consecutive rows. ``added`` holds the offsets of new rows and ``slots`` their indices in ``_Insertions``."""

    symbols: np.ndarray
    common: np.ndarray
    added: np.ndarray
    slots: np.ndarray


def build_suffix_index(
    data: np.ndarray,
    offsets: np.ndarray,
    scratch_uri: str,
    chunk_rows: int = CHUNK_ROWS,
) -> SuffixIndex:
    """Index the strings in ``data`` delimited by ``offsets``, using ``scratch_uri`` for temporary files."""
    sizes = np.diff(offsets)
    size_order = np.argsort(-sizes, kind="stable")
    dtype = np.min_scalar_type(sizes.max(initial=0))
    insertions = _Insertions(
        np.empty(0, np.int64), size_order[:0], np.empty(0, dtype), np.empty(0, dtype)
    )
    with closing(_FileBackedArray(scratch_uri, np.uint8)) as bwt, closing(
        _FileBackedArray(scratch_uri, dtype)
    ) as lcp:
        num_rows = num_active = 0
        for column in reversed(range(sizes.max(initial=-1) + 1)):
            # To keep the files small, insert a string's empty suffix only once the column reaches its end.
            new_rows = np.arange(num_active, np.count_nonzero(sizes >= column))
            num_active += len(new_rows)
            zero_lcp = np.zeros(len(new_rows), dtype)
            empty_suffixes = _Insertions(
                new_rows, size_order[new_rows], zero_lcp, zero_lcp
            )
            insertions = _Insertions(
                *map(
                    np.concatenate,
                    zip(
                        empty_suffixes,
                        insertions._replace(rows=num_active + insertions.rows),
                    ),
                )
            )
            symbols = (
                data[offsets[insertions.strings] + column - 1]
                if column
                else np.full(num_active, SENTINEL, np.uint8)
            )
            num_rows += num_active
            scanner = _RankScanner(num_active, dtype)
            for start in range(0, num_rows, chunk_rows):
                scanner.take(
                    _merge_chunk(
                        bwt,
                        lcp,
                        insertions,
                        symbols,
                        start,
                        min(start + chunk_rows, num_rows),
                    )
                )
            bwt.turn()
            lcp.turn()
            insertions = scanner.next_insertions(insertions.strings, symbols)
        bwt_values = bwt.read(num_rows)
        lcp_values = lcp.read(num_rows)
    string_ids, lengths = _build_suffix_array(bwt_values, len(sizes))
    return SuffixIndex(bwt_values, lcp_values, size_order[string_ids], lengths)


class _FileBackedArray:
    """A file-backed array that is read once, sequentially, while its next version is written."""

    def __init__(self, scratch_uri: str, dtype):
        self._files, self._folder = FileSystem.from_uri(scratch_uri)
        self._dtype = np.dtype(dtype)
        self._reading = self._writing = None

    def read(self, count: int) -> np.ndarray:
        return np.frombuffer(
            self._reading[0].read(count * self._dtype.itemsize) if count else b"",
            self._dtype,
        )

    def write(self, values: np.ndarray) -> None:
        if self._writing is None:
            path = f"{self._folder}/{uuid.uuid4().hex}"
            self._writing = self._files.open_output_stream(path), path
        self._writing[0].write(values)

    def turn(self) -> None:
        """Delete the previous version and open the newly written one for reading."""
        self._discard(self._reading)
        (stream, path), self._reading = self._writing, None
        stream.close()
        self._reading, self._writing = (self._files.open_input_stream(path), path), None

    def close(self) -> None:
        self._discard(self._reading)
        self._discard(self._writing)

    def _discard(self, handle: tuple | None) -> None:
        if handle is not None:
            handle[0].close()
            self._files.delete_file(handle[1])


def _merge_chunk(
    bwt: _FileBackedArray,
    lcp: _FileBackedArray,
    insertions: _Insertions,
    symbols: np.ndarray,
    start: int,
    end: int,
) -> _Chunk:
    """Merge the insertions with the existing rows and write rows ``[start, end)`` of the next version."""
    first, last, first_above, last_above = np.searchsorted(
        insertions.rows, [start, end, start - 1, end - 1]
    )
    inserted_rows = insertions.rows[first:last] - start
    is_existing = np.ones(end - start, bool)
    count = end - start - len(inserted_rows)
    is_existing[inserted_rows] = False

    bwt_values = np.empty(end - start, np.uint8)
    lcp_values = np.empty(end - start, insertions.above.dtype)
    bwt_values[is_existing], lcp_values[is_existing] = bwt.read(count), lcp.read(count)
    lcp_values[insertions.rows[first_above:last_above] + 1 - start] = insertions.below[
        first_above:last_above
    ]
    bwt_values[inserted_rows], lcp_values[inserted_rows] = (
        symbols[first:last],
        insertions.above[first:last],
    )
    bwt.write(bwt_values)
    lcp.write(lcp_values)
    return _Chunk(bwt_values, lcp_values, inserted_rows, np.arange(first, last))


class _RankScanner:
    """Computes each inserted symbol's rank and the minimum LCP to its previous and next occurrences.

    Between chunks it retains only the last occurrence of each symbol and the LCP range minima between them.
    These rows are prepended to the next chunk as a summary of all earlier chunks.
    """

    def __init__(self, count: int, dtype):
        self._ranks = np.zeros(count, np.int64)
        self._above = np.zeros(count, dtype)
        self._below = np.zeros(count, dtype)
        self._passed = np.zeros(len(_ALPHABET), np.int64)
        self._kept = _Chunk(
            np.empty(0, np.uint8),
            np.empty(0, dtype),
            np.empty(0, np.intp),
            np.empty(0, np.intp),
        )

    def take(self, chunk: _Chunk) -> None:
        summary = self._kept
        symbols = np.concatenate((summary.symbols, chunk.symbols))
        lcp_values = np.concatenate((summary.common, chunk.common, chunk.common[:1]))
        inserted_rows = np.concatenate(
            (summary.added, chunk.added + len(summary.symbols))
        )
        slots = np.concatenate((summary.slots, chunk.slots))
        symbol_order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _ALPHABET, sorter=symbol_order), len(symbols)
        )
        is_inserted = np.zeros(len(symbols), bool)
        is_inserted[inserted_rows] = True

        # Process rows in descending order so that ``reduceat`` does almost no work between ranges.
        positions = np.flatnonzero(is_inserted.take(symbol_order, mode="wrap"))
        positions = positions[np.argsort(-symbol_order[positions])]
        rows = inserted_rows[::-1]
        reversed_slots = slots[::-1]
        row_symbols = symbols[rows].astype(np.intp)
        self._ranks[reversed_slots] = (
            self._passed[row_symbols] + positions - bounds[row_symbols]
        )
        has_prev = positions > bounds[row_symbols]
        has_next = positions + 1 < bounds[row_symbols + 1]
        self._above[reversed_slots[has_prev]] = 1 + _range_minima(
            lcp_values, symbol_order[positions[has_prev] - 1], rows[has_prev]
        )
        self._below[reversed_slots[has_next]] = 1 + _range_minima(
            lcp_values, rows[has_next], symbol_order[positions[has_next] + 1]
        )

        counts = np.diff(bounds)
        last_rows = np.sort(symbol_order[bounds[1:][counts > 0] - 1])
        pending = np.flatnonzero(is_inserted[last_rows])
        lcp_minima = _range_minima(lcp_values, np.append(-1, last_rows[:-1]), last_rows)
        self._passed += counts - (counts > 0)
        self._kept = _Chunk(
            symbols[last_rows],
            lcp_minima,
            pending,
            slots[np.searchsorted(inserted_rows, last_rows[pending])],
        )

    def next_insertions(
        self, string_ids: np.ndarray, symbols: np.ndarray
    ) -> _Insertions:
        """Return each suffix's position among the non-empty suffixes after prepending its symbol (LF mapping)."""
        counts = self._passed + np.bincount(
            self._kept.symbols, minlength=len(_ALPHABET)
        )
        order = np.argsort(symbols, kind="stable")
        rows = (np.cumsum(counts) - counts)[symbols[order]] + self._ranks[order]
        return _Insertions(
            rows, string_ids[order], self._above[order], self._below[order]
        )


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[left + 1 : right + 1]`` for each pair of bounds."""
    return np.minimum.reduceat(values, np.column_stack((left, right)).ravel() + 1)[::2]


def _build_suffix_array(bwt: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Recover the generalised suffix array from the BWT by traversing all strings backwards in lockstep."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        count, count + len(bwt), dtype=np.int32
    )
    string_ids = np.empty_like(lf_mapping)
    lengths = np.empty_like(lf_mapping)
    rows = active_ids = np.arange(count)
    length = 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, length
        is_active = bwt[rows] != SENTINEL
        rows = lf_mapping[rows[is_active]]
        active_ids = active_ids[is_active]
        length = length + 1
    return string_ids, lengths
