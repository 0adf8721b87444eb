"""Simple-8b encoding of unsigned integers (Anh and Moffat, 2010).

The top 4 bits of each 64-bit word are a selector that determines how many equal-width values are packed into the
remaining 60 bits, starting at the least significant bit. Values that do not fit are written as ``ESCAPE`` and
stored in a separate array. Each block of ``BLOCK_SIZE`` values starts on a word boundary, so any range of blocks
can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from tallywire.llm.arrays import concat_ranges

# Values per word and bits per value for each of the 16 selectors.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64
)
PAYLOAD_BITS = np.uint64(60)
ESCAPE = np.uint64((1 << 60) - 1)
BLOCK_SIZE = 960


class Packed(NamedTuple):
    """An encoded sequence of ``size`` values. Each row of ``blocks`` holds a block's word and escape offsets."""

    size: int
    blocks: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def to_words(self) -> np.ndarray:
        """Serialize to 64-bit words: a header of three counts, then the block offsets, packed words and escapes."""
        header = np.array([self.size, len(self.words), len(self.escapes)], np.uint64)
        blocks = self.blocks.astype("<u4").ravel().view("<u8")
        return np.concatenate((header, blocks, self.words, self.escapes)).astype("<u8")

    @classmethod
    def from_words(cls, buffer: np.ndarray) -> tuple["Packed", np.ndarray]:
        """Deserialize one sequence from the start of ``buffer`` and return it with the unread remainder."""
        size, n_words, n_escapes = buffer[:3].tolist()
        section_ends = np.cumsum([-(-size // BLOCK_SIZE) + 1, n_words, n_escapes])
        blocks, words, escapes, remainder = np.split(buffer[3:], section_ends)
        return cls(size, blocks.view("<u4").reshape(-1, 2), words, escapes), remainder


def encode(values: np.ndarray) -> Packed:
    """Encode ``values`` greedily, packing as many into each word as any selector allows."""
    values = values.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= ESCAPE)
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE

    best_selectors = _choose_densest_selectors(values)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    counts = SELECTOR_COUNTS[selectors]
    shifted = values << (
        concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
        * np.repeat(SELECTOR_WIDTHS[selectors], counts)
    )
    words = np.bitwise_or.reduceat(shifted, starts) | (
        selectors.astype(np.uint64) << PAYLOAD_BITS
    )
    block_bounds = np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    blocks = np.column_stack(
        (
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_indices, block_bounds),
        )
    )
    return Packed(len(values), blocks, words, escapes)


def decode(packed: Packed, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them in one vectorized pass."""
    stop = packed.size if stop is None else stop
    (word_start, escape_start), (word_stop, escape_stop) = packed.blocks[
        [start // BLOCK_SIZE, -(-stop // BLOCK_SIZE)]
    ]
    words = packed.words[word_start:word_stop]
    selectors = (words >> PAYLOAD_BITS).astype(np.intp)
    counts = SELECTOR_COUNTS[selectors]
    widths = SELECTOR_WIDTHS[selectors]
    values = np.repeat(words, counts)
    values >>= concat_ranges(np.zeros_like(counts), counts).view(np.uint64) * np.repeat(
        widths, counts
    )
    values &= np.repeat((np.uint64(1) << widths) - np.uint64(1), counts)
    if escape_stop > escape_start:
        values[values == ESCAPE] = packed.escapes[escape_start:escape_stop]
    return values[start % BLOCK_SIZE :][: stop - start]


def _choose_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    # Find the first selector wide enough for each value. Padding gets an out-of-range selector so it is never packed.
    min_selectors = np.full(
        -(-len(values) // BLOCK_SIZE) * BLOCK_SIZE, len(SELECTOR_COUNTS), np.uint8
    )
    min_selectors[: len(values)] = 0
    limits = np.uint64(1) << SELECTOR_WIDTHS
    for limit in limits[limits <= values.max(initial=0)]:
        min_selectors[: len(values)] += values >= limit

    window_max = min_selectors.reshape(-1, BLOCK_SIZE)
    window_size = 1
    best_selectors = np.full(window_max.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        # The window size at most doubles per iteration, so two overlapping windows give the next sliding maximum.
        step = SELECTOR_COUNTS[selector] - window_size
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        window_size = SELECTOR_COUNTS[selector]
        best_selectors[:, : window_max.shape[1]] -= window_max <= selector
    return best_selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value by stepping through ``selectors``, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_SIZE > 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)
