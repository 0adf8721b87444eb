"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywire.llm.arrays import (
    Intervals,
    TokenizedTexts,
    sizes_to_offsets,
    rolling_hashes,
    split_words,
    rebatch_by_text_size,
)
from tallywire.llm.census import HashedParts, is_recurring, find_recurring_hashes
from tallywire.llm.corpus import doc_id, sanitized_text

_BYTES_PER_WORD = 6
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, kept string"


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Each output row has ``doc_id``, ``n_words``, ``n_removed``, the merged ``removed`` intervals of word indices,
    and the ``kept`` words joined by single spaces. Words are compared exactly, and matches are computed on the
    original input. One 64-bit hash assigns a window to a bucket and an independent hash is compared within it,
    so the false positive rate is about 1 in 10**13 windows, regardless of corpus size.

    Null text is treated as empty, and no words are removed from texts shorter than the window. Repeats within a
    document are kept. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(doc_id().alias("owner"), sanitized_text())
    duplicate_hashes = find_recurring_hashes(
        texts.where(col("owner").isNotNull()),
        lambda text_batch: _hash_windows(split_words(text_batch), window)[1],
        lambda stats: stats.owners > stats.first_owners,
        _BYTES_PER_WORD,
    )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(batch, window)
            for batch in rebatch_by_text_size(batches)
        )

    return texts.join(duplicate_hashes, "owner", "left").mapInArrow(
        deduplicate_partition, _RESULT_SCHEMA
    )


def _hash_windows(words: TokenizedTexts, window: int) -> tuple[np.ndarray, HashedParts]:
    """Return the start offset, comparison hash and bucket hash of every window that fits within one text."""
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digest_halves = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, vocab_bytes)), np.uint64)
        .reshape(-1, 2)
        .T
    )
    starts = np.flatnonzero(
        np.arange(len(words.rows)) + window <= words.offsets[words.rows + 1]
    )
    hashes, bucket_hashes = (
        rolling_hashes(half[words.codes], window)[starts] for half in digest_halves
    )
    return starts, HashedParts(
        words.rows[starts], hashes, bucket_hashes >> np.uint64(16)
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    starts, hashed_windows = _hash_windows(words, window)
    is_duplicate = is_recurring(
        hashed_windows.rows, hashed_windows.hashes, batch["recurring"]
    )
    removed = Intervals.merging(starts[is_duplicate], window, words.offsets)
    keep_mask = ~removed.mask(len(words.codes))
    kept_words = pa.ListArray.from_arrays(
        sizes_to_offsets(words.sum_by_text(keep_mask)),
        words.vocabulary.take(words.codes[keep_mask]),
    )
    return pa.record_batch(
        {
            "doc_id": batch["owner"],
            "n_words": np.diff(words.offsets),
            "n_removed": words.sum_by_text(~keep_mask),
            "removed": removed.by_text(words.offsets),
            "kept": pc.binary_join(kept_words, " "),
        }
    )
