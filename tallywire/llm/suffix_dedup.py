"""Exact substring deduplication of a corpus using suffix arrays.

Column-wise index construction takes one pass per symbol of the longest string, so it works best on short
strings, and parallelism requires many independent indexes. Splitting texts at minimizers provides both. A
window's anchor is its minimum n-gram hash, and consecutive windows with the same anchor form a fragment.
Identical windows have the same anchor, so they go to the same index. Fragments are deduplicated before
indexing, and anchors that occur only once are skipped.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallywire.llm.arrays import (
    Intervals,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_run_starts,
    splitmix64,
    segment_sums,
    rebatch_by_text_size,
)
from tallywire.llm.census import (
    PIECE_BYTES,
    HashedParts,
    is_recurring,
    find_recurring_hashes,
)
from tallywire.llm.column_bwt import build_suffix_index
from tallywire.llm.corpus import doc_id, staged, sanitized_text
from tallywire.storage import folders

_FRAGMENTS_SCHEMA = "anchor bigint, bytes binary, rank bigint, owner bigint, start int, windows int, periodic boolean"
_SPANS_SCHEMA = "rank bigint, owner bigint, start int, windows int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"


@dataclass(frozen=True)
class SuffixSearchConfig:
    """Duplicate search settings. ``length`` is the minimum match size in bytes; the rest only affect performance."""

    length: int = 100
    anchor_bytes: int = 32
    fragments_per_index: int = 8192

    @property
    def grams(self) -> int:
        """The number of n-grams per window, which is also the maximum number of windows per fragment."""
        return max(self.length - self.anchor_bytes, 0) + 1


def remove_repeated_strings(
    docs: DataFrame, config: SuffixSearchConfig = SuffixSearchConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``config.length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Matches may
    overlap, never cross documents, and are computed on the original input. Each output row has ``doc_id``,
    ``n_bytes``, ``n_removed``, the merged ``removed`` intervals and the ``kept`` bytes, which may end mid-character.

    Null text is treated as empty, and texts shorter than the match length are unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash. Duplicate rows count as one document and each get the
    same result. Other columns are ignored, and empty input gives empty output. Executors must be able to access
    the shared scratch folder through ``pyarrow.fs``.
    """
    rank = coalesce(doc_id(), lit(np.iinfo(np.int64).max)).alias("rank")
    texts = docs.select(
        doc_id(), rank, xxhash64("doc_id", "text").alias("owner"), sanitized_text()
    )
    fragments = _find_recurring_fragments(texts, config)
    scratch_uri = folders.as_uri(
        docs.sparkSession, folders.scratch_folder(docs.sparkSession, "bwt")
    )

    def find_first_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in _rebatch_by_anchor(batches, config.fragments_per_index):
            is_isolated = _is_isolated_fragment(batch)
            yield batch.filter(is_isolated).select(
                ["rank", "owner", "start", "windows"]
            )
            pending.append(batch.filter(~is_isolated))
            if sum(map(len, pending)) >= config.fragments_per_index:
                yield _find_first_occurrences(
                    pa.concat_batches(pending), config, scratch_uri
                )
                pending = []
        if any(map(len, pending)):
            yield _find_first_occurrences(
                pa.concat_batches(pending), config, scratch_uri
            )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(batch, config.length)
            for batch in rebatch_by_text_size(batches)
        )

    by_anchor = (
        _reduce_skewed_anchors(fragments, config)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    first_spans = by_anchor.withColumn(
        "windows", F.length("bytes") - config.length + 1
    ).mapInArrow(find_first_spans, _SPANS_SCHEMA)
    spans = first_spans.withColumn("first", lit(True)).union(
        fragments.select(*first_spans.columns, lit(False))
    )
    spans_by_doc = spans.groupBy("rank", "owner").agg(
        collect_set(struct("start", "windows", "first")).alias("spans")
    )
    return texts.join(staged(spans_by_doc), ["rank", "owner"], "left").mapInArrow(
        deduplicate_partition, _RESULT_SCHEMA
    )


def _find_recurring_fragments(
    texts: DataFrame, config: SuffixSearchConfig
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once in the corpus."""

    def hash_anchors(text_batch: pa.Array) -> HashedParts:
        rows, _, _, is_periodic, anchors = _find_anchor_runs(
            *flatten_bytes(text_batch), config
        )
        # Count the anchor twice if the fragment may contain repeats of its own windows.
        return HashedParts(
            *(np.repeat(column, 1 + is_periodic) for column in (rows, anchors, anchors))
        )

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, PIECE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            runs = _find_anchor_runs(data, offsets, config)
            recurring_mask = is_recurring(runs[0], runs[-1], batch["recurring"])
            rows, starts, window_counts, is_periodic, anchors = (
                column[recurring_mask] for column in runs
            )
            sizes = window_counts + config.length - 1
            yield pa.record_batch(
                {
                    "anchor": anchors.view(np.int64),
                    "bytes": to_binary_array(
                        data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
                    ),
                    "rank": batch["rank"].take(rows),
                    "owner": batch["owner"].take(rows),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "periodic": is_periodic,
                }
            )

    recurring_anchors = find_recurring_hashes(
        texts, hash_anchors, lambda stats: stats.counts > 1, (config.grams + 1) / 2
    )
    return staged(
        texts.join(recurring_anchors, "owner").mapInArrow(
            extract_fragments, _FRAGMENTS_SCHEMA
        )
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, config: SuffixSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each fragment's row index, start offset, window count, possibly-periodic flag and anchor."""
    min_hashes = hashes = rolling_hashes(
        splitmix64(np.arange(256))[data], config.length - config.grams + 1
    )
    covered = 1
    while covered < config.grams:
        step = min(covered, config.grams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    starts = np.union1d(find_run_starts(min_hashes), offsets[offsets < len(min_hashes)])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(min_hashes))[1:], offsets[rows + 1] - config.length + 1
    )
    # Periodic text can keep the same anchor indefinitely, so split runs at the length one n-gram can anchor.
    fragment_counts = (-((starts - ends) // config.grams)).clip(0)
    run_indices = np.repeat(np.arange(len(starts)), fragment_counts)
    starts = starts[run_indices] + config.grams * concat_ranges(
        np.zeros_like(fragment_counts), fragment_counts
    )
    window_counts = np.minimum(ends[run_indices] - starts, config.grams)
    # A window can only repeat within a fragment if the minimizer n-gram slides out without changing the anchor.
    leading_minimizers = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
    is_periodic = np.searchsorted(
        leading_minimizers, starts + window_counts - 1
    ) > np.searchsorted(leading_minimizers, starts)
    return (
        rows[run_indices],
        starts,
        window_counts,
        is_periodic,
        splitmix64(min_hashes[starts]),
    )


def _reduce_skewed_anchors(
    fragments: DataFrame, config: SuffixSearchConfig
) -> DataFrame:
    """Keep the earliest copy of each fragment and split anchors with too many fragments for one index.

    A common line that appears in many different contexts skews its anchor. That anchor's fragments are exploded
    into single windows, each keyed by its own hash.
    """

    def keep_earliest(df: DataFrame) -> DataFrame:
        dedup_keys = ["anchor", "bytes", "periodic"]
        return (
            df.groupBy(dedup_keys)
            .agg(F.min(struct("rank", "owner", "start")).alias("place"))
            .select(*dedup_keys, "place.*")
        )

    deduped = staged(keep_earliest(fragments))
    skewed_anchors = staged(
        deduped.groupBy("anchor")
        .count()
        .where(col("count") > config.fragments_per_index)
    )
    shifts = explode(sequence(lit(0), F.length("bytes") - config.length))
    window = substring("bytes", col("shift") + 1, config.length)
    single_windows = (
        deduped.join(skewed_anchors, "anchor", "left_semi")
        .withColumn("shift", shifts)
        .withColumns(
            {
                "bytes": window,
                "periodic": lit(False),
                "start": col("start") + col("shift"),
            }
        )
        .withColumn("anchor", xxhash64("bytes"))
    )
    return (
        deduped
        if skewed_anchors.isEmpty()
        else deduped.join(skewed_anchors, "anchor", "left_anti").union(
            keep_earliest(single_windows)
        )
    )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted rows into batches of about ``batch_size`` rows, keeping each anchor in one batch."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > batch_size:
            anchors = buffer["anchor"].to_numpy()
            split_index = np.searchsorted(
                anchors, anchors[batch_size - 1], side="right"
            )
            if split_index == len(buffer):
                break
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer is not None:
        yield buffer


def _is_isolated_fragment(batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask of non-periodic fragments with a unique anchor, whose windows cannot repeat in the batch."""
    group_sizes = np.diff(
        find_run_starts(batch["anchor"].to_numpy()), append=len(batch)
    )
    return np.repeat(group_sizes == 1, group_sizes) & ~batch["periodic"].to_numpy(
        zero_copy_only=False
    )


def _find_first_occurrences(
    batch: pa.RecordBatch, config: SuffixSearchConfig, scratch_uri: str
) -> pa.RecordBatch:
    """Return the first occurrence of each distinct window in a batch of fragments, merged into consecutive runs."""
    data, offsets = flatten_bytes(batch["bytes"])
    index = build_suffix_index(data, offsets, scratch_uri)
    has_full_window = index.lengths >= config.length
    fragment_indices = index.strings[has_full_window]
    # Suffixes that start with the same window are adjacent, with an LCP of at least the window length.
    group_starts = np.flatnonzero(index.lcp[has_full_window] < config.length)

    doc_keys = np.column_stack((batch["rank"].to_numpy(), batch["owner"].to_numpy()))
    unique_doc_keys, doc_indices = np.unique(doc_keys, axis=0, return_inverse=True)
    ends = (doc_indices << 32) + batch["start"].to_numpy() + np.diff(offsets)
    first_positions = np.sort(
        np.minimum.reduceat(
            ends[fragment_indices] - index.lengths[has_full_window], group_starts
        )
    )
    run_starts = find_run_starts(first_positions - np.arange(len(first_positions)))
    rank, owner = unique_doc_keys[first_positions[run_starts] >> 32].T
    window_counts = np.diff(run_starts, append=len(first_positions)).astype(np.int32)
    return pa.record_batch(
        {
            "rank": rank,
            "owner": owner,
            "start": first_positions[run_starts].astype(np.int32),
            "windows": window_counts,
        }
    )


def _remove_duplicate_spans(
    batch: pa.RecordBatch, window_length: int
) -> pa.RecordBatch:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    data, offsets = flatten_bytes(batch["text"])
    starts, window_counts, is_first = (
        field.to_numpy(zero_copy_only=False)
        for field in batch["spans"].flatten().flatten()
    )
    starts = starts + offsets[pc.list_parent_indices(batch["spans"]).to_numpy()]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[concat_ranges(starts[~is_first], window_counts[~is_first])] = True
    is_duplicate[concat_ranges(starts[is_first], window_counts[is_first])] = False
    removed = Intervals.merging(np.flatnonzero(is_duplicate), window_length, offsets)
    keep_mask = ~removed.mask(len(data))
    kept_sizes = segment_sums(keep_mask, offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(offsets) - kept_sizes,
            "removed": removed.by_text(offsets),
            "kept": to_binary_array(data[keep_mask], sizes_to_offsets(kept_sizes)),
        }
    )
