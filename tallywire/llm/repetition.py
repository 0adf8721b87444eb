"""Quality filters based on the fraction of a document covered by repeated n-grams and duplicate lines."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from tallywire.llm.arrays import (
    HASH_BASE,
    Intervals,
    TokenizedTexts,
    flatten_bytes,
    apply_text_udf,
    splitmix64,
    segment_sums,
    split_words,
    to_struct_array,
)
from tallywire.llm.corpus import doc_id, sanitized_text

SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "line_coverage double, ngram_coverage array<double>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. ``max_ngram_coverage`` holds (n-gram length, maximum fraction) pairs."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_line_coverage: float = 0.2
    # The thresholds for n >= 5 come from the MassiveText filters (Rae et al., 2021).
    max_ngram_coverage: tuple[tuple[int, float], ...] = (
        (3, 0.5),
        (4, 0.3),
        (5, 0.15),
        (6, 0.14),
        (7, 0.13),
        (8, 0.12),
        (9, 0.11),
        (10, 0.10),
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and pass/fail flags for each row of ``docs``, without a shuffle.

    ``ngram_coverage`` maps each n-gram length to the fraction of word characters covered by n-grams that repeat
    within the text, including their first occurrence. ``line_coverage`` is the fraction of characters in lines
    that duplicate an earlier line. ``base_failed`` flags texts with too few words or too many words in repeated
    windows. ``kept`` is true if those checks pass and every coverage metric is within its limit.

    Null or blank texts score zero on every metric and fail. Rows are evaluated independently, so null or
    duplicate ids and duplicate rows are preserved. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    metrics = apply_text_udf(
        lambda texts: _compute_metrics(texts, rules), _METRICS_SCHEMA, sanitized_text()
    )
    metrics_df = docs.select(doc_id(), metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    n_words = col("n_words")
    coverage = col("ngram_coverage")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (col("line_coverage") <= rules.max_line_coverage)
    for index, (_, limit) in enumerate(rules.max_ngram_coverage):
        passes_filters &= coverage[index] <= limit
    lengths = lit([length for length, _ in rules.max_ngram_coverage]).cast("array<int>")
    return metrics_df.withColumns(
        {
            "ngram_coverage": map_from_arrays(lengths, coverage),
            "base_failed": base_failed,
            "kept": passes_filters,
        }
    )


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_chars = words.sum_by_text(word_lengths)
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    symbol_counts = segment_sums(
        np.isin(np.arange(256), list(SYMBOLS))[vocab_bytes], vocab_offsets
    )

    lengths = [length for length, _ in rules.max_ngram_coverage]
    repeat_masks = {
        length: Intervals.merging(starts, length, words.offsets).mask(len(word_lengths))
        for length, starts in _find_repeated_ngrams(
            words, max([rules.repeat_window, *lengths])
        )
        if length in (rules.repeat_window, *lengths)
    }
    coverage = np.array(
        [
            words.sum_by_text(word_lengths * repeat_masks[length]) / word_chars.clip(1)
            for length in lengths
        ]
    )
    n_dup_lines, line_coverage = _measure_duplicate_lines(texts)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=word_chars,
        n_symbols=words.sum_by_text(symbol_counts[words.codes]),
        n_dup_lines=n_dup_lines,
        n_repeat_words=words.sum_by_text(repeat_masks[rules.repeat_window]),
        line_coverage=line_coverage,
        ngram_coverage=pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(lengths), coverage.T.ravel()
        ),
    )


def _find_repeated_ngrams(
    words: TokenizedTexts, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the start positions of the n-grams that repeat within their text.

    Rolling hashes are seeded with the text's row index and extended by one word per iteration. Only repeated
    n-grams are extended, because an n-gram can only repeat if its prefix does.
    """
    word_hashes = splitmix64(np.arange(len(words.vocabulary)))[words.codes]
    text_ends = words.offsets[words.rows + 1]
    starts = np.arange(len(word_hashes))
    hashes = splitmix64(~words.rows)
    for length in range(1, max_length + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * np.uint64(HASH_BASE) + word_hashes[starts + length - 1]
        )
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield length, starts


def _measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate line count and the fraction of its characters in those lines.

    Blank lines are ignored, and the first occurrence of a line does not count as a duplicate.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    rows = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank]
    codes = lines.dictionary_encode().indices.to_numpy()[non_blank]
    lengths = pc.utf8_length(lines).to_numpy()[non_blank]
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[np.unique(rows * len(lines) + codes, return_index=True)[1]] = False
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return segment_sums(is_duplicate, offsets), segment_sums(
        lengths * is_duplicate, offsets
    ) / segment_sums(lengths, offsets).clip(1)
