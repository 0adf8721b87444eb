"""Tests for column-wise suffix sorting and byte-level substring deduplication."""

import hashlib
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tallywire.llm.arrays import sizes_to_offsets
from tallywire.llm.column_bwt import SENTINEL, build_suffix_index
from tallywire.llm.corpus import read_corpus
from tallywire.llm.queries import repeated_byte_strings
from tallywire.llm.suffix_dedup import SuffixSearchConfig, remove_repeated_strings
from tests.llm.corpora import to_multiset, make_documents, generate_text


def reference_removal_masks(texts: list[bytes], length: int) -> list[bytearray]:
    seen = set()
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(window)
    return masks


def apply_removal_mask(text: bytes, mask: bytearray) -> bytes:
    return bytes(byte for byte, is_removed in zip(text, mask) if not is_removed)


def check_index(strings: list[bytes], scratch_dir, chunk_rows: int) -> None:
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = sizes_to_offsets(np.array([len(s) for s in strings], int))
    index = build_suffix_index(data, offsets, scratch_dir.as_uri(), chunk_rows)
    suffixes = [
        (s[start:], string_id, start)
        for string_id, s in enumerate(strings)
        for start in range(len(s) + 1)
    ]
    suffixes.sort(key=lambda row: (row[0], -row[2], row[1]))
    assert list(zip(index.strings, index.lengths)) == [
        (string_id, len(suffix)) for suffix, string_id, _ in suffixes
    ]
    assert index.bwt.tolist() == [
        strings[string_id][start - 1] if start else SENTINEL
        for _, string_id, start in suffixes
    ]
    assert index.lcp.tolist() == [
        len(commonprefix([a[0], b[0]])) for a, b in zip([(b"",), *suffixes], suffixes)
    ]
    assert not any(scratch_dir.iterdir())


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é", max_size=9), max_size=9), st.sampled_from([1, 3, 8, 1000])
)
def test_index_matches_naive_suffix_sort(tmp_path_factory, strings, chunk_rows):
    check_index(
        [text.encode() for text in strings],
        tmp_path_factory.mktemp("tapes"),
        chunk_rows,
    )


def test_lcp_values_can_exceed_uint8_range(tmp_path):
    check_index([b"a" * 300, b"a" * 290 + b"b"], tmp_path, 100)


def test_removals_match_sequential_scan(spark, corpus):
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("doc_id", "text")]
    rows = [
        (row.doc_id, (row.text or "").encode())
        for row in read_corpus(spark, corpus).orderBy(*sort_keys).collect()
    ]
    distinct_rows = list(dict.fromkeys(rows))
    masks = dict(
        zip(
            distinct_rows,
            reference_removal_masks([text for _, text in distinct_rows], 100),
        )
    )
    expected = [
        (
            doc_id,
            len(text),
            sum(mask),
            sum(key for key, _ in groupby(mask)),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, text in rows
        for mask in [masks[doc_id, text]]
        for deduplicated in [apply_removal_mask(text, mask)]
    ]
    assert to_multiset(repeated_byte_strings(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize(
    "search",
    [SuffixSearchConfig(12, 4, 10), SuffixSearchConfig(9, 32, 200)],
    ids=["crowded", "unanchored"],
)
def test_skewed_anchors_and_small_indexes_do_not_affect_results(spark, search):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé", k=rng.randint(0, 50))) for _ in range(40)]
    texts += [
        f"{generate_text(seed, 3)} a common line {generate_text(100 + seed, 3)}"
        for seed in range(1, 60)
    ]
    encoded = [text.encode() for text in texts]
    rows = (
        remove_repeated_strings(make_documents(spark, texts), search)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, mask in zip(
        rows, encoded, reference_removal_masks(encoded, search.length), strict=True
    ):
        assert row.kept == apply_removal_mask(text, mask)
        assert [pos for span in row.removed for pos in range(*span)] == np.flatnonzero(
            mask
        ).tolist()
