"""Tests for Simple-8b encoding and the token files that use it."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallywire.llm import simple8b, token_files
from tallywire.llm.queries import default_tokenization, packed_token_ids
from tallywire.llm.token_files import read_token_files, write_token_files
from tallywire.llm.tokenization import TokenizerConfig
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    generate_text,
    read_stored_documents,
)

runs_strategy = st.lists(
    st.tuples(st.integers(0, 64), st.sampled_from([1, 2, 7, 59, 130, 961])), max_size=8
)


def generate_values(widths_and_counts) -> np.ndarray:
    rng = np.random.default_rng(0)
    runs = [
        rng.integers(0, 1 << width, count, np.uint64)
        for width, count in widths_and_counts
    ]
    return np.concatenate([np.empty(0, np.uint64), *runs])


@settings(deadline=None, database=None)
@given(runs_strategy, st.floats(0, 1), st.floats(0, 1))
def test_simple8b_round_trips_full_arrays_and_slices(
    widths_and_counts, fraction_a, fraction_b
):
    values = generate_values(widths_and_counts)
    packed, trailing_words = simple8b.Packed.from_words(
        np.append(simple8b.encode(values).to_words(), np.uint64(7))
    )
    start, stop = sorted(
        int(fraction * len(values)) for fraction in (fraction_a, fraction_b)
    )
    assert trailing_words.tolist() == [7]
    assert simple8b.decode(packed).tolist() == values.tolist()
    assert simple8b.decode(packed, start, stop).tolist() == values[start:stop].tolist()


@settings(deadline=None, database=None)
@given(runs_strategy)
def test_simple8b_packs_each_word_greedily(widths_and_counts):
    values = generate_values(widths_and_counts)
    expected = []
    layouts = list(
        enumerate(
            zip(simple8b.SELECTOR_COUNTS.tolist(), simple8b.SELECTOR_WIDTHS.tolist())
        )
    )
    for start in range(0, len(values), simple8b.BLOCK_SIZE):
        remaining = np.minimum(
            values[start : start + simple8b.BLOCK_SIZE], simple8b.ESCAPE
        ).tolist()
        while remaining:
            selector, count = next(
                (s, n)
                for s, (n, bits) in layouts
                if n <= len(remaining) and max(remaining[:n]) < 1 << bits
            )
            expected.append(selector)
            remaining = remaining[count:]
    assert (simple8b.encode(values).words >> np.uint64(60)).tolist() == expected


def test_simple8b_words_and_escapes_match_hand_computed_values():
    packed = simple8b.encode(
        np.array([1, 2, 1 << 19, (1 << 60) - 1, (1 << 64) - 1], np.uint64)
    )
    assert packed.words.tolist() == [
        13 << 60 | 1 << 59 | 2 << 20 | 1,
        (1 << 64) - 1,
        (1 << 64) - 1,
    ]
    assert packed.escapes.tolist() == [(1 << 60) - 1, (1 << 64) - 1]


def test_token_files_match_full_text_tokenization(spark, corpus):
    tokenizer = Tokenizer.from_file(default_tokenization().tokenizer_file)
    expected = []
    start = 0
    sorted_by_checksum = sorted(
        read_stored_documents(corpus),
        key=lambda doc: zlib.crc32((doc["text"] or "").encode()),
    )
    for doc in sorted(
        sorted_by_checksum, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"])
    ):
        ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(packed_token_ids(spark, corpus)) == to_multiset(expected)


def test_texts_round_trip_across_frames_in_requested_order(spark, root, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_TEXT_BYTES", 500)
    texts = [f"  {generate_text(seed, 40)}\n\né" for seed in range(60)]
    lossless_config = TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    write_token_files(
        make_documents(spark, texts), root, lossless_config, [-col("doc_id")]
    )
    stored_ids = [
        np.frombuffer(row.ids, "<u4")
        for row in read_token_files(spark, root).orderBy("start").collect()
    ]
    assert (
        Tokenizer.from_file(lossless_config.tokenizer_file).decode_batch(
            [ids[:-1] for ids in stored_ids]
        )
        == texts[::-1]
    )
    assert spark.read.parquet(f"{root}/manifest").count() > 20
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, texts), root, lossless_config)


def test_reader_ignores_orphaned_shard_and_rejects_corrupt_shard(spark, root):
    write_token_files(
        make_documents(spark, [generate_text(0, 50)]), root, default_tokenization()
    )
    (shard,) = Path(root, "shards").iterdir()
    shard.with_name("000000-abandoned.s8b").write_bytes(shard.read_bytes()[:40])
    assert read_token_files(spark, root).count() == 1
    shard.write_bytes(shard.read_bytes()[:-1] + b"\x00")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, root).count()
