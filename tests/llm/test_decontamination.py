"""Tests for benchmark contamination detection."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tallywire.llm.decontamination import (
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    with_fingerprints,
    join_within_radius,
)
from tallywire.llm.queries import benchmark_leaks
from tallywire.session import overridden
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    generate_text,
    read_stored_documents,
)


def make_benchmark(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def normalize_words(text: str | None) -> str:
    return " ".join(["", *re.findall(r"[^\W_]+", (text or "").upper()), ""])


def containment(item: list[str], text: list[str]) -> float:
    """Return the maximum fraction of the item's shingles found in any window of the text."""

    def get_shingles(words: list[str]) -> set:
        return set(zip(*(words[shift:] for shift in range(5))))

    item_shingles = get_shingles(item)
    width = len(item) + len(item) // 4 * 2
    return max(
        len(item_shingles & get_shingles(text[i : i + width])) for i in range(len(text))
    ) / len(item_shingles)


def make_edited_copies(items: list[list[str]]) -> list[tuple[int, list[str]]]:
    """Return (item ID, words) pairs, each embedding a synthetically edited item after a prefix of 0 to 11 words."""
    rng, copies = random.Random(0), []
    for item_id, words in enumerate(items):
        trim, half = (len(words) - 4) // 5, len(words) // 2
        edits = [
            words[trim:],
            words[:-trim],
            words[trim + 1 :],
            words[half:] + words[:half],
        ]
        edits += [
            words[:half] + ["extra"] * (len(words) // 4 * 2 + excess) + words[half:]
            for excess in (0, 1)
        ]
        for pos in (0, rng.randrange(len(words) - 3), len(words) - 3):
            edits += [
                words[:pos] + replacement + words[pos + 3 :]
                for replacement in ([], ["some", "other", "words"])
            ]
        for edit in edits:
            padding = generate_text(rng.getrandbits(32), 20, "zhu qwe yx").split()
            copies += [
                (item_id, padding[:offset] + edit + padding[11:] * (offset // 6))
                for offset in range(12)
            ]
    return copies


def test_leaks_match_substring_search(spark, corpus):
    benchmark_rows = pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    items = {
        (item["item_id"], normalize_words(item["text"])) for item in benchmark_rows
    }
    expected = []
    for doc in read_stored_documents(corpus):
        text = normalize_words(doc["text"])
        leaked_ids = frozenset(
            item_id for item_id, item in items if item.split() and item in text
        )
        expected.append((doc["doc_id"], bool(leaked_ids), leaked_ids))
    rows = benchmark_leaks(spark, corpus).collect()
    assert to_multiset(
        [
            (r.doc_id, r.contaminated, frozenset(leak.item_id for leak in r.leaks))
            for r in rows
        ]
    ) == to_multiset(expected)


@pytest.mark.parametrize("widest", [1, 5, 47])
def test_fingerprint_is_bitwise_majority_of_hashes(spark, widest):
    rng = random.Random(0)
    rows = [
        ([to_signed_int64(rng.getrandbits(64)) for _ in range(size + 2)], 2, size)
        for size in range(1, widest + 1, 2)
    ]
    windows_df = spark.createDataFrame(
        rows, "hashes array<bigint>, offset int, size int"
    )
    with overridden(spark, {"spark.sql.constraintPropagation.enabled": "false"}):
        for row in with_fingerprints(windows_df, widest).collect():
            votes = [
                sum(value >> bit & 1 for value in row.hashes[2:]) for bit in range(64)
            ]
            assert row.fingerprint == to_signed_int64(
                sum(1 << bit for bit in range(64) if 2 * votes[bit] > row.size)
            )


def test_block_join_returns_exactly_the_fingerprints_within_radius(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    rows = [
        (
            n,
            n % 10,
            to_signed_int64(
                centre ^ sum(1 << b for b in rng.sample(range(64), n % 10))
            ),
            5,
        )
        for n in range(3000)
    ]
    windows_df = spark.createDataFrame(
        rows, "number int, distance int, fingerprint bigint, size int"
    )
    index_df = spark.createDataFrame(
        [(to_signed_int64(centre), 5)], "fingerprint bigint, size int"
    )
    matched_ids = {
        row.number
        for row in join_within_radius(
            windows_df, index_df, LeakSearchConfig(radius=7)
        ).collect()
    }
    assert matched_ids == {row_id for row_id, distance, _, _ in rows if distance <= 7}


def test_sharded_index_finds_items_of_any_length_at_any_offset(spark):
    items = [generate_text(length, length) for length in (*range(5, 60), 400)]
    texts = [
        f"{generate_text(1000, offset)} {item} {generate_text(1001, offset % 2)}"
        for item in items
        for offset in range(7)
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        LeakSearchConfig(index_rows=30_000),
    )
    actual = [
        [tuple(leak)[:2] for leak in row.leaks]
        for row in leaks_df.orderBy("doc_id").collect()
    ]
    assert actual == [[(doc_id // 7, 1.0)] for doc_id in range(len(texts))]


def test_drop_leaks_removes_edited_items_but_keeps_fragments_and_shared_preambles(
    spark,
):
    words = generate_text(1, 50).split()
    preamble = generate_text(2, 40)
    items = [
        " ".join(words),
        *(f"{preamble} {generate_text(seed, 6)}" for seed in range(10, 40)),
    ]
    contaminated = [
        words[:20] + ["other"] + words[21:],
        words[:30] + ["extra"] + words[30:],
        words[:9] + words[10:],
    ]
    clean = [words[:30], words[::-1], preamble.split()]
    docs_df = make_documents(
        spark,
        [
            f"{generate_text(3, 21)} {' '.join(passage)} {generate_text(4, 21)}"
            for passage in contaminated + clean
        ],
    )
    filtered_df = drop_leaks(docs_df, make_benchmark(spark, items))
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [3, 4, 5]


def test_edited_and_truncated_items_match_brute_force_at_every_offset(spark):
    items = [generate_text(length, length).split() for length in range(11, 60, 4)]
    copies = make_edited_copies(items)
    scores = {
        (doc_id, item_id): containment(items[item_id], text)
        for doc_id, (item_id, text) in enumerate(copies)
    }
    expected = {pair: round(score, 9) for pair, score in scores.items() if score >= 0.8}
    docs_df = make_documents(spark, [" ".join(text) for _, text in copies])
    rows = find_leaks(
        docs_df, make_benchmark(spark, [" ".join(item) for item in items])
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in rows
        for leak in row.leaks
    }
    assert len(actual) == len(expected) < len(copies)
    assert actual == expected


def test_item_shorter_than_a_shingle_requires_full_match(spark):
    # The items and texts are synthetic test data.
    items = [
        "zhu",
        "qwe yx",
        "red green blue",
        "one two three four",
        "天空为什么是蓝色的？",
        "?!",
    ]
    texts = [
        f"{generate_text(5, offset)} {item.upper()} {generate_text(6, offset)}"
        for item in items[:5]
        for offset in range(3)
    ]
    clean = ["zhuzhu", "yx qwe", "red green and blue", "one two three", "?!", "", None]
    leaks_df = find_leaks(
        make_documents(spark, texts + clean),
        make_benchmark(spark, items),
        LeakSearchConfig(index_rows=3),
    )
    actual = [
        [tuple(leak) for leak in row.leaks]
        for row in leaks_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        [(doc_id // 3, 1.0, doc_id % 3)] for doc_id in range(len(texts))
    ] + [[]] * len(clean)
