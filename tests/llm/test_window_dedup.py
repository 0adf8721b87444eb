"""Tests for removing word windows that already occur in an earlier document."""

import hashlib

from tallywire.llm import census
from tallywire.llm.queries import repeated_word_windows
from tallywire.llm.window_dedup import remove_repeated_windows
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    generate_text,
    read_stored_documents,
)


def reference_deduplicated_words(docs: list[tuple], window: int) -> list[list[bytes]]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    deduplicated = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        removed_positions = {
            s + k
            for s in starts
            if first_doc_ids[tuple(words[s : s + window])] < doc_id
            for k in range(window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def test_removals_match_reference_implementation(spark, corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_stored_documents(corpus)]
    expected = [
        (
            doc_id,
            word_count,
            word_count - len(deduplicated),
            hashlib.sha256(b" ".join(deduplicated)).hexdigest(),
        )
        for (doc_id, text), deduplicated in zip(
            docs, reference_deduplicated_words(docs, 13)
        )
        for word_count in [len((text or "").encode().split())]
    ]
    assert to_multiset(repeated_word_windows(spark, corpus)) == to_multiset(expected)


def test_overlapping_or_adjacent_windows_merge_into_one_interval(spark):
    texts = ["a b c d . x y z", "a b c d x y z - a b c", "x y z", "p q r p q r"]
    rows = (
        remove_repeated_windows(make_documents(spark, texts), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(span) for span in row.removed] for row in rows] == [
        [],
        [(0, 7), (8, 11)],
        [(0, 3)],
        [],
    ]
    assert [row.kept for row in rows] == [texts[0], "-", "", texts[3]]


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark, monkeypatch):
    monkeypatch.setattr(census, "BUCKET_ENTRIES", 100)
    monkeypatch.setattr(census, "PIECE_BYTES", 300)
    texts = [
        f"{generate_text(seed, 8)} {generate_text(0, 20)} {generate_text(seed % 7, 9)}"
        for seed in range(1, 200)
    ]
    rows = (
        remove_repeated_windows(make_documents(spark, texts), window=5)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.encode().split() for row in rows] == reference_deduplicated_words(
        list(enumerate(texts)), 5
    )
