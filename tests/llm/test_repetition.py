"""Tests for repetition coverage metrics and the quality rules that use them."""

from collections import Counter

import pytest

from tallywire.llm.queries import repetition_verdicts
from tallywire.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    generate_text,
    read_stored_documents,
)


def words_in_repeated_ngrams(words: list[str], n: int) -> list[str]:
    ngrams = list(zip(*(words[shift:] for shift in range(n))))
    counts = Counter(ngrams)
    return [
        words[pos]
        for pos in {
            s + k
            for s, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
    ]


def reference_repetition_result(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    char_count = len("".join(words))
    repeated_word_count = len(words_in_repeated_ngrams(words, 5))
    duplicate_line_coverage = (len("".join(lines)) - len("".join(set(lines)))) / max(
        len("".join(lines)), 1
    )
    limits = dict(RepetitionRules().max_ngram_coverage)
    ngram_coverage = {
        n: len("".join(words_in_repeated_ngrams(words, n))) / max(char_count, 1)
        for n in limits
    }
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    passed = (
        not base_failed
        and duplicate_line_coverage <= 0.2
        and all(ngram_coverage[n] <= limits[n] for n in limits)
    )
    counts = (
        len(words),
        char_count,
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return (
        *counts,
        base_failed,
        passed,
        duplicate_line_coverage,
        ngram_coverage[3],
        ngram_coverage[5],
        ngram_coverage[10],
    )


def test_metrics_match_reference_implementation(spark, corpus):
    expected = [
        (doc["doc_id"], *reference_repetition_result(doc["text"] or ""))
        for doc in read_stored_documents(corpus)
    ]
    assert to_multiset(repetition_verdicts(spark, corpus)) == to_multiset(expected)


def test_long_repeated_words_fail_only_the_coverage_rule(spark):
    repeated_phrase = " ".join(letter * 20 for letter in "abcde")
    text = f"{repeated_phrase} {generate_text(0, 60)} {repeated_phrase}"
    (row,) = evaluate_repetition(make_documents(spark, [text])).collect()
    assert (row.n_repeat_words, row.base_failed, row.kept) == (10, False, False)
    assert (row.ngram_coverage[5], row.ngram_coverage[6]) == (
        pytest.approx(200 / row.word_chars),
        0,
    )
