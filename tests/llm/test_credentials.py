"""Tests for credential scanning. All keys, passwords and addresses here are synthetic."""

import hashlib
import random
import re

from tallywire.llm.credentials import (
    ENDPOINT,
    IDENTIFIER,
    SECRET,
    CredentialPattern,
    find_credentials,
)
from tallywire.llm.queries import linked_credentials
from tests.llm.corpora import to_multiset, make_documents, read_stored_documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def extract_credential_spans(spark, texts, **options) -> list[list[tuple]]:
    rows = (
        find_credentials(make_documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.kind, text[s.start : s.end], *s.linked) for s in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_strong_spans_match_regex_reference(spark, corpus):
    expected = []
    for doc in read_stored_documents(corpus):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, regex, group, min_length) in enumerate(
                STRONG_PATTERNS
            )
            for match in re.finditer(regex, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        counts = (
            sum(pattern_index == i for _, pattern_index, _ in spans) for i in range(3)
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
            )
        )
    rows = linked_credentials(spark, corpus).collect()
    assert to_multiset(rows, 5) == to_multiset(expected)
    for row in rows:
        strong_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert (
            hashlib.sha256(",".join(strong_spans).encode()).hexdigest()
            == row.base_sha256
        )


def test_weak_matches_are_reported_only_when_linked(spark):
    opaque_key = "MadeUp0Key1For2This3Test4Only5AbCdEfGh67"
    cases = {
        "password=hunter2": [],
        "user=alice host=db.example.test": [],
        f"é {opaque_key}": [],
        "user=alice\n\npassword=hunter2": [],
        "user=alice\n[other]\npassword=hunter2": [],
        f"user=alice{' ' * 201}password=hunter2": [],
        f"user=alice{' ' * 200}password=hunter2": [
            ("account", "user=alice", SECRET),
            ("short_secret", "password=hunter2", IDENTIFIER),
        ],
        f"😀 AKIAMADEUPMADEUP00\n{opaque_key}\nhttps://api.example.test/v1.": [
            ("access", "AKIAMADEUPMADEUP00", SECRET),
            ("opaque", opaque_key, ENDPOINT, IDENTIFIER),
            ("url", "https://api.example.test/v1", SECRET),
        ],
        "AKIAMADEUPMADEUP00 host=db.example.test": [("access", "AKIAMADEUPMADEUP00")],
    }
    assert extract_credential_spans(spark, list(cases)) == list(cases.values())


def test_interval_join_matches_brute_force_linking(spark):
    roles = {"s": SECRET, "i": IDENTIFIER, "e": ENDPOINT}
    rng = random.Random(0)
    texts = [
        "".join(rng.choice("sie...\n") * rng.choice([1, 2, 5, 14]) for _ in range(60))
        for _ in range(40)
    ]
    expected = []
    for text in texts:
        expected.append([])
        for scope in text.split("\n\n"):
            matches = list(re.finditer("s+|i+|e+", scope))
            for match in matches:
                nearby_kinds = (
                    m[0][0]
                    for m in matches
                    if m.start() - match.end() <= 6 and match.start() - m.end() <= 6
                )
                if linked_roles := sorted(
                    {
                        roles[kind]
                        for kind in nearby_kinds
                        if (kind == "s") != (match[0][0] == "s")
                    }
                ):
                    expected[-1].append((match[0][0], match[0], *linked_roles))
    patterns = [
        CredentialPattern(kind, role, f"{kind}+") for kind, role in roles.items()
    ]
    assert (
        extract_credential_spans(spark, texts, patterns=patterns, reach=6) == expected
    )
