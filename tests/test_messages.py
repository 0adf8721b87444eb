"""Tests for message decoding, validation and repair. The malformed payloads are synthetic."""

import math

from tallywire.operators.messages import decode, repair_dead_letters, validate_records
from tests.support import (
    time_at,
    make_dataframe,
    make_payload,
    make_posting,
    record,
    collect_sorted_tuples,
)

VALID_POSTING = make_posting("t", 1.5, 0)
NULL_FIELDS = (None, None, None)

# Each case is (payload, expected (transaction_id, amount, event_time), expected rejection reason).
PAYLOAD_CASES = [
    (make_payload(VALID_POSTING), ("t", 1.5, time_at(0)), None),
    (
        make_payload(VALID_POSTING, amount=17, transaction_id=7),
        ("7", 17.0, time_at(0)),
        None,
    ),
    (
        make_payload(VALID_POSTING, till={"amount": 0}, Amount=9, memo="x" * 200_000),
        ("t", 1.5, time_at(0)),
        None,
    ),
    (make_payload(VALID_POSTING, amount=math.nan), ("t", None, time_at(0)), None),
    (make_payload(VALID_POSTING, amount=-math.inf), ("t", None, time_at(0)), None),
    (
        make_payload(VALID_POSTING, amount=None, transaction_id="", source_system=None),
        ("", None, time_at(0)),
        None,
    ),
    (
        make_payload(VALID_POSTING).replace(b"1.5", b"1e999"),
        ("t", None, time_at(0)),
        None,
    ),
    (
        make_payload(VALID_POSTING, amount=None).replace(
            b"{", b'{"till": {"no": 1, "no": 2}, '
        ),
        ("t", None, time_at(0)),
        None,
    ),
    (None, NULL_FIELDS, "empty_payload"),
    (b"", NULL_FIELDS, "empty_payload"),
    (b" ", NULL_FIELDS, "malformed_json"),
    (b"null", NULL_FIELDS, "malformed_json"),
    (b"not json", NULL_FIELDS, "malformed_json"),
    (b"\xc3\x01\xff", NULL_FIELDS, "malformed_json"),
    (b"[" + make_payload(VALID_POSTING) + b"]", NULL_FIELDS, "malformed_json"),
    (make_payload(VALID_POSTING)[:-1], NULL_FIELDS, "malformed_json"),
    (make_payload(VALID_POSTING, amount="abc")[:-9], NULL_FIELDS, "malformed_json"),
    (make_payload(VALID_POSTING, amount="2.5"), ("t", None, time_at(0)), "bad_amount"),
    (make_payload(VALID_POSTING, amount="NaN"), ("t", None, time_at(0)), "bad_amount"),
    (
        make_payload(VALID_POSTING, amount={"units": 3}, transaction_id=None),
        (None, None, time_at(0)),
        "bad_amount",
    ),
    (b"{}", NULL_FIELDS, "missing_transaction_id"),
    (
        make_payload(VALID_POSTING, account_id=None, event_time=None),
        ("t", 1.5, None),
        "missing_account_id",
    ),
    (
        make_payload(VALID_POSTING, event_time="garbage"),
        ("t", 1.5, None),
        "bad_event_time",
    ),
    (
        make_payload(VALID_POSTING, event_time=1711929600123),
        ("t", 1.5, None),
        "bad_event_time",
    ),
]


def make_log_records(spark, payloads, **overrides):
    return make_dataframe(
        spark,
        "txn_log",
        [
            record(offset, payload, **overrides)
            for offset, payload in enumerate(payloads)
        ],
    )


def test_invalid_field_decodes_to_null_and_malformed_payload_to_all_nulls(spark):
    decoded_df = decode(
        make_log_records(spark, [payload for payload, _, _ in PAYLOAD_CASES]),
        keep=["log_offset"],
    )
    expected = [
        (offset, *fields) for offset, (_, fields, _) in enumerate(PAYLOAD_CASES)
    ]
    assert (
        collect_sorted_tuples(
            decoded_df, "log_offset", "transaction_id", "amount", "event_time"
        )
        == expected
    )


def test_validation_reports_first_applicable_rejection_reason(spark):
    validated_df = validate_records(
        make_log_records(spark, [payload for payload, _, _ in PAYLOAD_CASES])
    )
    assert collect_sorted_tuples(validated_df, "log_offset", "reason") == list(
        enumerate(reason for _, _, reason in PAYLOAD_CASES)
    )


def test_truncated_payloads_are_rejected_as_malformed_json(spark):
    full_payload = make_payload(VALID_POSTING, amount="wordy", tags=[1, {"a": "b"}])
    validated_df = validate_records(
        make_log_records(
            spark, [full_payload[:length] for length in range(1, len(full_payload))]
        )
    )
    assert collect_sorted_tuples(
        validated_df.select(
            "transaction_id", "account_id", "event_time", "reason"
        ).distinct(),
        "*",
    ) == [(None, None, None, "malformed_json")]


def test_all_applicable_repairs_are_applied_and_recorded(spark):
    rejected_payloads = [
        make_payload(VALID_POSTING, amount="-12.50"),
        make_payload(
            VALID_POSTING, amount="7", account_id=None, event_time=1711929600250
        ),
        make_payload(VALID_POSTING, amount="1,5"),
        make_payload(VALID_POSTING, amount="1e3"),
        make_payload(VALID_POSTING, amount="7", transaction_id=None),
        make_payload(VALID_POSTING, event_time=1711929600),
        make_payload(VALID_POSTING, event_time="1711929600250"),
        make_payload(VALID_POSTING, amount="7")[:-1],
    ]
    repaired_df = repair_dead_letters(
        make_log_records(spark, rejected_payloads, msg_key=b"ACC-0009")
    )
    assert collect_sorted_tuples(
        repaired_df, "log_offset", "account_id", "amount", "event_time", "repairs"
    ) == [
        (0, "ACC-0001", -12.5, time_at(0), "amount"),
        (1, "ACC-0009", 7.0, time_at(0.25), "amount,account,time"),
    ]


def test_non_utf8_key_is_not_used_to_repair_account_id(spark):
    assert repair_dead_letters(
        make_log_records(
            spark, [make_payload(VALID_POSTING, account_id=None)], msg_key=b"\xff\xfe"
        )
    ).isEmpty()
