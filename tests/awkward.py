"""Seeded input tables that cover the jobs' edge cases. All rows, including malformed ones, are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import InputTables, time_at, make_payload, record, write_tables

ACCOUNTS = (
    ["ACC-0001"] * 12
    + [None] * 4
    + ["ACC-0002"] * 3
    + ["acc-0002", "ACC-0003 ", "", "ＡＣＣ-4", "A_pos"]
)
SYSTEMS = (
    ["pos_sys"] * 8
    + ["gl_sys"] * 6
    + ["billing_sys", "subscriptions_sys", "GL_SYS", "sys", None]
)
CURRENCIES = ["USD"] * 12 + ["EUR", None, "usd", "USD\n"]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.0013,
    9100.37,
    -4300.11,
    250_000.5,
]

# Offsets in seconds from the midnight at which replays are split, spaced by whole days, the session limit and small steps.
BURST_START_SECONDS = [
    -3 * 86_400,
    -2 * 86_400,
    -86_400,
    -82_800,
    -1_800,
    -240,
    0,
    1_800,
    3_600,
    86_400,
    2 * 86_400,
]
STEP_SECONDS = [0, 0, 0, 0.000001, 30, 60, 119.999999, 120, 180, 240, 600]
DELAY_SECONDS = [0, 0, 0, 1, 30, 180, 181, 480, 90_000, -900]

NON_JSON_PAYLOADS = [None, b"", b" ", b"ping"]
MALFORMED_PAYLOADS = [
    *NON_JSON_PAYLOADS,
    b'"ping"',
    b"42",
    b"null",
    b"[]",
    b"{}",
    b'[{"amount": 1}]',
    b"\xc3\x01\xff",
]
MALFORMED_FIELDS = [
    {"amount": "12.50"},
    {"amount": "-7", "account_id": None, "event_time": 1711929600123},
    {"amount": "1,5"},
    {"amount": "NaN"},
    {"amount": True},
    {"amount": {"units": 3}},
    {"amount": [1]},
    {"amount": 17},
    {"transaction_id": 123456789012345},
    {"event_time": 1711929600123},
    {"event_time": "1711929600123"},
    {"event_time": 1711929600},
    {"event_time": "2024-02-30T10:15:00"},
    {"event_time": "2024-03-31T02:30:00"},
    {"event_time": "2024-03-31 23:59:59.5Z"},
    {"event_time": "2024-04-01T05:30:00+05:30"},
    {"Amount": 5, "till": {"amount": 0}, "tags": [], "renewal": False, "memo": None},
]
STATE_TUPLES = [
    None,
    "[9.0, 20.5]",
    '["X", 3.0, 110.25]',
    "[null, 4, -8]",
    "[1e15, 2.5]",
    "[2e15, 2.5]",
    "[0.0, 1.0]",
    "[2.5, 1.0]",
    '["9", 1.0]',
    '[9, "1.0"]',
    "[9.0, NaN]",
    "[9.0, null]",
    "[NaN, 1.0]",
    "[9.0, 20.",
    "[9.0]",
    '["X", 1.0, 2.0, 3.0]',
    '{"count": 9, "mean": 1}',
]


def postings(rng: random.Random, count: int) -> list[dict]:
    """Generate postings on a coarse grid of times and amounts, so that ties and boundary values are common."""
    rows = []
    for i in range(count):
        event_seconds = rng.choice(BURST_START_SECONDS) + rng.choice(STEP_SECONDS)
        typical_amount = round(rng.uniform(5, 300), 2)
        row = {
            "transaction_id": rng.choice(
                [f"t{i}"] * 16 + [f"t{i // 2}", "0", "", None]
            ),
            "account_id": rng.choice(ACCOUNTS),
            "source_system": rng.choice(SYSTEMS),
            "amount": rng.choice(
                [49.99] * 5
                + [-49.99] * 3
                + [typical_amount] * 3
                + [rng.choice(EDGE_CASE_AMOUNTS)]
            ),
            "currency": rng.choice(CURRENCIES),
            "event_time": rng.choice(
                [time_at(event_seconds)] * 30 + [None, datetime(2000, 1, 1)]
            ),
            "arrived_at": time_at(int(event_seconds) + rng.choice(DELAY_SECONDS)),
        }
        rows.append(row)
        if rng.random() < 0.08:
            rows.append(
                {
                    **row,
                    "arrived_at": row["arrived_at"]
                    + timedelta(days=rng.choice([0, 0, 1])),
                }
            )
    return rows


def _generate_log(rng: random.Random) -> list[dict]:
    next_offsets = [0, 4_000, 5_000_000_000]
    records = []
    for row in sorted(postings(rng, 700), key=lambda row: row["arrived_at"]):
        partition = rng.choice([0, 0, 0, 1, 2])
        payload = make_payload(row)
        malformed = make_payload(row, **rng.choice(MALFORMED_FIELDS))
        value = rng.choice(
            [payload] * 12
            + [malformed, malformed, payload[:-1], rng.choice(MALFORMED_PAYLOADS)]
        )
        key = rng.choice(
            [(row["account_id"] or "ACC-0009").encode()] * 6 + [None, b"\xff\xfe", b""]
        )
        metadata = {
            "log_partition": partition,
            "log_time": row["arrived_at"],
            "msg_key": key,
        }
        records.append(record(next_offsets[partition], value, **metadata))
        next_offsets[partition] += rng.choice([1] * 8 + [2, 70_000])
    return records


def _generate_export_lines(rng: random.Random) -> list[dict]:
    header = "transaction_id,account_id,source_system,amount,currency,event_time"
    lines = [header]
    for row in postings(rng, 300):
        fields = [
            str(value).replace("\n", "") if value is not None else ""
            for value in row.values()
        ][:6]
        fields[2] = rng.choice(
            [fields[2]] * 8 + ['pos, lane "2"', "back\\slash", "# note"]
        )
        fields[3] = rng.choice(
            [fields[3]] * 8 + ["1,234.50", "+1e3", "1e999", "0x10", "12d"]
        )
        fields = rng.choice(
            [fields] * 10
            + [fields[:5], [*fields, ""], [*fields, "extra"], ["#1", *fields[1:]]]
        )
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        line = rng.choice(
            [buffer.getvalue().removesuffix("\r\n")] * 15 + ["", header, ",,,,,"]
        )
        lines.append(line + rng.choice(["", "", "\r"]))
    return [
        {
            "file_name": f"export {i // 120}.csv",
            "line_no": i % 120 + 1,
            "line_text": line,
        }
        for i, line in enumerate(lines)
    ]


def _generate_saved_offsets(log: list[dict]) -> list[dict]:
    mid_offset = [entry["log_offset"] for entry in log if entry["log_partition"] == 0][
        150
    ]
    rows = [
        (0, "windowed_agg_file", 1, mid_offset + 9, time_at(0)),
        (0, "windowed_agg_file", 2, mid_offset, time_at(0)),
        (0, "windowed_agg_file", 3, mid_offset + 50, None),
        (1, "windowed_agg_file", 2, 10, time_at(0)),
        (2, "windowed_agg_file", 3, 5_000_000_005, None),
        (7, "windowed_agg_file", 2, 1, time_at(0)),
        (1, "anomalies", 5, 9_000_000_000, time_at(0)),
        (1, "never_finished", 1, 4_001, None),
    ]
    columns = ("log_partition", "sink_name", "batch_id", "next_offset", "committed_at")
    return [dict(zip(columns, row)) for row in rows]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> InputTables:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    posted_txns = postings(rng, 1_200)
    log = _generate_log(rng)
    baselines = [
        {
            "account_id": rng.choice([*ACCOUNTS[12:], f"ACC-{i:04d}"]),
            "checkpoint_version": "v1",
            "saved_at": time_at(-1_000_000 - rng.randrange(4)),
            "state_tuple": rng.choice([*STATE_TUPLES, json.dumps([i + 1, i / 7])]),
        }
        for i in range(90)
    ]
    reviews = [
        {
            "review_id": i,
            "transaction_id": rng.choice(posted_txns)["transaction_id"],
            "is_spurious": rng.choice([True, False, False, None]),
            "reviewed_at": time_at(60 * rng.randrange(3)),
        }
        for i in range(500)
    ]
    events = [
        {
            "event_id": rng.randrange(150),
            "ts": row["event_time"],
            "user_id": rng.choice([1, 1, 1, None, -5, 123_456]),
            "event_type": row["source_system"],
            "value": row["amount"],
        }
        for row in postings(rng, 400)
    ]
    return write_tables(
        output_dir,
        posted_txns=posted_txns,
        txn_log=log,
        export_lines=_generate_export_lines(rng),
        saved_offsets=_generate_saved_offsets(log),
        saved_baselines=baselines,
        txn_reviews=reviews,
        events=events,
    )
