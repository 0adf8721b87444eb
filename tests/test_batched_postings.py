"""Tests for reconciling ledger postings that aggregate a batch of sales into one amount."""

import pytest

from tallywire.plans.reconciliation import reconcile_batched_postings
from tests.loops import matched_postings
from tests.support import (
    assert_same_rows,
    group_rows,
    pick_columns,
    make_posting,
    collect_dicts,
    write_tables,
)

LEDGER_COLUMNS = [
    "account_id",
    "currency",
    "ledger_transaction_id",
    "ledger_time",
    "ledger_amount",
]


def make_ledger_posting(
    transaction_id: str, amount: float, seconds: float, **overrides
) -> dict:
    return make_posting(
        transaction_id, amount, seconds, source_system="gl_sys", **overrides
    )


def get_batch_members(spark, tmp_path, *rows: dict) -> dict[str, list[str]]:
    result = collect_dicts(
        reconcile_batched_postings(spark, write_tables(tmp_path, posted_txns=rows).path)
    )
    return {
        ledger_id: [
            row["source_transaction_id"] for row in batch if row["status"] == "batched"
        ]
        for (ledger_id,), batch in group_rows(
            result, ["ledger_transaction_id"], ["source_time"]
        ).items()
    }


def test_batches_sum_to_ledger_amount_without_reusing_postings(spark, tables):
    result = collect_dicts(reconcile_batched_postings(spark, tables.path))
    postings_by_status = group_rows(matched_postings(tables), ["status"])
    ledger_groups = group_rows(result, LEDGER_COLUMNS)
    ledger_only = [
        pick_columns(row | {"ledger_amount": row["amount"]}, *LEDGER_COLUMNS)
        for row in postings_by_status["ledger_only",]
    ]
    assert_same_rows(
        [dict(zip(LEDGER_COLUMNS, key)) for key in ledger_groups], ledger_only
    )
    for rows in ledger_groups.values():
        if rows[0]["status"] == "batched":
            assert len(rows) == rows[0]["batch_size"] > 1
            assert all(row["source_time"] <= row["ledger_time"] for row in rows)
            assert sum(row["source_amount"] for row in rows) == pytest.approx(
                rows[0]["ledger_amount"], abs=1e-6
            )
        else:
            assert len(rows) == 1
    source_key_columns = [
        "account_id",
        "currency",
        "source_transaction_id",
        "source_time",
    ]
    source_only = group_rows(postings_by_status["source_only",], source_key_columns)
    for key, batched_rows in group_rows(
        (row for row in result if row["status"] == "batched"), source_key_columns
    ).items():
        assert len(batched_rows) <= len(source_only[key])


def test_matches_batches_when_postings_span_many_tasks(spark, tmp_path, small_tasks):
    rows = []
    for n in range(150):
        rows += [
            make_posting(f"a{n}", n + 0.25, 600 * n),
            make_posting(f"b{n}", 1_000.5, 600 * n + 5),
        ]
        rows.append(make_ledger_posting(f"sum{n}", n + 1_000.75, 600 * n + 60))
    assert get_batch_members(spark, tmp_path, *rows) == {
        f"sum{n}": [f"a{n}", f"b{n}"] for n in range(150)
    }


def test_batch_excludes_posting_with_one_to_one_ledger_match(spark, tmp_path):
    sales = [
        make_posting("a", 0.1, 0),
        make_posting("own", 7.0, 5),
        make_posting("b", 0.2, 10),
        make_posting("refund", -0.05, 20),
    ]
    batches = get_batch_members(
        spark,
        tmp_path,
        *sales,
        *sales,
        make_ledger_posting("echo", 7.0, 30),
        make_ledger_posting("sum", 0.25, 60),
    )
    assert batches == {"sum": ["a", "b", "refund"]}


def test_two_batches_can_share_a_burst_but_not_a_posting(spark, tmp_path):
    sales = [
        make_posting(txn_id, 2.0**power, power) for power, txn_id in enumerate("abcde")
    ]
    ledger_postings = [
        make_ledger_posting("head", 3.0, 60),
        make_ledger_posting("tail", 24.0, 61),
        make_ledger_posting("overlap", 30.0, 62),
    ]
    assert get_batch_members(spark, tmp_path, *sales, *ledger_postings) == {
        "head": ["a", "b"],
        "tail": ["d", "e"],
        "overlap": [],
    }


def test_batches_do_not_match_across_time_gaps_currencies_or_days(spark, tmp_path):
    eur_posting = make_posting("euro", 4.0, 20, currency="EUR")
    sales = [
        make_posting("a", 1.0, 0),
        make_posting("b", 2.0, 10),
        eur_posting,
        make_posting("c", 8.0, 900),
    ]
    ledger_postings = [
        make_ledger_posting("early", 3.0, -5),
        make_ledger_posting("late", 3.0, 90_000),
        make_ledger_posting("mixed", 7.0, 60),
        make_ledger_posting("apart", 11.0, 950),
    ]
    assert not any(
        get_batch_members(spark, tmp_path, *sales, *ledger_postings).values()
    )


def test_batch_size_is_unbounded(spark, tmp_path, small_slices):
    sales = [make_posting(f"s{n}", 1.01 + n, n) for n in range(300)]
    batches = get_batch_members(
        spark,
        tmp_path,
        *sales,
        make_ledger_posting("all", round(sum(row["amount"] for row in sales), 2), 400),
    )
    assert batches == {"all": [row["transaction_id"] for row in sales]}


def test_batch_excludes_sales_later_than_ledger_posting(spark, tmp_path):
    sales = [
        make_posting("a", 1.0, 0),
        make_posting("b", 2.0, 100),
        make_posting("c", 4.0, 200),
    ]
    batches = get_batch_members(
        spark,
        tmp_path,
        *sales,
        make_ledger_posting("premature", 7.0, 10),
        make_ledger_posting("proper", 7.0, 200),
    )
    assert batches == {"premature": [], "proper": ["a", "b", "c"]}


def test_matches_batch_between_unmatched_postings_after_overlap_conflict(
    spark, tmp_path
):
    amounts = {
        "a": 1.0,
        "b": -50.0,
        "stray": 20.0,
        "c": 4.0,
        "d": 8.0,
        "other stray": 30.0,
    }
    sales = [
        make_posting(txn_id, amount, seconds)
        for seconds, (txn_id, amount) in enumerate(amounts.items())
    ]
    batches = get_batch_members(
        spark,
        tmp_path,
        *sales,
        make_ledger_posting("head", -49.0, 60),
        make_ledger_posting("middle", 12.0, 61),
    )
    assert batches == {"head": ["a", "b"], "middle": ["c", "d"]}
