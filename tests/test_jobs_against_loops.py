"""Compare jobs with sequential logic against row-by-row Python reference implementations."""

import json
from collections import Counter
from datetime import datetime

import pytest

from tallywire.operators.baselines import compute_trimmed_baselines
from tallywire.plans import anomalies, baselines, ingest, reconciliation
from tallywire.schemas import EVENT_FIELDS
from tallywire.sources.tables import read_table
from tests.loops import (
    matched_postings,
    trimmed_means,
    unexplained_refunds,
    unmasked_alerts,
    weighted_alerts,
)
from tests.support import (
    assert_same_rows,
    pick_columns,
    make_posting,
    collect_dicts,
    write_tables,
)

REFERENCE_IMPLEMENTATIONS = {
    anomalies.anomalies_excluding_flagged: unmasked_alerts,
    anomalies.converged_clean_baselines: trimmed_means,
    baselines.stream_anomalies_weighted_mean: weighted_alerts,
    reconciliation.reconcile_postings: matched_postings,
    reconciliation.unexpected_refunds: unexplained_refunds,
}


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
def test_job_matches_reference_implementation(spark, tables, job):
    assert_same_rows(job(spark, tables.path), REFERENCE_IMPLEMENTATIONS[job](tables))


def test_postings_round_trip_through_published_messages(spark, tables):
    messages = collect_dicts(ingest.publish_transactions(spark, tables.path))
    expected = tables.sql(
        "SELECT * EXCLUDE (arrived_at) REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount) FROM posted_txns"
    )
    decoded_rows = [pick_columns(message, *EVENT_FIELDS) for message in messages]
    assert Counter(tuple(row.values()) for row in decoded_rows) == Counter(
        tuple(row.values()) for row in expected
    )
    for message, fields in zip(messages, decoded_rows):
        payload = json.loads(message["msg_value"])
        payload["event_time"] = payload["event_time"] and datetime.fromisoformat(
            payload["event_time"]
        )
        assert list(payload.items()) == list(fields.items())
        assert message["msg_key"] == fields["account_id"]


@pytest.mark.parametrize("block_size", [16, 4096])
def test_trimming_converges_with_exponentially_growing_outliers(
    spark, tmp_path, small_slices, block_size
):
    outliers = [
        make_posting(f"step{step}", 10.0 * 30**step, step) for step in range(60)
    ]
    tables = write_tables(
        tmp_path, posted_txns=outliers + [make_posting("usual", 1.0, 0)] * 20
    )
    expected = trimmed_means(tables)
    assert expected[0]["rounds"] > 50
    postings_df = read_table(spark, tables.path, "posted_txns")
    assert_same_rows(
        compute_trimmed_baselines(postings_df, block_size=block_size), expected
    )


def test_anomalies_excluding_flagged_converges_when_early_refund_lowers_baseline(
    spark, tmp_path, small_slices
):
    amounts = [100.0, -100.0, 90.0, -80.0, 15.0] + [
        float(7 + 37 * step % 190) for step in range(300)
    ]
    tables = write_tables(
        tmp_path,
        posted_txns=[
            make_posting(f"t{n}", amount, n) for n, amount in enumerate(amounts)
        ],
    )
    assert_same_rows(
        anomalies.anomalies_excluding_flagged(spark, tables.path),
        unmasked_alerts(tables),
    )


def test_matching_expires_postings_in_long_queue_of_equal_amounts(
    spark, tmp_path, small_slices
):
    source_postings = [
        make_posting(f"s{hour}", 9.99, 3_600 * hour) for hour in range(150)
    ]
    ledger_postings = [
        make_posting(f"l{n}", 9.99, 3_600 * (n * n % 190), source_system="gl_sys")
        for n in range(110)
    ]
    tables = write_tables(tmp_path, posted_txns=source_postings + ledger_postings)
    expected = matched_postings(tables)
    assert {row["status"] for row in expected} == {
        "matched",
        "source_only",
        "ledger_only",
    }
    assert_same_rows(reconciliation.reconcile_postings(spark, tables.path), expected)
