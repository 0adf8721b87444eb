"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import inline

from tallywire.operators.sketches import daily_heavy_hitters
from tallywire.plans import reports
from tallywire.sources.deliveries import Deliveries
from tallywire.sources.tables import read_table
from tallywire.streaming.runner import Target
from tallywire.streaming.sinks import to_upserts
from tests.support import (
    InputTables,
    time_at,
    group_rows,
    make_posting,
    collect_dicts,
    write_tables,
)

EXACT_ACTIVITY_SQL = """
WITH timed AS (SELECT *, make_timestamp(epoch_us(event_time)) AS utc FROM posted_txns WHERE event_time IS NOT NULL),
periods AS (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
           unnest([date_trunc('hour', utc), date_trunc('day', utc)::TIMESTAMP, NULL]) AS period_start
    FROM timed
)
SELECT source_system, grain, period_start, count(*) AS row_count, count(DISTINCT account_id) AS approx_accounts,
       count(DISTINCT transaction_id) AS approx_transactions
FROM periods GROUP BY ALL
"""


def test_distinct_counts_are_within_five_percent(spark, tables):
    group_keys = ["source_system", "grain", "period_start"]
    estimated = group_rows(
        collect_dicts(reports.approx_active_accounts(spark, tables.path)), group_keys
    )
    exact = group_rows(tables.sql(EXACT_ACTIVITY_SQL), group_keys)
    assert estimated.keys() == exact.keys()
    for key, (exact_row,) in exact.items():
        (estimated_row,) = estimated[key]
        assert estimated_row["row_count"] == exact_row["row_count"]
        for column in ("approx_accounts", "approx_transactions"):
            assert (
                abs(estimated_row[column] - exact_row[column])
                <= 0.05 * exact_row[column]
            )


def test_quantiles_are_within_rank_error_bound(spark, tables):
    group_keys = ["source_system", "currency"]
    estimated = group_rows(
        collect_dicts(reports.approx_amount_quantiles(spark, tables.path)),
        group_keys,
        ["per_mille"],
    )
    exact = group_rows(tables.postings(), group_keys, ["amount"])
    assert estimated.keys() == exact.keys()
    for key, rows in exact.items():
        amounts = [row["amount"] for row in rows]
        row_count = len(rows)
        assert [row["per_mille"] for row in estimated[key]] == [
            10,
            250,
            500,
            750,
            950,
            990,
        ]
        for row in estimated[key]:
            assert (row["row_count"], row["min_amount"], row["max_amount"]) == (
                row_count,
                amounts[0],
                amounts[-1],
            )
            min_rank = bisect_left(amounts, row["approx_amount"]) + 1
            max_rank = bisect_right(amounts, row["approx_amount"])
            tolerance = 0.001 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= row_count * row["per_mille"] / 1000
                <= max_rank + tolerance
            )


def assert_heavy_accounts(heavy_hitters: list[dict], tables: InputTables) -> None:
    arrivals = tables.sql(
        "SELECT arrived_at, account_id FROM posted_txns WHERE account_id IS NOT NULL"
    )
    account_counts = Counter(
        (row["arrived_at"].date(), row["account_id"]) for row in arrivals
    )
    daily_counts = Counter(row["arrived_at"].date() for row in arrivals)
    estimated = group_rows(heavy_hitters, ["arrival_date", "account_id"])
    assert estimated.keys() >= {
        key
        for key, row_count in account_counts.items()
        if row_count >= 0.01 * daily_counts[key[0]]
    }
    for key, (row,) in estimated.items():
        assert row["day_rows"] == daily_counts[key[0]]
        assert (
            abs(row["approx_rows"] - account_counts[key])
            <= 0.005 * row["day_rows"]
            <= account_counts[key]
        )


def test_reports_heavy_hitter_accounts(spark, tables):
    assert_heavy_accounts(
        collect_dicts(reports.stream_heavy_accounts(spark, tables.path)), tables
    )


def test_retains_heavy_hitters_across_batches_when_accounts_exceed_sketch_capacity(
    spark, tmp_path, root
):
    accounts = (
        ["early"] * 300
        + ["steady" if n % 100 == 0 else f"ACC-{n}" for n in range(29_560)]
        + ["light"] * 140
    )
    tables = write_tables(
        tmp_path,
        posted_txns=[
            make_posting("t", 1.0, n, account_id=account)
            for n, account in enumerate(accounts)
        ],
    )
    feed = Deliveries.cut_at(
        read_table(spark, tables.path, "posted_txns"),
        "arrived_at",
        [time_at(9_000), time_at(20_000)],
        root,
    )
    for batch_index in feed.pending():
        feed.release(batch_index)
        sink = to_upserts(
            daily_heavy_hitters(feed.stream()),
            Target.under(root, "heavy"),
            ["arrival_date"],
        )
        sink.wait()
    heavy_hitters = collect_dicts(
        sink.read().select("arrival_date", "day_rows", inline("heavy"))
    )
    assert {row["account_id"] for row in heavy_hitters} == {"early", "steady"}
    assert_heavy_accounts(heavy_hitters, tables)


def test_reports_heavy_hitters_for_dates_before_unix_epoch(spark, tmp_path):
    rows = [
        make_posting("t", 1.0, -2_000_000_000, account_id="old"),
        make_posting("u", 1.0, 0, account_id="new"),
    ]
    tables = write_tables(tmp_path, posted_txns=rows)
    heavy_hitters = collect_dicts(reports.stream_heavy_accounts(spark, tables.path))
    assert {
        (row["account_id"], row["arrival_date"].year < 1970) for row in heavy_hitters
    } == {("old", True), ("new", False)}
    assert_heavy_accounts(heavy_hitters, tables)
