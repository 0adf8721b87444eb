"""Reference implementations of the sequential rules, written as plain Python loops over all rows."""

import math
from datetime import timedelta

from tallywire.schemas import ARRIVAL_ORDER, EVENT_FIELDS, EVENT_ORDER, SELLING_SYSTEMS
from tests.support import InputTables, group_rows, nulls_first_key, pick_columns


def distinct_postings(tables: InputTables) -> list[dict]:
    rows = (pick_columns(row, *EVENT_FIELDS) for row in tables.postings())
    valid_rows = (
        row for row in rows if row["account_id"] is not None and row["event_time"]
    )
    return list({tuple(row.values()): row for row in valid_rows}.values())


def unmasked_alerts(tables: InputTables) -> list[dict]:
    alerts = []
    timestamped_rows = (row for row in tables.postings() if row["event_time"])
    for rows in group_rows(timestamped_rows, ["account_id"], EVENT_ORDER).values():
        history = []
        for row in rows:
            if len(history) >= 5 and abs(row["amount"]) > 4 * abs(
                mean := math.fsum(history) / len(history)
            ):
                baseline = {
                    "running_mean_before": mean,
                    **pick_columns(row, "event_time"),
                    "prior_count": len(history),
                }
                alerts.append(
                    pick_columns(row, "account_id", "transaction_id", "amount")
                    | baseline
                )
            else:
                history.append(row["amount"])
    return alerts


def running_alerts(tables: InputTables) -> list[dict]:
    alerts = []
    for rows in group_rows(tables.postings(), ["account_id"], ARRIVAL_ORDER).values():
        for position, row in enumerate(rows[5:], start=5):
            mean = (
                math.fsum(prior_row["amount"] for prior_row in rows[:position])
                / position
            )
            if abs(row["amount"]) > 4 * abs(mean):
                baseline = {"running_mean_before": mean, "prior_count": position}
                alerts.append(
                    pick_columns(row, "account_id", "transaction_id", "amount")
                    | baseline
                )
    return alerts


def weighted_alerts(tables: InputTables) -> list[dict]:
    alerts = []
    for rows in group_rows(tables.postings(), ["account_id"], ARRIVAL_ORDER).values():
        baseline = rows[0]["amount"]
        for position, row in enumerate(rows[1:], start=1):
            if position >= 5 and abs(row["amount"]) > 4 * abs(baseline):
                alerts.append(
                    pick_columns(row, "account_id", "transaction_id", "amount")
                    | {"weighted_mean_before": baseline}
                )
            baseline = 0.9 * baseline + 0.1 * row["amount"]
    return alerts


def trimmed_means(tables: InputTables) -> list[dict]:
    results = []
    for (account_id,), rows in group_rows(tables.postings(), ["account_id"]).items():
        inliers, iterations = [abs(row["amount"]) for row in rows], 0
        while len(inliers) >= 5 and max(inliers) > (
            threshold := 4 * sum(inliers) / len(inliers)
        ):
            inliers, iterations = [
                amount for amount in inliers if amount <= threshold
            ], iterations + 1
        results.append(
            {
                "account_id": account_id,
                "kept_count": len(inliers),
                "removed_count": len(rows) - len(inliers),
                "clean_mean": sum(inliers) / len(inliers),
                "largest_kept": max(inliers),
                "rounds": iterations,
            }
        )
    return results


def matched_postings(tables: InputTables) -> list[dict]:
    results = []
    null_row = {"transaction_id": None, "event_time": None}

    def add_result(
        status: str, key_row: dict, source_row: dict, ledger_row: dict
    ) -> None:
        match_columns = {
            "source_transaction_id": source_row["transaction_id"],
            "source_time": source_row["event_time"],
            "ledger_transaction_id": ledger_row["transaction_id"],
            "ledger_time": ledger_row["event_time"],
        }
        results.append(
            pick_columns(key_row, "account_id", "currency", "amount")
            | match_columns
            | {"status": status}
        )

    for rows in group_rows(
        distinct_postings(tables), ["account_id", "currency", "amount"], EVENT_ORDER
    ).values():
        unmatched_ledger = [row for row in rows if row["source_system"] == "gl_sys"]
        for source_row in (
            row for row in rows if row["source_system"] in SELLING_SYSTEMS
        ):
            source_time = source_row["event_time"]
            ledger_row = next(
                (
                    row
                    for row in unmatched_ledger
                    if source_time
                    <= row["event_time"]
                    <= source_time + timedelta(days=1)
                ),
                None,
            )
            add_result(
                "matched" if ledger_row else "source_only",
                source_row,
                source_row,
                ledger_row or null_row,
            )
            if ledger_row:
                unmatched_ledger.remove(ledger_row)
        for ledger_row in unmatched_ledger:
            add_result("ledger_only", ledger_row, null_row, ledger_row)
    return results


def unexplained_refunds(tables: InputTables) -> list[dict]:
    results = []
    rows = (
        row | {"size": abs(row["amount"])}
        for row in distinct_postings(tables)
        if row["amount"]
    )
    for group in group_rows(
        rows, ["account_id", "source_system", "currency", "size"]
    ).values():
        charge_count = unrefunded_count = 0
        group.sort(
            key=lambda row: nulls_first_key(
                row["event_time"], row["amount"] < 0, row["transaction_id"]
            )
        )
        for row in group:
            if row["amount"] > 0:
                charge_count = charge_count + 1
                unrefunded_count = unrefunded_count + 1
            elif unrefunded_count:
                unrefunded_count -= 1
            else:
                results.append(
                    pick_columns(row, *EVENT_FIELDS)
                    | {"reason": "already_refunded" if charge_count else "no_charge"}
                )
    return results
