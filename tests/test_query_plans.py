"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tallywire.operators.anomalies import find_anomalies
from tallywire.operators.messages import decode
from tallywire.operators.reconciliation import postings
from tallywire.operators.rollups import rollup
from tallywire.plans import anomalies, ingest, reconciliation
from tallywire.sources.tables import read_table

EXPECTED_SHUFFLE_COUNTS = {
    ingest.decode_log_records: 0,
    anomalies.baseline_trace: 1,
    anomalies.anomaly_order_drift: 1,
    anomalies.alert_incidents: 1,
    anomalies.rollups_net_of_anomalies: 1,
    anomalies.anomalies_trailing_day: 1,
    anomalies.anomalies_median_deviation: 1,
    anomalies.anomalies_excluding_flagged: 1,
    reconciliation.duplicate_charge_groups: 1,
    reconciliation.unexpected_refunds: 1,
    reconciliation.reconcile_postings: 2,
}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_unskewed_input_has_expected_shuffle_count_and_no_joins(
    spark, recorded, plan, job
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan(job(spark, recorded.path)), re.MULTILINE
    )
    assert operators.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[job]
    assert not [
        operator
        for operator in operators
        if "Join" in operator or "Cartesian" in operator
    ]


def test_reconciliation_shuffle_partitions_scale_with_row_count(
    spark, recorded, plan, small_tasks
):
    min_partitions = (
        postings(read_table(spark, recorded.path, "posted_txns")).count() / 100
    )
    plan_text = plan(reconciliation.reconcile_postings(spark, recorded.path))
    partition_counts = [
        int(count) for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_text)
    ]
    assert len(partition_counts) == 2
    assert min(partition_counts) >= min_partitions


def test_rollup_parses_json_once_and_partially_aggregates_before_shuffle(
    spark, recorded, plan
):
    plan_text = plan(rollup(decode(read_table(spark, recorded.path, "txn_log"))))
    assert plan_text.count("from_json") == 1
    assert plan_text.index("partial_sum") < plan_text.index("hashpartitioning")


def test_find_anomalies_pushes_down_filters_and_prunes_columns(spark, recorded, plan):
    plan_text = plan(find_anomalies(read_table(spark, recorded.path, "posted_txns")))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(event_time\).*LessThanOrEqual\(amount", plan_text
    )
    assert (
        "ReadSchema: struct<transaction_id:string,account_id:string,amount:double,event_time:timestamp>"
        in plan_text
    )
