"""End-to-end CLI tests, from stored postings to output tables."""

import pytest

from tallywire import cli
from tallywire.streaming.layout import Layout
from tests.support import time_at, make_posting, collect_sorted_tuples


def test_publish_then_stream_writes_rollups_and_alerts(spark, feed, root):
    log_args = ["--log-folder", f"{root}/topic", "--bounded"]
    feed.add(
        make_posting("a", 1.0, 0),
        make_posting("b", 1.0, 30, currency="EUR"),
        make_posting("c", 2.5, 70),
    )
    cli.main(["publish", feed.path, *log_args, "--follow", f"{root}/publisher"])
    rule_args = ["--min-history", "2", "--multiplier", "2"]
    window_args = ["--window", "60", "--lateness", "10", "--by-currency"]
    cli.main(
        [
            "stream",
            *log_args,
            "--root",
            root,
            "--start",
            "earliest",
            *rule_args,
            *window_args,
        ]
    )
    output_path = Layout.open(spark, root, "v2").output
    rollups_df = spark.read.parquet(f"{output_path}/windowed_aggregates")
    assert collect_sorted_tuples(
        rollups_df, "window.end", "currency", "total_amount"
    ) == [(time_at(60), "EUR", 1.0), (time_at(60), "USD", 1.0)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_path}/anomalies"), "transaction_id"
    ) == [("c",)]


def test_export_replay_with_dead_letters_is_idempotent(spark, tmp_path, root):
    (tmp_path / "exports").mkdir()
    lines = [
        "a,A,pos_sys,1,USD,2024-04-01T00:00:00",
        "b,,pos_sys,2,USD,2024-04-01T00:00:01",
        "broken",
    ]
    (tmp_path / "exports" / "day.csv").write_text(
        "\n".join([*lines, "c,A,pos_sys,4,USD,2024-04-01T00:05:00"])
    )
    replay_args = [
        "--replay-exports",
        f"{tmp_path}/exports",
        "--replay-every",
        "0.1",
        "--instalments",
        "3",
    ]
    log_args = ["--log-folder", f"{root}/topic", "--every", "0.1", "--bounded"]
    for _ in range(2):
        cli.main(["stream", *log_args, "--root", root, "--dead-letters", *replay_args])
    output_path = Layout.open(spark, root, "v2").output
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_path}/windowed_aggregates"),
        "account_id",
        "total_amount",
    ) == [("A", 1.0)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_path}/dead_letters"), "msg_key", "reason"
    ) == [(None, "missing_account_id")]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/replay/quarantine"), "file_name", "line_text"
    ) == [("day.csv", "broken")]
    assert spark.read.parquet(f"{root}/topic").count() == 3


def test_run_command_writes_job_result(spark, awkward, root):
    cli.main(
        [
            "run",
            "rollup_backfill",
            "--data",
            awkward.path,
            "--root",
            root,
            "--result",
            f"{root}/result",
        ]
    )
    ((txn_count,),) = collect_sorted_tuples(
        spark.read.parquet(f"{root}/result").groupBy().sum("txn_count"), "*"
    )
    (expected,) = awkward.sql(
        "SELECT count(transaction_id) AS ids FROM posted_txns WHERE event_time IS NOT NULL"
    )
    assert txn_count == expected["ids"]


def test_list_command_prints_job_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "rollups_and_alerts_job" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())


def test_kafka_options_are_passed_to_connector(spark, tmp_path, root, monkeypatch):
    class ConnectorCalled(Exception):
        pass

    def fake_stream(topic, session, start, bookmark):
        raise ConnectorCalled(topic.read_options(start))

    monkeypatch.setattr(cli.KafkaTopic, "stream", fake_stream)
    # Dummy client settings, used only in this test.
    (tmp_path / "client").write_text(
        "# a=comment\nsecurity.protocol = SASL_SSL\nsasl.jaas.config=user=nobody\n"
    )
    broker_args = [
        "--servers",
        "broker.invalid:9093",
        "--topic",
        "sales",
        "--client-config",
        f"{tmp_path}/client",
    ]
    with pytest.raises(ConnectorCalled) as exc_info:
        cli.main(
            [
                "stream",
                *broker_args,
                "--root",
                root,
                "--skip-lost-records",
                "--max-records-per-batch",
                "500",
            ]
        )
    assert exc_info.value.args[0] == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": "user=nobody",
        "subscribe": "sales",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "1000000",
    }


@pytest.mark.parametrize(
    "arguments",
    [[], ["--servers", "a", "--log-folder", "b"], ["--servers", "a", "--every", "0"]],
)
def test_stream_command_requires_one_source_and_positive_interval(arguments):
    with pytest.raises(SystemExit):
        cli.main(["stream", "--root", "unused", *arguments])
