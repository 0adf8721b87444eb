"""Tests for log publishing and the Kafka connector. No broker is required."""

from pathlib import Path

from pyspark.sql.functions import col, spark_partition_id

from tallywire.operators.messages import decode
from tallywire.session import overridden
from tallywire.sources.log import ParquetLog, KafkaTopic, from_kafka
from tallywire.sources.tables import read_table
from tallywire.streaming.publisher import (
    to_kafka_messages,
    start_publishing,
    publish_messages,
)
from tallywire.streaming.runner import await_all
from tests.support import (
    make_dataframe,
    group_rows,
    make_posting,
    collect_dicts,
    collect_sorted_tuples,
)

# Dummy broker address and secret, used only in tests.
SASL_TOPIC = KafkaTopic(
    "broker.invalid:9093", client_settings={"sasl.jaas.config": "not-a-real-secret"}
)


def test_messages_are_partitioned_by_key_in_arrival_order(
    spark, awkward, small_slices, root
):
    topic = ParquetLog(root, partitions=3)
    for _ in range(2):
        publish_messages(read_table(spark, awkward.path, "posted_txns"), topic, "week")
    records = collect_dicts(topic.read(spark))
    assert len(records) == len(awkward.sql("SELECT * FROM posted_txns"))
    assert len(group_rows(records, ["msg_key", "log_partition"])) == len(
        group_rows(records, ["msg_key"])
    )
    for rows in group_rows(
        records, ["log_partition"], ["log_time", "log_offset"]
    ).values():
        assert [row["log_offset"] for row in rows] == list(range(len(rows)))


def test_offsets_stay_contiguous_after_publisher_restart(spark, feed, root):
    topic = ParquetLog(f"{root}/topic")
    for rows in (
        [make_posting("b", 1.0, 1), make_posting("a", 1.0, 0)],
        [make_posting("c", 1.0, 2)],
    ):
        feed.add(*rows)
        await_all(
            [start_publishing(feed.stream(spark), topic, "tills", f"{root}/checkpoint")]
        )
    published_df = decode(topic.read(spark), keep=["log_offset"])
    assert collect_sorted_tuples(published_df, "log_offset", "transaction_id") == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
    ]


def test_publish_reads_only_previous_commit(spark, root):
    topic = ParquetLog(root)
    for commit_id, account_id in [
        ("a", "ACC-0001"),
        ("b", "ACC-0002"),
        ("c", "ACC-0001"),
    ]:
        if commit_id == "c":
            for part_file in Path(root, "commit=a").glob("*.parquet"):
                part_file.write_bytes(b"made unreadable for the test")
        publish_messages(
            make_dataframe(
                spark,
                "posted_txns",
                [make_posting("t", 1.0, 0, account_id=account_id)] * 2,
            ),
            topic,
            commit_id,
        )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/commit=c"), "log_offset"
    ) == [(2,), (3,)]


def test_null_key_messages_are_distributed_across_producers(spark):
    postings_df = make_dataframe(
        spark,
        "posted_txns",
        [make_posting(f"t{n}", 1.0, n, account_id=None) for n in range(60)],
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            to_kafka_messages(postings_df)
            .select(spark_partition_id())
            .distinct()
            .count()
            > 1
        )


def test_messages_with_same_key_are_sent_in_order_by_one_producer(spark):
    rows = [
        make_posting(f"t{n}", float(-n), -n, account_id=f"ACC-{n % 3}")
        for n in range(60)
    ]
    messages_df = to_kafka_messages(
        make_dataframe(spark, "posted_txns", rows).repartition(4)
    )
    assert messages_df.dtypes == [("key", "binary"), ("value", "binary")]
    with_producer_df = messages_df.select(
        "key", col("value").alias("msg_value"), spark_partition_id().alias("producer")
    )
    by_key = group_rows(
        collect_dicts(decode(with_producer_df, keep=["key", "producer"])),
        ["key", "producer"],
    )
    assert sorted(key for key, _ in by_key) == [b"ACC-0", b"ACC-1", b"ACC-2"]
    for key_messages in by_key.values():
        assert [row["amount"] for row in key_messages] == sorted(
            row["amount"] for row in key_messages
        )


def test_connector_options_include_security_settings():
    connection_options = {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.sasl.jaas.config": "not-a-real-secret",
    }
    read_options = {
        "subscribe": "revenue_transactions",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }
    assert (
        SASL_TOPIC.read_options("latest").items()
        >= (connection_options | read_options).items()
    )
    assert (
        SASL_TOPIC.write_options().items()
        >= (connection_options | {"topic": "revenue_transactions"}).items()
    )
    assert "not-a-real-secret" not in repr(SASL_TOPIC)


def test_from_kafka_returns_log_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = from_kafka(
        spark.createDataFrame([], f"{kafka_schema}, timestampType int")
    )
    assert records_df.dtypes == make_dataframe(spark, "txn_log", []).dtypes
