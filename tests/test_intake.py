"""Tests for dead-letter handling and CSV export replay. The malformed messages and lines are synthetic."""

from tallywire.operators.messages import decode
from tallywire.sources.csv_exports import parse_export_lines, unpack_exports
from tallywire.streaming.csv_replay import replay_exports
from tallywire.streaming.intake import IngestionPipeline
from tests.support import (
    time_at,
    make_dataframe,
    make_payload,
    make_posting,
    record,
    collect_sorted_tuples,
)

HEADER = "transaction_id,account_id,source_system,amount,currency,event_time"


def test_each_record_is_routed_to_one_table_exactly_once(spark, log, root):
    string_amount_payload = make_payload(make_posting("quoted", None, 0), amount="2.5")
    log.add(
        record(0, make_payload(make_posting("sound", 1.0, 0))),
        record(1, b"\xff{", msg_key=b"ACC-0002"),
    )
    IngestionPipeline(spark, root).start_validation(log.stream(spark)).wait()
    log.add(record(2, string_amount_payload))
    pipeline = IngestionPipeline(spark, root)
    rejected_df = pipeline.start_validation(log.stream(spark)).result()
    assert collect_sorted_tuples(
        pipeline.accepted.read(), "log_offset", "amount", "event_time"
    ) == [(0, 1.0, time_at(0))]
    assert collect_sorted_tuples(
        rejected_df, "log_offset", "topic", "msg_key", "msg_value", "reason"
    ) == [
        (1, "revenue_transactions", b"ACC-0002", b"\xff{", "malformed_json"),
        (2, "revenue_transactions", None, string_amount_payload, "bad_amount"),
    ]
    for _ in range(2):
        pipeline.redrive()
        assert collect_sorted_tuples(
            pipeline.accepted.read(), "log_offset", "amount", "repairs"
        ) == [(0, 1.0, None), (2, 2.5, "amount")]
        assert collect_sorted_tuples(pipeline.unresolved(), "log_offset") == [(1,)]


def test_duplicate_after_restart_is_dropped_but_advances_watermark(spark, log, root):
    def run_pipeline() -> list[tuple]:
        pipeline = IngestionPipeline(spark, root)
        pipeline.start_deduplication(log.stream(spark)).wait()
        assert collect_sorted_tuples(
            pipeline.dead_letters.read(), "log_offset", "reason"
        ) == [(2, "missing_transaction_id")]
        return collect_sorted_tuples(
            pipeline.start_rollups().result(),
            "window.start",
            "total_amount",
            "txn_count",
        )

    log.send(
        make_posting("a", 1.0, 0),
        make_posting("a", 50.0, 1),
        make_posting(None, 70.0, 2),
    )
    assert run_pipeline() == []
    log.send(make_posting("b", 2.0, 3), make_posting("a", 1.0, 900))
    assert run_pipeline() == [(time_at(0), 3.0, 2)]


def test_exports_replay_once_and_quarantine_bad_lines_with_file_name(
    spark, tmp_path, root
):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "day 1+.csv").write_text(
        f'{HEADER}\r\na,"A,""1""",,1e2,USD,2024-04-01 00:00:00\r\n\r\nb,A,s,1\r\n'
    )
    replay_exports(spark, str(exports_dir), root).wait()
    (exports_dir / "day2.csv").write_text(
        "c,A,s,nan,USD,2024-04-01T00:00:00\nd,,s,,USD,2024-04-01T02:00:01+02:00\n"
    )
    messages_df = decode(
        replay_exports(spark, str(exports_dir), root).result(), keep=["msg_key"]
    )
    assert collect_sorted_tuples(
        messages_df,
        "transaction_id",
        "msg_key",
        "source_system",
        "amount",
        "event_time",
    ) == [
        ("a", b'A,"1"', None, 100.0, time_at(0)),
        ("d", None, "s", None, time_at(1)),
    ]
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{root}/quarantine"), "file_name", "reason"
    )
    assert quarantined == [
        ("day 1+.csv", "wrong_field_count"),
        ("day2.csv", "bad_amount"),
    ]


def test_archived_export_preserves_long_file_name_with_special_characters(
    spark, tmp_path, root
):
    file_name = f"2024/03: 100% a+b{'é' * 250}.csv"
    archived_df = make_dataframe(
        spark,
        "export_lines",
        [{"file_name": file_name, "line_no": 1, "line_text": "x"}],
    )
    unpack_exports(archived_df, f"{tmp_path}/in")
    replay_exports(spark, f"{tmp_path}/in", root).wait()
    assert collect_sorted_tuples(
        spark.read.parquet(f"{root}/quarantine"), "file_name", "line_text"
    ) == [(file_name, "x")]


def test_unicode_noncharacter_does_not_corrupt_current_or_next_line(spark):
    txn_ids = ["a\uffffb", "txn-12345"]
    lines_df = make_dataframe(
        spark,
        "export_lines",
        [
            {"line_text": f"{txn_id},A,s,1,USD,2024-04-01T00:00:00"}
            for txn_id in txn_ids
        ],
    )
    assert collect_sorted_tuples(
        parse_export_lines(lines_df.coalesce(1)), "transaction_id", "reason"
    ) == [(txn_id, None) for txn_id in txn_ids]
