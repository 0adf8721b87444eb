"""Command-line interface with the ``stream``, ``publish``, ``archive``, ``run`` and ``list`` subcommands."""

import argparse
import inspect
import logging
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tallywire.operators.anomalies import DEFAULT_ANOMALY_RULE, AnomalyRule
from tallywire.operators.rollups import (
    DEFAULT_ROLLUP_SPEC,
    TRIGGER_INTERVAL,
    RollupSpec,
)
from tallywire.plans.catalogue import discover_jobs
from tallywire.schemas import POSTED_TRANSACTION_SCHEMA, TOPIC
from tallywire.session import build_session
from tallywire.sources.log import ParquetLog, KafkaTopic, Topic
from tallywire.storage import folders
from tallywire.streaming.archive import ArchivedLog
from tallywire.streaming.csv_replay import TimedReplay
from tallywire.streaming.detectors import ExpiringMeanDetector, RunningMeanDetector
from tallywire.streaming.job import (
    ALERTS,
    CHECKPOINT_VERSION,
    ROLLUPS,
    JobOptions,
    RevenueJob,
)
from tallywire.streaming.progress import logged_progress
from tallywire.streaming.publisher import start_publishing, publish_messages
from tallywire.streaming.runner import await_all, stopping


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one subcommand, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="tallywire", description="Revenue rollups and anomaly alerts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_stream_args(
        subparsers.add_parser(
            "stream", help="follow the transaction log and write rollups and alerts"
        )
    )
    _add_publish_args(
        subparsers.add_parser("publish", help="send stored transactions to the log")
    )
    _add_archive_args(
        subparsers.add_parser(
            "archive", help="keep the log's raw records beyond its retention"
        )
    )
    _add_run_args(
        subparsers.add_parser("run", help="run a ready-made job and store its result")
    )
    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallywire").setLevel(logging.INFO)
    args.command(args)


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_stream)
    _add_topic_args(parser)
    add = parser.add_argument
    duration_kwargs = {"type": _parse_seconds, "metavar": "SECONDS"}
    add("--root", required=True, help="folder for the tables and checkpoints")
    add(
        "--start",
        choices=["earliest", "latest"],
        default="latest",
        help="where a new checkpoint begins",
    )
    add(
        "--checkpoint-version",
        default=CHECKPOINT_VERSION,
        help="choose a new one when the grouping changes",
    )
    add(
        "--force-fresh-start",
        action="store_true",
        help="begin with new checkpoints and empty tables",
    )
    add(
        "--clear-output",
        action="store_true",
        help="carry on from the checkpoints into empty tables",
    )
    add(
        "--live-view",
        action="store_true",
        help="also keep a table that includes open windows",
    )
    add(
        "--dead-letters",
        action="store_true",
        help="set unusable records aside in a table of their own",
    )
    add(
        "--metrics",
        action="store_true",
        help="store the figures of every batch in a table",
    )
    add(
        "--fixed-paths",
        action="store_true",
        help="keep the tables at one path, without renames, for object stores",
    )
    add(
        "--rollup-topic",
        help="publish the rollups to this topic, or folder, instead of a table",
    )
    add(
        "--alert-topic",
        help="publish the alerts to this topic, or folder, instead of a table",
    )
    add(
        "--archive",
        metavar="ROOT",
        help="also read the records that the archive command has kept there",
    )
    add(
        "--replay-exports",
        metavar="FOLDER",
        help="publish these CSV exports to the log while the job runs",
    )
    add(
        "--replay-every",
        default=TimedReplay.pause,
        help="pause between the instalments of a replay",
        **duration_kwargs,
    )
    add(
        "--instalments",
        type=int,
        default=TimedReplay.instalments,
        help="number of instalments of a replay",
    )
    add(
        "--window",
        default=DEFAULT_ROLLUP_SPEC.window,
        help="length of a rollup window",
        **duration_kwargs,
    )
    add(
        "--lateness",
        default=DEFAULT_ROLLUP_SPEC.lateness,
        help="how long a window waits for stragglers",
        **duration_kwargs,
    )
    add(
        "--by-currency",
        action="store_true",
        help="keep currencies apart in the rollups",
    )
    add(
        "--min-history",
        type=int,
        default=DEFAULT_ANOMALY_RULE.min_history,
        help="amounts needed before an alert",
    )
    add(
        "--multiplier",
        type=float,
        default=DEFAULT_ANOMALY_RULE.multiplier,
        help="alert above this many means",
    )
    add(
        "--expire-after",
        help="forget the baseline of an account that is idle this long",
        **duration_kwargs,
    )
    add(
        "--skip-lost-records",
        action="store_true",
        help="carry on if Kafka no longer has unread records",
    )
    add(
        "--max-records-per-batch",
        type=int,
        help="work off a Kafka backlog in batches of this size",
    )


def _run_stream(given: argparse.Namespace) -> None:
    fail_on_data_loss = not given.skip_lost_records
    source = _build_topic(
        given,
        fail_on_data_loss=fail_on_data_loss,
        max_records_per_batch=given.max_records_per_batch,
    )
    group_keys = (
        (*DEFAULT_ROLLUP_SPEC.keys, "currency")
        if given.by_currency
        else DEFAULT_ROLLUP_SPEC.keys
    )
    rule = AnomalyRule(given.min_history, given.multiplier)
    output_topics = {ROLLUPS: given.rollup_topic, ALERTS: given.alert_topic}
    options = JobOptions(
        checkpoint_version=given.checkpoint_version,
        start=given.start,
        fresh_start=given.force_fresh_start,
        clear_output=given.clear_output,
        live_view=given.live_view,
        bounded=given.bounded and not given.replay_exports,
        every=given.every,
        rollup=RollupSpec(group_keys, given.window, given.lateness),
        detector=(
            ExpiringMeanDetector(given.expire_after, rule=rule)
            if given.expire_after
            else RunningMeanDetector(rule=rule)
        ),
        dead_letters=given.dead_letters,
        metrics=given.metrics,
        fixed_paths=given.fixed_paths,
        topics={
            table: _get_sibling_topic(source, name)
            for table, name in output_topics.items()
            if name
        },
    )
    with _spark_session() as spark, _monitor_streams(spark):
        if given.replay_exports and given.log_folder:
            folders.create(spark, given.log_folder)
        job = RevenueJob(
            spark,
            ArchivedLog(source, given.archive) if given.archive else source,
            given.root,
            options,
        )
        await_completion = (
            job.catch_up if given.bounded and given.replay_exports else job.wait
        )
        with stopping(job.start()):
            if given.replay_exports:
                # Catch up once to pin the starting offsets before anything is published.
                job.catch_up()
                replay_schedule = given.instalments, given.replay_every
                TimedReplay(
                    given.replay_exports, f"{given.root}/replay", *replay_schedule
                ).publish(spark, source)
            await_completion()


def _get_sibling_topic(source: Topic, name: str) -> Topic:
    """Return topic ``name`` on the same brokers for a Kafka source, otherwise a Parquet log at path ``name``."""
    return (
        replace(source, topic=name)
        if isinstance(source, KafkaTopic)
        else ParquetLog(name, topic=Path(name).name)
    )


def _add_archive_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_archive)
    _add_topic_args(parser)
    parser.add_argument(
        "--root", required=True, help="folder for the archive and its checkpoint"
    )


def _run_archive(given: argparse.Namespace) -> None:
    with _spark_session() as spark, _monitor_streams(spark):
        ArchivedLog(_build_topic(given), given.root).start_archiving(
            spark, None if given.bounded else given.every
        ).wait()


def _add_publish_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_publish)
    _add_topic_args(parser)
    parser.add_argument(
        "transactions", help="Parquet file or folder of posted transactions"
    )
    parser.add_argument(
        "--delivery",
        help="name under which a folder log takes them once (default: file name)",
    )
    parser.add_argument(
        "--follow",
        metavar="CHECKPOINT",
        help="keep publishing the files added to the folder",
    )


def _run_publish(given: argparse.Namespace) -> None:
    topic = _build_topic(given)
    delivery_name = given.delivery or Path(given.transactions).stem
    with _spark_session() as spark:
        if not given.follow:
            publish_messages(
                spark.read.schema(POSTED_TRANSACTION_SCHEMA).parquet(
                    given.transactions
                ),
                topic,
                delivery_name,
            )
            return
        transactions = spark.readStream.schema(POSTED_TRANSACTION_SCHEMA).parquet(
            given.transactions
        )
        with _monitor_streams(spark):
            await_all(
                [
                    start_publishing(
                        transactions,
                        topic,
                        delivery_name,
                        given.follow,
                        None if given.bounded else given.every,
                    )
                ]
            )


def _add_run_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_job)
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the command list"
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--result", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--root", help="folder in which the job keeps its own tables and checkpoints"
    )


def _run_job(given: argparse.Namespace) -> None:
    job = discover_jobs()[given.job]
    job_kwargs = (
        {"root": given.root} if "root" in inspect.signature(job).parameters else {}
    )
    with _spark_session() as spark:
        job(spark, given.data, **job_kwargs).write.parquet(given.result)


def _list_jobs(given: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--servers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--log-folder", help="Parquet folder that stands in for the topic"
    )
    parser.add_argument("--topic", default=TOPIC)
    parser.add_argument(
        "--client-config",
        type=Path,
        help="file of name=value settings for the Kafka client",
    )
    parser.add_argument(
        "--every",
        default=TRIGGER_INTERVAL,
        type=_parse_seconds,
        metavar="SECONDS",
        help="trigger interval",
    )
    parser.add_argument(
        "--bounded", action="store_true", help="stop after catching up with the input"
    )


def _build_topic(given: argparse.Namespace, **read_options) -> Topic:
    if given.log_folder:
        return ParquetLog(given.log_folder)
    lines = given.client_config.read_text().splitlines() if given.client_config else []
    pairs = (
        line.split("=", 1)
        for line in lines
        if "=" in line and not line.lstrip().startswith("#")
    )
    settings = {name.strip(): value.strip() for name, value in pairs}
    return KafkaTopic(
        given.servers, given.topic, client_settings=settings, **read_options
    )


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    """Yield the active Spark session, or create one and stop it on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
    else:
        with build_session() as spark:
            yield spark


@contextmanager
def _monitor_streams(spark: SparkSession) -> Iterator[None]:
    """Log streaming query progress within the block and exit it cleanly on Ctrl+C."""
    # PySpark's SIGINT handler calls the JVM, which fails while this thread is blocked on a JVM call.
    previous_handler = signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        with logged_progress(spark):
            yield
    except KeyboardInterrupt:
        logging.getLogger(__name__).info(
            "interrupted; the next start resumes from the checkpoint"
        )
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _parse_seconds(text: str) -> timedelta:
    if float(text) <= 0:
        raise argparse.ArgumentTypeError("must be a positive number of seconds")
    return timedelta(seconds=float(text))
