"""Command-line interface with one subcommand per streaming job, plus ``query`` for named queries."""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meadowgrid.catalog import discover_queries
from meadowgrid.folders import Folder
from meadowgrid.session import get_local_session, get_submit_session
from meadowgrid.settings import (
    ALL_SETTINGS,
    COUNTING_SETTINGS,
    DEFAULTS,
    DETECTION_SETTINGS,
    GRID_SETTINGS,
    Settings,
)
from meadowgrid.sinks.jdbc import DEFAULT_TABLE, JdbcTravellerTable
from meadowgrid.sinks.travellers import AlertStore, TravellerTable
from meadowgrid.sources import schemas
from meadowgrid.sources.tables import stream_files
from meadowgrid.sources.topics import open_topic
from meadowgrid.streaming.counter import Counter
from meadowgrid.streaming.detector import Detector, RestoredDetector
from meadowgrid.streaming.experiment import Experiment
from meadowgrid.streaming.ingest import Archiver, FileLoader
from meadowgrid.streaming.live import LiveCounter, OpenWindowTracker, SnapshotTicker
from meadowgrid.streaming.publisher import Publisher
from meadowgrid.streaming.saver import SAVE_MODES, Saver

Command = Callable[[SparkSession, argparse.Namespace], None]

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_TOPIC_HELP = "a folder of messages, or kafka://host:port/topic"
_SETTING_HELP = {
    "grid_width": "squares along x",
    "grid_height": "squares along y",
    "window_seconds": "length of a counting window",
    "window_origin": "an epoch second at which a window begins",
    "square_limit": "a traveller has visited more squares than this",
}


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the receiver's landings to the landing topic."""
    job = Publisher(
        Folder(spark, args.work_dir),
        open_topic(spark, args.output, schemas.TEXT_MESSAGES_SCHEMA),
        args.settings,
    )
    _await_termination(job.start(_read_landing_stream(spark, args), every=args.every))


def count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count landings per square and window, and publish each window's grid."""
    output_topic = open_topic(spark, args.output, schemas.COUNT_MESSAGES_SCHEMA)
    input_topic = open_topic(spark, args.input, schemas.TEXT_MESSAGES_SCHEMA)
    num_partitions = (
        input_topic.partition_count() if args.partitions is None else args.partitions
    )
    job = Counter(
        Folder(spark, args.work_dir),
        output_topic,
        args.settings,
        num_partitions,
        args.most_lag_seconds,
    )
    messages = input_topic.stream(in_order=True)
    input_ended = _await_termination(job.start(messages, every=args.every))
    if _should_flush(args, input_ended):
        if not input_ended:
            # The signal may have interrupted a micro-batch. Reprocess it so the flush includes its counts.
            job.run(messages)
        job.flush()


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish snapshots every second, each window's closing grid and a grid on shutdown, all to one count topic."""
    output_topic = open_topic(spark, args.output, schemas.COUNT_MESSAGES_SCHEMA)
    job = LiveCounter(
        Folder(spark, args.work_dir), output_topic, args.settings, args.anchor
    )
    messages = _read_landing_message_stream(spark, args, in_order=True)
    with job.publishing() as ticker_queries:
        if not _await_termination(
            job.start(messages, every=args.every), watching=ticker_queries
        ):
            job.run(messages)


def detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Announce each long-distance traveller once."""
    work_dir = Folder(spark, args.work_dir)
    output_topic = open_topic(spark, args.output, schemas.BINARY_MESSAGES_SCHEMA)
    if args.restore_from:
        job = RestoredDetector(work_dir, output_topic, args.settings)
        job.restore(
            open_topic(spark, args.restore_from, schemas.TEXT_MESSAGES_SCHEMA).read()
        )
    else:
        job = Detector(work_dir, output_topic, args.settings)
    _await_termination(
        job.start(_read_landing_message_stream(spark, args), every=args.every)
    )


def save(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the alerts of the traveller topic to the traveller table."""
    job = Saver(
        Folder(spark, args.work_dir), _open_traveller_table(spark, args), args.mode
    )
    _await_termination(
        job.start(
            open_topic(spark, args.input, schemas.BINARY_MESSAGES_SCHEMA).stream(
                in_order=False
            ),
            every=args.every,
        )
    )


def experiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run publisher, counter, detector and saver together, with all outputs under the work folder."""
    jobs = Experiment(Folder(spark, args.work_dir), args.settings)
    landings = _read_landing_stream(spark, args)
    should_flush = _should_flush(args, input_ended=not args.every)
    if args.every:
        _await_termination(jobs.start(landings, args.every))
    if should_flush or not args.every:
        jobs.run(landings)
    if should_flush:
        jobs.counter.flush()


def snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the open window's grid every second, and once more on shutdown."""
    work_dir = Folder(spark, args.work_dir)
    output_topic = open_topic(spark, args.output, schemas.COUNT_MESSAGES_SCHEMA)
    tracker = OpenWindowTracker(work_dir / "tracker", args.settings)
    tracker_queries = tracker.start(
        _read_landing_message_stream(spark, args), every=args.every
    )
    with SnapshotTicker(
        work_dir / "ticker", tracker.open_window, output_topic
    ).ticking() as ticker_queries:
        _await_termination(tracker_queries, watching=ticker_queries)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the landing topic by date and hour, under the work folder."""
    job = Archiver(Folder(spark, args.work_dir), args.settings)
    _await_termination(
        job.start(_read_landing_message_stream(spark, args), every=args.every)
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text files of landing lines into a typed table under the work folder."""
    job = FileLoader(Folder(spark, args.work_dir), args.settings)
    _await_termination(job.start(job.lines_in(args.input), every=args.every))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of tables."""
    query_fn = discover_queries()[args.name]
    takes_settings = "settings" in inspect.signature(query_fn).parameters
    if not takes_settings and args.settings != DEFAULTS:
        raise ValueError(f"{args.name} takes no settings")
    result = (
        query_fn(spark, args.data_dir, args.settings)
        if takes_settings
        else query_fn(spark, args.data_dir)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _read_landing_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_files(Folder(spark, args.input), schemas.LANDINGS_SCHEMA)


def _read_landing_message_stream(
    spark: SparkSession, args: argparse.Namespace, in_order: bool = False
) -> DataFrame:
    return open_topic(spark, args.input, schemas.TEXT_MESSAGES_SCHEMA).stream(in_order)


def _open_traveller_table(spark: SparkSession, args: argparse.Namespace) -> AlertStore:
    if not args.output.startswith("jdbc:"):
        return TravellerTable(Folder(spark, args.output))
    lines = (
        Path(args.jdbc_properties).read_text().splitlines()
        if args.jdbc_properties
        else []
    )
    pairs = (
        line.partition("=")
        for line in lines
        if "=" in line and not line.startswith("#")
    )
    return JdbcTravellerTable(
        spark,
        args.output,
        args.table,
        {key.strip(): value.strip() for key, _, value in pairs},
    )


def _should_flush(args: argparse.Namespace, input_ended: bool) -> bool:
    return input_ended if args.flush is None else args.flush


def _await_termination(
    queries: Sequence[StreamingQuery], watching: Sequence[StreamingQuery] = ()
) -> bool:
    """Return True once all ``queries`` finish, or False on a stop signal. Raise if they or ``watching`` fail."""
    interrupted = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: interrupted.set())
        for signum in _STOP_SIGNALS
    }
    try:
        while not interrupted.is_set():
            terminated = [
                streaming_query.awaitTermination(0.1)
                for streaming_query in (*queries, *watching)
            ]
            if all(terminated[: len(queries)]):
                return True
        return False
    finally:
        for streaming_query in queries:
            streaming_query.stop()
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _add_command(
    subparsers, command: Command, setting_names: Sequence[str]
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        command.__name__, help=command.__doc__, description=command.__doc__
    )
    parser.set_defaults(command=command)
    for name in setting_names:
        option = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULTS, name)
        parser.add_argument(
            option,
            type=int,
            default=default,
            metavar="N",
            help=f"{_SETTING_HELP[name]} ({default})",
        )
    parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine instead of as submitted",
    )
    return parser


def _add_job(
    subparsers,
    command: Command,
    setting_names: Sequence[str],
    input_help: str,
    output_help: str | None = None,
) -> argparse.ArgumentParser:
    parser = _add_command(subparsers, command, setting_names)
    parser.add_argument("--input", required=True, help=input_help)
    if output_help:
        parser.add_argument("--output", required=True, help=output_help)
    parser.add_argument(
        "--work-dir",
        required=True,
        help="shared folder for the job's progress, state and quarantine",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and poll this often, such as "1 second"',
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="meadowgrid", description="Analytics for bees landing on a grid."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    landings_help = "Parquet file or folder of landings"
    _add_job(subparsers, publish, GRID_SETTINGS, landings_help, _TOPIC_HELP)

    count_parser = _add_job(
        subparsers, count, COUNTING_SETTINGS, _TOPIC_HELP, _TOPIC_HELP
    )
    count_parser.add_argument(
        "--partitions",
        type=int,
        metavar="N",
        help="partitions to wait for (those of the topic)",
    )
    count_parser.add_argument(
        "--most-lag-seconds",
        type=int,
        metavar="N",
        help="don't wait for partitions further behind",
    )
    _add_job(
        subparsers, live, COUNTING_SETTINGS, _TOPIC_HELP, _TOPIC_HELP
    ).add_argument(
        "--anchor",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="begin the windows at the first valid message, not at --window-origin (the default)",
    )

    detect_parser = _add_job(
        subparsers, detect, DETECTION_SETTINGS, _TOPIC_HELP, _TOPIC_HELP
    )
    detect_parser.add_argument(
        "--restore-from",
        metavar="TOPIC",
        help="change log of visited squares to start from",
    )

    save_parser = _add_job(
        subparsers,
        save,
        (),
        _TOPIC_HELP,
        "folder of the traveller table, or a JDBC URL",
    )
    save_parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="append",
        help="what each batch does to the table",
    )
    save_parser.add_argument(
        "--table",
        default=DEFAULT_TABLE,
        help="name of the table in a database (%(default)s)",
    )
    save_parser.add_argument(
        "--jdbc-properties",
        metavar="FILE",
        help="key=value lines, such as user and password",
    )

    for job_parser in (
        count_parser,
        _add_job(subparsers, experiment, ALL_SETTINGS, landings_help),
    ):
        job_parser.add_argument(
            "--flush",
            action=argparse.BooleanOptionalAction,
            help="publish open windows at the end (by default when the input is used up, but not after a signal)",
        )
    _add_job(subparsers, snapshots, COUNTING_SETTINGS, _TOPIC_HELP, _TOPIC_HELP)
    _add_job(subparsers, archive, GRID_SETTINGS, _TOPIC_HELP)
    _add_job(subparsers, load, GRID_SETTINGS, "folder of headerless text files")

    query_parser = _add_command(subparsers, query, ALL_SETTINGS)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of the names that `list` prints",
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder that holds each table as NAME.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, show the first rows",
    )

    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the subcommand. Settings are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, query_fn in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    try:
        args.settings = Settings(
            **{
                field.name: getattr(args, field.name, field.default)
                for field in fields(Settings)
            }
        )
        args.command(
            (
                get_local_session(args.local_cores)
                if args.local_cores
                else get_submit_session()
            ),
            args,
        )
    except (AnalysisException, ValueError) as error:
        parser.error(str(error))
