"""Tests for the CLI, run in-process against the shared Spark session."""

import os
import signal
import threading

import pytest

from meadowgrid.cli import main
from meadowgrid.sinks.travellers import TravellerTable
from meadowgrid.sources.schemas import COUNT_MESSAGES_SCHEMA
from meadowgrid.sources.topics import FolderTopic
from meadowgrid.streaming.experiment import Experiment
from meadowgrid.streaming.ingest import Archiver
from meadowgrid.streaming.live import get_latest_grids
from tests.comparing import collect_sorted_rows
from tests.made_up import add_file, make_log_rows

GRID = ["--grid-width", "2", "--grid-height", "1"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job with its input, output and work directories under ``tmp_path``."""
    add_file(
        tmp_path,
        "landings",
        make_log_rows([("a", 0, 0, 0), ("a", 7, 1, 0), ("b", 8, 1, 0), ("b", 9, 2, 0)]),
    )

    def run_job(command, source, target, *options):
        output_args = ["--output", str(tmp_path / target)] if target else []
        main(
            [
                command,
                "--input",
                str(tmp_path / source),
                *output_args,
                "--work-dir",
                str(tmp_path / command),
                *options,
            ]
        )

    return run_job


def test_chained_jobs_run_end_to_end(run, folder):
    run("publish", "landings.parquet", "events", *GRID)
    run("count", "events", "counts", *GRID, "--window-seconds", "5")
    run("detect", "events", "alerts", *GRID, "--square-limit", "1")
    run("save", "alerts", "table")
    run("archive", "events", None)
    counts = (
        FolderTopic(folder / "counts", COUNT_MESSAGES_SCHEMA)
        .read()
        .select("window_start", "msg_key", "msg_value")
    )
    assert collect_sorted_rows(counts) == [
        (0, "0", "1"),
        (0, "1", "0"),
        (5, "0", "0"),
        (5, "1", "2"),
    ]
    assert collect_sorted_rows(TravellerTable(folder / "table").read()) == [(1, "a", 2)]
    assert Archiver(folder / "archive").archive.read().count() == 3


def test_experiment_counter_resumes_and_flushes_standalone(run, folder):
    run("experiment", "landings.parquet", None, "--square-limit", "1", "--no-flush")
    outputs = Experiment(folder / "experiment").outputs()
    assert collect_sorted_rows(outputs) == [
        ("counts", "0:0", 1),
        ("counts", "6:1", 2),
        ("travellers", "a", 2),
        ("travellers", "b", 2),
    ]
    experiment = Experiment(folder / "experiment")
    topic_args = [
        "--input",
        experiment.landing_topic.folder.path,
        "--output",
        experiment.count_topic.folder.path,
    ]
    main(["count", *topic_args, "--work-dir", experiment.counter.folder.path])
    published = (
        experiment.count_topic.read()
        .filter("msg_value <> '0'")
        .select("window_start", "msg_key", "msg_value")
    )
    assert collect_sorted_rows(published) == [
        (0, "0", "1"),
        (6, "1", "2"),
        (9, "2", "1"),
    ]


def test_out_of_order_backlog_is_processed_in_ordered_batches(
    run, folder, configure, tmp_path
):
    add_file(
        tmp_path,
        "landings",
        make_log_rows([("c", 3, 0, 0), ("c", 9, 0, 0)], first_id=6),
    )
    add_file(
        tmp_path,
        "landings",
        make_log_rows([("c", 8, 0, 0), ("c", 8, 0, 0)], first_id=4),
    )
    configure("spark.meadowgrid.batchBytes", 48)
    run("experiment", "landings.parquet", None, *GRID)
    experiment = Experiment(folder / "experiment")
    counts = [("0:0", 1), ("6:0", 2), ("6:1", 2), ("9:0", 1)]
    assert collect_sorted_rows(experiment.outputs()) == [
        ("counts", *cell) for cell in counts
    ]
    assert experiment.publisher.quarantine.next_version() == 2
    assert len(list(tmp_path.glob("experiment/counter/backlog/*/_slice=*"))) == 2


def test_live_counter_publishes_all_three_message_types_to_one_topic(run, folder):
    run("publish", "landings.parquet", "events", *GRID)
    run("live", "events", "counts", *GRID, "--window-seconds", "5")
    grids = get_latest_grids(
        FolderTopic(folder / "counts", COUNT_MESSAGES_SCHEMA).read()
    ).filter("msg_value <> '0'")
    assert collect_sorted_rows(grids) == [
        ("closing", 0, "0", "1"),
        ("shutdown", 5, "1", "2"),
        ("snapshot", 5, "1", "2"),
    ]


def test_sigterm_stops_running_job(spark, run):
    original_handler = signal.getsignal(signal.SIGTERM)
    finished = threading.Event()

    def send_sigterm_when_handler_installed():
        while not finished.wait(0.1):
            if signal.getsignal(signal.SIGTERM) != original_handler:
                os.kill(os.getpid(), signal.SIGTERM)
                return

    threading.Thread(target=send_sigterm_when_handler_installed).start()
    try:
        run("publish", "landings.parquet", "events", "--every", "1 second")
    finally:
        finished.set()
    assert spark.streams.active == []


def test_query_command_applies_settings_and_writes_output(spark, run, tmp_path):
    main(
        [
            "query",
            "travellers",
            "--data-dir",
            str(tmp_path),
            "--square-limit",
            "1",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("a", 2),
        ("b", 2),
    ]


def test_rejects_invalid_setting(run, capsys):
    with pytest.raises(SystemExit):
        run("count", "events", "counts", "--window-seconds", "0")
    assert "window_seconds must be" in capsys.readouterr().err


def test_rejects_resume_with_different_settings(run, capsys):
    run("publish", "landings.parquet", "events", *GRID)
    with pytest.raises(SystemExit):
        run("publish", "landings.parquet", "events", "--grid-height", "1")
    assert "was begun with {'grid_width': 2}" in capsys.readouterr().err


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    assert "\ntravellers: List all long-distance travellers" in capsys.readouterr().out
