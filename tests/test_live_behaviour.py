"""Tests for when the streaming jobs emit output, in addition to their final results."""

import os
import statistics
import time
from functools import partial
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from meadowgrid import Settings
from meadowgrid.folders import Folder
from meadowgrid.sources.schemas import BINARY_MESSAGES_SCHEMA, COUNT_MESSAGES_SCHEMA
from meadowgrid.sources.tables import stream_table
from meadowgrid.sources.topics import FolderTopic
from meadowgrid.streaming.counter import Counter, get_current_grids
from meadowgrid.streaming.detector import Detector
from meadowgrid.streaming.experiment import Experiment
from meadowgrid.streaming.ingest import FileLoader, SignalDeduplicator
from meadowgrid.streaming.live import (
    LiveCounter,
    get_latest_grids,
    live_window_snapshots,
)
from meadowgrid.streaming.open_window import ClosedWindows, FinalFlush
from meadowgrid.streaming.tracks import ForagingBouts
from meadowgrid.streaming.windows import DistinctBees, SlidingCounts
from tests.comparing import collect_sorted_rows, sql_rows
from tests.made_up import MIDNIGHT, add_file, make_log_rows, make_messages, pack_count

SMALL_GRID_SETTINGS = Settings(grid_width=2, grid_height=1)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a table and runs a job on them as one micro-batch."""

    def run_batch(job, table, rows):
        add_file(tmp_path, table, rows)
        job.run(stream_table(spark, str(tmp_path), table))

    return run_batch


@pytest.fixture
def count_topic(folder):
    return FolderTopic(folder / "count-topic", COUNT_MESSAGES_SCHEMA)


def grids(messages_df) -> list[tuple]:
    """Return ``(window_start, count of square 0, count of square 1)`` for each published 2x1 grid."""
    rows = collect_sorted_rows(
        messages_df.selectExpr("msg_key", "window_start", "int(msg_value)")
    )
    half = len(rows) // 2
    return [
        (left[1], left[2], right[2])
        for left, right in zip(rows[:half], rows[half:], strict=True)
    ]


def test_window_closes_after_all_partitions_advance_past_it(folder, count_topic, feed):
    counter = Counter(folder, count_topic, SMALL_GRID_SETTINGS, partitions=2)
    feed(
        counter,
        "landing_messages",
        make_messages(["a,0,0,0", "a,3,0,0", "a,2,1,0", "a,9,1,0"]),
    )
    assert grids(count_topic.read()) == []
    feed(
        counter, "landing_messages", make_messages(["b,1,0,0", "b,4,1,0"], partition=1)
    )
    assert grids(count_topic.read()) == [(0, 2, 0)]
    counter.flush()
    assert grids(count_topic.read()) == [(0, 2, 0), (3, 1, 1), (9, 0, 1)]


def test_lagging_or_unexpected_partition_corrects_published_window(
    folder, count_topic, feed
):
    counter = Counter(folder, count_topic, SMALL_GRID_SETTINGS, most_lag_seconds=10)
    feed(
        counter,
        "landing_messages",
        make_messages(["a,0,0,0", "a,6,0,0", "a,30,0,0"])
        + make_messages(["b,3,0,0"], 1),
    )
    assert grids(count_topic.read()) == [(0, 1, 0), (3, 1, 0), (6, 1, 0)]
    feed(
        counter,
        "landing_messages",
        make_messages(["b,4,0,0"], 1, first_offset=1) + make_messages(["c,1,1,0"], 2),
    )
    assert grids(count_topic.read()) == [
        (0, 1, 0),
        (0, 1, 1),
        (3, 1, 0),
        (3, 2, 0),
        (6, 1, 0),
    ]
    assert grids(get_current_grids(count_topic.read())) == [
        (0, 1, 1),
        (3, 2, 0),
        (6, 1, 0),
    ]


def test_invalid_only_and_idle_partitions_do_not_block_window_close_by_default(
    folder, count_topic, feed
):
    counter = Counter(folder, count_topic, SMALL_GRID_SETTINGS, partitions=3)
    # Partition 2 contains only a synthetic malformed message.
    first_batch = (
        make_messages(["a,0,0,0", "a,3,0,0"])
        + make_messages(["b,3,1,0"], 1)
        + make_messages(["?"], 2)
    )
    feed(counter, "landing_messages", first_batch)
    assert grids(count_topic.read()) == [(0, 1, 0)]
    feed(counter, "landing_messages", make_messages(["a,66,0,0"], first_offset=2))
    assert grids(count_topic.read()) == [(0, 1, 0), (3, 1, 1)]
    feed(counter, "landing_messages", make_messages(["b,4,1,0"], 1, first_offset=1))
    assert grids(count_topic.read().filter("kind = 'correction'")) == [(3, 1, 2)]
    assert grids(get_current_grids(count_topic.read())) == [(0, 1, 0), (3, 1, 2)]


def test_backlogged_partition_keeps_its_windows_open(folder, count_topic, feed):
    counter = Counter(folder, count_topic, SMALL_GRID_SETTINGS)
    feed(
        counter,
        "landing_messages",
        make_messages(["a,0,0,0", "a,3,0,0"]) + make_messages(["b,9000,0,0"], 1),
    )
    assert grids(count_topic.read()) == [(0, 1, 0)]


def test_flushed_window_stays_open_and_closes_once_after_restart(
    folder, count_topic, feed
):
    for first_offset, lines in [(0, ["a,0,0,0"]), (1, ["a,1,0,0", "a,3,1,0"])]:
        counter = Counter(folder, count_topic, SMALL_GRID_SETTINGS)
        feed(
            counter, "landing_messages", make_messages(lines, first_offset=first_offset)
        )
        counter.flush()
    assert grids(count_topic.read().filter("kind = 'closing'")) == [(0, 2, 0)]
    assert grids(count_topic.read().filter("kind = 'shutdown'")) == [
        (0, 1, 0),
        (3, 0, 1),
    ]
    assert grids(get_current_grids(count_topic.read())) == [(0, 2, 0), (3, 0, 1)]


def test_live_counter_emits_every_second_and_keeps_window_origin_after_restart(
    folder, count_topic, feed
):
    counter = LiveCounter(folder, count_topic, SMALL_GRID_SETTINGS)
    with counter.publishing():
        for offset, line in enumerate(["?", "a,10,0,0", "a,12,0,0"]):
            feed(
                counter, "landing_messages", make_messages([line], first_offset=offset)
            )
        time.sleep(6)
    snapshots_df = count_topic.read().filter("kind = 'snapshot' AND msg_key = '0'")
    timestamps, counts = zip(
        *collect_sorted_rows(
            snapshots_df.selectExpr("unix_millis(logged_at)", "int(msg_value)")
        )
    )
    assert list(counts) == sorted(counts) and set(counts) == {1, 2}
    assert statistics.median(
        later - earlier for earlier, later in pairwise(timestamps)
    ) == pytest.approx(1000, abs=250)

    counter = LiveCounter(folder, count_topic, SMALL_GRID_SETTINGS)
    with counter.publishing():
        feed(
            counter,
            "landing_messages",
            make_messages(["b,11,1,0", "b,13,1,0", "b,12,1,0"], 1, first_offset=3),
        )
    latest_df = get_latest_grids(count_topic.read())
    assert grids(count_topic.read().filter("kind = 'closing'")) == [(10, 2, 1)]
    assert (
        grids(latest_df.filter("kind = 'snapshot'"))
        == grids(latest_df.filter("kind = 'shutdown'"))
        == [(13, 0, 1)]
    )


def test_invalid_messages_do_not_grow_detector_state(spark, folder, configure):
    configure("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", True)
    invalid_lines = [f"made-up junk {i}" for i in range(50)]
    add_file(
        folder.path, "landing_messages", make_messages([*invalid_lines, "a,1,0,0"])
    )
    detector = Detector(folder, FolderTopic(folder / "alerts", BINARY_MESSAGES_SCHEMA))
    queries = detector.start(stream_table(spark, folder.path, "landing_messages"))
    for query in queries:
        query.awaitTermination()
    assert (
        sum(
            operator.numRowsTotal
            for query in queries
            for operator in query.lastProgress.stateOperators
        )
        == 1
    )
    assert detector.quarantine.read().count() == 50


def test_counter_recovers_from_crash_after_each_write(
    folder, count_topic, feed, monkeypatch
):
    feed(
        Counter(folder, count_topic, SMALL_GRID_SETTINGS),
        "landing_messages",
        make_messages(["a,0,0,0", "a,3,0,0"]),
    )
    original_move_to = Folder.move_to

    def move_and_crash(self, target):
        original_move_to(self, target)
        raise ConnectionError("simulated crash")

    monkeypatch.setattr(Folder, "move_to", move_and_crash)
    add_file(
        folder.path,
        "landing_messages",
        make_messages(["a,3,0,0", "a,1,0,0", "a,5,1,0", "?", "a,6,1,0"], 0, 1),
    )
    for crash_count in count():
        counter = Counter(folder, count_topic, SMALL_GRID_SETTINGS)
        try:
            counter.run(stream_table(folder.spark, folder.path, "landing_messages"))
            counter.flush()
            break
        except (StreamingQueryException, ConnectionError) as error:
            assert "simulated crash" in str(error) and crash_count < 12
    assert crash_count >= 4
    assert grids(count_topic.read()) == [(0, 1, 0), (3, 1, 1), (6, 0, 1)]
    assert collect_sorted_rows(counter.quarantine.read()) == [
        (0, 4, "field_count", "?")
    ]


def test_traveller_alert_is_emitted_in_batch_that_exceeds_square_limit(folder, feed):
    topic = FolderTopic(folder / "alerts", BINARY_MESSAGES_SCHEMA)
    detector = Detector(folder, topic, Settings(square_limit=1))
    alert = [("a", pack_count(2))]
    for lines, expected in [
        (["a,9,0,0"] * 3, []),
        (["a,1,1,0", "a,2,2,0", "A,3,3,0"], alert),
        (["a,4,4,0"], alert),
    ]:
        feed(detector, "landing_messages", make_messages(lines))
        assert (
            collect_sorted_rows(topic.read().select("msg_key", "msg_value")) == expected
        )


def test_emitted_window_is_never_updated(folder, feed):
    job = ClosedWindows(folder)
    feed(
        job,
        "landings",
        make_log_rows(
            [("a", 0, 0, 0), ("a", 2, 0, 0), ("a", 3, 0, 0), ("a", 99, 10, 0)]
        ),
    )
    assert collect_sorted_rows(job.counts.read()) == [(0, 0, 2)]
    feed(
        job,
        "landings",
        make_log_rows(
            [("a", 1, 0, 0), ("a", 1, 1, 0), ("a", 5, 0, 0), ("a", 30, 0, 0)],
            first_id=4,
        ),
    )
    assert collect_sorted_rows(job.counts.read()) == [(0, 0, 2), (3, 0, 2)]


@pytest.mark.parametrize(
    ("job_class", "expected"),
    [
        (DistinctBees, [(0, 0, 1), (2991, 0, 1), (3000, 0, 2)]),
        (
            partial(SlidingCounts, length=300),
            [(0, 300, 0, 1), (2700, 3000, 0, 1), (3000, 3300, 0, 3)],
        ),
        (
            SignalDeduplicator,
            [
                ("a", 0, 0, 0, 0),
                ("a", 3000, 0, 0, 1),
                ("b", 2991, 0, 0, 3),
                ("b", 3000, 0, 0, 4),
            ],
        ),
    ],
)
def test_watermark_evicts_old_state_and_drops_only_late_records(
    spark, folder, feed, job_class, expected
):
    job = job_class(folder, horizon=60)
    add_file(
        folder.path, "landings", make_log_rows([("a", 0, 0, 0), ("a", 3000, 0, 0)])
    )
    (query,) = job.start(stream_table(spark, folder.path, "landings"))
    query.awaitTermination()
    assert {
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    } == {1}
    feed(
        job,
        "landings",
        make_log_rows(
            [("b", 0, 0, 0), ("b", 2991, 0, 0), ("b", 3000, 0, 0), ("a", 3000, 0, 0)],
            first_id=2,
        ),
    )
    assert (
        collect_sorted_rows(
            (job.signals if job_class is SignalDeduplicator else job.table).read()
        )
        == expected
    )


def test_second_flush_of_window_overwrites_first(folder, feed):
    job = FinalFlush(folder, SMALL_GRID_SETTINGS)
    for landings, expected in [
        ([("a", 4, 0, 0), ("a", 1, 1, 0)], 1),
        ([("b", 3, 0, 0)], 2),
    ]:
        feed(job, "landings", make_log_rows(landings))
        job.flush()
        assert collect_sorted_rows(job.grids.read()) == [(3, 0, expected), (3, 1, 0)]


def test_flush_of_later_window_overwrites_earlier_window(folder, feed):
    for landings in ([("a", 3, 0, 0)], [("a", 4, 0, 0), ("a", 9, 1, 0)]):
        job = FinalFlush(folder, SMALL_GRID_SETTINGS)
        feed(job, "landings", make_log_rows(landings))
        job.flush()
    assert collect_sorted_rows(job.grids.read()) == [(9, 0, 0), (9, 1, 1)]


def test_late_landing_merges_two_bouts(folder, feed):
    job = ForagingBouts(folder)
    feed(
        job,
        "landings",
        make_log_rows([("a", 0, 0, 0), ("a", 600, 1, 0), ("a", 901, 1, 0)]),
    )
    assert len(collect_sorted_rows(job.bouts())) == 3
    feed(job, "landings", make_log_rows([("a", 300, 1, 0)], first_id=3))
    assert collect_sorted_rows(job.bouts()) == [
        ("a", 0, 600, 3, 2),
        ("a", 901, 901, 1, 1),
    ]


def test_loads_files_once_regardless_of_age_and_quarantines_raw_invalid_lines(
    folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # Synthetic files with a header, quotes, a blank line and extra whitespace.
    (input_dir / "one.txt").write_text(
        'id,timestamp,x,y\n"é",1,2,3\r\na,1,0,0\n\na, 1,0,0'
    )
    loader = FileLoader(folder / "loader")
    loader.load(str(input_dir))
    (input_dir / "two.txt").write_text("a,1,0,0\n")
    os.utime(input_dir / "two.txt", (MIDNIGHT, MIDNIGHT))
    loader.load(str(input_dir))
    loader.load(str(input_dir))
    assert collect_sorted_rows(loader.table.read()) == [
        ('"é"', 1, 2, 3, 32),
        ("a", 1, 0, 0, 0),
        ("a", 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(loader.quarantine.read().select("line")) == [
        ("",),
        ("a, 1,0,0",),
        ("id,timestamp,x,y",),
    ]
    assert collect_sorted_rows(loader.summary()) == [(-1, 3, 0), (0, 2, 1), (32, 1, 1)]


def test_byte_order_mark_is_preserved_in_id_even_on_first_line(
    folder, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 16)
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "marked first.txt").write_text(
        "\ufeffa,1,0,0\na,2,0,0\na,3,0,0\na,4,0,0\n"
    )
    (input_dir / "marked last.txt").write_text("a,5,0,0\n\ufeffa,6,0,0\n")
    loader = FileLoader(folder / "loader")
    loader.load(str(input_dir))
    ids = [
        bee_id
        for _, bee_id in collect_sorted_rows(loader.table.read().select("ts", "bee_id"))
    ]
    assert ids == ["\ufeffa", *"aaaa", "\ufeffa"]


def test_snapshots_continue_while_input_is_idle(spark, tiny_dir):
    rows = collect_sorted_rows(live_window_snapshots(spark, tiny_dir))
    timestamps = sorted({row[0] for row in rows})
    final_counts = sql_rows(
        """SELECT ts // 3 * 3, square_id, count(*) FROM valid_messages
           WHERE ts // 3 = (SELECT max(ts) // 3 FROM valid_messages) GROUP BY ALL""",
        tiny_dir,
    )
    assert len(timestamps) >= 2 and len(rows) == 100 * len(timestamps)
    assert all(earlier < later for earlier, later in pairwise(timestamps))
    for idle_timestamp in timestamps[-2:]:
        assert [
            row[1:] for row in rows if row[0] == idle_timestamp and row[3]
        ] == final_counts


def test_running_experiment_processes_new_landings_through_all_four_jobs(spark, folder):
    experiment = Experiment(
        folder / "experiment", Settings(grid_width=2, grid_height=1, square_limit=1)
    )
    add_file(folder.path, "landings", make_log_rows([("a", 0, 0, 0), ("a,b", 1, 0, 0)]))
    queries = experiment.start(
        stream_table(spark, folder.path, "landings"), every="200 milliseconds"
    )
    try:
        add_file(folder.path, "landings", make_log_rows([("a", 3, 1, 0)], first_id=2))
        expected = [("counts", "0:0", 1), ("travellers", "a", 2)]
        deadline = time.monotonic() + 120
        while collect_sorted_rows(experiment.outputs()) != expected:
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(
        experiment.publisher.quarantine.read().select("bee_id", "reason")
    ) == [("a,b", "unsafe_id")]
