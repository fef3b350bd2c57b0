"""Recovery tests: each streaming job must match its SQL definition after several batches, a crash and a restart."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from meadowgrid.catalog import discover_queries
from meadowgrid.definitions import load_sql_definitions
from meadowgrid.folders import Folder
from meadowgrid.sinks.travellers import TravellerTable
from meadowgrid.sources.schemas import (
    BINARY_MESSAGES_SCHEMA,
    COUNT_MESSAGES_SCHEMA,
    TEXT_MESSAGES_SCHEMA,
)
from meadowgrid.sources.tables import (
    read_landings,
    read_table,
    stream_table,
    get_table_folder,
)
from meadowgrid.sources.topics import FolderTopic
from meadowgrid.streaming import alerts, detector, ingest, tracks, windows
from meadowgrid.streaming.counter import Counter, get_current_grids
from meadowgrid.streaming.job import StreamJob
from meadowgrid.streaming.live import LiveCounter, get_latest_grids
from meadowgrid.streaming.open_window import ClosedWindows, FinalFlush
from meadowgrid.streaming.publisher import Publisher
from meadowgrid.streaming.saver import Saver
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import add_file, make_edge_case_tables

BATCHES = 3
SQL_DEFINITIONS = load_sql_definitions()
TABLES = make_edge_case_tables()


@dataclass(frozen=True)
class RestartCase:
    tables: tuple[str, ...]
    create: Callable[[Folder, str], StreamJob]
    result: Callable[[StreamJob], DataFrame] = lambda job: job.table.read()
    needs_order: bool = False


def plain(job_class: type[StreamJob]) -> Callable[[Folder, str], StreamJob]:
    return lambda folder, _: job_class(folder)


def publishing(
    job_class: type[StreamJob], schema: str, **options
) -> Callable[[Folder, str], StreamJob]:
    return lambda folder, _: job_class(
        folder, FolderTopic(folder / "output", schema), **options
    )


def restored_detector(folder: Folder, data_dir: str) -> StreamJob:
    job = detector.RestoredDetector(
        folder, FolderTopic(folder / "output", BINARY_MESSAGES_SCHEMA)
    )
    job.restore(read_table(folder.spark, data_dir, "visit_changelog"))
    return job


def backfilled_counts(folder: Folder, data_dir: str) -> StreamJob:
    job = windows.CorrectedCounts(folder)
    job.backfill(read_landings(folder.spark, data_dir))
    return job


def saver(folder: Folder, data_dir: str) -> StreamJob:
    table = TravellerTable(folder / "table")
    table.load(read_table(folder.spark, data_dir, "saved_travellers"), "copy")
    return Saver(folder, table)


def flush_job(job: Counter | FinalFlush) -> Counter | FinalFlush:
    job.flush()
    job.flush()
    return job


def shut_down(job: LiveCounter) -> DataFrame:
    with job.publishing():
        closing_df = job.output.read().filter("kind = 'closing'")
        assert closing_df.count() == get_current_grids(closing_df).count()
    return get_latest_grids(job.output.read())


LOG, TOPIC = ("landings",), ("landing_messages",)
CASES = {
    "count_landings_job": RestartCase(
        TOPIC,
        publishing(Counter, COUNT_MESSAGES_SCHEMA, partitions=3),
        lambda job: flush_job(job).output.read(),
        True,
    ),
    "publish_landings_job": RestartCase(
        LOG,
        publishing(Publisher, TEXT_MESSAGES_SCHEMA),
        lambda job: job.output.read().withColumnRenamed("msg_offset", "landing_id"),
    ),
    "detect_travellers_job": RestartCase(
        TOPIC,
        publishing(detector.Detector, BINARY_MESSAGES_SCHEMA),
        lambda job: job.output.read().selectExpr(
            "*", "hex(msg_value) AS msg_value_hex"
        ),
    ),
    "save_travellers_job": RestartCase(
        ("traveller_messages",), saver, lambda job: job.table.read().drop("id")
    ),
    "resume_traveller_detection": RestartCase(
        TOPIC,
        restored_detector,
        lambda job: job.output.read()
        .selectExpr("msg_key AS bee_id")
        .join(job.visits.read(), "bee_id"),
    ),
    "landing_source": RestartCase(
        TOPIC,
        publishing(ingest.TopicMirror, TEXT_MESSAGES_SCHEMA),
        lambda job: job.output.read(),
    ),
    "archive_landing_topic": RestartCase(
        TOPIC, plain(ingest.Archiver), ingest.Archiver.summary
    ),
    "distinct_square_count": RestartCase(TOPIC, plain(detector.SquareCounts)),
    "merge_window_counts": RestartCase(TOPIC, backfilled_counts),
    "stream_saved_traveller_counts": RestartCase(
        TOPIC,
        lambda folder, data_dir: windows.WatchedBeeCounts(
            folder, read_table(folder.spark, data_dir, "saved_travellers")
        ),
    ),
    "latest_square_counts": RestartCase(
        ("count_messages",), plain(windows.LatestCounts)
    ),
    "traveller_alerts": RestartCase(
        LOG, plain(alerts.FirstAlerts), lambda job: job.alerts.read(), True
    ),
    "stream_expiring_alerts": RestartCase(
        LOG, plain(alerts.ExpiringAlerts), lambda job: job.alerts.read(), True
    ),
    "stream_dedup_landings": RestartCase(
        LOG, plain(ingest.SignalDeduplicator), lambda job: job.signals.read(), True
    ),
    "stream_alert_followups": RestartCase(
        ("traveller_messages", "landings"),
        plain(alerts.AlertFollowups),
        alerts.AlertFollowups.followups,
    ),
    "stream_sliding_counts": RestartCase(LOG, plain(windows.SlidingCounts)),
    "window_distinct_bees": RestartCase(LOG, plain(windows.DistinctBees)),
    "stream_last_positions": RestartCase(
        LOG, plain(tracks.LastPositions), tracks.LastPositions.positions
    ),
    "stream_foraging_bouts": RestartCase(
        LOG, plain(tracks.ForagingBouts), tracks.ForagingBouts.bouts
    ),
    "final_flush": RestartCase(
        LOG, plain(FinalFlush), lambda job: flush_job(job).grids.read()
    ),
    "closed_window_counts": RestartCase(
        LOG, plain(ClosedWindows), lambda job: job.counts.read(), True
    ),
    "live_counter_job": RestartCase(
        TOPIC, publishing(LiveCounter, COUNT_MESSAGES_SCHEMA), shut_down, True
    ),
}


def get_batch(table: str, batch_index: int, needs_order: bool) -> list[tuple]:
    """Return a third of a table, split by arrival order if required. Ordered topics also redeliver old messages."""
    rows, is_log = TABLES[table], table == "landings"
    if needs_order:
        rows = sorted(
            rows, key=lambda row: row[0] if is_log else (row[2], row[0], row[1])
        )
    start, end = (len(rows) * i // BATCHES for i in (batch_index, batch_index + 1))
    return rows[start:end][::-1] + (
        rows[:start:7] if needs_order and not is_log else []
    )


def crash_after_writing(job: StreamJob) -> StreamJob:
    """Patch the job to write its next batch and then fail before Spark commits it."""
    original_write_batch = job.write_batch

    def write_and_crash(batch_df: DataFrame, label: str) -> None:
        original_write_batch(batch_df, label)
        raise ConnectionError("simulated crash")

    job.write_batch = write_and_crash
    return job


def run_with_restarts(spark, case: RestartCase, root: Path, data_dir: str) -> StreamJob:
    folder = Folder(spark, root / "job")
    for batch_index in range(BATCHES):
        for table in case.tables:
            add_file(root, table, get_batch(table, batch_index, case.needs_order))
        streams = [stream_table(spark, str(root), table) for table in case.tables]
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                crash_after_writing(case.create(folder, data_dir)).run(*streams)
        else:
            case.create(folder, data_dir).run(*streams)
    job = case.create(folder, data_dir)
    job.run(*streams)
    return job


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("experiment_end_to_end", "landings"),
        ("traveller_alerts", "landings"),
        ("live_counter_job", "landing_messages"),
        ("count_landings_job", "landing_messages"),
    ],
)
def test_unsorted_table_larger_than_one_batch_is_replayed_in_order(
    spark, configure, awkward_dir, name, table
):
    configure(
        "spark.meadowgrid.batchBytes",
        get_table_folder(spark, awkward_dir, table).size_in_bytes() // 2,
    )
    assert_same_rows(
        discover_queries()[name](spark, awkward_dir),
        run_sql(SQL_DEFINITIONS[name], awkward_dir),
    )


@pytest.mark.parametrize("slices", [2, 5])
def test_closed_windows_are_unaffected_by_batch_count_or_crash_between_batches(
    spark, folder, configure, awkward_dir, slices
):
    configure(
        "spark.meadowgrid.batchBytes", 12 * (len(TABLES["landings"]) // slices + 1)
    )
    crashing_job = ClosedWindows(folder)
    original_write_batch = crashing_job.write_batch
    emitted_counts = []

    def crash_on_second_batch(batch_df: DataFrame, label: str) -> None:
        original_write_batch(batch_df, label)
        emitted_counts.append(crashing_job.counts.read().count())
        if len(emitted_counts) == 2:
            raise ConnectionError("simulated crash")

    crashing_job.write_batch = crash_on_second_batch
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        crashing_job.replay(awkward_dir, "landings")
    configure("spark.meadowgrid.batchBytes", 2**30)
    job = ClosedWindows(folder)
    job.replay(awkward_dir, "landings")
    assert (
        0 < emitted_counts[0] < emitted_counts[1]
        and job.counts.next_version() == slices
    )
    assert_same_rows(
        job.counts.read(), run_sql(SQL_DEFINITIONS["closed_window_counts"], awkward_dir)
    )
