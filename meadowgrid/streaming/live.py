"""Processing-time snapshots of the open window, optionally with its closing and shutdown grids."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from meadowgrid.folders import Folder
from meadowgrid.operators.landings import count_landings, expand_grids
from meadowgrid.operators.lateness import filter_on_time_landings
from meadowgrid.operators.messages import (
    decode_counts,
    encode_counts,
    encode_final_counts,
)
from meadowgrid.settings import COUNTING_SETTINGS, DEFAULTS, Settings
from meadowgrid.sinks.tables import new_batch_label
from meadowgrid.sources.replay import by_log_time
from meadowgrid.sources.schemas import COUNT_MESSAGES_SCHEMA
from meadowgrid.sources.tables import stream_table
from meadowgrid.sources.topics import FolderTopic, Topic
from meadowgrid.streaming.deliveries import LandingTopicJob
from meadowgrid.streaming.job import OrderedJob, StreamJob, stopping
from meadowgrid.streaming.open_window import OpenWindow
from meadowgrid.workspace import new_folder


class SnapshotTicker(StreamJob):
    """Publishes the open window's full grid on a processing-time trigger, without resetting its counts.

    Runs as a separate query, so it keeps firing while the input is idle or a long batch is running.
    Concurrent writers to ``output`` must hold the ``turn`` lock.
    """

    def __init__(self, folder: Folder, open_window: OpenWindow, output: Topic):
        super().__init__(folder)
        self.output = output
        self.turn = threading.Lock()
        self._open_window = open_window
        self._ticks_left: int | None = None
        self._finished = threading.Event()

    @contextmanager
    def ticking(
        self, trigger_interval: str = "1 second", last_ticks: int = 1
    ) -> Iterator[list[StreamingQuery]]:
        """Publish snapshots while the block runs, then ``last_ticks`` more to capture the final counts."""
        self._ticks_left = None
        self._finished.clear()
        ticks = self.folder.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        with stopping(self.start(ticks, every=trigger_interval)) as queries:
            yield queries
            with self.turn:
                self._ticks_left = last_ticks
            while not self._finished.is_set() and not queries[0].awaitTermination(0.05):
                continue

    def publish_grid(self, kind: str, label: str) -> None:
        grid = self._open_window.grid().withColumn("kind", lit(kind))
        self.output.publish(encode_counts(grid, current_timestamp()), label)

    def prepare(self, ticks: DataFrame) -> DataFrame:
        return ticks

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with self.turn:
            if self._finished.is_set():
                return
            self.publish_grid("snapshot", label)
            if self._ticks_left is not None:
                self._ticks_left -= 1
                if self._ticks_left <= 0:
                    self._finished.set()


class OpenWindowTracker(LandingTopicJob):
    """Updates ``open_window`` from the landing topic."""

    landing_columns = ("ts", "square_id")

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.open_window = OpenWindow(folder / "open-window", settings)

    def write_landings(self, landings: DataFrame, label: str) -> None:
        self.open_window.add(landings, label)


def live_window_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the open window's full grid every second of processing time and return the snapshots.

    The trigger fires while the landing topic is being consumed and twice more afterwards.
    """
    folder = new_folder(spark, "snapshots")
    topic = FolderTopic(folder / "count-topic", COUNT_MESSAGES_SCHEMA)
    tracker = OpenWindowTracker(folder / "tracker", settings)
    with SnapshotTicker(folder / "ticker", tracker.open_window, topic).ticking(
        last_ticks=2
    ):
        tracker.run(stream_table(spark, data_dir, "landing_messages"))
    snapshots = decode_counts(topic.read(), settings)
    return snapshots.selectExpr(
        "logged_at AS snapshot_at", "window_start", "square_id", "landing_count"
    )


class LiveCounter(OrderedJob, LandingTopicJob):
    """Consumes the landing topic once and publishes snapshots, closing grids and a shutdown grid from shared state.

    Event time advances globally across partitions, in log append order. A window closes when the first
    message of a later window arrives, and late messages for it are dropped. If ``is_anchored`` is set,
    windows are aligned to the first valid message's timestamp, which is persisted across restarts.
    """

    order = by_log_time
    landing_columns = ("logged_at", "ts", "square_id")
    setting_names = COUNTING_SETTINGS

    def __init__(
        self,
        folder: Folder,
        output: Topic,
        settings: Settings = DEFAULTS,
        is_anchored: bool = True,
    ):
        super().__init__(folder, settings)
        self.parameters["is_anchored"] = is_anchored
        self.output = output
        self._open_window = OpenWindow(folder / "open-window", settings)
        self._ticker = SnapshotTicker(folder / "ticker", self._open_window, output)

    @contextmanager
    def publishing(
        self, trigger_interval: str = "1 second"
    ) -> Iterator[list[StreamingQuery]]:
        """Publish snapshots while the job runs inside the block, then publish the shutdown grid."""
        with self._ticker.ticking(trigger_interval) as queries:
            yield queries
        self._ticker.publish_grid("shutdown", new_batch_label())

    def write_landings(self, landings: DataFrame, label: str) -> None:
        arrivals = by_log_time(landings)
        settings = replace(self.settings, window_origin=self._origin(arrivals))
        counts = count_landings(
            filter_on_time_landings(arrivals, settings, "arrival"), settings
        )
        closed_grids, open_grid = self._open_window.advance(counts, label)
        final_counts = expand_grids(
            closed_grids.withColumn("kind", lit("closing")), settings
        )
        # Hold the lock so that no snapshot of a window is published after its closing grid.
        with self._ticker.turn:
            self._open_window.store(open_grid, label)
            self.output.publish(encode_final_counts(final_counts, settings), label)

    def _origin(self, arrivals: DataFrame) -> int:
        origin_path = self.folder / "origin"
        if self.parameters["is_anchored"] and not origin_path.exists():
            first_ts = arrivals.agg(min_by("ts", "arrival")).first()[0]
            if first_ts is not None:
                origin_path.write_text(str(first_ts))
        return (
            int(origin_path.read_text())
            if origin_path.exists()
            else self.settings.window_origin
        )


def get_latest_grids(count_messages: DataFrame) -> DataFrame:
    """Return all closing grids, the latest snapshot and the latest shutdown grid from a live counter's topic."""
    latest = F.max(
        struct("window_start", col("msg_value").cast("bigint").alias("count"))
    ).alias("latest")
    return (
        count_messages.groupBy(
            "kind", expr("if(kind = 'closing', window_start, NULL)"), "msg_key"
        )
        .agg(latest)
        .selectExpr(
            "kind",
            "latest.window_start",
            "msg_key",
            "string(latest.count) AS msg_value",
        )
    )


def live_counter_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the live counter end to end, with windows aligned to the first message, and return its grids by kind."""
    folder = new_folder(spark, "live-counter")
    counter = LiveCounter(
        folder, FolderTopic(folder / "count-topic", COUNT_MESSAGES_SCHEMA), settings
    )
    with counter.publishing():
        counter.replay(data_dir, "landing_messages")
    return get_latest_grids(counter.output.read())
