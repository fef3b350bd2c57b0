"""Streaming job that aggregates the landing topic into one full grid of counts per window."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, when

from meadowgrid.folders import Folder
from meadowgrid.functions.windows import window_start
from meadowgrid.operators.landings import expand_grids, grid_map
from meadowgrid.operators.lateness import is_on_time, with_deadlines
from meadowgrid.operators.messages import (
    filter_accepted,
    decode_landings,
    encode_counts,
    encode_final_counts,
    deduplicate_messages,
    filter_rejected,
)
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import (
    COUNTING_SETTINGS,
    DEFAULTS,
    MINUTE,
    Settings,
    require_int_in_range,
)
from meadowgrid.sinks.tables import KeyedTable, StoredTable
from meadowgrid.sources.replay import by_offset
from meadowgrid.sources.schemas import (
    COUNT_MESSAGES_SCHEMA,
    MESSAGE_ID,
    REJECTED_MESSAGES_SCHEMA,
)
from meadowgrid.sources.topics import FolderTopic, Topic
from meadowgrid.streaming.job import OrderedJob
from meadowgrid.workspace import MaterializedRows, cached, new_folder

# Sentinel earlier than any real window. Assigned to invalid messages so they never advance a partition clock.
_NO_WINDOW = -(2**62)
_MIN_OFFSET = -(2**63)
_PARTITION_WINDOW_KEY = ["msg_partition", "window_start"]


class Counter(OrderedJob):
    """Counts landings per square and window, and publishes a window's grid when the window closes.

    Each partition must arrive in offset order, except for redeliveries. A partition's event-time clock
    is the latest window it has delivered, and messages behind that clock are dropped as late. Lateness
    is evaluated per message, so unlike a watermark it doesn't depend on batch boundaries. A window
    closes once every partition clock has passed it. Invalid messages are written to ``quarantine``.

    No window closes until ``partitions`` partitions have been seen, including those with only invalid
    messages. However, a missing or idle partition holds a window open only until the others are a minute
    past it. If ``most_lag_seconds`` is set, windows more than that far behind the fastest partition also
    close. If a partition adds to a closed window, no message is lost: the full grid is republished as
    a correction. Use ``get_current_grids`` to read the latest grid for each window.
    """

    order = by_offset
    setting_names = COUNTING_SETTINGS

    def __init__(
        self,
        folder: Folder,
        output: Topic,
        settings: Settings = DEFAULTS,
        partitions: int = 1,
        most_lag_seconds: int | None = None,
    ):
        super().__init__(folder, settings)
        require_int_in_range("partitions", partitions, 1)
        if most_lag_seconds is not None:
            require_int_in_range("most_lag_seconds", most_lag_seconds, 0)
        self.output = output
        self.quarantine = StoredTable(folder / "quarantine", REJECTED_MESSAGES_SCHEMA)
        self._partitions = partitions
        self._most_lag_seconds = most_lag_seconds
        self._windows = StoredTable(
            folder / "windows",
            "msg_partition bigint, window_start bigint, deadline bigint, last_offset bigint, taken_through bigint",
        )
        self._grids = KeyedTable(
            folder / "grids",
            f"window_start bigint, grid map<{settings.square_type}, bigint>, is_published boolean",
            ["window_start"],
        )
        # Only an optimization to skip old grids; after a restart, all grids are scanned once.
        self._published_before = _NO_WINDOW

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_valid = col("reason").isNull()
        return decode_landings(messages, self.settings).select(
            *MESSAGE_ID,
            when(is_valid, window_start(self.settings))
            .otherwise(_NO_WINDOW)
            .alias("window_start"),
            "square_id",
            "reason",
            when(~is_valid, col("msg_value")).alias("msg_value"),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            # Materialize the cache first, because the next plan scans the batch twice concurrently.
            batch.count()
            windows = self._record_windows(batch, label)
            progress = _summarize_batch_progress(windows.rows)
            batch_with_deadlines = join_lookup(
                batch, windows, _PARTITION_WINDOW_KEY, MESSAGE_ID
            )
            unprocessed = batch_with_deadlines.filter(
                "taken_through IS NULL OR msg_offset > taken_through"
            )
            on_time = deduplicate_messages(
                filter_accepted(unprocessed).filter(is_on_time("msg_offset")),
                "window_start",
                "square_id",
            )
            first_open = self._first_open_window(progress)
            is_recent = f"window_start >= {min(progress.oldest_counted, self._published_before)}"
            grids = _build_pending_grids(
                on_time, self._grids.read(before=label).filter(is_recent)
            )
            should_publish = (col("window_start") < first_open) | (
                col("kind") == "correction"
            )
            self._publish(grids.withColumn("is_published", should_publish), label)
            if progress.has_invalid:
                self.quarantine.append(
                    deduplicate_messages(
                        filter_rejected(unprocessed), "reason", "msg_value"
                    ),
                    label,
                )
        self._published_before = first_open

    def flush(self) -> None:
        """Publish a snapshot of the open windows after ``run``. They stay open and close normally if the job resumes."""
        open_grids = (
            self._grids.read()
            .filter("NOT is_published")
            .selectExpr("window_start", "grid", "'shutdown' AS kind")
        )
        counts = encode_counts(
            expand_grids(open_grids, self.settings), current_timestamp()
        )
        self.output.publish(counts, self.label(f"flush-{self._grids.next_version()}"))

    def _record_windows(self, batch: DataFrame, label: str) -> MaterializedRows:
        """Store the deadline and the last offset processed by earlier batches for each partition and window.

        A partition's latest window is carried over as its earliest arrival, which makes all older
        windows late. Redeliveries only need to be detected in that window and among invalid messages.
        """
        carried_over = (
            self._windows.read(before=label)
            .filter(f"deadline IS NULL OR window_start = {_NO_WINDOW}")
            .selectExpr(
                *_PARTITION_WINDOW_KEY, f"{_MIN_OFFSET}L", "last_offset", "last_offset"
            )
        )
        arrivals = batch.selectExpr(
            *_PARTITION_WINDOW_KEY,
            "msg_offset AS arrival",
            "msg_offset",
            "NULL AS taken_through",
        )
        windows = (
            arrivals.union(carried_over)
            .groupBy(*_PARTITION_WINDOW_KEY)
            .agg(
                F.min("arrival").alias("first_arrival"),
                F.max("msg_offset").alias("last_offset"),
                F.max("taken_through").alias("taken_through"),
            )
        )
        self._windows.replace(with_deadlines(windows, ["msg_partition"]), label)
        return self._windows.batch(label)

    def _first_open_window(self, progress: Row) -> int:
        first_open = (
            progress.slowest
            if progress.clocks and progress.partitions >= self._partitions
            else _NO_WINDOW
        )
        if progress.slowest_active is not None:
            first_open = max(first_open, progress.slowest_active - MINUTE)
        if progress.clocks and self._most_lag_seconds is not None:
            return max(first_open, progress.fastest - self._most_lag_seconds)
        return first_open

    def _publish(self, grids: DataFrame, label: str) -> None:
        """Publish the grids flagged ``is_published``, and only then persist the flags."""
        with cached(grids):
            to_publish = grids.filter("is_published").select(
                "window_start", "grid", "kind"
            )
            self.output.publish(
                encode_final_counts(
                    expand_grids(to_publish, self.settings), self.settings
                ),
                label,
            )
            self._grids.upsert(grids, label)


def _summarize_batch_progress(windows: DataFrame) -> Row:
    """Summarize a batch's partition clocks, its oldest countable window and whether it has new invalid messages."""
    is_valid = f"window_start > {_NO_WINDOW}"
    partition_clock = f"if({is_valid} AND deadline IS NULL, window_start, NULL)"
    is_countable = f"{is_valid} AND deadline IS DISTINCT FROM {_MIN_OFFSET}L"
    return windows.selectExpr(
        "size(collect_set(msg_partition)) AS partitions",
        f"count({partition_clock}) AS clocks",
        f"min({partition_clock}) AS slowest",
        f"min({partition_clock}) FILTER (WHERE last_offset IS DISTINCT FROM taken_through) AS slowest_active",
        f"max({partition_clock}) AS fastest",
        f"coalesce(min(window_start) FILTER (WHERE {is_countable}), 0) AS oldest_counted",
        f"bool_or(NOT {is_valid} AND last_offset IS DISTINCT FROM taken_through) AS has_invalid",
    ).first()


def _build_pending_grids(landings: DataFrame, stored_grids: DataFrame) -> DataFrame:
    """Return the full ``grid`` and message ``kind`` for each window that is still open or updated by ``landings``."""
    stored_counts = stored_grids.selectExpr(
        "window_start", "is_published", "NOT is_published", "explode(grid)"
    )
    flag_aggs = [bool_or(name).alias(name) for name in ("was_closed", "has_news")]
    return (
        landings.selectExpr(
            "window_start",
            "false AS was_closed",
            "true AS has_news",
            "square_id",
            "1L AS landing_count",
        )
        .union(stored_counts)
        .groupBy("window_start", "square_id")
        .agg(F.sum("landing_count").alias("landing_count"), *flag_aggs)
        .groupBy("window_start")
        .agg(grid_map().alias("grid"), *flag_aggs)
        .filter("has_news")
        .selectExpr(
            "window_start", "grid", "if(was_closed, 'correction', 'closing') AS kind"
        )
    )


def get_current_grids(count_messages: DataFrame) -> DataFrame:
    """Return each window's latest grid of any kind from a count topic. Counts never decrease within a window."""
    return count_messages.groupBy("window_start", "msg_key").agg(
        F.max(col("msg_value").cast("bigint")).cast("string").alias("msg_value")
    )


def count_landings_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the counter over the landing topic and return each window's full grid as text messages."""
    folder = new_folder(spark, "counter")
    topic = FolderTopic(folder / "count-topic", COUNT_MESSAGES_SCHEMA)
    counter = Counter(folder, topic, settings)
    counter.replay(data_dir, "landing_messages")
    counter.flush()
    return get_current_grids(topic.read())
