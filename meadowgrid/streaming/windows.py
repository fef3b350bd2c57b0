"""Streaming aggregations by window and square: sliding counts, distinct counts and late-data corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_seconds, window

from meadowgrid.folders import Folder
from meadowgrid.functions.windows import counting_window, period_start
from meadowgrid.operators.landings import count_landings, usable_landings
from meadowgrid.operators.messages import decode_counts
from meadowgrid.settings import DEFAULTS, HOUR, MINUTE, QUARTER_HOUR, Settings
from meadowgrid.sinks.tables import KeyedTable
from meadowgrid.sources.schemas import MESSAGE_ORDER
from meadowgrid.sources.tables import read_landings, read_table, stream_table
from meadowgrid.streaming.deliveries import LandingTopicJob
from meadowgrid.streaming.state import UpsertJob, deduplicate_stream, with_event_time
from meadowgrid.workspace import new_folder

_CELL_KEY = ("window_start", "square_id")
_BY_HOUR = f"window_start div {HOUR}"


def counts_schema(settings: Settings) -> str:
    """Return the DDL schema of a landing count table."""
    return (
        f"window_start bigint, square_id {settings.square_type}, landing_count bigint"
    )


class SlidingCounts(UpsertJob):
    """Maintains landing counts per square in windows of ``length`` seconds that slide every ``slide`` seconds.

    ``horizon`` is the optional watermark delay in seconds; see ``with_event_time``.
    """

    schema = "window_start bigint, window_end bigint, square_id {square}, landing_count bigint"
    keys = _CELL_KEY

    def __init__(
        self,
        folder: Folder,
        settings: Settings = DEFAULTS,
        length: int = QUARTER_HOUR,
        slide: int = 5 * MINUTE,
        horizon: int | None = None,
    ):
        super().__init__(folder, settings, length=length, slide=slide)
        self._window = window("landed_at", f"{length} seconds", f"{slide} seconds")
        self._horizon = horizon

    def prepare(self, landings: DataFrame) -> DataFrame:
        return (
            with_event_time(usable_landings(landings, self.settings), self._horizon)
            .groupBy(self._window, "square_id")
            .agg(count("*").alias("landing_count"))
            .withColumns(
                {
                    "window_start": unix_seconds("window.start"),
                    "window_end": unix_seconds("window.end"),
                }
            )
        )


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count landings per square in 15-minute windows that slide every five minutes."""
    job = SlidingCounts(new_folder(spark, "sliding-counts"), settings)
    job.run(stream_table(spark, data_dir, "landings"))
    return job.table.read()


class DistinctBees(UpsertJob):
    """Maintains an exact distinct count of bees per window and square.

    State holds one row per window, square and bee rather than a set of bees per window and square, so hot
    keys are spread across tasks. ``horizon`` is the optional watermark delay in seconds; see ``with_event_time``.
    """

    schema = "window_start bigint, square_id {square}, bee_count bigint"
    keys = _CELL_KEY
    chains_state = True

    def __init__(
        self, folder: Folder, settings: Settings = DEFAULTS, horizon: int | None = None
    ):
        super().__init__(folder, settings)
        self._horizon = horizon

    def prepare(self, landings: DataFrame) -> DataFrame:
        events = with_event_time(
            usable_landings(landings, self.settings), self._horizon
        )
        return (
            deduplicate_stream(
                events, [counting_window(self.settings), "square_id", "bee_id"]
            )
            .groupBy("window", "square_id")
            .agg(count("*").alias("bee_count"))
            .withColumn("window_start", unix_seconds("window.start"))
        )


def window_distinct_bees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct bees per window and square from the landing stream."""
    job = DistinctBees(new_folder(spark, "distinct-bees"), settings)
    job.run(stream_table(spark, data_dir, "landings"))
    return job.table.read()


class CorrectedCounts(LandingTopicJob):
    """Incrementally updates the window counts in ``table`` from the landing topic, with no limit on lateness."""

    landing_columns = ("ts", "square_id")

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.table = KeyedTable(
            folder / "table",
            f"{counts_schema(settings)}, added_count bigint",
            _CELL_KEY,
            _BY_HOUR,
        )

    def backfill(self, landings: DataFrame) -> None:
        """Backfill the table from valid historical landings. No-op if the table has already been written."""
        if self.table.next_version() == 0:
            self.table.replace(
                count_landings(landings, self.settings).withColumn(
                    "added_count", lit(0)
                ),
                "backfill",
            )

    def write_landings(self, landings: DataFrame, label: str) -> None:
        increments = count_landings(landings, self.settings).withColumn(
            "added_count", col("landing_count")
        )
        self.table.accumulate(
            increments,
            label,
            landing_count="sum(landing_count)",
            added_count="sum(added_count)",
        )


def merge_window_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill a count table from historical landings, then update it from the topic, correcting past windows."""
    job = CorrectedCounts(new_folder(spark, "corrected-counts"), settings)
    job.backfill(read_landings(spark, data_dir, settings))
    job.run(stream_table(spark, data_dir, "landing_messages"))
    return job.table.read()


class WatchedBeeCounts(LandingTopicJob):
    """Maintains landing counts per period and square in ``table`` for the bees in ``watchlist``."""

    landing_columns = ("bee_id", "ts", "square_id")

    def __init__(
        self,
        folder: Folder,
        watchlist: DataFrame,
        settings: Settings = DEFAULTS,
        period: int = QUARTER_HOUR,
    ):
        super().__init__(folder, settings, period=period)
        self._watched = watchlist.select("bee_id").distinct()
        self._period = period
        self.table = KeyedTable(
            folder / "table", counts_schema(settings), _CELL_KEY, _BY_HOUR
        )

    def write_landings(self, landings: DataFrame, label: str) -> None:
        # Aggregate before the join to avoid skew: a high-volume sensor is reduced to one row per period and square.
        counts_by_bee = landings.groupBy(
            "bee_id", period_start(self._period), "square_id"
        ).count()
        watched_counts = counts_by_bee.join(self._watched, "bee_id", "left_semi")
        increments = watched_counts.groupBy(*_CELL_KEY).agg(
            F.sum("count").alias("landing_count")
        )
        self.table.accumulate(increments, label, landing_count="sum(landing_count)")


def stream_saved_traveller_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count landings from the topic per square and 15-minute window for bees in the traveller table."""
    job = WatchedBeeCounts(
        new_folder(spark, "watched-bees"),
        read_table(spark, data_dir, "saved_travellers"),
        settings,
    )
    job.run(stream_table(spark, data_dir, "landing_messages"))
    return job.table.read()


class LatestCounts(UpsertJob):
    """Maintains each square's latest count from the count topic. An older message never overwrites a newer one."""

    schema = "square_id {square}, landing_count bigint, logged_at timestamp"
    keys = ("square_id",)

    def prepare(self, messages: DataFrame) -> DataFrame:
        latest = F.max(struct(*MESSAGE_ORDER, "landing_count")).alias("latest")
        return (
            decode_counts(messages, self.settings)
            .groupBy("square_id")
            .agg(latest)
            .select("square_id", "latest.*")
        )


def latest_square_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Consume the count topic and return the latest published count per square, e.g. for a live map."""
    job = LatestCounts(new_folder(spark, "latest-counts"), settings)
    job.run(stream_table(spark, data_dir, "count_messages"))
    return job.table.read()
