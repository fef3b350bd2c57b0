"""Streaming jobs that read the landing topic and emit one alert per long-distance traveller."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from meadowgrid.folders import Folder
from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.operators.landings import square_counts
from meadowgrid.operators.messages import (
    filter_accepted,
    alert_columns,
    decode_landings,
    latest_square_sets,
    filter_rejected,
)
from meadowgrid.settings import DEFAULTS, DETECTION_SETTINGS, GRID_SETTINGS, Settings
from meadowgrid.sinks.tables import KeyedTable, StoredTable
from meadowgrid.sources.schemas import (
    BINARY_MESSAGES_SCHEMA,
    MESSAGE_ID,
    REJECTED_MESSAGES_SCHEMA,
)
from meadowgrid.sources.tables import read_table, stream_files, stream_table
from meadowgrid.sources.topics import FolderTopic, Topic
from meadowgrid.streaming.deliveries import TopicJob
from meadowgrid.streaming.job import StreamJob
from meadowgrid.streaming.state import UpsertJob
from meadowgrid.workspace import cached, new_folder


class _QuarantineJob(TopicJob):
    """Quarantines invalid landing messages in a separate query to keep them out of the state store."""

    setting_names = GRID_SETTINGS

    def __init__(self, folder: Folder, quarantine: StoredTable, settings: Settings):
        super().__init__(folder, settings)
        self._quarantine = quarantine

    def prepare(self, messages: DataFrame) -> DataFrame:
        return filter_rejected(decode_landings(messages, self.settings)).select(
            *MESSAGE_ID, "reason", "msg_value"
        )

    def write_messages(self, messages: DataFrame, label: str) -> None:
        self._quarantine.append(messages, label)


class Detector(StreamJob):
    """Emits one alert per bee, in the batch where the bee exceeds the square limit.

    Visited squares and past alerts are kept in the state store and never expire. The published count is
    the count at detection (the limit plus one), regardless of how many squares the batch adds. Invalid
    messages are written to ``quarantine``.
    """

    output_mode = "update"
    chains_state = True
    setting_names = DETECTION_SETTINGS

    def __init__(self, folder: Folder, output: Topic, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.output = output
        self.quarantine = StoredTable(folder / "quarantine", REJECTED_MESSAGES_SCHEMA)
        self._invalid = _QuarantineJob(folder / "invalid", self.quarantine, settings)

    def start(
        self, messages: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return super().start(messages, every=every) + self._invalid.start(
            messages, every=every
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        limit = self.settings.square_limit
        counts = square_counts(
            filter_accepted(decode_landings(messages, self.settings)), self.settings
        )
        return (
            counts.filter(col("square_count") > limit)
            .select(alert_columns(lit(limit + 1)))
            .dropDuplicates()
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.output.publish(batch, label)


def detect_travellers_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the detector over the landing topic and return its alerts with the binary count hex-encoded."""
    folder = new_folder(spark, "detector")
    topic = FolderTopic(folder / "traveller-topic", BINARY_MESSAGES_SCHEMA)
    Detector(folder, topic, settings).run(
        stream_table(spark, data_dir, "landing_messages")
    )
    return topic.read().select("msg_key", F.hex("msg_value").alias("msg_value_hex"))


class RestoredDetector(Detector):
    """A detector that bootstraps its state from another detector's changelog.

    The restored squares enter the aggregation as a second stream, all in the first batch. Bees that
    were already travellers trigger no new alert. Each bee's squares are also upserted into ``visits``.
    """

    def __init__(self, folder: Folder, output: Topic, settings: Settings = DEFAULTS):
        super().__init__(folder, output, settings)
        self._sets = SquareSets.on(settings)
        self._restored_schema = f"bee_id string, squares array<{settings.square_type}>"
        self._restored = StoredTable(folder / "restored", self._restored_schema)
        schema = f"bee_id string, squares {self._sets.sql_type}, restored_count bigint, square_count bigint"
        self.visits = KeyedTable(folder / "visits", schema, ["bee_id"])

    def restore(self, changelog: DataFrame) -> None:
        """Initialize state from each bee's latest squares in ``changelog``. No-op if already restored."""
        if self._restored.next_version() == 0:
            self._restored.replace(
                latest_square_sets(changelog, self.settings), "restored"
            )

    def prepare(self, messages: DataFrame) -> DataFrame:
        limit = self.settings.square_limit
        restored = stream_files(self._restored.folder, self._restored_schema)
        landings = filter_accepted(decode_landings(messages, self.settings)).select(
            "bee_id", "square_id", lit(0)
        )
        has_crossed_limit = f"restored_count <= {limit} AND square_count > {limit}"
        return (
            restored.selectExpr(
                "bee_id",
                "explode(squares) AS square_id",
                "size(squares) AS restored_count",
            )
            .union(landings)
            .groupBy("bee_id")
            .agg(
                expr(f"{self._sets.collect('square_id')} AS squares"),
                F.max("restored_count").alias("restored_count"),
            )
            .withColumn("square_count", expr(self._sets.size("squares")))
            # The news column holds an updated square count, or 0 for an alert. Each value is emitted once per bee.
            .selectExpr(
                "*",
                f"explode(if({has_crossed_limit}, array(square_count, 0), array(square_count))) AS news",
            )
            .dropDuplicates(["bee_id", "news"])
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            alerts = batch.filter("news = 0").select(
                alert_columns(lit(self.settings.square_limit + 1))
            )
            self.output.publish(alerts, label)
            self.visits.upsert(batch.filter("news > 0"), label)


def resume_traveller_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restore the detector from its changelog and return the bees that trigger an alert afterwards."""
    folder = new_folder(spark, "restored-detector")
    topic = FolderTopic(folder / "traveller-topic", BINARY_MESSAGES_SCHEMA)
    detector = RestoredDetector(folder, topic, settings)
    detector.restore(read_table(spark, data_dir, "visit_changelog"))
    detector.run(stream_table(spark, data_dir, "landing_messages"))
    new_travellers = (
        topic.read()
        .selectExpr("msg_key AS bee_id")
        .join(detector.visits.read(), "bee_id")
    )
    return new_travellers.drop("squares")


class SquareCounts(UpsertJob):
    """Maintains each bee's exact count of distinct visited squares from the landing topic."""

    schema = "bee_id string, square_count bigint"
    keys = ("bee_id",)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return square_counts(
            filter_accepted(decode_landings(messages, self.settings)), self.settings
        )


def distinct_square_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream the landing topic into a table of each bee's exact count of distinct visited squares."""
    job = SquareCounts(new_folder(spark, "square-counts"), settings)
    job.run(stream_table(spark, data_dir, "landing_messages"))
    return job.table.read()
