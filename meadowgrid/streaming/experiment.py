"""End-to-end experiment pipeline: publisher, counter, detector and saver, connected by topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meadowgrid.folders import Folder
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sinks.travellers import TravellerTable
from meadowgrid.sources.schemas import (
    BINARY_MESSAGES_SCHEMA,
    COUNT_MESSAGES_SCHEMA,
    LANDINGS_SCHEMA,
    TEXT_MESSAGES_SCHEMA,
)
from meadowgrid.sources.tables import stream_files, get_table_folder
from meadowgrid.sources.topics import FolderTopic
from meadowgrid.streaming.counter import Counter, get_current_grids
from meadowgrid.streaming.detector import Detector
from meadowgrid.streaming.job import stopping
from meadowgrid.streaming.publisher import Publisher
from meadowgrid.streaming.saver import Saver
from meadowgrid.workspace import new_folder


class Experiment:
    """Runs the four jobs with their topics under one folder. Each job has its own checkpoint and can resume independently."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        self.folder = folder
        self.landing_topic = FolderTopic(folder / "landing-topic", TEXT_MESSAGES_SCHEMA)
        self.count_topic = FolderTopic(folder / "count-topic", COUNT_MESSAGES_SCHEMA)
        self.traveller_topic = FolderTopic(
            folder / "traveller-topic", BINARY_MESSAGES_SCHEMA
        )
        self.traveller_table = TravellerTable(folder / "traveller-table")
        self.publisher = Publisher(folder / "publisher", self.landing_topic, settings)
        self.counter = Counter(folder / "counter", self.count_topic, settings)
        self.detector = Detector(folder / "detector", self.traveller_topic, settings)
        self.saver = Saver(folder / "saver", self.traveller_table)
        for topic in (self.landing_topic, self.traveller_topic):
            topic.folder.create()

    def start(self, landings: DataFrame, every: str) -> list[StreamingQuery]:
        """Start all four jobs on a live stream of landings."""
        return [
            *self.publisher.start(landings, every=every),
            *self.counter.start(self.landing_topic.stream(), every=every),
            *self.detector.start(
                self.landing_topic.stream(in_order=False), every=every
            ),
            *self.saver.start(self.traveller_topic.stream(in_order=False), every=every),
        ]

    def run(self, landings: DataFrame) -> None:
        """Run all four jobs on the landings that have arrived since the last run."""
        self.publisher.run(landings)
        with stopping(self.counter.start(self.landing_topic.stream())) as (
            counter_query,
        ):
            self.detector.run(self.landing_topic.stream(in_order=False))
            self.saver.run(self.traveller_topic.stream(in_order=False))
            counter_query.awaitTermination()

    def replay(self, data_dir: str) -> None:
        """Replay the stored landings in arrival order, then flush the last window."""
        self.run(
            stream_files(
                get_table_folder(self.folder.spark, data_dir, "landings"),
                LANDINGS_SCHEMA,
            )
        )
        self.counter.flush()

    def outputs(self) -> DataFrame:
        """Return the non-zero counts and the saved travellers, with columns ``sink``, ``item`` and ``amount``."""
        counts = get_current_grids(
            self.count_topic.read().filter("msg_value <> '0'")
        ).selectExpr(
            "'counts' AS sink",
            "concat(window_start, ':', msg_key) AS item",
            "bigint(msg_value) AS amount",
        )
        return counts.union(
            self.traveller_table.read().selectExpr(
                "'travellers'", "bee_id", "square_count"
            )
        )


def experiment_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the publisher, counter, detector and saver over the receiver's log and return both outputs."""
    experiment = Experiment(new_folder(spark, "experiment"), settings)
    experiment.replay(data_dir)
    return experiment.outputs()
