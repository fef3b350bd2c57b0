"""Streaming job that publishes the receiver's log to the landing topic."""

from pyspark.sql import DataFrame, SparkSession

from meadowgrid.folders import Folder
from meadowgrid.operators.messages import (
    filter_accepted,
    check_publishable,
    encode_landings,
    filter_rejected,
)
from meadowgrid.settings import DEFAULTS, GRID_SETTINGS, Settings
from meadowgrid.sinks.tables import StoredTable
from meadowgrid.sources.replay import by_landing_id
from meadowgrid.sources.schemas import LANDINGS_SCHEMA, TEXT_MESSAGES_SCHEMA
from meadowgrid.sources.tables import stream_table
from meadowgrid.sources.topics import FolderTopic, Topic
from meadowgrid.streaming.job import OrderedJob
from meadowgrid.workspace import new_folder


class Publisher(OrderedJob):
    """Publishes each valid landing as the text ``bee_id,ts,x,y`` and writes rejected rows to ``quarantine``."""

    order = by_landing_id
    setting_names = GRID_SETTINGS

    def __init__(self, folder: Folder, output: Topic, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.output = output
        self.quarantine = StoredTable(
            folder / "quarantine", f"{LANDINGS_SCHEMA}, reason string"
        )

    def prepare(self, landings: DataFrame) -> DataFrame:
        return check_publishable(landings, self.settings)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.output.publish(encode_landings(filter_accepted(batch)), label)
        self.quarantine.append(filter_rejected(batch), label)


def publish_landings_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the receiver's landings as unkeyed, comma-separated messages and return those messages."""
    folder = new_folder(spark, "publisher")
    topic = FolderTopic(folder / "landing-topic", TEXT_MESSAGES_SCHEMA)
    Publisher(folder, topic, settings).run(stream_table(spark, data_dir, "landings"))
    return topic.read().selectExpr("msg_offset AS landing_id", "msg_key", "msg_value")
