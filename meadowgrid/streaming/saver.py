"""Streaming job that writes alerts from the traveller topic to the traveller table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meadowgrid.folders import Folder
from meadowgrid.operators.messages import (
    filter_accepted,
    decode_alerts,
    filter_rejected,
)
from meadowgrid.plans.traveller_table import copy_saved_travellers
from meadowgrid.sinks.tables import StoredTable
from meadowgrid.sinks.travellers import AlertStore
from meadowgrid.sources.schemas import BINARY_MESSAGES_SCHEMA, MESSAGE_ORDER
from meadowgrid.sources.tables import stream_table
from meadowgrid.streaming.deliveries import TopicJob
from meadowgrid.workspace import new_folder

SAVE_MODES = ("append", "insert_new", "replace")


class Saver(TopicJob):
    """Writes each batch of alerts using the ``AlertStore`` method named by ``mode``.

    Null values are changelog tombstones and are skipped. Other messages that aren't valid alerts go
    to ``quarantine``. A batch with no new alerts leaves the table unchanged.
    """

    def __init__(self, folder: Folder, table: AlertStore, mode: str = "append"):
        super().__init__(folder)
        if mode not in SAVE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(SAVE_MODES)}, got {mode!r}"
            )
        self.parameters["mode"] = mode
        self.table = table
        self._save = getattr(table, mode)
        self.quarantine = StoredTable(
            folder / "quarantine", f"{BINARY_MESSAGES_SCHEMA}, reason string"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_alerts(messages.filter("msg_value IS NOT NULL"))

    def write_messages(self, messages: DataFrame, label: str) -> None:
        alerts = filter_accepted(messages).select(
            *MESSAGE_ORDER, "bee_id", "square_count"
        )
        if not alerts.isEmpty():
            self._save(alerts, label)
        self.quarantine.append(filter_rejected(messages), label)


def save_travellers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every alert from the traveller topic to the traveller table with a sequential id."""
    table = copy_saved_travellers(spark, data_dir)
    last_saved_id = table.last_id()
    Saver(new_folder(spark, "saver"), table).run(
        stream_table(spark, data_dir, "traveller_messages")
    )
    return table.read().withColumn("is_new", col("id") > last_saved_id)
