"""Batch jobs that decode topic messages and backfill topics from the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from meadowgrid.operators import messages
from meadowgrid.operators.landings import count_landings, densify_grids
from meadowgrid.plans.detection import find_travellers
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sinks.tables import StoredTable, new_batch_label
from meadowgrid.sources import schemas
from meadowgrid.sources.tables import read_landings, read_table
from meadowgrid.sources.topics import FolderTopic, Topic
from meadowgrid.workspace import new_folder


def parse_landings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse valid messages from the landing topic into typed landings with event time and square id."""
    decoded = messages.decode_landings(
        read_table(spark, data_dir, "landing_messages"), settings
    )
    landed_at = timestamp_seconds("ts").alias("landed_at")
    return messages.deduplicate_messages(
        messages.filter_accepted(decoded),
        "bee_id",
        "ts",
        landed_at,
        "x",
        "y",
        "square_id",
    )


def quarantine_messages(
    landing_messages: DataFrame, quarantine: StoredTable, settings: Settings = DEFAULTS
) -> None:
    """Append each invalid landing message to ``quarantine``, with its rejection reason and raw payload."""
    rejected = messages.filter_rejected(
        messages.decode_landings(landing_messages, settings)
    )
    quarantine.append(
        messages.deduplicate_messages(rejected, "reason", "msg_value"),
        new_batch_label(),
    )


def quarantine_landings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine invalid landing messages so that they can be inspected and repaired."""
    quarantine = StoredTable(
        new_folder(spark, "quarantine"), schemas.REJECTED_MESSAGES_SCHEMA
    )
    quarantine_messages(
        read_table(spark, data_dir, "landing_messages"), quarantine, settings
    )
    return quarantine.read()


def traveller_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the traveller topic and classify each message as a valid alert, a tombstone or malformed."""
    decoded = messages.decode_alerts(read_table(spark, data_dir, "traveller_messages"))
    return messages.deduplicate_messages(
        decoded, "bee_id", "square_count", expr("coalesce(reason, 'ok') AS status")
    )


def valid_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated alerts from the traveller topic."""
    return messages.distinct_alerts(read_table(spark, data_dir, "traveller_messages"))


def backfill_landing_topic(
    landings: DataFrame, topic: Topic, settings: Settings = DEFAULTS
) -> None:
    """Publish every row of the receiver's log that can be encoded as a landing message."""
    publishable = messages.filter_accepted(
        messages.check_publishable(landings, settings)
    )
    topic.publish(messages.encode_landings(publishable), new_batch_label())


def landing_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill a landing topic from the receiver's log in one batch, and read its messages back."""
    topic = FolderTopic(
        new_folder(spark, "landing-topic"), schemas.TEXT_MESSAGES_SCHEMA
    )
    backfill_landing_topic(read_table(spark, data_dir, "landings"), topic, settings)
    return topic.read()


def backfill_count_topic(
    landings: DataFrame, topic: Topic, settings: Settings = DEFAULTS
) -> None:
    """Publish the dense grid of every non-empty window. Unlike the streaming counter, this includes late landings."""
    grids = densify_grids(count_landings(landings, settings), settings).withColumn(
        "kind", lit("closing")
    )
    topic.publish(messages.encode_final_counts(grids, settings), new_batch_label())


def count_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill a count topic with grids that include late landings, and read its messages back."""
    topic = FolderTopic(new_folder(spark, "count-topic"), schemas.COUNT_MESSAGES_SCHEMA)
    backfill_count_topic(read_landings(spark, data_dir, settings), topic, settings)
    return topic.read().select("window_start", "msg_key", "msg_value")


def backfill_traveller_topic(
    landings: DataFrame, topic: Topic, settings: Settings = DEFAULTS
) -> None:
    """Publish one alert per traveller, with its total square count."""
    alerts = find_travellers(landings, settings).select(
        messages.alert_columns(col("square_count"))
    )
    topic.publish(alerts, new_batch_label())


def traveller_sink(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill a traveller topic from the history, and read back the ids and hex-encoded binary counts."""
    topic = FolderTopic(
        new_folder(spark, "traveller-topic"), schemas.BINARY_MESSAGES_SCHEMA
    )
    backfill_traveller_topic(read_landings(spark, data_dir, settings), topic, settings)
    return topic.read().select("msg_key", F.hex("msg_value").alias("msg_value_hex"))
