"""Resume stopped consumer groups of the landing topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, inline, max_by, struct

from meadowgrid.folders import Folder
from meadowgrid.operators.parameters import map_parameter_batches
from meadowgrid.operators.skew import join_lookup
from meadowgrid.sinks.tables import KeyedTable, StoredTable
from meadowgrid.sources.schemas import MESSAGE_ID, TEXT_MESSAGES_SCHEMA
from meadowgrid.sources.tables import read_table
from meadowgrid.workspace import intermediate_scope, new_folder, write_intermediate

_ASSIGNMENT_KEYS = ["consumer_group", "msg_partition"]
_POSITIONS_SCHEMA = "consumer_group string, msg_partition bigint, start_offset bigint, delivered_count bigint, end_offset bigint"


class ConsumerGroups:
    """Delivers each message of a topic exactly once to each consumer group.

    ``deliveries`` stores the messages delivered to every group. ``positions`` stores the offset range
    and message count of the latest catch-up for each group and partition.
    """

    def __init__(self, folder: Folder):
        self.deliveries = StoredTable(
            folder / "deliveries", f"consumer_group string, {TEXT_MESSAGES_SCHEMA}"
        )
        self.positions = KeyedTable(
            folder / "positions", _POSITIONS_SCHEMA, _ASSIGNMENT_KEYS
        )

    def catch_up(self, messages: DataFrame, commits: DataFrame) -> None:
        """Deliver the pending messages for each group in ``commits`` and upsert the new positions.

        Positions are derived from the persisted deliveries, so a catch-up interrupted between the
        two writes is completed by the next one, even if new messages have arrived since.
        """
        batch_label = f"catch-up-{self.positions.next_version()}"
        with intermediate_scope():
            start_offsets = write_intermediate(self._start_offsets(messages, commits))
            assigned = join_lookup(
                messages, start_offsets, ["msg_partition"], MESSAGE_ID
            )
            self.deliveries.append(
                assigned.filter("msg_offset >= start_offset").distinct(), batch_label
            )
            delivery_stats = (
                self.deliveries.batch(batch_label)
                .rows.groupBy(*_ASSIGNMENT_KEYS)
                .agg(
                    count("*").alias("messages"),
                    F.max("msg_offset").alias("last_offset"),
                )
            )
            positions = start_offsets.rows.join(
                delivery_stats, _ASSIGNMENT_KEYS, "left"
            ).selectExpr(
                "*",
                "coalesce(messages, 0) AS delivered_count",
                "coalesce(last_offset + 1, start_offset) AS end_offset",
            )
            self.positions.upsert(positions, batch_label)

    def _start_offsets(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        """Resolve start offsets: the stored position, else the latest commit (even a rewind), else the earliest offset."""
        earliest_offsets = messages.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("earliest")
        )
        committed_offsets = (
            commits.filter("next_offset IS NOT NULL")
            .groupBy(*_ASSIGNMENT_KEYS)
            .agg(
                max_by("next_offset", struct("committed_at", "next_offset")).alias(
                    "committed"
                )
            )
        )
        groups = commits.select("consumer_group").distinct()
        return (
            map_parameter_batches(
                groups,
                lambda group_batch: earliest_offsets.select("*", inline(group_batch)),
            )
            .join(committed_offsets, _ASSIGNMENT_KEYS, "left")
            .join(
                self.positions.read().select(*_ASSIGNMENT_KEYS, "end_offset"),
                _ASSIGNMENT_KEYS,
                "left",
            )
            .select(
                *_ASSIGNMENT_KEYS,
                coalesce("end_offset", "committed", "earliest").alias("start_offset"),
            )
        )


def resume_landing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each stopped consumer from its committed offsets, or from the earliest offset where it has none."""
    groups = ConsumerGroups(new_folder(spark, "consumers"))
    groups.catch_up(
        read_table(spark, data_dir, "landing_messages"),
        read_table(spark, data_dir, "committed_offsets"),
    )
    return groups.positions.read()
