"""Exactly-once processing of topic messages, regardless of late or out-of-order redelivery."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meadowgrid.folders import Folder
from meadowgrid.operators.messages import (
    filter_accepted,
    decode_landings,
    filter_rejected,
)
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sinks.tables import KeyedTable, StoredTable
from meadowgrid.sources.schemas import MESSAGE_ID, REJECTED_MESSAGES_SCHEMA
from meadowgrid.streaming.job import StreamJob
from meadowgrid.workspace import cached

_PAGE_EXPR = "shiftright(msg_offset, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(msg_offset & 63))"
_PAGES_SCHEMA = "msg_partition bigint, page bigint, taken bigint"
_ZONE_EXPR = "shiftleft(bigint(msg_partition), 48) ^ shiftright(page, 10)"


class ProcessedOffsets:
    """Tracks a job's processed messages in a bitmap, where each row covers 64 offsets of a partition.

    A streaming ``dropDuplicates`` would keep one state row per message indefinitely, or drop late
    messages if given a watermark. It would also shuffle all duplicates of a message to one task. Rows
    are stored in offset order, so a batch reads only the rows near its own offsets.
    """

    def __init__(self, folder: Folder):
        self._pages = KeyedTable(
            folder, _PAGES_SCHEMA, ["msg_partition", "page"], _ZONE_EXPR
        )

    def not_yet_taken(self, messages: DataFrame, label: str) -> DataFrame:
        """Deduplicate ``messages`` and drop those processed by a batch before ``label``."""
        page_keys = messages.selectExpr(
            "msg_partition", f"{_PAGE_EXPR} AS page"
        ).distinct()
        pages = self._pages.read(before=label, matching=page_keys)
        joined = (
            messages.distinct()
            .withColumn("page", expr(_PAGE_EXPR))
            .join(pages, page_keys.columns, "left")
        )
        return joined.filter(f"coalesce(taken, 0) & {_BIT_MASK_EXPR} = 0").select(
            *messages.columns
        )

    def record(self, messages: DataFrame, label: str) -> None:
        pages = messages.groupBy("msg_partition", expr(f"{_PAGE_EXPR} AS page")).agg(
            expr(f"bit_or({_BIT_MASK_EXPR}) AS taken")
        )
        self._pages.accumulate(pages, label, taken="bit_or(taken)")


class TopicJob(StreamJob):
    """A job that processes each message exactly once. ``prepare`` must preserve the partition and offset columns."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS, **durations: int):
        super().__init__(folder, settings, **durations)
        self._receipts = ProcessedOffsets(folder / "receipts")

    @abstractmethod
    def write_messages(self, messages: DataFrame, label: str) -> None:
        """Write the new messages of one micro-batch."""

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with cached(self._receipts.not_yet_taken(batch, label)) as messages:
            self._receipts.record(messages, label)
            self.write_messages(messages, label)


class LandingTopicJob(TopicJob):
    """A consumer of the landing topic that writes invalid messages to ``quarantine``."""

    # Landing columns the job uses; the rest are pruned before the shuffle.
    landing_columns: tuple[str, ...] = ("bee_id", "ts", "x", "y")

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS, **durations: int):
        super().__init__(folder, settings, **durations)
        self.quarantine = StoredTable(folder / "quarantine", REJECTED_MESSAGES_SCHEMA)

    @abstractmethod
    def write_landings(self, landings: DataFrame, label: str) -> None:
        """Write the valid new messages of one micro-batch."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_landings(messages, self.settings).selectExpr(
            *MESSAGE_ID,
            *self.landing_columns,
            "reason",
            "if(reason IS NULL, NULL, msg_value) AS msg_value",
        )

    def write_messages(self, messages: DataFrame, label: str) -> None:
        self.quarantine.append(filter_rejected(messages), label)
        self.write_landings(filter_accepted(messages).drop("msg_value"), label)
