"""The Parquet-backed traveller table: a serial id, a required bee id of bounded length and a square count."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    raise_error,
    struct,
    when,
)

from meadowgrid.folders import Folder
from meadowgrid.operators.ordering import with_serial_ids
from meadowgrid.sinks.tables import KeyedTable
from meadowgrid.sources.schemas import (
    MAX_BEE_ID_LENGTH,
    MESSAGE_ID,
    MESSAGE_ORDER,
    TRAVELLERS_SCHEMA,
)
from meadowgrid.workspace import intermediate_scope, materialize


class AlertStore(Protocol):
    """A sink for batches of decoded alerts. Writes are idempotent: a repeated batch label is a no-op."""

    def append(self, alerts: DataFrame, label: str) -> None:
        """Append one row per alert."""

    def insert_new(self, alerts: DataFrame, label: str) -> None:
        """Insert the earliest alert for each bee that is not yet in the table."""

    def replace(self, alerts: DataFrame, label: str) -> None:
        """Overwrite the table with the alerts, assigning ids from 1."""


def get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the earliest alert for each bee, in topic arrival order."""
    earliest = F.min(struct(*MESSAGE_ORDER, "square_count")).alias("earliest")
    return alerts.groupBy("bee_id").agg(earliest).select("bee_id", "earliest.*")


class TravellerTable:
    """A directory-backed ``AlertStore``, created on first write.

    Deleting a row never frees its id. The last assigned id is committed atomically with each data
    change, in a single rename, so a crash cannot leave the two inconsistent.
    """

    def __init__(self, folder: Folder):
        self._rows = KeyedTable(folder / "rows", TRAVELLERS_SCHEMA, ["id"])

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch labelled ``before``."""
        return self._rows.read(before)

    def last_id(self, before: str | None = None) -> int:
        """Return the highest id assigned so far, or 0 if there is none."""
        return int(self._rows.note(before) or 0)

    def load(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with the rows of an existing table, preserving their ids."""
        self._rows.replace(df, label, note=_get_max_id(df, 0))

    def append(self, alerts: DataFrame, label: str) -> None:
        with intermediate_scope():
            self._upsert(self._numbered(alerts, MESSAGE_ID, label), label)

    def insert_new(self, alerts: DataFrame, label: str) -> None:
        existing_bees = self.read(before=label).select("bee_id").distinct()
        self.append(
            get_earliest_alerts(alerts).join(existing_bees, "bee_id", "left_anti"),
            label,
        )

    def replace(self, alerts: DataFrame, label: str) -> None:
        with intermediate_scope():
            self.load(with_serial_ids(require_valid_ids(alerts), MESSAGE_ID), label)

    def keep_first_row_of_each_bee(self, label: str) -> None:
        """Deduplicate by bee, keeping the row with the lowest id."""
        deduplicated_df = (
            self.read(before=label)
            .groupBy("bee_id")
            .agg(
                F.min("id").alias("id"),
                min_by("square_count", "id").alias("square_count"),
            )
        )
        self._rows.replace(deduplicated_df, label, note=str(self.last_id(before=label)))

    def raise_counts(self, counts: DataFrame, label: str) -> None:
        """Upsert by bee: insert new bees, and update a bee's first row if the count exceeds its stored maximum."""
        by_bee = self.read(before=label).groupBy("bee_id")
        existing_counts = by_bee.agg(
            F.min("id").alias("id"), F.max("square_count").alias("best")
        )
        with intermediate_scope():
            new_or_increased = counts.join(existing_counts, "bee_id", "left").filter(
                "best IS NULL OR square_count > best"
            )
            changes = materialize(new_or_increased.drop("best"))
            inserts = self._numbered(
                changes.filter("id IS NULL").drop("id"), ["bee_id"], label
            )
            self._upsert(changes.filter("id IS NOT NULL").unionByName(inserts), label)

    def _numbered(self, df: DataFrame, order_by: list[str], label: str) -> DataFrame:
        return with_serial_ids(
            require_valid_ids(df), order_by, self.last_id(before=label) + 1
        )

    def _upsert(self, df: DataFrame, label: str) -> None:
        self._rows.upsert(df, label, note=_get_max_id(df, self.last_id(before=label)))


def _get_max_id(df: DataFrame, lower_bound: int) -> str:
    return str(df.agg(greatest(F.max("id"), lit(lower_bound))).first()[0])


def require_valid_ids(df: DataFrame) -> DataFrame:
    """Enforce the NOT NULL and length constraints on ``bee_id``, failing the write on a violation."""
    violation = raise_error(
        f"bee_id is required and may have at most {MAX_BEE_ID_LENGTH} characters"
    )
    is_valid = length("bee_id") <= MAX_BEE_ID_LENGTH
    return df.withColumn("bee_id", when(is_valid, col("bee_id")).otherwise(violation))
