"""Batch maintenance of the traveller table. Each query modifies a copy of the saved table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from meadowgrid.operators.messages import distinct_alerts
from meadowgrid.plans.detection import find_travellers
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sinks.tables import new_batch_label
from meadowgrid.sinks.travellers import TravellerTable
from meadowgrid.sources.schemas import MAX_BEE_ID_LENGTH
from meadowgrid.sources.tables import read_landings, read_table
from meadowgrid.workspace import new_folder


def copy_saved_travellers(spark: SparkSession, data_dir: str) -> TravellerTable:
    """Create a traveller table in the workspace, seeded with the saved rows."""
    table = TravellerTable(new_folder(spark, "traveller-table"))
    table.load(read_table(spark, data_dir, "saved_travellers"), new_batch_label())
    return table


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_alerts(read_table(spark, data_dir, "traveller_messages"))


def traveller_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch of alerts to the traveller table, continuing its id sequence in topic order."""
    table = copy_saved_travellers(spark, data_dir)
    table.append(_read_alerts(spark, data_dir), new_batch_label())
    return table.read()


def traveller_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the traveller table with one batch of alerts, assigning ids from 1 in topic order."""
    table = copy_saved_travellers(spark, data_dir)
    table.replace(_read_alerts(spark, data_dir), new_batch_label())
    return table.read()


def traveller_table_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the traveller table by bee, then insert alerts for new bees and do nothing on conflict."""
    table = copy_saved_travellers(spark, data_dir)
    last_saved_id = table.last_id()
    table.keep_first_row_of_each_bee(new_batch_label())
    table.insert_new(_read_alerts(spark, data_dir), new_batch_label())
    return table.read().select(
        "bee_id", "id", "square_count", (col("id") > last_saved_id).alias("is_new")
    )


def refresh_from_history(
    table: TravellerTable, landings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert travellers from the history into ``table`` and compare stored snapshots to report each bee's outcome."""
    label = new_batch_label()
    table.raise_counts(
        find_travellers(landings, settings).filter(
            length("bee_id") <= MAX_BEE_ID_LENGTH
        ),
        label,
    )
    before = (
        table.read(before=label)
        .groupBy("bee_id")
        .agg(F.max("square_count").alias("old_count"), count("*").alias("old_rows"))
    )
    after = (
        table.read().groupBy("bee_id").agg(F.max("square_count").alias("square_count"))
    )
    outcome = (
        when(col("old_rows").isNull(), "inserted")
        .when(col("square_count").eqNullSafe(col("old_count")), "unchanged")
        .otherwise("updated")
    )
    return after.join(before, "bee_id", "left").select(
        "bee_id", "old_count", "square_count", outcome.alias("outcome")
    )


def traveller_table_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the traveller table from the history: insert missing travellers and increase stale counts."""
    landings = read_landings(spark, data_dir, settings)
    return refresh_from_history(
        copy_saved_travellers(spark, data_dir), landings, settings
    )
