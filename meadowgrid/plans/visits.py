"""Queries on the squares each bee has visited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    expr,
    size,
    sort_array,
    when,
)

from meadowgrid.functions.payloads import format_square_list
from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.operators.landings import aggregate_visited_squares
from meadowgrid.operators.messages import latest_square_sets
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sinks.tables import StoredTable, new_batch_label
from meadowgrid.sources.tables import read_landings, read_table
from meadowgrid.workspace import new_folder

COMPACTED_VISITS_SCHEMA = "bee_id string, squares string, square_count bigint"


def summarize_visits(landings: DataFrame) -> DataFrame:
    """Return the landing count and the first and last timestamps per bee and square."""
    return landings.groupBy("bee_id", "square_id").agg(
        count("*").alias("landing_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def bee_squares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List which squares each bee has visited, how often and when."""
    return summarize_visits(read_landings(spark, data_dir, settings))


def visited_squares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bee's lifetime set of squares, serialized in the changelog's text format."""
    serialized = format_square_list(expr(SquareSets.on(settings).to_array("squares")))
    return aggregate_visited_squares(
        read_landings(spark, data_dir, settings), settings
    ).withColumn("squares", serialized)


def with_running_square_count(landings: DataFrame) -> DataFrame:
    """Add ``square_count``: the bee's running count of distinct squares, in arrival order.

    This equals the number of first visits up to and including each landing, which avoids sorting whole tracks.
    """
    first_visits = (
        landings.groupBy("bee_id", "square_id")
        .agg(F.min("landing_id").alias("arrival"))
        .groupBy("bee_id")
        .agg(sort_array(collect_list("arrival")).alias("first_visits"))
    )
    landing_id = col("landing_id")
    square_count = when(
        landing_id >= element_at("first_visits", -1), size("first_visits")
    ).otherwise(
        size(
            F.filter(
                "first_visits", lambda first_visit_id: first_visit_id <= landing_id
            )
        )
    )
    joined = join_lookup(landings, first_visits, ["bee_id"], ["landing_id"])
    return joined.withColumn("square_count", square_count.cast("bigint")).drop(
        "first_visits"
    )


def running_square_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the detector's changelog: each bee's distinct square count after every landing."""
    running_counts = with_running_square_count(read_landings(spark, data_dir, settings))
    return running_counts.select("landing_id", "bee_id", "square_id", "square_count")


def compact_changelog(
    changelog: DataFrame, target: StoredTable, settings: Settings = DEFAULTS
) -> None:
    """Overwrite ``target`` with each bee's latest set of squares."""
    compacted = latest_square_sets(changelog, settings).select(
        "bee_id",
        format_square_list(col("squares")).alias("squares"),
        size("squares").alias("square_count"),
    )
    target.replace(compacted, new_batch_label())


def compact_visit_changelog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact the detector's changelog to the latest set of squares per bee."""
    target = StoredTable(new_folder(spark, "compacted-visits"), COMPACTED_VISITS_SCHEMA)
    compact_changelog(read_table(spark, data_dir, "visit_changelog"), target, settings)
    return target.read()
