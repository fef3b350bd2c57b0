"""Audits of the experiment's delivery guarantees, receiver and sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from meadowgrid.functions.payloads import COUNT_BYTES
from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.functions.windows import window_start
from meadowgrid.operators.messages import (
    filter_accepted,
    decode_landings,
    distinct_alerts,
)
from meadowgrid.operators.ordering import with_running_aggregate
from meadowgrid.plans.detection import find_travellers
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings, read_table
from meadowgrid.workspace import materialize


def find_duplicate_alerts(traveller_messages: DataFrame) -> DataFrame:
    """Return the bees with more than one alert. Redeliveries of the same message do not count as duplicates."""
    return (
        distinct_alerts(traveller_messages)
        .groupBy("bee_id")
        .agg(
            count("*").alias("alert_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.min("square_count").alias("min_count"),
            F.max("square_count").alias("max_count"),
        )
        .filter("alert_count > 1")
    )


def repeat_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the traveller topic's exactly-once guarantee by listing the bees announced more than once."""
    return find_duplicate_alerts(read_table(spark, data_dir, "traveller_messages"))


def reconcile_travellers(
    landing_messages: DataFrame,
    traveller_messages: DataFrame,
    saved: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each bee in any pipeline stage, report which stages contain it and the first it is missing from.

    The stages are unioned and aggregated rather than joined, so duplicates never cause fan-out.
    """
    detected = find_travellers(
        filter_accepted(decode_landings(landing_messages, settings)), settings
    )
    announced = traveller_messages.filter(
        f"msg_key <> '' AND length(msg_value) = {COUNT_BYTES}"
    )
    bee_stages = (
        detected.selectExpr("bee_id", "'detected' AS stage")
        .union(announced.selectExpr("msg_key", "'announced'"))
        .union(saved.selectExpr("bee_id", "'saved'"))
    )
    flags = [
        expr(f"bool_or(stage = '{stage}') AS is_{stage}")
        for stage in ("detected", "announced", "saved")
    ]
    status = (
        when(~col("is_detected"), "no_evidence")
        .when(~col("is_announced"), "not_announced")
        .when(~col("is_saved"), "not_saved")
        .otherwise("ok")
    )
    return bee_stages.groupBy("bee_id").agg(*flags).withColumn("status", status)


def traveller_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile detected, announced and saved travellers to show at which stage records were lost."""
    table_names = ("landing_messages", "traveller_messages", "saved_travellers")
    return reconcile_travellers(
        *(read_table(spark, data_dir, name) for name in table_names), settings
    )


def find_landing_gaps(
    landings: DataFrame, settings: Settings = DEFAULTS, max_gap_windows: int = 2
) -> DataFrame:
    """Return consecutive landing timestamps that are more than ``max_gap_windows`` window lengths apart."""
    timestamps = materialize(landings.select(col("ts").alias("to_ts")).distinct())
    window_start_diff = window_start(settings, "to_ts") - window_start(
        settings, "from_ts"
    )
    return (
        with_running_aggregate(
            timestamps, "from_ts", "max", "to_ts", "to_ts", inclusive=False
        )
        .filter(f"to_ts - from_ts > {max_gap_windows * settings.window_seconds}")
        .select(
            "from_ts",
            "to_ts",
            (window_start_diff / settings.window_seconds - 1)
            .cast("bigint")
            .alias("silent_windows"),
        )
    )


def receiver_silences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods with no landings, where zero counts may indicate a receiver outage."""
    return find_landing_gaps(read_landings(spark, data_dir, settings), settings)


def find_location_conflicts(
    landings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bees seen on multiple squares in one second, with square counts including and excluding those seconds."""
    square_sets = SquareSets.on(settings)
    return (
        landings.groupBy("bee_id", "ts")
        .agg(
            expr(f"{square_sets.collect('square_id')} AS squares"),
            F.min("square_id").alias("square_id"),
        )
        .withColumn("is_conflict", expr(f"{square_sets.size('squares')} > 1"))
        .groupBy("bee_id")
        .agg(
            count_if("is_conflict").alias("conflict_count"),
            expr("min(ts) FILTER (WHERE is_conflict) AS first_ts"),
            expr(f"{square_sets.size(square_sets.unite('squares'))} AS square_count"),
            expr(
                f"{square_sets.size(square_sets.collect('if(is_conflict, NULL, square_id)'))} AS clean_square_count"
            ),
        )
        .filter("conflict_count > 0")
    )


def sensor_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find bees reported on multiple squares at once, and show whether they are still travellers without those reports."""
    return find_location_conflicts(read_landings(spark, data_dir, settings), settings)
