"""Batch landing counts per square and window over historical data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    unix_seconds,
)

from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.functions.windows import round_down, window_start
from meadowgrid.operators.landings import count_landings, densify_grids, grid_map
from meadowgrid.operators.lateness import filter_on_time_landings
from meadowgrid.operators.ordering import with_running_aggregate
from meadowgrid.operators.skew import join_lookup, shuffle_partitions
from meadowgrid.settings import DAY, DEFAULTS, HOUR, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize

GRACE_PERIODS = (0, 3, 10, 30, 60, 300, 900)


def assign_square(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each valid landing to its square and counting window."""
    return read_landings(spark, data_dir, settings).select(
        "landing_id", "square_id", "ts", window_start(settings)
    )


def count_by_window(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count landings per square in half-open windows. Late landings count toward their event-time window."""
    return count_landings(landings, settings).selectExpr(
        "window_start",
        f"window_start + {settings.window_seconds} AS window_end",
        "square_id",
        "landing_count",
    )


def epoch_window_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count landings per square in epoch-aligned tumbling windows."""
    return count_by_window(read_landings(spark, data_dir, settings), settings)


def count_from_first_arrival(
    landings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count landings in windows anchored at the first arrival's event time, dropping earlier events."""
    origin = landings.agg(min_by("ts", "landing_id")).first()[0] or 0
    return count_by_window(
        landings.filter(col("ts") >= origin), replace(settings, window_origin=origin)
    )


def anchored_window_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count landings per square in windows anchored at the first landing received."""
    return count_from_first_arrival(read_landings(spark, data_dir, settings), settings)


def count_dense_grids(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a dense grid for every window from each UTC day's first non-empty window to its last.

    Gaps are only filled within a day, so a single outlier timestamp can't add years of zeros.
    """
    windows = (
        landings.select(window_start(settings))
        .groupBy(round_down("window_start", DAY))
        .agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
        .selectExpr(
            f"explode(sequence(first, last, {settings.window_seconds})) AS window_start"
        )
        # Each row is a few bytes here but later expands to a full grid, so AQE must not coalesce these partitions.
        .repartition(shuffle_partitions(landings), "window_start")
    )
    return densify_grids(count_landings(landings, settings), settings, windows)


def dense_grid_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full grid for every window, zero-filling empty squares and empty windows."""
    return count_dense_grids(read_landings(spark, data_dir, settings), settings)


def drop_late_landings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay landings in arrival order and drop those whose event time precedes the window open on arrival."""
    on_time_landings = filter_on_time_landings(
        read_landings(spark, data_dir, settings), settings
    )
    return on_time_landings.select(
        "landing_id", "bee_id", "ts", "square_id", "window_start"
    )


def count_late_by_grace_period(
    landings: DataFrame,
    settings: Settings = DEFAULTS,
    grace_periods: Sequence[int] = GRACE_PERIODS,
) -> DataFrame:
    """For each grace period, count the landings that arrived after the watermark had closed their window.

    The watermark is the maximum event time seen so far minus the grace period. A window therefore closes on the
    first arrival with an event time at or past its end plus the grace period, so one row per second is sufficient.
    """
    grace_periods = sorted(set(grace_periods))
    first_arrivals = materialize(
        landings.groupBy("ts").agg(F.min("landing_id").alias("first_arrival"))
    )
    close_times = (
        first_arrivals.select(window_start(settings))
        .distinct()
        .withColumn("grace", explode(lit(grace_periods)))
        .withColumn("ts", expr(f"window_start + {settings.window_seconds} + grace"))
    )
    timeline = first_arrivals.unionByName(close_times, allowMissingColumns=True)
    deadlines = (
        with_running_aggregate(
            timeline, "deadline", "min", "first_arrival", "ts", backwards=True
        )
        .filter("grace IS NOT NULL")
        .groupBy("window_start")
        .agg(
            *(
                expr(
                    f"min(deadline) FILTER (WHERE grace = {grace}) AS deadline_{grace}"
                )
                for grace in grace_periods
            )
        )
    )
    windowed_landings = landings.select("landing_id", window_start(settings))
    window_counts = (
        join_lookup(windowed_landings, deadlines, ["window_start"], ["landing_id"])
        .groupBy("window_start")
        .agg(
            count("*").alias("landings"),
            *(
                expr(f"count_if(landing_id > deadline_{grace}) AS lost_{grace}")
                for grace in grace_periods
            ),
        )
    )
    summary_exprs = (
        f"""named_struct(
            'grace_seconds', {grace},
            'kept_count', coalesce(sum(landings - lost_{grace}), 0),
            'lost_count', coalesce(sum(lost_{grace}), 0),
            'damaged_windows', count_if(lost_{grace} > 0))""" for grace in grace_periods
    )
    return window_counts.agg(array(*map(expr, summary_exprs)).alias("outcomes")).select(
        inline("outcomes")
    )


def late_grace_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many landings each grace period would drop, to help tune the allowed lateness."""
    return count_late_by_grace_period(
        read_landings(spark, data_dir, settings), settings
    )


def replay_snapshots(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the open window's running counts at the end of every second in which a landing was received."""
    arrival_counts = landings.groupBy(
        unix_seconds("received_at").alias("snapshot_second"),
        window_start(settings),
        "square_id",
    ).agg(count("*").alias("landing_count"))
    # Of the windows that receive landings in a given second, only the latest can be open at the end of it.
    latest_grids = materialize(
        arrival_counts.groupBy("snapshot_second", "window_start")
        .agg(grid_map().alias("grid"))
        .groupBy("snapshot_second")
        .agg(
            F.max("window_start").alias("latest_window"),
            max_by("grid", "window_start").alias("grid"),
        )
    )
    increments = with_running_aggregate(
        latest_grids, "window_start", "max", "latest_window", "snapshot_second"
    ).selectExpr(
        "snapshot_second",
        "window_start",
        "if(latest_window = window_start, grid, NULL) AS added",
    )
    square_sets = SquareSets.on(settings)
    occupied_squares = (
        latest_grids.selectExpr(
            "latest_window AS window_start", "explode(map_keys(grid)) AS square_id"
        )
        .groupBy("window_start")
        .agg(expr(f"{square_sets.collect('square_id')} AS squares"))
        .withColumn("squares", expr(square_sets.to_array("squares")))
    )
    cumulative_window = Window.partitionBy("window_start", "square_id").orderBy(
        "snapshot_second"
    )
    return (
        increments.join(occupied_squares, "window_start")
        # A single future timestamp keeps its window open indefinitely, so repartition by hour to avoid skew.
        .repartition(shuffle_partitions(landings), round_down("snapshot_second", HOUR))
        .withColumn("square_id", explode("squares"))
        .selectExpr(
            "snapshot_second",
            "square_id",
            "window_start",
            "try_element_at(added, square_id) AS landing_count",
        )
        .withColumn("landing_count", F.sum("landing_count").over(cumulative_window))
        .filter("landing_count > 0")
    )


def window_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the per-second snapshots of the open window, using the recorded arrival times."""
    return replay_snapshots(read_landings(spark, data_dir, settings), settings)
