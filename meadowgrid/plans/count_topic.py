"""Reconstruct grids and windows from a count topic whose messages have no window or flush ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    max_by,
    struct,
    transform,
    try_element_at,
    unix_seconds,
    when,
)

from meadowgrid.functions.grid import all_square_ids
from meadowgrid.functions.payloads import SEPARATOR
from meadowgrid.functions.windows import window_start
from meadowgrid.operators.landings import grid_map
from meadowgrid.operators.messages import decode_counts
from meadowgrid.operators.ordering import (
    split_into_overlapping_blocks,
    with_running_aggregate,
)
from meadowgrid.settings import DEFAULTS, MINUTE, Settings
from meadowgrid.sources.schemas import MESSAGE_ID
from meadowgrid.sources.tables import read_table
from meadowgrid.workspace import materialize

# Snapshots arrive once per second. After a longer gap, the exact second of a reset can't be determined.
_MAX_GAP_INTERVAL = "INTERVAL 1500 MILLISECONDS"
_GAP_SECONDS = 2
# A reset decreases most nonzero counts. Up to this fraction may decrease because of isolated bad messages.
_OUTLIER_FRACTION = 0.2


def _latest_counts_per_flush(messages: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate messages by flush and square, keeping the latest count and the minimum count (``lowest``)."""
    return (
        decode_counts(messages, settings)
        .groupBy("logged_at", "square_id")
        .agg(
            max_by("landing_count", struct(*MESSAGE_ID)).alias("landing_count"),
            F.min("landing_count").alias("lowest"),
        )
    )


def assemble_grids(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per flush, with its counts as a delimited string in which missing squares are empty fields."""
    flushes = (
        _latest_counts_per_flush(messages, settings)
        .groupBy("logged_at")
        .agg(
            count("*").alias("square_count"),
            F.sum("landing_count").alias("landing_count"),
            grid_map().alias("grid"),
        )
    )
    count_strings = transform(
        all_square_ids(settings),
        lambda square_id: try_element_at("grid", square_id).cast("string"),
    )
    return flushes.select(
        "logged_at",
        "square_count",
        (col("square_count") == settings.squares).alias("is_complete"),
        "landing_count",
        array_join(count_strings, SEPARATOR, null_replacement="").alias("grid"),
    )


def rebuild_count_grids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reassemble the count topic's per-square messages into full grids and flag incomplete flushes."""
    return assemble_grids(read_table(spark, data_dir, "count_messages"), settings)


def recover_windows(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest published count for each window and square, with its flush timestamp.

    Counts never decrease within a window, so a decrease signals the start of a new one. These resets
    determine the window boundaries, regardless of the counter's origin or any restarts. In low-traffic
    periods with no detectable reset, boundaries are extrapolated from the surrounding resets.

    ``is_final`` is false when the window's last second has no count for the square, because the
    flush was lost or truncated. The count is then a lower bound.
    """
    flushes = materialize(_mark_resets(_latest_counts_per_flush(messages, settings)))
    reset_times = flushes.groupBy("second").agg(
        expr("max(logged_at) FILTER (WHERE is_reset) AS reset_at")
    )
    reset_times = with_running_aggregate(
        reset_times, "earlier", "max", "reset_at", "second", inclusive=False
    )
    reset_times = with_running_aggregate(
        reset_times,
        "later",
        "min",
        "reset_at",
        "second",
        inclusive=False,
        backwards=True,
    )
    return (
        flushes.join(reset_times, "second")
        .selectExpr(
            "*",
            "unix_seconds(if(reset_at <= logged_at, reset_at, earlier)) AS last_reset",
            "unix_seconds(if(reset_at > logged_at, reset_at, later)) AS next_reset",
        )
        .select(
            _window_between_resets(settings),
            "logged_at",
            explode("grid").alias("square_id", "landing_count"),
        )
        .groupBy("window_start", "square_id")
        .agg(
            max_by("landing_count", "logged_at").alias("landing_count"),
            F.max("logged_at").alias("logged_at"),
        )
        .withColumn(
            "is_final",
            expr(
                f"unix_seconds(logged_at) >= window_start + {settings.window_seconds - 1}"
            ),
        )
    )


def _mark_resets(counts: DataFrame) -> DataFrame:
    """Return one row per flush, flagged ``is_reset`` if enough of the previous flush's nonzero counts decreased."""
    nonzero_counts = expr(
        "collect_list(struct(square_id, lowest)) FILTER (WHERE lowest > 0) AS busy"
    )
    flushes = counts.groupBy("logged_at").agg(grid_map().alias("grid"), nonzero_counts)
    previous_flush = lag(struct("logged_at", "busy")).over(
        Window.partitionBy("block").orderBy("logged_at")
    )
    decrease_flags = "transform(previous.busy, was -> try_element_at(grid, was.square_id) < was.lowest)"
    return (
        split_into_overlapping_blocks(
            flushes.withColumn("second", unix_seconds("logged_at")),
            "second",
            MINUTE,
            _GAP_SECONDS,
        )
        .withColumn("previous", previous_flush)
        .filter("second >= block")
        .withColumn("fell", array_compact(expr(decrease_flags)))
        .selectExpr(
            "logged_at",
            "second",
            "grid",
            f"""logged_at <= previous.logged_at + {_MAX_GAP_INTERVAL}
                AND size(array_remove(fell, false)) > {_OUTLIER_FRACTION} * size(fell) AS is_reset""",
        )
    )


def _window_between_resets(settings: Settings) -> Column:
    """Infer the window start of a flush at ``second`` from the previous and next reset times."""
    window_seconds = settings.window_seconds
    extrapolated_start = expr(
        f"second - pmod(second - coalesce(last_reset, next_reset), {window_seconds})"
    )
    return (
        when(expr(f"next_reset - last_reset < {2 * window_seconds}"), col("last_reset"))
        .when(
            expr(f"next_reset - second <= {window_seconds}"),
            expr(f"next_reset - {window_seconds}"),
        )
        .otherwise(coalesce(extrapolated_start, window_start(settings, "second")))
        .alias("window_start")
    )


def recover_final_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recover each window's final counts from a count topic that mixes running snapshots and closing flushes."""
    return recover_windows(read_table(spark, data_dir, "count_messages"), settings)
