"""Reports on landing activity by square and time window."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from meadowgrid.functions.grid import is_on_grid, square_id, square_x, square_y
from meadowgrid.functions.windows import period_start, round_down
from meadowgrid.operators.components import connected_components
from meadowgrid.operators.landings import count_landings, densify_grids
from meadowgrid.operators.ordering import (
    split_into_overlapping_blocks,
    with_running_aggregate,
)
from meadowgrid.settings import DAY, DEFAULTS, HOUR, MINUTE, QUARTER_HOUR, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize


def build_heatmap(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each square's landing count, distinct bees, peak window and mean landings over its neighbourhood."""
    landing_stats = (
        count_landings(landings, settings)
        .groupBy("square_id")
        .agg(
            F.sum("landing_count").alias("landing_count"),
            F.max("landing_count").alias("peak_count"),
            expr(
                "max_by(window_start, struct(landing_count, -window_start)) AS peak_window_start"
            ),
        )
    )
    bee_counts = landings.groupBy("square_id").agg(
        count_distinct("bee_id").alias("bee_count")
    )
    square_stats = (
        landings.sparkSession.range(settings.squares)
        .select(col("id").cast(settings.square_type).alias("square_id"))
        .join(landing_stats, "square_id", "left")
        .join(bee_counts, "square_id", "left")
        .fillna(0, ["landing_count", "bee_count", "peak_count"])
    )
    # Explode each square over its 3x3 neighbourhood; the zero-offset row supplies the square's own metrics.
    offsets = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in product((-1, 0, 1), repeat=2)
    )
    metric_columns = ("landing_count", "bee_count", "peak_count", "peak_window_start")
    return (
        square_stats.selectExpr("*", f"inline(array({offsets}))")
        .withColumns(
            {
                "x": square_x("square_id", settings) + col("dx"),
                "y": square_y("square_id", settings) + col("dy"),
            }
        )
        .filter(is_on_grid(settings))
        .groupBy(square_id(settings).alias("square_id"), "x", "y")
        .agg(
            *(
                expr(f"max({metric}) FILTER (WHERE dx = 0 AND dy = 0) AS {metric}")
                for metric in metric_columns
            ),
            avg("landing_count").alias("nearby_mean"),
        )
    )


def square_heatmap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a heatmap of the whole experiment: landings, distinct bees, peak window and smoothed count per square."""
    return build_heatmap(read_landings(spark, data_dir, settings), settings)


def roll_up(
    landings: DataFrame,
    periods: Sequence[int] = (MINUTE, QUARTER_HOUR, HOUR),
    block_sizes: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Count landings and exact distinct bees for every combination of period and block size.

    The periods must nest. At each rollup level, a visit is flagged if it is the bee's first in that
    period and block. The flags are additive, so rows are pre-aggregated before being expanded per level.
    """
    min_period = min(periods)
    max_period = max(periods)
    if any(period % min_period or max_period % period for period in periods):
        raise ValueError(
            "each period must be a multiple of the shortest and divide the longest"
        )
    levels = list(product(periods, block_sizes))

    def previous_visit_ts(size: int) -> Column:
        block_window = Window.partitionBy(
            "bee_id", "outer_period", round_down("x", size), round_down("y", size)
        )
        return lag("ts", default=-1).over(block_window.orderBy("ts"))

    count_exprs = [
        f"count_if(before_{size} < ts - ts % {period}) AS firsts_{period}_{size}"
        for period, size in levels
    ]
    stack_args = ", ".join(
        f"{period}, {size}, firsts_{period}_{size}" for period, size in levels
    )
    return (
        landings.groupBy("bee_id", round_down("ts", min_period).alias("ts"), "x", "y")
        .agg(count("*").alias("landing_count"))
        .withColumn("outer_period", round_down("ts", max_period))
        .repartition("bee_id", "outer_period")
        .withColumns(
            {f"before_{size}": previous_visit_ts(size) for size in block_sizes}
        )
        .groupBy("ts", "x", "y")
        .agg(F.sum("landing_count").alias("landing_count"), *map(expr, count_exprs))
        .selectExpr(
            "*",
            f"stack({len(levels)}, {stack_args}) AS (window_seconds, block_size, firsts)",
        )
        .groupBy(
            "window_seconds",
            "block_size",
            expr("ts - ts % window_seconds AS window_start"),
            expr("x - x % block_size AS block_x"),
            expr("y - y % block_size AS block_y"),
        )
        .agg(
            F.sum("landing_count").alias("landing_count"),
            F.sum("firsts").alias("bee_count"),
        )
    )


def count_rollups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up landings and distinct bees to coarser windows and blocks, for drill-down in time and space."""
    return roll_up(read_landings(spark, data_dir, settings))


def rank_squares(
    landings: DataFrame, period: int = QUARTER_HOUR, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` squares per period, ranked by distinct bees, then by landings, then by lowest id."""
    by_rank = Window.partitionBy("window_start").orderBy(
        desc("bee_count"), desc("landing_count"), "square_id"
    )
    return (
        landings.groupBy(period_start(period), "square_id")
        .agg(
            count_distinct("bee_id").alias("bee_count"),
            count("*").alias("landing_count"),
        )
        .select(
            "window_start",
            row_number().over(by_rank).alias("place"),
            "square_id",
            "bee_count",
            "landing_count",
        )
        .filter(col("place") <= top_n)
    )


def top_squares_per_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five squares with the most distinct bees in each quarter hour."""
    return rank_squares(read_landings(spark, data_dir, settings))


def count_by_minute(landings: DataFrame) -> DataFrame:
    """Count landings by minute and square."""
    return landings.groupBy(period_start(MINUTE), "square_id").agg(
        count("*").alias("landing_count")
    )


def find_surges(
    landings: DataFrame,
    baseline_minutes: int = 15,
    min_landings: int = 5,
    factor: int = 4,
) -> DataFrame:
    """Find minutes in which a square's landing count exceeds ``factor`` times its trailing mean.

    Minutes without landings count as zero. The experiment's first minutes lack a full baseline and are excluded.
    """
    lookback = baseline_minutes * MINUTE
    baseline_window = (
        Window.partitionBy("square_id", "block")
        .orderBy("window_start")
        .rangeBetween(-lookback, -1)
    )
    first_minute = landings.agg(F.min(round_down("ts", MINUTE))).scalar()
    return (
        split_into_overlapping_blocks(
            count_by_minute(landings), "window_start", max(DAY, lookback), lookback
        )
        .withColumn(
            "baseline_count",
            coalesce(F.sum("landing_count").over(baseline_window), lit(0)),
        )
        .filter(f"window_start >= block AND landing_count >= {min_landings}")
        .filter(f"{baseline_minutes} * landing_count > {factor} * baseline_count")
        .filter(col("window_start") >= first_minute + lookback)
        .drop("block")
    )


def square_count_surges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag minutes in which a square's landing count spikes relative to the preceding quarter hour."""
    return find_surges(read_landings(spark, data_dir, settings))


def compute_occupancy(
    landings: DataFrame, settings: Settings = DEFAULTS, period: int = QUARTER_HOUR
) -> DataFrame:
    """Count the bees on each square at the end of each non-empty period.

    Instead of forward-filling every bee's position into later periods, each move emits a delta of +1
    for the new square and -1 for the previous one. Occupancy is the running sum of the deltas.
    """
    positions = landings.groupBy("bee_id", period_start(period)).agg(
        max_by("square_id", struct("ts", "landing_id")).alias("entered")
    )
    # Each bee's partition has at most one row per period, regardless of how often it lands.
    previous_square = lag("entered").over(
        Window.partitionBy("bee_id").orderBy("window_start")
    )
    deltas = (
        positions.withColumn("left", previous_square)
        .selectExpr(
            "window_start", "stack(2, entered, 1, left, -1) AS (square_id, change)"
        )
        .filter("square_id IS NOT NULL")
        .groupBy("window_start", "square_id")
        .agg(F.sum("change").alias("landing_count"))
    )
    dense_deltas = densify_grids(deltas, settings).withColumnRenamed(
        "landing_count", "change"
    )
    occupancy = with_running_aggregate(
        dense_deltas, "bee_count", "sum", "change", "window_start", ["square_id"]
    )
    return occupancy.filter("bee_count > 0").select(
        "window_start", "square_id", "bee_count"
    )


def square_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bees per square at the end of each quarter hour, assuming each stays where it last landed."""
    return compute_occupancy(read_landings(spark, data_dir, settings), settings)


def find_busy_regions(
    landings: DataFrame,
    settings: Settings = DEFAULTS,
    min_landings: int = 3,
    min_percent: int = 2,
) -> DataFrame:
    """Summarize each connected component of busy cells, where a cell is one square in one minute.

    Edges connect cells that share a side, or the same square in consecutive minutes. A square's consecutive
    busy minutes within a day are first merged into one node, which greatly reduces graph size and diameter.
    """
    busy = (
        count_by_minute(landings)
        .withColumn(
            "minute_landings",
            F.sum("landing_count").over(Window.partitionBy("window_start")),
        )
        .filter(
            f"landing_count >= {min_landings} AND 100 * landing_count >= {min_percent} * minute_landings"
        )
    )
    day_window = Window.partitionBy(
        "square_id", round_down("window_start", DAY)
    ).orderBy("window_start")
    minute = col("window_start")
    cells = materialize(
        busy.withColumn(
            "begins_run", ~lag(minute).over(day_window).eqNullSafe(minute - MINUTE)
        ).select(
            "window_start",
            "square_id",
            "landing_count",
            struct(
                F.max(when(col("begins_run"), minute)).over(day_window).alias("minute"),
                "square_id",
            ).alias("node"),
        )
    )
    width = settings.grid_width
    neighbours = cells.selectExpr(
        "node AS neighbour",
        f"""stack(3,
                window_start, if(square_id % {width} < {width - 1}, square_id + 1L, NULL),
                window_start, square_id + {width}L,
                window_start + {MINUTE}, bigint(square_id)) AS (window_start, square_id)""",
    )
    edges = neighbours.join(cells, ["window_start", "square_id"]).select(
        "node", "neighbour"
    )
    return (
        cells.join(connected_components(edges), "node", "left")
        .withColumn("region", coalesce("component", "node"))
        .groupBy(
            col("region.minute").alias("first_window_start"),
            col("region.square_id").alias("first_square_id"),
        )
        .agg(
            F.max("window_start").alias("last_window_start"),
            count("*").alias("cell_count"),
            count_distinct("square_id").alias("square_count"),
            F.sum("landing_count").alias("landing_count"),
        )
    )


def busy_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster busy squares that are adjacent in space or time into regions, and summarize each region."""
    return find_busy_regions(read_landings(spark, data_dir, settings), settings)
