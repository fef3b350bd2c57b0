"""Long-distance travellers in the stored history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    struct,
)

from meadowgrid.functions.grid import all_square_ids
from meadowgrid.functions.windows import period_start, round_down
from meadowgrid.operators.landings import qualifying_visit, square_counts
from meadowgrid.operators.ordering import (
    split_into_overlapping_blocks,
    with_running_aggregate,
)
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import DEFAULTS, MINUTE, QUARTER_HOUR, Settings
from meadowgrid.sources.tables import read_landings

# Length of a track block, as a multiple of the rolling span by which it overlaps the previous block.
_SPANS_PER_BLOCK = 60


def find_travellers(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the bees that visited more distinct squares than the limit, with their ``square_count``."""
    return square_counts(landings, settings).filter(
        col("square_count") > settings.square_limit
    )


def travellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all long-distance travellers with their full number of visited squares."""
    return find_travellers(read_landings(spark, data_dir, settings), settings)


def count_travellers_by_threshold(
    landings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count and share of bees above each possible threshold, using a histogram bounded by grid size."""
    histogram = (
        square_counts(landings, settings)
        .groupBy("square_count")
        .agg(count("*").alias("bees"))
    )
    return (
        histogram.agg(
            collect_list(struct("square_count", "bees")).alias("bars"),
            F.sum("bees").alias("bees"),
        )
        .withColumn("square_limit", explode(all_square_ids(settings)))
        .withColumn(
            "traveller_count",
            expr(
                "aggregate(bars, 0L, (total, bar) -> total + if(bar.square_count > square_limit, bar.bees, 0))"
            ),
        )
        .selectExpr(
            "square_limit",
            "traveller_count",
            "traveller_count / bees AS traveller_share",
        )
    )


def traveller_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many bees would qualify as travellers at each possible threshold, to help tune it."""
    return count_travellers_by_threshold(
        read_landings(spark, data_dir, settings), settings
    )


def qualifying_times(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each bee's ``first_ts`` and ``qualified_ts``, the event time it became a traveller (null if never)."""
    first_visits = landings.groupBy("bee_id", "square_id").agg(F.min("ts").alias("ts"))
    return first_visits.groupBy("bee_id").agg(
        F.min("ts").alias("first_ts"),
        qualifying_visit(collect_list("ts"), settings).alias("qualified_ts"),
    )


def compute_growth_by_period(
    landings: DataFrame, settings: Settings = DEFAULTS, period: int = QUARTER_HOUR
) -> DataFrame:
    """Compute new bees, new travellers, mean time to qualify and cumulative travellers per non-empty period."""
    events = (
        qualifying_times(landings, settings)
        .withColumns(
            {
                "appeared": round_down("first_ts", period),
                "qualified": round_down("qualified_ts", period),
            }
        )
        .selectExpr(
            """stack(2, appeared, true, NULL, qualified, false, qualified_ts - first_ts)
               AS (window_start, is_new, seconds_to_qualify)"""
        )
        .filter("window_start IS NOT NULL")
    )
    period_stats = (
        events.unionByName(
            landings.select(period_start(period)), allowMissingColumns=True
        )
        .groupBy("window_start")
        .agg(
            count_if("is_new").alias("new_bees"),
            count("seconds_to_qualify").alias("new_travellers"),
            avg("seconds_to_qualify").alias("mean_seconds"),
        )
    )
    return with_running_aggregate(
        period_stats, "total_travellers", "sum", "new_travellers", "window_start"
    ).select(
        "window_start", "new_bees", "new_travellers", "total_travellers", "mean_seconds"
    )


def traveller_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report new bees, new travellers and their mean time to qualify for each quarter hour."""
    return compute_growth_by_period(read_landings(spark, data_dir, settings), settings)


def count_traveller_landings(
    landings: DataFrame, settings: Settings = DEFAULTS, period: int = QUARTER_HOUR
) -> DataFrame:
    """Count, per period and square, the landings by bees that had qualified as of the landing time."""
    qualified_bees = (
        qualifying_times(landings, settings)
        .filter("qualified_ts IS NOT NULL")
        .drop("first_ts")
    )
    return (
        join_lookup(landings, qualified_bees, ["bee_id"], ["landing_id"], "left")
        .groupBy(period_start(period), "square_id")
        .agg(
            count("*").alias("landing_count"),
            expr("count_if(ts >= qualified_ts) AS traveller_landings"),
        )
        .withColumn("traveller_share", expr("traveller_landings / landing_count"))
    )


def traveller_share_by_square(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of landings per square and quarter hour made by bees that were already travellers."""
    return count_traveller_landings(read_landings(spark, data_dir, settings), settings)


def compute_rolling_reach(landings: DataFrame, span: int) -> DataFrame:
    """Compute ``reach``, the distinct square count over the trailing ``span`` seconds, per bee and landing time.

    A visit emits +1 if the square had no visit in the preceding span, and -1 one span later unless the square
    is revisited before then. A running sum of these deltas avoids building a set for every landing.
    """
    visits = landings.select("bee_id", "ts", "square_id").distinct()
    blocks = split_into_overlapping_blocks(
        visits, "ts", span * _SPANS_PER_BLOCK, span - 1
    ).repartition("bee_id", "block")
    square_window = Window.partitionBy("bee_id", "block", "square_id").orderBy("ts")
    deltas = blocks.withColumns(
        {
            "before": lag("ts").over(square_window),
            "after": lead("ts").over(square_window),
        }
    ).selectExpr(
        "bee_id",
        "block",
        f"""stack(2, ts, if(ts - before < {span}, 0, 1), true, ts + {span}, if(after - ts < {span}, 0, -1), false)
            AS (ts, step, is_landing)""",
    )
    cumulative_window = Window.partitionBy("bee_id", "block").orderBy("ts")
    rolling_counts = deltas.filter("is_landing OR step <> 0").withColumn(
        "reach", F.sum("step").over(cumulative_window)
    )
    return rolling_counts.filter("is_landing AND ts >= block").select(
        "bee_id", "ts", "reach"
    )


def find_fast_travellers(
    landings: DataFrame, settings: Settings = DEFAULTS, span: int = MINUTE
) -> DataFrame:
    """Return the bees that exceeded the square limit within ``span`` seconds, with the first occurrence and peak."""
    return (
        compute_rolling_reach(landings, span)
        .filter(col("reach") > settings.square_limit)
        .groupBy("bee_id")
        .agg(
            F.min("ts").alias("first_ts"),
            expr("max(struct(reach, -ts AS earliness)) AS peak"),
        )
        .selectExpr(
            "bee_id",
            "first_ts",
            "peak.reach AS peak_squares",
            "-peak.earliness AS peak_ts",
        )
    )


def fast_travellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find bees that exceed the square limit within a single minute, rather than over their lifetime."""
    return find_fast_travellers(read_landings(spark, data_dir, settings), settings)
