"""Bee movement analysis: home ranges, distances, stays, routes and transitions between squares."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, lag

from meadowgrid.functions.grid import displacement, length
from meadowgrid.functions.payloads import format_square_list
from meadowgrid.operators.ordering import split_into_overlapping_blocks
from meadowgrid.operators.tracks import extract_flights, number_stays, track_steps
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize, write_intermediate

_STOPS_PER_BLOCK = 4096
# Up to this grid size, the transition matrix takes at most 32 MiB and is solved directly.
_MAX_DIRECT_SOLVE_SQUARES = 2048


def summarize_home_ranges(landings: DataFrame) -> DataFrame:
    """Compute each bee's landing count, most visited square, centroid, RMS radius and bounding box area.

    Moments are summed as exact integers, so the radius avoids floating-point cancellation and doesn't
    depend on row order.
    """
    visit_counts = landings.groupBy("bee_id", "square_id", "x", "y").agg(
        count("*").alias("landings")
    )
    weight = "CAST(landings AS decimal(19, 0))"
    moments = visit_counts.groupBy("bee_id").agg(
        F.sum("landings").alias("landing_count"),
        expr("max_by(square_id, struct(landings, -square_id)) AS home_square_id"),
        expr(f"sum({weight} * x) AS sum_x"),
        expr(f"sum({weight} * y) AS sum_y"),
        expr(f"sum({weight} * (bigint(x) * x + bigint(y) * y)) AS sum_squares"),
        expr("(max(x) - min(x) + 1L) * (max(y) - min(y) + 1L) AS box_area"),
    )
    return moments.selectExpr(
        "bee_id",
        "landing_count",
        "home_square_id",
        "double(sum_x) / landing_count AS centre_x",
        "double(sum_y) / landing_count AS centre_y",
        "sqrt(double(landing_count * sum_squares - sum_x * sum_x - sum_y * sum_y) / pow(landing_count, 2)) AS radius",
        f"CAST(box_area AS {landings.schema['square_id'].dataType.simpleString()}) AS box_area",
    )


def bee_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each bee's home range: its most visited square, centroid, spread and bounding box."""
    return summarize_home_ranges(read_landings(spark, data_dir, settings))


def summarize_flights(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each bee's flight count, total distance, longest flight and net distance from first to last landing."""
    dx, dy = displacement("from_square", "to_square", settings)
    steps = (
        track_steps(landings)
        .select("bee_id", dx.alias("along_x"), dy.alias("along_y"))
        .fillna(0)
    )
    return (
        steps.withColumn("length", length(col("along_x"), col("along_y")))
        .groupBy("bee_id")
        .agg(
            expr("count_if(length > 0) AS flight_count"),
            F.sum("length").alias("total_distance"),
            F.max("length").alias("longest_flight"),
            length(F.sum("along_x"), F.sum("along_y")).alias("net_distance"),
        )
    )


def flight_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the distance each bee flew, as a cross-check on the distinct square count."""
    return summarize_flights(read_landings(spark, data_dir, settings), settings)


def aggregate_transitions(landings: DataFrame) -> DataFrame:
    """Compute flight count, distinct bees, share of departures and mean duration per origin-destination pair."""
    total_departures = F.sum("flight_count").over(Window.partitionBy("from_square"))
    return (
        extract_flights(landings)
        .groupBy("from_square", "to_square")
        .agg(
            count("*").alias("flight_count"),
            count_distinct("bee_id").alias("bee_count"),
            expr("avg(to_ts - from_ts) AS mean_seconds"),
        )
        .withColumn("flight_share", col("flight_count") / total_departures)
        .select(
            "from_square",
            "to_square",
            "flight_count",
            "bee_count",
            "flight_share",
            "mean_seconds",
        )
    )


def square_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the transition table between squares, with flight frequencies and durations."""
    return aggregate_transitions(read_landings(spark, data_dir, settings))


def collapse_consecutive_landings(landings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive landings by a bee on the same square."""
    # Duplicate each stay's first landing into the previous stay to provide that stay's next_ts.
    stay_landings = number_stays(landings).selectExpr(
        "bee_id",
        "square_id",
        "ts",
        "posexplode(if(begins_stay AND stay_no > 1, array(stay_no, stay_no - 1), array(stay_no))) AS (back, stay_no)",
    )
    return stay_landings.groupBy("bee_id", "stay_no").agg(
        expr("max(square_id) FILTER (WHERE back = 0) AS square_id"),
        expr("min(ts) FILTER (WHERE back = 0) AS first_ts"),
        expr("max(ts) FILTER (WHERE back = 0) AS last_ts"),
        expr("count_if(back = 0) AS landing_count"),
        expr("max(ts) FILTER (WHERE back = 1) AS next_ts"),
    )


def square_stays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each bee's track into stays: runs of consecutive landings on the same square."""
    return collapse_consecutive_landings(read_landings(spark, data_dir, settings))


def find_frequent_routes(
    landings: DataFrame,
    min_stops: int = 3,
    max_stops: int = 5,
    min_bees: int = 3,
    min_percent: int = 1,
) -> DataFrame:
    """Return the sequences of consecutive stops flown by at least ``min_bees`` and ``min_percent`` of all bees."""
    stops = (
        number_stays(landings)
        .filter("begins_stay")
        .select("bee_id", "stay_no", "square_id")
    )
    track_window = Window.partitionBy("bee_id", "block").orderBy("stay_no")
    lag_columns = [f"back_{offset}" for offset in range(max_stops)]
    # Keep routes as null-padded numeric columns, and only format the few that pass the support filter.
    route_exprs = [
        ", ".join(
            [
                str(stop_count),
                *lag_columns[:stop_count],
                *["NULL"] * (max_stops - stop_count),
            ]
        )
        for stop_count in range(min_stops, max_stops + 1)
    ]
    total_bees = landings.agg(count_distinct("bee_id")).scalar()
    return (
        split_into_overlapping_blocks(stops, "stay_no", _STOPS_PER_BLOCK, max_stops - 1)
        .withColumns(
            {
                name: lag("square_id", offset).over(track_window)
                for offset, name in enumerate(lag_columns)
            }
        )
        .filter("stay_no >= block")
        .selectExpr(
            "bee_id", "stay_no", f"stack({len(route_exprs)}, {', '.join(route_exprs)})"
        )
        .toDF("bee_id", "stay_no", "stop_count", *lag_columns)
        .filter("stay_no >= stop_count")
        .groupBy("stop_count", *lag_columns)
        .agg(
            count_distinct("bee_id").alias("bee_count"), count("*").alias("times_flown")
        )
        .filter(
            (col("bee_count") >= min_bees)
            & (100 * col("bee_count") >= min_percent * total_bees)
        )
        .select(
            format_square_list(array(*reversed(lag_columns))).alias("route"),
            "stop_count",
            "bee_count",
            "times_flown",
        )
    )


def frequent_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the routes of three to five squares that many bees fly in the same order."""
    return find_frequent_routes(read_landings(spark, data_dir, settings))


def compute_pagerank(
    landings: DataFrame, settings: Settings = DEFAULTS, damping: float = 0.85
) -> DataFrame:
    """Compute each square's PageRank for a random walk that follows a flight with probability ``damping``.

    Otherwise, and from dangling squares, the walk teleports to a random square. Spark aggregates the
    tracks into one transition probability per pair of squares; the grid size determines the solver.
    """
    total_departures = F.sum("count").over(Window.partitionBy("from_square"))
    flight_counts = (
        extract_flights(landings).groupBy("from_square", "to_square").count()
    )
    shares = flight_counts.select(
        "from_square", "to_square", (col("count") / total_departures).alias("share")
    )
    solver = (
        solve_flow if settings.squares <= _MAX_DIRECT_SOLVE_SQUARES else iterate_flow
    )
    return solver(shares, settings, damping).selectExpr(
        f"CAST(square_id AS {settings.square_type})", "flow_rank"
    )


def solve_flow(shares: DataFrame, settings: Settings, damping: float) -> DataFrame:
    """Compute PageRank for a small grid by solving a linear system on the driver.

    Teleportation is uniform, so the ranks are proportional to the solution of ``r = 1 + damping * P r``.
    """
    damped_matrix = np.zeros((settings.squares, settings.squares))
    origin, destination, probability = (
        column.to_numpy() for column in shares.toArrow().columns
    )
    damped_matrix[destination, origin] = damping * probability
    ranks = np.linalg.solve(
        np.eye(settings.squares) - damped_matrix, np.ones(settings.squares)
    )
    table = pa.table(
        {"square_id": np.arange(settings.squares), "flow_rank": ranks / ranks.sum()}
    )
    return shares.sparkSession.createDataFrame(table)


def iterate_flow(
    shares: DataFrame, settings: Settings, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Solve the same system as ``solve_flow`` with iterative joins, for a grid of any size."""
    shares = materialize(shares)
    # A square's unnormalized rank is 1 plus its inflow; only squares with an inflow are stored.
    inflow = write_intermediate(
        shares.selectExpr("to_square AS square_id", "share AS inflow").limit(0)
    )
    for _ in range(math.ceil(math.log(tolerance, damping))):
        next_inflow = (
            shares.join(
                inflow.rows.withColumnRenamed("square_id", "from_square"),
                "from_square",
                "left",
            )
            .groupBy(col("to_square").alias("square_id"))
            .agg(
                (damping * expr("sum(share * (1 + coalesce(inflow, 0)))")).alias(
                    "inflow"
                )
            )
        )
        previous_inflow = inflow
        inflow = write_intermediate(next_inflow)
        previous_inflow.folder.remove()
    total_rank = settings.squares + (inflow.rows.agg(F.sum("inflow")).first()[0] or 0)
    squares = shares.sparkSession.range(settings.squares).toDF("square_id")
    return squares.join(inflow.rows, "square_id", "left").select(
        "square_id", (expr("1 + coalesce(inflow, 0)") / total_rank).alias("flow_rank")
    )


def square_flow_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank squares by PageRank: their long-run share of stops for a bee following the observed flights."""
    return compute_pagerank(read_landings(spark, data_dir, settings), settings)
