"""Predict the next square a bee will land on."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, when

from meadowgrid.operators.skew import join_lookup
from meadowgrid.operators.tracks import track_steps
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize, write_intermediate

# Prior weight for each smoothing level, as a pseudo-count of steps.
_BEE_PRIOR_WEIGHT = 4.0
_POPULATION_PRIOR_WEIGHT = 12.0


def _count_transitions(landings: DataFrame, min_landings: int) -> DataFrame:
    """Count each bee's transitions per pair of squares as ``seen``, excluding its ``held_out`` step.

    A bee has at most one row per pair of squares, so its window partition stays small.
    """
    transitions = (
        track_steps(landings)
        .groupBy("bee_id", "from_square", "to_square")
        .agg(
            count("*").alias("steps"),
            F.max(struct("to_ts", "landing_id")).alias("latest"),
        )
    )
    bee_window = Window.partitionBy("bee_id")
    transition = struct("from_square", "to_square")
    held_out = when(
        F.sum("steps").over(bee_window) >= min_landings,
        max_by(transition, "latest").over(bee_window),
    )
    return transitions.withColumn("held_out", held_out).select(
        "bee_id",
        "from_square",
        "to_square",
        "held_out",
        (col("steps") - transition.eqNullSafe(col("held_out")).cast("int")).alias(
            "seen"
        ),
    )


def predict_last_squares(landings: DataFrame, min_landings: int = 5) -> DataFrame:
    """Hold out the last landing of each track with at least ``min_landings`` and predict its square from the rest.

    The model is a Markov chain with two levels of smoothing. A bee's transitions from its previous square
    are smoothed towards its visit frequencies, which are smoothed towards the population's transitions
    from that square. Among squares the bee has not visited, only the population's most frequent
    destination can rank first, so the others are not scored.
    """
    if min_landings < 2:
        raise ValueError("a held-out landing needs one before it")
    transitions = materialize(
        _count_transitions(landings, min_landings).filter("seen > 0")
    )
    population_probs = write_intermediate(
        transitions.filter("from_square IS NOT NULL")
        .groupBy(col("from_square").alias("previous_square"), "to_square")
        .agg(F.sum("seen").alias("seen"))
        .selectExpr(
            "previous_square",
            "to_square",
            "seen / sum(seen) OVER (PARTITION BY previous_square) AS share",
        )
    )
    top_destinations = population_probs.rows.groupBy("previous_square").agg(
        expr("max_by(to_square, struct(share, -to_square)) AS favourite"),
        F.max("share").alias("favourite_share"),
    )

    key_columns = ["bee_id", "previous_square", "actual_square"]
    visited_squares = (
        transitions.filter("held_out IS NOT NULL")
        .selectExpr(
            "*",
            "held_out.from_square AS previous_square",
            "held_out.to_square AS actual_square",
        )
        .repartition("bee_id")
        .groupBy(*key_columns, "to_square")
        .agg(
            F.sum("seen").alias("visits"),
            expr("sum(if(from_square = previous_square, seen, 0)) AS steps"),
        )
        .withColumn(
            "evidence",
            F.sum("visits").over(Window.partitionBy("bee_id"))
            + _POPULATION_PRIOR_WEIGHT,
        )
    )
    score = f"steps + {_BEE_PRIOR_WEIGHT} * (visits + {_POPULATION_PRIOR_WEIGHT} * coalesce(share, 0)) / evidence"
    best_visited = (
        join_lookup(
            visited_squares,
            population_probs,
            ["previous_square", "to_square"],
            ["bee_id", "to_square"],
            "left",
        )
        .withColumn("score", expr(score))
        .groupBy(*key_columns, "evidence")
        .agg(
            F.max("score").alias("score"),
            expr("max_by(to_square, struct(score, -to_square)) AS own_square"),
        )
    )
    top_destination_score = (
        f"{_BEE_PRIOR_WEIGHT * _POPULATION_PRIOR_WEIGHT} * favourite_share / evidence"
    )
    return join_lookup(
        best_visited, top_destinations, ["previous_square"], ["bee_id"], "left"
    ).selectExpr(
        *key_columns,
        f"if({top_destination_score} > score, favourite, own_square) AS predicted_square",
    )


def next_square_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a next-square model on the tracks and test it on each bee's last landing."""
    return predict_last_squares(read_landings(spark, data_dir, settings))
