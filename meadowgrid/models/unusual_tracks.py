"""Score tracks for anomalous movement to detect faulty or shared sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    log2,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.models.features import step_bands
from meadowgrid.operators.tracks import track_steps
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize

# Pseudo-count of average steps added to each track, so a single rare step does not flag it as anomalous.
_PRIOR_STEPS = 10


def score_tracks(
    landings: DataFrame, settings: Settings = DEFAULTS, threshold: float = 3.0
) -> DataFrame:
    """Compute each bee's anomaly score from the surprisal of its steps relative to the population.

    Steps are bucketed by distance band and gap band. The model is the frequency of each bucket, with
    all bees weighted equally so that a sensor emitting excessive events cannot skew the baseline.
    Such a sensor produces many steps with no time gap; one shared by two bees produces instant long jumps.

    ``mean_surprise`` is in bits per step. ``score`` is the z-score of the bee's smoothed surprisal
    within the population, and ``is_unusual`` is true when it exceeds ``threshold``.
    ``instant_flights`` counts moves between squares within the same second.
    """
    sets = SquareSets.on(settings)
    tracks = materialize(
        track_steps(landings)
        .withColumns(step_bands(settings))
        .groupBy("bee_id", "distance_band", "gap_band")
        .agg(
            count("from_ts").alias("steps"),
            expr(f"{sets.collect('to_square')} AS squares"),
        )
        .groupBy("bee_id")
        .agg(
            collect_list(struct("distance_band", "gap_band", "steps")).alias("kinds"),
            F.sum("steps").alias("step_count"),
            expr(
                "sum(if(distance_band > 0 AND gap_band = 0, steps, 0)) AS instant_flights"
            ),
            expr(
                f"{sets.size(sets.unite('squares'))} > {settings.square_limit} AS is_traveller"
            ),
        )
    )
    steps = tracks.select("*", inline("kinds")).drop("kinds")
    num_bees_with_steps = tracks.agg(expr("count_if(step_count > 0)")).scalar()
    model = materialize(
        steps.filter("steps > 0")
        .groupBy("distance_band", "gap_band")
        .agg(expr("sum(steps / step_count) AS bees"))
        .select(
            "distance_band",
            "gap_band",
            (-log2(col("bees") / num_bees_with_steps)).alias("surprise"),
        )
    )
    entropy = model.agg(expr("sum(surprise * pow(2, -surprise))")).first()[0] or 0.0
    # Safe to broadcast: both bands are logarithms of 64-bit values, so the model has at most 64 x 64 rows.
    scored = materialize(
        steps.join(broadcast(model), ["distance_band", "gap_band"], "left")
        .groupBy("bee_id", "step_count", "instant_flights", "is_traveller")
        .agg(expr("coalesce(sum(steps * surprise), 0) AS bits"))
        .withColumn(
            "excess",
            (col("bits") - entropy * col("step_count"))
            / (col("step_count") + _PRIOR_STEPS),
        )
    )
    mean, stddev = (
        scored.filter("step_count > 0").agg(avg("excess"), stddev_pop("excess")).first()
    )
    z_score = (
        when(col("step_count") > 0, (col("excess") - mean) / stddev).otherwise(0.0)
        if stddev
        else lit(0.0)
    )
    return scored.select(
        "bee_id",
        "step_count",
        "instant_flights",
        "is_traveller",
        try_divide("bits", "step_count").alias("mean_surprise"),
        z_score.alias("score"),
        (z_score > threshold).alias("is_unusual"),
    )


def unusual_track_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a baseline of normal movement and score each bee to find sensors that cause false-positive travellers."""
    return score_tracks(read_landings(spark, data_dir, settings), settings)
