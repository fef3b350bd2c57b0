"""Predict from a bee's first step whether it will become a traveller."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, exp, expr, lit

from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.models.features import step_bands
from meadowgrid.operators.tracks import track_steps
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize

# A bee is held out for testing if its first landing timestamp is a multiple of this value.
_HOLDOUT_MODULUS = 5

_FEATURES = (
    "double(distance_band > 0)",
    "double(distance_band)",
    "double(distance_band = 0 AND gap_band = 0)",
    "double(if(distance_band = 0, gap_band, 0))",
    "double(if(distance_band > 0, gap_band, 0))",
)


def extract_first_steps(
    landings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first step and the final ``is_traveller`` label for each bee with at least two landings."""
    sets = SquareSets.on(settings)
    first_step = "min(struct(to_ts, landing_id, from_ts, from_square, to_square)) FILTER (WHERE from_ts IS NOT NULL)"
    return (
        track_steps(landings)
        .groupBy("bee_id")
        .agg(
            expr(first_step).alias("step"),
            expr(
                f"{sets.size(sets.collect('to_square'))} > {settings.square_limit} AS is_traveller"
            ),
        )
        .filter("step IS NOT NULL")
        .select("bee_id", "is_traveller", "step.*")
        .withColumns(step_bands(settings))
    )


def fit_traveller_score(train_df: DataFrame) -> Column:
    """Fit a logistic regression on first steps and return the predicted probability as a column expression.

    Bees are pre-aggregated by band and label, so the solver iterates over only a few weighted rows.
    """
    label = col("is_traveller").cast("double").alias("label")
    band_counts = materialize(
        train_df.groupBy("distance_band", "gap_band", label).count()
    )
    labels = band_counts.agg(collect_set("label")).first()[0]
    if len(labels) < 2:
        return lit(labels[0] if labels else 0.5)
    features = [expr(feature) for feature in _FEATURES]
    examples = band_counts.withColumn("features", array_to_vector(array(*features)))
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, tol=1e-4, maxIter=50
    ).fit(examples)
    margin = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-margin))


def score_test_bees(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score the held-out bees with a model trained only on the remaining bees."""
    bees = materialize(
        extract_first_steps(landings, settings).selectExpr(
            "bee_id",
            "is_traveller",
            "distance_band",
            "gap_band",
            f"from_ts % {_HOLDOUT_MODULUS} = 0 AS is_test",
        )
    )
    score = fit_traveller_score(bees.filter("NOT is_test"))
    return bees.filter("is_test").select("bee_id", "is_traveller", score.alias("score"))


def early_traveller_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict from a bee's first two landings whether it will become a long-distance traveller."""
    return score_test_bees(read_landings(spark, data_dir, settings), settings)
