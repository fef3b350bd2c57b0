"""Forecast each square's landing count one minute ahead."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from meadowgrid.operators.landings import densify_grids
from meadowgrid.operators.ordering import split_into_overlapping_blocks
from meadowgrid.plans.squares import count_by_minute
from meadowgrid.settings import DAY, DEFAULTS, MINUTE, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize

# The features are rolling means of a square's landing count over these lookback windows.
_LOOKBACK_MINUTES = (1, 3, 10, 60)
_FEATURES = [f"mean_{minutes}" for minutes in _LOOKBACK_MINUTES]


def _with_recent_means(grids: DataFrame, first_minute: int) -> DataFrame:
    """Add rolling means. Minutes without landings count as zero; minutes before the experiment are excluded."""
    window = Window.partitionBy("square_id", "block").orderBy("window_start")
    rolling_means = {
        name: coalesce(
            F.sum("landing_count").over(window.rangeBetween(-minutes * MINUTE, -1)),
            lit(0),
        )
        / expr(
            f"greatest(1, least({minutes}, (window_start - {first_minute}) DIV {MINUTE}))"
        )
        for name, minutes in zip(_FEATURES, _LOOKBACK_MINUTES)
    }
    blocks = split_into_overlapping_blocks(
        grids, "window_start", DAY, max(_LOOKBACK_MINUTES) * MINUTE
    )
    return (
        blocks.withColumns(rolling_means).filter("window_start >= block").drop("block")
    )


def fit_forecast(train_df: DataFrame) -> Column:
    """Fit least-squares weights for the rolling means in one pass and return the forecast as a column expression."""
    products = [
        f"coalesce(sum({left} * {right}), 0D)"
        for left in _FEATURES
        for right in (*_FEATURES, "landing_count")
    ]
    sums = np.reshape(train_df.selectExpr(*products).first(), (len(_FEATURES), -1))
    weights = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0]
    if not weights.any():
        weights = np.full(len(_FEATURES), 1 / len(_FEATURES))
    return greatest(
        sum(float(weight) * col(name) for weight, name in zip(weights, _FEATURES)),
        lit(0.0),
    )


def forecast_last_minutes(
    landings: DataFrame, settings: Settings = DEFAULTS, test_minutes: int = 30
) -> DataFrame:
    """Forecast every square for the last ``test_minutes``, training on the earlier minutes that have landings."""
    counts = materialize(count_by_minute(landings))
    first_minute, last_minute = (
        minute or 0
        for minute in counts.agg(F.min("window_start"), F.max("window_start")).first()
    )
    test_start = last_minute - (test_minutes - 1) * MINUTE
    is_test = col("window_start") >= test_start

    forecast = fit_forecast(
        _with_recent_means(
            densify_grids(counts.filter(~is_test), settings), first_minute
        )
    )
    lookback_start = test_start - max(_LOOKBACK_MINUTES) * MINUTE
    minutes = counts.agg(F.max("window_start").alias("last")).selectExpr(
        f"explode(sequence({lookback_start}L, last, {MINUTE})) AS window_start"
    )
    recent_grids = densify_grids(
        counts.filter(col("window_start") >= lookback_start), settings, minutes
    )
    test_df = _with_recent_means(recent_grids, first_minute).filter(is_test)
    return test_df.select(
        "window_start", "square_id", "landing_count", forecast.alias("forecast")
    )


def square_count_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a one-minute-ahead forecast of landings per square and test it on the last 30 minutes."""
    return forecast_last_minutes(read_landings(spark, data_dir, settings), settings)
