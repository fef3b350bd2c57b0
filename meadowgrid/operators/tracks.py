"""Tracks: each bee's landings ordered by event time, with ties broken by arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meadowgrid.operators.ordering import OrderedGroups

TRACK_ORDER = ["ts", "landing_id"]


def _build_tracks(landings: DataFrame) -> OrderedGroups:
    projected = landings.select("bee_id", *TRACK_ORDER, "square_id")
    return OrderedGroups.of(
        projected, "bee_id", TRACK_ORDER, carry=["square_id"]
    ).with_previous()


def track_steps(landings: DataFrame) -> DataFrame:
    """Return each landing as a step from the previous one. ``from_square`` and ``from_ts`` are null at a track's start."""
    return _build_tracks(landings).rows.selectExpr(
        "bee_id",
        "landing_id",
        "previous_square_id AS from_square",
        "square_id AS to_square",
        "previous_ts AS from_ts",
        "ts AS to_ts",
    )


def extract_flights(landings: DataFrame) -> DataFrame:
    """Return the steps that start and end on different squares."""
    return track_steps(landings).filter("from_square <> to_square")


def number_stays(landings: DataFrame) -> DataFrame:
    """Sessionize each bee's consecutive landings on one square, adding a 1-based ``stay_no`` and ``begins_stay``."""
    begins_stay = ~col("square_id").eqNullSafe(col("previous_square_id"))
    numbered = (
        _build_tracks(landings)
        .with_running("stay_no", "sum", begins_stay.cast("int"))
        .rows
    )
    return numbered.select(
        "bee_id", "ts", "square_id", "stay_no", begins_stay.alias("begins_stay")
    )
