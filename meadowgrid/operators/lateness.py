"""Per-landing late data detection based on arrival order.

A landing is late if an earlier arrival belongs to a later window. Equivalently, every window has a
deadline: the first arrival of any later window. Deadlines are computed from one row per window, so
the landings themselves are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meadowgrid.functions.windows import window_start
from meadowgrid.operators.ordering import with_running_aggregate
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import DEFAULTS, Settings


def with_deadlines(windows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the ``first_arrival`` of each ``window_start`` with its ``deadline`` (null for the latest window).

    Each ``partition_by`` group has its own arrival order and deadlines.
    """
    return with_running_aggregate(
        windows,
        "deadline",
        "min",
        "first_arrival",
        "window_start",
        partition_by,
        inclusive=False,
        backwards=True,
    ).drop("first_arrival")


def is_on_time(arrival_column: str) -> Column:
    """Return whether a landing's arrival position is before its window's deadline, if there is one."""
    return expr(f"deadline IS NULL OR {arrival_column} < deadline")


def filter_on_time_landings(
    landings: DataFrame,
    settings: Settings = DEFAULTS,
    arrival_column: str = "landing_id",
) -> DataFrame:
    """Keep landings that arrived before any landing of a later window, and add ``window_start``."""
    windowed = landings.select("*", window_start(settings))
    windows = windowed.groupBy("window_start").agg(
        F.min(arrival_column).alias("first_arrival")
    )
    joined = join_lookup(
        windowed, with_deadlines(windows), ["window_start"], [arrival_column]
    )
    return joined.filter(is_on_time(arrival_column)).drop("deadline")
