"""Bucketed features for track steps. Both use a log scale to keep cardinality low."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, log2

from meadowgrid.functions.grid import displacement, length
from meadowgrid.settings import Settings


def step_bands(settings: Settings) -> dict[str, Column]:
    """Return a step's log2 buckets, ``distance_band`` and ``gap_band``. Band 0 means the same square or second."""
    distance = length(*displacement("from_square", "to_square", settings))
    gap = col("to_ts") - col("from_ts")
    return {"distance_band": ceil(log2(distance + 1)), "gap_band": ceil(log2(gap + 1))}
