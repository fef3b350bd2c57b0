"""Contacts between bees: companion pairs, their connected components, and pollen propagation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, inline, struct, when

from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.functions.windows import round_down, window_start
from meadowgrid.operators.overlaps import (
    find_overlap_components,
    find_overlapping_pairs,
)
from meadowgrid.operators.skew import join_lookup, salted_join
from meadowgrid.operators.tracks import extract_flights
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize, write_intermediate

_WINDOWS_PER_BLOCK = 1200


def _flights_by_owner(landings: DataFrame, settings: Settings) -> DataFrame:
    """Return (``owner``, ``item``) rows: the bee ID and a flight key of start and end squares and windows."""
    flight_key = struct(
        "from_square",
        "to_square",
        window_start(settings, "from_ts").alias("from_window"),
        window_start(settings, "to_ts").alias("to_window"),
    )
    return extract_flights(landings).select(
        col("bee_id").alias("owner"), flight_key.alias("item")
    )


def find_companions(
    landings: DataFrame, settings: Settings = DEFAULTS, min_flights: int = 3
) -> DataFrame:
    """Return pairs of bees that share at least ``min_flights`` distinct flights."""
    return find_overlapping_pairs(
        _flights_by_owner(landings, settings), min_flights
    ).toDF("bee_a", "bee_b", "shared_flights")


def flight_companions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of bees that repeatedly make the same flight at the same time."""
    return find_companions(read_landings(spark, data_dir, settings), settings)


def group_companions(
    landings: DataFrame, settings: Settings = DEFAULTS, min_flights: int = 3
) -> DataFrame:
    """Label each bee that has a companion with the smallest bee ID and the size of its connected component."""
    members = find_overlap_components(
        _flights_by_owner(landings, settings), min_flights
    ).toDF("bee_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_join(members, group_sizes, ["group_id"], ["bee_id"]).select(
        "bee_id", "group_id", "group_size"
    )


def companion_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group bees that forage together, directly or transitively."""
    return group_companions(read_landings(spark, data_dir, settings), settings)


def trace_pollen(
    landings: DataFrame,
    settings: Settings = DEFAULTS,
    source_square: int = 0,
    max_hops: int = 4,
) -> DataFrame:
    """Return the bees reachable by pollen from ``source_square``, with their minimum hop count and earliest window.

    Avoids a pairwise join of bees. Each iteration marks the (window, square) cells that a carrier visits
    after acquiring pollen. Any bee that lands on a marked cell is a carrier from then on.
    """
    # Group each bee's cells by time block to bound the array size, however often the bee lands.
    time_block = round_down("ts", _WINDOWS_PER_BLOCK * settings.window_seconds)
    bee_cells = materialize(
        landings.groupBy("bee_id", time_block)
        .agg(collect_set(struct(window_start(settings), "square_id")).alias("cells"))
        .select("bee_id", "cells")
    )
    square_sets = SquareSets.on(settings)
    visits = bee_cells.select("bee_id", inline("cells"))
    hop_count = when(col("square_id") == source_square, 0)
    carriers = _aggregate_carriers(visits, hop_count)
    marked_cells = None
    for hop in range(1, max_hops + 1):
        hop_cells = (
            bee_cells.join(carriers, "bee_id")
            .select("first_window_start", inline("cells"))
            .filter("window_start > first_window_start")
            .groupBy("window_start")
            .agg(expr(f"{square_sets.collect('square_id')} AS marked_{hop}"))
        )
        marked_cells = write_intermediate(
            hop_cells.join(marked_cells.rows, "window_start", "left")
            if marked_cells
            else hop_cells
        )
        hop_count = hop_count.when(
            expr(square_sets.contains(f"marked_{hop}", "square_id")), hop
        )
        carriers = _aggregate_carriers(
            join_lookup(visits, marked_cells, ["window_start"], visits.columns, "left"),
            hop_count,
        )
    return carriers


def _aggregate_carriers(visits: DataFrame, hop_count: Column) -> DataFrame:
    return (
        visits.withColumn("handovers", hop_count)
        .filter("handovers IS NOT NULL")
        .groupBy("bee_id")
        .agg(
            F.min("handovers").alias("handovers"),
            F.min("window_start").alias("first_window_start"),
        )
    )


def pollen_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace which bees could carry pollen from square 0, and how soon. Pollen transfers when bees land together."""
    return trace_pollen(read_landings(spark, data_dir, settings), settings)
