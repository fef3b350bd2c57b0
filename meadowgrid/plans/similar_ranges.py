"""Similarity search for bees whose ranges (sets of visited squares) largely overlap."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct

from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.operators.landings import aggregate_visited_squares
from meadowgrid.operators.overlaps import join_in_tiles
from meadowgrid.operators.skew import join_lookup, salted_join, shuffle_partitions
from meadowgrid.settings import DEFAULTS, Settings, require_int_in_range
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize, write_intermediate

_BANDS_PER_PASS = 40
_TILE_SIZE = 128


def match_similar_ranges(
    landings: DataFrame,
    settings: Settings = DEFAULTS,
    min_squares: int = 6,
    least_similarity: float = 0.6,
    miss_rate: float = 0.01,
    band_length: int = 4,
) -> DataFrame:
    """Match each bee with at least ``min_squares`` squares to one other such bee by Jaccard similarity.

    Bees with identical ranges are matched first. One representative per distinct range is then hashed
    into MinHash LSH bands, with enough bands that a pair exactly at ``least_similarity`` has a false
    negative rate of ``miss_rate``. Reported similarities are exact, and the search for a bee stops once
    it has a match. Each extra hash per band cuts random collisions to about a third, but requires more bands.
    """
    if not (0 < least_similarity < 1 and 0 < miss_rate < 1):
        raise ValueError("least_similarity and miss_rate must lie between 0 and 1")
    require_int_in_range("band_length", band_length, 1)
    has_min_squares = f"{SquareSets.on(settings).size('squares')} >= {min_squares}"
    bees = materialize(
        aggregate_visited_squares(landings, settings).filter(has_min_squares)
    )
    ranges = materialize(
        bees.groupBy("squares").agg(
            F.min("bee_id").alias("owner"), F.max("bee_id").alias("twin")
        )
    )
    exact_matches = salted_join(
        bees, ranges.filter("owner <> twin"), ["squares"], ["bee_id"]
    ).selectExpr(
        "bee_id", "if(bee_id = owner, twin, owner) AS match_id", "1D AS similarity"
    )

    band_count = math.ceil(
        math.log(miss_rate) / math.log1p(-(least_similarity**band_length))
    )
    lsh_matches = exact_matches.limit(0)
    for first_band in range(0, band_count, _BANDS_PER_PASS):
        bands = range(first_band, min(first_band + _BANDS_PER_PASS, band_count))
        candidates = ranges.join(
            lsh_matches.selectExpr("bee_id AS owner", "match_id"), "owner", "left"
        ).selectExpr(
            "owner", "squares", "owner = twin AND match_id IS NULL AS is_seeking"
        )
        if candidates.filter("is_seeking").isEmpty():
            break
        lsh_matches = lsh_matches.union(
            _match_in_lsh_bands(
                candidates, bands, band_length, least_similarity, settings
            )
        )
        if bands.stop < band_count:
            lsh_matches = materialize(lsh_matches)
    return exact_matches.union(lsh_matches)


def _match_in_lsh_bands(
    ranges: DataFrame,
    bands: range,
    band_length: int,
    least_similarity: float,
    settings: Settings,
) -> DataFrame:
    """Compare unmatched ranges within their own tile of each LSH bucket, then across tiles if still unmatched."""
    square_sets = SquareSets.on(settings)
    overlap = square_sets.size_in_common("a.squares", "b.squares")
    hashes = ", ".join(
        f"array_min(transform(members, square -> hash(band, {n}, square)))"
        for n in range(band_length)
    )
    hashed = materialize(
        ranges.repartition(shuffle_partitions(ranges), "owner")
        .withColumn("members", expr(square_sets.to_array("squares")))
        .selectExpr(
            *ranges.columns,
            "size(members) AS size",
            f"transform(sequence({bands.start}, {bands.stop - 1}), band -> xxhash64(band, {hashes})) AS buckets",
        )
    )
    skewed_buckets = write_intermediate(
        hashed.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > _TILE_SIZE)
    )

    def explode_buckets(df: DataFrame, how: str) -> DataFrame:
        exploded = df.withColumn("bucket", explode("buckets")).drop("buckets")
        return join_lookup(
            exploded, skewed_buckets, ["bucket"], ["owner", "bucket"], how
        ).fillna(1, ["group_size"])

    def select_best_matches(candidate_pairs: DataFrame) -> DataFrame:
        return (
            candidate_pairs.filter("a.owner <> b.owner")
            .selectExpr(
                "a.owner AS bee_id",
                "b.owner",
                f"({overlap}) / (a.size + b.size - ({overlap})) AS similarity",
            )
            .filter(col("similarity") >= least_similarity)
            .groupBy("bee_id")
            .agg(F.max(struct("similarity", "owner")).alias("best"))
            .selectExpr("bee_id", "best.owner AS match_id", "best.similarity")
        )

    bucketed = explode_buckets(hashed, "left")
    same_tile_pairs = join_in_tiles(
        bucketed.filter("is_seeking"),
        bucketed,
        ["bucket"],
        _TILE_SIZE,
        own_tile_only=True,
    )
    same_tile_matches = materialize(select_best_matches(same_tile_pairs))
    unmatched = hashed.filter("is_seeking").join(
        same_tile_matches.selectExpr("bee_id AS owner"), "owner", "left_anti"
    )
    pairs = join_in_tiles(
        explode_buckets(unmatched, "inner"),
        explode_buckets(hashed, "inner"),
        ["bucket"],
        _TILE_SIZE,
    )
    return same_tile_matches.union(select_best_matches(pairs))


def similar_range_bees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each bee that visits enough squares, find another with a similar set of visited squares."""
    return match_similar_ranges(read_landings(spark, data_dir, settings), settings)
