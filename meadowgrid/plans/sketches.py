"""Approximate aggregations and sampling, for queries whose exact result would shuffle every bee id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from meadowgrid.functions.windows import period_start
from meadowgrid.operators.tracks import track_steps
from meadowgrid.settings import DEFAULTS, QUARTER_HOUR, Settings
from meadowgrid.sinks.tables import StoredTable, new_batch_label
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import new_folder

# Sentinel for "all windows" or "all squares" in subtotal and grand total rows.
ALL = -1

# 2**14 registers: at most 16 KiB per sketch, and a standard error below one percent.
_SKETCH_PRECISION = 14
_QUANTILE_ACCURACY = 10_000
_SAMPLE_SEED = "track sample"


def build_bee_sketches(landings: DataFrame, period: int = QUARTER_HOUR) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of bee ids per period and square."""
    return landings.groupBy(period_start(period), "square_id").agg(
        hll_sketch_agg("bee_id", _SKETCH_PRECISION).alias("sketch")
    )


def estimate_distinct_bees(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct bees by period and square, by period, by square and overall.

    A period and square may have several sketches, such as one from each load.
    """
    return (
        sketches.cube("window_start", "square_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("bee_estimate"))
        .fillna(ALL, ["window_start", "square_id"])
    )


def approx_distinct_bees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct bees per square and quarter hour, plus totals, from stored HyperLogLog sketches."""
    schema = f"window_start bigint, square_id {settings.square_type}, sketch binary"
    sketch_table = StoredTable(new_folder(spark, "bee-sketches"), schema)
    sketch_table.append(
        build_bee_sketches(read_landings(spark, data_dir, settings)), new_batch_label()
    )
    return estimate_distinct_bees(sketch_table.read())


def estimate_gap_quantiles(landings: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of the seconds between a landing on each square and that bee's next landing."""
    gaps = track_steps(landings).filter("from_square IS NOT NULL")
    quantiles = percentile_approx(
        expr("to_ts - from_ts"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        gaps.groupBy(col("from_square").alias("square_id"))
        .agg(count("*").alias("gap_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "square_id",
            "gap_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate per-square quantiles of the time until a bee's next landing."""
    return estimate_gap_quantiles(read_landings(spark, data_dir, settings))


def find_heavy_hitters(
    landings: DataFrame,
    period: int = QUARTER_HOUR,
    share: float = 0.02,
    error: float = 0.0025,
) -> DataFrame:
    """Return every bee with at least ``share`` of a period's landings, and none below ``share - 2 * error``.

    Only one frequent-items sketch per period is shuffled. With 4 / ``error`` counters, the
    estimation error is less than ``error`` times the period's landing count.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    max_heavy_hitters = int(1 / (share - 2 * error)) + 1
    num_counters = int(4 / error)
    top_k_expr = f"approx_top_k(bee_id, {max_heavy_hitters}, {max(num_counters, max_heavy_hitters)})"
    return (
        landings.groupBy(period_start(period))
        .agg(expr(top_k_expr).alias("leaders"), count("*").alias("window_landings"))
        .selectExpr(
            "window_start",
            "inline(leaders) AS (bee_id, landing_estimate)",
            "window_landings",
        )
        .filter(col("landing_estimate") >= (share - error) * col("window_landings"))
    )


def approx_heavy_bees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect noisy sensors: bee ids that account for a large share of a quarter hour's landings."""
    return find_heavy_hitters(read_landings(spark, data_dir, settings))


def sample_tracks(
    landings: DataFrame, share: float = 0.1, seed: str = _SAMPLE_SEED
) -> DataFrame:
    """Return all landings of about ``share`` of the bees, sampled deterministically by a hash of the id and seed."""
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    max_hash = -(2**63) + max(round(share * 2**64), 1) - 1
    return landings.filter(xxhash64(lit(seed), "bee_id") <= max_hash)


def sample_bee_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Take a reproducible 10% sample of bees, keeping complete tracks so that traveller detection stays valid."""
    return sample_tracks(read_landings(spark, data_dir, settings)).select(
        "landing_id", "bee_id", "ts", "x", "y"
    )
