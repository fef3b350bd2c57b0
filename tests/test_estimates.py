"""Tests that compare approximate queries, sampling and solvers with exact brute-force results."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from meadowgrid import Settings
from meadowgrid.plans import similar_ranges, sketches
from meadowgrid.plans.count_topic import recover_final_counts
from meadowgrid.plans.movement import iterate_flow, solve_flow, square_flow_rank
from meadowgrid.sources.tables import read_landings
from tests.comparing import collect_sorted_rows, sql_rows
from tests.made_up import make_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_bees_is_within_tolerance_at_every_cube_level(spark, data_dir):
    exact = sql_rows(
        """SELECT coalesce(period, -1), coalesce(square_id, -1), count(DISTINCT bee_id)
           FROM (SELECT *, ts // 900 * 900 AS period FROM usable_landings) GROUP BY CUBE (period, square_id)""",
        data_dir,
    )
    estimated = collect_sorted_rows(sketches.approx_distinct_bees(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(estimate[2] - expected[2]) <= max(2, 0.05 * expected[2])
        for estimate, expected in zip(estimated, exact)
    )


def test_approx_gap_quantiles_are_within_rank_tolerance(spark, data_dir):
    gaps = dict(
        sql_rows(
            "SELECT from_square, list(ts - from_ts) FROM track_steps WHERE step_no > 1 GROUP BY 1",
            data_dir,
        )
    )
    estimated = collect_sorted_rows(sketches.approx_gap_quantiles(spark, data_dir))
    assert [row[0] for row in estimated] == list(gaps)
    for square, gap_count, *quantiles in estimated:
        sorted_gaps = sorted(gaps[square])
        assert gap_count == len(sorted_gaps)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_gaps
            assert bisect_left(sorted_gaps, value) / gap_count <= probability + 0.005
            assert bisect_right(sorted_gaps, value) / gap_count >= probability - 0.005


def test_finds_all_heavy_hitters(spark, data_dir):
    exact = sql_rows(
        """SELECT ts // 900 * 900 AS period, bee_id, count(*), sum(count(*)) OVER (PARTITION BY period)::BIGINT
           FROM usable_landings GROUP BY 1, 2""",
        data_dir,
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_heavy_bees(spark, data_dir))
    }
    assert heavy_hitters.keys() <= {
        row[:2] for row in exact if row[2] >= 0.015 * row[3]
    }
    for period, bee_id, landing_count, total in exact:
        if (period, bee_id) in heavy_hitters or landing_count >= 0.02 * total:
            assert heavy_hitters[period, bee_id] == (
                pytest.approx(landing_count, abs=0.005 * total),
                total,
            )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    landings = spark.range(200_000).selectExpr(
        "0L AS ts",
        "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 70 = 1 THEN 'light' ELSE string(id) END AS bee_id",
    )
    assert collect_sorted_rows(sketches.find_heavy_hitters(landings)) == [
        (0, "heavy", pytest.approx(4000, abs=500), 200_000)
    ]


def test_sample_contains_complete_tracks_for_ten_percent_of_bees(spark, data_dir):
    landings = sql_rows(
        "SELECT landing_id, bee_id, ts, x, y FROM usable_landings", data_dir
    )
    sample = collect_sorted_rows(sketches.sample_bee_tracks(spark, data_dir))
    sampled_ids = {row[1] for row in sample}
    bee_count = len({row[1] for row in landings})
    assert sample == [row for row in landings if row[1] in sampled_ids]
    assert abs(len(sampled_ids) - bee_count / 10) <= 1.5 * math.sqrt(bee_count)
    subset_sample = sketches.sample_tracks(
        read_landings(spark, data_dir).filter("x < 5").repartition(3)
    )
    assert collect_sorted_rows(subset_sample.select("landing_id")) == [
        row[:1] for row in sample if row[3] < 5
    ]


def assert_match_precision_and_recall(matches, data_dir):
    visited_squares = sql_rows(
        "SELECT bee_id, list(DISTINCT square_id) FROM usable_landings GROUP BY 1",
        data_dir,
    )
    ranges = {
        bee_id: set(squares) for bee_id, squares in visited_squares if len(squares) >= 6
    }

    def jaccard(a: str, b: str) -> float:
        return len(ranges[a] & ranges[b]) / len(ranges[a] | ranges[b])

    matchable_ids = [
        a for a in ranges if any(a != b and jaccard(a, b) >= 0.6 for b in ranges)
    ]
    assert all(
        bee_id != match_id and score == jaccard(bee_id, match_id) >= 0.6
        for bee_id, match_id, score in matches
    )
    assert (
        len({row[0] for row in matches})
        == len(matches)
        >= 0.95 * len(matchable_ids)
        > 0
    )


def test_similar_ranges(spark, data_dir):
    assert_match_precision_and_recall(
        collect_sorted_rows(similar_ranges.similar_range_bees(spark, data_dir)),
        data_dir,
    )


def test_similar_ranges_with_oversized_buckets_multiple_passes_and_large_grid(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similar_ranges, "_TILE_SIZE", 1)
    monkeypatch.setattr(similar_ranges, "_BANDS_PER_PASS", 10)
    matches = similar_ranges.similar_range_bees(spark, sample_dir)
    assert_match_precision_and_recall(collect_sorted_rows(matches), sample_dir)
    array_matches = similar_ranges.match_similar_ranges(
        read_landings(spark, sample_dir), Settings(grid_height=1000)
    )
    assert collect_sorted_rows(array_matches) == collect_sorted_rows(matches)


def test_unrelated_ranges_do_not_affect_matches(spark, sample_dir):
    landings = read_landings(spark, sample_dir).select("bee_id", "square_id")
    settings = Settings(grid_height=10**6)
    unrelated_df = spark.range(6 * 100_001).selectExpr(
        "concat('stranger-', id div 6)", "int(100 + id)"
    )
    matches = collect_sorted_rows(
        similar_ranges.match_similar_ranges(landings.union(unrelated_df), settings)
    )
    assert matches == collect_sorted_rows(
        similar_ranges.match_similar_ranges(landings, settings)
    )
    assert_match_precision_and_recall(matches, sample_dir)


def test_flow_rank_matches_random_walk_stationary_distribution(spark, data_dir):
    flights = np.zeros((100, 100))
    flights_sql = "SELECT from_square, square_id, count(*) FROM track_steps WHERE from_square <> square_id GROUP BY ALL"
    for origin, destination, flight_count in sql_rows(flights_sql, data_dir):
        flights[origin, destination] = flight_count
    flights[flights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * flights / flights.sum(axis=1, keepdims=True) + 0.15 / 100
    stationary = np.linalg.matrix_power(transition_matrix, 512)[0]
    assert collect_sorted_rows(square_flow_rank(spark, data_dir)) == [
        (n, pytest.approx(rank)) for n, rank in enumerate(stationary)
    ]


def test_iterative_and_direct_flow_solvers_agree(spark):
    transitions = make_df(
        spark,
        "from_square int, to_square int, share double",
        [(0, 1, 0.25), (0, 2, 0.75), (1, 0, 1.0)],
    )
    settings = Settings(grid_width=2, grid_height=2)
    iterative_ranks = dict(
        collect_sorted_rows(
            iterate_flow(transitions, settings, damping=0.5, tolerance=1e-3)
        )
    )
    assert iterative_ranks == pytest.approx(
        dict(collect_sorted_rows(solve_flow(transitions, settings, damping=0.5))),
        rel=1e-3,
    )


def test_recovered_counts_match_last_flush_per_window(spark, sample_dir):
    last_flushed = sql_rows(
        """SELECT floor(epoch(logged_at))::BIGINT // 3 * 3, square_id,
                  arg_max(landing_count, (logged_at, msg_partition, msg_offset))
           FROM usable_counts GROUP BY ALL""",
        sample_dir,
    )
    assert [
        row[:3] for row in collect_sorted_rows(recover_final_counts(spark, sample_dir))
    ] == last_flushed
