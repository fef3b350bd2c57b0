"""Tests against hand-computed results for six landings, using default and custom settings."""

import pytest

from meadowgrid import Settings
from meadowgrid.operators.landings import densify_grids
from meadowgrid.operators.lateness import filter_on_time_landings
from meadowgrid.plans.counts import (
    count_by_window,
    count_dense_grids,
    count_from_first_arrival,
)
from meadowgrid.plans.detection import find_travellers, qualifying_times
from meadowgrid.plans.movement import (
    collapse_consecutive_landings,
    summarize_home_ranges,
    summarize_flights,
)
from meadowgrid.plans.visits import with_running_square_count
from tests.comparing import collect_sorted_rows
from tests.made_up import make_valid_landings

LANDINGS = [
    ("a", 100, 0, 0),
    ("a", 101, 0, 0),
    ("b", 102, 1, 0),
    ("a", 103, 1, 0),
    ("a", 104, 2, 1),
    ("a", 106, 9, 9),
]


def test_windows_align_to_multiples_of_window_duration(spark):
    assert collect_sorted_rows(
        count_by_window(make_valid_landings(spark, LANDINGS))
    ) == [
        (99, 102, 0, 2),
        (102, 105, 1, 2),
        (102, 105, 12, 1),
        (105, 108, 99, 1),
    ]


def test_anchored_windows_start_at_first_arrival_and_stay_aligned_across_gaps(spark):
    landings_df = make_valid_landings(
        spark, [*LANDINGS, ("a", 99, 0, 0), ("a", 131, 0, 0)]
    )
    assert collect_sorted_rows(count_from_first_arrival(landings_df)) == [
        (100, 103, 0, 2),
        (100, 103, 1, 1),
        (103, 106, 1, 1),
        (103, 106, 12, 1),
        (106, 109, 99, 1),
        (130, 133, 0, 1),
    ]


def test_dense_grids_include_empty_windows(spark):
    grid_rows = collect_sorted_rows(
        count_dense_grids(make_valid_landings(spark, [*LANDINGS, ("b", 114, 0, 0)]))
    )
    assert [row[:2] for row in grid_rows] == [
        (start, square_id) for start in range(99, 115, 3) for square_id in range(100)
    ]
    assert sum(row[2] for row in grid_rows) == 7


def test_traveller_detection_counts_distinct_squares_not_landings(spark):
    landings_df = make_valid_landings(
        spark, LANDINGS + [("b", 107, 1, 0), ("b", 108, 2, 0)] * 3
    )
    assert collect_sorted_rows(find_travellers(landings_df)) == [("a", 4)]
    assert collect_sorted_rows(qualifying_times(landings_df)) == [
        ("a", 100, 104),
        ("b", 102, None),
    ]


def test_running_count_increments_only_on_new_square(spark):
    counts_df = with_running_square_count(make_valid_landings(spark, LANDINGS)).select(
        "landing_id", "square_count"
    )
    assert [count for _, count in collect_sorted_rows(counts_df)] == [1, 1, 1, 2, 3, 4]


def test_only_landings_before_open_window_are_late(spark):
    landings_df = make_valid_landings(
        spark,
        [
            *LANDINGS,
            ("b", 105, 0, 0),
            ("b", 104, 0, 0),
            ("b", 999, 10, 0),
            ("b", 107, 0, 0),
        ],
    )
    assert collect_sorted_rows(
        filter_on_time_landings(landings_df).select("landing_id")
    ) == [(n,) for n in (0, 1, 2, 3, 4, 5, 6, 9)]


def test_collapsed_landings_include_departure_time(spark):
    assert collect_sorted_rows(
        collapse_consecutive_landings(make_valid_landings(spark, LANDINGS))
    ) == [
        ("a", 1, 0, 100, 101, 2, 103),
        ("a", 2, 1, 103, 103, 1, 104),
        ("a", 3, 12, 104, 104, 1, 106),
        ("a", 4, 99, 106, 106, 1, None),
        ("b", 1, 1, 102, 102, 1, None),
    ]


def test_custom_grid_size_window_duration_and_square_limit(spark):
    settings = Settings(grid_width=3, grid_height=2, window_seconds=10, square_limit=0)
    landings_df = make_valid_landings(spark, LANDINGS, settings)
    assert collect_sorted_rows(count_dense_grids(landings_df, settings)) == [
        (100, *cell) for cell in enumerate([2, 2, 0, 0, 0, 1])
    ]
    assert collect_sorted_rows(find_travellers(landings_df, settings)) == [
        ("a", 3),
        ("b", 1),
    ]
    assert collect_sorted_rows(summarize_flights(landings_df, settings))[
        0
    ] == pytest.approx(("a", 2, 1 + 2**0.5, 2**0.5, 5**0.5))


def test_densifies_grid_with_one_million_squares(spark):
    counts_df = spark.range(1, 10**6, 2).selectExpr(
        "0L AS window_start", "int(id) AS square_id", "id AS landing_count"
    )
    grid_df = densify_grids(counts_df, Settings(grid_width=1000, grid_height=1000))
    summary_df = grid_df.selectExpr(
        "count(*)",
        "count(DISTINCT square_id)",
        "every(landing_count = square_id % 2 * square_id)",
    )
    assert tuple(summary_df.first()) == (10**6, 10**6, True)


def test_square_ids_may_exceed_32_bits(spark):
    settings = Settings(grid_width=2_000_000_000, grid_height=20)
    landings_df = make_valid_landings(
        spark, [("a", 1, 1_999_999_999, 19), ("a", 2, 1_999_999_999, 17)], settings
    )
    assert collect_sorted_rows(count_by_window(landings_df, settings)) == [
        (0, 3, 35_999_999_999, 1),
        (0, 3, 39_999_999_999, 1),
    ]
    assert collect_sorted_rows(summarize_home_ranges(landings_df)) == [
        ("a", 2, 35_999_999_999, 1_999_999_999, 18, 1, 3)
    ]


@pytest.mark.parametrize(
    "choice",
    [
        {"grid_width": 0},
        {"grid_height": -1},
        {"window_seconds": None},
        {"window_seconds": 1.5},
        {"square_limit": -1},
    ],
)
def test_rejects_invalid_settings(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        Settings(**choice)
