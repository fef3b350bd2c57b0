"""Tests that compare each query expressible in SQL with its reference SQL definition."""

import pytest

from meadowgrid import Settings
from meadowgrid.catalog import discover_queries
from meadowgrid.definitions import load_sql_definitions
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", ["supplied", "awkward", "barren"])
def test_query_matches_sql_definition(
    spark, side_by_side, tiny_dir, awkward_dir, barren_dir, tables, name
):
    data_dirs = {"supplied": tiny_dir, "awkward": awkward_dir, "barren": barren_dir}
    result = side_by_side(
        lambda tables, name: QUERIES[name](spark, data_dirs[tables]).toArrow()
    )
    assert_same_rows(result, run_sql(SQL_DEFINITIONS[name], data_dirs[tables]))
    assert tables != "awkward" or result.num_rows > 0


@pytest.mark.parametrize(
    "name",
    [
        "visited_squares",
        "sensor_conflicts",
        "pollen_spread",
        "detect_travellers_job",
        "stream_foraging_bouts",
    ],
)
def test_unused_rows_in_large_grid_do_not_affect_results(
    spark, side_by_side, awkward_dir, name
):
    result = side_by_side(
        lambda name: QUERIES[name](
            spark, awkward_dir, Settings(grid_height=10**9)
        ).toArrow()
    )
    assert_same_rows(result, run_sql(SQL_DEFINITIONS[name], awkward_dir))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_DEFINITIONS.keys()))
def test_query_without_sql_definition_handles_no_valid_rows(
    spark, side_by_side, barren_dir, name
):
    rows = side_by_side(lambda name: QUERIES[name](spark, barren_dir).collect())
    assert len(rows) == (100 if name == "square_flow_rank" else 0)
