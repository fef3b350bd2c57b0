"""Tests for the physical plan properties that determine whether queries scale to large datasets."""

import re

import pytest

from meadowgrid.catalog import discover_queries
from meadowgrid.definitions import load_sql_definitions
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()

# Queries that join a lookup table of unknown size.
WITH_LOOKUPS = [
    "busy_regions",
    "companion_groups",
    "count_landings_job",
    "drop_late_landings",
    "frequent_square_sets",
    "late_grace_sweep",
    "pollen_spread",
    "resume_landing_source",
    "running_square_count",
    "traveller_share_by_square",
]


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["epoch_window_counts", "travellers", "visited_squares", "bee_squares"]
)
def test_core_reports_push_down_filters_and_shuffle_once(plan_of, name):
    plan = plan_of(name)
    assert "ReadSchema: struct<bee_id:string,ts:bigint,x:int,y:int>" in plan
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(ts,9999999999\).*LessThan\(y,10\)", plan
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert (
        "partial_" in plan
        and "ObjectHashAggregate" not in plan
        and "SortAggregate" not in plan
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("square_stays", 2), ("frequent_routes", 3)]
)
def test_tracks_are_not_resampled_by_every_plan_branch(plan_of, name, scans):
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet", plan_of(name), re.MULTILINE)) <= scans
    )


def test_payload_is_split_once(plan_of):
    assert plan_of("parse_landings").count("split(") == 1


@pytest.fixture(scope="module")
def session_without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.meadowgrid.broadcastBytes", 0)
    return session


@pytest.mark.parametrize("name", WITH_LOOKUPS)
def test_results_match_sql_with_broadcast_joins_disabled(
    session_without_broadcasts, side_by_side, awkward_dir, name
):
    result = side_by_side(
        lambda name: QUERIES[name](session_without_broadcasts, awkward_dir).toArrow()
    )
    assert_same_rows(result, run_sql(load_sql_definitions()[name], awkward_dir))
