"""Tests comparing the skew-resistant operators with simple reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lag, spark_partition_id, struct

from meadowgrid import Settings
from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.operators.components import connected_components
from meadowgrid.operators.ordering import (
    OrderedGroups,
    split_into_overlapping_blocks,
    with_running_aggregate,
    with_serial_ids,
)
from meadowgrid.operators.overlaps import (
    join_in_tiles,
    find_overlap_components,
    find_overlapping_pairs,
)
from meadowgrid.operators.parameters import map_parameter_batches
from meadowgrid.operators.skew import (
    join_lookup,
    max_sample_size,
    sample_rows,
    salted_join,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import make_df

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and half of those share a timestamp."""
    return spark.range(ROWS).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 997)) AS key",
        "bigint(if(id % 4 = 0, 500, pmod(hash(id), 1000))) AS ts",
        "pmod(hash(id, 1), 100) AS value",
    )


def max_partition_size(df) -> int:
    return max(
        Counter(
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def test_sample_is_bounded_and_independent_of_row_order(skewed):
    sample = collect_sorted_rows(sample_rows(skewed, ["id"], ["id"]))
    assert 0 < len(sample) <= max_sample_size(skewed)
    assert sample == collect_sorted_rows(
        sample_rows(skewed.repartition(7), ["id"], ["id"])
    )


@pytest.mark.parametrize("partitions", [1, 4, 5000])
def test_previous_row_matches_lag_across_partition_boundaries(
    skewed, configure, partitions
):
    lag_col = lag(struct("ts", "id", "value")).over(
        Window.partitionBy("key").orderBy("ts", "id")
    )
    expected = collect_sorted_rows(
        skewed.withColumn("previous", lag_col).select("id", "previous.*")
    )
    configure("spark.sql.shuffle.partitions", partitions)
    actual_df = (
        OrderedGroups.of(skewed, "key", ["ts", "id"], ["value"]).with_previous().rows
    )
    assert (
        collect_sorted_rows(
            actual_df.select("id", "previous_ts", "previous_id", "previous_value")
        )
        == expected
    )


@pytest.mark.parametrize("partitions", [4, 5000])
@pytest.mark.parametrize(
    ("fold", "inclusive"), [("sum", True), ("max", False), ("min", True)]
)
def test_running_aggregate_matches_window_across_partition_boundaries(
    skewed, configure, fold, inclusive, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    window_spec = (
        Window.partitionBy("key")
        .orderBy("ts", "id")
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )
    actual_df = (
        OrderedGroups.of(skewed, "key", ["ts", "id"])
        .with_running("total", fold, "value", inclusive)
        .rows
    )
    expected_df = skewed.withColumn(
        "total", getattr(F, fold)("value").over(window_spec)
    )
    assert_same_rows(actual_df.select("id", "total"), expected_df.select("id", "total"))


def test_hot_key_is_split_across_partitions(skewed, configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        max_partition_size(
            OrderedGroups.of(skewed, "key", ["ts", "id"]).with_previous().rows
        )
        < ROWS / 6
    )
    assert (
        max_partition_size(
            salted_join(skewed, skewed.groupBy("key").count(), ["key"], ["id"])
        )
        < ROWS / 6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_matches_standard_join(skewed, configure, how, broadcast_bytes):
    configure("spark.meadowgrid.broadcastBytes", broadcast_bytes)
    lookup_df = skewed.filter("length(key) = 3").groupBy("key").count()
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    ("inclusive", "backwards"),
    [(True, False), (False, False), (True, True), (False, True)],
)
def test_running_aggregate_spans_day_boundaries(spark, inclusive, backwards):
    rng = random.Random(3)
    rows = [
        (n, n % 2, rng.randrange(-4, 40) * 21_600, rng.randrange(1000))
        for n in range(60)
    ]

    def is_in_frame(other_ts: int, current_ts: int) -> bool:
        return (inclusive and other_ts == current_ts) or (
            other_ts > current_ts if backwards else other_ts < current_ts
        )

    events_df = make_df(spark, "id bigint, lane bigint, ts bigint, value bigint", rows)
    running_min_df = with_running_aggregate(
        events_df, "least", "min", "value", "ts", ["lane"], inclusive, backwards
    )
    assert collect_sorted_rows(running_min_df.select("id", "least")) == [
        (
            n,
            min(
                (
                    row[3]
                    for row in rows
                    if row[1] == group_key and is_in_frame(row[2], ts)
                ),
                default=None,
            ),
        )
        for n, group_key, ts, _ in rows
    ]


def test_overlapping_blocks_include_lookback_rows(spark):
    blocks = collect_sorted_rows(
        split_into_overlapping_blocks(spark.range(20), "id", width=10, reach=3).select(
            "block", "id"
        )
    )
    assert blocks == [
        (block, n)
        for block in (0, 10, 20)
        for n in range(max(block - 3, 0), min(block + 10, 20))
    ]


def test_serial_ids_are_contiguous_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.enabled", False)
    numbered_df = with_serial_ids(
        skewed.selectExpr("key", "id AS position"), ["key", "position"], first_id=2**40
    )
    assert [row[2] for row in collect_sorted_rows(numbered_df)] == list(
        range(2**40, 2**40 + ROWS)
    )


@pytest.mark.parametrize("count", [0, 4, 5])
def test_every_parameter_is_applied_once(spark, count):
    factors_df = spark.range(count).toDF("factor")
    actual_df = map_parameter_batches(
        factors_df, lambda batch: spark.range(3).select("id", inline(batch)), at_once=2
    )
    assert collect_sorted_rows(actual_df) == [
        (n, factor) for n in range(3) for factor in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_connected_components_of_long_chain_star_and_cycle(
    spark, configure, broadcast_bytes
):
    configure("spark.meadowgrid.broadcastBytes", broadcast_bytes)
    nodes = random.Random(5).sample(range(10_000), 1000)
    chain = nodes[:300]
    star = nodes[300:990]
    cycle = nodes[990:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0], cycle[-1]]),
        (-1, -1),
    ]
    components_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for group in (chain, star, cycle) for node in group
    )


@pytest.mark.parametrize(
    ("least_shared", "crowd", "longest_list"),
    [(3, 1000, 1024), (3, 6, 1024), (3, 2, 6), (2, 6, 1024), (4, 6, 0)],
)
def test_overlapping_pairs_match_brute_force_for_every_strategy(
    spark, side_by_side, least_shared, crowd, longest_list
):
    rng = random.Random(7)
    owner_items = [
        (owner, int(rng.paretovariate(0.5)) % 150)
        for owner in range(120)
        for _ in range(rng.randint(1, 14))
    ]
    owner_items += [
        (owner, item)
        for owner in range(115, 130)
        for item in range(200, 212)
        if rng.random() < 0.9
    ]
    owner_items += [(0, item) for item in range(150)]
    items_by_owner = defaultdict(set)
    for owner, item in owner_items:
        items_by_owner[owner].add(item)
    overlap_counts = [
        (a, b, len(items_by_owner[a] & items_by_owner[b]))
        for a, b in combinations(sorted(items_by_owner), 2)
    ]
    owner_items_df = make_df(spark, "owner bigint, item bigint", owner_items)
    actual = side_by_side(
        lambda **options: collect_sorted_rows(
            find_overlapping_pairs(owner_items_df, **options)
        )
    )
    assert actual == [pair for pair in overlap_counts if pair[2] >= least_shared]


def test_overlap_components_match_components_of_brute_force_pairs(spark):
    rng = random.Random(5)
    item_pools = [range(start, start + 8) for start in (0, 6, 20, 40)]
    items_by_owner = [rng.sample(rng.choice(item_pools), 7) for _ in range(80)] + [
        rng.sample(range(90), 7) for _ in range(80)
    ]
    owner_items = [
        (owner, item) for owner, items in enumerate(items_by_owner) for item in items
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(items_by_owner)), 2)
        if len({*items_by_owner[a]} & {*items_by_owner[b]}) >= 3
    ]
    actual_df = find_overlap_components(
        make_df(spark, "owner bigint, item bigint", owner_items), 3, crowd=12
    )
    assert_same_rows(
        actual_df, connected_components(make_df(spark, "a bigint, b bigint", pairs))
    )


def test_near_duplicate_item_sets_form_one_component_without_enumerating_pairs(spark):
    owner_items_df = (
        spark.range(ROWS * 8)
        .selectExpr("id div 8 AS owner", "id % 8 AS item")
        .filter("item <> owner % 8")
    )
    assert collect_sorted_rows(
        find_overlap_components(owner_items_df, 3).groupBy("component").count()
    ) == [(0, ROWS)]


def test_two_items_shared_by_all_owners_add_no_extra_pairs(spark):
    owners_df = spark.range(100_000)
    owner_items_df = owners_df.selectExpr(
        "id AS owner", "explode(array(-1, -2, id DIV 2)) AS item"
    )
    summary_df = find_overlapping_pairs(owner_items_df, 3).agg(
        F.count("*"), F.max(expr("owner_b - owner_a")), F.max("shared")
    )
    assert tuple(summary_df.first()) == (50_000, 1, 3)


@pytest.mark.parametrize("width", [13, 1000, 2_000_000_000])
def test_square_set_operations_are_consistent_across_grid_sizes(spark, width):
    settings = Settings(grid_width=width)
    sets = SquareSets.on(settings)
    visits_df = make_df(
        spark,
        "bee int, square int",
        [(1, 0), (1, 63), (1, 63), (1, None), (2, 64), (2, 63), (2, 129)],
    )
    per_bee_df = visits_df.groupBy("bee").agg(
        expr(sets.collect(f"CAST(square AS {settings.square_type})")).alias("own")
    )
    combined_df = per_bee_df.selectExpr(
        f"{sets.unite('own')} AS united",
        f"{sets.from_array('array(5, 63, 129, 5)')} AS other",
    )
    exprs = [
        sets.to_array("united"),
        sets.size("united"),
        sets.size_in_common("united", "other"),
    ]
    exprs += [sets.contains("united", square) for square in ("63", "127")]
    assert list(combined_df.selectExpr(*exprs).first()) == [
        [0, 63, 64, 129],
        4,
        2,
        True,
        False,
    ]


def test_tiled_join_emits_each_pair_within_group_exactly_once(spark):
    members_df = spark.range(50).selectExpr(
        "id AS owner", "id < 40 AS key", "if(id < 40, 40, 10) AS group_size"
    )
    pairs_df = (
        join_in_tiles(members_df, members_df, ["key"], tile_size=7)
        .select("a.owner", "b.owner")
        .toDF("a", "b")
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b) for a in range(50) for b in range(50) if (a < 40) == (b < 40)
    ]
