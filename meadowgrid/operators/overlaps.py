"""Exact set overlap join of owners that share several items, avoiding all-pairs expansion on hot items.

A cold item has few owners and yields few pairs, which are counted directly. For hot items, each
owner uses the cheaper of two strategies, following Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees" (2018):

* an owner with few hot items collects them into a list and is compared only with owners sharing two of them;
* an owner with very many has too many item pairs, so it is joined directly to each item's other owners.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lag,
    row_number,
    size,
    sort_array,
    struct,
)

from meadowgrid.operators.components import connected_components
from meadowgrid.operators.ordering import with_serial_ids
from meadowgrid.operators.skew import fits_broadcast, join_lookup, shuffle_partitions
from meadowgrid.workspace import materialize, write_intermediate

_OWNER_ITEM_COLUMNS = ["owner", "item"]
_PAIR_COLUMNS = ["owner_a", "owner_b"]
_TILE_SIZE = 256
# Number of each owner's most frequent items used to find cheap initial links.
_LINKING_ITEMS = 32


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_size: int,
    own_tile_only: bool = False,
) -> DataFrame:
    """Join on ``keys`` with aliases ``a`` and ``b``, salting each key in proportion to its ``group_size``.

    Right rows are hashed into tiles by owner. Left rows are replicated to every tile, or hashed the
    same way if ``own_tile_only`` is set.
    """
    num_tiles = f"int(ceil(group_size / {tile_size}))"
    own_tile = expr(f"pmod(hash(owner), {num_tiles})")
    all_tiles = expr(f"explode(sequence(0, {num_tiles} - 1))")
    tiled_left = left.withColumn("tile", own_tile if own_tile_only else all_tiles)
    tiled_right = right.withColumn("tile", own_tile)
    # The join's cost far exceeds its input size, so AQE must not coalesce the partitions by size.
    tiled_left = tiled_left.repartition(shuffle_partitions(left), *keys, "tile")
    return tiled_left.alias("a").join(
        tiled_right.alias("b").hint("shuffle_merge"), [*keys, "tile"]
    )


def find_overlapping_pairs(
    owner_items: DataFrame, min_overlap: int, crowd: int = 32, max_list_size: int = 1024
) -> DataFrame:
    """Return each pair ``owner_a`` < ``owner_b`` whose ``shared`` item count is at least ``min_overlap``.

    ``owner_items`` has columns ``owner`` and ``item``; duplicates count once. An item is hot if it has
    more than ``crowd`` owners. ``crowd`` and ``max_list_size`` affect only the strategy, never the result.
    """
    if min_overlap < 2:
        raise ValueError("least_shared must be at least 2")
    owner_items = materialize(owner_items.select(*_OWNER_ITEM_COLUMNS).distinct())
    item_counts = write_intermediate(
        owner_items.groupBy("item")
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    if item_counts.rows.filter(col("group_size") > crowd).isEmpty():
        pairs = _total(
            _generate_owner_pairs(
                join_lookup(owner_items, item_counts, ["item"], _OWNER_ITEM_COLUMNS)
            )
        )
    else:
        pairs = _count_skewed_overlaps(
            owner_items, item_counts.rows, min_overlap, crowd, max_list_size
        )
    return pairs.filter(col("shared") >= min_overlap)


def find_overlap_components(
    owner_items: DataFrame, min_overlap: int, crowd: int = 32
) -> DataFrame:
    """Return the ``connected_components`` of ``find_overlapping_pairs`` without enumerating pairs in dense clusters.

    Owners with an identical run of ``min_overlap`` hot items are linked to the lowest owner among them,
    merging a dense cluster into one group. Members are then compared only across groups whose
    combined items overlap.
    """
    owner_items = materialize(owner_items.select(*_OWNER_ITEM_COLUMNS).distinct())
    item_counts = write_intermediate(
        owner_items.groupBy("item")
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    shared_items = join_lookup(owner_items, item_counts, ["item"], _OWNER_ITEM_COLUMNS)
    if item_counts.rows.filter(col("group_size") > crowd).isEmpty():
        return connected_components(
            _total(_generate_owner_pairs(shared_items))
            .filter(col("shared") >= min_overlap)
            .select(*_PAIR_COLUMNS)
        )

    groups = materialize(
        connected_components(
            _link_by_shared_runs(
                shared_items.filter(col("group_size") > crowd), min_overlap
            )
        )
    )
    with_group = join_lookup(
        shared_items,
        groups.toDF("owner", "team"),
        ["owner"],
        _OWNER_ITEM_COLUMNS,
        "left",
    )
    members = materialize(
        with_group.selectExpr("coalesce(team, owner) AS team", *_OWNER_ITEM_COLUMNS)
    )
    group_pairs = find_overlapping_pairs(
        members.selectExpr("team AS owner", "item"), min_overlap, crowd
    )
    cross_group_pairs = _count_cross_group_overlaps(
        members, group_pairs.select(*_PAIR_COLUMNS)
    ).filter(col("shared") >= min_overlap)
    return connected_components(groups.union(cross_group_pairs.select(*_PAIR_COLUMNS)))


def _link_by_shared_runs(hot_items: DataFrame, length: int) -> DataFrame:
    frequency_window = Window.partitionBy("owner").orderBy(desc("group_size"), "item")
    runs = materialize(
        hot_items.withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= _LINKING_ITEMS + length)
        .withColumn(
            "run",
            array(
                *(
                    lag("item", offset).over(frequency_window)
                    for offset in range(length)
                )
            ),
        )
        .filter(col("place") >= length)
        .select("owner", "run")
    )
    min_owners = runs.groupBy("run").agg(F.min("owner").alias("first"))
    return join_lookup(runs, min_owners, ["run"], runs.columns).select("owner", "first")


def _count_cross_group_overlaps(
    members: DataFrame, group_pairs: DataFrame
) -> DataFrame:
    """Count the items shared by owners across each pair of groups, replicating the smaller group to the larger."""
    weights = write_intermediate(
        members.groupBy("team").agg(struct(count("*"), "team").alias("weight"))
    )
    for side in _PAIR_COLUMNS:
        group_pairs = join_lookup(
            group_pairs.withColumn("team", col(side)), weights, ["team"], _PAIR_COLUMNS
        )
        group_pairs = group_pairs.withColumnRenamed("weight", f"{side}_weight")
    weights_sql = "owner_a_weight, owner_b_weight"
    smaller_to_larger = group_pairs.selectExpr(
        f"least({weights_sql}).team AS team", f"greatest({weights_sql}).team AS host"
    )
    left = join_lookup(
        members, smaller_to_larger, ["team"], _OWNER_ITEM_COLUMNS
    ).selectExpr("host AS team", *_OWNER_ITEM_COLUMNS)
    join_keys = ["team", "item"]
    key_counts = write_intermediate(
        members.groupBy(*join_keys).agg(count("*").alias("group_size"))
    )
    left, right = (
        join_lookup(side, key_counts, join_keys, _OWNER_ITEM_COLUMNS)
        for side in (left, members)
    )
    joined = join_in_tiles(left, right, join_keys, _TILE_SIZE)
    return _total(
        joined.selectExpr("a.owner AS owner_a", "b.owner AS owner_b", "1 AS shared")
    )


def _generate_owner_pairs(cold_items: DataFrame) -> DataFrame:
    """Return one row per item and pair of its owners. Intended for items with few owners."""
    return (
        cold_items.groupBy("item")
        .agg(sort_array(collect_list("owner")).alias("owners"))
        .selectExpr("owners", "posexplode(owners) AS (place, owner_b)")
        .selectExpr(
            "explode(slice(owners, 1, place)) AS owner_a", "owner_b", "1 AS shared"
        )
    )


def _total(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _count_skewed_overlaps(
    owner_items: DataFrame,
    item_counts: DataFrame,
    min_overlap: int,
    crowd: int,
    max_list_size: int,
) -> DataFrame:
    """Count the shared items of every pair that shares a cold item or may share enough hot items.

    Pairs can far outnumber the input rows, so they use integer IDs: owners are numbered in sort
    order, and items by frequency.
    """
    ranked = join_lookup(
        owner_items,
        with_serial_ids(item_counts, ["group_size", "item"]),
        ["item"],
        _OWNER_ITEM_COLUMNS,
    )
    ranked = ranked.selectExpr(
        "owner", "id AS item", "group_size", f"group_size > {crowd} AS is_crowded"
    )
    strategies = (
        ranked.groupBy("owner")
        .agg(
            count_if("is_crowded").alias("crowds"),
            expr("sum(if(is_crowded, group_size, 0)) AS crowd_members"),
        )
        .selectExpr(
            "owner",
            f"crowds <= {max_list_size} AND pow(crowds, 2) <= 2 * crowd_members AS is_listed",
        )
    )
    owners = write_intermediate(with_serial_ids(strategies, ["owner"]))
    encoded = materialize(
        join_lookup(ranked, owners, ["owner"], _OWNER_ITEM_COLUMNS)
        .withColumn("owner", col("id"))
        .drop("id")
    )
    hot_items = encoded.filter("is_crowded")
    item_lists = (
        hot_items.filter("is_listed")
        .groupBy("owner")
        .agg(sort_array(collect_list("item")).alias("items"))
    )

    direct_matches = (
        join_in_tiles(
            hot_items.filter("NOT is_listed"), hot_items, ["item"], _TILE_SIZE
        )
        .filter("b.is_listed OR a.owner < b.owner")
        .selectExpr("least(a.owner, b.owner)", "greatest(a.owner, b.owner)", "1")
    )
    blocking_keys = materialize(
        _build_blocking_keys(
            item_lists, hot_items.select("item", "group_size").distinct(), min_overlap
        )
    )
    candidates = (
        join_in_tiles(blocking_keys, blocking_keys, ["first", "second"], _TILE_SIZE)
        .filter("a.owner < b.owner")
        .selectExpr("a.owner", "b.owner", "0")
    )
    pairs = _total(
        _generate_owner_pairs(encoded.filter("NOT is_crowded"))
        .union(direct_matches)
        .union(candidates)
    )
    return _add_hot_item_overlaps(
        pairs,
        owners.rows.join(item_lists.withColumnRenamed("owner", "id"), "id", "left"),
    )


def _add_hot_item_overlaps(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Map integer IDs back to owners, and add the shared hot item count where both owners have an item list."""
    owner_lookup = write_intermediate(owners.select("id", "owner", "items"))
    if not fits_broadcast(owner_lookup):
        pairs = materialize(pairs)
    for side in _PAIR_COLUMNS:
        pairs = join_lookup(
            pairs.withColumn("id", col(side)), owner_lookup, ["id"], _PAIR_COLUMNS
        )
        pairs = pairs.withColumnsRenamed(
            {"owner": f"{side}_name", "items": f"{side}_items"}
        )
    return pairs.selectExpr(
        "owner_a_name AS owner_a",
        "owner_b_name AS owner_b",
        "shared + coalesce(array_size(array_intersect(owner_a_items, owner_b_items)), 0) AS shared",
    )


def _build_blocking_keys(
    item_lists: DataFrame, item_counts: DataFrame, min_overlap: int
) -> DataFrame:
    """Build (``first``, ``second``) blocking keys so that lists with ``min_overlap`` common items share at least one.

    Lists are sorted by ascending item frequency. Enough items must follow a pair's two rarest common
    items, so the most frequent ones are never keys (prefix filtering). If the owners of a ``first`` item
    overlap heavily, its many ``second`` items would generate the same pairs repeatedly, so ``first``
    is used as a key on its own.
    """
    prefix_items = (
        item_lists.withColumn("choices", size("items") - min_overlap + 1)
        .filter("choices > 0")
        .repartition(shuffle_partitions(item_lists), "owner")
        .selectExpr("*", "posexplode(slice(items, 1, choices)) AS (place, first)")
    )
    item_pairs = prefix_items.selectExpr(
        "owner", "first", "explode(slice(items, place + 2, choices - place)) AS second"
    )
    block_sizes = materialize(
        item_pairs.groupBy("first", "second")
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    dense_items = write_intermediate(
        block_sizes.groupBy("first")
        .agg(expr("sum(pow(group_size, 2)) AS pairings"))
        .join(item_counts.withColumnRenamed("item", "first"), "first")
        .filter("pairings > pow(group_size, 2)")
        .drop("pairings")
    )
    pair_blocks = join_lookup(
        block_sizes, dense_items, ["first"], ["first", "second"], "left_anti"
    )
    two_item_keys = join_lookup(
        item_pairs, pair_blocks, ["first", "second"], ["owner", "first", "second"]
    )
    single_item_keys = join_lookup(
        prefix_items.select("owner", "first"),
        dense_items,
        ["first"],
        ["owner", "first"],
    )
    return two_item_keys.unionByName(
        single_item_keys.withColumn("second", col("first"))
    )
