"""Exact near-duplicate detection for embeddings by cosine similarity, using cover trees.

Identical vectors are collapsed into one point. The top levels of the tree partition the work: centres are
selected by farthest-first traversal of a bounded sample, and the points nearest to each are assigned to nested
cells of halving radii. Cell pairs are pruned by their radii like any node pair, and an innermost cell is small
enough that all its points are linked. Large cells are split into blocks, a cover tree is built per block, and
the trees of the remaining cell pairs are compared by dual-tree traversal.

Pruning effectiveness depends on the data. Clustered vectors are compared only with their neighbours, and a
tight cluster is linked without enumerating its pairs. For uniformly distributed high-dimensional vectors no
exact method prunes much, and the cost is quadratic in the number of vectors.
"""

from dataclasses import dataclass, fields
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from meadowgrid.llm.cover_tree import (
    DISTANCE_SLACK,
    CoverTree,
    find_similar_node_pairs,
    cosine_to_distance,
)
from meadowgrid.llm.links import LinkCounter, find_linked_nodes
from meadowgrid.llm.ragged import lengths_to_offsets, concat_ranges
from meadowgrid.llm.tasks import group_offsets, map_groups, map_slices
from meadowgrid.llm.vectors import (
    validate_vectors,
    count_by_dimension,
    sample_vectors,
    to_matrix,
    normalize_vectors,
)
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import keeps_only_result, materialize

_MAX_CENTRES = 1024
_SAMPLE_PER_CENTRE = 8
# Boundary radii of the cells around a centre, as multiples of the distance threshold.
_CELL_RADII = np.array([0.5, 1, 2])
_CELLS_PER_CENTRE = len(_CELL_RADII) + 1
_TREE_FIELDS = [field.name for field in fields(CoverTree)]


@keeps_only_result
def dedup_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_points: int = 4096
) -> DataFrame:
    """Link all ``embedding`` pairs whose double-precision cosine similarity is at least the threshold.

    Returns one row per ``vec_id`` with ``n_links``, the number of other vectors directly linked to it;
    ``component_id``, the minimum id in its connected component; and ``kept``, true if that is its own id.
    ``block_points`` only affects how the work is partitioned.

    Vectors rejected by ``vectors.validate_vectors`` have no links, and vectors of different dimensions
    are never linked to each other. Rows that share an id count as one vector. Rows with a null
    id produce a single row with a null component, which is not kept.
    """
    require_int_in_range("block_points", block_points, 1)
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine, from -1 to 1")
    vectors = materialize(validate_vectors(embeddings))
    by_embedding = vectors.filter("embedding IS NOT NULL").groupBy("embedding")
    points = materialize(
        by_embedding.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    link_counts = [
        _link_points(
            points.filter(size("embedding") == dimension),
            count,
            threshold,
            block_points,
        )
        for dimension, count in count_by_dimension(points).items()
        if count > 1
    ]
    empty = points.limit(0).selectExpr(
        "vec_id AS node", "vec_id AS root", "copies AS links"
    )
    linked = find_linked_nodes(
        points.withColumnRenamed("vec_id", "node"),
        reduce(DataFrame.unionByName, link_counts, empty),
    )
    return (
        join_lookup(
            vectors,
            linked.select("embedding", "n_links", "component"),
            ["embedding"],
            ["vec_id"],
            "left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
    )


@dataclass(frozen=True)
class _CellStats:
    """Each cell's block range and the distances from its centre to its ``nearest`` and ``furthest`` points."""

    centres: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray
    block_bounds: np.ndarray

    def blocks_to_meet(self, cell: int, max_distance: float) -> np.ndarray:
        """Return the candidate blocks to compare with a cell.

        Pruning uses the covering radii and the fact that every point is assigned to its nearest centre.
        """
        centre, ring = divmod(cell, _CELLS_PER_CENTRE)
        centre_distances = np.repeat(
            cosine_to_distance(self.centres @ self.centres[centre]), _CELLS_PER_CENTRE
        )
        lower_bounds = [
            centre_distances - self.furthest - self.furthest[cell],
            self.nearest - self.furthest[cell],
        ]
        is_candidate = (
            np.maximum.reduce([*lower_bounds, self.nearest[cell] - self.furthest])
            <= max_distance + DISTANCE_SLACK
        )
        is_candidate[cell] = ring > 0
        return concat_ranges(
            self.block_bounds[:-1][is_candidate],
            np.diff(self.block_bounds)[is_candidate],
        )


def _link_points(
    points: DataFrame, point_count: int, threshold: float, block_points: int
) -> DataFrame:
    """Compute partial link counts for ``point_count`` distinct vectors of the same dimension."""
    centre_count = min(-(-4 * point_count // (3 * block_points)), _MAX_CENTRES)
    sample = normalize_vectors(
        to_matrix(
            sample_vectors(points, centre_count * _SAMPLE_PER_CENTRE, seed=0)[
                "embedding"
            ]
        )
    )
    centres = _select_centres_farthest_first(sample, centre_count, threshold)
    assigned = materialize(
        _assign_cells(points, centres, cosine_to_distance(threshold))
    )
    sizes, nearest, furthest = summary = np.zeros((3, len(centres) * _CELLS_PER_CENTRE))
    for cell, *stats in (
        assigned.groupBy("cell")
        .agg(F.count("*"), F.min("distance"), F.max("distance"))
        .collect()
    ):
        summary[:, cell] = stats
    cell_stats = _CellStats(
        centres,
        nearest,
        furthest,
        lengths_to_offsets(np.ceil(sizes / block_points).astype(np.int64)),
    )

    innermost = assigned.filter(col("cell") % _CELLS_PER_CENTRE == 0)
    cliques = innermost.groupBy("cell").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("size")
    )
    clique_links = innermost.join(broadcast(cliques), "cell").selectExpr(
        "vec_id AS node", "root", "size - copies AS links"
    )
    return clique_links.unionByName(
        _traverse_tree_pairs(
            _build_cover_trees(assigned, cell_stats, cosine_to_distance(threshold)),
            threshold,
        )
    )


def _select_centres_farthest_first(
    sample: np.ndarray, max_centres: int, threshold: float
) -> np.ndarray:
    """Select centres by farthest-first traversal, starting from the vector most similar to the others.

    No two centres are linked, so a dominant cluster gets only one.
    """
    selected = [(sample @ sample.sum(axis=0)).argmax()]
    max_similarity = sample @ sample[selected[0]]
    while len(selected) < max_centres and max_similarity.min() < threshold:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[selected]


def _assign_cells(
    points: DataFrame, centres: np.ndarray, max_distance: float
) -> DataFrame:
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres)

    def assign_batch(batch: pa.RecordBatch):
        for start in range(0, len(batch), _MAX_CENTRES):
            chunk = batch[start : start + _MAX_CENTRES]
            cosines = (
                normalize_vectors(to_matrix(chunk["embedding"]))
                @ broadcast_centres.value.T
            )
            distances = cosine_to_distance(cosines.max(axis=1))
            rings = np.searchsorted(
                max_distance * _CELL_RADII, distances + DISTANCE_SLACK
            )
            yield *chunk.columns, cosines.argmax(
                axis=1
            ) * _CELLS_PER_CENTRE + rings, distances

    return map_slices(
        points, assign_batch, f"{points.schema.toDDL()}, cell int, distance double"
    )


def _build_cover_trees(
    points: DataFrame, cell_stats: _CellStats, max_distance: float
) -> DataFrame:
    """Return one row per ``block`` with its cover tree, point ids, copy counts and candidate blocks to compare."""
    broadcast_stats = points.sparkSession.sparkContext.broadcast(cell_stats)

    def build_trees(batch: pa.RecordBatch):
        for start, stop in pairwise(group_offsets(batch, ["block"])):
            block = batch[start:stop]
            tree, order = CoverTree.build(to_matrix(block["embedding"]))
            arrays = [
                broadcast_stats.value.blocks_to_meet(
                    block["cell"][0].as_py(), max_distance
                )
            ]
            arrays += [block[name].to_numpy()[order] for name in ("vec_id", "copies")]
            arrays += [getattr(tree, name).ravel() for name in _TREE_FIELDS]
            yield block["block"][:1], *(
                pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
            )

    block_start, block_stop = (
        get(lit(cell_stats.block_bounds), col("cell") + offset) for offset in (0, 1)
    )
    schema = f"""block bigint, partners array<bigint>, ids array<bigint>, copies array<bigint>,
        vectors {dict(points.dtypes)["embedding"]},
        starts array<int>, stops array<int>, radii array<double>, child_bounds array<int>"""
    with_blocks = points.withColumn(
        "block", block_start + pmod(xxhash64("vec_id"), block_stop - block_start)
    )
    return map_groups(with_blocks, ["block"], ["vec_id"], build_trees, schema)


def _traverse_tree_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    pair_keys = ["low_block", "high_block"]
    paired = trees.withColumn("partners", explode("partners")).withColumns(
        {
            "low_block": least("block", "partners"),
            "high_block": greatest("block", "partners"),
        }
    )

    def compare_blocks(batch: pa.RecordBatch):
        for start, stop in pairwise(group_offsets(batch, pair_keys)):
            rows = batch[start:stop]
            # Two blocks have no links if either has pruned the other.
            if len(rows) == 2 or rows["low_block"] == rows["high_block"]:
                yield _count_links(rows, threshold).columns(rows["ids"].flatten())

    return map_groups(
        paired, pair_keys, ["block"], compare_blocks, LinkCounter.schema("bigint")
    )


def _count_links(rows: pa.RecordBatch, threshold: float) -> LinkCounter:
    """Count the links between two trees or within one. Points are indexed consecutively across the trees."""
    copies = rows["copies"].flatten().to_numpy()
    copy_offsets = lengths_to_offsets(copies)
    counter = LinkCounter(len(copies))
    left = _read_tree(rows[:1])
    right, right_offset = (
        (left, 0) if len(rows) == 1 else (_read_tree(rows[1:]), len(left.vectors))
    )
    # Difference arrays: their prefix sums give each point's link count and whether it shares a matched
    # node with the previous point.
    link_deltas, chain_deltas = np.zeros((2, len(copies) + 1), np.int64)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        left_ranges = left.starts[left_nodes], left.stops[left_nodes]
        right_ranges = (
            right.starts[right_nodes] + right_offset,
            right.stops[right_nodes] + right_offset,
        )
        counter.connect(left_ranges[0], right_ranges[0])
        # Within a single tree, every pair already appears in both orders.
        for (starts, stops), (other_starts, other_stops) in [
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ][: len(rows)]:
            np.add.at(
                link_deltas,
                starts,
                copy_offsets[other_stops] - copy_offsets[other_starts],
            )
            np.subtract.at(
                link_deltas,
                stops,
                copy_offsets[other_stops] - copy_offsets[other_starts],
            )
            np.add.at(chain_deltas, starts + 1, 1)
            np.subtract.at(chain_deltas, stops, 1)
    chained = np.flatnonzero(chain_deltas.cumsum())
    counter.connect(chained - 1, chained)
    counter.links += link_deltas.cumsum()[:-1] - (copies if right is left else 0)
    return counter


def _read_tree(row: pa.RecordBatch) -> CoverTree:
    vectors, *node_arrays = (row[name].flatten().to_numpy() for name in _TREE_FIELDS)
    return CoverTree(vectors.reshape(len(row["ids"][0]), -1), *node_arrays)
