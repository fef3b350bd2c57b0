"""Compute link counts and connected components of a similarity graph without shuffling its links.

Each task emits one row per linked node, with the number of links it found and a root the node is
connected to. The output for a dense cluster therefore grows with its node count, not its pair count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from meadowgrid.operators.components import connected_components
from meadowgrid.workspace import materialize


class LinkCounter:
    """Track the number of ``links`` per node within a task, and node connectivity using union-find."""

    def __init__(self, size: int):
        self.links = np.zeros(size, np.int64)
        self._roots = np.arange(size)

    @staticmethod
    def schema(node_type: str) -> str:
        return f"node {node_type}, root {node_type}, links bigint"

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the components of each node pair, attaching the higher-indexed root to the lower one."""
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            left, right = left[left != right], right[left != right]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def columns(self, node_ids: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the node, root and links columns for the linked nodes, given the ids of all nodes."""
        linked = np.flatnonzero(self.links)
        return (
            node_ids.take(linked),
            node_ids.take(self._roots[linked]),
            self.links[linked],
        )


def find_linked_nodes(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Keep each ``node`` that has links or multiple ``copies``, and add ``n_links`` and ``component``.

    A node represents all of its copies, which are linked to each other; ``link_counts`` already includes
    the copies of its neighbors. Each connected component is identified by its smallest node.
    """
    link_counts = materialize(link_counts)
    components = connected_components(link_counts.select("node", "root"))
    totals = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    output_cols = {
        "n_links": zeroifnull("links") + col("copies") - 1,
        "component": coalesce("component", "node"),
    }
    return (
        nodes.join(totals, "node", "left")
        .withColumns(output_cols)
        .filter("n_links > 0")
        .drop("links")
    )
