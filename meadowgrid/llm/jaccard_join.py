"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Texts with the same words are deduplicated into one node with a copy count.
2. Nodes that share a MinHash band are assigned to the same LSH bucket.
3. Nodes in hot buckets are compared with a hub. Jaccard distance is a metric, so nodes within half the
   maximum distance of the same hub form a clique, whose pairs are counted without being compared.
4. Large buckets are split into blocks, and each pair of blocks forms a tile unless both belong to the
   same clique. No task processes more than two blocks at once, and no candidate pair is lost.
5. Each tile generates the pairs that did not collide in an earlier band and prunes them with the
   Bayesian test. Text is looked up only for the nodes of the remaining pairs.
6. Each tile verifies these pairs exactly and emits link counts and connectivity, never the pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from meadowgrid.llm.links import LinkCounter, find_linked_nodes
from meadowgrid.llm.minhash import MinHash
from meadowgrid.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    split_by_weight,
    concat_ranges,
    run_offsets,
)
from meadowgrid.llm.rows import DOCUMENT_KEY_TYPE, document_key
from meadowgrid.llm.tasks import group_offsets, map_groups, map_slices
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import keeps_only_result, materialize

BLOCK_NODES = 2048
# When sizing blocks, a text counts as one node per this many shingles.
_SHINGLES_PER_NODE = 400
# A bucket is hot if it fills more than this fraction of a block.
_HOT_BUCKET_FRACTION = 1 / 16
_PAIR_BATCH_SIZE = 2**17
_TILE_KEYS = ["bucket", "low_block", "high_block"]


@keeps_only_result
def jaccard_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets meet the similarity threshold.

    Returns one row per document: ``doc_id``; ``class_id``, the smallest id in its connected component;
    ``n_links``, the number of other documents linked directly, including exact duplicates; and ``kept``,
    whether it is the cluster's representative. ``block_nodes`` only affects how the work is partitioned.

    Words are split on whitespace and lowercased. A text shorter than a shingle counts as one shingle,
    and null or blank texts are never linked. Rows with the same ``doc_id`` and ``text`` count as one
    document; other rows with a duplicate or null id are separate documents, with null ids ordered last.
    """
    clusters = _cluster_documents(docs, minhash, block_nodes)
    return clusters.selectExpr(
        "doc.doc_id",
        "component.doc_id AS class_id",
        "n_links",
        "doc = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``jaccard_classes``."""
    to_drop = _find_duplicates_to_drop(docs, minhash, block_nodes)
    keyed = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    deduped = join_lookup(keyed, to_drop.select("doc"), ["doc"], ["doc"], "left_anti")
    if not to_drop.filter("is_kept").isEmpty():
        duplicates = join_lookup(
            keyed,
            to_drop.filter("is_kept").select("doc"),
            ["doc"],
            ["doc"],
            "left_semi",
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc").orderBy(col("row").cast("string"))
        )
        deduped = deduped.unionByName(
            duplicates.withColumn("number", row_number)
            .filter("number = 1")
            .drop("number")
        )
    return deduped.select("row.*")


@keeps_only_result
def _find_duplicates_to_drop(
    docs: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Return each ``doc`` with rows to drop: all but one if ``is_kept``, otherwise all of them."""
    clusters = _cluster_documents(docs, minhash, block_nodes)
    return clusters.filter("doc <> component OR row_count > 1").selectExpr(
        "doc", "doc = component AS is_kept"
    )


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    require_int_in_range("block_nodes", block_nodes, 1)
    texts = docs.select(
        document_key().alias("doc"), col("text").cast("string").alias("text")
    )
    sketches = materialize(_compute_signatures(texts, minhash))
    documents = materialize(
        sketches.groupBy("doc", "content").agg(count("*").alias("row_count"))
    )
    by_content = documents.filter("content IS NOT NULL").groupBy("content")
    nodes = materialize(
        by_content.agg(F.min("doc").alias("node"), count("*").alias("copies"))
    )
    signatures = materialize(
        nodes.join(sketches.drop("doc").distinct(), "content").drop("content")
    )

    members = materialize(_assign_lsh_buckets(signatures, minhash, block_nodes))
    hot_members = members.filter(col("bucket_room") > _HOT_BUCKET_FRACTION)
    if hot_members.isEmpty():
        counts = _count_tile_links(
            _tile_small_buckets(members),
            signatures.withColumn("clique", lit(0)),
            texts,
            minhash,
        )
    else:
        hubs = materialize(_find_cliques(hot_members, texts, minhash))
        cliques = hubs.select("node", xxhash64("hub").alias("clique"))
        hot_tiles = _tile_large_buckets(hot_members.join(cliques, "node", "left"))
        tiles = _tile_small_buckets(
            members.filter(col("bucket_room") <= _HOT_BUCKET_FRACTION)
        ).unionByName(hot_tiles)
        counts = _count_tile_links(
            tiles,
            signatures.join(cliques, "node", "left").fillna({"clique": 0}),
            texts,
            minhash,
        )
        counts = counts.unionByName(_count_clique_links(hubs.join(nodes, "node")))
    linked = find_linked_nodes(nodes, counts)
    clusters = join_lookup(
        documents,
        linked.select("content", "n_links", "component"),
        ["content"],
        ["doc"],
        "left",
    )
    return clusters.withColumns(
        {"n_links": zeroifnull("n_links"), "component": coalesce("component", "doc")}
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the ``content`` hash, ``shingles`` count and ``signature`` of each ``doc`` (null if it has no words)."""

    def sketch_batch(batch: pa.RecordBatch):
        shingles = minhash.shingles(batch["text"])
        has_words = shingles.lengths > 0
        shingles = RaggedArray(
            shingles.values, lengths_to_offsets(shingles.lengths[has_words])
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles[row]) for row in range(len(shingles))],
            pa.binary(),
        )
        signatures = pa.array(
            [signature.tobytes() for signature in minhash.signatures(shingles)],
            pa.binary(),
        )
        yield batch["doc"].filter(has_words), digests, shingles.lengths, signatures
        blank_docs = batch["doc"].filter(~has_words)
        yield blank_docs, *[pa.nulls(len(blank_docs))] * 3

    return map_slices(
        texts,
        sketch_batch,
        f"doc {DOCUMENT_KEY_TYPE}, content binary, shingles bigint, signature binary",
    )


def _assign_lsh_buckets(
    signatures: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Return a row per ``node`` and non-singleton ``bucket``, with ``room`` and ``bucket_room`` as sizes in blocks."""

    def hash_bands(batch: pa.RecordBatch):
        buckets = minhash.buckets(_decode_signatures(batch))
        yield batch["node"], batch["shingles"], pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), minhash.bands
        )

    hashed = map_slices(
        signatures,
        hash_bands,
        f"node {DOCUMENT_KEY_TYPE}, shingles bigint, buckets array<bigint>",
    )
    node_size_expr = f"least(greatest(shingles / {_SHINGLES_PER_NODE}, 1) / {block_nodes}, 1) AS room"
    members = hashed.selectExpr(
        "node", node_size_expr, "posexplode(buckets) AS (band, bucket)"
    )
    bucket_sizes = members.groupBy("bucket").agg(
        count("*").alias("nodes"), F.sum("room").alias("bucket_room")
    )
    return join_lookup(
        members,
        bucket_sizes.filter("nodes > 1").drop("nodes"),
        ["bucket"],
        ["node", "band"],
    )


def _find_cliques(
    hot_members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each ``node`` close to its ``hub``, the most central node it shares a hot bucket with."""
    hub_scores = hot_members.groupBy("node").agg(
        struct(F.sum("bucket_room").alias("weight"), "node").alias("hub")
    )
    bucket_hubs = (
        hot_members.join(hub_scores, "node")
        .groupBy("bucket")
        .agg(F.max("hub").alias("hub"))
    )
    candidate_hubs = join_lookup(hot_members, bucket_hubs, ["bucket"], ["node", "band"])
    node_hubs = materialize(
        candidate_hubs.groupBy("node").agg(F.max("hub")["node"].alias("hub"))
    )
    node_texts = materialize(_lookup_texts(node_hubs, texts).join(node_hubs, "node"))
    hub_texts = node_texts.selectExpr("node AS hub", "text AS hub_text").join(
        node_hubs.select("hub").distinct(), "hub"
    )

    def filter_near_hub(batch: pa.RecordBatch):
        pairs = zip(
            *(_distinct_shingles(batch[name], minhash) for name in ("text", "hub_text"))
        )
        overlap, size_sum = np.array(
            [(len(np.intersect1d(a, b, True)), len(a) + len(b)) for a, b in pairs]
        ).T
        yield batch.select(["node", "hub"]).filter(
            overlap / (size_sum - overlap) > (1 + minhash.threshold) / 2
        ).columns

    text_pairs = join_lookup(node_texts, hub_texts, ["hub"], ["node"])
    return map_slices(
        text_pairs,
        filter_near_hub,
        f"node {DOCUMENT_KEY_TYPE}, hub {DOCUMENT_KEY_TYPE}",
    )


def _count_clique_links(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("hub").agg(F.sum("copies").alias("size"))
    return join_lookup(members, sizes, ["hub"], ["node"]).selectExpr(
        "node", "hub AS root", "size - copies AS links"
    )


def _tile_small_buckets(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "bucket", "0 AS low_block", "0 AS high_block", "0 AS block", "band", "node"
    )


def _tile_large_buckets(members: DataFrame) -> DataFrame:
    """Split each bucket's largest clique into ``inner`` blocks, paired only with the other nodes' ``outer`` blocks."""
    clique_sizes = members.groupBy("bucket", "clique").agg(F.sum("room").alias("room"))
    layouts = (
        clique_sizes.groupBy("bucket")
        .agg(
            F.sum("room").alias("room"),
            expr("max(struct(room, clique)) FILTER (WHERE clique IS NOT NULL) AS main"),
        )
        .selectExpr(
            "bucket",
            "main.clique AS main_clique",
            "int(ceil(zeroifnull(main.room))) AS inner_blocks",
            "int(ceil(room - zeroifnull(main.room))) AS outer_blocks",
        )
    )
    block_expr = "if(is_inner, outer_blocks + pmod(hash(node), inner_blocks), pmod(hash(node), outer_blocks))"
    return (
        join_lookup(
            members, layouts.filter("outer_blocks > 0"), ["bucket"], ["node", "band"]
        )
        .withColumn("is_inner", expr("clique = main_clique"))
        .withColumn("block", expr(block_expr))
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, outer_blocks + if(is_inner, 0, inner_blocks) - 1))"
            ),
        )
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*_TILE_KEYS, "block", "band", "node")
    )


def _count_tile_links(
    tiles: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    candidates = materialize(
        _prune_candidates(tiles.join(signatures.drop("shingles"), "node"), minhash)
    )
    return _verify_candidates(
        candidates.join(_lookup_texts(candidates, texts), "node"), minhash
    )


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_keys = nodes.select("node").distinct()
    return join_lookup(
        texts.toDF("node", "text"), node_keys, ["node"], ["node"], "left_semi"
    ).dropDuplicates(["node"])


def _prune_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the rows of each tile that are still in a candidate pair after signature-based pruning."""

    def filter_candidates(batch: pa.RecordBatch):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _iter_candidate_pairs(batch, minhash):
            is_candidate[left] = is_candidate[right] = True
        yield batch.filter(is_candidate).columns

    return map_groups(
        tiles,
        _TILE_KEYS,
        ["block"],
        filter_candidates,
        tiles.schema.toNullable().toDDL(),
    )


def _verify_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    def count_links(batch: pa.RecordBatch):
        copies = batch["copies"].to_numpy()
        counter = LinkCounter(len(batch))
        shingle_sets = _ShingleSets(
            _distinct_shingles(batch["text"], minhash), group_offsets(batch, _TILE_KEYS)
        )
        for left, right in _iter_candidate_pairs(batch, minhash):
            is_link = shingle_sets.similarities(left, right) >= minhash.threshold
            left, right = left[is_link], right[is_link]
            np.add.at(counter.links, left, copies[right])
            np.add.at(counter.links, right, copies[left])
            counter.connect(left, right)
        yield counter.columns(batch["node"])

    return map_groups(
        tiles, _TILE_KEYS, ["block"], count_links, LinkCounter.schema(DOCUMENT_KEY_TYPE)
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs, in left-row order, that share no clique or earlier band and pass the Bayesian test."""
    signatures = _decode_signatures(batch)
    bands = batch["band"].to_numpy()
    rows = np.arange(len(batch))
    buckets = minhash.buckets(signatures).T.copy()
    cliques = batch["clique"].to_numpy()
    tile_offsets = group_offsets(batch, _TILE_KEYS)
    block_offsets = group_offsets(batch, [*_TILE_KEYS, "block"])
    is_diagonal_tile = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    right_starts = np.where(
        is_diagonal_tile, rows + 1, np.repeat(block_offsets[1:], np.diff(block_offsets))
    )
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - right_starts
    for chunk in split_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(right_starts[chunk], pair_counts[chunk])
        needs_comparison = (cliques[left] != cliques[right]) | (cliques[left] == 0)
        left = left[needs_comparison]
        right = right[needs_comparison]
        for band in range(bands[chunk].max()):
            is_new = (buckets[band][left] != buckets[band][right]) | (
                bands[left] <= band
            )
            left, right = left[is_new], right[is_new]
        yield minhash.prune(signatures, left, right)


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(
        len(batch), -1
    )


def _distinct_shingles(texts: pa.Array, minhash: MinHash) -> list[np.ndarray]:
    shingle_sets = []
    for chunk in split_by_weight(pc.binary_length(texts).to_numpy(), 2**20):
        shingles = minhash.shingles(texts[chunk])
        for row in range(len(shingles)):
            sorted_shingles = np.sort(shingles[row])
            shingle_sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
    return shingle_sets


class _ShingleSets:
    """Sets stored as symmetric differences from their tile's majority set, which is compact for near-duplicates."""

    def __init__(self, shingle_sets: list[np.ndarray], tile_offsets: np.ndarray):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        differences, max_vocab_size = [], 0
        for start, stop in pairwise(tile_offsets):
            vocab, doc_freqs = np.unique(
                np.concatenate(shingle_sets[start:stop]), return_counts=True
            )
            majority_ids = np.flatnonzero(2 * doc_freqs > stop - start)
            encoded_sets = map(vocab.searchsorted, shingle_sets[start:stop])
            differences += [
                np.setxor1d(ids, majority_ids, assume_unique=True)
                for ids in encoded_sets
            ]
            max_vocab_size = max(max_vocab_size, len(vocab))
        self._lengths = np.array([len(difference) for difference in differences])
        self._differences = RaggedArray(
            np.concatenate(differences), lengths_to_offsets(self._lengths)
        )
        self._marks = np.zeros(max_vocab_size, bool)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each row pair. Both rows must be in the same tile."""
        diff_size = self._lengths[left] + self._lengths[right]
        for start, stop in pairwise(run_offsets(left)):
            left_diff = self._differences[left[start]]
            right_diffs = self._differences.take(right[start:stop])
            self._marks[left_diff] = True
            diff_size[start:stop] -= (
                2 * right_diffs.with_values(self._marks[right_diffs.values]).sums()
            )
            self._marks[left_diff] = False
        size_sum = self._sizes[left] + self._sizes[right]
        return (size_sum - diff_size) / (size_sum + diff_size)
