"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed by direction to one bucket per table. A query probes several buckets per table,
and the candidates are reranked by the exact inner product of the original vectors. To handle skew,
large buckets are split into vector blocks and query blocks, and each pair of blocks is scored separately.

Recall is tuned empirically. A bounded sample of the queries is answered by brute force over all
vectors, and the search probes as many buckets as that sample needs to reach the target recall.
This also compensates for vectors of unequal norm, where direction is a weaker predictor of the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, explode, expr, lit, size

from meadowgrid.llm.cross_polytope import CrossPolytopeTables
from meadowgrid.llm.tasks import group_offsets, map_groups, map_slices
from meadowgrid.llm.vectors import (
    validate_vectors,
    count_by_dimension,
    sample_vectors,
    inner_products,
    to_matrix,
    normalize_vectors,
)
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import keeps_only_result, materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_TILE_KEYS = ["bucket", "vector_block", "query_block"]
_MAX_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class SearchSettings:
    """Settings for an index of ``tables`` hash tables, with about ``bucket_size`` vectors or fewer per bucket.

    ``recall`` is the target on at most ``trial_queries`` sampled queries. ``block_size`` only affects partitioning.
    """

    tables: int = 8
    bucket_size: int = 512
    recall: float = 0.97
    trial_queries: int = 256
    block_size: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        for name in ("tables", "bucket_size", "trial_queries", "block_size"):
            require_int_in_range(name, getattr(self, name), 1)
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be in (0, 1]")


@keeps_only_result
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and a
    double-precision ``score``; ties go to the smaller id. A query never matches its own id or a
    vector of a different dimension. Vectors that ``vectors.validate_vectors`` rejects are excluded,
    and rows that share an id are treated as one vector.
    """
    require_int_in_range("k", k, 1)
    vectors, queries = (
        materialize(validate_vectors(df).dropna()) for df in (embeddings, queries)
    )
    counts_by_dim = count_by_dimension(vectors)
    results = [
        vectors.limit(0).selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "double(0) AS score"
        )
    ]
    for dim in sorted(counts_by_dim.keys() & count_by_dimension(queries).keys()):
        bits = ((counts_by_dim[dim] - 1) // settings.bucket_size).bit_length()
        tables = CrossPolytopeTables(dim, settings.tables, bits, settings.seed)
        matches_dim = size("embedding") == dim
        index = materialize(_with_buckets(vectors.filter(matches_dim), tables, 1))
        results += _search_with_expanding_probes(
            index, queries.filter(matches_dim), tables, k, settings
        )
    return reduce(DataFrame.unionByName, results)


def _search_with_expanding_probes(
    index: DataFrame,
    queries: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    settings: SearchSettings,
) -> Iterator[DataFrame]:
    """Search the index, retrying queries that have fewer than ``k`` matches with more probes, up to all buckets."""
    probes = _tune_probe_count(index, queries, tables, k, settings)
    while not queries.isEmpty():
        matches = materialize(
            _search_index(
                index,
                materialize(_with_buckets(queries, tables, probes)),
                k,
                settings.block_size,
            )
        )
        if probes == tables.buckets:
            yield matches
            return
        completed_ids = matches.filter(col("rank") == k).select("query_id")
        yield matches.join(completed_ids, "query_id", "left_semi")
        queries = materialize(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        probes = min(8 * probes, tables.buckets)


def _tune_probe_count(
    index: DataFrame,
    queries: DataFrame,
    tables: CrossPolytopeTables,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a sample of the queries."""
    sample = sample_vectors(queries, settings.trial_queries, settings.seed).sort_by(
        "vec_id"
    )
    ids = sample["vec_id"].to_numpy()
    vectors = to_matrix(sample["embedding"])

    def brute_force_search(batch: pa.RecordBatch):
        for query_idx, vector_idx, scores in _iter_top_k(
            ids, vectors, batch["vec_id"].to_numpy(), to_matrix(batch["embedding"]), k
        ):
            yield ids[query_idx], batch["vec_id"].take(vector_idx), scores, batch[
                "buckets"
            ].take(vector_idx)

    ground_truth = _rank_top_k(
        map_slices(
            index, brute_force_search, f"{_MATCH_SCHEMA}, buckets array<bigint>"
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return tables.buckets
    query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
    true_buckets = to_matrix(ground_truth["buckets"])
    probes, required_probes = 1, np.full(len(ground_truth), np.inf)
    while np.isfinite(required_probes).mean() < settings.recall:
        probes = min(8 * probes, tables.buckets)
        chunks = np.array_split(
            normalize_vectors(vectors), -(-len(ids) // _rows_per_batch(tables, probes))
        )
        for i, probed_buckets in enumerate(
            chain.from_iterable(tables.probe(chunk, probes) for chunk in chunks)
        ):
            hits = (probed_buckets == true_buckets[query_idx == i, :, None]).any(axis=1)
            required_probes[query_idx == i] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    return int(
        np.quantile(required_probes, settings.recall, method="inverted_cdf").clip(
            max=probes
        )
    )


def _rows_per_batch(tables: CrossPolytopeTables, probes: int) -> int:
    return max(_MAX_SCORES_PER_BATCH // (tables.tables * probes), 1)


def _with_buckets(
    vectors: DataFrame, tables: CrossPolytopeTables, probes: int
) -> DataFrame:
    chunk_size = _rows_per_batch(tables, probes)

    def assign_buckets(batch: pa.RecordBatch):
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            buckets = tables.probe(
                normalize_vectors(to_matrix(chunk["embedding"])), probes
            )
            yield *chunk.columns, pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets[0].size
            )

    return map_slices(
        vectors, assign_buckets, f"{vectors.schema.toDDL()}, buckets array<bigint>"
    )


def _search_index(
    index: DataFrame, queries: DataFrame, k: int, block_size: int
) -> DataFrame:
    combined = index.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    exploded = combined.selectExpr(
        "is_query", "vec_id", "embedding", "explode(buckets) AS bucket"
    )
    block_counts = exploded.groupBy("bucket").agg(
        expr(f"ceil(count_if(NOT is_query) / {block_size}) AS vector_blocks"),
        expr(f"ceil(count_if(is_query) / {block_size}) AS query_blocks"),
    )
    tiles = join_lookup(
        exploded,
        block_counts.filter("vector_blocks > 0 AND query_blocks > 0"),
        ["bucket"],
        ["vec_id", "bucket"],
    )
    for side, predicate in (("vector", "NOT is_query"), ("query", "is_query")):
        blocks_expr = f"if({predicate}, array(pmod(xxhash64(vec_id), {side}_blocks)), sequence(0, {side}_blocks - 1))"
        tiles = tiles.withColumn(f"{side}_block", explode(expr(blocks_expr))).drop(
            f"{side}_blocks"
        )

    def rerank(batch: pa.RecordBatch):
        ids = batch["vec_id"].to_numpy()
        vectors = to_matrix(batch["embedding"])
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(group_offsets(batch, _TILE_KEYS)):
            query_start = stop - is_query[start:stop].sum()
            query_rows = slice(query_start, stop)
            vector_rows = slice(start, query_start)
            for query_idx, vector_idx, scores in _iter_top_k(
                ids[query_rows],
                vectors[query_rows],
                ids[vector_rows],
                vectors[vector_rows],
                k,
            ):
                yield ids[query_rows][query_idx], ids[vector_rows][vector_idx], scores

    candidates = map_groups(tiles, _TILE_KEYS, ["is_query"], rerank, _MATCH_SCHEMA)
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _iter_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the top ``k`` vectors per query, as batches of query indices, vector indices and scores.

    A matrix product selects candidates, allowing for rounding error and for a self-match. The scores
    are then recomputed pair by pair, so that a pair gets the same score in every bucket.
    """
    if not len(vector_ids):
        return
    queries = queries.astype(np.float64)
    vectors = vectors.astype(np.float64)
    batch_size = max(_MAX_SCORES_PER_BATCH // len(vector_ids), 1)
    kth = max(len(vector_ids) - k - 1, 0)
    error_bounds = (
        np.abs(queries) @ np.abs(vectors).max(axis=0) * (vectors.shape[1] * 2.0**-50)
    )
    for start in range(0, len(queries), batch_size):
        approx_scores = queries[start : start + batch_size] @ vectors.T
        thresholds = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            - error_bounds[start : start + batch_size]
        )
        query_idx, vector_idx = np.divmod(
            np.flatnonzero(~(approx_scores < thresholds[:, None])), len(vector_ids)
        )
        is_not_self = query_ids[query_idx + start] != vector_ids[vector_idx]
        query_idx = query_idx[is_not_self] + start
        vector_idx = vector_idx[is_not_self]
        scores = inner_products(queries, query_idx, vectors, vector_idx)
        order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield query_idx[order], vector_idx[order], scores[order]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct vectors per query. Spark also applies this limit before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).distinct()
