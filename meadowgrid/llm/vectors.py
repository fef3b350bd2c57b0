"""Checking embeddings, and reading a batch of them as a matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from meadowgrid.llm.rows import collect_at_most

# Vectors of different lengths come from different models, and each length is handled on its own.
MAX_DISTINCT_DIMENSIONS = 1000
_MAX_PRODUCTS_PER_BATCH = 2**18


def validate_vectors(embeddings: DataFrame) -> DataFrame:
    """One row for each ``vec_id``, with its ``embedding`` if that is usable and null otherwise.

    A vector is unusable if it is null, empty or zero, holds a null or non-finite component, or has no
    id. Of several usable vectors under one id the least counts.
    """
    is_single = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_single else "array<double>")
    # NaN is greater than every other number here.
    least = array_min(vector)
    greatest = array_max(vector)
    is_finite = (
        (least > float("-inf")) & (greatest < float("inf")) & ~exists(vector, isnull)
    )
    is_usable = col("vec_id").isNotNull() & is_finite & ((least != 0) | (greatest != 0))
    rows = embeddings.select(
        col("vec_id").cast("bigint"), when(is_usable, vector)
    ).toDF("vec_id", "embedding")
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """How many usable vectors there are of each length."""
    counts = vectors.filter("embedding IS NOT NULL").groupBy(size("embedding")).count()
    return dict(
        sorted(collect_at_most(counts, MAX_DISTINCT_DIMENSIONS, "lengths of vectors"))
    )


def sample_vectors(vectors: DataFrame, most: int, seed: int) -> pa.Table:
    """Fetch at most so many rows, the same ones in every run."""
    return (
        vectors.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(most).toArrow()
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more usable vectors of the same length, in the precision in which they are stored."""
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which rounds nothing, so that its squares neither overflow nor vanish."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """The inner products of pairs of rows. Unlike in a matrix product, equal vectors round alike wherever they lie."""
    products = np.empty(len(left_rows))
    step = max(_MAX_PRODUCTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(products), step):
        part = slice(start, start + step)
        products[part] = (
            left.take(left_rows[part], axis=0) * right.take(right_rows[part], axis=0)
        ).sum(axis=1)
    return products
