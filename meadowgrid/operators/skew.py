"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from meadowgrid.workspace import MaterializedRows, write_intermediate

_SAMPLES_PER_PARTITION = 16
_MAX_SAMPLE_ROWS = 2**15 - 1
# Only rows whose hash falls in the lowest 1/64 of the range are eligible for sampling.
_MAX_SAMPLE_HASH = -(2**63) + 2**58
# A key with fewer samples fills a small fraction of one partition and is not split.
HOT_KEY_MIN_SAMPLES = 3

_BROADCAST_CONFIG_KEY = "spark.meadowgrid.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 2**20


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def max_sample_size(df: DataFrame) -> int:
    """Return the maximum number of rows that ``sample_rows`` can return."""
    return min(_SAMPLES_PER_PARTITION * shuffle_partitions(df) - 1, _MAX_SAMPLE_ROWS)


def sample_rows(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Uniformly sample at most ``max_sample_size`` rows to estimate the key distribution.

    The sample only affects how work is partitioned, never the results. Sampling is a deterministic
    function of ``id_columns``, so a retried task selects the same rows.
    """
    candidates = df.select(xxhash64(*id_columns).alias("ticket"), *columns).filter(
        col("ticket") < _MAX_SAMPLE_HASH
    )
    samples = candidates.groupBy(pmod("ticket", lit(max_sample_size(df)))).agg(
        F.min(struct("ticket", *columns)).alias("winner")
    )
    return samples.select("winner.*").drop("ticket")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``facts`` to ``lookup``, giving each hot key one salt value per sampled row.

    Only the lookup rows of hot keys are replicated. ``id_columns`` uniquely identify a fact row;
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    hot_keys = broadcast(
        sample_rows(facts, keys, id_columns)
        .groupBy(*keys)
        .agg(count("*").alias("salts"))
        .filter(col("salts") >= HOT_KEY_MIN_SAMPLES)
    )
    num_salts = coalesce("salts", lit(1))
    salted_facts = facts.join(hot_keys, keys, "left").withColumn(
        "salt", pmod(F.hash(*id_columns), num_salts)
    )
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop("salts")
        .join(salted_lookup.drop("salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def fits_broadcast(materialized: MaterializedRows) -> bool:
    """Return whether a materialized result's size on disk is within the broadcast threshold."""
    return materialized.folder.size_in_bytes() <= int(
        materialized.folder.spark.conf.get(
            _BROADCAST_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | MaterializedRows,
    keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a lookup table with one row per key, choosing the join strategy by the table's size.

    The lookup is materialized and measured first. A small one is broadcast to avoid shuffling the
    facts; a large one uses ``salted_join``.
    """
    materialized = (
        lookup if isinstance(lookup, MaterializedRows) else write_intermediate(lookup)
    )
    if fits_broadcast(materialized):
        return facts.join(broadcast(materialized.rows), list(keys), how)
    return salted_join(facts, materialized.rows, keys, id_columns, how)
