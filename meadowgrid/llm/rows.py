"""Document keys and skew-resistant distributed prefix sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct, xxhash64, zeroifnull

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, variant: bigint>"


def document_key() -> Column:
    """Build a document key from ``doc_id`` and a hash of ``text``, which disambiguates null or duplicate ids.

    Keys are never null, and sort by id with null ids last.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.isNull(), doc_id, xxhash64(col("text").cast("string"))).cast(
        DOCUMENT_KEY_TYPE
    )


def hash_block(hash_col: str) -> Column:
    """Range-partition a 64-bit hash into 4,096 blocks, preserving order."""
    return shiftright(hash_col, 52)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each named amount, add its exclusive prefix sum per ``keys`` group, and the group total as ``NAME_total``.

    ``block`` must be non-decreasing in ``order_by`` order. Blocks are summed independently and only
    their totals are combined, so even a heavily skewed key is distributed across the cluster.
    """
    blocked = df.withColumn("part", struct(*keys, block.alias("block")))
    key_window = Window.partitionBy(*(f"part.{key}" for key in keys))
    preceding_blocks = key_window.orderBy("part.block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = blocked.groupBy("part").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    block_offsets = block_totals.select(
        "part",
        *(
            zeroifnull(F.sum(name).over(preceding_blocks)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(key_window).alias(f"{name}_total") for name in amounts),
    )
    sums = {
        name: col(name) + zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return blocked.join(block_offsets, "part").withColumns(sums).drop("part")


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ValueError if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return rows
