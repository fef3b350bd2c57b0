"""Split a backlog into bounded slices in arrival order, for order-sensitive jobs.

Files can store their rows in any order. Jobs sort the rows within a slice themselves, so slicing only
has to guarantee ordering between slices. Slice boundaries never affect the result.
"""

import math
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from meadowgrid.folders import Folder, ManagedDirectory
from meadowgrid.operators.skew import join_lookup
from meadowgrid.sources.schemas import MESSAGE_ID, MESSAGE_ORDER
from meadowgrid.workspace import intermediate_scope

# Adds the ``arrival`` column, the sort key that defines the required processing order.
type Order = Callable[[DataFrame], DataFrame]


def by_landing_id(landings: DataFrame) -> DataFrame:
    """Add a sort key that follows the order of the receiver's log."""
    return landings.withColumn("arrival", col("landing_id"))


def by_log_time(messages: DataFrame) -> DataFrame:
    """Add a sort key that follows topic arrival order across all partitions."""
    return messages.withColumn("arrival", struct(*MESSAGE_ORDER))


def by_offset(messages: DataFrame) -> DataFrame:
    """Add a sort key that keeps each partition in offset order and interleaves partitions by relative offset."""
    offset = col("msg_offset").cast("double")
    offset_ranges = messages.groupBy("msg_partition").agg(
        F.min(offset).alias("least"), F.max(offset).alias("greatest")
    )
    relative_offset = expr("(msg_offset - least) / (greatest - least + 1) AS share")
    joined_df = join_lookup(messages, offset_ranges, ["msg_partition"], MESSAGE_ID)
    return joined_df.select(
        *messages.columns, struct(relative_offset, "msg_offset").alias("arrival")
    )


def write_slices(
    df: DataFrame,
    order_fn: Order,
    num_slices: int,
    files_per_slice: int,
    target_dir: Folder,
) -> None:
    """Range-partition ``df`` into ``num_slices`` directories of ``files_per_slice`` files, named in arrival order."""
    slice_name = expr(
        f"format_string('%09d', spark_partition_id() div {files_per_slice})"
    )
    temp_dir = Folder(target_dir.spark, f"{target_dir.path}.{uuid.uuid4().hex}")
    with intermediate_scope():
        partitioned_df = (
            order_fn(df)
            .repartitionByRange(num_slices * files_per_slice, "arrival")
            .drop("arrival")
        )
        partitioned_df.withColumn("slice", slice_name).write.partitionBy(
            "slice"
        ).parquet(temp_dir.path)
    temp_dir.move_to(target_dir)


def iter_slices(
    df: DataFrame, order_fn: Order, max_rows: int, staging: Folder
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and DataFrame of each slice. Input that fits in a single slice is not copied.

    A later call with the same ``staging`` directory resumes from the slice that was in progress.
    """
    owns_staging = not staging.exists()
    if owns_staging:
        row_count = df.count()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_slices = math.ceil(row_count / max_rows)
        if num_slices <= 1:
            yield "whole", df
            return
        write_slices(
            df, order_fn, num_slices, min(parallelism, row_count // num_slices), staging
        )
    for name in staging.names():
        slice_dir = staging / name
        done_marker = staging / f"_{name}"
        if not done_marker.exists():
            yield name.removeprefix("slice="), df.sparkSession.read.schema(
                df.schema
            ).parquet(slice_dir.path)
            done_marker.write_text("done")
            if owns_staging:
                ManagedDirectory(slice_dir.spark, slice_dir.path).remove()
