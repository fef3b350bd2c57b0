"""Helpers for running NumPy and Arrow code inside Spark tasks, on record batch slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meadowgrid.llm.ragged import split_by_weight, run_offsets
from meadowgrid.shipping import ship_library

# A function that processes one slice and yields any number of output batches, each as a sequence of columns.
type Work = Callable[[pa.RecordBatch], Iterable[Sequence[pa.Array | np.ndarray]]]

SLICE_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 15 * 2**17


def map_slices(
    df: DataFrame, func: Work, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to slices of each partition, without a shuffle. A row is never split, regardless of its size."""
    return _map_in_arrow(
        df, lambda batches: _slice_batches(batches, slice_bytes), func, schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], func: Work, schema: str
) -> DataFrame:
    """Apply ``func`` to slices of complete groups, each sorted by ``order_by``, batching small groups into one call.

    ``keys`` must be non-null integer columns, and the caller is responsible for bounding the group size.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return _map_in_arrow(
        grouped, lambda batches: _align_batches_to_groups(batches, keys), func, schema
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets that delimit the groups in a slice from ``map_groups``."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which returns one number for each text in a slice."""
    prepare_session(spark)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        slices = _slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
        return pa.array(np.concatenate([func(batch["text"]) for batch in slices]))

    return text_udf


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size, unless one is already configured.

    Each batch is buffered several times off-heap and again in Python, which at the default of 64 MiB
    is enough to exceed an executor's memory overhead.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: Work, schema: str
) -> DataFrame:
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            for columns in func(batch):
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )
        # Workers are reused across tasks, and Arrow's pool would otherwise retain the memory this task freed.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_by_weight(
            sum(map(_estimate_row_bytes, batch.columns)), slice_bytes
        ):
            yield batch[row_slice]


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 + 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
            np.int64
        )
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_key = [], None
    for batch in _slice_batches(batches, SLICE_BYTES):
        last_key = [batch[key][-1].as_py() for key in keys]
        if buffered and last_key != buffered_key:
            last_group_start = group_offsets(batch, keys)[-2]
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
        buffered_key = last_key
    if buffered:
        yield pa.concat_batches(buffered)
