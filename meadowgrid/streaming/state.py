"""Stateful operators on Spark's state store that avoid task skew from high-volume sensors.

Aggregations combine rows before the shuffle, so a hot key reaches the state store as one row per task.
``transformWithState`` has no partial aggregation, so ``fold_by_bee`` pre-aggregates the rows itself.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from meadowgrid.folders import Folder
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.shipping import ship_library
from meadowgrid.sinks.tables import KeyedTable
from meadowgrid.streaming.job import StreamJob

# A task loads its whole range partition of a micro-batch into memory, so use several partitions per core.
_RANGES_PER_CORE = 8
# A task also buffers a shard's pre-aggregated rows as Python objects, so shards must be much smaller.
_SHARDS_PER_TASK = 128

type Fold = Callable[[tuple | None, list[list[int]]], tuple[tuple, list[tuple]]]


def with_event_time(landings: DataFrame, watermark_delay: int | None) -> DataFrame:
    """Add the event-time column ``landed_at``, with an optional watermark of ``watermark_delay`` seconds.

    A watermark bounds the state of event-time aggregations at the cost of dropping late landings.
    Without one, every landing is counted and state is retained indefinitely.
    """
    events = landings.withColumn("landed_at", timestamp_seconds("ts"))
    return (
        events
        if watermark_delay is None
        else events.withWatermark("landed_at", f"{watermark_delay} seconds")
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Emit each key once in update mode, with ``aggregates`` computed over the first micro-batch containing it.

    Adds ``batch_time``. Spark records this timestamp in the offset log, so it is deterministic on replay.
    """
    return (
        stream.withColumn("now", current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min("now").alias("batch_time"),
            F.max("now").alias("latest_batch_time"),
            *aggregates,
        )
        .where("batch_time = latest_batch_time")
        .drop("latest_batch_time")
    )


def fold_by_bee(
    landings: DataFrame,
    sort_columns: Sequence[str],
    pre_aggregate: Callable[[pd.DataFrame], pd.DataFrame],
    fold: Fold,
    state_schema: str,
    output_schema: str,
    num_shards: int,
) -> DataFrame:
    """Apply a stateful fold per bee across batches in update mode, returning its output rows with ``bee_id``.

    Each batch is range-partitioned by bee and ``sort_columns``, which balances partitions despite key skew.
    ``pre_aggregate`` receives a sorted partition, with bee ids dictionary-encoded in ``bee``, and returns
    a few integer rows per bee, preserving the order of bees. ``fold`` takes a bee's state (or None) and
    its sorted pre-aggregated rows, and returns the new state and the rows to emit.

    Spark's per-group Python overhead far exceeds the cost of one fold, so bees are hashed into ``num_shards``
    groups. Each bee still has its own state store entry, and a batch only accesses entries for bees it contains.
    """
    ship_library(landings.sparkSession)
    output_type = StructType.fromDDL(f"bee_id string, {output_schema}")

    def pre_aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches)
            encoded_ids = table["bee_id"].dictionary_encode().combine_chunks()
            encoded_table = table.drop("bee_id").append_column(
                "bee", encoded_ids.indices
            )
            partials = pre_aggregate(
                encoded_table.to_pandas().sort_values(
                    ["bee", *sort_columns], ignore_index=True
                )
            )
            row_counts = partials.pop("bee").value_counts().sort_index()
            bee_ids = encoded_ids.dictionary.take(row_counts.index.to_numpy())
            width = len(partials.columns)
            # Flatten each bee's rows into one array: a separate array per row would nearly double the cost in Spark.
            flattened = pa.ListArray.from_arrays(
                [0, *row_counts.cumsum() * width], partials.to_numpy("int64").ravel()
            )
            yield pa.record_batch(
                {
                    "bee_id": bee_ids,
                    "condensed": flattened,
                    "width": pa.repeat(width, len(bee_ids)),
                }
            )

    num_partitions = (
        _RANGES_PER_CORE * landings.sparkSession.sparkContext.defaultParallelism
    )
    return (
        landings.repartitionByRange(num_partitions, "bee_id", *sort_columns)
        .mapInArrow(
            pre_aggregate_partition,
            "bee_id string, condensed array<bigint>, width bigint",
        )
        .withColumn("shard", pmod(xxhash64("bee_id"), lit(num_shards)))
        .groupBy("shard")
        .transformWithState(
            _create_shard_processor(
                fold, StructType.fromDDL(state_schema), output_type
            ),
            output_type,
            "Update",
            "None",
        )
    )


def _create_shard_processor(
    fold: Fold, state_schema: StructType, output_schema: StructType
) -> StatefulProcessor:
    # Spark also loads the processor during planning, in a process that can't import the shipped library.
    # The class is therefore local, so it is pickled by value, and ``fold`` is only unpickled inside tasks.
    pickled_fold = cloudpickle.dumps(fold)
    key_schema = StructType([output_schema["bee_id"]])

    class ShardProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self._states = handle.getMapState("bees", key_schema, state_schema)

        def handleInputRows(
            self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
        ) -> Iterator[Row]:
            fold_bee = cloudpickle.loads(pickled_fold)
            make_row = Row(*output_schema.names)
            partials_by_bee = defaultdict(list)
            for bee_id, partials, width, _ in rows:
                partials_by_bee[bee_id] += map(list, batched(partials, width))
            shard_has_state = self._states.exists()
            for bee_id, partials in partials_by_bee.items():
                key_exists = shard_has_state and self._states.containsKey((bee_id,))
                new_state, updates = fold_bee(
                    self._states.getValue((bee_id,)) if key_exists else None,
                    sorted(partials),
                )
                self._states.updateValue((bee_id,), new_state)
                yield from (make_row(bee_id, *row) for row in updates)

    return ShardProcessor()


class FoldJob(StreamJob):
    """Base class for streaming jobs built on ``fold_by_bee``."""

    output_mode = "update"

    def shard_count(self) -> int:
        """Return the number of shards. State is keyed by shard, so the count is persisted across restarts."""
        count_path = self.folder / "shards"
        spark = self.folder.spark
        if not count_path.exists():
            num_tasks = max(
                spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
            count_path.write_text(str(_SHARDS_PER_TASK * num_tasks))
        return int(count_path.read_text())

    def _write_labelled(self, batch: DataFrame, batch_id: int) -> None:
        # Only one of the fold's two Python operators respects this option, so enabling it gives each a separate
        # worker pool. The batch's session is a clone private to this query.
        batch.sparkSession.conf.set(
            "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled", "false"
        )
        super()._write_labelled(batch, batch_id)


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``table``."""

    output_mode = "update"
    # The table's DDL schema and key columns. {square} is a placeholder for the square id type.
    schema: str
    keys: tuple[str, ...]

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS, **durations: int):
        super().__init__(folder, settings, **durations)
        self.table = KeyedTable(
            folder / "table", self.schema.format(square=settings.square_type), self.keys
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.table.upsert(batch, label)
