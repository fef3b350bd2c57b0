"""Base classes for streaming jobs, providing a working folder, checkpointing and labelled batches."""

import json
import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meadowgrid.folders import Folder
from meadowgrid.session import is_local
from meadowgrid.settings import ALL_SETTINGS, DEFAULTS, Settings, require_int_in_range
from meadowgrid.sources.replay import Order, by_landing_id, iter_slices, write_slices
from meadowgrid.sources.schemas import TABLE_SCHEMAS
from meadowgrid.sources.tables import (
    get_max_batch_bytes,
    get_max_batch_rows,
    read_table,
    stream_files,
    get_table_folder,
)
from meadowgrid.workspace import intermediate_scope

_STREAM_DEFAULTS = {
    # Use RocksDB because per-bee state would exhaust the heap long before it fills the disks.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark rejects a stateful operator after an update-mode aggregation, since it could treat an updated
# row as new or drop it as late. Jobs that disable the check emit each key once or deduplicate it.
_CHAINED_STATE_CONFIG = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

_query_start_lock = threading.Lock()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset configs while a query starts, then restore the session. The query keeps its own copy."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def stopping(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop the queries on exit, even if the block raises."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """A Structured Streaming query that checkpoints to ``folder`` and resumes from there.

    ``prepare`` builds the streaming plan. ``write_batch`` writes each micro-batch under a label that
    stays the same when the batch is replayed after a restart, so sinks can commit it exactly once.
    """

    output_mode = "append"
    chains_state = False
    # Settings the job depends on. They must not change when it resumes.
    setting_names: tuple[str, ...] = ALL_SETTINGS

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS, **durations: int):
        """``durations`` are job-specific parameters, in seconds, that the stored state depends on."""
        for name, seconds in durations.items():
            require_int_in_range(name, seconds, 1)
        self.folder = folder
        self.settings = settings
        job_settings = {name: getattr(settings, name) for name in self.setting_names}
        self.parameters = {"job": type(self).__name__, **job_settings, **durations}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the output stream passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries with trigger interval ``every``. If omitted, they process the available input and stop."""
        self._require_same_parameters()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._streaming_plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._write_labelled)
        )
        spark = self.folder.spark
        defaults = _STREAM_DEFAULTS | (
            _CHAINED_STATE_CONFIG if self.chains_state else {}
        )
        if is_local(spark):
            # Spark never coalesces state partitions, and the default 200 state stores would overload one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _session_defaults(spark, defaults):
            return [writer.start()]

    def run(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run."""
        with stopping(self.start(*streams)) as queries:
            for query in queries:
                query.awaitTermination()

    def replay(self, data_dir: str, table: str) -> None:
        """Process stored landings in arrival order, regardless of file and row order.

        A table that fits in one micro-batch is streamed in place. A larger one is split into slices,
        which are released to the running query one at a time; a later replay resumes where this one stopped.
        """
        table_dir = get_table_folder(self.folder.spark, data_dir, table)
        staging_dir = self.folder / "replay" / "waiting"
        released_dir = self.folder / "replay" / "released"
        if not staging_dir.exists():
            num_slices = math.ceil(
                table_dir.size_in_bytes() / get_max_batch_bytes(table_dir.spark)
            )
            if num_slices <= 1:
                self.run(stream_files(table_dir, TABLE_SCHEMAS[table]))
                return
            parallelism = table_dir.spark.sparkContext.defaultParallelism
            write_slices(
                read_table(table_dir.spark, data_dir, table),
                by_landing_id,
                num_slices,
                parallelism,
                staging_dir,
            )
        released_dir.create()
        stream = stream_files(released_dir, TABLE_SCHEMAS[table])
        with stopping(self.start(stream, every="10 milliseconds")) as queries:
            for slice_name in staging_dir.names():
                for query in queries:
                    query.processAllAvailable()
                (staging_dir / slice_name).move_to(released_dir / slice_name)
            for query in queries:
                query.processAllAvailable()
        # Run once more, since a file listing already in progress may have missed the last slice.
        self.run(stream)

    def label(self, step: int | str) -> str:
        """Return the label of a batch or other step. It includes the query id, so a fresh start isn't treated as a replay."""
        metadata_file = self.folder / "checkpoint" / "metadata"
        query_id = (
            json.loads(metadata_file.read_text())["id"]
            if metadata_file.exists()
            else "unstarted"
        )
        return f"{query_id}-{step}"

    def _require_same_parameters(self) -> None:
        """Raise if the parameters changed, since that would silently alter the meaning of stored square ids and windows."""
        params_file = self.folder / "parameters.json"
        if not params_file.exists():
            params_file.write_text(json.dumps(self.parameters))
        elif (stored_params := json.loads(params_file.read_text())) != self.parameters:
            mismatched = {
                name: value
                for name, value in stored_params.items()
                if self.parameters.get(name) != value
            }
            raise ValueError(
                f"{self.folder.path} was begun with {mismatched}; keep that or use a new folder"
            )

    def _streaming_plan(self, *streams: DataFrame) -> DataFrame:
        return self.prepare(*streams)

    def _write_labelled(self, batch: DataFrame, batch_id: int) -> None:
        with intermediate_scope():
            self.write_batch(batch, self.label(batch_id))


class OrderedJob(StreamJob):
    """A job without Spark state whose single input must be processed in the sequence defined by ``order``.

    The stream may deliver a whole backlog at once. A micro-batch that exceeds the row limit is split
    into ordered slices, which are passed to ``prepare`` and ``write_batch`` sequentially.
    """

    order: Order

    def replay(self, data_dir: str, table: str) -> None:
        self.run(
            stream_files(
                get_table_folder(self.folder.spark, data_dir, table),
                TABLE_SCHEMAS[table],
            )
        )

    def _streaming_plan(self, stream: DataFrame) -> DataFrame:
        return stream

    def _write_labelled(self, batch: DataFrame, batch_id: int) -> None:
        # Persist the row limit: a replayed batch must be split identically, even on a cluster of a different size.
        limit_file = self.folder / "slice-rows"
        label = self.label(batch_id)
        if not limit_file.exists():
            limit_file.write_text(str(get_max_batch_rows(self.folder.spark)))
        for slice_name, slice_df in iter_slices(
            batch,
            type(self).order,
            int(limit_file.read_text()),
            self.folder / "backlog" / label,
        ):
            with intermediate_scope():
                self.write_batch(self.prepare(slice_df), f"{label}-{slice_name}")
