"""Message topics backed by Kafka or by a directory of Parquet files.

Both implementations read and write messages with ``schemas.TEXT_MESSAGES_SCHEMA`` or
``schemas.BINARY_MESSAGES_SCHEMA``, so jobs are independent of the backend.
"""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from meadowgrid.folders import Folder
from meadowgrid.settings import require_int_in_range
from meadowgrid.sinks.tables import StoredTable
from meadowgrid.sources.tables import (
    get_max_batch_bytes,
    get_max_batch_rows,
    stream_files,
)

# Maps message columns to the corresponding columns of Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_partition": "partition",
    "msg_offset": "offset",
    "logged_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}

# monotonically_increasing_id stores the per-task row number in its lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self, in_order: bool = True) -> DataFrame:
        """Stream messages from the earliest offset. If ``in_order``, preserve ordering across batches."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish a batch of messages. The ``msg_key`` and ``msg_value`` columns are required."""

    def partition_count(self) -> int:
        """Return the number of known partitions, at least 1."""


class FolderTopic:
    """A directory-backed topic. Each batch is committed atomically and exactly once, even if republished."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._schema = schema
        self._batches = StoredTable(folder, schema)

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return self._batches.read()
        return (
            self.folder.spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )

    def stream(self, in_order: bool = True) -> DataFrame:
        """Stream messages. Files are unordered, so an ``OrderedJob`` gets the whole backlog and slices it itself."""
        return stream_files(
            self.folder,
            self._schema,
            None if in_order else get_max_batch_bytes(self.folder.spark),
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish a batch, assigning any missing partition, offset and timestamp columns as a broker would."""
        base_offset = self._batches.next_version() * _ROWS_PER_TASK
        envelope = {
            "msg_partition": spark_partition_id(),
            "msg_offset": monotonically_increasing_id().bitwiseAND(_ROWS_PER_TASK - 1)
            + base_offset,
            "logged_at": current_timestamp(),
        }
        missing_columns = {
            name: value
            for name, value in envelope.items()
            if name not in messages.columns
        }
        self._batches.append(messages.withColumns(missing_columns), label)

    def partition_count(self) -> int:
        return max(self.read().select("msg_partition").distinct().count(), 1)


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Columns other than key, value, partition, offset and timestamp are sent as text headers. Spark's
    Kafka sink is at-least-once: an interrupted batch is resent with the same keys and values.

    Multiple tasks writing to one partition would interleave their messages, so when the number of
    ``partitions`` is given, each partition is written by its own task. Otherwise Kafka assigns
    partitions by key, and each key is written by one task. Messages with a null key would then all
    have to go through a single task, so a batch containing any is rejected before anything is sent.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        schema: str,
        options: Mapping[str, str] | None = None,
        partitions: int | None = None,
    ):
        if partitions is not None:
            require_int_in_range("partitions", partitions, 1)
        self._spark = spark
        self._name = name
        self._partitions = partitions
        self._fields = StructType.fromDDL(schema).fields
        self._headers = [
            field.name for field in self._fields if field.name not in _KAFKA_COLUMNS
        ]
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def read(self) -> DataFrame:
        return self._subscribe(self._spark.read)

    def stream(self, in_order: bool = True) -> DataFrame:
        return self._subscribe(
            self._spark.readStream,
            maxOffsetsPerTrigger=str(get_max_batch_rows(self._spark)),
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        key = col("msg_key").cast("binary")
        value = col("msg_value").cast("binary")
        columns = [key.alias("key"), value.alias("value")]
        if self._headers:
            headers = [
                struct(
                    lit(name).alias("key"),
                    col(name).cast("string").cast("binary").alias("value"),
                )
                for name in self._headers
            ]
            columns.append(array(*headers).alias("headers"))
        if self._partitions:
            partition = pmod(F.hash(coalesce(key, value)), lit(self._partitions))
            messages = messages.repartitionById(self._partitions, partition)
        else:
            partition = lit(None).cast("int")
            key_error = raise_error(
                f"messages without a key need ?partitions=N in the address of {self._name}"
            )
            messages = messages.withColumn(
                "msg_key", when(key.isNull(), key_error).otherwise(key)
            ).repartition(key)
        columns.append(partition.alias("partition"))
        sort_columns = [
            name for name in ("msg_offset", "logged_at") if name in messages.columns
        ]
        if sort_columns:
            messages = messages.sortWithinPartitions(*sort_columns)
        options = {"kafka.acks": "all", **self._options, "topic": self._name}
        messages.select(*columns).write.format("kafka").options(**options).mode(
            "append"
        ).save()

    def partition_count(self) -> int:
        if self._partitions is None:
            raise ValueError(
                f"the address of {self._name} must give its number of partitions, as ?partitions=N"
            )
        return self._partitions

    def _subscribe(self, reader, **defaults: str) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **defaults,
            **self._options,
            "subscribe": self._name,
        }
        records = (
            reader.format("kafka")
            .options(**options, includeHeaders=bool(self._headers))
            .load()
        )
        return records.select(
            *(self._from_record(field).alias(field.name) for field in self._fields)
        )

    @staticmethod
    def _from_record(field: StructField) -> Column:
        if field.name in _KAFKA_COLUMNS:
            return col(_KAFKA_COLUMNS[field.name]).cast(field.dataType)
        header = get(F.filter("headers", lambda header: header["key"] == field.name), 0)
        return header["value"].cast("string").try_cast(field.dataType)


def open_topic(spark: SparkSession, address: str, schema: str) -> Topic:
    """Open ``kafka://host:port/topic?option=value`` as a Kafka topic, and any other address as a directory."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(Folder(spark, address), schema)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError("a Kafka address has the form kafka://host:port/topic")
    options = dict(parse_qsl(url.query))
    partitions = int(options.pop("partitions")) if "partitions" in options else None
    return KafkaTopic(spark, url.netloc, name, schema, options, partitions)
