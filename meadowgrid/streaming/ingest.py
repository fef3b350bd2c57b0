"""Landing ingestion: topic mirroring, archiving, text file loading and signal deduplication."""

from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    unix_seconds,
    when,
    window,
)

from meadowgrid.folders import Folder
from meadowgrid.operators.landings import usable_landings
from meadowgrid.operators.messages import (
    filter_accepted,
    decode_landings,
    filter_rejected,
)
from meadowgrid.settings import DAY, DEFAULTS, HOUR, Settings
from meadowgrid.sinks.tables import PartitionedTable, StoredTable
from meadowgrid.sources.schemas import TEXT_MESSAGES_SCHEMA
from meadowgrid.sources.tables import (
    get_max_batch_bytes,
    create_file_stream_reader,
    stream_table,
)
from meadowgrid.sources.topics import FolderTopic, Topic
from meadowgrid.streaming.deliveries import LandingTopicJob, TopicJob
from meadowgrid.streaming.job import StreamJob
from meadowgrid.streaming.state import deduplicate_stream, with_event_time
from meadowgrid.workspace import cached, new_folder

_LANDING_SCHEMA = "bee_id string, ts bigint, x int, y int"
_BYTE_ORDER_MARK = "\ufeff"

# Sentinel square_id for the count of invalid lines in a load summary.
INVALID_LINES = -1


class TopicMirror(TopicJob):
    """Copies each message of a topic to ``output`` exactly once, regardless of its payload."""

    def __init__(self, folder: Folder, output: Topic):
        super().__init__(folder)
        self.output = output

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages

    def write_messages(self, messages: DataFrame, label: str) -> None:
        self.output.publish(messages, label)


def landing_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the landing topic from its earliest offset and return the deduplicated messages."""
    folder = new_folder(spark, "mirror")
    mirror = FolderTopic(folder / "landing-topic", TEXT_MESSAGES_SCHEMA)
    TopicMirror(folder, mirror).run(stream_table(spark, data_dir, "landing_messages"))
    return mirror.read()


class Archiver(LandingTopicJob):
    """Appends valid messages to ``archive`` as typed landings, partitioned by UTC event date and hour."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.archive = PartitionedTable(
            folder / "archive",
            f"msg_partition bigint, msg_offset bigint, {_LANDING_SCHEMA}, landing_date date, landing_hour int",
            ["landing_date", "landing_hour"],
        )

    def write_landings(self, landings: DataFrame, label: str) -> None:
        with_partition_columns = landings.selectExpr(
            "*",
            f"date_from_unix_date(int(ts DIV {DAY})) AS landing_date",
            f"int(ts % {DAY} DIV {HOUR}) AS landing_hour",
        )
        # Rebalance to write small hourly partitions as one file and split large ones across tasks.
        self.archive.append(
            with_partition_columns.hint("rebalance", "landing_date", "landing_hour"),
            label,
        )

    def summary(self) -> DataFrame:
        """Return the landing count, distinct bee count and time range for each archived hour."""
        return (
            self.archive.read()
            .groupBy("landing_date", "landing_hour")
            .agg(
                count("*").alias("landing_count"),
                count_distinct("bee_id").alias("bee_count"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )


def archive_landing_topic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive the landing topic as typed rows by date and hour for replays and backfills, and return a summary."""
    archiver = Archiver(new_folder(spark, "archive"), settings)
    archiver.run(stream_table(spark, data_dir, "landing_messages"))
    return archiver.summary()


class FileLoader(StreamJob):
    """Loads lines of the form ``bee_id,ts,x,y`` into ``table``, and invalid ones unchanged into ``quarantine``."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.table = StoredTable(
            folder / "table", f"{_LANDING_SCHEMA}, square_id {settings.square_type}"
        )
        self.quarantine = StoredTable(
            folder / "quarantine", "file string, line string, reason string"
        )

    def lines_in(self, path: str) -> DataFrame:
        """Stream lines from a folder of headerless text files. A CSV reader would unquote, trim and skip blank lines."""
        spark = self.folder.spark
        lines = create_file_stream_reader(spark, get_max_batch_bytes(spark)).text(path)
        return lines.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "value AS line",
        )

    def load(self, path: str) -> None:
        """Load the files under ``path`` that this loader hasn't loaded before."""
        self.run(self.lines_in(path))

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def write_batch(self, batch: DataFrame, label: str) -> None:
        decoded = decode_landings(
            _restore_byte_order_marks(batch), self.settings, text="line"
        ).withColumns(
            {
                column: when(col("reason").isNotNull(), col(column))
                for column in ("file", "line")
            }
        )
        with cached(decoded):
            self.table.append(filter_accepted(decoded), label)
            self.quarantine.append(filter_rejected(decoded), label)

    def summary(self) -> DataFrame:
        """Return the line and distinct bee counts per square, plus the number of invalid lines, if any."""
        invalid = self.quarantine.read().select(lit(INVALID_LINES), lit(None))
        return (
            self.table.read()
            .select("square_id", "bee_id")
            .union(invalid)
            .groupBy("square_id")
            .agg(
                count("*").alias("line_count"),
                count_distinct("bee_id").alias("bee_count"),
            )
        )


def _restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the BOM (U+FEFF) the text reader strips from a file's first line, since it is part of the id on other lines.

    Reads the first bytes of each file in the batch on the driver, where Spark already holds the file names.
    """
    lines_with_id = lines.withColumn("number", monotonically_increasing_id())
    first_line_ids = dict(
        lines_with_id.filter("block = 0").groupBy("file").agg(F.min("number")).collect()
    )

    def has_bom(file_path: str) -> bool:
        return Folder(lines.sparkSession, unquote(file_path)).starts_with(
            _BYTE_ORDER_MARK.encode()
        )

    with ThreadPoolExecutor() as pool:
        bom_line_ids = list(
            compress(first_line_ids.values(), pool.map(has_bom, first_line_ids))
        )
    line = when(
        col("number").isin(bom_line_ids), concat(lit(_BYTE_ORDER_MARK), "line")
    ).otherwise(col("line"))
    return lines_with_id.select("file", line.alias("line"))


class SignalDeduplicator(StreamJob):
    """Appends the first arrival of each signal to ``signals``. Expects landings in arrival order.

    Duplicates can arrive at any time, so state is retained indefinitely unless ``horizon`` is set; see
    ``with_event_time``.
    """

    output_mode = "update"

    def __init__(
        self, folder: Folder, settings: Settings = DEFAULTS, horizon: int | None = None
    ):
        super().__init__(folder, settings)
        self._horizon = horizon
        self.signals = StoredTable(
            folder / "signals", f"{_LANDING_SCHEMA}, landing_id bigint"
        )

    def prepare(self, landings: DataFrame) -> DataFrame:
        events = with_event_time(
            usable_landings(landings, self.settings), self._horizon
        )
        # The watermark is compared with the window end, so a signal exactly at the watermark is not late.
        dedup_keys = ["bee_id", window("landed_at", "1 second"), "x", "y"]
        first_arrivals = deduplicate_stream(
            events, dedup_keys, F.min("landing_id").alias("landing_id")
        )
        return first_arrivals.withColumn("ts", unix_seconds("window.start"))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.signals.append(batch, label)


def stream_dedup_landings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate sensor signals in the landing stream so that each landing is emitted once."""
    job = SignalDeduplicator(new_folder(spark, "signals"), settings)
    job.replay(data_dir, "landings")
    return job.signals.read()
