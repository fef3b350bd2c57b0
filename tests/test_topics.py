"""Tests for folder-backed topics, and for Kafka topics using a mocked connector."""

from unittest.mock import MagicMock, PropertyMock, patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from meadowgrid.plans.count_topic import assemble_grids, recover_windows
from meadowgrid.plans.topics import backfill_count_topic
from meadowgrid.sources.schemas import COUNT_MESSAGES_SCHEMA, TEXT_MESSAGES_SCHEMA
from meadowgrid.sources.topics import FolderTopic, Topic, open_topic
from tests.comparing import collect_sorted_rows
from tests.made_up import from_epoch_seconds, make_df, make_valid_landings

ADDRESS = "kafka://broker.invalid:9092/counts?maxOffsetsPerTrigger=5"


def make_fluent_mock() -> MagicMock:
    """Return a mock reader or writer with chainable configuration methods."""
    builder = MagicMock()
    for method in (builder.format, builder.options, builder.mode):
        method.return_value = builder
    return builder


def capture_kafka_write(
    topic: Topic, messages_df: DataFrame
) -> tuple[MagicMock, DataFrame]:
    """Publish messages through a mock writer and return the writer and the DataFrame it received."""
    writer, written_dfs = make_fluent_mock(), []
    with patch.object(
        type(messages_df),
        "write",
        property(lambda df: written_dfs.append(df) or writer),
    ):
        topic.publish(messages_df, "label")
    return writer, written_dfs[0]


def test_folder_topic_assigns_increasing_offsets_across_batches(spark, folder):
    topic = FolderTopic(folder, TEXT_MESSAGES_SCHEMA)
    for label in ("a", "b", "b"):
        topic.publish(
            spark.range(0, 50, 1, 3).selectExpr(
                f"'{label}' AS msg_key", "string(id) AS msg_value"
            ),
            label,
        )
    rows = collect_sorted_rows(
        topic.read().select("msg_offset", "msg_partition", "msg_key")
    )
    assert len({row[:2] for row in rows}) == 100
    assert [row[2] for row in rows] == ["a"] * 50 + ["b"] * 50


def test_published_counts_can_be_assembled_into_grids(spark, folder):
    topic = FolderTopic(folder, COUNT_MESSAGES_SCHEMA)
    backfill_count_topic(
        make_valid_landings(spark, [("a", 7, 1, 0), ("a", 1, 0, 0), ("b", 1, 0, 0)]),
        topic,
    )
    assert collect_sorted_rows(assemble_grids(topic.read())) == [
        (from_epoch_seconds(3), 100, True, 2, "2,0" + ",0" * 98),
        (from_epoch_seconds(9), 100, True, 1, "0,1" + ",0" * 98),
    ]


def test_kafka_round_trip_preserves_window_metadata(spark):
    rows = [(3, "closing", "7", "2"), (6, "snapshot", None, "é")]
    messages_df = make_df(
        spark,
        "window_start bigint, kind string, msg_key string, msg_value string",
        rows,
    )
    writer, records_df = capture_kafka_write(
        open_topic(spark, ADDRESS + "&partitions=5", COUNT_MESSAGES_SCHEMA), messages_df
    )
    writer.format.assert_called_once_with("kafka")
    assert (
        writer.options.call_args.kwargs.items()
        >= {"topic": "counts", "kafka.acks": "all"}.items()
    )
    assert records_df.schema.simpleString() == (
        "struct<key:binary,value:binary,headers:array<struct<key:string,value:binary>>,partition:int>"
    )

    reader = make_fluent_mock()
    metadata_exprs = ["4 partition", "9L offset", "timestamp_seconds(1) timestamp"]
    reader.load.return_value = records_df.selectExpr(
        "key", "value", "headers", *metadata_exprs
    )
    with patch.object(type(spark), "readStream", PropertyMock(return_value=reader)):
        received_df = open_topic(spark, ADDRESS, COUNT_MESSAGES_SCHEMA).stream()
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "counts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
        "includeHeaders": True,
    }
    assert collect_sorted_rows(received_df) == [
        (4, 9, from_epoch_seconds(1), None, "é", 6, "snapshot"),
        (4, 9, from_epoch_seconds(1), "7", "2", 3, "closing"),
    ]


@pytest.mark.parametrize(
    ("option", "partitions"), [("&partitions=3", {0, 1, 2}), ("&partitions=1", {0})]
)
def test_each_kafka_partition_is_written_in_order_by_one_task(
    spark, option, partitions
):
    descending_df = spark.range(200, 0, -1, numPartitions=5)
    messages_df = descending_df.selectExpr(
        "id AS msg_offset", "string(NULL) AS msg_key", "string(id) AS msg_value"
    )
    _, records_df = capture_kafka_write(
        open_topic(spark, ADDRESS + option, TEXT_MESSAGES_SCHEMA), messages_df
    )
    sent_pdf = records_df.selectExpr(
        "partition", "spark_partition_id() AS task", "int(string(value)) AS number"
    ).toPandas()
    assert (
        set(sent_pdf.partition) == partitions
        and len(sent_pdf) == 200
        and sent_pdf.task.nunique() == len(partitions)
    )
    for _, partition_pdf in sent_pdf.groupby("partition"):
        assert (
            partition_pdf.task.nunique() == 1
            and partition_pdf.number.is_monotonic_increasing
        )


@pytest.mark.parametrize("key", ["string(NULL)", "string(nullif(id, 7))"])
def test_null_keys_require_kafka_partition_count(spark, key):
    messages_df = spark.range(20).selectExpr(
        f"{key} AS msg_key", "string(id) AS msg_value"
    )
    _, records_df = capture_kafka_write(
        open_topic(spark, ADDRESS, TEXT_MESSAGES_SCHEMA), messages_df
    )
    with pytest.raises(SparkRuntimeException, match="partitions=N"):
        records_df.collect()


def test_each_key_uses_kafka_partitioner_and_is_written_in_order_by_one_task(spark):
    descending_df = spark.range(200, 0, -1, numPartitions=5)
    messages_df = descending_df.selectExpr(
        "id AS msg_offset", "string(id % 7) AS msg_key", "string(id) AS msg_value"
    )
    _, records_df = capture_kafka_write(
        open_topic(spark, ADDRESS, TEXT_MESSAGES_SCHEMA), messages_df
    )
    sent_pdf = records_df.selectExpr(
        "partition", "spark_partition_id() AS task", "int(string(value)) AS number"
    ).toPandas()
    assert len(sent_pdf) == 200 and sent_pdf.partition.isna().all()
    for _, key_pdf in sent_pdf.groupby(sent_pdf.number % 7):
        assert key_pdf.task.nunique() == 1 and key_pdf.number.is_monotonic_increasing


def test_kafka_stream_limits_offsets_per_trigger_by_default(spark, configure):
    configure("spark.meadowgrid.batchBytes", 1200)
    reader = make_fluent_mock()
    with patch.object(type(spark), "readStream", PropertyMock(return_value=reader)):
        open_topic(
            spark, "kafka://broker.invalid:9092/events", TEXT_MESSAGES_SCHEMA
        ).stream()
    assert reader.options.call_args.kwargs["maxOffsetsPerTrigger"] == "100"


def test_kafka_url_requires_topic(spark):
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://broker.invalid:9092", TEXT_MESSAGES_SCHEMA)


def run_window_recovery(spark, flushes) -> list[tuple]:
    """Recover windows from ``(time, count of square 0, count of square 1, ...)`` tuples; None marks a lost message."""
    cells = [
        (ts, square_id, count)
        for ts, *counts in flushes
        for square_id, count in enumerate(counts)
        if count is not None
    ]
    rows = [
        (0, offset, from_epoch_seconds(ts), str(square_id), str(count))
        for offset, (ts, square_id, count) in enumerate(cells)
    ]
    return collect_sorted_rows(
        recover_windows(make_df(spark, TEXT_MESSAGES_SCHEMA, rows * 2)).drop(
            "logged_at"
        )
    )


def test_window_alignment_is_inferred_from_resets_and_extrapolated_without_them(spark):
    before_reset = [(101.0, 2, 0), (102.0, 3, 1)]
    after_reset = [
        (103.0, 0, 0),
        (104.0, 0, 0),
        (105.0, 0, 0),
        (106.0, 0, 1),
        (107.0, 1, 1),
        (108.0, 1, None),
    ]
    assert run_window_recovery(spark, before_reset + after_reset) == [
        (100, 0, 3, True),
        (100, 1, 1, True),
        (103, 0, 0, True),
        (103, 1, 0, True),
        (106, 0, 1, True),
        (106, 1, 1, False),
    ]


def test_closing_flush_is_assigned_to_window_it_closes(spark):
    flushes = [
        (9.5, 9),
        (10.5, 1),
        (11.5, 2),
        (12.5, 3),
        (13.02, 4),
        (13.5, 1),
        (14.5, 1),
        (15.5, 2),
    ]
    assert run_window_recovery(spark, flushes) == [
        (7, 0, 9, True),
        (10, 0, 4, True),
        (13, 0, 2, True),
    ]


def test_duplicate_flush_is_not_a_reset_and_restart_realigns_windows(spark):
    before_restart = [(8.0, 9), (9.0, 1), (9.0, 2), (10.0, 1), (11.0, 3)]
    after_restart = [(50.0, 1), (51.0, 5), (52.0, 0), (53.0, 0), (54.0, 1)]
    assert run_window_recovery(spark, before_restart + after_restart) == [
        (6, 0, 9, True),
        (9, 0, 3, True),
        (49, 0, 5, True),
        (52, 0, 1, True),
    ]


def test_single_outlier_count_is_not_a_reset(spark):
    flushes = [(8.0, *[5] * 6), (9.0, 2, *[1] * 5), (10.0, *[1] * 6), (11.0, *[2] * 6)]
    assert {row[0] for row in run_window_recovery(spark, flushes)} == {6, 9}
