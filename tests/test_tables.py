"""Tests for stored tables and intermediate result storage."""

import random
from pathlib import Path

import pytest

from meadowgrid.folders import Folder
from meadowgrid.plans.consumers import ConsumerGroups
from meadowgrid.sinks import tables
from meadowgrid.sinks.tables import KeyedTable, PartitionedTable, StoredTable
from meadowgrid.sources.schemas import COMMITS_SCHEMA, TEXT_MESSAGES_SCHEMA
from meadowgrid.streaming.deliveries import ProcessedOffsets
from meadowgrid.workspace import intermediate_scope, keeps_only_result, materialize
from tests.comparing import collect_sorted_rows
from tests.made_up import make_messages, from_epoch_seconds, make_df

SCHEMA = "key bigint, value bigint"


def test_writes_are_idempotent_per_label(spark, folder):
    table = StoredTable(folder, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(make_df(spark, SCHEMA, [(1, 1)]), "a")
    table.append(make_df(spark, SCHEMA, [(2, 2)]), "b")
    table.append(make_df(spark, SCHEMA, [(2, 2)]), "b")
    table.replace(make_df(spark, SCHEMA, [(3, 3)]), "c")
    assert collect_sorted_rows(table.read(before="c")) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(table.read()) == [(3, 3)]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(folder, SCHEMA)
    table.append(make_df(spark, SCHEMA, [(1, 1)]), "a")
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(100).selectExpr(
                "id AS key", "if(id < 99, id, raise_error('broken row')) value"
            ),
            "b",
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_rejects_folder_with_unrelated_files(spark, folder, tmp_path):
    (tmp_path / "notes, old.txt").write_text("keep")
    assert folder.names() == ["notes, old.txt"]
    with pytest.raises(ValueError, match="don't belong"):
        StoredTable(folder, SCHEMA).replace(make_df(spark, SCHEMA, []), "a")


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, folder):
    rng, expected = random.Random(2), {}
    table = KeyedTable(folder, SCHEMA, ["key"], most_versions=3)
    for batch_id in range(11):
        keys = rng.sample(range(8), 5)
        upserts, deleted_keys = [
            (key, rng.choice([None, batch_id])) for key in keys[:3]
        ], keys[3:]
        table.upsert(
            make_df(spark, SCHEMA, upserts),
            str(batch_id),
            deleted=make_df(spark, "key bigint", zip(deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | dict(upserts)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())


def test_accumulate_skips_replayed_batch(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"])
    for label, rows in [
        ("a", [(1, 1), (2, 2)]),
        ("b", [(2, 10), (3, 10)]),
        ("b", [(2, 10), (3, 10)]),
    ]:
        table.accumulate(make_df(spark, SCHEMA, rows), label, value="sum(value)")
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 12), (3, 10)]


def test_retention_expires_only_versions_from_current_run(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "_RETAINED_VERSIONS", 1)
    StoredTable(folder, SCHEMA).replace(make_df(spark, SCHEMA, [(0, 0)]), "earlier-run")
    table = StoredTable(folder, SCHEMA)
    for batch_id in range(1, 6):
        table.replace(make_df(spark, SCHEMA, [(batch_id, batch_id)]), str(batch_id))
    assert [name.split(".")[-1] for name in (folder / "0").names()] == [
        "earlier-run",
        "3",
        "4",
        "5",
    ]


def test_write_lists_only_recent_versions_of_long_history(
    spark, folder, tmp_path, monkeypatch
):
    for number in range(5000):
        (tmp_path / tables._Version(number, number, f"old-{number}").path).mkdir(
            parents=True
        )
    original_names, listings = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listings.append(original_names(self)) or listings[-1],
    )
    table = StoredTable(folder, SCHEMA)
    table.append(make_df(spark, SCHEMA, [(1, 1)]), "new")
    assert sum(map(len, listings)) < 600
    table.append(make_df(spark, SCHEMA, [(2, 2)]), "old-4999")
    assert table.next_version() == 5001


def test_reads_span_version_directories_and_recent_versions_compact_separately(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "_SHELF_VERSIONS", 2)
    writer, reader = (
        KeyedTable(folder, SCHEMA, ["key"], zone="key", most_versions=2)
        for _ in range(2)
    )
    for batch_id in range(7):
        assert collect_sorted_rows(reader.read()) == [
            (key, key) for key in range(batch_id)
        ]
        writer.accumulate(
            make_df(spark, SCHEMA, [(batch_id, batch_id), (0, 0)][: batch_id + 1]),
            str(batch_id),
            value="sum(value)",
        )
    assert [(version.first, version.number) for version in reader._live_versions()] == [
        (6, 6),
        (4, 5),
        (0, 3),
    ]


def test_small_batch_scans_only_nearby_processed_offsets(spark, folder, configure):
    # Vectored reads bypass the file system's statistics.
    configure("parquet.hadoop.vectored.io.enabled", False)

    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    processed_offsets = ProcessedOffsets(folder)
    processed_offsets.record(
        spark.range(10**6).selectExpr("0L AS msg_partition", "64 * id AS msg_offset"),
        "history",
    )
    batch_df = make_df(
        spark,
        "msg_partition bigint, msg_offset bigint",
        [(0, 64), (0, 65), (0, 64 * 10**6)],
    )
    bytes_before = get_bytes_read()
    assert collect_sorted_rows(processed_offsets.not_yet_taken(batch_df, "next")) == [
        (0, 65),
        (0, 64 * 10**6),
    ]
    assert get_bytes_read() - bytes_before < folder.size_in_bytes() / 4


def test_retry_completes_interrupted_partitioned_append(spark, folder):
    table = PartitionedTable(folder, SCHEMA, ["key"])
    table.append(make_df(spark, SCHEMA, [(1, 1)]), "a")
    table.append(make_df(spark, SCHEMA, [(1, 1), (2, 2)]), "a")
    table.append(make_df(spark, SCHEMA, [(1, 3)]), "b")
    assert folder.names() == ["key=1", "key=2"]
    assert collect_sorted_rows(table.read()) == [(1, 1), (1, 3), (2, 2)]


def test_intermediates_persist_in_checkpoint_dir_until_scope_exits(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    with intermediate_scope():
        assert collect_sorted_rows(materialize(spark.range(2))) == [(0,), (1,)]
        assert len(list(Path(tmp_path).iterdir())) == 1
    assert list(Path(tmp_path).iterdir()) == []
    result_df = keeps_only_result(lambda: materialize(materialize(spark.range(2))))()
    assert (
        collect_sorted_rows(result_df) == [(0,), (1,)]
        and len(list(Path(tmp_path).iterdir())) == 1
    )


def test_consumer_groups_receive_messages_exactly_once_despite_crash(spark, folder):
    commits_df = make_df(
        spark,
        COMMITS_SCHEMA,
        [
            ("counter", 0, 2, from_epoch_seconds(1)),
            ("detector", 0, None, from_epoch_seconds(1)),
        ],
    )
    failing_groups = ConsumerGroups(folder)
    failing_groups.positions.upsert = None
    with pytest.raises(TypeError):
        failing_groups.catch_up(
            make_df(spark, TEXT_MESSAGES_SCHEMA, make_messages("abc") * 2), commits_df
        )
    groups = ConsumerGroups(folder)
    for _ in range(3):
        groups.catch_up(
            make_df(spark, TEXT_MESSAGES_SCHEMA, make_messages("abcd")), commits_df
        )
    delivered_rows = collect_sorted_rows(
        groups.deliveries.read().select("consumer_group", "msg_value")
    )
    assert delivered_rows == [("counter", value) for value in "cd"] + [
        ("detector", value) for value in "abcd"
    ]
    assert collect_sorted_rows(groups.positions.read()) == [
        ("counter", 0, 4, 0, 4),
        ("detector", 0, 4, 0, 4),
    ]
