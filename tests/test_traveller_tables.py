"""Tests for the Parquet and JDBC traveller tables. JDBC tests use in-memory Derby embedded in Spark's JVM."""

import uuid
from itertools import count

import pytest

from meadowgrid.folders import Folder
from meadowgrid.sinks.jdbc import JdbcTravellerTable
from meadowgrid.sinks.travellers import TravellerTable
from meadowgrid.sources.schemas import TRAVELLERS_SCHEMA
from meadowgrid.sources.tables import stream_table
from meadowgrid.streaming.saver import Saver
from tests.comparing import collect_sorted_rows
from tests.made_up import add_file, from_epoch_seconds, pack_count, make_df


@pytest.fixture
def database_table(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcTravellerTable(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["parquet", "jdbc"])
def table(request, folder):
    return (
        TravellerTable(folder / "table")
        if request.param == "parquet"
        else request.getfixturevalue("database_table")
    )


def alerts(spark, *rows):
    schema = "msg_partition bigint, msg_offset bigint, logged_at timestamp, bee_id string, square_count bigint"
    return make_df(
        spark,
        schema,
        reversed(
            [
                (0, offset, from_epoch_seconds(offset), *row)
                for offset, row in enumerate(rows)
            ]
        ),
    )


def test_append_continues_id_sequence_and_skips_replayed_batch(spark, table):
    assert collect_sorted_rows(table.read()) == []
    table.append(alerts(spark, ("b", 3), ("a'; --", 4)), "one")
    table.append(alerts(spark, ("b", 5)), "two")
    table.append(alerts(spark, ("b", 5)), "two")
    assert collect_sorted_rows(table.read()) == [
        (1, "b", 3),
        (2, "a'; --", 4),
        (3, "b", 5),
    ]


def test_insert_new_keeps_first_alert_per_new_bee(spark, table):
    table.append(alerts(spark, ("a", None)), "one")
    for label in ("two", "three"):
        table.insert_new(alerts(spark, ("a", 3), ("A", 7), ("A", 4)), label)
    assert collect_sorted_rows(table.read()) == [(1, "a", None), (2, "A", 7)]


def test_replace_resets_id_sequence(spark, table):
    table.append(alerts(spark, ("a", 3), ("b", 3)), "one")
    table.replace(alerts(spark, ("c", 4)), "two")
    assert collect_sorted_rows(table.read()) == [(1, "c", 4)]
    table.replace(alerts(spark), "three")
    assert collect_sorted_rows(table.read()) == []


@pytest.mark.parametrize("bee_id", [None, "x" * 256], ids=["missing", "too long"])
def test_constraint_violation_leaves_table_unchanged(spark, table, bee_id):
    table.append(alerts(spark, ("a", 3)), "one")
    with pytest.raises(Exception, match="(?i)bee_id|truncation"):
        table.replace(alerts(spark, ("b", 3), (bee_id, 3)), "two")
    assert collect_sorted_rows(table.read()) == [(1, "a", 3)]


def test_saver_skips_tombstones_and_quarantines_malformed_messages(
    spark, folder, table
):
    payloads = [
        ("a", pack_count(3)),
        ("a", None),
        ("", pack_count(4)),
        ("b", b"\x05"),
        ("a", pack_count(7)),
    ]
    add_file(
        folder.path,
        "traveller_messages",
        [
            (0, offset, from_epoch_seconds(offset), *payload)
            for offset, payload in enumerate(payloads)
        ]
        * 2,
    )
    saver = Saver(folder / "saver", table)
    saver.run(stream_table(spark, folder.path, "traveller_messages"))
    assert collect_sorted_rows(table.read()) == [(1, "a", 3), (2, "a", 7)]
    assert collect_sorted_rows(
        saver.quarantine.read().select("msg_offset", "reason")
    ) == [(2, "no_id"), (3, "bad_length")]


@pytest.mark.parametrize("renames", [1, 2])
def test_append_after_interrupted_replace_does_not_overwrite_rows(
    spark, folder, monkeypatch, renames
):
    table = TravellerTable(folder)
    original_move_to = Folder.move_to
    move_counter = count(1)
    table.append(alerts(spark, ("a", 3), ("b", 3), ("c", 3)), "one")

    def move_and_crash(self, target):
        original_move_to(self, target)
        if next(move_counter) == renames:
            raise ConnectionError("simulated crash")

    monkeypatch.setattr(Folder, "move_to", move_and_crash)
    with pytest.raises(ConnectionError):
        table.replace(alerts(spark, ("d", 3)), "two")
    rows_after_crash = collect_sorted_rows(table.read())
    TravellerTable(folder).append(alerts(spark, ("new", 3)), "three")
    assert collect_sorted_rows(table.read()) == [
        *rows_after_crash,
        (len(rows_after_crash) + 1, "new", 3),
    ]


def test_redelivery_does_not_truncate_table_and_mode_change_is_rejected(spark, folder):
    table = TravellerTable(folder / "table")
    for _ in range(2):
        add_file(
            folder.path,
            "traveller_messages",
            [(0, 0, from_epoch_seconds(0), "a", pack_count(3))],
        )
        Saver(folder, table, "replace").run(
            stream_table(spark, folder.path, "traveller_messages")
        )
        assert collect_sorted_rows(table.read()) == [(1, "a", 3)]
    with pytest.raises(ValueError, match="was begun with {'mode': 'replace'}"):
        Saver(folder, table, "append").run(
            stream_table(spark, folder.path, "traveller_messages")
        )


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, database_table):
    batch_df = alerts(spark, ("a", 3), ("a", 3))
    database_table.append(batch_df.union(batch_df), "one")
    assert collect_sorted_rows(database_table.read()) == [(1, "a", 3), (2, "a", 3)]


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain name"):
        JdbcTravellerTable(spark, "jdbc:derby:memory:unused", table="t; DROP TABLE u")


def test_deleted_ids_are_not_reused_and_counts_never_decrease(spark, folder):
    table = TravellerTable(folder)
    table.load(
        make_df(spark, TRAVELLERS_SCHEMA, [(1, "a", 5), (2, "b", None), (9, "a", 3)]),
        "copy",
    )
    table.keep_first_row_of_each_bee("tidy")
    for label in ("one", "two"):
        table.raise_counts(
            make_df(
                spark,
                "bee_id string, square_count bigint",
                [("a", 4), ("b", 4), ("c", 4)],
            ),
            label,
        )
        assert collect_sorted_rows(table.read()) == [
            (1, "a", 5),
            (2, "b", 4),
            (10, "c", 4),
        ]
