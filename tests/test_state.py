"""Tests for the Python input, shuffles and state of per-bee stateful jobs. All IDs and edge-case rows are synthetic."""

import json
import os

import pytest

from meadowgrid.settings import MAX_TS, Settings
from meadowgrid.sources.tables import stream_table
from meadowgrid.streaming.alerts import AlertFollowups, ExpiringAlerts
from meadowgrid.streaming.job import StreamJob, stopping
from meadowgrid.streaming.state import FoldJob, fold_by_bee
from meadowgrid.streaming.tracks import ForagingBouts
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    EDGE_CASE_IDS,
    add_file,
    make_log_rows,
    from_epoch_seconds,
    pack_count,
)

INVALID_LANDINGS = [
    (None, 1, 1, 1),
    ("", 1, 1, 1),
    ("a", None, 1, 1),
    ("a", -1, 1, 1),
    ("a", 1, None, 1),
    ("a", 1, 10, 0),
]


@pytest.fixture
def run_batch(spark, tmp_path):
    """Provide a function that appends input rows, runs a job, and returns its terminated stateful query."""

    def run(job: StreamJob, **tables: list[tuple]):
        for table, rows in tables.items():
            add_file(tmp_path / "data", table, rows)
        with stopping(
            job.start(
                *(
                    stream_table(spark, str(tmp_path / "data"), table)
                    for table in tables
                )
            )
        ) as queries:
            for query in queries:
                query.awaitTermination()
        return queries[0]

    return run


@pytest.fixture
def one_shard(folder):
    (folder / "shards").write_text("1")
    return folder


def get_query_plan(query, capsys) -> str:
    query.explain()
    return capsys.readouterr().out


def get_state_rows_updated(query) -> list[int]:
    return [operator.numRowsUpdated for operator in query.lastProgress.stateOperators]


def make_alert(offset: int, bee_id: str | None, seconds: float) -> tuple:
    return 0, offset, from_epoch_seconds(seconds), bee_id, pack_count(3)


def test_bouts_partition_by_shard_and_key_state_by_bee(one_shard, run_batch, capsys):
    job = ForagingBouts(one_shard)
    first_query = run_batch(
        job, landings=make_log_rows((f"bee-{number}", 0, 0, 0) for number in range(50))
    )
    assert "hashpartitioning(shard" in get_query_plan(
        first_query, capsys
    ) and get_state_rows_updated(first_query) == [50]
    second_query = run_batch(
        job,
        landings=make_log_rows([("bee-7", 300, 1, 0), ("new", 5, 0, 0)], first_id=50),
    )
    assert get_state_rows_updated(second_query) == [2]
    assert collect_sorted_rows(job.bouts().filter("last_ts > 0")) == [
        ("bee-7", 0, 300, 2, 2),
        ("new", 5, 5, 1, 1),
    ]


def test_shard_count_scales_with_shuffle_partitions_only_for_new_jobs(
    folder, run_batch, configure
):
    run_batch(
        ForagingBouts(folder / "old"),
        landings=make_log_rows((bee_id, 0, 0, 0) for bee_id in EDGE_CASE_IDS),
    )
    configure("spark.sql.shuffle.partitions", 37)
    job = ForagingBouts(folder / "old")
    assert ForagingBouts(folder / "new").shard_count() > job.shard_count()
    run_batch(
        job,
        landings=make_log_rows(
            ((bee_id, 9, 1, 0) for bee_id in EDGE_CASE_IDS), first_id=100
        ),
    )
    assert collect_sorted_rows(job.bouts()) == sorted(
        (bee_id, 0, 9, 2, 2) for bee_id in EDGE_CASE_IDS
    )


def test_preaggregation_and_state_update_share_python_worker_pool(folder, run_batch):
    def preaggregate(landings):
        return landings[["bee"]].assign(pool=os.getppid())

    def update_state(state, rows):
        return (0,), [(rows[0][0] == os.getppid(),)]

    class WorkerPoolCheckJob(FoldJob):
        def prepare(self, landings):
            return fold_by_bee(
                landings.select("bee_id", "ts"),
                ["ts"],
                preaggregate,
                update_state,
                "n int",
                "same boolean",
                1,
            )

        def write_batch(self, batch_df, label):
            self.rows = collect_sorted_rows(batch_df)

    job = WorkerPoolCheckJob(folder)
    run_batch(job, landings=make_log_rows([("a", 0, 0, 0)]))
    assert job.rows == [("a", True)]


def test_bouts_skip_invalid_landings_and_count_duplicates(one_shard, run_batch):
    job = ForagingBouts(one_shard)
    run_batch(job, landings=make_log_rows(INVALID_LANDINGS))
    assert collect_sorted_rows(job.bouts()) == []
    run_batch(
        job,
        landings=2
        * make_log_rows(
            [*INVALID_LANDINGS, ("a", 0, 0, 0), ("a", MAX_TS, 9, 9)], first_id=10
        ),
    )
    run_batch(job, landings=[])
    assert collect_sorted_rows(job.bouts()) == [
        ("a", 0, 0, 2, 1),
        ("a", MAX_TS, MAX_TS, 2, 1),
    ]


def test_expiring_alerts_shuffle_without_nested_arrays(spark, folder, tmp_path):
    add_file(tmp_path, "landings", [])
    stateful_df = ExpiringAlerts(folder).prepare(
        stream_table(spark, str(tmp_path), "landings")
    )
    shuffle_schema = (
        stateful_df._jdf.queryExecution()
        .analyzed()
        .children()
        .head()
        .schema()
        .catalogString()
    )
    assert "condensed:array<bigint>" in shuffle_schema


def test_sessions_in_one_shard_stay_independent_with_invalid_duplicate_and_late_landings(
    one_shard, run_batch
):
    job = ExpiringAlerts(one_shard)
    first_batch = [
        (bee_id, 1000, x, 0) for bee_id in ("a", "A", "idle") for x in (0, 1)
    ]
    run_batch(job, landings=2 * make_log_rows(INVALID_LANDINGS + first_batch))
    assert collect_sorted_rows(job.alerts.read()) == []
    second_batch = [
        ("a", 1900, 1, 0),
        ("a", 5, 2, 0),
        ("A", 1901, 2, 0),
        ("A", 1902, 3, 0),
        ("A", 1903, 0, 0),
    ]
    assert get_state_rows_updated(
        run_batch(job, landings=2 * make_log_rows(second_batch, first_id=100))
    ) == [2]
    assert collect_sorted_rows(job.alerts.read()) == [
        ("A", 1901, 104, 1903, 0),
        ("a", 1000, 101, 5, 2),
    ]


def test_followups_assign_landings_to_one_period_and_alerts_to_two(folder, run_batch):
    landings = make_log_rows((f"bee-{number}", 600, 0, 0) for number in range(20))
    query = run_batch(
        AlertFollowups(folder),
        traveller_messages=[make_alert(0, "a", 600)],
        landings=landings,
    )
    assert sorted(get_state_rows_updated(query)) == [20 + 1, 20 + 2]


@pytest.mark.parametrize("settings", [Settings(), Settings(grid_height=2**31 - 1)])
def test_followups_merge_both_periods_when_either_stream_is_late(
    folder, run_batch, settings
):
    job = AlertFollowups(folder, settings, span=10)
    alerts = [
        make_alert(0, "a", 15.9),
        make_alert(1, "a", 15),
        make_alert(2, None, 0),
        make_alert(3, "", 0),
        make_alert(4, "silent", 15),
    ]
    landings = [
        *INVALID_LANDINGS,
        ("a", 15, 5, 0),
        ("a", 16, 1, 0),
        ("a", 25, 1, 0),
        ("a", 26, 6, 0),
        ("a", 0, 7, 0),
    ]
    run_batch(job, traveller_messages=2 * alerts, landings=make_log_rows(landings))
    late_alerts = [
        alerts[0],
        make_alert(5, "a", 16),
        make_alert(6, "a", -0.5),
        make_alert(7, "a", 19),
    ]
    run_batch(
        job,
        traveller_messages=late_alerts,
        landings=2 * make_log_rows([("a", 16, 1, 0), ("a", 20, 2, 0)], 100),
    )
    followups_df = job.followups().select(
        "msg_offset", "landing_count", "squares_after"
    )
    assert collect_sorted_rows(followups_df) == [
        (0, 6, 2),
        (1, 6, 2),
        (4, 0, 0),
        (5, 4, 3),
        (6, 1, 1),
        (7, 4, 3),
    ]


def test_followups_reject_folder_missing_period_parameter(folder, run_batch):
    job = AlertFollowups(folder)
    saved_parameters = {
        name: value for name, value in job.parameters.items() if name != "period"
    }
    (folder / "parameters.json").write_text(json.dumps(saved_parameters))
    with pytest.raises(ValueError, match="new folder"):
        run_batch(job, traveller_messages=[], landings=[])
