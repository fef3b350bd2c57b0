"""Streaming jobs that track each bee's latest position and sessionize its landings into foraging bouts."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from meadowgrid.folders import Folder
from meadowgrid.operators.landings import usable_landings
from meadowgrid.operators.tracks import TRACK_ORDER
from meadowgrid.settings import DEFAULTS, MINUTE, QUARTER_HOUR, Settings
from meadowgrid.sinks.tables import KeyedTable
from meadowgrid.sources.tables import stream_table
from meadowgrid.streaming.state import UpsertJob, FoldJob, fold_by_bee
from meadowgrid.workspace import cached, new_folder

_BOUT_SCHEMA = (
    "first_ts bigint, last_ts bigint, landing_count bigint, square_count bigint"
)


class LastPositions(UpsertJob):
    """Maintains each bee's latest landing by event time. A late record never overwrites a newer position."""

    schema = "bee_id string, landing_id bigint, ts bigint, square_id {square}"
    keys = ("bee_id",)

    def prepare(self, landings: DataFrame) -> DataFrame:
        latest = F.max(struct(*TRACK_ORDER, "square_id")).alias("latest")
        return (
            usable_landings(landings, self.settings)
            .groupBy("bee_id")
            .agg(latest)
            .select("bee_id", "latest.*")
        )

    def positions(self, idle_timeout: int = QUARTER_HOUR) -> DataFrame:
        """Return positions with an ``is_silent`` flag, computed on read to avoid rewriting rows as time advances."""
        positions = self.table.read()
        return positions.withColumn(
            "is_silent", col("ts") < positions.agg(F.max("ts")).scalar() - idle_timeout
        )


def stream_last_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each bee's last known square and flag sensors that have been inactive for over 15 minutes."""
    job = LastPositions(new_folder(spark, "last-positions"), settings)
    job.run(stream_table(spark, data_dir, "landings"))
    return job.positions()


class ForagingBouts(FoldJob):
    """Sessionizes each bee's landings into bouts, splitting on gaps longer than ``longest_rest`` seconds.

    Spark's session windows don't support update mode and drop landings older than the watermark. This job
    keeps each bee's bouts in the state store instead, so a late landing can extend or merge them.
    """

    def __init__(
        self,
        folder: Folder,
        settings: Settings = DEFAULTS,
        longest_rest: int = 5 * MINUTE,
    ):
        super().__init__(folder, settings, longest_rest=longest_rest)
        self._longest_rest = longest_rest
        self.table = KeyedTable(
            folder / "table", f"bee_id string, {_BOUT_SCHEMA}", ["bee_id", "first_ts"]
        )

    def prepare(self, landings: DataFrame) -> DataFrame:
        return fold_by_bee(
            usable_landings(landings, self.settings).select(
                "bee_id", *TRACK_ORDER, "square_id"
            ),
            TRACK_ORDER,
            partial(_summarize_bouts_by_square, longest_rest=self._longest_rest),
            partial(_merge_bouts, longest_rest=self._longest_rest),
            "bouts array<array<bigint>>",
            _BOUT_SCHEMA,
            self.shard_count(),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            self.table.upsert(
                batch.where("landing_count > 0"),
                label,
                deleted=batch.where("landing_count = 0"),
            )

    def bouts(self) -> DataFrame:
        """Return all bouts, including those that are still open."""
        return self.table.read()


def _summarize_bouts_by_square(
    landings: pd.DataFrame, longest_rest: int
) -> pd.DataFrame:
    """Count a sorted partition's landings per bout and square, with each bout's first and last timestamps."""
    bout_ids = (
        (landings["bee"].diff() != 0) | (landings["ts"].diff() > longest_rest)
    ).cumsum()
    ts_by_bout = landings.groupby(bout_ids)["ts"]
    with_bounds = landings.assign(
        first_ts=ts_by_bout.transform("first"), last_ts=ts_by_bout.transform("last")
    )
    counts = with_bounds.groupby(
        ["bee", "first_ts", "last_ts", "square_id"], as_index=False
    ).size()
    return counts[["bee", "first_ts", "last_ts", "size", "square_id"]]


def _merge_bouts(
    state: tuple | None, parts: list[list[int]], longest_rest: int
) -> tuple[tuple, list]:
    """Merge partial bouts into a bee's state and return the new state and the changed rows.

    A bout is ``[first_ts, last_ts, landing_count, *square_ids]``. Superseded bouts are emitted as zeroed tombstones.
    """
    stored = {bout[0]: bout for bout in (state[0] if state else [])}
    merged = []
    for first_ts, last_ts, landing_count, *square_ids in sorted(
        [*stored.values(), *parts]
    ):
        if merged and first_ts - merged[-1][1] <= longest_rest:
            first_ts, prev_last_ts, prev_landing_count, *prev_square_ids = merged.pop()
            last_ts = max(last_ts, prev_last_ts)
            landing_count = landing_count + prev_landing_count
            square_ids += prev_square_ids
        merged.append([first_ts, last_ts, landing_count, *sorted(set(square_ids))])
    changed = [
        (*bout[:3], len(bout) - 3)
        for bout in merged
        if stored.pop(bout[0], None) != bout
    ]
    return (merged,), changed + [(first_ts, 0, 0, 0) for first_ts in stored]


def stream_foraging_bouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each bee's landings into foraging bouts, separated by gaps of more than five minutes."""
    job = ForagingBouts(new_folder(spark, "bouts"), settings)
    job.run(stream_table(spark, data_dir, "landings"))
    return job.bouts()
