"""Open-window state, and jobs that emit closed windows or flush the open window on shutdown."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meadowgrid.folders import Folder
from meadowgrid.functions.windows import window_start
from meadowgrid.operators.landings import (
    count_landings,
    expand_grids,
    grid_map,
    usable_landings,
)
from meadowgrid.operators.lateness import filter_on_time_landings
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sinks.tables import StoredTable, new_batch_label
from meadowgrid.sources.replay import by_landing_id
from meadowgrid.sources.tables import stream_table
from meadowgrid.streaming.job import OrderedJob, StreamJob
from meadowgrid.streaming.windows import counts_schema
from meadowgrid.workspace import materialize, new_folder

_AS_COUNTS = ("window_start", "explode(grid) AS (square_id, landing_count)")


class OpenWindow:
    """Persists the counts of the latest window seen so far as a single row."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        self._settings = settings
        self._stored = StoredTable(
            folder, f"window_start bigint, grid map<{settings.square_type}, bigint>"
        )

    def advance(self, counts: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Merge a batch's counts with the stored state and return the closed grids and the open grid.

        Counts for windows older than the stored one are ignored. State is not updated until ``store`` is called.
        """
        state = self._stored.read(before=label)
        stored_window = state.select("window_start").first()
        grids = materialize(
            (
                counts.filter(col("window_start") >= stored_window.window_start)
                if stored_window
                else counts
            )
            .union(state.selectExpr(*_AS_COUNTS))
            .groupBy("window_start", "square_id")
            .agg(F.sum("landing_count").alias("landing_count"))
            .groupBy("window_start")
            .agg(grid_map().alias("grid"))
        )
        latest_start = lit(grids.agg(F.max("window_start")).first()[0])
        return grids.filter(col("window_start") < latest_start), grids.filter(
            col("window_start") == latest_start
        )

    def store(self, open_grid: DataFrame, label: str) -> None:
        self._stored.replace(open_grid, label)

    def add(self, landings: DataFrame, label: str) -> None:
        """Update the state from only the batch's latest window, for jobs that don't need closed windows."""
        latest_start = landings.agg(F.max(window_start(self._settings))).first()[0]
        counts = count_landings(
            landings.filter(col("ts") >= lit(latest_start)), self._settings
        )
        self.store(self.advance(counts, label)[1], label)

    def grid(self) -> DataFrame:
        """Return the count for every square, including zeros. Empty until the first landing arrives."""
        return expand_grids(self._stored.read(), self._settings)


class ClosedWindows(OrderedJob):
    """Appends a window's final counts to ``counts`` as soon as a landing for a later window arrives.

    Late landings for a closed window are dropped. Lateness is evaluated per record, so unlike with a
    watermark the result does not depend on batch boundaries.
    """

    order = by_landing_id

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.counts = StoredTable(folder / "counts", counts_schema(settings))
        self._open_window = OpenWindow(folder / "open-window", settings)

    def prepare(self, landings: DataFrame) -> DataFrame:
        return usable_landings(landings, self.settings).select(
            "landing_id", "ts", "square_id"
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        counts = count_landings(
            filter_on_time_landings(batch, self.settings), self.settings
        )
        closed_grids, open_grid = self._open_window.advance(counts, label)
        self.counts.append(closed_grids.selectExpr(*_AS_COUNTS), label)
        self._open_window.store(open_grid, label)


def closed_window_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit each window's final counts once, soon after event time passes the window end."""
    job = ClosedWindows(new_folder(spark, "closed-windows"), settings)
    job.replay(data_dir, "landings")
    return job.counts.read()


class FinalFlush(StreamJob):
    """Tracks the open window of a landing stream and writes its grid to ``grids`` on shutdown."""

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.open_window = OpenWindow(folder / "open-window", settings)
        self.grids = StoredTable(folder / "grids", counts_schema(settings))

    def prepare(self, landings: DataFrame) -> DataFrame:
        return usable_landings(landings, self.settings).select("ts", "square_id")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self.open_window.add(batch, label)

    def flush(self) -> None:
        """Write the open window's grid, overwriting the provisional result of any earlier flush."""
        self.grids.replace(self.open_window.grid(), new_batch_label())


def final_flush(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flush the open window's full grid on shutdown so that its landings aren't lost."""
    job = FinalFlush(new_folder(spark, "final-flush"), settings)
    job.run(stream_table(spark, data_dir, "landings"))
    job.flush()
    return job.grids.read()
