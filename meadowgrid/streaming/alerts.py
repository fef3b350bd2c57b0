"""Streaming alerts that identify the landing that made a bee a traveller, and post-alert activity."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    current_timestamp,
    explode,
    expr,
    lit,
    min_by,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meadowgrid.folders import Folder
from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.functions.windows import round_down
from meadowgrid.operators.landings import qualifying_visit, usable_landings
from meadowgrid.operators.messages import filter_accepted, decode_alerts
from meadowgrid.operators.skew import salted_join
from meadowgrid.settings import DEFAULTS, MINUTE, QUARTER_HOUR, Settings
from meadowgrid.sinks.tables import StoredTable
from meadowgrid.sources.schemas import MESSAGE_ID
from meadowgrid.sources.tables import stream_table
from meadowgrid.streaming.deliveries import TopicJob
from meadowgrid.streaming.job import StreamJob
from meadowgrid.streaming.state import (
    UpsertJob,
    FoldJob,
    deduplicate_stream,
    fold_by_bee,
)
from meadowgrid.workspace import new_folder


class FirstAlerts(StreamJob):
    """Appends to ``alerts`` the landing at which each bee exceeded the limit. Expects landings in arrival order."""

    output_mode = "update"
    chains_state = True

    def __init__(self, folder: Folder, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        self.alerts = StoredTable(
            folder / "alerts",
            f"bee_id string, landing_id bigint, ts bigint, square_id {settings.square_type}, square_count bigint",
        )

    def prepare(self, landings: DataFrame) -> DataFrame:
        first_visits = deduplicate_stream(
            usable_landings(landings, self.settings),
            ["bee_id", "square_id"],
            F.min("landing_id").alias("landing_id"),
            min_by("ts", "landing_id").alias("ts"),
        )
        visits = collect_list(struct("landing_id", "ts", "square_id", "batch_time"))
        return (
            first_visits.groupBy("bee_id")
            .agg(qualifying_visit(visits, self.settings).alias("visit"))
            .where(col("visit.batch_time") == current_timestamp())
            .select(
                "bee_id",
                "visit.*",
                lit(self.settings.square_limit + 1).alias("square_count"),
            )
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.alerts.append(batch_df, label)


def traveller_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one alert per traveller, with the landing at which it exceeded the square limit."""
    job = FirstAlerts(new_folder(spark, "alerts"), settings)
    job.replay(data_dir, "landings")
    return job.alerts.read()


class ExpiringAlerts(FoldJob):
    """Sessionized ``FirstAlerts``: a bee's squares reset after an event-time gap of over ``silence`` seconds.

    The state store holds only a bee's current session: its start, latest timestamp and first distinct squares.
    """

    def __init__(
        self, folder: Folder, settings: Settings = DEFAULTS, silence: int = QUARTER_HOUR
    ):
        super().__init__(folder, settings, silence=silence)
        self._rules = {"silence": silence, "limit": settings.square_limit}
        self._alert = f"spell_start bigint, landing_id bigint, ts bigint, square_id {settings.square_type}"
        self.alerts = StoredTable(folder / "alerts", f"bee_id string, {self._alert}")

    def prepare(self, landings: DataFrame) -> DataFrame:
        return fold_by_bee(
            usable_landings(landings, self.settings).select(
                "bee_id", "landing_id", "ts", "square_id"
            ),
            ["landing_id"],
            partial(_sessionize_first_visits, **self._rules),
            partial(_update_session_state, **self._rules),
            "spell_start bigint, clock bigint, squares array<bigint>",
            self._alert,
            self.shard_count(),
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.alerts.append(batch_df, label)


def _sessionize_first_visits(
    landings: pd.DataFrame, silence: int, limit: int
) -> pd.DataFrame:
    """Return each session's first visits in a chunk, ignoring earlier landings, which can only merge sessions."""
    prev_max_ts = landings.groupby("bee")["ts"].cummax().shift()
    session_ids = (
        (landings["bee"].diff() != 0) | (landings["ts"] - prev_max_ts > silence)
    ).cumsum()
    visits = landings.assign(
        latest_ts=landings.groupby(session_ids)["ts"].transform("max"),
        spell=session_ids,
    )
    first_visits = (
        visits.drop_duplicates(["spell", "square_id"]).groupby("spell").head(limit + 1)
    )
    return first_visits[["bee", "landing_id", "ts", "square_id", "latest_ts"]]


def _update_session_state(
    state: tuple | None, visits: list[list[int]], silence: int, limit: int
) -> tuple[tuple, list]:
    (session_start, max_ts, squares), alerts = state or (0, -silence - 1, []), []
    for landing_id, ts, square_id, latest_ts in visits:
        if ts - max_ts > silence:
            session_start, squares = ts, []
        max_ts = max(max_ts, latest_ts)
        if len(squares) <= limit and square_id not in squares:
            squares = [*squares, square_id]
            if len(squares) > limit:
                alerts.append((session_start, landing_id, ts, square_id))
    return (session_start, max_ts, squares), alerts


def stream_expiring_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect travellers per session: a bee can trigger another alert after 15 minutes of inactivity."""
    job = ExpiringAlerts(new_folder(spark, "expiring-alerts"), settings)
    job.replay(data_dir, "landings")
    return job.alerts.read()


def _decode_alerts_with_ts(traveller_messages: DataFrame) -> DataFrame:
    alerts = filter_accepted(decode_alerts(traveller_messages))
    return alerts.select(
        *MESSAGE_ID, "bee_id", unix_seconds("logged_at").alias("alert_ts")
    )


class _AlertLog(TopicJob):
    """Appends each alert from the traveller topic to ``alerts`` exactly once."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = (
            "msg_partition bigint, msg_offset bigint, bee_id string, alert_ts bigint"
        )
        self.alerts = StoredTable(folder / "alerts", schema)

    def prepare(self, traveller_messages: DataFrame) -> DataFrame:
        return _decode_alerts_with_ts(traveller_messages)

    def write_messages(self, messages: DataFrame, label: str) -> None:
        self.alerts.append(messages, label)


class AlertFollowups(UpsertJob):
    """Tracks landings and squares in the ``span`` seconds after an alert, per bee and alert timestamp.

    A stream-stream join would need a watermark, which drops late rows, and would pair every alert from
    a noisy sensor with each of its landings. Instead, the state store holds aggregates per bee and
    second, grouped by period, and a batch updates only the affected periods. An alert's follow-up window
    overlaps its own period and the next, and ``table`` stores the partial result for each.
    """

    schema = "bee_id string, alert_ts bigint, period bigint, landing_count bigint, squares array<{square}>"
    keys = ("bee_id", "alert_ts", "period")
    chains_state = True

    def __init__(
        self, folder: Folder, settings: Settings = DEFAULTS, span: int = MINUTE
    ):
        # Record the period so that an existing directory whose table isn't keyed by period is rejected.
        super().__init__(folder, settings, span=span, period=span)
        self._span = span
        self._log = _AlertLog(folder / "log")

    def start(
        self, alerts: DataFrame, landings: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return super().start(alerts, landings, every=every) + self._log.start(
            alerts, every=every
        )

    def followups(self) -> DataFrame:
        """Return each alert with the landing count and distinct square count of its follow-up window."""
        periods = self.table.read()
        join_keys = ["bee_id", "alert_ts"]
        totals = periods.groupBy(*join_keys).agg(
            F.sum("landing_count").alias("landing_count"),
            expr(
                "bigint(size(array_distinct(flatten(collect_list(squares))))) AS squares_after"
            ),
        )
        joined_df = salted_join(self._log.alerts.read(), totals, join_keys, MESSAGE_ID)
        return joined_df.select(*MESSAGE_ID, "bee_id", "landing_count", "squares_after")

    def prepare(self, traveller_messages: DataFrame, landings: DataFrame) -> DataFrame:
        square_sets = SquareSets.on(self.settings)
        # Alerts are represented as rows with a null square_id.
        alerts = _decode_alerts_with_ts(traveller_messages).selectExpr(
            "bee_id", "alert_ts", "NULL"
        )
        per_second_totals = (
            usable_landings(landings, self.settings)
            .select("bee_id", "ts", "square_id")
            .union(alerts)
            .groupBy("bee_id", "ts")
            .agg(
                count("square_id").alias("landings"),
                expr(f"{square_sets.collect('square_id')} AS squares"),
                expr("bool_or(square_id IS NULL) AS has_alert"),
            )
        )
        # Replicate alerts into the next period, since there are far fewer alerts than landings.
        period_start = round_down("ts", self._span)
        alert_periods = when(
            col("has_alert"), array(period_start, period_start + self._span)
        )
        periods = (
            per_second_totals.withColumn(
                "period", explode(alert_periods.otherwise(array(period_start)))
            )
            .groupBy("bee_id", "period")
            .agg(
                expr("collect_set(if(has_alert, ts, NULL)) AS alert_times"),
                expr(
                    "collect_set(if(ts >= period, struct(ts, landings, squares), NULL)) AS totals"
                ),
            )
        )
        is_latest = "get(totals, place + 1).ts IS DISTINCT FROM total.ts"
        is_in_window = f"total.ts > alert_ts AND total.ts <= alert_ts + {self._span}"
        squares_expr = f"flatten(transform(following, total -> {square_sets.to_array('total.squares')}))"
        return (
            periods.where("size(alert_times) > 0")
            .selectExpr(
                "bee_id", "period", "alert_times", "sort_array(totals) AS totals"
            )
            .selectExpr(
                "bee_id", "period", "totals", "explode(alert_times) AS alert_ts"
            )
            .selectExpr(
                "*",
                f"filter(totals, (total, place) -> {is_in_window} AND {is_latest}) AS following",
            )
            .selectExpr(
                *self.keys,
                "aggregate(following.landings, 0L, (sum, landings) -> sum + landings) AS landing_count",
                f"array_distinct({squares_expr}) AS squares",
            )
            .where("alert_ts >= period OR landing_count > 0")
        )


def stream_alert_followups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate the alert and landing streams to report a bee's activity in the minute after each alert."""
    job = AlertFollowups(new_folder(spark, "followups"), settings)
    job.run(
        stream_table(spark, data_dir, "traveller_messages"),
        stream_table(spark, data_dir, "landings"),
    )
    return job.followups()
