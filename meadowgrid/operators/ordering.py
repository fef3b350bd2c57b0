"""Order-dependent computations that never sort a whole group in one task.

A window function sends each group to a single task. These operators split large groups into
consecutive blocks, apply the window within each block, and propagate a one-row summary between blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from meadowgrid.functions.windows import round_down
from meadowgrid.operators.skew import HOT_KEY_MIN_SAMPLES, max_sample_size, sample_rows
from meadowgrid.settings import DAY
from meadowgrid.workspace import materialize

AggregateName = Literal["sum", "min", "max"]

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def _merge_partial_aggregates(
    agg_name: AggregateName, preceding: Column, current: Column
) -> Column:
    """Merge two partial aggregates, either of which is null if it covers no rows."""
    if agg_name == "sum":
        return coalesce(preceding, lit(0)) + coalesce(current, lit(0))
    return (
        least(preceding, current) if agg_name == "min" else greatest(preceding, current)
    )


def with_running_aggregate(
    df: DataFrame,
    output_column: str,
    agg_name: AggregateName,
    value: Column | str,
    time_column: str,
    partition_by: Sequence[str] = (),
    inclusive: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """Add a running aggregate of ``value`` per group, ordered by ``time_column`` (descending if ``backwards``).

    Intended for input pre-aggregated to a few rows per group and second. Rows are partitioned by
    day, so a task processes either one day of rows or one summary row per day.
    """
    direction = desc if backwards else asc
    with_day = df.withColumn("day", round_down(time_column, DAY))
    prior_days_window = (
        Window.partitionBy(*partition_by)
        .orderBy(direction("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = (
        with_day.groupBy(*partition_by, "day")
        .agg(_AGGREGATE_FUNCTIONS[agg_name](value).alias("carried"))
        .select(
            struct(*partition_by, "day").alias("same_day"),
            _AGGREGATE_FUNCTIONS[agg_name]("carried").over(prior_days_window),
        )
        .toDF("same_day", "carried")
    )
    intraday_window = (
        Window.partitionBy(*partition_by, "day")
        .orderBy(direction(time_column))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        with_day.withColumn(
            output_column, _AGGREGATE_FUNCTIONS[agg_name](value).over(intraday_window)
        )
        # A struct join key is never null, so Spark adds no one-sided filter and both sides can reuse the shuffle of ``df``.
        .join(prior_aggregates, struct(*partition_by, "day") == col("same_day"), "left")
        .withColumn(
            output_column,
            _merge_partial_aggregates(agg_name, col("carried"), col(output_column)),
        )
        .drop("day", "same_day", "carried")
    )


def split_into_overlapping_blocks(
    df: DataFrame, position: str, width: int, reach: int
) -> DataFrame:
    """Split rows into blocks of ``width`` positions, each also including the preceding ``reach`` positions.

    Adds ``block``, the block's start position excluding the overlap. A computation with a lookback of
    at most ``reach``, which must not exceed ``width``, is correct for rows positioned at or after ``block``.
    """
    own_block = round_down(position, width)
    overlap_block = round_down(f"({position} + {reach})", width)
    return df.withColumn(
        "block",
        explode(
            when(own_block == overlap_block, array(own_block)).otherwise(
                array(own_block, overlap_block)
            )
        ),
    )


def _boundary_precedes_row_sql(order_by: Sequence[str], index: str) -> str:
    """Build a SQL predicate for whether the boundary at ``index`` sorts before the row, avoiding per-row struct allocation."""
    column, *tie_break_columns = order_by
    boundary = f"get(cuts_{column}, {index})"
    tie_break = (
        f" OR {boundary} = {column} AND {_boundary_precedes_row_sql(tie_break_columns, index)}"
        if tie_break_columns
        else ""
    )
    return f"({boundary} < {column}{tie_break})"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order_by``, with each hot key range-partitioned into blocks.

    Block boundaries are sampled from the group itself, so blocks are similar in size wherever the rows
    cluster, even within one second. The sample size bounds all broadcast data.
    """

    _pieces: DataFrame
    _key: str
    _order: Sequence[str]
    _visible: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str] = ()
    ) -> OrderedGroups:
        """Build groups from ``df``, which must be unique on ``order_by``. ``carry`` lists extra columns to lag."""
        lag_columns = [*order_by, *carry]
        boundaries = (
            sample_rows(df, [key, *lag_columns], order_by)
            .groupBy(key)
            .agg(sort_array(collect_list(struct(*lag_columns))).alias("cuts"))
            .filter(f"size(cuts) >= {HOT_KEY_MIN_SAMPLES}")
            .selectExpr(
                key, *(f"cuts.{column} AS cuts_{column}" for column in lag_columns)
            )
        )
        # Collect once; otherwise every plan branch that uses the blocks would resample the input.
        boundaries = df.sparkSession.createDataFrame(
            boundaries.toArrow(), boundaries.schema
        )
        blocks = df.join(broadcast(boundaries), key, "left").selectExpr(
            "*", f"cuts_{order_by[0]} IS NOT NULL AS is_cut", "0 AS piece"
        )
        # Binary search for the number of boundaries before each row, unrolled to stay in generated code.
        for bit in reversed(range(max_sample_size(df).bit_length())):
            is_past_boundary = _boundary_precedes_row_sql(
                order_by, f"piece + {2**bit - 1}"
            )
            blocks = blocks.withColumn(
                "piece", expr(f"piece + if(is_cut AND {is_past_boundary}, {2**bit}, 0)")
            )
        lower_bound_sql = ", ".join(
            f"get(cuts_{column}, piece - 1) AS cut_{column}" for column in lag_columns
        )
        # The generator stops optimizer rules from inlining the search steps, which has exponential cost.
        block_sql = f"inline(array(struct(piece, {lower_bound_sql})))"
        return cls(
            blocks.selectExpr(*df.columns, "is_cut", block_sql),
            key,
            order_by,
            lag_columns,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with any added columns, excluding the internal block columns."""
        return self._pieces.drop(
            "is_cut", "piece", *(f"cut_{column}" for column in self._visible)
        )

    def with_previous(self) -> OrderedGroups:
        """Add a lagged ``previous_NAME`` for each sort and ``carry`` column, null in a group's first row.

        A boundary is the last row of its block, so the next block gets its preceding row without a join.
        """
        block_window = self._same_piece()
        previous_columns = {
            f"previous_{column}": expr(f"lag({column}, 1, cut_{column})").over(
                block_window
            )
            for column in self._visible
        }
        return replace(self, _pieces=self._pieces.withColumns(previous_columns))

    def with_running(
        self,
        output_column: str,
        agg_name: AggregateName,
        value: Column | str,
        inclusive: bool = True,
    ) -> OrderedGroups:
        """Add a running aggregate of ``value`` per group, including the current row if ``inclusive``."""
        prior_blocks_window = (
            Window.partitionBy(self._key)
            .orderBy("piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_aggregates = (
            self._pieces.filter("is_cut")
            .groupBy(self._key, "piece")
            .agg(_AGGREGATE_FUNCTIONS[agg_name](value).alias("carried"))
            .withColumn(
                "carried",
                _AGGREGATE_FUNCTIONS[agg_name]("carried").over(prior_blocks_window),
            )
        )
        running_window = self._same_piece().rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )
        blocks = (
            self._pieces.withColumn(
                output_column,
                _AGGREGATE_FUNCTIONS[agg_name](value).over(running_window),
            )
            .join(broadcast(prior_aggregates), [self._key, "piece"], "left")
            .withColumn(
                output_column,
                _merge_partial_aggregates(agg_name, col("carried"), col(output_column)),
            )
        )
        return replace(self, _pieces=blocks.drop("carried"))

    def _same_piece(self) -> WindowSpec:
        return Window.partitionBy(self._key, "is_cut", "piece").orderBy(*self._order)


def with_serial_ids(
    df: DataFrame, order_by: Sequence[str], first_id: int = 1
) -> DataFrame:
    """Add a consecutive ``id`` starting at ``first_id``, sorted by ``order_by``, which must uniquely identify rows.

    Rows are sorted in parallel and numbered within each partition. Only one count per partition is
    collected, to compute the ID offsets.
    """
    numbered = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS task",
            "monotonically_increasing_id() - shiftleft(CAST(spark_partition_id() AS bigint), 33) AS id",
        )
    )
    partition_sizes = dict(numbered.groupBy("task").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=first_id,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return numbered.withColumn("id", expr(f"id + array({offsets_sql})[task]")).drop(
        "task"
    )
