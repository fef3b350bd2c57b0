"""Parameter sweep over grid, window and threshold settings on the same historical data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, inline

from meadowgrid.functions.windows import is_plausible_time
from meadowgrid.operators.parameters import map_parameter_batches
from meadowgrid.sources.tables import read_table

_SETTINGS_COLUMNS = ["grid_width", "grid_height", "window_seconds", "square_limit"]
_IS_VALID = "coalesce(grid_width > 0 AND grid_height > 0 AND window_seconds > 0 AND square_limit >= 0, false)"


def sweep_settings(submissions: DataFrame, raw_landings: DataFrame) -> DataFrame:
    """Compute count and detection metrics for each submitted configuration, with nulls for invalid ones.

    ``raw_landings`` is the unfiltered receiver log, since each configuration defines its own grid bounds. It is
    pre-aggregated to counts by second and position, and to each bee's distinct positions, before the
    per-configuration fan-out. Duplicate configurations are computed once.
    """
    valid_landings = raw_landings.filter(
        (col("bee_id") != "") & is_plausible_time()
    ).filter("x >= 0 AND y >= 0")
    counts_by_second = valid_landings.groupBy("ts", "x", "y").agg(
        count("*").alias("landings")
    )
    counts_by_position = counts_by_second.groupBy("x", "y").agg(
        F.sum("landings").alias("landings")
    )
    visits = valid_landings.select("bee_id", "x", "y").distinct().repartition("bee_id")

    def compute_metrics(configs: Column) -> DataFrame:
        def expand_by_config(df: DataFrame) -> DataFrame:
            return df.select("*", inline(configs)).filter(
                "x < grid_width AND y < grid_height"
            )

        window_metrics = (
            expand_by_config(counts_by_second)
            .groupBy(
                *_SETTINGS_COLUMNS, expr("ts DIV window_seconds AS window"), "x", "y"
            )
            .agg(F.sum("landings").alias("landings"))
            .groupBy(*_SETTINGS_COLUMNS)
            .agg(
                count_distinct("window").alias("window_count"),
                F.max("landings").alias("peak_count"),
            )
        )
        square_metrics = (
            expand_by_config(counts_by_position)
            .withColumn("square_id", expr("x + y * bigint(grid_width)"))
            .groupBy(*_SETTINGS_COLUMNS)
            .agg(
                F.sum("landings").alias("landing_count"),
                expr(
                    "max_by(square_id, struct(landings, -square_id)) AS top_square_id"
                ),
            )
        )
        traveller_metrics = (
            expand_by_config(visits)
            .groupBy(*_SETTINGS_COLUMNS, "bee_id")
            .agg(count("*").alias("squares"))
            .groupBy(*_SETTINGS_COLUMNS)
            .agg(expr("count_if(squares > square_limit) AS traveller_count"))
        )
        return window_metrics.join(square_metrics, _SETTINGS_COLUMNS).join(
            traveller_metrics, _SETTINGS_COLUMNS
        )

    def count_if_valid(column_name: str) -> str:
        return f"if(is_valid, coalesce({column_name}, 0), NULL) AS {column_name}"

    flagged_configs = submissions.withColumn("is_valid", expr(_IS_VALID))
    metrics = map_parameter_batches(
        flagged_configs.filter("is_valid").select(*_SETTINGS_COLUMNS).distinct(),
        compute_metrics,
    )
    return flagged_configs.join(metrics, _SETTINGS_COLUMNS, "left").selectExpr(
        "setting_id",
        "is_valid",
        *map(count_if_valid, ("landing_count", "window_count", "peak_count")),
        "top_square_id",
        count_if_valid("traveller_count"),
    )


def run_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counting and detection for every submitted configuration, flagging and skipping invalid ones."""
    return sweep_settings(
        read_table(spark, data_dir, "run_settings"),
        read_table(spark, data_dir, "landings"),
    )
