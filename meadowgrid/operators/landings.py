"""Validation of typed landings and the base aggregations for counting and detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, get, sort_array

from meadowgrid.functions.grid import is_on_grid, square_id
from meadowgrid.functions.square_sets import SquareSets
from meadowgrid.functions.windows import is_plausible_time, window_start
from meadowgrid.settings import DEFAULTS, Settings


def usable_landings(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep landings with a non-empty bee ID, a plausible timestamp and on-grid coordinates, and add ``square_id``."""
    is_valid = (col("bee_id") != "") & is_plausible_time() & is_on_grid(settings)
    return landings.filter(is_valid).withColumn("square_id", square_id(settings))


def count_landings(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count landings by ``window_start`` and ``square_id``. Squares with no landings are omitted."""
    return landings.groupBy(window_start(settings), "square_id").agg(
        count("*").alias("landing_count")
    )


def grid_map() -> Column:
    """Aggregate one window's counts into a map sorted by ``square_id``. Its size is bounded by the grid size."""
    return expr(
        "map_from_entries(sort_array(collect_list(struct(square_id, landing_count))))"
    )


def expand_grids(grids: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode each window's ``grid`` (a ``grid_map`` or null) into one row per square, including zero counts.

    Spark map lookups are linear scans, so looking up every square would be quadratic in the grid size.
    Instead, each occupied square starts a range of squares that extends up to the next occupied one.
    """
    other_columns = grids.drop("grid").columns
    return (
        grids.selectExpr(
            *other_columns, "map_keys(grid) AS squares", "map_values(grid) AS counts"
        )
        .selectExpr(
            "*", "explode(sequence(-1, coalesce(array_size(squares), 0) - 1)) AS run"
        )
        .selectExpr(
            *other_columns,
            "coalesce(get(squares, run), 0) AS first",
            f"coalesce(get(squares, run + 1), {settings.squares}) - 1 AS last",
            "coalesce(get(counts, run), 0) AS first_count",
        )
        .selectExpr(
            "*", "explode(if(first <= last, sequence(first, last), NULL)) AS square_id"
        )
        .selectExpr(
            *other_columns,
            "square_id",
            "if(square_id = first, first_count, 0) AS landing_count",
        )
    )


def densify_grids(
    counts: DataFrame, settings: Settings = DEFAULTS, windows: DataFrame | None = None
) -> DataFrame:
    """Return one row per square for each window in ``windows``, which defaults to the windows in ``counts``."""
    grids = counts.groupBy("window_start").agg(grid_map().alias("grid"))
    return expand_grids(
        grids if windows is None else windows.join(grids, "window_start", "left"),
        settings,
    )


def aggregate_visited_squares(
    landings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect each bee's distinct ``squares`` in the representation used by ``SquareSets.on(settings)``."""
    return landings.groupBy("bee_id").agg(
        expr(f"{SquareSets.on(settings).collect('square_id')} AS squares")
    )


def square_counts(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the exact number of distinct squares per bee as ``square_count``."""
    square_count = SquareSets.on(settings).size("squares")
    return aggregate_visited_squares(landings, settings).selectExpr(
        "bee_id", f"{square_count} AS square_count"
    )


def qualifying_visit(first_visits: Column, settings: Settings) -> Column:
    """Return the visit in ``first_visits`` at which a bee exceeded the square limit, or null if it never did."""
    return get(sort_array(first_visits), settings.square_limit)
