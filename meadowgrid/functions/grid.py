"""Grid geometry. Square ids are assigned in row-major order from the bottom-left corner."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt

from meadowgrid.settings import Settings


def is_on_grid(settings: Settings) -> Column:
    """Check that ``x`` and ``y`` are each within bounds, so a large x can't wrap into the next row."""
    return expr(
        f"x >= 0 AND x < {settings.grid_width} AND y >= 0 AND y < {settings.grid_height}"
    )


def square_id(settings: Settings) -> Column:
    """Compute the square id from the ``x`` and ``y`` columns."""
    return expr(f"CAST(x + y * {settings.grid_width}L AS {settings.square_type})")


def square_x(square_col: str, settings: Settings) -> Column:
    """Return the x coordinate of the square id in ``square_col``."""
    return expr(f"CAST({square_col} % {settings.grid_width} AS int)")


def square_y(square_col: str, settings: Settings) -> Column:
    """Return the y coordinate of the square id in ``square_col``."""
    return expr(f"CAST({square_col} DIV {settings.grid_width} AS int)")


def displacement(
    origin_col: str, destination_col: str, settings: Settings
) -> tuple[Column, Column]:
    """Return the (dx, dy) displacement from the origin square to the destination square."""
    return (
        square_x(destination_col, settings) - square_x(origin_col, settings),
        square_y(destination_col, settings) - square_y(origin_col, settings),
    )


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean length of a displacement."""
    dx, dy = dx.cast("double"), dy.cast("double")
    return sqrt(dx * dx + dy * dy)


def all_square_ids(settings: Settings) -> Column:
    """Return an array of all square ids in ascending order."""
    return expr(f"sequence(0, CAST({settings.squares - 1} AS {settings.square_type}))")
