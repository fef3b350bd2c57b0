"""Experiment settings and their validation."""

from dataclasses import dataclass

MINUTE = 60
QUARTER_HOUR = 900
HOUR = 3600
DAY = 86400

# The largest ten-digit timestamp in epoch seconds. Larger values are in milliseconds or invalid.
MAX_TS = 9_999_999_999

GRID_SETTINGS = ("grid_width", "grid_height")
COUNTING_SETTINGS = (*GRID_SETTINGS, "window_seconds", "window_origin")
DETECTION_SETTINGS = (*GRID_SETTINGS, "square_limit")
ALL_SETTINGS = (*COUNTING_SETTINGS, "square_limit")

_MAX_INT = 2**31 - 1


def require_int_in_range(
    name: str, value: object, min_value: int, max_value: int = _MAX_INT
) -> None:
    """Raise ValueError unless ``value`` is an integer between ``min_value`` and ``max_value``, inclusive."""
    if (
        isinstance(value, bool)
        or not isinstance(value, int)
        or not min_value <= value <= max_value
    ):
        raise ValueError(
            f"{name} must be a whole number from {min_value} to {max_value}, got {value!r}"
        )


@dataclass(frozen=True)
class Settings:
    """Grid size, counting window and traveller threshold, validated on construction.

    A bee is a long-distance traveller once it has landed on more than ``square_limit`` squares.
    Counting windows begin at ``window_origin`` plus a multiple of ``window_seconds``.
    """

    grid_width: int = 10
    grid_height: int = 10
    window_seconds: int = 3
    square_limit: int = 2
    window_origin: int = 0

    def __post_init__(self) -> None:
        require_int_in_range("grid_width", self.grid_width, 1)
        require_int_in_range("grid_height", self.grid_height, 1)
        require_int_in_range("window_seconds", self.window_seconds, 1)
        require_int_in_range("square_limit", self.square_limit, 0)
        require_int_in_range("window_origin", self.window_origin, 0, MAX_TS)

    @property
    def squares(self) -> int:
        """The number of squares in the grid."""
        return self.grid_width * self.grid_height

    @property
    def square_type(self) -> str:
        """The narrowest SQL type that holds every square id."""
        return "int" if self.squares <= _MAX_INT else "bigint"


DEFAULTS = Settings()
