"""Event-time windowing. Timestamps and window bounds are epoch seconds, so they are time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, window

from meadowgrid.settings import MAX_TS, Settings


def is_plausible_time() -> Column:
    """Check whether ``ts`` is within the valid range of epoch seconds."""
    return expr(f"ts >= 0 AND ts <= {MAX_TS}")


def round_down(column: str, step: int, origin: int = 0) -> Column:
    """Round an integer column down to ``origin`` plus a multiple of ``step``."""
    return expr(f"{column} - pmod({column} - {origin % step}, {step})")


def period_start(period_seconds: int, time_col: str = "ts") -> Column:
    """Return the start of the reporting period (e.g. 15 minutes) that contains ``time_col``."""
    return round_down(time_col, period_seconds).alias("window_start")


def counting_window(settings: Settings) -> Column:
    """Return the tumbling window for ``landed_at`` as a native ``window`` struct, so a watermark can close it."""
    duration = settings.window_seconds
    return window(
        "landed_at",
        f"{duration} seconds",
        startTime=f"{settings.window_origin % duration} seconds",
    )


def window_start(settings: Settings, time_col: str = "ts") -> Column:
    """Return the start of the configured counting window that contains ``time_col``."""
    return round_down(time_col, settings.window_seconds, settings.window_origin).alias(
        "window_start"
    )
