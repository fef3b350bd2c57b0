"""Message decoding and encoding for the four topics. Malformed payloads never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    length,
    lit,
    max_by,
    size,
    split,
    struct,
    timestamp_seconds,
    when,
)

from meadowgrid.functions import payloads
from meadowgrid.functions.grid import is_on_grid, square_id
from meadowgrid.functions.windows import is_plausible_time
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.schemas import MAX_BEE_ID_LENGTH, MESSAGE_ID, MESSAGE_ORDER


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the null ``reason`` column."""
    return df.filter("reason IS NULL").drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection ``reason``."""
    return df.filter("reason IS NOT NULL")


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate redelivered messages, returning the partition, offset and ``columns`` of each.

    Redeliveries are identical in every column, so a plain ``distinct`` over the selected columns
    is enough, and it drops duplicates before the shuffle.
    """
    return messages.select(*MESSAGE_ID, *columns).distinct()


def _fails_check(check: Column) -> Column:
    return ~check.eqNullSafe(True)


def check_publishable(landings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate typed landings for publishing, adding the first failed check as ``reason`` (null if valid)."""
    bee_id = col("bee_id")
    return landings.withColumn(
        "reason",
        when(_fails_check(bee_id != ""), "empty_id")
        .when(payloads.has_reserved_chars(bee_id), "unsafe_id")
        .when(_fails_check(is_plausible_time()), "bad_time")
        .when(_fails_check(is_on_grid(settings)), "off_grid"),
    )


def encode_landings(landings: DataFrame) -> DataFrame:
    """Encode landings as unkeyed messages in a single partition whose offsets preserve the receiver's order."""
    return landings.select(
        lit(0).alias("msg_partition"),
        col("landing_id").alias("msg_offset"),
        col("received_at").alias("logged_at"),
        lit(None).cast("string").alias("msg_key"),
        payloads.format_landing_line().alias("msg_value"),
    )


def decode_landings(
    lines: DataFrame, settings: Settings = DEFAULTS, text: str = "msg_value"
) -> DataFrame:
    """Parse column ``text`` into ``bee_id``, ``ts``, ``x``, ``y`` and ``square_id``.

    Fields are not trimmed or unquoted. ``reason`` holds a line's first validation failure, and the
    typed columns are only meaningful where it is null.
    """
    line = col(text)
    field_count = len(payloads.LANDING_FIELDS)
    parsed = struct(
        split(line, payloads.SEPARATOR, field_count + 1).alias("fields"),
        payloads.ends_in_three_integers(line).alias("is_numeric"),
    )
    # A generator blocks predicate pushdown, so each line is split once rather than once per check.
    split_lines = lines.select("*", inline(array(parsed)))
    typed = split_lines.selectExpr(
        "*",
        "get(fields, 0) AS bee_id",
        "if(is_numeric, try_cast(get(fields, 1) AS bigint), NULL) AS ts",
        "if(is_numeric, try_cast(get(fields, 2) AS int), NULL) AS x",
        "if(is_numeric, try_cast(get(fields, 3) AS int), NULL) AS y",
    )
    reason = (
        when(line.isNull(), "null_value")
        .when(size("fields") != field_count, "field_count")
        .when(col("bee_id") == "", "empty_id")
        .when(~col("is_numeric"), "not_integer")
        .when(_fails_check(is_plausible_time()), "bad_time")
        .when(_fails_check(is_on_grid(settings)), "off_grid")
    )
    square = when(is_on_grid(settings), square_id(settings))
    return typed.withColumns({"square_id": square, "reason": reason}).drop(
        "fields", "is_numeric"
    )


def encode_counts(grids: DataFrame, logged_at: Column) -> DataFrame:
    """Encode counts as text messages with their grid's ``kind``. All squares of a grid share one ``logged_at``."""
    return grids.select(
        "window_start",
        "kind",
        logged_at.alias("logged_at"),
        col("square_id").cast("string").alias("msg_key"),
        col("landing_count").cast("string").alias("msg_value"),
    )


def encode_final_counts(grids: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Encode the counts of closed windows as text messages, timestamped with the window end."""
    return encode_counts(
        grids, timestamp_seconds(col("window_start") + settings.window_seconds)
    )


def decode_counts(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse ``square_id`` and ``landing_count`` from count topic messages, dropping invalid ones."""
    parsed = struct(
        payloads.parse_square(col("msg_key"), settings).alias("square_id"),
        payloads.parse_digits(col("msg_value"), payloads.COUNT_DIGITS).alias(
            "landing_count"
        ),
    )
    return messages.select("*", inline(array(parsed))).dropna(
        subset=["square_id", "landing_count"]
    )


def alert_columns(square_count: Column) -> list[Column]:
    """Return the message key and value columns of a traveller alert for ``bee_id``."""
    return [
        col("bee_id").alias("msg_key"),
        payloads.encode_count(square_count).alias("msg_value"),
    ]


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode ``bee_id`` and ``square_count``, adding the first failed check as ``reason`` (null if valid)."""
    key, value = col("msg_key"), col("msg_value")
    reason = (
        when(_fails_check(key != ""), "no_id")
        .when(length(key) > MAX_BEE_ID_LENGTH, "long_id")
        .when(value.isNull(), "tombstone")
        .when(length(value) != payloads.COUNT_BYTES, "bad_length")
    )
    return messages.withColumns(
        {"bee_id": key, "square_count": payloads.decode_count(value), "reason": reason}
    )


def distinct_alerts(messages: DataFrame) -> DataFrame:
    """Return the valid, deduplicated alerts of the traveller topic with their partition, offset and timestamp."""
    return deduplicate_messages(
        filter_accepted(decode_alerts(messages)), "logged_at", "bee_id", "square_count"
    )


def latest_square_sets(
    changelog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each bee's ``squares`` from its latest changelog message. A tombstone (null value) deletes the bee."""
    latest = (
        changelog.filter(col("msg_key") != "")
        .groupBy(col("msg_key").alias("bee_id"))
        .agg(max_by("msg_value", struct(*MESSAGE_ORDER)).alias("msg_value"))
    )
    return latest.filter("msg_value IS NOT NULL").select(
        "bee_id",
        payloads.parse_square_list(col("msg_value"), settings).alias("squares"),
    )
