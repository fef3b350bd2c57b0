"""Tests for the message wire formats. The malformed payloads are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from meadowgrid import Settings
from meadowgrid.functions.payloads import decode_count, encode_count, parse_square_list
from meadowgrid.operators import messages
from meadowgrid.sources.schemas import (
    BINARY_MESSAGES_SCHEMA,
    LANDINGS_SCHEMA,
    TEXT_MESSAGES_SCHEMA,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    MALFORMED_LINES,
    EDGE_CASE_IDS,
    make_log_rows,
    make_messages,
    from_epoch_seconds,
    pack_count,
    make_df,
)

FIELDS = st.one_of(
    st.text("0123456789+- .\nae٣", max_size=4), st.integers(-2, 11).map(str)
)
LINES = st.lists(FIELDS, min_size=3, max_size=5).map(",".join)


def parse_by_hand(line: str) -> tuple | None:
    bee_id, *numbers = line.split(",")
    if (
        not bee_id
        or len(numbers) != 3
        or not all(re.fullmatch(r"[+-]?[0-9]+", number) for number in numbers)
    ):
        return None
    ts, x, y = map(int, numbers)
    return (bee_id, ts, x + 10 * y) if ts >= 0 and 0 <= x <= 9 and 0 <= y <= 9 else None


def test_malformed_lines_get_expected_rejection_reasons(spark):
    decoded_df = messages.decode_landings(
        make_df(
            spark,
            TEXT_MESSAGES_SCHEMA,
            make_messages(line for line, _ in MALFORMED_LINES),
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            decoded_df.select("msg_offset", "msg_value", "reason")
        )
    ] == MALFORMED_LINES


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(LINES, min_size=50, max_size=100))
def test_parser_matches_python_reference(spark, lines):
    decoded_df = messages.filter_accepted(
        messages.decode_landings(
            make_df(spark, TEXT_MESSAGES_SCHEMA, make_messages(lines))
        )
    )
    assert collect_sorted_rows(
        decoded_df.select("bee_id", "ts", "square_id")
    ) == sorted(filter(None, map(parse_by_hand, lines)))


def test_published_landings_round_trip(spark):
    log_rows = make_log_rows(
        (bee_id, 9_999_999_999 * (n % 2), n % 10, 9)
        for n, bee_id in enumerate([*EDGE_CASE_IDS, "cr\r"])
    )
    validated_df = messages.check_publishable(make_df(spark, LANDINGS_SCHEMA, log_rows))
    decoded_df = messages.decode_landings(
        messages.encode_landings(messages.filter_accepted(validated_df))
    )
    unsafe_ids = ["a,b", "cr\r", "two\nlines"]
    assert collect_sorted_rows(
        messages.filter_rejected(validated_df).select("bee_id", "reason")
    ) == [(bee_id, "unsafe_id") for bee_id in unsafe_ids]
    assert collect_sorted_rows(
        decoded_df.select("msg_offset", "bee_id", "ts", "x", "y", "logged_at")
    ) == [row for row in log_rows if row[1] not in unsafe_ids]


def test_counts_are_encoded_as_signed_big_endian_int64(spark):
    counts = [-(2**63), -1, 0, 3, 256, 2**63 - 1]
    encoded_df = make_df(spark, "n bigint", zip(counts)).withColumn(
        "bytes", encode_count(col("n"))
    )
    assert collect_sorted_rows(
        encoded_df.withColumn("back", decode_count(col("bytes")))
    ) == [(n, pack_count(n), n) for n in counts]


def test_alert_key_length_is_measured_in_code_points(spark):
    reason_by_key = {
        None: "no_id",
        "": "no_id",
        " ": None,
        "\U0001f41d" * 255: None,
        "x" * 256: "long_id",
    }
    alerts_df = make_df(
        spark,
        BINARY_MESSAGES_SCHEMA,
        [
            (0, n, from_epoch_seconds(0), key, pack_count(3))
            for n, key in enumerate(reason_by_key)
        ],
    )
    assert (
        dict(
            collect_sorted_rows(
                messages.decode_alerts(alerts_df).select("bee_id", "reason")
            )
        )
        == reason_by_key
    )


def test_square_list_parsing_respects_grid_size(spark):
    text_df = make_df(spark, "text string", [("7,07,,x,149,150,-1, 4,0007,3",)])
    grids = [Settings(), Settings(grid_width=15), Settings(grid_width=2, grid_height=2)]
    assert list(
        text_df.select(
            *(parse_square_list(col("text"), grid) for grid in grids)
        ).first()
    ) == [
        [3, 7],
        [3, 7, 149],
        [3],
    ]
