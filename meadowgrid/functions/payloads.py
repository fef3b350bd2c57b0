"""Serialization and parsing for the wire formats of the four topics.

* landing topic: no key; the value is the string ``bee_id,ts,x,y``
* count topic: the key is the square id and the value is the count, both as decimal strings
* traveller topic: the key is the bee id; the value is its square count as an 8-byte signed big-endian integer
* visit changelog: the key is the bee id; the value is a comma-separated list of its visited squares
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    conv,
    length,
    lpad,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from meadowgrid.settings import Settings

SEPARATOR = ","
LANDING_FIELDS = ("bee_id", "ts", "x", "y")
COUNT_BYTES = 8
COUNT_DIGITS = 10


def format_landing_line() -> Column:
    """Serialize a landing as a comma-separated message value."""
    return concat_ws(SEPARATOR, *LANDING_FIELDS)


def has_reserved_chars(bee_id: Column) -> Column:
    """Check whether an id contains a delimiter or line break, which the unquoted landing format can't represent."""
    return bee_id.contains(SEPARATOR) | bee_id.contains("\r") | bee_id.contains("\n")


def ends_in_three_integers(line: Column) -> Column:
    """Check whether a line is one field followed by exactly three integers, with no padding around them."""
    return line.rlike(r"\A[^,]*+(?:,[+-]?[0-9]++){3}\z")


def encode_count(count: Column) -> Column:
    """Encode a count as an 8-byte signed big-endian integer."""
    return unhex(lpad(F.hex(count.cast("bigint")), 2 * COUNT_BYTES, "0"))


def decode_count(value: Column) -> Column:
    """Decode an 8-byte signed big-endian count. Return null for a value of any other length."""
    return when(
        length(value) == COUNT_BYTES, conv(F.hex(value), 16, -10).cast("bigint")
    )


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse up to ``max_digits`` ASCII digits as a bigint. Return null for any other input."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_square(text: Column, settings: Settings) -> Column:
    """Parse a square id from a digit string. Return null if it is malformed or out of range."""
    parsed_id = parse_digits(text, len(str(settings.squares - 1)))
    return when(parsed_id < settings.squares, parsed_id.try_cast(settings.square_type))


def parse_square_list(text: Column, settings: Settings) -> Column:
    """Parse a comma-separated list into a sorted array of distinct square ids, skipping invalid entries."""
    parsed_ids = transform(
        split(text, SEPARATOR), lambda entry: parse_square(entry, settings)
    )
    return sort_array(array_distinct(array_compact(parsed_ids)))


def format_square_list(squares: Column) -> Column:
    """Serialize an array of square ids as a comma-separated string."""
    return array_join(squares.cast("array<string>"), SEPARATOR)
