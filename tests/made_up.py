"""Builders for small test tables. All IDs and malformed payloads are synthetic."""

import random
import struct
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meadowgrid.operators.landings import usable_landings
from meadowgrid.settings import DEFAULTS, MAX_TS, Settings
from meadowgrid.sources.schemas import LANDINGS_SCHEMA, TABLE_SCHEMAS

MIDNIGHT = 1_700_006_400

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_IDS = [
    "BEE-1",
    " bee-1",
    "bee-1 ",
    " ",
    "é",
    "é",
    'say "hi"',
    "a,b",
    "two\nlines",
    "\U0001f41d" * 255,
]
EDGE_CASE_IDS += ["￮", "l" * 255, "l" * 256]

# Synthetic malformed landing lines, each paired with its expected rejection reason.
MALFORMED_LINES = [
    (None, "null_value"),
    ("", "field_count"),
    ("a,1,2", "field_count"),
    ("a,1,2,3,", "field_count"),
    ("a,1,2,3,4,5,6", "field_count"),
    ("a;1;2;3", "field_count"),
    ('"a,b",1,2,3', "field_count"),
    ("\U0001f41dx" * 10_000, "field_count"),
    (",1,2,3", "empty_id"),
    (",,,", "empty_id"),
    ("id,timestamp,x,y", "not_integer"),
    ("a,1,2,", "not_integer"),
    ("a,1, 2,3", "not_integer"),
    ("a,1,2,3\n", "not_integer"),
    ("a,1,2,3\r", "not_integer"),
    ("a,1,2.0,3", "not_integer"),
    ("a,1e3,2,3", "not_integer"),
    ("a,1,NaN,3", "not_integer"),
    ("a,1,+,3", "not_integer"),
    ("a,1,+-2,3", "not_integer"),
    ("a,1,٣,3", "not_integer"),
    ("a,-1,2,30", "bad_time"),
    ("a,10000000000,2,3", "bad_time"),
    (f"a,{'9' * 40},2,3", "bad_time"),
    ("a,1,10,3", "off_grid"),
    ("a,1,2,-1", "off_grid"),
    ("a,1,2147483647,2147483647", "off_grid"),
    ("a,1,4294967296,3", "off_grid"),
    ("a,1,18446744073709551617,3", "off_grid"),
]


def from_epoch_seconds(seconds: float) -> datetime:
    """Convert Unix epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=seconds)


def pack_count(count: int) -> bytes:
    return struct.pack(">q", count)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_file(data_dir: str | Path, table: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet file to a table's directory, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], rows), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def make_log_rows(landings: Iterable[Sequence], first_id: int = 0) -> list[tuple]:
    """Build receiver log rows from ``(bee_id, ts, x, y)`` tuples in arrival order."""
    return [
        (landing_id, *landing, from_epoch_seconds(landing_id))
        for landing_id, landing in enumerate(landings, first_id)
    ]


def make_messages(
    values: Iterable, partition: int = 0, first_offset: int = 0
) -> list[tuple]:
    """Build messages with null keys for a single partition."""
    return [
        (partition, offset, from_epoch_seconds(offset), None, value)
        for offset, value in enumerate(values, first_offset)
    ]


def make_valid_landings(
    spark: SparkSession, landings: Iterable[Sequence], settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a DataFrame of valid landings from ``(bee_id, ts, x, y)`` tuples in arrival order."""
    return usable_landings(
        make_df(spark, LANDINGS_SCHEMA, make_log_rows(landings)), settings
    )


def _generate_signals(rng: random.Random) -> list[tuple]:
    """Generate ``(arrival, bee_id, ts, x, y)`` around midnight, with a noisy sensor, a swarm and late arrivals."""
    landings = []
    for bee_id in [f"bee-{number}" for number in range(70)] + EDGE_CASE_IDS:
        ts, squares = MIDNIGHT + rng.randint(-2400, 1200), rng.sample(
            range(24), rng.choice([1, 2, 2, 3, 5, 9])
        )
        for _ in range(rng.choice([1, 2, 6, 15, 40])):
            ts += rng.choice(
                [0, 1, 2, 5, 9, 20, 30, 59, 60, 61] * 3 + [299, 300, 301, 900, 901]
            )
            landings.append((bee_id, ts, rng.choice(squares)))
    for _ in range(900):
        ts = rng.choice(
            [
                MIDNIGHT - 1,
                MIDNIGHT + rng.randint(-400, 400),
                MIDNIGHT + rng.randint(-400, 400),
            ]
        )
        landings.append(
            ("chatter", ts, rng.choice([35, 35, 35, 36, 45, 9, 10, rng.randrange(100)]))
        )
    for member in range(45):
        landings += [
            (f"swarm-{member}", MIDNIGHT + 30 * step, 50 + step)
            for step in range(8)
            if rng.random() < 0.93
        ]
    landings += rng.sample(landings, 60)
    delays = [0] * 30 + [1, 3, 4, 40, 1000]
    signals = [
        (ts + rng.choice(delays) + rng.random(), bee_id, ts, square % 10, square // 10)
        for bee_id, ts, square in landings
    ]
    signals += [(MIDNIGHT + 0.5, "early", ts, 0, 0) for ts in (0, 1, 299)]
    signals += [(MIDNIGHT + 3000.5, "far", ts, 9, 9) for ts in (MAX_TS - 1, MAX_TS)]
    return sorted(signals)


def _make_topic_rows(rng: random.Random, messages: Iterable[tuple]) -> list[tuple]:
    """Assign ``(timestamp, key, value)`` messages to skewed partitions and redeliver some, one of them many times."""
    offsets = {0: 0, 1: 61, 7: 5_000_000_000}
    rows = []
    for timestamp, key, value in messages:
        partition = rng.choice([0, 0, 0, 1, 1, 7])
        rows.append(
            (partition, offsets[partition], from_epoch_seconds(timestamp), key, value)
        )
        offsets[partition] += rng.choice([1] * 20 + [2, 200])
    return rows + rng.sample(rows, len(rows) // 20) + [rows[len(rows) // 2]] * 100


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Build shuffled rows for every table, with hot keys, ties, boundary values, duplicates and malformed records."""
    rng = random.Random(seed)
    bee_ids = (
        [f"bee-{number}" for number in range(80)] + EDGE_CASE_IDS + ["chatter"] * 30
    )

    signals = _generate_signals(rng)
    invalid_rows = [
        (None, 1, 1, 1),
        ("", 1, 1, 1),
        ("a", None, 1, 1),
        ("a", -1, 1, 1),
        ("a", MIDNIGHT * 1000, 1, 1),
    ]
    invalid_rows += [
        ("a", MIDNIGHT, x, y)
        for x, y in [(None, 1), (1, None), (10, 0), (-1, 1), (2**31 - 1, 2**31 - 1)]
    ]
    signals = sorted(
        signals + [(MIDNIGHT - 3000.0, *row) for row in invalid_rows],
        key=lambda signal: signal[0],
    )
    log_rows = [
        ((i - 20) * 3_000_017, *signal[1:], from_epoch_seconds(signal[0]))
        for i, signal in enumerate(signals)
    ]

    formats = ["{},{},{},{}"] * 20 + ["{},+{},0{},000000000000000000000{}"]
    lines = [
        (signal[0], rng.choice([None, "key"]), rng.choice(formats).format(*signal[1:]))
        for signal in _generate_signals(rng)
    ]
    lines += [(MIDNIGHT + 0.0, None, line) for line, _ in MALFORMED_LINES] + [
        (MIDNIGHT + 0.0, None, "zero,-0,-0,+0")
    ]

    payloads = [None] * 6 + [b"", b"\x03", bytes(9)]
    payloads += [
        pack_count(count) for count in (3, 3, 3, 4, 7, 0, -1, -(2**63), 2**63 - 1)
    ]
    timestamps = sorted(MIDNIGHT + rng.randint(-1000, 1000) / 2 for _ in range(400))
    alerts = [
        (timestamp, rng.choice([*bee_ids, None, ""]), rng.choice(payloads))
        for timestamp in timestamps
    ]

    counts = []
    for second in [-3, -2, -2, -1, 0, 1, 2, 3]:
        squares = range(rng.choice([100, 100, 37]))
        counts += [
            (MIDNIGHT + second + 0.004, str(square), str(rng.randrange(3)))
            for square in squares
        ]
        edge_values = [
            None,
            "",
            "-1",
            "100",
            "07",
            "1.5",
            " 1",
            "1\n",
            "9" * 10,
            "9" * 11,
        ]
        counts += [
            (
                MIDNIGHT + second + 0.004,
                rng.choice(edge_values),
                rng.choice(edge_values),
            )
            for _ in range(40)
        ]

    square_lists = [
        None,
        "",
        "1",
        "1,2",
        "2,1,1",
        "3,2,1",
        "07,7,,x,100,-1, 4",
        "99,0,35,36",
    ]
    changes = [
        (
            MIDNIGHT - 9000.0 + i // 40,
            rng.choice([*bee_ids, ""]),
            rng.choice(square_lists),
        )
        for i in range(250)
    ]

    storable_ids = [bee_id for bee_id in bee_ids if len(bee_id) <= 255]
    commits = [
        ("counter", 0, 100, from_epoch_seconds(5)),
        ("counter", 0, 900, from_epoch_seconds(4)),
        ("counter", 0, 120, from_epoch_seconds(5)),
    ]
    commits += [
        ("counter", 0, None, from_epoch_seconds(6)),
        ("counter", 1, 10**6, from_epoch_seconds(1)),
        ("counter", 3, 5, from_epoch_seconds(1)),
    ]
    commits += [("Counter", 7, 0, from_epoch_seconds(1))] * 2 + [
        ("idle", 0, None, from_epoch_seconds(1))
    ]
    configs = [
        (10, 10, 3, 2),
        (10, 10, 3, 2),
        (4, 8, 900, 0),
        (2**31 - 1, 2**31 - 1, 60, 3),
        (1, 1, 2**31 - 1, 99),
    ]
    configs += [(0, 10, 3, 2), (10, -1, 3, 2), (10, 10, None, 2), (10, 10, 3, -1)]

    tables = {
        "landings": log_rows,
        "landing_messages": _make_topic_rows(
            rng, sorted(lines, key=lambda line: line[0])
        ),
        "traveller_messages": _make_topic_rows(rng, alerts),
        "count_messages": _make_topic_rows(rng, counts),
        "visit_changelog": _make_topic_rows(rng, changes),
        "saved_travellers": [
            (row_id, rng.choice(storable_ids), rng.choice([None, 3, 5, 7]))
            for row_id in range(1, 210, 3)
        ],
        "committed_offsets": commits,
        "run_settings": [(i, *config) for i, config in enumerate(configs)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_invalid_tables() -> dict[str, list[tuple]]:
    """Build tables that contain no valid landings, alerts or counts."""
    return {name: [] for name in TABLE_SCHEMAS} | {
        "landings": make_log_rows([("", 1, 1, 1), ("a", 1, 10, 1)]),
        "landing_messages": make_messages([None, "a,1,2"]),
        "traveller_messages": make_messages([None]),
        "run_settings": [(1, 10, 10, 3, 2), (2, None, None, None, None)],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]], files: int = 3) -> str:
    for name, rows in tables.items():
        for part in range(files):
            add_file(data_dir, name, rows[part::files])
    return str(data_dir)
