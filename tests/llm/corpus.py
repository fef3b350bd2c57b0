"""Small test inputs for the training-data operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
WORDS = [
    "".join(parts)
    for parts in product("bdfgklmpstvz", "aeiou", ("n", "r", "st", "lo", "mi"))
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "It's  HERE , isn't it?\n\nWe'll see 12345 of them ",
    "é ́x ΟΔΥΣΣΕΥΣ İstanbul ǅ ß ﬁn",
    "a  b  c  　d\x1c\x85e \x00 ﻿",
    "日本語のテキスト 한국어 \U0001f41d\U0001f41d ▁mark",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> </w>",
    "a" * 3001,
    "thequickbrownfox" * 400,
    "long text " * 50_000,
]

# Column names that the operators use internally.
_CLASHING_NAMES = """doc row runs cut rank node content score label ticket pattern stretches credits copies size
    part block bucket tokens position section turns head body n_tokens token_ids removed_lines number a.b"""


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in _CLASHING_NAMES.split()
            if name not in df.columns
        }
    )


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with IDs, followed by a null ID, a duplicate row and a duplicate ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a"), (4, "another text")]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words."""
    words = rng.choices(WORDS, k=num_words)
    return " ".join(
        f"{' '.join(words[start : start + 7]).capitalize()}."
        for start in range(0, num_words, 7)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_connected_components(neighbours: dict[int, set[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids: dict[int, int] = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
