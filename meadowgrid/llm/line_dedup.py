"""Deduplicate repeated runs of lines across and within documents, keeping the first occurrence.

Each document is converted to a sequence of 128-bit line hashes, and ``suffix_array`` finds the maximal
runs that also start at an earlier position. It shuffles only the hashes; the text is read once to
compute them and once more to remove the runs.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    ltrim,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from meadowgrid.llm.rows import document_key
from meadowgrid.llm.suffix_array import find_longest_previous_matches
from meadowgrid.llm.tasks import prepare_session
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import keeps_only_result, materialize

# A line containing only these characters is blank.
WHITESPACE_CHARS = " \t\r\f\v"


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 0) -> DataFrame:
    """Remove duplicate runs of lines from each row's ``text`` and add a ``removed_lines`` count.

    A line is removed if it belongs to a run of at least ``min_lines`` consecutive lines, totaling at least
    ``min_chars`` characters, that also starts earlier in ``doc_id`` and line order. By default all
    duplicates are removed, regardless of length. The first occurrence of each line is always kept.

    Lines are split on line feeds and compared exactly. Blank lines are ignored when matching and are
    removed only from inside a run. If every line is removed, the text becomes empty; null text stays
    null. Rows with the same id and text count as one document and get the same result. Null ids sort
    last, and different texts with the same id are ordered by hash.
    """
    require_int_in_range("min_lines", min_lines, 1)
    require_int_in_range("min_chars", min_chars, 0)
    prepare_session(docs.sparkSession)

    @arrow_udf("text string, removed_lines bigint")
    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = [
            _remove_duplicate_runs(text.as_py(), doc_runs.as_py(), min_lines, min_chars)
            for text, doc_runs in zip(texts, runs)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "removed_lines": pa.int64()})
        )

    keyed = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    text = col("row.text").cast("string")
    joined = join_lookup(keyed, repeated_runs(docs), ["doc"], ["doc"], "left")
    # The generator blocks filter pushdown, which would rerun the UDF in a separate worker for each filter.
    deduped = joined.withColumn(
        "cut", explode(array(remove_runs(when(col("runs").isNotNull(), text), "runs")))
    )
    row = col("row").withField("text", coalesce("cut.text", text))
    return deduped.select(
        row.withField("removed_lines", col("cut.removed_lines")).alias("row")
    ).select("row.*")


@keeps_only_result
def repeated_runs(docs: DataFrame) -> DataFrame:
    """Return each ``doc`` with duplicate lines and its maximal ``runs``, as [start, stop) over non-blank lines."""
    lines = F.filter(
        split(col("text").cast("string"), "\n"),
        lambda line: ltrim(line, lit(WHITESPACE_CHARS)) != "",
    )
    line_hashes = transform(lines, _hash_line)
    sequences = materialize(
        docs.select(
            document_key().alias("doc"), line_hashes.alias("symbols")
        ).distinct()
    )
    matches = find_longest_previous_matches(sequences)
    runs = matches.groupBy("doc", expr("place + length AS stop")).agg(
        F.min("place").alias("start")
    )
    return runs.groupBy("doc").agg(
        sort_array(collect_list(array("start", "stop"))).alias("runs")
    )


def _hash_line(line: Column) -> Column:
    return struct(xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low"))


def _remove_duplicate_runs(
    text: str | None, runs: list | None, min_lines: int, min_chars: int
) -> tuple[str | None, int]:
    if not runs:
        return text, 0
    lines = text.split("\n")
    non_blank_indices = [
        index for index, line in enumerate(lines) if line.lstrip(WHITESPACE_CHARS)
    ]
    char_offsets = list(
        accumulate((len(lines[index]) for index in non_blank_indices), initial=0)
    )
    output_lines, cursor = [], 0
    for start, stop in runs:
        if (
            stop - start >= min_lines
            and char_offsets[stop] - char_offsets[start] >= min_chars
        ):
            output_lines += lines[cursor : non_blank_indices[start]]
            cursor = non_blank_indices[stop - 1] + 1
    output_lines += lines[cursor:]
    return "\n".join(output_lines), len(lines) - len(output_lines)
