"""A distributed suffix array for finding repeated substrings across many sequences.

Each sequence is a row with ``doc``, a ``rows.document_key``, and ``symbols``, an array of 128-bit ids with
the fields ``high`` and ``low``. A symbol that occurs only once can't be part of a repeat, so it terminates
a suffix just like the end of the sequence, and no suffix starts at it.

The ``rank`` of a suffix is the number of smaller suffixes, and ``peers`` is the number of suffixes with
that rank. Equal suffixes stay tied, so duplicates collapse into a single suffix array entry.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    lit,
    rank,
    struct,
    when,
)

from meadowgrid.llm.rows import DOCUMENT_KEY_TYPE, hash_block, with_prefix_sums
from meadowgrid.llm.tasks import group_offsets, map_groups
from meadowgrid.operators.skew import join_lookup
from meadowgrid.workspace import materialize

# Skew threshold: ranks shared by more suffixes than this are pre-aggregated instead of sorted in one task.
CROWD = 256
# Longest common prefix (LCP) intervals are scanned in blocks of this many ranks, then of this many blocks, and so on.
FAN_IN = 1024

_POSITION_COLUMNS = ["doc", "place"]


def find_longest_previous_matches(sequences: DataFrame) -> DataFrame:
    """For each ``doc`` and ``place``, return the ``length`` of the longest match that starts at an earlier position.

    Positions are ordered by ``doc``, then ``place``. Positions with no match are omitted.
    """
    suffixes = sort_suffixes(sequences)
    earliest = suffixes.groupBy("rank", "peers", "known").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("position")
    )
    entries = materialize(earliest.select("rank", "peers", "known", "position.*"))
    rank_count = entries.agg(F.sum("peers")).first()[0] or 0
    entry_matches = _scan_lcp_intervals(
        with_common_prefixes(entries, sequences), rank_count
    )
    # Within a rank, every later suffix is a full match of the earliest one.
    full_matches = suffixes.selectExpr(*_POSITION_COLUMNS, "end - place AS length")
    matches = (
        full_matches.unionByName(entry_matches)
        .repartition("doc")
        .groupBy(*_POSITION_COLUMNS)
    )
    return matches.agg(F.min("length").alias("length")).filter("length > 0")


def sort_suffixes(sequences: DataFrame) -> DataFrame:
    """Rank the suffixes by prefix doubling, discarding those whose rank is final (Dementiev et al., 2008).

    Returns ``doc``, ``place``, ``end``, ``rank``, ``peers`` and ``known``. ``known`` is the prefix length at
    which the suffix diverged from the next smaller one: their LCP is at least ``known`` and less than
    twice that, or 0 if ``known`` is 0.
    """
    suffixes = _rank_by_first_symbol(sequences)
    length = 1
    finished = []
    while True:
        paired = materialize(_with_next_rank(suffixes, length))
        finished.append(paired.filter("NOT is_needed").select(*suffixes.columns))
        max_peers, max_next_rank = (
            paired.filter("is_open").agg(F.max("peers"), F.max("next_rank")).first()
        )
        if max_peers is None:
            return reduce(DataFrame.unionByName, finished)
        retained = paired.filter("is_needed AND NOT is_open").select(*suffixes.columns)
        suffixes = retained.unionByName(
            _refine_ranks(
                paired.filter("is_open"), length, max_peers > CROWD, max_next_rank
            )
        )
        length *= 2


def with_common_prefixes(entries: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each entry's ``rank``, ``doc``, ``place`` and ``shared``, the length of its LCP with the previous entry.

    Pairs of adjacent entries that lie on the same diagonal and are known to overlap end at the same
    mismatch, so a long repeat is compared a few times rather than once per suffix.
    """
    previous = entries.selectExpr(
        "rank + peers AS rank", "doc AS other_doc", "place AS other_place"
    )
    diagonals = (
        entries.filter("known > 1")
        .join(previous, "rank")
        .groupBy(
            "doc",
            "other_doc",
            "known",
            expr("other_place - place AS shift"),
            expr("place div known AS part"),
        )
        .agg(
            expr("min(place + known) AS start"),
            collect_list(struct("rank", "place")).alias("members"),
        )
    )
    compared = (
        diagonals.join(sequences, "doc")
        .withColumn("own", expr("slice(symbols, start + 1, known)"))
        .drop("symbols")
        .join(sequences.withColumnRenamed("doc", "other_doc"), "other_doc")
        .withColumn(
            "agree",
            expr(
                "zip_with(own, slice(symbols, start + shift + 1, known), (a, b) -> a <=> b)"
            ),
        )
        .selectExpr(
            "doc",
            "members",
            "start + array_position(array_append(agree, false), false) - 1 AS stop",
        )
        .selectExpr("doc", "stop", "inline(members)")
    )
    trivial_lcps = entries.filter("known <= 1").selectExpr(
        "rank", *_POSITION_COLUMNS, "known AS shared"
    )
    return trivial_lcps.unionByName(
        compared.selectExpr("rank", *_POSITION_COLUMNS, "int(stop - place) AS shared")
    )


def _rank_by_first_symbol(sequences: DataFrame) -> DataFrame:
    symbol_cols = ["high", "low"]
    symbols = sequences.selectExpr(
        "doc", "posexplode(symbols) AS (place, symbol)"
    ).select(*_POSITION_COLUMNS, "symbol.*")
    repeated = materialize(
        symbols.groupBy(*symbol_cols)
        .agg(F.count("*").alias("peers"))
        .filter("peers > 1")
    )
    ranks = with_prefix_sums(
        repeated, [], hash_block("high"), symbol_cols, {"rank": col("peers")}
    ).drop("rank_total")
    desc_window = Window.partitionBy("doc").orderBy(desc("place"))
    next_position = col("place") + 1
    return (
        join_lookup(symbols, ranks, symbol_cols, _POSITION_COLUMNS)
        .withColumn(
            "end",
            when(
                ~lag("place").over(desc_window).eqNullSafe(next_position), next_position
            ),
        )
        .select(
            *_POSITION_COLUMNS,
            F.min("end").over(desc_window).alias("end"),
            "rank",
            "peers",
            lit(0).alias("known"),
        )
    )


def _with_next_rank(suffixes: DataFrame, length: int) -> DataFrame:
    """Given ranks by the first ``length`` symbols, add ``is_open`` (rank not final) and the tiebreaker ``next_rank``.

    A suffix with a final rank is flagged ``is_needed`` only while the suffix ``length`` positions before it is open.
    """
    doc_window = Window.partitionBy("doc").orderBy("place")
    next_rank = F.max("rank").over(doc_window.rangeBetween(length, length))
    is_previous_open = F.max("is_open").over(doc_window.rangeBetween(-length, -length))
    return suffixes.withColumn(
        "is_open", expr(f"peers > 1 AND end - place >= {length}")
    ).withColumns(
        {
            "next_rank": when(col("end") - col("place") > length, next_rank).otherwise(
                -1
            ),
            "is_needed": col("is_open") | coalesce(is_previous_open, lit(False)),
        }
    )


def _refine_ranks(
    paired: DataFrame, length: int, has_skew: bool, max_next_rank: int
) -> DataFrame:
    """Break ties within each rank by ``next_rank``."""
    window = Window.partitionBy("rank").orderBy("next_rank")
    counted = paired.filter(col("peers") <= CROWD).withColumns(
        {
            "smaller": rank().over(window).cast("bigint") - 1,
            "equal": F.count("*").over(window.rangeBetween(0, 0)),
        }
    )
    if has_skew:
        skewed = paired.filter(col("peers") > CROWD)
        pair_counts = skewed.groupBy("rank", "next_rank").agg(
            F.count("*").alias("equal")
        )
        block = expr(f"next_rank div {math.isqrt(max_next_rank + 2)}")
        amounts = {"smaller": col("equal")}
        prefix_sums = with_prefix_sums(
            pair_counts, ["rank"], block, ["next_rank"], amounts
        ).drop("smaller_total")
        counted = counted.unionByName(
            join_lookup(skewed, prefix_sums, ["rank", "next_rank"], _POSITION_COLUMNS)
        )
    return counted.selectExpr(
        *_POSITION_COLUMNS,
        "end",
        "rank + smaller AS rank",
        "equal AS peers",
        f"if(smaller > 0, {length}, known) AS known",
    )


def _scan_lcp_intervals(entries: DataFrame, rank_count: int) -> DataFrame:
    """For each entry, return the prefix ``length`` of the deepest LCP interval that contains an earlier position.

    Each block passes to the next level only the earliest entry of each interval that is open at either boundary.
    """
    span, levels = 1, []
    while not levels or span < rank_count:
        span *= FAN_IN
        levels.append(
            materialize(_scan_blocks(entries, span, is_whole=span >= rank_count))
        )
        entries = levels[-1].filter("length < 0").drop("length")
    return (
        reduce(DataFrame.unionByName, levels)
        .filter("length >= 0")
        .select(*_POSITION_COLUMNS, "length")
    )


def _scan_blocks(entries: DataFrame, span: int, is_whole: bool) -> DataFrame:
    def scan_batch(batch: pa.RecordBatch):
        positions = pa.Table.from_struct_array(batch["doc"]).append_column(
            "place", batch["place"]
        )
        position_ranks = np.argsort(
            pc.sort_indices(
                positions, [(name, "ascending") for name in positions.column_names]
            )
        )
        lcps = batch["shared"].to_numpy().copy()
        lengths = np.empty(len(batch), np.int32)
        for start, stop in pairwise(group_offsets(batch, ["block"])):
            block = slice(start, stop)
            lcps[block], lengths[block] = _close_intervals(
                lcps[block].tolist(), position_ranks[block].tolist(), is_whole
            )
        yield batch["rank"], batch["doc"], batch["place"], lcps, lengths

    schema = f"rank bigint, doc {DOCUMENT_KEY_TYPE}, place int, shared int, length int"
    return map_groups(
        entries.withColumn("block", expr(f"rank div {span}")),
        ["block"],
        ["rank"],
        scan_batch,
        schema,
    )


def _close_intervals(
    lcps: list[int], position_ranks: list[int], is_whole: bool
) -> tuple[list[int], list[int]]:
    """Scan consecutive entries with a stack, popping an entry once its best-matching neighbour has an earlier position.

    That neighbour's LCP with every other entry is at least as long, so it can replace the popped entry. Returns
    each entry's LCP with the previous remaining entry, and the match lengths, with -1 for unresolved entries.
    """
    count, stack = len(lcps), []
    lengths = [-1] * count
    if is_whole:
        lcps = [*lcps, 0]
        position_ranks = [*position_ranks, -1]
    for entry, position_rank in enumerate(position_ranks):
        while stack:
            top = stack[-1]
            left_lcp, right_lcp = lcps[top], lcps[entry]
            matches_left = (
                left_lcp >= right_lcp
                and len(stack) > 1
                and position_ranks[stack[-2]] < position_ranks[top]
            )
            matches_right = (
                right_lcp >= left_lcp and position_rank < position_ranks[top]
            )
            if not (matches_left or matches_right or left_lcp == right_lcp == 0):
                break
            lengths[stack.pop()], lcps[entry] = max(left_lcp, right_lcp), min(
                left_lcp, right_lcp
            )
        stack.append(entry)
    return lcps[:count], lengths
