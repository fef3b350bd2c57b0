"""Mix sources according to target weights, where a document may belong to several sources.

Spark sums document sizes by membership pattern, the set of sources a document belongs to. A
minimum-cost flow allocates these capacities to the source quotas. The cost grows with how often a
pattern's text has already been sampled, so repetition is spread as evenly as the quotas allow.

Each pattern's documents form a circular sequence ordered by a seeded hash (``ticket``), and its sources
sample consecutive segments of it, wrapping around after each epoch (``lap``). A segment samples a
document each time it covers the document's end offset. If sampling would stop mid-document, later
documents that fit (fillers) fill the gap instead. Prefix sums map segment bounds to tickets, so sampling
takes one comparison and one lookup per row, and text is shuffled only if there are too many fillers to
broadcast.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meadowgrid.llm.rows import collect_at_most, hash_block, with_prefix_sums
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import keeps_only_result, materialize

type Source = str | None
type Pattern = tuple[Source, ...]

MAX_PATTERNS = 100_000
# Number of steps in which the per-token cost increases during each epoch over a pattern.
COST_STEPS = 16

_SEGMENT_SCHEMA = """pattern array<string>, lap bigint, given bigint,
    source string, source_size bigint, target double, start bigint, stop bigint"""


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Mapping[Source, float],
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    most_patterns: int = MAX_PATTERNS,
) -> DataFrame:
    """Add a ``copies`` column with the number of times each row is sampled, at most ``max_repeats``.

    ``sources`` is an array of the row's source names, and ``size`` is its token count. The token budget
    is ``total_share`` times the total size of all rows, split by ``compute_capped_targets``. An
    additional ``credits`` column lists, for each of the row's sources, ``source``, ``source_size``,
    ``target`` and the ``copies`` attributed to it. A source that overlaps no other deviates from its
    target by at most half of the shortest document skipped for its final gap. Other sources deviate by
    less than two documents per pattern, unless their targets exceed what their documents can supply.

    A null name is treated as a regular source. Rows with a null or empty array are never sampled, and
    sources without a weight receive no tokens. Null or negative sizes count as 0. Every row counts, and
    rows in a pattern with the same or a null ``doc_id`` are sampled together. The flow is solved on the
    driver, so ValueError is raised if there are more than ``most_patterns`` patterns.
    """
    require_int_in_range("max_repeats", max_repeats, 1)
    if total_share < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("total_share and the weights must not be negative")
    pattern = array_sort(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    ).alias("pattern")
    sort_key = xxhash64(lit(seed), "doc_id").alias("ticket")
    sized = docs.select(
        pattern, sort_key, greatest(size.cast("bigint"), lit(0)).alias("size")
    )
    plan = _build_sampling_plan(sized, weights, total_share, max_repeats, most_patterns)

    def count_copies_up_to(bound: Column) -> Column:
        fills_gap = bound["is_final"] & col("is_filler")
        return bound["laps"] + zeroifnull(
            ((col("ticket") <= bound["last_ticket"]) | fills_gap).cast("bigint")
        )

    def build_credit(segment: Column) -> Column:
        copies = (
            (count_copies_up_to(segment["stop"]) - count_copies_up_to(segment["start"]))
            .cast("int")
            .alias("copies")
        )
        return struct(
            *(
                segment[name].alias(name)
                for name in ("source", "source_size", "target")
            ),
            copies,
        )

    keyed = docs.select(
        struct("*").dropFields("credits", "copies").alias("row"), pattern, sort_key
    )
    credits = coalesce(transform("stretches", build_credit), array()).alias("credits")
    segments = plan.where("NOT is_filler").select("pattern", "stretches")
    fillers = plan.where("is_filler").drop("stretches")
    flagged = join_lookup(keyed, fillers, ["pattern", "ticket"], ["ticket"], "left")
    with_credits = flagged.join(broadcast(segments), "pattern", "left").select(
        "row", credits
    )
    copies = aggregate("credits.copies", lit(0), lambda acc, x: acc + x)
    return with_credits.withColumn("copies", copies).select(
        "row.*", "credits", "copies"
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each row from ``mix_sources`` ``copies`` times, and drop the ``copies`` and ``credits`` columns."""
    return mixed.withColumn("copies", explode(array_repeat(lit(0), "copies"))).drop(
        "copies", "credits"
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Split ``budget`` by weight, cap each source at ``max_repeats`` times its size, and redistribute the excess."""
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        targets[source] = min(
            budget * shares[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def allocate_tokens(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's tokens to its sources by solving a minimum-cost maximum flow.

    Only arcs into patterns have a cost: there is one per repetition step, each more expensive than the
    last. Successive shortest paths can therefore be found by visiting these arcs in order of increasing
    cost and pushing each one's tokens along any residual path to a source with unmet quota.
    """
    flows = {pattern: dict.fromkeys(pattern, 0) for pattern in capacities}
    patterns_by_source: dict[Source, list[Pattern]] = defaultdict(list)
    for pattern in capacities:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    demand, dead_ends = dict(quotas), set()

    def find_augmenting_path(start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the path's forward arcs. Each later pattern diverts the same flow from the previous arc's source."""
        visited = set(start)
        paths = deque([(start, source)] for source in start if source not in dead_ends)
        while paths:
            path = paths.popleft()
            current_source = path[-1][1]
            if demand[current_source]:
                return path
            for pattern in patterns_by_source[current_source]:
                if flows[pattern][current_source]:
                    next_sources = [
                        source
                        for source in pattern
                        if source not in visited and source not in dead_ends
                    ]
                    paths.extend([*path, (pattern, source)] for source in next_sources)
                    visited.update(next_sources)
        dead_ends.update(visited)
        return []

    for step in range(max_repeats * COST_STEPS):
        for start, capacity in capacities.items():
            supply = capacity * (step + 1) // COST_STEPS - capacity * step // COST_STEPS
            while supply and (forward := find_augmenting_path(start)):
                backward = [
                    (pattern, source) for (_, source), (pattern, _) in pairwise(forward)
                ]
                amount = min(
                    supply,
                    demand[forward[-1][1]],
                    *(flows[pattern][source] for pattern, source in backward),
                )
                for arcs, delta in ((forward, amount), (backward, -amount)):
                    for pattern, source in arcs:
                        flows[pattern][source] += delta
                demand[forward[-1][1]] -= amount
                supply -= amount
    return flows


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


@keeps_only_result
def _build_sampling_plan(
    sized: DataFrame,
    weights: Mapping[Source, float],
    total_share: float,
    max_repeats: int,
    most_patterns: int,
) -> DataFrame:
    """Return a row per ``pattern`` with its sources' segments (``stretches``), plus a row per filler ``ticket``."""
    doc_sizes = materialize(
        sized.groupBy("pattern", "ticket").agg(F.sum("size").alias("size"))
    )
    size_rows = collect_at_most(
        doc_sizes.groupBy("pattern").agg(F.sum("size")),
        most_patterns,
        "membership patterns",
    )
    size_rows.sort(key=lambda row: [source_order(source) for source in row["pattern"]])
    capacities = {tuple(pattern): capacity for pattern, capacity in size_rows}
    sizes: dict[Source, int] = defaultdict(int)
    for pattern, capacity in capacities.items():
        for source in pattern:
            sizes[source] += capacity
    targets = compute_capped_targets(
        sizes, weights, Fraction(total_share) * sum(capacities.values()), max_repeats
    )
    flows = allocate_tokens(
        capacities,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )
    totals = {
        pattern: sum(allocation.values()) for pattern, allocation in flows.items()
    }
    segment_rows = [
        (
            list(pattern),
            capacities[pattern] or 1,
            totals[pattern],
            source,
            sizes[source],
            float(targets[source]),
            *span,
        )
        for pattern, allocation in flows.items()
        for source, span in zip(
            allocation, pairwise(accumulate(allocation.values(), initial=0))
        )
    ]
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, segment)) for segment in segment_rows], schema
    )
    segments = sized.sparkSession.createDataFrame(table)
    doc_offsets = _with_cumulative_offsets(doc_sizes)
    resolved_segments = _resolve_segment_bounds(doc_offsets, segments).withColumn(
        "is_filler", lit(False)
    )
    fillers = _select_filler_documents(doc_offsets, segments).withColumn(
        "is_filler", lit(True)
    )
    return resolved_segments.unionByName(fillers, allowMissingColumns=True)


def _with_cumulative_offsets(sizes: DataFrame) -> DataFrame:
    """Add ``before``, the total size of the preceding documents in the pattern, and materialize the result."""
    return materialize(
        with_prefix_sums(
            sizes,
            ["pattern"],
            hash_block("ticket"),
            ["ticket"],
            {"before": col("size")},
        )
    )


def _resolve_segment_bounds(doc_offsets: DataFrame, segments: DataFrame) -> DataFrame:
    """Express each segment bound as full epochs (``laps``) plus the ``last_ticket`` covered in the next epoch."""
    bound_exprs = [expr(f"""struct(
            max({bound} div lap) AS laps,
            max(ticket) FILTER (WHERE before + greatest(size, 1) <= {bound} % lap) AS last_ticket,
            max({bound} = given) AS is_final
        ) AS {bound}""") for bound in ("start", "stop")]
    source_cols = ["source", "source_size", "target"]
    resolved = (
        doc_offsets.join(broadcast(segments), "pattern")
        .groupBy("pattern", *source_cols)
        .agg(*bound_exprs)
    )
    segment = struct(*source_cols, "start", "stop")
    return resolved.groupBy("pattern").agg(
        sort_array(collect_list(segment)).alias("stretches")
    )


def _select_filler_documents(doc_offsets: DataFrame, segments: DataFrame) -> DataFrame:
    """Greedily fill the gap with documents from the cutoff on, adding the shortest skipped one if it lowers the error.

    Each pass computes prefix sums over the documents that could still fit and selects them up to the first overflow.
    The next pass considers only those that fit the remaining gap, so the random ticket order needs few passes.
    """
    remainders = (
        segments.selectExpr("pattern", "given % lap AS rest")
        .where("rest > 0")
        .distinct()
    )
    cutoff_docs = doc_offsets.join(broadcast(remainders), "pattern").where(
        "before <= rest AND rest < before + size"
    )
    gaps = cutoff_docs.selectExpr("pattern", "rest - before AS gap", "ticket AS cut")
    columns = ["pattern", "ticket", "size", "gap"]
    # A document at least twice the size of the gap can neither fit nor lower the error.
    eligible = doc_offsets.join(broadcast(gaps), "pattern").where(
        "ticket >= cut AND size > 0 AND size < 2 * gap"
    )
    candidates = materialize(eligible.select(*columns))

    fillers = candidates.limit(0)
    pending = candidates.where("size <= gap")
    while not pending.isEmpty():
        scanned = (
            _with_cumulative_offsets(pending)
            .withColumn("gap", expr("gap - before - size"))
            .select(*columns)
        )
        selected = scanned.where("gap >= 0")
        overflow = scanned.where("gap < 0").drop("gap")
        new_gaps = selected.groupBy("pattern").agg(F.min("gap").alias("gap"))
        fillers = fillers.union(selected)
        pending = overflow.join(broadcast(new_gaps), "pattern").where("size <= gap")

    skipped = candidates.join(fillers, ["pattern", "ticket"], "left_anti")
    shortest_skipped = (
        skipped.selectExpr("pattern", "gap", "struct(size, ticket) AS spare")
        .unionByName(fillers.select("pattern", "gap"), allowMissingColumns=True)
        .groupBy("pattern")
        .agg(F.min("gap").alias("gap"), F.min("spare").alias("spare"))
    )
    overshoot_fillers = shortest_skipped.where("spare.size < 2 * gap").select(
        "pattern", "spare.ticket"
    )
    return fillers.select("pattern", "ticket").union(overshoot_fillers)
