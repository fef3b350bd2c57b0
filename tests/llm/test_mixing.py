"""Tests for source mixing: capped targets, token allocation against brute force, and document sampling."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meadowgrid.llm.mixing import (
    COST_STEPS,
    compute_capped_targets,
    mix_sources,
    repeat_rows,
    allocate_tokens,
)
from meadowgrid.llm.queries import source_mix
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df, with_clashing_columns

MEMBERS_SCHEMA = "doc_id bigint, sources array<string>, words bigint"


def reference_capped_targets(
    sizes: dict, weights: dict, total: float, cap: int
) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (total - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        over_cap = {
            source: cap * sizes[source]
            for source in uncapped
            if targets[source] > cap * sizes[source]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


@pytest.mark.parametrize("seed", range(10))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 5, 50, 500]) for name in "abcdef"}
    weights = {name: rng.choice([1, 2, 5]) for name in sizes}
    total = rng.choice([0.5, 1.5, 3]) * sum(sizes.values())
    assert compute_capped_targets(sizes, weights, Fraction(total), 2) == pytest.approx(
        reference_capped_targets(sizes, weights, total, 2)
    )


@pytest.mark.parametrize("seed", range(20))
def test_token_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    capacities = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = inflow <= Counter(quotas) and all(
            outflow[name] <= 2 * capacities[name] for name in patterns
        )
        negated_costs = [
            -(token + 1) * COST_STEPS // capacities[name]
            for name in patterns
            for token in range(outflow[name])
        ]
        return is_feasible, sum(amounts), sum(negated_costs)

    flows = allocate_tokens(capacities, quotas, 2)
    best_score = max(
        map(
            score_flow,
            product(*(range(2 * capacities[pattern] + 1) for pattern, _ in arcs)),
        )
    )
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_shared_documents_are_allocated_to_minimize_repetition(spark):
    patterns = (
        [["web"]] * 600
        + [["web", "code"], ["code", "web", "code"]] * 100
        + [["code"]] * 200
    )
    docs = make_df(
        spark,
        MEMBERS_SCHEMA,
        [(doc_id, sources, 10) for doc_id, sources in enumerate(patterns)],
    )

    def run_mix(df, seed):
        return mix_sources(
            df, col("sources"), col("words"), {"web": 1, "code": 1}, 0.8, seed=seed
        )

    mix = run_mix(docs, seed=0)
    credits = mix.selectExpr(
        "size(sources) > 1 AS is_shared", "inline(credits)"
    ).groupBy("is_shared", "source")
    expected = [
        (False, "code", 200),
        (False, "web", 400),
        (True, "code", 200),
        (True, "web", 0),
    ]
    assert collect_sorted_rows(credits.sum("copies")) == expected
    sampled = collect_sorted_rows(repeat_rows(mix))
    assert len(sampled) == len({row[0] for row in sampled}) == 800
    assert sampled == collect_sorted_rows(
        repeat_rows(run_mix(docs.repartition(7), seed=0))
    )
    assert sampled != collect_sorted_rows(repeat_rows(run_mix(docs, seed=1)))


def test_short_documents_fill_remaining_budget_when_long_document_does_not_fit(spark):
    sizes = [1000, *[10] * 60]
    names = [f"source {number}" for number in range(12)]
    docs = make_df(
        spark,
        MEMBERS_SCHEMA,
        [
            (doc_id, [name], size)
            for doc_id, (name, size) in enumerate(product(names, sizes))
        ],
    )
    mix = mix_sources(
        docs, col("sources"), col("words"), dict.fromkeys(names, 1), total_share=1.31
    )
    source_stats = mix.groupBy("sources").agg(
        F.sum(col("words") * col("copies")), F.min("copies"), F.max("copies")
    )
    assert collect_sorted_rows(source_stats.drop("sources")) == [(2100, 1, 2)] * len(
        names
    )


def test_large_remaining_budget_is_filled_from_all_later_documents(spark):
    rng = random.Random(5)
    names = [f"source {number}" for number in range(6)]
    sizes = [300_000, *rng.choices([1, 7, 10, 40, 90], k=1500)]
    docs = make_df(
        spark,
        MEMBERS_SCHEMA,
        [
            (doc_id, [name], size)
            for doc_id, (name, size) in enumerate(product(names, sizes))
        ],
    )
    mix = mix_sources(
        docs, col("sources"), col("words"), dict.fromkeys(names, 1), total_share=0.05
    )
    ordered_credits = (
        mix.selectExpr("xxhash64(0, doc_id) AS ticket", "words", "inline(credits)")
        .toPandas()
        .sort_values("ticket")
    )
    filler_counts = []
    for _, rows in ordered_credits.groupby("source"):
        remaining, word_counts, expected = (
            round(rows.target.max()),
            list(rows.words),
            [],
        )
        for size in word_counts:
            expected.append(int(size <= remaining))
            remaining -= size * expected[-1]
        size, index = min(
            (size, index)
            for index, size in enumerate(word_counts)
            if not expected[index]
        )
        expected[index] = int(size < 2 * remaining)
        assert list(rows.copies) == expected
        filler_counts.append(sum(expected[word_counts.index(300_000) :]))
    assert max(filler_counts) > 300


def test_overlapping_sources_split_copies_of_variable_length_documents(spark):
    rng = random.Random(4)
    patterns = [["a"], ["a", "b"], ["b", "c"], ["a", "b", "c"], ["c", "unweighted"]]
    docs = make_df(
        spark,
        MEMBERS_SCHEMA,
        [
            (doc_id, rng.choice(patterns), rng.choice([0, 1, 7, 60]))
            for doc_id in range(900)
        ],
    )
    mix = mix_sources(
        docs, col("sources"), col("words"), {"a": 3, "b": 2, "c": 2}, total_share=1.3
    )
    credits = mix.selectExpr("words", "copies AS total", "inline(credits)").toPandas()
    assert (credits.copies >= 0).all() and credits.total.between(1, 2).all()
    assert not credits[credits.source == "unweighted"].copies.any()
    for _, rows in credits.groupby("source"):
        assert abs((rows.words * rows.copies).sum() - rows.target.max()) < 3 * 2 * 60


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        (1, ["a"], 5),
        (1, ["a"], 5),
        (None, ["a"], None),
        (2, [None], 10),
        (3, None, 4),
        (4, [], 4),
    ]
    rows += [(5, ["unweighted"], 2), (6, ["empty"], -3)]
    docs = with_clashing_columns(make_df(spark, MEMBERS_SCHEMA, rows))
    weights = {"a": 1, None: 1, "empty": 9}
    mix = mix_sources(docs, col("sources"), col("words"), weights, total_share=5)
    expected = [(None, 2), (1, 2), (1, 2), (2, 2), (3, 0), (4, 0), (5, 0), (6, 0)]
    assert collect_sorted_rows(mix.select("doc_id", "copies")) == expected
    assert collect_sorted_rows(mix.select("ticket", "pattern", "row").distinct()) == [
        ("extra",) * 3
    ]
    assert (
        collect_sorted_rows(
            mix_sources(docs.limit(0), col("sources"), col("words"), weights)
        )
        == []
    )
    with pytest.raises(ValueError, match="more than 2 membership patterns"):
        mix_sources(docs, col("sources"), col("words"), weights, most_patterns=2)


def test_source_mix_query_meets_targets_within_half_a_document(
    spark, tiny_dir, tiny_texts
):
    mix = source_mix(spark, tiny_dir).toPandas()
    word_counts = {
        doc_id: len(re.findall("[^ \t-\r]+", text))
        for doc_id, text in tiny_texts.items()
    }
    assert dict(zip(mix.doc_id, mix["size"])) == word_counts
    assert (mix.taken <= 2 * mix["size"]).all()
    sizes = mix.groupby("source")["size"].sum().to_dict()
    targets = reference_capped_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5 * sum(sizes.values()), 2
    )
    for source, rows in mix.groupby("source"):
        assert set(rows.source_size) == {
            sizes[source]
        } and rows.target.to_numpy() == pytest.approx(targets[source])
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max() / 2 + 1
