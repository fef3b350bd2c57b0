"""Test the Jaccard join against brute force, and its Bayesian pruning against numerical integration."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from meadowgrid.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from meadowgrid.llm.minhash import MinHash
from meadowgrid.llm.queries import near_duplicate_classes
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    WORDS,
    make_df,
    find_connected_components,
    generate_prose,
    with_clashing_columns,
)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    words_by_doc = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_doc.items()
        if words
    }
    neighbours = {doc_id: set() for doc_id in texts}
    for a, b in combinations(shingles, 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids = find_connected_components(neighbours)
    return [
        (
            doc_id,
            component_ids[doc_id],
            len(neighbours[doc_id]),
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate texts covering several near-duplicate patterns.

    Includes exact duplicates, a cluster near the similarity threshold, a clique with peripheral nodes,
    a chain with dissimilar endpoints, and a pair with a Jaccard similarity of exactly 0.8.
    """
    rng = random.Random(4)
    base_words = generate_prose(rng, 70).split()
    chain_words = generate_prose(rng, 200).split()
    texts = [" ".join(base_words)] * 20 + [
        "\n".join(base_words).upper(),
        "few words",
        "Few  words",
        "few more words",
    ]
    for _ in range(60):
        pos = rng.randrange(70)
        texts.append(
            " ".join(
                [
                    *base_words[:pos],
                    rng.choice(WORDS),
                    *base_words[pos + rng.randrange(4) :],
                ]
            )
        )
    clique_words = generate_prose(rng, 400).split()
    for num_edits in [*[1] * 20, *[2] * 6, *range(3, 13)]:
        edit_positions = rng.sample(range(400), num_edits)
        texts.append(
            " ".join(
                rng.choice(WORDS) if pos in edit_positions else word
                for pos, word in enumerate(clique_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        " ".join(chain_words[-12:]),
        " ".join(chain_words[-14:]),
        *(generate_prose(rng, 30) for _ in range(20)),
    ]
    return dict(zip(rng.sample(range(-50, 500), len(texts)), texts))


@pytest.mark.parametrize(("block_nodes", "broadcast_bytes"), [(2048, 2**24), (7, 0)])
def test_clusters_match_brute_force_for_any_block_and_broadcast_size(
    spark, configure, block_nodes, broadcast_bytes
):
    configure("spark.meadowgrid.broadcastBytes", broadcast_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    texts = make_near_duplicate_texts()
    clusters = jaccard_classes(
        make_df(spark, TEXTS_SCHEMA, texts.items()), block_nodes=block_nodes
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(texts)


def test_links_large_near_duplicate_cluster_without_enumerating_pairs(spark):
    base_text = generate_prose(random.Random(6), 60)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{base_text} ', id) AS text"
    )
    assert collect_sorted_rows(
        jaccard_classes(docs).groupBy("class_id", "n_links").count()
    ) == [(0, 29_999, 30_000)]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_prose(random.Random(5), 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "same"),
        (5, "same"),
        (None, "Same"),
        (6, "same"),
    ]
    rows += [
        (6, "other"),
        (7, long_text),
        (8, f"{long_text} end"),
        (9, long_text[: len(long_text) // 2]),
    ]
    docs = with_clashing_columns(make_df(spark, TEXTS_SCHEMA, rows))
    assert collect_sorted_rows(jaccard_classes(docs)) == [
        (None, 5, 2, False),
        *((doc_id, doc_id, 0, True) for doc_id in (1, 2, 3, 4)),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (6, 6, 0, True),
        (7, 7, 1, True),
        (8, 7, 1, False),
        (9, 9, 0, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        rows[i] for i in (0, 1, 2, 3, 4, 8, 9, 11)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_empty_table_or_text_has_no_links(spark, rows):
    assert (
        collect_sorted_rows(jaccard_classes(make_df(spark, TEXTS_SCHEMA, rows)))
        == [(1, 1, 0, True)][: len(rows)]
    )


def test_near_duplicate_query_matches_brute_force(spark, tiny_dir, tiny_texts):
    assert collect_sorted_rows(
        near_duplicate_classes(spark, tiny_dir)
    ) == brute_force_clusters(tiny_texts)


@pytest.mark.parametrize(("agreeing", "compared"), [(20, 32), (30, 32), (150, 192)])
def test_posterior_matches_numerical_integration(agreeing, compared):
    similarities = (np.arange(100_000) + 0.5) / 100_000
    likelihood = similarities**agreeing * (1 - similarities) ** (compared - agreeing)
    expected = likelihood[similarities >= 0.8].sum() / likelihood.sum()
    assert MinHash().probability_of_match(agreeing, compared) == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 0.998, 1), (50, 0, 0.002)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    minhash = MinHash(shingle_words=1)
    num_pairs = 2000
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(num_pairs)
        for size in (100, shared)
    ]
    signatures = minhash.signatures(minhash.shingles(pa.array(texts)))
    left, _ = minhash.prune(
        signatures, np.arange(0, 2 * num_pairs, 2), np.arange(1, 2 * num_pairs, 2)
    )
    assert least <= len(left) / num_pairs <= most
