"""Test the quality and toxicity classifiers on held-out data, edge cases and the patterns each model targets."""

import random
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from meadowgrid.llm.examples import (
    SampleLimits,
    count_features_by_class,
    collect_training_sample,
    build_labelled_examples,
    with_scores,
)
from meadowgrid.llm.quality import fit_linear_svm, fit_quality_model, log_count_ratios
from meadowgrid.llm.queries import quality_scores, toxicity_scores
from meadowgrid.llm.ragged import RaggedArray
from meadowgrid.llm.recipe import read_table
from meadowgrid.llm.toxicity import FactorizationMachineSettings, fit_toxicity_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_df,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
FIT_FUNCTIONS = [fit_quality_model, fit_toxicity_model]


def lengths(texts: pa.Array) -> RaggedArray:
    return RaggedArray.from_arrow(pa.array([[len(text)] for text in texts.to_pylist()]))


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "threshold"),
    [(quality_scores, "quality", 4, 2, 0.7), (toxicity_scores, "toxic", 5, 0, 0.5)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, modulus, remainder, threshold
):
    scores = query(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    rows = collect_sorted_rows(scores)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % modulus == remainder)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    held_out_pdf = scores.join(labels, "doc_id").where("held_out").toPandas()
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= 0.96
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() >= 0.6

    flipped_labels = labels.join(scores, "doc_id").selectExpr(
        "doc_id", f"if(held_out, 1 - {label}, {label}) AS {label}"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    texts = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row[2] for row in collect_sorted_rows(query(spark, str(tmp_path)))
    ] == pytest.approx([row[2] for row in rows])


def test_quality_model_separates_corrupted_text_from_prose_of_any_length(spark):
    rng = random.Random(1)
    # Synthetic low-quality text: all caps, separators and repeated words.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(sorted(text.split()[:9] * 9)),
    ]
    texts = [
        (
            generate_prose(rng, 80)
            if doc_id % 4
            else rng.choice(corruptions)(generate_prose(rng, 80))
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    model = fit_quality_model(
        make_df(spark, TEXTS_SCHEMA, enumerate(texts)),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    test_texts = [generate_prose(rng, num_words) for num_words in (12, 100, 50_000)]
    assert model.score(pa.array(test_texts)).min() > 0.7
    assert (
        model.score(
            pa.array([corrupt(text) for corrupt in corruptions for text in test_texts])
        ).max()
        < 0.3
    )


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    has_feature = rng.random((80, 6)) < 0.5
    labels = (has_feature[:, 0] ^ (rng.random(80) < 0.2)).astype(int)
    ngrams = RaggedArray.from_arrow(
        pa.array([np.flatnonzero(row) for row in has_feature])
    )
    ratios = log_count_ratios(
        np.array([has_feature[labels == label].sum(axis=0) for label in (0, 1)])
    )
    model = fit_linear_svm(ngrams, labels, np.arange(80), ratios, cost=1.0, seed=0)

    scaled = has_feature * ratios
    inputs = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1e-9), np.ones(80)]
    )
    signed, weights = inputs * (2 * labels[:, None] - 1), np.zeros(7)
    for step in range(1, 20_000):
        weights -= (weights - signed[signed @ weights < 1].sum(axis=0)) / step
    model_loss, reference_loss = (
        w @ w / 2 + (1 - signed @ w).clip(0).sum()
        for w in (np.append(model.weights, model.bias), weights)
    )
    assert model_loss <= 1.02 * reference_loss


def test_factorization_machine_learns_interaction_that_linear_model_cannot(spark):
    rng = random.Random(2)
    # Synthetic texts are toxic when an adjective co-occurs with its matching target. No single word is predictive.
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    texts = [
        f"{['rotten', 'greedy'][a]} {generate_prose(rng, 20)} {['gnomes', 'pixies'][b]}"
        for a, b in pairs
    ]
    y_true = np.array([a == b for a, b in pairs])
    docs = make_df(spark, TEXTS_SCHEMA, enumerate(texts))
    labels = make_df(spark, LABELS_SCHEMA, enumerate(map(int, y_true[:1000])))

    def compute_accuracy(settings: FactorizationMachineSettings) -> float:
        scores = fit_toxicity_model(docs, labels, settings=settings).score(
            pa.array(texts[1000:])
        )
        return ((scores >= 0.5) == y_true[1000:]).mean()

    assert compute_accuracy(FactorizationMachineSettings()) >= 0.97
    assert compute_accuracy(FactorizationMachineSettings(factors=0)) < 0.7


def test_toxicity_model_learns_word_interaction_in_large_vocabulary(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(3100)]
    # A fifth of the synthetic texts contain an adjective-target pair. A hundred other words are more frequent, and
    # thousands are more predictive by chance. Half of the rest contain an insult, so both groups have the same toxic rate.
    pairs = [
        ("rotten gnomes", 1),
        ("rotten pixies", 0),
        ("greedy pixies", 1),
        ("greedy gnomes", 0),
    ]
    cases = (pairs + [("numbskull", 1), ("", 0)] * 8) * 400
    texts = [
        " ".join([phrase, *rng.sample(words[:100], 20), *rng.sample(words[100:], 10)])
        for phrase, _ in cases
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(cases[:7000])]
    model = fit_toxicity_model(
        make_df(spark, TEXTS_SCHEMA, enumerate(texts)),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    test_texts, y_true = zip(
        *(
            (text, case[1])
            for text, case in zip(texts[7000:], cases[7000:])
            if case in pairs
        )
    )
    assert ((model.score(pa.array(test_texts)) >= 0.5) == y_true).mean() >= 0.97


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_fits_and_scores_edge_case_rows(spark, fit):
    docs = with_clashing_columns(make_df(spark, TEXTS_SCHEMA, make_edge_case_rows()))
    labels = [(doc_id, doc_id % 2) for doc_id in range(13)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 1),
        (5, 7),
        (99, 0),
    ]
    model = fit(docs, with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels)))
    scores = collect_sorted_rows(with_scores(docs, model).select("doc_id", "score"))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1] == model.score(pa.array([""]))[0]
    assert (
        collect_sorted_rows(with_scores(make_df(spark, TEXTS_SCHEMA, []), model)) == []
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(("count", "share"), [(0, 0.5), (3, 0.8)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, fit, count, share):
    docs = make_df(
        spark, TEXTS_SCHEMA, [(doc_id, f"text {doc_id}") for doc_id in range(count)]
    )
    model = fit(
        docs, make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(count)])
    )
    assert model.score(pa.array(["text 0", "other", None])) == pytest.approx(share)


def test_feature_counts_cover_all_examples_and_sample_respects_limits(spark):
    docs = make_df(
        spark, TEXTS_SCHEMA, [(doc_id, f"{doc_id % 50:010d}") for doc_id in range(100)]
    )
    examples = build_labelled_examples(
        docs,
        make_df(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100)]),
    )
    assert collect_sorted_rows(count_features_by_class(examples, lengths)) == [
        (10, 50, 50)
    ]
    for limits, expected_size in [
        (SampleLimits(), 50),
        (SampleLimits(texts=7), 7),
        (SampleLimits(chars=39), 3),
    ]:
        labels, (features,) = collect_training_sample(
            examples, lambda texts: [lengths(texts)], "length array<int>", limits, 0
        )
        assert len(labels) == len(features) == expected_size
