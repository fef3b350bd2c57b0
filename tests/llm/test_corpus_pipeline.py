"""Test each stage of the corpus pipeline on the output of the previous stage."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meadowgrid.llm.recipe import read_table
from meadowgrid.workspace import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_line_dedup import reference_line_dedup

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_produces_expected_output(
    spark, tiny_dir, tokenizer_dir, monkeypatch
):
    stage_inputs = []

    def record_inputs(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            collect_sorted_rows(docs)
        ) or stage(spark, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in STAGES.items()],
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, tiny_dir).select("doc_id", "token_ids")
    )
    raw, filtered, line_deduped, doc_deduped, mixed = stage_inputs

    assert set(filtered) < set(raw)
    texts = {row[0]: row[1] for row in filtered}
    labels = collect_sorted_rows(
        read_table(spark, tiny_dir, "labels").select("doc_id", "quality")
    )
    assert sum(
        (doc_id in texts) != quality for doc_id, quality in labels
    ) <= 0.03 * len(labels)
    expected = [
        (doc_id, text, len(text))
        for doc_id, text, _ in reference_line_dedup(texts, 1, 0)
        if text.strip()
    ]
    assert [(row[0], row[1], row[4]) for row in line_deduped] == expected
    clusters = brute_force_clusters({row[0]: row[1] for row in line_deduped})
    assert doc_deduped == [
        row
        for row, (_, _, _, is_canonical) in zip(line_deduped, clusters)
        if is_canonical
    ]
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(row[1].split()) for row in rows) for rows in (doc_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    assert encoded == [
        (row[0], reference.encode(row[1], add_special_tokens=False).ids)
        for row in mixed
    ]


def test_removes_near_duplicate_with_no_identical_lines(spark, tiny_dir):
    text = generate_prose(random.Random(1), 200)
    rows = [(2, text, "en", "web", len(text)), (1, f"{text} Extra", None, None, None)]
    assert (
        collect_sorted_rows(
            STAGES["jaccard_join"](
                spark, make_df(spark, DOCUMENTS_SCHEMA, rows), tiny_dir
            )
        )
        == rows[1:]
    )


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, side_by_side, tiny_dir, tiny_texts, name, is_empty
):
    # The classifier may reject every edge-case text, so include one document labelled as high quality.
    high_quality_id = (
        read_table(spark, tiny_dir, "labels").filter("quality = 1").first()["doc_id"]
    )
    texts = [*make_edge_case_rows(), (99, tiny_texts[high_quality_id])]
    rows = [(*row, None, [None, "web"][i % 2], None) for i, row in enumerate(texts)]

    def run_stage(name, is_empty):
        docs = with_clashing_columns(
            make_df(spark, DOCUMENTS_SCHEMA, [] if is_empty else rows)
        )
        return materialize(STAGES[name](spark, docs, tiny_dir))

    result = side_by_side(run_stage)
    assert result.isEmpty() == is_empty
    if name != "bpe_encoding":
        assert result.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes and set(
            collect_sorted_rows(result)
        ) <= set(rows)
