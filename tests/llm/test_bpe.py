"""Test BPE against the tokenizers library, and its merge step against a naive reference implementation."""

import hashlib
import json
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meadowgrid.llm.bpe import (
    BpeTokenizer,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from meadowgrid.llm.merge_table import MergeTable
from meadowgrid.llm.queries import bpe_digests
from meadowgrid.llm.ragged import RaggedArray
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_df,
    make_edge_case_rows,
    sort_rows,
    with_clashing_columns,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_dir) -> tuple[BpeTokenizer, Tokenizer]:
    return BpeTokenizer(tokenizer_dir / request.param), Tokenizer.from_file(
        str(tokenizer_dir / request.param)
    )


def reference_bpe_merge(
    word: list[int], merges: dict[tuple[int, int], int]
) -> list[int]:
    while candidates := [
        (merges[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in merges
    ]:
        merged_id, pos = min(candidates)
        word = [*word[:pos], merged_id, *word[pos + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(12))
def test_speculative_encoding_matches_reference_for_random_merge_lists(seed):
    rng = random.Random(seed)
    merges = {}
    vocab = [[0], [1]]
    while len(merges) < 14:
        pair = rng.randrange(len(vocab)), rng.randrange(len(vocab))
        if pair not in merges and len(symbols := vocab[pair[0]] + vocab[pair[1]]) <= 6:
            merges[pair] = len(vocab)
            vocab.append(symbols)
    table = MergeTable(
        len(vocab), [(*pair, merged_id) for pair, merged_id in merges.items()]
    )
    words = [
        rng.choices([0, 1], k=rng.choice([1, 2, 3, 5, 8, 13, 140])) for _ in range(200)
    ]
    encoded = table.encode(RaggedArray.from_arrow(pa.array(words)))
    assert encoded.to_arrow().to_pylist() == [
        reference_bpe_merge(word, merges) for word in words
    ]

    tokens = [
        token
        for token, symbols in enumerate(vocab)
        if reference_bpe_merge(symbols, merges) == [token]
    ]
    pairs = list(product(tokens, repeat=2))
    expected = [
        reference_bpe_merge(vocab[left] + vocab[right], merges) == [left, right]
        for left, right in pairs
    ]
    assert table.compatible(*np.array(pairs).T).tolist() == expected


def test_only_words_with_incompatible_pairs_fall_back_to_merging(monkeypatch):
    table = MergeTable(5, [(1, 2, 3), (0, 1, 4)])
    merge_calls = []
    original_merge = table._merge_side_by_side
    monkeypatch.setattr(
        table,
        "_merge_side_by_side",
        lambda words: merge_calls.append(words) or original_merge(words),
    )
    encoded = table.encode(RaggedArray.from_arrow(pa.array([[0, 1, 0], [0, 1, 2]])))
    assert encoded.to_arrow().to_pylist() == [[4, 0], [0, 3]]
    assert merge_calls[0].to_arrow().to_pylist() == [[0, 1, 2]]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n 'stle1.́") | st.characters(codec="utf-8")),
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(both, texts):
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_encodes_and_decodes_edge_case_rows(spark, both):
    tokenizer, reference = both
    encoded = encode_documents(
        with_clashing_columns(make_df(spark, TEXTS_SCHEMA, make_edge_case_rows())),
        tokenizer,
    )
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(encoded) == sort_rows(expected)
    decoded = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert collect_sorted_rows(decode_documents(encoded, tokenizer)) == sort_rows(
        decoded
    )
    assert (
        collect_sorted_rows(
            encode_and_decode(make_df(spark, TEXTS_SCHEMA, []), tokenizer)
        )
        == []
    )


def test_byte_level_bpe_round_trips_text_and_skips_invalid_ids(spark, tokenizer_dir):
    tokenizer = BpeTokenizer(tokenizer_dir / "byte_bpe_50k.json")
    round_trip_df = encode_and_decode(
        make_df(spark, TEXTS_SCHEMA, enumerate(EDGE_CASE_TEXTS)), tokenizer
    )
    assert [
        text for _, text in collect_sorted_rows(round_trip_df.drop("token_ids"))
    ] == [text or "" for text in EDGE_CASE_TEXTS]
    # Synthetic corrupt input: a null array, out-of-vocabulary IDs and a truncated two-byte character.
    corrupt_df = make_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(0, None), (1, [64, None, -5, 10**6]), (2, [127])],
    )
    assert collect_sorted_rows(decode_documents(corrupt_df, tokenizer)) == [
        (0, ""),
        (1, "a"),
        (2, "�"),
    ]


def test_bpe_digests_query_matches_reference(
    spark, tiny_dir, tiny_texts, tokenizer_dir
):
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = []
    for doc_id, text in tiny_texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload.encode()).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(bpe_digests(spark, tiny_dir)) == sorted(expected)


@pytest.mark.parametrize(
    ("part", "change"),
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"use_regex": False})],
)
def test_rejects_unsupported_tokenizer_config(tokenizer_dir, tmp_path, part, change):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    config[part] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="tokenizer"):
        BpeTokenizer(tmp_path / "changed.json")
