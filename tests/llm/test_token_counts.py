"""Token counts against the unigram model of the tokenizers library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers
from tokenizers.models import Unigram

from meadowgrid.llm import recipe
from meadowgrid.llm.queries import token_counts
from meadowgrid.llm.token_counts import (
    TokenizerFileCounter,
    UnigramCounter,
    count_tokens,
    load_piece_scores,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_df,
    make_edge_case_rows,
    sort_rows,
    with_clashing_columns,
)


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*dict.fromkeys(reserved, min(scores.values())).items(), *scores.items()],
        0,
        byte_fallback,
    )


@pytest.fixture(scope="module")
def pieces(tokenizer_dir) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def expected_count(pieces):
    model = build_reference_model(
        load_piece_scores(pieces, scores_are_ranks=True), byte_fallback=True
    )
    return lambda text: len(model.tokenize(pieces.normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(15))
def test_ties_and_unknown_characters_match_reference_model(seed, byte_fallback):
    rng = random.Random(seed)
    letters = "abé▁" if seed % 3 == 0 else "abé"
    words = [
        rng.choice(["", "▁"]) + "".join(rng.choices(letters, k=rng.randint(1, 4)))
        for _ in range(25)
    ]
    scores = {
        word: -float(rng.randint(1, 4)) for word in [*words, "▁"][: 25 + seed % 2]
    }
    texts = ["".join(rng.choices("aabbé▁語", k=rng.randrange(25))) for _ in range(300)]
    model = build_reference_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
    assert counts.tolist() == [len(model.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_final_piece_over_fewer_pieces():
    counter = UnigramCounter({"abc": -2, "d": -1, "a": -1, "b": -1, "cd": -1, "c": -9})
    assert counter.count(pa.array(["abcd"])).tolist() == [3]


def test_count_tokens_handles_edge_case_rows(spark, expected_count):
    counter = recipe.load_token_counter()
    counts_df = count_tokens(
        with_clashing_columns(make_df(spark, TEXTS_SCHEMA, make_edge_case_rows())),
        counter,
    )
    expected = [
        (doc_id, expected_count(text), "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        counts_df.select("doc_id", "n_tokens", "score")
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(count_tokens(make_df(spark, TEXTS_SCHEMA, []), counter))
        == []
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("splits", [False, True])
def test_tokenizer_file_counts_match_encoded_length(
    spark, tmp_path, pieces, splits, byte_fallback
):
    scores = {
        piece: score / 3
        for piece, score in load_piece_scores(pieces, scores_are_ranks=True).items()
    }
    tokenizer = Tokenizer(build_reference_model(scores, byte_fallback))
    if splits:
        tokenizer.normalizer, tokenizer.pre_tokenizer = (
            normalizers.NFKC(),
            pre_tokenizers.Metaspace(),
        )
        tokenizer.add_special_tokens(
            [
                "<|endoftext|>",
                AddedToken("<|startoftext|>", lstrip=True, normalized=False),
            ]
        )
    tokenizer.save(str(tmp_path / "unigram.json"))
    counts_df = count_tokens(
        make_df(spark, TEXTS_SCHEMA, make_edge_case_rows()),
        TokenizerFileCounter(tmp_path / "unigram.json"),
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == sort_rows(
        expected
    )


def test_rejects_unsupported_tokenizer_files(tmp_path, tokenizer_dir):
    with pytest.raises(ValueError, match="unigram model"):
        TokenizerFileCounter(tokenizer_dir / "word_bpe_49k.json")
    tokenizer = Tokenizer(build_reference_model({"a": -1.0}, byte_fallback=False))
    tokenizer.add_tokens([AddedToken("ing", single_word=True)])
    tokenizer.save(str(tmp_path / "unigram.json"))
    with pytest.raises(ValueError, match="match literally"):
        TokenizerFileCounter(tmp_path / "unigram.json")


def test_token_counts_query_matches_unigram_and_approximates_bpe(
    spark, tiny_dir, tiny_texts, pieces, expected_count
):
    counts = dict(collect_sorted_rows(token_counts(spark, tiny_dir)))
    assert counts == {
        doc_id: expected_count(text) for doc_id, text in tiny_texts.items()
    }
    bpe_total = sum(map(len, pieces.encode(list(tiny_texts.values()))))
    assert sum(counts.values()) == pytest.approx(bpe_total, rel=0.05)
