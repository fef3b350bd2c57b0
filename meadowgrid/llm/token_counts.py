"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. A Viterbi pass over
these matches stores only the best score and its token count at each position, so it needs no
lattice or backtracking. The behaviour matches the unigram model in the ``tokenizers`` library:

- Scores are summed in double precision, and ties go to the path with the longest last piece.
- An out-of-vocabulary character scores 10 below the lowest-scoring piece. With byte fallback it counts
  as one token per UTF-8 byte; otherwise, consecutive unknown characters count as one token.

With single-precision scores the sums are exact, so a word's token count is independent of its
position. Counting is map-only and needs no shuffle; only the vocabulary is broadcast.
"""

from __future__ import annotations

import heapq
import json
import math
import re
from collections.abc import Callable, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meadowgrid.llm.ragged import RaggedArray
from meadowgrid.llm.tasks import make_text_udf
from meadowgrid.llm.words import (
    BoundedCache,
    split_into_chunks,
    dictionary_encode_words,
)

# The character that represents a space in vocabulary pieces.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Token counter that applies ``normalize`` to each text and segments it by the log-probabilities in ``scores``."""

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = str,
    ):
        if not scores:
            raise ValueError("the vocabulary has no pieces")
        pieces = {piece: float(score) for piece, score in scores.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._letters = frozenset(piece for piece in pieces if len(piece) == 1)
        self._unknown = (1, min(pieces.values()) - _UNKNOWN_PENALTY)
        has_inner_space = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        )
        sums_are_exact = all(
            float(np.float32(score)) == score for score in pieces.values()
        )
        self._words_stand_alone = (
            _SPACE_MARK in self._letters and sums_are_exact and not has_inner_space
        )
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        self._memo = BoundedCache()

    @classmethod
    def from_sentencepiece(
        cls, path: str | Path, scores_are_ranks: bool = False
    ) -> UnigramCounter:
        """Build a counter from a SentencePiece model's normalizer and vocabulary (see ``load_piece_scores``)."""
        model = SentencePieceProcessor(model_file=str(path))
        has_byte_pieces = any(map(model.is_byte, range(model.get_piece_size())))
        return cls(
            load_piece_scores(model, scores_are_ranks), has_byte_pieces, model.Normalize
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [self._normalize(text or "") for text in texts.to_pylist()]
        return self._sum_words(
            *split_into_chunks(
                pa.array(normalized, pa.large_string()), self._begins_word
            )
        )

    def _sum_words(self, words: pa.Array, word_ids: RaggedArray) -> np.ndarray:
        counts = self._memo.results(
            words,
            lambda misses: pa.array(
                map(self._count_word, misses.to_pylist()), pa.int64()
            ),
        )
        return word_ids.with_values(counts.to_numpy()[word_ids.values]).sums()

    def _begins_word(self, utf8_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of word starts. If tokens could span spaces, the whole text is treated as one word."""
        mark = _SPACE_MARK.encode()
        is_mark = np.logical_and.reduce(
            [np.roll(utf8_bytes, -shift) == byte for shift, byte in enumerate(mark)]
        )
        return is_mark & ~np.roll(is_mark, len(mark)) & self._words_stand_alone

    def _count_word(self, word: str) -> int:
        """Count a word's tokens. Tie-breaking relies on matches being ordered by end position, longest first."""
        matches = self._automaton.iter(word)
        unknown = self._unknown
        if not self._letters.issuperset(word):
            unknown_matches = (
                (end, unknown)
                for end, char in enumerate(word)
                if char not in self._letters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        unknown_ends = set()
        for end, match in matches:
            prev_end = end - match[0]
            score = best_scores[prev_end] + match[1]
            if score > best_scores[end]:
                best_scores[end] = score
                if match is not unknown:
                    counts[end] = counts[prev_end] + 1
                elif self._byte_fallback:
                    counts[end] = counts[prev_end] + len(word[end].encode())
                else:
                    counts[end] = counts[prev_end] + (prev_end not in unknown_ends)
                    unknown_ends.add(end)
        return counts[len(word) - 1]


class TokenizerFileCounter(UnigramCounter):
    """Token counter for a unigram ``tokenizers`` JSON file, ignoring truncation, padding and post-processing.

    Texts are split into words by the file's normalizer and pre-tokenizer, and each literal occurrence
    of an added token counts as one token. Raises ValueError for other model types and for added tokens
    with context-dependent behaviour other than whitespace stripping.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model.get("type") != "Unigram":
            raise ValueError("the tokenizer must have a unigram model")
        pre_tokenizer = config["pre_tokenizer"] or {}
        prepends_first = any(
            step.get("prepend_scheme") == "first"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        if any(
            prepends_first or token["single_word"] or token["normalized"]
            for token in added_tokens
        ):
            raise ValueError(
                "the tokenizer's added tokens must match literally, wherever they stand"
            )
        super().__init__(dict(model["vocab"]), model.get("byte_fallback", False))
        self._splitter = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        token_patterns = (
            r"\s*" * token["lstrip"]
            + re.escape(token["content"])
            + r"\s*" * token["rstrip"]
            for token in sorted(added_tokens, key=lambda token: -len(token["content"]))
        )
        self._added_pattern = re.compile("|".join(token_patterns) or "(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        split_texts = [
            self._added_pattern.split(text or "") for text in texts.to_pylist()
        ]
        words = [
            [word for segment in segments for word in self._words(segment)]
            for segments in split_texts
        ]
        added_counts = np.array(
            [len(segments) - 1 for segments in split_texts], np.int64
        )
        return (
            self._sum_words(
                *dictionary_encode_words(pa.array(words, pa.list_(pa.large_string())))
            )
            + added_counts
        )

    def _words(self, segment: str) -> list[str]:
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        text = normalizer.normalize_str(segment) if normalizer is not None else segment
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )


def load_piece_scores(
    model: SentencePieceProcessor, scores_are_ranks: bool = False
) -> dict[str, float]:
    """Return the log-probability of each piece that can match text.

    Unigram models store log-probabilities directly. BPE models store merge ranks, which approximate
    frequency ranks; ``scores_are_ranks`` converts them to probabilities using Zipf's law. Token counts
    are then exact for the derived unigram model, but only estimates for the original BPE model.
    """
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(i) for i in piece_ids])
    if scores_are_ranks:
        zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores[np.argsort(-scores, kind="stable")] = np.log(
            zipf_weights / zipf_weights.sum()
        )
    return dict(zip(model.id_to_piece(piece_ids), scores.astype(np.float32).tolist()))


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full ``text``, or 0 if it is null or empty."""
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    count_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_counter.value.count(texts), "bigint"
    )
    return docs.withColumn("n_tokens", count_udf(col("text").cast("string")))
