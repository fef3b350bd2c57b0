"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Every step is a narrow transformation, so there is no shuffle. Word splitting uses the normalizer and
pre-tokenizer from the tokenizer file because it depends on their Unicode tables; ``merge_table``
then applies the BPE merges to each word. Only the vocabulary is broadcast.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from meadowgrid.llm.merge_table import MergeTable
from meadowgrid.llm.ragged import RaggedArray, lengths_to_offsets, split_by_weight
from meadowgrid.llm.tasks import map_slices
from meadowgrid.llm.words import BoundedCache, split_into_chunks

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
# Each special token is represented by a single-character placeholder word, starting at this code point.
_FIRST_SPECIAL_CODEPOINT = 0x200
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_SLICE_BYTES = 2 * 2**20
_MERGE_BATCH_BYTES = 2**17


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    Truncation, padding and the post-processor are ignored. Raises ValueError if the file requires
    unsupported features, such as dropout or words that span spaces.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        vocab_size = max(id_to_token) + 1
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.merges = MergeTable(
            vocab_size, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        )

        self._splitter = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._special_letters = {
            token: chr(_FIRST_SPECIAL_CODEPOINT + i)
            for i, token in enumerate(special_tokens)
        }
        special_regex = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({special_regex or '(?!)'})")
        # Token ids for each character: column 0 within a word, column 1 at the end of a word.
        self._symbols = np.zeros(
            (_FIRST_SPECIAL_CODEPOINT + len(special_tokens), 2), np.int64
        )
        for char in _CHAR_TO_BYTE:
            self._symbols[ord(char)] = vocab[char], vocab[char + word_suffix]
        for token, char in self._special_letters.items():
            self._symbols[ord(char)] = special_tokens[token]

        self._decodes_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(vocab_size)
            ]
        )
        self._memo = BoundedCache()
        self._require_words_end_at_spaces()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_indices = split_into_chunks(texts, _is_space_before_word)
        return chunk_indices.expand(
            self._memo.results(chunks, self._encode_chunks)
        ).to_arrow()

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = RaggedArray(
            token_ids.flatten().fill_null(-1).to_numpy(),
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
        )
        is_valid_id = np.append(self._spellings.is_valid(), False)
        ids = ids.keep(is_valid_id[np.clip(ids.values, -1, len(self._spellings))])
        token_bytes = pa.LargeListArray.from_arrays(
            ids.bounds, self._spellings.take(ids.values)
        )
        joined = pc.binary_join(token_bytes, b"" if self._decodes_bytes else b" ")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in split_by_weight(
            pc.binary_length(chunks).to_numpy(), _MERGE_BATCH_BYTES
        ):
            words, chunk_offsets = self._words(chunks[batch_slice].to_pylist())
            codepoints = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
            word_offsets = lengths_to_offsets(
                np.fromiter(map(len, words), np.int64, len(words))
            )
            symbols = self._symbols[codepoints, 0]
            symbols[word_offsets[1:] - 1] = self._symbols[
                codepoints[word_offsets[1:] - 1], 1
            ]
            tokens = self.merges.encode(RaggedArray(symbols, word_offsets))
            encoded.append(
                RaggedArray(
                    tokens.values.astype(np.int32), tokens.bounds[chunk_offsets]
                ).to_arrow()
            )
        return pa.concat_arrays(encoded)

    def _words(self, chunks: list[str]) -> tuple[list[str], list[int]]:
        """Pre-tokenize chunks. Return the words in the byte-level alphabet and the chunk offsets into that list."""
        normalize = (
            self._splitter.normalizer.normalize_str
            if self._splitter.normalizer is not None
            else str
        )
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            for segment in self._special_pattern.split(chunk):
                if segment in self._special_letters:
                    words.append(self._special_letters[segment])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(segment))]
            chunk_offsets.append(len(words))
        return words, chunk_offsets

    def _require_words_end_at_spaces(self) -> None:
        sample_text = "It's a  trial , \n of 12 34 ... words "
        chunks, chunk_indices = split_into_chunks(
            pa.array([sample_text]), _is_space_before_word
        )
        if (
            self._words(chunks.take(chunk_indices.values).to_pylist())[0]
            != self._words([sample_text])[0]
        ):
            raise ValueError("the tokenizer's words must not reach across spaces")


def encode_documents(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full ``text`` for every row, including duplicates.

    Null or empty text yields no tokens, and a null id stays null. Special tokens are not added
    automatically, but any that appear literally in the text are encoded to their ids.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batch: pa.RecordBatch):
        yield batch["doc_id"], broadcast_tokenizer.value.encode(batch["text"])

    return map_slices(
        _select_texts(docs), encode, "doc_id bigint, token_ids array<int>", _SLICE_BYTES
    )


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of ``token_ids`` for every row, keeping special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. If the tokenizer has no decoder, token strings are joined with spaces.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batch: pa.RecordBatch):
        yield batch["doc_id"], broadcast_tokenizer.value.decode(batch["token_ids"])

    return map_slices(
        encoded_df.select("doc_id", "token_ids"),
        decode,
        "doc_id bigint, decoded string",
        _SLICE_BYTES,
    )


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Run ``encode_documents`` and ``decode_documents`` in one pass. Return ``doc_id``, ``token_ids``, ``decoded``."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(batch: pa.RecordBatch):
        token_ids = broadcast_tokenizer.value.encode(batch["text"])
        yield batch["doc_id"], token_ids, broadcast_tokenizer.value.decode(token_ids)

    return map_slices(
        _select_texts(docs),
        round_trip,
        "doc_id bigint, token_ids array<int>, decoded string",
        _SLICE_BYTES,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def _is_space_before_word(content: np.ndarray) -> np.ndarray:
    return (content == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[np.roll(content, -1)]


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a byte-level pre-tokenizer": last_pre_tokenizer.get("type") == "ByteLevel",
        "a token for every byte": all(
            char + suffix in model["vocab"]
            for char in _CHAR_TO_BYTE
            for suffix in suffixes
        ),
        "a byte-level decoder or none": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added tokens that match literally and hold no space": not any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            for token in config["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {', '.join(unmet)}")
