"""Default settings and helpers that the queries and the corpus pipeline use to process a data directory."""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, lit, regexp_count, zeroifnull

from meadowgrid.llm.bpe import BpeTokenizer
from meadowgrid.llm.mixing import MAX_PATTERNS, mix_sources, source_order
from meadowgrid.llm.quality import QualityModel, fit_quality_model
from meadowgrid.llm.rows import collect_at_most
from meadowgrid.llm.token_counts import UnigramCounter
from meadowgrid.llm.toxicity import ToxicityModel, fit_toxicity_model
from meadowgrid.sources.tables import get_table_folder

# Minimum scores for classifying a document as high quality and as toxic.
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# Source weights (assigned round-robin), target mix size as a multiple of the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_REPEATS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(get_table_folder(spark, data_dir, name).path)


def load_bpe_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the BPE tokenizer with end-of-word markers. The directory defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"))


def load_token_counter(tokenizer_dir: str | None = None) -> UnigramCounter:
    """Load the 32,000 SentencePiece pieces as a unigram vocabulary. The file is a BPE model, so it stores ranks."""
    path = _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    return UnigramCounter.from_sentencepiece(path, scores_are_ranks=True)


def held_out_for_quality() -> Column:
    """Return whether a document is in the quality model's 25% holdout set."""
    return _doc_id_checksum() % 4 == 2


def held_out_for_toxicity() -> Column:
    """Return whether a document is in the toxicity model's 20% holdout set."""
    return _doc_id_checksum() % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").filter(~held_out_for_quality())
    return fit_quality_model(
        read_table(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "quality AS label"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~held_out_for_toxicity())
    return fit_toxicity_model(
        read_table(spark, data_dir, "documents"),
        labels.selectExpr("doc_id", "toxic AS label"),
    )


def word_count() -> Column:
    """Count the words in ``text``, separated by ASCII whitespace. Null text counts as 0."""
    return zeroifnull(
        regexp_count(col("text").cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    ).cast("bigint")


def apply_standard_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Apply ``mix_sources`` to rows with one ``source`` each, assigning weights in source name order."""
    sources = collect_at_most(
        docs.select(col("source").cast("string")).distinct(), MAX_PATTERNS, "sources"
    )
    weights = dict(
        zip(
            sorted((name for (name,) in sources), key=source_order),
            cycle(SOURCE_WEIGHTS),
        )
    )
    return mix_sources(docs, array("source"), size, weights, MIX_SHARE, MIX_MAX_REPEATS)


def _doc_id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
