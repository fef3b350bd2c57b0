"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last return the ``documents`` schema; extra input columns are dropped. Empty input produces
empty output, and nulls pass through unless a stage documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from meadowgrid.llm import recipe
from meadowgrid.llm.bpe import encode_and_decode
from meadowgrid.llm.examples import score_column
from meadowgrid.llm.jaccard_join import drop_near_duplicates
from meadowgrid.llm.line_dedup import dedup_lines
from meadowgrid.llm.mixing import repeat_rows
from meadowgrid.workspace import write_intermediate

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold. Null text is scored as an empty string.

    The classifier is trained on the labelled documents in the data directory. No rows are dropped
    unless the training set contains both positive and negative examples.
    """
    model = recipe.train_quality_model(spark, sf_dir)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        docs.filter(score_column(docs, model) >= recipe.QUALITY_THRESHOLD)
        if model.is_informed
        else docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence. Update ``n_chars`` and drop documents left blank."""
    has_removed_lines = col("removed_lines") > 0
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Blank texts are never clustered."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row 0, 1 or 2 times. Null is treated as a separate source."""
    return repeat_rows(
        recipe.apply_standard_mix(docs.select(*DOCUMENT_COLUMNS), recipe.word_count())
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and SHA-256 of the decoded text. Null text yields no tokens."""
    return encode_and_decode(docs, recipe.load_bpe_tokenizer()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = write_intermediate(stage(spark, docs, sf_dir))
        if previous_output is not None:
            previous_output.folder.remove()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
