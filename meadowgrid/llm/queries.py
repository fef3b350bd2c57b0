"""Queries that run the operators over the full tables of a data directory, using the defaults in ``recipe``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from meadowgrid.llm import recipe
from meadowgrid.llm.bpe import encode_and_decode
from meadowgrid.llm.chat import (
    WindowBudget,
    format_conversations_by_size,
    extract_loss_text,
    parse_new_turns,
)
from meadowgrid.llm.embedding_dedup import dedup_embeddings
from meadowgrid.llm.examples import TextClassifier, with_scores
from meadowgrid.llm.jaccard_join import jaccard_classes
from meadowgrid.llm.line_dedup import dedup_lines
from meadowgrid.llm.neighbours import nearest_neighbours
from meadowgrid.llm.recipe import read_table
from meadowgrid.llm.token_counts import count_tokens
from meadowgrid.workspace import materialize


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the ids and the decoded text."""
    tokenized = encode_and_decode(
        _read_texts(spark, data_dir), recipe.load_bpe_tokenizer(tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, and flag one to keep per cluster."""
    return dedup_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens of every document."""
    return count_tokens(
        _read_texts(spark, data_dir), recipe.load_token_counter(tokenizer_dir)
    ).drop("text")


def conversation_digests(
    turns: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format conversations, then parse and hash their turns and the text selected by the loss mask.

    This is a round-trip check of the windows: the digests match those of the input only if nothing was lost,
    injected or trained on twice. SHA-256 has no partial aggregation, so one row holds a whole conversation here.
    """
    return reduce(
        DataFrame.union,
        map(_digest_windows, format_conversations_by_size(turns, budget)),
    )


def _digest_windows(formatted: DataFrame) -> DataFrame:
    windows = formatted.withColumn("turns", parse_new_turns())
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_window = struct(
        "first_turn",
        array_join(lines, "").alias("turns"),
        extract_loss_text().alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(parsed_window)).alias("windows"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    loss_text = array_join("windows.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("windows.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("windows").cast("bigint").alias("n_windows"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the labels of ``held_out`` documents."""
    model = recipe.train_quality_model(spark, data_dir)
    return _predict_labels(
        _read_texts(spark, data_dir),
        model,
        recipe.held_out_for_quality(),
        recipe.QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of ``held_out`` documents."""
    model = recipe.train_toxicity_model(spark, data_dir)
    return _predict_labels(
        _read_texts(spark, data_dir),
        model,
        recipe.held_out_for_toxicity(),
        recipe.TOXICITY_THRESHOLD,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight, and return the number of words each document contributes."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select(
            "doc_id", col("source").cast("string"), recipe.word_count().alias("size")
        )
    )
    return recipe.apply_standard_mix(doc_sizes, col("size")).selectExpr(
        "doc_id",
        "size",
        "credits[0].source_size AS source_size",
        "credits[0].target AS target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text, keeping only the first occurrence of each repeated run of lines."""
    return dedup_lines(_read_texts(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return jaccard_classes(_read_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _predict_labels(
    docs: DataFrame, model: TextClassifier, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
