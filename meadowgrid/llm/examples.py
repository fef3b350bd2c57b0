"""Labelled examples for text classifiers: feature counts over the full dataset and a bounded training sample."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from meadowgrid.llm.ragged import RaggedArray, run_offsets
from meadowgrid.llm.tasks import map_slices, make_text_udf
from meadowgrid.operators.skew import join_lookup
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import materialize


class TextClassifier(Protocol):
    """A fitted classifier whose size is bounded by its parameters."""

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of distinct labelled texts, and of total characters, in the training sample.

    Whole texts are sampled by content hash, so the sample is deterministic across runs.
    """

    texts: int = 20_000
    chars: int = 50_000_000

    def __post_init__(self) -> None:
        require_int_in_range("texts", self.texts, 1)
        require_int_in_range("chars", self.chars, 1)


def build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize ``text`` and ``label`` for documents labelled 0 or 1, excluding those with conflicting labels."""
    consistent_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    return materialize(
        join_lookup(texts, consistent_labels, ["doc_id"], ["text"]).select(
            "text", "label"
        )
    )


def count_features_by_class(
    examples: DataFrame, featurize: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` containing each ``feature``. Features must be unique within a text."""

    def count_batch(batch: pa.RecordBatch):
        features = featurize(batch["text"])
        keys = np.sort(
            features.values << 1 | batch["label"].to_numpy()[features.owners]
        )
        labels = RaggedArray(keys & 1, run_offsets(keys >> 1))
        positives = labels.sums()
        yield keys[labels.bounds[:-1]] >> 1, positives, labels.lengths - positives

    counts = map_slices(
        examples, count_batch, "feature bigint, positives bigint, negatives bigint"
    )
    return counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )


def collect_training_sample(
    examples: DataFrame,
    featurize: Callable[[pa.Array], Sequence[RaggedArray]],
    schema: str,
    limits: SampleLimits,
    seed: int,
) -> tuple[np.ndarray, list[RaggedArray]]:
    """Collect a sample's labels and the array columns produced by ``featurize``, in a reproducible random order."""
    hashed = examples.withColumn("ticket", xxhash64(lit(seed), "text", "label"))
    sizes = hashed.select("ticket", length("text").alias("chars")).filter(
        col("chars") <= limits.chars
    )
    candidates = sizes.distinct().orderBy("ticket").limit(limits.texts).toArrow()
    selected = candidates.filter(
        np.cumsum(candidates["chars"].to_numpy()) <= limits.chars
    ).select(["ticket"])
    sample_keys = broadcast(
        examples.sparkSession.createDataFrame(selected, "ticket bigint")
    )
    sample = (
        hashed.join(sample_keys, "ticket", "left_semi").distinct().orderBy("ticket")
    )

    def featurize_batch(batch: pa.RecordBatch):
        yield batch["label"], *(
            column.to_arrow() for column in featurize(batch["text"])
        )

    labels, *columns = (
        map_slices(sample, featurize_batch, f"label int, {schema}")
        .toArrow()
        .combine_chunks()
        .columns
    )
    return labels.to_numpy(), [RaggedArray.from_arrow(column) for column in columns]


def with_scores(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Add a ``score`` for each row's full ``text``, without a shuffle. Null text is scored as an empty string."""
    return docs.withColumn("score", score_column(docs, model))


def score_column(docs: DataFrame, model: TextClassifier) -> Column:
    """Return the score of ``text`` as a column expression, for use in filters."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return score_udf(col("text").cast("string"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
