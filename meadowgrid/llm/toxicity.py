"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a low-dimensional factor vector. A text's logit sums the weights of its
terms and the pairwise inner products of their vectors. This captures interactions that a linear model
cannot, such as an insult and a group name that are harmless separately but toxic together.

Terms are lowercase words and their stems, valued by term frequency with BM25 saturation and length
normalization. The most informative and most frequent terms, counted in Spark over all labelled documents,
get dedicated slots keyed by a 40-bit hash, which makes collisions negligible even for very long texts.
All other terms are hashed into shared slots, so every term contributes and the model size is bounded.
The parameters are fitted on a bounded sample.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, zeroifnull

from meadowgrid.llm.examples import (
    SampleLimits,
    count_features_by_class,
    collect_training_sample,
    build_labelled_examples,
    sigmoid,
)
from meadowgrid.llm.ragged import RaggedArray, count_by_row
from meadowgrid.llm.words import hash_strings, dictionary_encode_words, split_words
from meadowgrid.settings import require_int_in_range
from meadowgrid.workspace import intermediate_scope, materialize

_STEM_LENGTHS = (3, 5, 7)
# Reference length for BM25: in a text of this many words, a term that occurs twice has strength 0.5.
_NUM_COMMON_WORDS = 300
_BATCH_ROWS = 128
# Feature scale for a term that is uninformative on its own.
_MIN_SCALE = 0.1


@dataclass(frozen=True)
class FactorizationMachineSettings:
    """Model size and training hyperparameters. With ``factors=0`` the model reduces to logistic regression."""

    telling_terms: int = 4096
    frequent_terms: int = 256
    factors: int = 4
    steps: int = 800
    weight_rate: float = 1.0
    factor_rate: float = 0.2
    weight_penalty: float = 0.5
    factor_penalty: float = 2.0
    shared_slots: int = 2**16

    def __post_init__(self) -> None:
        for name in ("telling_terms", "frequent_terms", "factors", "steps"):
            require_int_in_range(name, getattr(self, name), 0)
        require_int_in_range("shared_slots", self.shared_slots, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight and a factor vector per slot. Dedicated slots for the hashes in ``terms`` precede the shared slots."""

    terms: pd.Index
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(
        self, slots: RaggedArray, strengths: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and its sum-pooled vector, from which all pairwise interactions are computed."""
        vectors = self.factors.take(slots.values, axis=0) * strengths.values[:, None]
        pooled = slots.with_values(vectors).sums()
        unary_terms = (
            self.weights[slots.values] * strengths.values - _squared_norms(vectors) / 2
        )
        return (
            self.bias
            + slots.with_values(unary_terms).sums()
            + _squared_norms(pooled) / 2,
            pooled,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        # Skip slots zeroed out by regularization, since they don't affect any logit.
        is_used = (self.weights != 0) | self.factors.any(axis=1)
        return sigmoid(self.logits(*term_strengths(texts, self.terms, is_used))[0])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    settings: FactorizationMachineSettings = FactorizationMachineSettings(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``text`` from ``docs`` and ``label`` from ``labels``, joined on ``doc_id``.

    Null ids, null labels and conflicting labels are ignored; null text is treated as empty. Unless
    both classes are present, every text scores the smoothed positive rate, which is 0.5 if there are
    no labels. Apply the model with ``examples.with_scores``.
    """
    with intermediate_scope():
        examples = build_labelled_examples(docs, labels)
        terms, scales = _select_vocabulary(examples, settings)
        scales = np.append(scales, np.full(settings.shared_slots, _MIN_SCALE))
        featurize = partial(
            term_strengths, own=terms, is_used=np.ones(len(scales), bool)
        )
        targets, features = collect_training_sample(
            examples,
            featurize,
            "slots array<int>, strengths array<float>",
            sample,
            seed,
        )
    negatives, positives = np.bincount(targets, minlength=2)
    prior = np.log([(positives + 1) / (negatives + 1)])
    model = ToxicityModel(
        terms, prior, np.zeros(len(scales)), np.zeros((len(scales), settings.factors))
    )
    if negatives and positives:
        _fit_with_adagrad(model, scales, targets, features, settings, seed)
    return model


def term_strengths(
    texts: pa.Array, own: pd.Index, is_used: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Return the active slots for each text's terms and their strengths, between 0 and 1.

    ``is_used`` is a boolean mask over all slots. The hashes in ``own`` map to the leading, dedicated slots;
    all other terms are hashed into the remaining slots.
    """
    terms, chunk_ids = _hash_chunk_terms(texts)
    slot_ids = own.get_indexer(terms.values)
    slot_ids = np.where(
        slot_ids >= 0, slot_ids, len(own) + terms.values % (len(is_used) - len(own))
    )
    slots, counts = count_by_row(
        chunk_ids.expand(terms.with_values(slot_ids).keep(is_used[slot_ids]).to_arrow())
    )
    return slots, slots.with_values(
        counts / (counts + 1 + chunk_ids.lengths[slots.owners] / _NUM_COMMON_WORDS)
    )


def _distinct_terms(texts: pa.Array) -> RaggedArray:
    terms, chunk_ids = _hash_chunk_terms(texts)
    return count_by_row(chunk_ids.expand(terms.to_arrow()))[0]


def _hash_chunk_terms(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the term hashes of each distinct whitespace-delimited chunk, and the chunk ids of each text."""
    chunks, chunk_ids = split_words(pc.utf8_lower(texts))
    words, word_ids = dictionary_encode_words(
        pc.split_pattern_regex(chunks, r"[^\pL\pM\pN]+")
    )
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(words, 0, size)) * (2 * size + 1)
        for size in _STEM_LENGTHS
    ]
    hashes = (np.column_stack([hash_strings(words), *stem_hashes]) >> 24).astype(
        np.int64
    )
    return (
        RaggedArray(hashes[word_ids.values].ravel(), word_ids.bounds * hashes.shape[1]),
        chunk_ids,
    )


def _select_vocabulary(
    examples: DataFrame, settings: FactorizationMachineSettings
) -> tuple[pd.Index, np.ndarray]:
    """Return the term hashes that get dedicated slots, and scales based on their absolute smoothed log-odds ratios.

    Frequent terms are included because they would dominate the other terms in a shared slot.
    """
    toxic_rate = examples.agg(
        (count_if(col("label") == 1) + 1) / (F.count("*") + 2)
    ).first()[0]
    class_stats = [(col("positives"), toxic_rate), (col("negatives"), 1 - toxic_rate)]
    doc_freq = col("positives") + col("negatives")
    counts = materialize(
        count_features_by_class(examples, _distinct_terms).where(doc_freq > 1)
    )

    def select_top(metric: Column, limit: int) -> DataFrame:
        return counts.orderBy(metric.desc(), "feature").limit(limit)

    log_likelihood_ratio = sum(
        zeroifnull(count * log(count / (doc_freq * prior)))
        for count, prior in class_stats
    )
    toxic_log_freq, clean_log_freq = (
        log(count / prior + 2) for count, prior in class_stats
    )
    selected = (
        select_top(log_likelihood_ratio, settings.telling_terms)
        .union(select_top(doc_freq, settings.frequent_terms))
        .distinct()
    )
    scale = F.abs(toxic_log_freq - clean_log_freq) + _MIN_SCALE
    vocabulary = (
        selected.select("feature", scale.alias("scale")).toArrow().sort_by("feature")
    )
    return pd.Index(vocabulary["feature"].to_numpy()), vocabulary["scale"].to_numpy()


def _fit_with_adagrad(
    model: ToxicityModel,
    scales: np.ndarray,
    targets: np.ndarray,
    features: list[RaggedArray],
    settings: FactorizationMachineSettings,
    seed: int,
) -> None:
    """Minimize log loss in place with proximal AdaGrad, using L1 on the weights and group lasso on the factors.

    Weights are learnt in units of their term's scale, so terms with stronger class association are penalized less.
    The factor penalty is warmed up gradually because all-zero factor vectors have no gradient.
    """
    rng = np.random.default_rng(seed)
    batch_size = min(_BATCH_ROWS, len(targets))
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    batch_fraction = batch_size / len(targets)
    bias_optimizer = _AdaGrad(model.bias[:, None], settings.weight_rate)
    weight_optimizer = _AdaGrad(np.zeros((len(scales), 1)), settings.weight_rate)
    factor_optimizer = _AdaGrad(model.factors, settings.factor_rate)
    for step in range(settings.steps):
        batch_indices = rng.choice(len(targets), batch_size, replace=False)
        slots, strengths = (column.take(batch_indices) for column in features)
        logits, pooled = model.logits(slots, strengths)
        errors = sigmoid(logits) - targets[batch_indices]
        term_grads = np.repeat(errors, slots.lengths) * strengths.values
        coefs = [1, strengths.values, *np.repeat(pooled.T, slots.lengths, axis=1)]
        grads = np.column_stack(
            [
                np.bincount(slots.values, term_grads * coef, len(scales))
                for coef in coefs
            ]
        )
        bias_optimizer.step(errors.sum(keepdims=True)[:, None], penalty=0)
        weight_optimizer.step(
            grads[:, :1] * scales[:, None], settings.weight_penalty * batch_fraction
        )
        warmup = min(4 * step / settings.steps, 1)
        factor_optimizer.step(
            grads[:, 2:] - grads[:, 1:2] * model.factors,
            settings.factor_penalty * batch_fraction * warmup,
        )
        model.weights[:] = weight_optimizer.values[:, 0] * scales


class _AdaGrad:
    """Proximal AdaGrad optimizer that updates ``values`` in place with per-row learning rates and soft thresholding."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values, self._rate = values, learning_rate
        self._squares = np.ones(len(values))

    def step(self, gradient: np.ndarray, penalty: float) -> None:
        self._squares += _squared_norms(gradient)
        rates = self._rate / np.sqrt(self._squares)
        self.values -= rates[:, None] * gradient
        norms = np.sqrt(_squared_norms(self.values))
        self.values *= (
            np.maximum(norms - rates * penalty, 0) / np.where(norms, norms, 1)
        )[:, None]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
