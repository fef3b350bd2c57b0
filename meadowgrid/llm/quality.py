"""Document quality classifier: a support vector machine over naive Bayes features (NBSVM).

Following Wang and Manning ("Baselines and Bigrams", 2012), the indicator of each n-gram is scaled by
its log-count ratio between the two classes. Spark computes the counts over all labelled documents. The
weights minimize the hinge loss on a bounded sample, using the dual coordinate descent of Hsieh et al.
(2008), and Platt scaling on cross-validated margins converts a margin to a probability.

N-grams are extracted from both words and word shapes. Shapes capture language-independent signs of
low quality: all-caps text, stray symbols and repeated words.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meadowgrid.llm.examples import (
    SampleLimits,
    count_features_by_class,
    collect_training_sample,
    build_labelled_examples,
    sigmoid,
)
from meadowgrid.llm.ragged import RaggedArray, count_by_row, split_by_weight
from meadowgrid.llm.words import combine_hashes, hash_strings, ngram_hashes, split_words
from meadowgrid.workspace import intermediate_scope

_FEATURE_BITS = 20
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3, 4)
_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and SVM weights for the 2**20 hashed n-grams, plus the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    @property
    def is_informed(self) -> bool:
        """Whether the model was trained on both classes. If not, every text gets the same score."""
        return self.slope != 0

    def margins(self, ngrams: RaggedArray) -> np.ndarray:
        values = self.ratios[ngrams.values]
        norms = np.sqrt(ngrams.with_values(values * values).sums())
        return (
            ngrams.with_values(values * self.weights[ngrams.values]).sums()
            / np.where(norms, norms, 1)
            + self.bias
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.margins(ngram_features(texts)) + self.offset)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    cost: float = 10.0,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``text`` of the documents that have a ``label`` in ``labels``, joined on ``doc_id``.

    ``cost`` is the SVM's C parameter, which trades hinge loss against regularization. Null ids, null
    labels and conflicting labels are ignored; null text is treated as empty. Unless both classes are
    present, every text scores the smoothed prior of label 1, which is 0.5 if there are no labels.
    Apply the model with ``examples.with_scores``.
    """
    with intermediate_scope():
        examples = build_labelled_examples(docs, labels)
        counts = _count_ngrams(examples)
        schema = "ngrams array<int>"
        classes, (ngrams,) = collect_training_sample(
            examples, lambda texts: [ngram_features(texts)], schema, sample, seed
        )
    negatives, positives = np.bincount(classes, minlength=2)
    if not negatives or not positives:
        zeros = np.zeros(2**_FEATURE_BITS)
        return QualityModel(
            zeros, zeros, 0.0, 0.0, float(np.log((positives + 1) / (negatives + 1)))
        )

    rows = np.argsort(classes, kind="stable")
    margins = np.zeros(len(rows))
    for fold in range(_FOLDS):
        held_out = rows[fold::_FOLDS]
        train_counts = counts.copy()
        for row in held_out:
            train_counts[classes[row], ngrams[row]] -= 1
        model = fit_linear_svm(
            ngrams,
            classes,
            np.setdiff1d(rows, held_out),
            log_count_ratios(train_counts),
            cost,
            seed,
        )
        for chunk in split_by_weight(ngrams.lengths[held_out], 2**19):
            margins[held_out[chunk]] = model.margins(ngrams.take(held_out[chunk]))
    slope, offset = _fit_platt_scaling(margins, classes)
    model = fit_linear_svm(ngrams, classes, rows, log_count_ratios(counts), cost, seed)
    return replace(model, slope=slope, offset=offset)


def ngram_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct hashed word and word-shape n-grams of each text."""
    vocabulary, word_ids = split_words(texts)
    words = word_ids.with_values(
        hash_strings(pc.utf8_lower(vocabulary))[word_ids.values]
    )
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.bounds[:-1][words.lengths > 0]] = False
    shapes = word_ids.with_values(
        _shape_hashes(vocabulary)[word_ids.values] + is_repeat
    )
    ngrams = [ngram_hashes(words, size) for size in _WORD_NGRAMS]
    ngrams += [ngram_hashes(shapes, size) for size in _SHAPE_NGRAMS]
    return count_by_row(
        *(
            hashes.with_values(hashes.values >> (64 - _FEATURE_BITS))
            for hashes in ngrams
        )
    )[0]


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's smoothed log-count ratio of label 1 to label 0, or 0 if it occurs in at most one text."""
    has_min_count = counts.sum(axis=0) > 1
    smoothed = counts[:, has_min_count] + 1
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1])
    ratios[has_min_count] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def fit_linear_svm(
    ngrams: RaggedArray,
    classes: np.ndarray,
    train_rows: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    seed: int,
) -> QualityModel:
    """Fit a linear SVM on ``train_rows`` by dual coordinate descent, until convergence or the epoch limit.

    Each text's feature vector is L2-normalized, and the bias is the weight of a constant feature of 1.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    multipliers = np.zeros(len(ngrams))
    rng = np.random.default_rng(seed)
    active_rows = train_rows
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(active_rows):
            features = ngrams[row].astype(np.intp)
            sign = 2.0 * classes[row] - 1
            values = ratios[features]
            norm = np.sqrt(values @ values)
            values /= norm or 1
            gradient = sign * (weights[features] @ values + bias) - 1
            step = min(
                max(-gradient / (2 if norm else 1), -multipliers[row]),
                cost - multipliers[row],
            )
            if step:
                multipliers[row] += step
                weights[features] += step * sign * values
                bias += step * sign
                max_step = max(max_step, abs(step))
        has_converged = max_step < _TOLERANCE / 2
        if has_converged and len(active_rows) == len(train_rows):
            break
        # Between full passes, shrink the active set to the support vectors.
        active_rows = train_rows if has_converged else np.flatnonzero(multipliers)
    return QualityModel(ratios, weights, float(bias))


def _count_ngrams(examples: DataFrame) -> np.ndarray:
    """Return the document frequency of each hashed n-gram, per label."""
    counts_table = count_features_by_class(examples, ngram_features).toArrow()
    counts = np.zeros((2, 2**_FEATURE_BITS))
    counts[:, counts_table["feature"].to_numpy()] = (
        counts_table["negatives"].to_numpy(),
        counts_table["positives"].to_numpy(),
    )
    return counts


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape: its case, whether it is numeric, and its leading and trailing symbols."""
    predicates = (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_digit)
    features = [
        predicate(words).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    for edge_chars in (
        pc.utf8_slice_codeunits(words, 0, 1),
        pc.utf8_slice_codeunits(words, -1),
    ):
        symbols = pc.if_else(
            pc.utf8_is_alnum(edge_chars), "", edge_chars
        ).dictionary_encode()
        features.append(hash_strings(symbols.dictionary)[symbols.indices.to_numpy()])
    return combine_hashes(*features)


def _fit_platt_scaling(margins: np.ndarray, classes: np.ndarray) -> tuple[float, float]:
    """Fit an increasing sigmoid to Platt's smoothed targets by damped Newton steps, and return its slope and offset."""
    negatives, positives = np.bincount(classes)
    targets = np.where(classes, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.array([1.0, 0.0])
    for _ in range(100):
        scores = sigmoid(inputs @ params)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + np.eye(2)
        params -= np.clip(
            np.linalg.solve(hessian, inputs.T @ (scores - targets)), -1, 1
        )
        params[0] = max(params[0], 1.0)
    return float(params[0]), float(params[1])
