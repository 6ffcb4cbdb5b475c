"""Predict toxicity severity grades using cumulative-link ordinal regression on hashed words and stems.

A single weight vector maps each text to a latent score, and ordered thresholds split the scores into grades:
P(grade > k) = sigmoid(weights . features - thresholds[k]). See McCullagh, "Regression models for ordinal
data" (1980).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from paytally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    to_struct_array,
    iter_text_slices,
)
from paytally.llm.training import (
    DesignMatrix,
    TrainingSample,
    SampleLimits,
    SparseRows,
    count_terms,
    sample_labelled_documents,
    minimise,
    releasing_memory,
    sigmoid,
)
from paytally.llm.words import split_words

# Individual abusive words are rare, so this model needs a larger training sample than the others.
SAMPLE_LIMITS = SampleLimits(rows=6_000, text_bytes=24 * 2**20)

_HASH_BITS = 22
# Terms are whole words plus prefixes of these lengths, which act as stems shared by inflected forms.
_STEM_BYTES = (5, 6, 7)
_LASSO, _RIDGE = 0.02, 0.01
# Minimum G-test statistic for selecting a term as a feature (p-value of about 1/300).
_SIGNIFICANCE_THRESHOLD = 8.6
_MAX_FEATURES = 2**18
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)
_UNICODE_SEPARATORS = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_SEPARATORS, " ")
    )
    words = split_words(to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets))
    prefixes = (
        sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)[words.starts]
        .view("<u8")
        .ravel()
    )
    stems = [
        (prefixes % np.uint64(256**size))[words.lengths >= size] for size in _STEM_BYTES
    ]
    stem_rows = [words.owners[words.lengths >= size] for size in _STEM_BYTES]
    return count_terms(
        np.concatenate([words.hashes, *stems]),
        np.concatenate([words.owners, *stem_rows]),
        _HASH_BITS,
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Return log counts of the selected terms, without length normalisation so clean text cannot dilute abuse."""
    rows, buckets, counts = _term_counts(texts)
    selected = np.isin(buckets, terms, kind="table")
    return SparseRows.of(
        len(texts),
        (
            rows[selected],
            np.searchsorted(terms, buckets[selected]),
            np.log2(1 + counts[selected]),
        ),
    )


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: sorted hash buckets of the selected terms, their weights, and thresholds between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k), with one row per text and one column per k."""
        return sigmoid(
            _extract_features(texts, self.terms).times(self.weights)[:, None]
            - self.thresholds
        )


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(1 << _HASH_BITS, np.int32)
    for batch in iter_text_slices(texts):
        np.add.at(counts, _term_counts(batch)[1], np.int32(1))
    return counts


def _find_significant_terms(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly more frequent in toxic than in clean texts, and their log frequency ratios."""
    toxic_freq = _document_frequencies(texts.filter(is_toxic))
    terms = np.flatnonzero(toxic_freq > 1)
    toxic_freq = toxic_freq[terms]
    clean_freq = _document_frequencies(texts.filter(~is_toxic))[terms]
    prior = (is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    total_freq = toxic_freq + clean_freq
    g_stats = 2 * (
        toxic_freq * np.log(toxic_freq / total_freq / prior)
        + clean_freq * np.log(np.maximum(clean_freq, 1) / total_freq / (1 - prior))
    )
    log_ratios = np.log((toxic_freq / prior + 1) / (clean_freq / (1 - prior) + 1))
    selected = np.flatnonzero((g_stats >= _SIGNIFICANCE_THRESHOLD) & (log_ratios > 1))
    selected = np.sort(
        selected[np.argsort(-g_stats[selected], kind="stable")[:_MAX_FEATURES]]
    )
    return terms[selected], log_ratios[selected]


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood and its gradients with respect to latent scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper = bounds[grades + 1] - scores
    lower = bounds[grades] - scores
    # Factor sigmoid(upper) - sigmoid(lower) into a product of three terms to avoid catastrophic cancellation.
    gap_factor = -np.expm1(lower - upper)
    loss = weights @ (
        np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    )
    grad_upper = weights * (1 - 1 / gap_factor - sigmoid(-upper))
    grad_lower = weights * (1 / gap_factor - 1 + sigmoid(lower))
    grad_bounds = np.bincount(grades + 1, grad_upper, len(bounds)) + np.bincount(
        grades, grad_lower, len(bounds)
    )
    return loss, -(grad_upper + grad_lower), grad_bounds[1:-1]


def _fit(sample: TrainingSample, grades: int) -> SeverityModel:
    if not sample.labels.any():
        return SeverityModel(
            np.empty(0, np.int64), np.empty(0), np.full(grades - 1, np.inf)
        )
    terms, log_ratios = _find_significant_terms(sample.texts, sample.labels > 0)
    design = DesignMatrix(
        sample.texts, lambda texts: _extract_features(texts, terms), len(terms)
    )
    # Terms with a higher toxic-to-clean ratio are regularised less.
    scales = (log_ratios / log_ratios.max(initial=1)) ** 2

    def unpack_params(params: np.ndarray) -> SeverityModel:
        """Build a model from ``params``. Squaring makes the lasso penalty smooth; positive increments order the thresholds."""
        roots = params[: len(terms)]
        first_threshold = params[len(terms)]
        raw_increments = params[len(terms) + 1 :]
        return SeverityModel(
            terms,
            roots**2 * scales,
            np.cumsum([first_threshold, *np.logaddexp(0, raw_increments) + 1e-6]),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        roots = params[: len(terms)]
        scores = design.times(model.weights)
        loss, grad_scores, grad_thresholds = ordinal_loss(
            scores, model.thresholds, sample.labels, sample.weights
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *sigmoid(params[len(terms) + 1 :]),
        ]
        grad_roots = (
            2
            * roots
            * (design.column_sums(grad_scores) * scales + _LASSO + _RIDGE * roots**2)
        )
        return loss + np.sum(
            _LASSO * roots**2 + _RIDGE / 2 * roots**4
        ), np.concatenate([grad_roots, grad_increments])

    return unpack_params(
        minimise(objective, np.ones(len(terms) + grades - 1), steps=300)
    )


@releasing_memory()
def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    grades: int = 2,
    bound: SampleLimits = SAMPLE_LIMITS,
) -> SeverityModel:
    """Fit a model to the ``label`` column, from 0 (clean) to ``grades - 1`` (most severe), on a sample capped by ``bound``.

    Elastic net regularisation keeps only predictive terms, so noise does not accumulate in long texts.
    If the sample has no toxic examples, the model classifies every text as clean.
    """
    if grades < 2:
        raise ValueError("A severity scale needs at least two grades")
    return _fit(sample_labelled_documents(docs, labels, label, grades, bound), grades)


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, max_severity: float = 0.5
) -> DataFrame:
    """Score the toxicity of every document in a single pass, without a shuffle.

    Adds ``severity`` (expected grade), ``grade`` (median grade), ``toxic_probability`` (probability of a grade
    above 0) and ``toxic`` (whether ``severity`` exceeds ``max_severity``). Null or empty text scores the same
    as text with no predictive terms, and long texts are not truncated.
    Duplicate rows get identical results, empty input returns no rows, and existing output columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        probs = model.exceedance(texts)
        return to_struct_array(
            severity=probs.sum(axis=1),
            grade=(probs > 0.5).sum(axis=1),
            above_zero=probs[:, 0],
        )

    prediction = map_texts(
        score_batch, "struct<severity: double, grade: bigint, above_zero: double>"
    )
    return docs.withColumns(
        {
            "severity": prediction.severity,
            "grade": prediction.grade,
            "toxic_probability": prediction.above_zero,
            "toxic": prediction.severity > max_severity,
        }
    )
