"""A quality filter: word count and repetition rules, then a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paytally.llm.batches import flatten_bytes, map_texts, to_struct_array
from paytally.llm.training import (
    DesignMatrix,
    SampleLimits,
    SparseRows,
    count_terms,
    sample_labelled_documents,
    minimise,
    releasing_memory,
    sigmoid,
)
from paytally.llm.words import HASH_MULTIPLIER, Words, split_words

SYMBOLS = b"#*$%&|<>"

# Word unigrams, word bigrams and character trigrams each get 2**_HASH_BITS buckets.
_HASH_BITS = 16
_NUM_FEATURES = 3 << _HASH_BITS
_L2_PENALTY = 0.05
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _character_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
    doc_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    is_same_doc = doc_indices[2:] == doc_indices[:-2]
    return (
        (code_points[:-2] * HASH_MULTIPLIER + code_points[1:-1]) * HASH_MULTIPLIER
        + code_points[2:]
    )[is_same_doc], doc_indices[2:][is_same_doc]


def _extract_features(texts: pa.Array, words: Words | None = None) -> SparseRows:
    """Return the square root of each n-gram's relative frequency within its type, normalising for text length."""
    words = words or split_words(texts)
    bigram_hashes, bigram_starts = words.ngrams(2)
    ngram_groups = [
        (words.hashes, words.owners),
        (bigram_hashes, words.owners[bigram_starts]),
        _character_trigrams(texts),
    ]
    entries = []
    for group_index, (hashes, doc_indices) in enumerate(ngram_groups):
        rows, buckets, counts = count_terms(hashes, doc_indices, _HASH_BITS)
        entries.append(
            (
                rows,
                buckets + (group_index << _HASH_BITS),
                np.sqrt(counts / np.bincount(rows, counts)[rows]),
            )
        )
    return SparseRows.of(len(texts), *entries)


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression on hashed n-grams, with calibration already applied to the coefficients."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return sigmoid(features.times(self.weights) + self.intercept)


def _log_loss(
    margins: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray | float
) -> tuple[float, np.ndarray]:
    loss = np.sum(sample_weights * (np.logaddexp(0, margins) - targets * margins))
    return loss, sample_weights * (sigmoid(margins) - targets)


def _fit_regression(
    design_matrix: DesignMatrix, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        loss, errors = _log_loss(design_matrix.times(weights) + params[-1], labels, 1.0)
        gradient = np.append(
            design_matrix.column_sums(errors) + _L2_PENALTY * weights, errors.sum()
        )
        return loss + _L2_PENALTY / 2 * (weights @ weights), gradient

    params = minimise(objective, np.zeros(_NUM_FEATURES + 1), steps=30)
    return params[:-1], params[-1]


def _fit_calibration(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the Platt scaling slope and offset on smoothed targets, with a weak prior centred on 1 and 0."""
    num_positive = labels.sum()
    prior_mean = np.array([1.0, 0.0])
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _log_loss(
            params[0] * margins + params[1], targets, sample_weights
        )
        deviation = params - prior_mean
        return (
            loss + deviation @ deviation / 2,
            np.array([errors @ margins, errors.sum()]) + deviation,
        )

    return minimise(objective, prior_mean, steps=50)


@releasing_memory()
def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
) -> NgramModel:
    """Train a model to predict the probability that column ``label`` of ``labels`` is 1, on a sample limited by ``bound``.

    Uses a stratified 75/25 split for training and calibration. If either class is missing, the model
    predicts a constant: the smoothed positive rate, or 0.5 if there are no labels.
    """
    sample = sample_labelled_documents(docs, labels, label, 2, bound)
    num_negative, num_positive = np.bincount(sample.labels, minlength=2)
    if not (num_negative and num_positive):
        return NgramModel(
            np.zeros(_NUM_FEATURES, np.float32),
            np.log((num_positive + 1) / (num_negative + 1)),
        )
    rank_in_class = np.where(
        sample.labels == 1, np.cumsum(sample.labels), np.cumsum(1 - sample.labels)
    )
    is_held_out = rank_in_class % _CALIBRATION_STRIDE == 0
    weights, intercept = _fit_regression(
        DesignMatrix(
            sample.texts.filter(~is_held_out), _extract_features, _NUM_FEATURES
        ),
        sample.labels[~is_held_out],
    )
    margins = (
        DesignMatrix(
            sample.texts.filter(is_held_out), _extract_features, _NUM_FEATURES
        ).times(weights)
        + intercept
    )
    slope, offset = _fit_calibration(
        margins, sample.labels[is_held_out], sample.weights[is_held_out]
    )
    return NgramModel((slope * weights).astype(np.float32), slope * intercept + offset)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    doc_indices = pc.list_parent_indices(lines).to_numpy()[is_non_blank]
    distinct_keys = np.unique(
        doc_indices << 32
        | lines.flatten().dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    return np.bincount(doc_indices, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _compute_quality_metrics(texts: pa.Array, model: NgramModel) -> pa.StructArray:
    words = split_words(texts)
    data, offsets = flatten_bytes(texts)
    whitespace_counts = np.diff(offsets) - np.bincount(
        words.owners, words.lengths, len(texts)
    ).astype(np.int64)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    return to_struct_array(
        n_words=words.counts,
        word_chars=pc.utf8_length(texts).to_numpy() - whitespace_counts,
        n_symbols=np.diff(np.searchsorted(symbol_positions, offsets)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=np.bincount(
            words.owners[words.in_repeats(3)], minlength=len(texts)
        ),
        probability=model.probabilities(_extract_features(texts, words)),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and filter flags in one pass, without a shuffle. Words are split on ASCII whitespace.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``SYMBOLS``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); ``n_repeat_words`` (words in repeated
    word trigrams); ``base_failed`` (too few words or too much repetition); ``kept``; and the model's
    ``probability`` that the text is high quality. Null or empty text has zero counts and is not kept.
    Thresholds are inclusive, and text is never truncated. Duplicate rows get identical results, empty input
    returns no rows, and output columns overwrite columns of the same name.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields_ddl = ", ".join(f"{name}: bigint" for name in count_columns)
    metrics = map_texts(
        lambda texts: _compute_quality_metrics(texts, model),
        f"struct<{fields_ddl}, probability: double>",
    )
    too_repetitive = (
        100 * metrics.n_repeat_words > thresholds.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < thresholds.min_words) | too_repetitive
    filter_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.probability >= thresholds.min_probability),
        "probability": metrics.probability,
    }
    return docs.withColumns(
        {name: metrics[name] for name in count_columns} | filter_columns
    )
