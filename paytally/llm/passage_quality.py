"""A quality classifier that learns passage-level attention from document-level labels.

Each document is a bag of passages. A learned layer encodes each passage, gated attention weights the
encodings, and their weighted mean is scored. See Ilse, Tomczak and Welling, "Attention-based deep
multiple instance learning" (2018).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paytally.llm.batches import (
    flatten_bytes,
    map_texts,
    counts_to_offsets,
    positions_within_groups,
    to_struct_array,
    iter_text_slices,
)
from paytally.llm.training import (
    SampleLimits,
    count_terms,
    sample_labelled_documents,
    releasing_memory,
    sigmoid,
)
from paytally.llm.words import split_words

PASSAGE_WORDS = 48

_WORD_BITS = 6
_ENCODING_WIDTH = 24
_ATTENTION_WIDTH = 12
_TRAINING_STEPS = 600
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.02
_DECAY = 1e-4


def _byte_classes() -> np.ndarray:
    """Build the byte-to-class lookup table. Each punctuation mark has its own class; control characters are 0."""
    ascii_groups = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *" \n\t",
        *string.punctuation,
    ]
    utf8_groups = [
        range(0x80, 0xC0),
        range(0xC0, 0xE0),
        range(0xE0, 0xF0),
        range(0xF0, 0x100),
    ]
    classes = np.zeros(256, np.int64)
    for class_id, byte_values in enumerate(
        [*map(str.encode, ascii_groups), *utf8_groups], start=1
    ):
        classes[list(byte_values)] = class_id
    return classes


_BYTE_TO_CLASS = _byte_classes()


@dataclass(frozen=True)
class Bags:
    """A feature matrix with one row per passage, and the passage count of each document."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return counts_to_offsets(self.sizes)[:-1]

    def spread(self, bag_values: np.ndarray) -> np.ndarray:
        return np.repeat(bag_values, self.sizes, axis=0)

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = self.sizes[indices]
        return Bags(
            self.features[
                np.repeat(self.firsts[indices], sizes) + positions_within_groups(sizes)
            ],
            sizes,
        )


def build_passage_bags(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words and extract their features.

    Features are character class frequencies, hashed word frequencies, and repetition and word length
    statistics. A text with no words produces one passage.
    """
    words = split_words(texts)
    data, offsets = flatten_bytes(texts)
    bag_sizes = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    bag_offsets = counts_to_offsets(bag_sizes)[:-1]
    num_passages = bag_sizes.sum()
    passage_ids = (
        bag_offsets[words.owners]
        + positions_within_groups(words.counts)
        * bag_sizes[words.owners]
        // words.counts[words.owners]
    )
    word_counts = np.bincount(passage_ids, minlength=num_passages)
    passage_starts = np.append(words.starts, 0)[counts_to_offsets(word_counts)[:-1]]
    passage_starts[bag_offsets] = offsets[:-1]
    byte_counts = np.diff(passage_starts, append=len(data))

    num_classes = _BYTE_TO_CLASS.max() + 1
    flat_indices = (
        np.repeat(np.arange(num_passages) * num_classes, byte_counts)
        + _BYTE_TO_CLASS[data]
    )
    class_counts = np.bincount(
        flat_indices, minlength=num_passages * num_classes
    ).reshape(num_passages, num_classes)
    term_counts = np.zeros((num_passages, 1 << _WORD_BITS))
    rows, buckets, counts = count_terms(words.hashes, passage_ids, _WORD_BITS)
    term_counts[rows, buckets] = counts
    word_masks = [
        words.in_repeats(3),
        words.in_repeats(8),
        words.lengths <= 3,
        words.lengths >= 16,
    ]
    word_stats = [
        np.bincount(passage_ids[mask], minlength=num_passages) for mask in word_masks
    ]
    word_stats.append(
        np.bincount(
            count_terms(words.hashes, passage_ids, 32)[0], minlength=num_passages
        )
    )
    inverse_word_counts = 1 / np.maximum(word_counts, 1)[:, None]
    features = [
        np.sqrt(class_counts / np.maximum(byte_counts, 1)[:, None]),
        np.sqrt(term_counts * inverse_word_counts),
        np.column_stack(word_stats) * inverse_word_counts,
        np.sqrt(inverse_word_counts),
    ]
    return Bags(np.hstack(features, dtype=np.float32), bag_sizes)


class AttentionPass:
    """A forward pass over a batch of bags, retaining the activations needed for backpropagation."""

    def __init__(self, weights: dict[str, np.ndarray], bags: Bags):
        self.weights, self.bags = weights, bags
        self.encoded = np.tanh(
            bags.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        attention_logits = (self.content * self.gate) @ weights["relevance"]
        exp_logits = np.exp(
            attention_logits
            - bags.spread(np.maximum.reduceat(attention_logits, bags.firsts))
        )
        self.attention = exp_logits / bags.spread(
            np.add.reduceat(exp_logits, bags.firsts)
        )
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bags.firsts
        )
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the weights."""
        weights, bags = self.weights, self.bags
        errors = (self.scores - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(errors, weights["output"]))
        grad_attention_logits = self.attention * np.sum(
            grad_pooled * (self.encoded - bags.spread(self.pooled)), axis=1
        )
        grad_product = np.outer(grad_attention_logits, weights["relevance"])
        grad_content = grad_product * self.gate * (1 - self.content**2)
        grad_gate = grad_product * self.content * self.gate * (1 - self.gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = (
            self.attention[:, None] * grad_pooled + grad_via_attention
        ) * (1 - self.encoded**2)
        return {
            "encoder": bags.features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "relevance": (self.content * self.gate).T @ grad_attention_logits,
            "output": self.pooled.T @ errors,
            "output_bias": errors.sum(keepdims=True),
        }


def initial_weights(
    num_features: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialise the weights. The output layer starts at zero, so every document scores 0.5."""
    shapes = {
        "encoder": (num_features, _ENCODING_WIDTH),
        "content": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": (_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "relevance": (_ATTENTION_WIDTH,),
    }
    zero_init_sizes = {
        "encoder_bias": _ENCODING_WIDTH,
        "output": _ENCODING_WIDTH,
        "output_bias": 1,
    }
    random_weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return random_weights | {
        name: np.zeros(size) for name, size in zero_init_sizes.items()
    }


@releasing_memory()
def fit_attention_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> dict[str, np.ndarray]:
    """Train the network with Adam to predict the 0/1 column ``label``, using a sample limited by ``bound``.

    Text is the only model input. If there are no labels, the model scores every document 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label, 2, bound)
    parts = [build_passage_bags(texts) for texts in iter_text_slices(sample.texts)]
    bags = Bags(
        np.vstack([part.features for part in parts]),
        np.concatenate([part.sizes for part in parts]),
    )
    rng = np.random.default_rng(seed)
    weights = initial_weights(bags.features.shape[1], rng)
    if not len(sample.labels):
        return weights
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    minibatches = rng.choice(
        len(sample.labels),
        (_TRAINING_STEPS, _BAGS_PER_STEP),
        p=sample.weights / sample.weights.sum(),
    )
    for step, indices in enumerate(minibatches, start=1):
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in (
            AttentionPass(weights, bags.take(indices))
            .gradients(sample.labels[indices])
            .items()
        ):
            gradient += _DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def score_passages(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add ``score``, the probability that the label is 1, and ``attention``, the weight of each passage in order.

    Processes all passages without a shuffle. Null or empty text is scored as one empty passage. Duplicate rows
    get identical results, empty input returns no rows, and output columns overwrite columns of the same name.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        result = AttentionPass(model, build_passage_bags(texts))
        attention = pa.ListArray.from_arrays(
            counts_to_offsets(result.bags.sizes), result.attention.astype(np.float32)
        )
        # Floating-point error in matrix products varies by batch, so round to give identical texts the same score.
        return to_struct_array(score=result.scores.round(9), attention=attention)

    predictions = map_texts(
        score_batch, "struct<score: double, attention: array<float>>"
    )
    return docs.withColumns(
        {"score": predictions.score, "attention": predictions.attention}
    )
